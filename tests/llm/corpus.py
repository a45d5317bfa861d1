"""Helpers for building small test corpora. All generated text is synthetic."""

from __future__ import annotations

import os
import random
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.support import sample_data_path

# Column names that the operators use internally.
CONFLICTING_COLUMNS = [
    "doc",
    "row",
    "kept",
    "size",
    "score",
    "count",
    "length",
    "offset",
    "chunk",
    "ranges",
    "host",
    "a.b",
]
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    ".",
    "x",
    "a\x00b",
    "ÀÉ İ ß 😀 日本語。テスト",
    "one two",
    "\u00a0\u2003 \r\n\t",
]


def table(
    spark: SparkSession,
    rows: Iterable[tuple],
    schema_ddl: str = "doc_id long, text string",
) -> DataFrame:
    """Create a DataFrame from `rows` and append `CONFLICTING_COLUMNS`, each set to its own name."""
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    arrow_table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], schema
    )
    return spark.createDataFrame(arrow_table).select(
        "*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS)
    )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in a deterministic, null-safe order."""
    return sort_rows(map(tuple, df.select(*columns or ["*"]).collect()))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=repr)


def words(rng: random.Random, n: int) -> list[str]:
    return [
        "".join(rng.choices("bdfgklmnprst", k=2) + rng.choices("aeiou", k=2))[::-1]
        for _ in range(n)
    ]


def generate_prose(
    rng: random.Random, n_sentences: int, words_per_sentence: int = 9
) -> str:
    return " ".join(
        " ".join(words(rng, words_per_sentence)).capitalize() + "."
        for _ in range(n_sentences)
    )


def read_sample_rows(table_name: str, scale_factor: str = "sf0.01") -> list[dict]:
    return pq.read_table(
        os.path.join(sample_data_path(scale_factor), f"{table_name}.parquet")
    ).to_pylist()
