"""Exact deduplication by recipes of content-defined chunks, in built-in functions only.

Texts are cut where their content says so, each distinct chunk gets an identifier that is verified
against its bytes, and a document becomes its recipe: the ordered list of those identifiers. Two
texts are equal exactly if their recipes are. No whole text is shuffled. A chunk travels at most
once per task that holds it, for the verification; everything else moves as identifiers.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peermatch.llm.documents import document_key, filter_kept_documents, null_to_empty
from peermatch.operators.columns import prevent_filter_pushdown
from peermatch.operators.joins import join_lookup
from peermatch.storage.scratch import stage, staged_result

# Segments tile a text: each ends with a full stop or line break, or after 256 characters.
SEGMENT_PATTERN = r"(?s)[^.\n]{0,255}."


@dataclass(frozen=True)
class ChunkingConfig:
    """A chunk ends with a segment whose hash is divisible by `mean_segments`, so an edit moves no other cut.

    The `fingerprint` proposes identifiers. It may collide; that costs time but never changes a result.
    """

    mean_segments: int = 32
    fingerprint: Callable[[Column], Column] = F.xxhash64


def chunk_documents(
    docs: DataFrame, chunking: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Each `doc` with its `text_sha256` and every `chunk` by `position`. An empty text is one empty chunk."""
    text = null_to_empty("text")
    segments, ends = F.col("segments"), F.col("ends")
    rows = docs.select(
        document_key(),
        F.sha2(text, 256).alias("text_sha256"),
        F.regexp_extract_all(text, F.lit(SEGMENT_PATTERN), 0).alias("segments"),
    )
    cuts = F.transform(
        segments,
        lambda segment, i: F.when(
            F.xxhash64(segment) % chunking.mean_segments == 0, i + 1
        ),
    )
    rows = prevent_filter_pushdown(rows, "segments").withColumn(
        "ends", F.array_union(F.array_compact(cuts), F.array(F.size(segments)))
    )

    def chunk(end: Column, position: Column) -> Column:
        start = F.coalesce(F.get(ends, position - 1), F.lit(0))
        return F.array_join(F.slice(segments, start + 1, end - start), "")

    chunks = F.posexplode_outer(F.transform(ends, chunk)).alias("position", "chunk")
    return prevent_filter_pushdown(rows, "ends").select("doc", "text_sha256", chunks)


def build_chunk_manifests(
    docs: DataFrame, chunking: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Each `doc` with its `text_sha256`, its number of rows `n_rows`, and its `recipe` of chunk identifiers.

    An identifier is a fingerprint and a variant, which numbers the different contents that were found
    under that fingerprint. Only variants after the first need to be looked up, and there are hardly any.
    """
    chunks = chunk_documents(docs, chunking).withColumn(
        "fingerprint", chunking.fingerprint(F.col("chunk"))
    )
    later_variants = (
        chunks.groupBy("fingerprint")
        .agg(F.collect_set("chunk").alias("contents"))
        .filter(F.size("contents") > 1)
        .select(F.posexplode(F.sort_array("contents")).alias("variant", "chunk"))
        .filter("variant > 0")
    )
    identified = join_lookup(
        chunks, later_variants, ["chunk"], ["doc", "position"], "left"
    )
    identifier = F.struct(
        "fingerprint", F.coalesce("variant", F.lit(0)).alias("variant")
    ).alias("identifier")
    return identified.groupBy("doc", "text_sha256").agg(
        F.count_if(F.col("position") == 0).alias("n_rows"),
        F.sort_array(F.collect_set(F.struct("position", identifier)))[
            "identifier"
        ].alias("recipe"),
    )


def find_exact_duplicates(
    docs: DataFrame, chunking: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """For every row of `doc_id` and `text`: `keep_id`, `group_size`, `kept` and `text_sha256`.

    Of rows with identical texts, null counting as empty, the one with the largest id is kept. A null id
    ranks lowest, and of repeated rows exactly one is kept. Other columns are ignored.
    """
    rows = _resolve_duplicates(docs, chunking).withColumn(
        "repeat", F.explode(F.sequence(F.lit(1), "n_rows"))
    )
    kept = F.col("kept") & (F.col("repeat") == 1)
    return rows.select(
        "doc.doc_id", "keep_id", "group_size", kept.alias("kept"), "text_sha256"
    )


def drop_exact_duplicates(
    docs: DataFrame, chunking: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """The rows that `exact_duplicates` keeps, with all their columns."""
    return filter_kept_documents(docs, _resolve_duplicates(docs, chunking))


@staged_result
def _resolve_duplicates(docs: DataFrame, chunking: ChunkingConfig) -> DataFrame:
    listed = stage(build_chunk_manifests(docs, chunking))
    # Chunking reads all malformed UTF-8 as one character; the digest keeps such texts apart.
    same_text = ["recipe", "text_sha256"]
    groups = (
        listed.groupBy(*same_text)
        .agg(F.max("doc").alias("keeper"), F.sum("n_rows").alias("group_size"))
        .filter("group_size > 1")
    )
    keeper = F.coalesce("keeper", "doc")
    return join_lookup(
        listed, groups, same_text, ["doc"], "left", key_size="group_size"
    ).select(
        "doc",
        "n_rows",
        "text_sha256",
        keeper["doc_id"].alias("keep_id"),
        F.coalesce("group_size", "n_rows").alias("group_size"),
        (keeper == F.col("doc")).alias("kept"),
    )
