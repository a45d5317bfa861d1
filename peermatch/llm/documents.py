"""Document keys and join helpers that avoid shuffling document text.

Operators work on narrow attribute tables and join their results back to the text in one final step.
The join key combines the document id with a hash of its text, so null or reused ids are safe.
Rows with the same id and hash are treated as duplicates of one document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peermatch.operators.joins import with_join_hint
from peermatch.storage.scratch import StagedTable, stage_with_metrics


def null_to_empty(col_name: str) -> Column:
    return F.coalesce(F.col(col_name), F.lit(""))


def document_key() -> Column:
    """Return the non-null `doc` join key, built from `doc_id` and a hash of `text`."""
    return F.struct(
        F.col("doc_id").alias("doc_id"),
        F.xxhash64(null_to_empty("text")).alias("text_hash"),
    ).alias("doc")


def join_document_attributes(
    docs: DataFrame, attributes: StagedTable, how: str
) -> DataFrame:
    """Join documents to `attributes` (one row per `doc`), nesting the original document columns in the `row` struct."""
    return docs.select(document_key(), F.struct("*").alias("row")).join(
        with_join_hint(attributes), "doc", how
    )


def filter_kept_documents(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return one row per kept document. `decisions` lists every `doc` with its `kept` flag and row count, `n_rows`.

    Only the keys of dropped or duplicated documents are joined. They are often few enough to broadcast,
    which avoids shuffling the text.
    """
    dropped_or_duplicated = stage_with_metrics(
        decisions.filter("NOT kept OR n_rows > 1").select("doc", "kept"),
        n_kept=F.count_if("kept"),
    )
    rows = join_document_attributes(docs, dropped_or_duplicated, "left_anti").select(
        "row"
    )
    if dropped_or_duplicated.figures["n_kept"]:
        duplicates = join_document_attributes(
            docs,
            dropped_or_duplicated.view(dropped_or_duplicated.frame.filter("kept")),
            "left_semi",
        )
        rows = rows.union(duplicates.dropDuplicates(["doc"]).select("row"))
    return rows.select("row.*")
