"""Preprocessing pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the data directory. All stages but the
last preserve the input schema; only `doc_id` and `text` are read. Every stage handles nulls, empty and
very long texts, duplicate rows and empty tables, as documented by its operator.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peermatch.llm.exact_dedup import drop_exact_duplicates
from peermatch.llm.jaccard_join import JaccardRule, drop_near_duplicates
from peermatch.llm.packing import pack_pieces
from peermatch.llm.queries import (
    SEQUENCE_TOKENS,
    TOXICITY_THRESHOLD,
    training_labels,
    training_pieces,
)
from peermatch.llm.sentence_dedup import drop_repeated_spans
from peermatch.llm.toxicity import fit_toxicity
from peermatch.sources.dataset import read_table
from peermatch.storage.scratch import new_scratch_dir, scratch_scope


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the labelled data in `sf_dir`. Null and empty texts are kept."""
    model = fit_toxicity(
        read_table(spark, sf_dir, "documents"), training_labels(spark, sf_dir)
    )
    return docs.filter(model.score(F.col("text")) < TOXICITY_THRESHOLD)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, keeping the row with the largest id. Null text is treated as empty."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each connected component of near-duplicates. Blank texts and null ids never match."""
    return drop_near_duplicates(docs, JaccardRule(shingle_words=5, threshold=0.8))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeats of earlier spans, update `n_chars`, and drop documents whose text is entirely removed."""
    return drop_repeated_spans(
        docs, length_column="n_chars" if "n_chars" in docs.columns else None
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's chunks with token ids and sequence positions. Null or empty text yields one separator token."""
    packed = pack_pieces(training_pieces(docs), SEQUENCE_TOKENS)
    return packed.select(
        *(name for name in packed.columns if name != "token_ids"), "token_ids"
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_copies),
    ("ngram_jaccard_join", drop_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output as Parquet for the next."""
    docs = read_table(spark, sf_dir, "documents")
    previous_dir = None
    for _, stage_fn in STAGES:
        output_dir = new_scratch_dir(spark)
        with scratch_scope():
            stage_fn(spark, docs, sf_dir).write.parquet(str(output_dir))
        if previous_dir:
            previous_dir.remove()
        docs = spark.read.parquet(str(output_dir))
        previous_dir = output_dir
    return docs
