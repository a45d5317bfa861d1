"""Entry points that run each corpus operator on a full table in `data_dir`: documents, labels, pages or embeddings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from peermatch.llm.bpe import BytePairCodec, load_ranks
from peermatch.llm.exact_dedup import find_exact_duplicates
from peermatch.llm.html_extraction import extract_main_text
from peermatch.llm.jaccard_join import JaccardRule, find_near_duplicates
from peermatch.llm.packing import tokenize_and_split, pack_pieces
from peermatch.llm.sentence_dedup import remove_repeated_spans
from peermatch.llm.threshold_search import quantize, top_inner_products
from peermatch.llm.toxicity import fit_toxicity
from peermatch.llm.url_filter import UrlRule, count_page_words, judge_urls
from peermatch.llm.warc import read_archives, resolve_revisits, write_archives
from peermatch.llm.word_cache import resolve_tokenizer_file
from peermatch.session import spread
from peermatch.sources.dataset import read_table
from peermatch.storage.scratch import new_scratch_dir

TOXICITY_THRESHOLD = 0.7
SEQUENCE_TOKENS, SEPARATOR_ID = 2048, 0
URL_RULES = (
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbors by inner product for every 20th embedding, quantized in steps of 1/64."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantize(F.col("embedding"), 64).alias("vector")
    )
    return top_inner_products(vectors.filter(F.col("vec_id") % 20 == 0), vectors, k=20)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability with a model trained without the `held_out` third of the labels."""
    docs = read_table(spark, data_dir, "documents")
    score = fit_toxicity(docs, training_labels(spark, data_dir)).score(F.col("text"))
    scored = spread(docs, "doc_id").select(
        "doc_id", _is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document among those with the same text."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents"))


def archive_round_trip(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the pages as WARC archives, read them back and return each page's record metadata."""
    archive_dir = out_dir or str(new_scratch_dir(spark))
    write_archives(
        read_table(spark, data_dir, "pages"), archive_dir, min_revisit_bytes=1000
    )
    records = read_archives(spark, archive_dir).withColumn(
        "payload_bytes", F.length("payload").cast("long")
    )
    resolved = resolve_revisits(records.drop("payload", "url", "date"), "payload_bytes")
    return resolved.select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "error",
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document chunk's position in the packed training sequences, with a checksum of its token ids."""
    chunks = training_pieces(read_table(spark, data_dir, "documents"), tokenizer_dir)
    return pack_pieces(chunks.drop("token_ids"), SEQUENCE_TOKENS)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page's URL is allowed. Names are segmented using the vocabulary of the page texts."""
    pages = read_table(spark, data_dir, "pages")
    return judge_urls(pages, count_page_words(pages), URL_RULES)


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text after removing passages that occur earlier in the corpus."""
    return remove_repeated_spans(
        spread(read_table(spark, data_dir, "documents"), "doc_id")
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded bytes."""
    codec = BytePairCodec(
        spark,
        load_ranks(resolve_tokenizer_file("byte_bpe_50k.tiktoken", tokenizer_dir)),
    )
    docs = spread(read_table(spark, data_dir, "documents"), "doc_id")
    return docs.select("doc_id", codec.encode(F.col("text")).alias("ids")).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2(codec.decode(F.col("ids")), 256).alias("decoded_sha256"),
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main content as plain text."""
    return extract_main_text(spread(read_table(spark, data_dir, "pages"), "page_id"))


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, using a Jaccard threshold of 0.85 on four-word shingles."""
    docs = spread(read_table(spark, data_dir, "documents"), "doc_id")
    return find_near_duplicates(docs, JaccardRule(shingle_words=4, threshold=0.85))


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training split: the two thirds of the labels that are not held out."""
    return read_table(spark, data_dir, "labels").filter(~_is_held_out())


def training_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize documents into chunks that fit a sequence, with an `ids_crc32` checksum to verify after transfer."""
    tokenizer_file = resolve_tokenizer_file("byte_bpe_50k.json", tokenizer_dir)
    chunks = tokenize_and_split(
        spread(docs, "doc_id"), tokenizer_file, SEQUENCE_TOKENS, SEPARATOR_ID
    )
    return chunks.withColumn("ids_crc32", F.crc32("token_ids"))


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1
