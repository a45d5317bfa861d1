"""Passage-level deduplication using sliding sentence spans and word n-grams.

Every sentence starts and ends a span of a few consecutive sentences. Spans are hashed and joined across
the whole corpus; the first occurrence of each is kept, and every sentence covered by a later occurrence
is removed. Only hashes and offsets are shuffled to find the duplicates.

A passage may also start or end mid-sentence, so every long word n-gram that occurred earlier is removed
as well. There are as many n-grams as words, so whole segments are compared first. Individual n-grams are
compared only where segments share an anchor but differ, i.e. at the boundaries of duplicate passages.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from peermatch.llm.arrays import (
    list_lengths,
    map_slices,
    positions_within_runs,
    rebatch_by_text_bytes,
    configure_arrow_batch_size,
)
from peermatch.llm.documents import (
    document_key,
    null_to_empty,
    join_document_attributes,
)
from peermatch.llm.word_runs import runs, find_anchored_segments
from peermatch.llm.words import TokenizedTexts, hash_words
from peermatch.operators.joins import join_salted
from peermatch.storage.scratch import stage_with_metrics, stage, staged_result

# A sentence ends at a line break, a terminator followed by optional closers and whitespace, or a CJK terminator.
STOPS = ".!?…"
CLOSERS = "\"')]”’»"
IDEOGRAPHIC_STOPS = "。！？"
# Average words per chunk of a run-on sentence. Split points depend on word hashes, so duplicates split identically.
RUN_ON_WORDS = 8
SPAN_FIELDS = "hash long, check int, start int, stop int"

# A batch of spans in columnar form: one array per field, plus each span's source `row` index.
Spans = dict[str, np.ndarray]


@dataclass(frozen=True)
class SpanRule:
    """Size thresholds for the spans used in deduplication.

    A span is the shortest window with at least `n_sentences` and `min_words`, or any window with `long_words`.
    `min_words` prevents false positives from short sentences that recur by chance. `long_words`
    catches duplicate passages that are long but have few sentences. Text that exceeds `long_words`
    without a sentence boundary is split into chunks that are treated as sentences.

    A duplicate of at least `passage_words` is removed in full, regardless of sentence boundaries.
    """

    n_sentences: int = 3
    min_words: int = 20
    long_words: int = 40
    passage_words: int = 51

    def __post_init__(self) -> None:
        if (
            min(self.n_sentences, self.min_words, self.long_words, self.passage_words)
            < 1
        ):
            raise ValueError("a span needs at least one sentence and one word")

    def spans(self, text: str) -> Iterator[tuple[str, int, int]]:
        """Return each span's words, joined by single spaces, and its offsets including trailing whitespace."""
        words, word_starts, word_ends = self.locate(pa.array([text], pa.string()))
        starts, stops = words.ranges(word_starts, word_ends)
        return zip(
            map(bytes.decode, words.joined(word_starts, word_ends)),
            starts.tolist(),
            stops.tolist(),
        )

    def locate(self, texts: pa.Array) -> tuple[TokenizedTexts, np.ndarray, np.ndarray]:
        """Return the tokenized batch and each span's start (inclusive) and end (exclusive) word indices."""
        words = TokenizedTexts(texts, IDEOGRAPHIC_STOPS)
        bounds = self._sentence_bounds(words)
        ends = np.maximum(
            np.arange(len(bounds)) + self.n_sentences,
            np.searchsorted(bounds, bounds + self.min_words),
        )
        min_ends = np.minimum(ends, np.searchsorted(bounds, bounds + self.long_words))
        text_ends = np.searchsorted(bounds, words.bounds)[words.rows(bounds[:-1]) + 1]
        # Also include each later end for which this start gives the shortest span ending there.
        max_ends = np.minimum(np.maximum(min_ends[:-1], min_ends[1:] - 1), text_ends)
        counts = np.maximum(max_ends - min_ends[:-1] + 1, 0)
        return (
            words,
            np.repeat(bounds[:-1], counts),
            bounds[np.repeat(min_ends[:-1], counts) + positions_within_runs(counts)],
        )

    def _sentence_bounds(self, words: TokenizedTexts) -> np.ndarray:
        """Return the n + 1 boundaries of the n sentences as word indices."""
        is_start = np.append(True, _is_sentence_end(words))
        is_start[
            np.searchsorted(words.starts, np.flatnonzero(words.data == ord("\n")))
        ] = True
        is_start[words.bounds] = True
        lengths = np.diff(np.flatnonzero(is_start))
        run_on_indices = np.flatnonzero(np.repeat(lengths > self.long_words, lengths))
        hashes = hash_words(words.values.take(run_on_indices), xxhash.xxh32_intdigest)
        is_start[run_on_indices[hashes % RUN_ON_WORDS == 0] + 1] = True
        return np.flatnonzero(is_start)


@staged_result
def repeated_spans(docs: DataFrame, rule: SpanRule = SpanRule()) -> DataFrame:
    """Return each `doc` that duplicates earlier spans or n-grams, with their sorted, disjoint code point `ranges`.

    Occurrences are ordered by document id (nulls first), then by offset within the text. Spans are
    compared by a 96-bit hash of their words.
    """
    configure_arrow_batch_size(docs.sparkSession)
    texts = docs.select(document_key(), null_to_empty("text").alias("text"))
    sentence_dups = _find_duplicate_spans(texts, partial(_sentence_spans, rule))
    segments = _find_duplicate_and_boundary_segments(
        _find_shared_segments(texts, rule.passage_words)
    )
    boundaries = join_document_attributes(
        docs,
        stage_with_metrics(_merge_overlapping_spans(segments.filter("NOT is_repeat"))),
        "inner",
    )
    ngram_dups = _find_duplicate_spans(
        boundaries.select("doc", "row.text", "ranges"),
        partial(_boundary_ngrams, rule.passage_words),
    )
    return _merge_overlapping_spans(
        sentence_dups.union(ngram_dups).union(
            segments.filter("is_repeat").drop("is_repeat")
        )
    )


def remove_repeated_spans(docs: DataFrame, rule: SpanRule = SpanRule()) -> DataFrame:
    """Return each row's `doc_id`, its `text` with the `repeated_spans` ranges removed, and `n_removed_chars`.

    The remaining text keeps its spelling and whitespace, and may be empty. Null, empty and short texts are
    unchanged. Duplicate rows count as one document and get the same result. Other columns are ignored.
    """
    deduped = _with_deduplicated_text(docs, rule)
    n_removed = F.coalesce(F.length("row.text") - F.length("remainder"), F.lit(0)).cast(
        "long"
    )
    return deduped.select(
        "row.doc_id",
        F.col("remainder").alias("text"),
        n_removed.alias("n_removed_chars"),
    )


def drop_repeated_spans(
    docs: DataFrame, rule: SpanRule = SpanRule(), length_column: str | None = None
) -> DataFrame:
    """Deduplicate text like `remove_repeated_spans`, but keep all columns and drop rows that become blank.

    If given, `length_column` is recomputed for the modified rows.
    """
    is_modified = F.col("ranges").isNotNull()
    row = F.col("row").withField("text", F.col("remainder"))
    if length_column:
        length = F.length("remainder").cast(docs.schema[length_column].dataType)
        row = row.withField(
            length_column,
            F.when(is_modified, length).otherwise(F.col("row")[length_column]),
        )
    deduped = _with_deduplicated_text(docs, rule).filter(
        ~is_modified | F.col("remainder").rlike(r"\S")
    )
    return deduped.select(row.alias("row")).select("row.*")


@staged_result
def _find_duplicate_spans(
    texts: DataFrame, spans_of: Callable[..., Spans]
) -> DataFrame:
    """Return the document and offsets of every span that duplicates an earlier one."""
    return (
        _flag_duplicate_spans(stage(_extract_hashed_spans(texts, spans_of)), "inner")
        .filter("is_repeat")
        .select("doc", "start", "stop")
    )


@staged_result
def _find_shared_segments(texts: DataFrame, width: int) -> DataFrame:
    """Return segments that share an anchor, with `varies` set if their text differs between occurrences."""
    segments = stage(
        _extract_hashed_spans(
            texts, partial(_anchored_segments, width), f"{SPAN_FIELDS}, anchor long"
        )
    )
    varies = (F.min("hash") != F.max("hash")) | (F.min("check") != F.max("check"))
    shared_anchors = (
        segments.groupBy("anchor")
        .agg(varies.alias("varies"), F.count("*").alias("n"))
        .filter("n > 1")
    )
    return join_salted(
        segments, stage(shared_anchors), ["anchor"], ["doc", "start"], key_size="n"
    ).drop("n")


@staged_result
def _find_duplicate_and_boundary_segments(shared: DataFrame) -> DataFrame:
    """Return the positions of segments that are full duplicates (`is_repeat`) or may share some of their n-grams.

    An n-gram's first occurrence is never in a duplicate segment, so those segments need no n-gram comparison.
    """
    return (
        _flag_duplicate_spans(shared, "left")
        .filter("is_repeat OR varies")
        .select("doc", "start", "stop", "is_repeat")
    )


def _flag_duplicate_spans(spans: DataFrame, how: str) -> DataFrame:
    """Add an `is_repeat` flag to staged spans. An inner join drops spans that occur only once."""
    position = F.struct("doc", "start")
    first_seen = (
        spans.groupBy("hash", "check")
        .agg(F.min(position).alias("first"), F.count("*").alias("n"))
        .filter("n > 1")
    )
    # The number of duplicate spans grows with the corpus, so they are never broadcast.
    joined = join_salted(
        spans, stage(first_seen), ["hash", "check"], ["doc", "start"], how, key_size="n"
    )
    return joined.withColumn(
        "is_repeat", F.coalesce(position != F.col("first"), F.lit(False))
    )


def _merge_overlapping_spans(spans: DataFrame) -> DataFrame:
    """Merge the spans of each `doc` into sorted, disjoint `ranges`."""
    grouped = spans.groupBy("doc").agg(
        F.collect_set(F.struct("start", "stop")).alias("spans")
    )
    ordered = grouped.selectExpr(
        "doc", "sort_array(spans.start) AS starts", "sort_array(spans.stop) AS stops"
    )
    # Spans may be nested. A gap occurs wherever the number of ended spans equals the number of started spans.
    starts = "filter(starts, (start, i) -> nvl(start > get(stops, i - 1), true))"
    stops = "filter(stops, (stop, i) -> nvl(stop < get(starts, i + 1), true))"
    ranges = f"CAST(arrays_zip({starts}, {stops}) AS array<struct<start: int, stop: int>>) AS ranges"
    return ordered.selectExpr("doc", ranges)


def _extract_hashed_spans(
    texts: DataFrame, spans_of: Callable[..., Spans], fields: str = SPAN_FIELDS
) -> DataFrame:
    """Apply `spans_of` to the columns after `doc` in each batch and return one row per span."""
    schema = StructType([texts.schema["doc"], *StructType.fromDDL(fields)])

    def extract_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        spans = spans_of(*batch.columns[1:])
        docs = batch["doc"].take(spans.pop("row"))
        return pa.record_batch({"doc": docs, **spans})

    return texts.mapInArrow(
        lambda batches: map(extract_batch, rebatch_by_text_bytes(batches)), schema
    )


def _sentence_spans(rule: SpanRule, texts: pa.Array) -> Spans:
    return _hash_spans(*rule.locate(texts))


def _anchored_segments(width: int, texts: pa.Array) -> Spans:
    words = TokenizedTexts(texts)
    word_starts, word_ends, anchors = find_anchored_segments(words, width)
    return _hash_spans(words, word_starts, word_ends) | {"anchor": anchors}


def _boundary_ngrams(width: int, texts: pa.Array, ranges: pa.Array) -> Spans:
    """Return a hashed span for every word n-gram contained in one of its text's ranges."""
    rows = np.repeat(np.arange(len(texts)), list_lengths(ranges))
    starts, stops = (field.to_numpy() for field in ranges.flatten().flatten())
    substrings = map(
        str.__getitem__,
        texts.to_numpy(zero_copy_only=False)[rows],
        map(slice, starts, stops),
    )
    words = TokenizedTexts(pa.array(substrings, pa.string()))
    spans = _hash_spans(words, *runs(words, width))
    offsets = starts[spans["row"]]
    return spans | {
        "row": rows[spans["row"]],
        "start": spans["start"] + offsets,
        "stop": spans["stop"] + offsets,
    }


def _hash_spans(
    words: TokenizedTexts, word_starts: np.ndarray, word_ends: np.ndarray
) -> Spans:
    """Return each span's row index, content hash and offsets."""
    digests = b"".join(
        map(xxhash.xxh3_128_digest, words.joined(word_starts, word_ends))
    )
    hashes = np.frombuffer(digests, np.int64)[::2]
    checks = np.frombuffer(digests, np.int32)[2::4]
    starts, stops = (
        offsets.astype(np.int32) for offsets in words.ranges(word_starts, word_ends)
    )
    return {
        "row": words.rows(word_starts),
        "hash": hashes,
        "check": checks,
        "start": starts,
        "stop": stops,
    }


def _is_sentence_end(words: TokenizedTexts) -> np.ndarray:
    """Return a mask of words ending in a CJK terminator, or in another terminator followed by optional closers."""
    last_byte = words.stops - 1
    is_closer = words.bytes_of(CLOSERS)
    is_ideographic = words.bytes_of(IDEOGRAPHIC_STOPS)[last_byte]
    closer_starts = np.flatnonzero(is_closer & ~np.append(False, is_closer)[:-1])
    words_with_closer = np.flatnonzero(is_closer[last_byte])
    before_closers = (
        closer_starts[
            np.searchsorted(closer_starts, last_byte[words_with_closer], "right") - 1
        ]
        - 1
    )
    last_byte[words_with_closer] = np.maximum(
        before_closers, words.starts[words_with_closer]
    )
    return is_ideographic | words.bytes_of(STOPS)[last_byte]


def _with_deduplicated_text(docs: DataFrame, rule: SpanRule) -> DataFrame:
    @F.arrow_udf("string")
    def remove_ranges_udf(texts: pa.Array, ranges: pa.Array) -> pa.Array:
        range_iter = iter(ranges.to_pylist())
        return map_slices(
            lambda chunk: pa.array(
                map(_remove_ranges, chunk.to_pylist(), range_iter), pa.string()
            ),
            texts,
        )

    joined = join_document_attributes(
        docs, stage_with_metrics(repeated_spans(docs, rule)), "left"
    )
    # Mark the UDF nondeterministic so a downstream filter on `remainder` does not make Catalyst evaluate it twice.
    return joined.withColumn(
        "remainder", remove_ranges_udf.asNondeterministic()("row.text", "ranges")
    )


def _remove_ranges(text: str | None, ranges: list[dict[str, int]] | None) -> str | None:
    if not ranges:
        return text
    parts, position = [], 0
    for span in ranges:
        parts.append(text[position : span["start"]])
        position = span["stop"]
    return "".join([*parts, text[position:]])
