"""Best-fit packing of tokenized documents into training sequences, planned from a length histogram.

Only documents longer than a sequence are split (Ding et al. 2024). Best-fit-decreasing then needs
only the number of pieces of each length, so the plan is computed from that histogram and its size
depends only on the sequence length (Krell et al. 2021). Each piece is assigned a slot by joining
with the plan on its length and its rank among pieces of that length.
"""

from __future__ import annotations

import json
from bisect import bisect_left, insort
from collections.abc import Iterator, Mapping
from functools import partial
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from peermatch.llm.arrays import (
    lengths_to_offsets,
    unflatten_bytes,
    positions_within_runs,
    rebatch_by_text_bytes,
    configure_arrow_batch_size,
)
from peermatch.llm.word_cache import BATCH_BYTES, PACKED_ID, WordCache
from peermatch.operators.joins import join_lookup, hash_slice_id
from peermatch.session import HOT_KEY_ROWS, broadcast_object, parallelism
from peermatch.storage.scratch import stage

PIECE_FIELDS = "piece int, start long, length long, token_ids binary"
ENCODE_BATCH_WORDS = 4096


class Slots(NamedTuple):
    """Assigns `n_pieces` same-length pieces, starting at `first_rank`, to consecutive sequences, `per_sequence` each."""

    length: int
    first_rank: int
    n_pieces: int
    first_sequence: int
    per_sequence: int
    first_offset: int


def tokenize_and_split(
    docs: DataFrame, tokenizer_path: str, capacity: int, separator_id: int
) -> DataFrame:
    """Tokenize each `text`, append the separator, and split into pieces of `capacity` tokens, remainder first.

    Returns `doc_id`, `piece`, `start`, `length` and `token_ids` (packed as little-endian 32-bit integers).
    `tokenizer_path` must be a byte-level BPE file from the tokenizers library. Special token strings in the
    input are encoded as ordinary text. Each row is a separate document regardless of its ID, and null or
    empty text yields only the separator. Other columns are ignored.
    """
    if capacity < 1:
        raise ValueError("the capacity must be positive")
    configure_arrow_batch_size(docs.sparkSession)
    word_cache = broadcast_object(
        docs.sparkSession,
        WordCache(partial(_encode_words, _load_tokenizer(tokenizer_path))),
    )

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_bytes(batches, BATCH_BYTES):
            token_ids, n_tokens = word_cache.value.encode(batch["text"])
            token_ids = np.insert(token_ids, np.cumsum(n_tokens), separator_id)
            n_pieces = n_tokens // capacity + 1
            row_idx = np.repeat(np.arange(len(n_tokens)), n_pieces)
            piece_idx = positions_within_runs(n_pieces)
            first_length = (n_tokens % capacity + 1).astype(np.int64)[row_idx]
            length = np.where(piece_idx == 0, first_length, capacity)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_idx),
                    "piece": piece_idx.astype(np.int32),
                    "start": first_length + piece_idx * capacity - length,
                    "length": length,
                    "token_ids": unflatten_bytes(
                        token_ids.view(np.uint8),
                        lengths_to_offsets(length) * PACKED_ID.itemsize,
                    ),
                }
            )

    texts = docs.select("doc_id", F.col("text").cast("string"))
    return texts.mapInArrow(
        tokenize_partition,
        StructType([texts.schema["doc_id"], *StructType.fromDDL(PIECE_FIELDS)]),
    )


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a `sequence_id` and an `offset` within that sequence, overwriting those columns if present.

    Pieces must have `doc_id`, `piece` and a `length` from 1 to `capacity`; any other length raises ValueError.
    Sequences are numbered from 0 and have no gaps. Pieces of equal length are assigned slots in an order
    determined by their IDs, and each duplicate piece gets its own slot.
    """
    spark = pieces.sparkSession
    pieces = stage(pieces.drop("sequence_id", "offset"))
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(pieces.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )
    plan = _create_dataframe(spark, plan_best_fit(histogram, capacity), Slots._fields)
    slot_idx = F.col("rank") - F.col("first_rank")
    pieces_with_plan = _rank_within_length(pieces, histogram).join(
        F.broadcast(plan), "length"
    )
    return pieces_with_plan.filter(
        (slot_idx >= 0) & (slot_idx < F.col("n_pieces"))
    ).select(
        "row.*",
        F.expr("first_sequence + (rank - first_rank) div per_sequence").alias(
            "sequence_id"
        ),
        (
            F.col("first_offset") + slot_idx % F.col("per_sequence") * F.col("length")
        ).alias("offset"),
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return each `sequence_id` with its `token_ids`, plus its pieces' `doc_ids` and `offsets` for attention masks."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "token_ids"))
    ).alias("pieces")
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.token_ids", F.lit(b""), lambda acc, x: F.concat(acc, x)
            ).alias("token_ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def plan_best_fit(histogram: Mapping[int, int], capacity: int) -> list[Slots]:
    """Compute a best-fit-decreasing plan from a length histogram, operating on runs of identically packed sequences.

    Each length adds at most two runs, and a run contains at most sqrt(2 * capacity) distinct lengths, so
    the plan size is bounded regardless of the number of pieces.
    """
    plan: list[Slots] = []
    runs_by_free_space: dict[int, list[range]] = {}
    sorted_free_spaces: list[int] = []
    n_sequences = 0

    def add_open_run(free_space: int, sequences: range) -> None:
        if free_space and sequences:
            if free_space not in runs_by_free_space:
                insort(sorted_free_spaces, free_space)
            runs_by_free_space.setdefault(free_space, []).append(sequences)

    for length, count in sorted(histogram.items(), reverse=True):
        rank = 0
        while rank < count:
            best_fit_idx = bisect_left(sorted_free_spaces, length)
            if best_fit_idx < len(sorted_free_spaces):
                free_space = sorted_free_spaces[best_fit_idx]
                sequences = runs_by_free_space[free_space].pop()
                if not runs_by_free_space[free_space]:
                    del runs_by_free_space[free_space], sorted_free_spaces[best_fit_idx]
            else:
                n_new = -(-(count - rank) // (capacity // length))
                free_space, sequences = capacity, range(
                    n_sequences, n_sequences + n_new
                )
                n_sequences += n_new
            per_sequence = free_space // length
            n_pieces = min(count - rank, per_sequence * len(sequences))
            plan.append(
                Slots(
                    length,
                    rank,
                    n_pieces,
                    sequences.start,
                    per_sequence,
                    capacity - free_space,
                )
            )
            rank += n_pieces
            n_filled, remainder = divmod(n_pieces, per_sequence)
            n_used = n_filled + bool(remainder)
            add_open_run(free_space - per_sequence * length, sequences[:n_filled])
            add_open_run(free_space - remainder * length, sequences[n_filled:n_used])
            add_open_run(free_space, sequences[n_used:])
    return plan


def _rank_within_length(pieces: DataFrame, histogram: Mapping[int, int]) -> DataFrame:
    """Return each piece as a `row` struct, with its `length` and zero-based `rank` among pieces of that length.

    To avoid skew, frequent lengths are salted into slices that are ranked separately, then offset by the
    row count of the preceding slices.
    """
    spark = pieces.sparkSession
    rows_per_slice = min(
        HOT_KEY_ROWS.of(spark), sum(histogram.values()) // (4 * parallelism(spark)) + 1
    )
    slices_per_length = [
        (length, -(-count // rows_per_slice)) for length, count in histogram.items()
    ]
    salted = (
        pieces.select(F.struct("*").alias("row"), "length")
        .join(
            F.broadcast(
                _create_dataframe(spark, slices_per_length, ("length", "n_slices"))
            ),
            "length",
        )
        .select(
            "row",
            "length",
            hash_slice_id(["row.doc_id", "row.piece"], F.col("n_slices")).alias(
                "slice"
            ),
        )
    )
    running_count = F.sum("count").over(Window.partitionBy("length").orderBy("slice"))
    slice_offsets = (
        salted.groupBy("length", "slice")
        .count()
        .withColumn("before", running_count - F.col("count"))
    )
    pieces_with_offsets = join_lookup(
        salted, slice_offsets, ["length", "slice"], ["row.doc_id"], key_size="count"
    )
    row_number = F.row_number().over(
        Window.partitionBy("length", "slice").orderBy("row.doc_id", "row.piece")
    )
    return pieces_with_offsets.select(
        "row", "length", (F.col("before") + row_number - 1).alias("rank")
    )


def _create_dataframe(
    spark: SparkSession, rows: list[tuple[int, ...]], column_names: tuple[str, ...]
) -> DataFrame:
    columns = np.array(rows, np.int64).reshape(-1, len(column_names)).T
    return spark.createDataFrame(pa.table(list(columns), names=column_names))


def _load_tokenizer(path: str) -> Tokenizer:
    config = json.loads(Path(path).read_text(encoding="utf-8"))
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_plain_byte_level = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
    )
    if config["normalizer"] or not is_plain_byte_level:
        raise ValueError(f"{path} is not a plain byte-level tokenizer")
    overrides = {
        "added_tokens": [],
        "truncation": None,
        "padding": None,
        "post_processor": None,
    }
    return Tokenizer.from_str(json.dumps(config | overrides))


def _encode_words(tokenizer: Tokenizer, words: list[bytes]) -> list[bytes]:
    packed_ids = []
    for start in range(0, len(words), ENCODE_BATCH_WORDS):
        batch = [
            word.decode(errors="replace")
            for word in words[start : start + ENCODE_BATCH_WORDS]
        ]
        encoding = tokenizer.encode(
            batch, is_pretokenized=True, add_special_tokens=False
        )
        byte_offsets = (
            lengths_to_offsets(np.bincount(encoding.word_ids, minlength=len(batch)))
            * PACKED_ID.itemsize
        )
        packed_ids += unflatten_bytes(
            np.array(encoding.ids, PACKED_ID).view(np.uint8), byte_offsets
        ).to_pylist()
    return packed_ids
