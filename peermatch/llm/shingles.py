"""Build word shingle sets for documents and find the shingles shared between them.

Each shingle is represented by a 64-bit hash, called a token. There are about as many tokens as words, too many
to shuffle as individual rows, so they are shuffled in blocks: one row of arrays per batch and target partition.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from peermatch.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    flatten_lists,
    list_lengths,
    positions_within_runs,
    rebatch_by_text_bytes,
    configure_arrow_batch_size,
)
from peermatch.llm.documents import document_key
from peermatch.session import HOT_KEY_ROWS, broadcast_object

# Target number of tokens per task when counting them or regrouping them into sets.
TOKENS_PER_TASK = 1_000_000
# Maximum number of hot tokens (too frequent for one task) to broadcast. Any excess is counted like regular tokens.
MAX_HOT_TOKENS = 1_000_000
# Multiplicative hash, computed identically in Spark and numpy, that distributes evenly spaced ids across partitions.
MODULUS, MULTIPLIER = 2**31 - 1, 1_327_217_885


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct tokens concatenated into one array, and the token count per text.

    Texts are split on ASCII whitespace, and only A-Z are lowercased. A text with fewer than `width`
    words produces a single shingle of all its words, and a null or blank text produces none.
    """
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = word_lists.flatten().cast(pa.binary())
    is_word = pc.binary_length(words).to_numpy() > 0
    n_words = np.diff(
        lengths_to_offsets(is_word)[lengths_to_offsets(list_lengths(word_lists))]
    )
    encoded = words.dictionary_encode()
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, encoded.dictionary.to_pylist()), np.uint64
    )
    # Pad each text with `width` zeros so that a short text still fills one shingle.
    starts = lengths_to_offsets(n_words + width)
    padded = np.zeros(starts[-1] + width, np.uint64)
    padded[np.repeat(starts[:-1], n_words) + positions_within_runs(n_words)] = hashes[
        encoded.indices.to_numpy()[is_word]
    ]
    window_hashes = np.zeros(starts[-1], np.uint64)
    for i in range(width):
        window_hashes = (
            window_hashes ^ window_hashes >> 29
        ) * 0x9E3779B97F4A7C15 + padded[i : i + len(window_hashes)]
    sizes = np.maximum(n_words - width + 1, n_words > 0)
    tokens = window_hashes[
        np.repeat(starts[:-1], sizes) + positions_within_runs(sizes)
    ].view(np.int64)
    bounds = lengths_to_offsets(sizes)
    for start, stop in pairwise(bounds.tolist()):
        tokens[start:stop].sort()
    is_first = np.ones(len(tokens), bool)
    is_first[1:] = tokens[1:] != tokens[:-1]
    is_first[bounds[:-1][sizes > 0]] = True
    return tokens[is_first], np.diff(lengths_to_offsets(is_first)[bounds])


def set_digests(docs: DataFrame, width: int) -> DataFrame:
    """Return each row's `doc`, its shingle set `size`, and a 128-bit `digest` of the set (null if empty)."""

    def compute_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_bytes(batches):
            tokens, sizes = shingle_sets(batch["text"], width)
            token_sets = (
                tokens[start:stop]
                for start, stop in pairwise(lengths_to_offsets(sizes).tolist())
            )
            digests = pa.array(
                [xxhash.xxh3_128_digest(s) if len(s) else None for s in token_sets],
                pa.binary(),
            )
            yield pa.record_batch(
                {"doc": batch["doc"], "size": sizes, "digest": digests}
            )

    configure_arrow_batch_size(docs.sparkSession)
    texts = docs.select(document_key(), F.col("text").cast("string"))
    return texts.mapInArrow(
        compute_digests,
        StructType([texts.schema["doc"]]).add("size", "long").add("digest", "binary"),
    )


def map_shared_tokens(
    texts: DataFrame,
    sets: DataFrame,
    width: int,
    min_shared_ratio: float,
    func: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply `func` to batches of the `sets` that share at least `min_shared_ratio` of their tokens with other texts.

    Each set is passed with its shared `tokens`, rarest first, and their document frequencies in `counts`.
    `texts` has one `text` per unique `set_id`. `sets` lists a subset of those ids with their `size` and `n_rows`,
    the number of identical sets each represents. Running `func` as a separate step would double the Python workers.
    """
    spark = sets.sparkSession
    n_texts, n_tokens = sets.agg(
        F.sum("n_rows"), F.sum(F.col("n_rows") * F.col("size"))
    ).first()
    n_tasks = max(
        spark.sparkContext.defaultParallelism,
        math.ceil((n_tokens or 0) / TOKENS_PER_TASK),
    )
    hot_tokens = broadcast_object(spark, _find_hot_tokens(texts, width, n_texts or 0))

    def partition_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_bytes(batches):
            tokens, sizes = shingle_sets(batch["text"], width)
            set_ids = np.repeat(batch["set_id"].to_numpy(), sizes)
            # Hot token counts are already known, so partition their occurrences by set id to avoid skew.
            partition_ids = _hash_partition(
                np.where(hot_tokens.value.counts_of(tokens) > 0, set_ids, tokens),
                n_tasks,
            )
            yield _batch_by_partition(partition_ids, tokens=tokens, owners=set_ids)

    def count_tokens(blocks: pa.Table) -> pa.Table:
        tokens, set_ids = flatten_lists(blocks["tokens"]), flatten_lists(
            blocks["owners"]
        )
        _, inverse, counts = np.unique(tokens, return_inverse=True, return_counts=True)
        counts = np.maximum(counts[inverse], hot_tokens.value.counts_of(tokens))
        tokens, set_ids, counts = (
            column[counts > 1] for column in (tokens, set_ids, counts)
        )
        return pa.table(
            _batch_by_partition(
                _hash_partition(set_ids, n_tasks),
                tokens=tokens,
                owners=set_ids,
                counts=counts,
            )
        )

    def regroup_and_apply(local_sets: pa.Table, blocks: pa.Table) -> pa.Table:
        local_sets = local_sets.drop_columns("task").sort_by("set_id")
        tokens, set_ids, counts = (
            flatten_lists(blocks[name]) for name in ("tokens", "owners", "counts")
        )
        rows = pc.index_in(set_ids, local_sets["set_id"]).fill_null(-1).to_numpy()
        tokens, counts, rows = (column[rows >= 0] for column in (tokens, counts, rows))
        n_shared = np.bincount(rows, minlength=local_sets.num_rows)
        is_candidate = n_shared >= np.floor(
            min_shared_ratio * local_sets["size"].to_numpy()
        ).clip(min=1)
        tokens, counts, rows = (
            column[is_candidate[rows]] for column in (tokens, counts, rows)
        )
        order = np.lexsort((tokens, counts, rows))
        candidates = local_sets.filter(is_candidate).append_column(
            "tokens", to_list_array(tokens[order], n_shared[is_candidate])
        )
        return func(
            candidates.append_column(
                "counts", to_list_array(counts[order], n_shared[is_candidate])
            )
        )

    block_schema = "task int, tokens array<long>, owners array<long>"
    token_blocks = texts.select("set_id", F.col("text").cast("string")).mapInArrow(
        partition_tokens, block_schema
    )
    token_counts = (
        token_blocks.repartitionById(n_tasks, "task")
        .groupBy("task")
        .applyInArrow(count_tokens, f"{block_schema}, counts array<long>")
    )
    keyed_sets = sets.withColumn(
        "task",
        (F.pmod("set_id", F.lit(MODULUS)) * MULTIPLIER % MODULUS % n_tasks).cast("int"),
    )
    keyed_sets, token_counts = (
        df.repartitionById(n_tasks, "task").groupBy("task")
        for df in (keyed_sets, token_counts)
    )
    return keyed_sets.cogroup(token_counts).applyInArrow(regroup_and_apply, schema)


class _HotTokens:
    def __init__(self, table: pa.Table | None = None) -> None:
        columns = (
            table.sort_by("token").columns if table else [pa.array([], pa.int64())] * 2
        )
        self._tokens, self._counts = (column.to_numpy() for column in columns)

    def counts_of(self, tokens: np.ndarray) -> np.ndarray | int:
        """Return each token's count, or 0 if it is not a hot token."""
        if not len(self._tokens):
            return 0
        indices = np.searchsorted(self._tokens, tokens) % len(self._tokens)
        return np.where(self._tokens[indices] == tokens, self._counts[indices], 0)


def _find_hot_tokens(texts: DataFrame, width: int, n_texts: int) -> _HotTokens:
    """Find tokens that occur in too many texts for one task. Only per-batch counts above 1 are summed."""
    threshold = HOT_KEY_ROWS.of(texts.sparkSession)
    if n_texts <= threshold:
        return _HotTokens()

    def count_per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_bytes(batches):
            tokens, counts = np.unique(
                shingle_sets(batch["text"], width)[0], return_counts=True
            )
            yield pa.record_batch(
                {"token": tokens[counts > 1], "n": counts[counts > 1]}
            )

    totals = (
        texts.select("text")
        .mapInArrow(count_per_batch, "token long, n long")
        .groupBy("token")
        .agg(F.sum("n").alias("n"))
    )
    return _HotTokens(
        totals.filter(F.col("n") > threshold)
        .orderBy(F.desc("n"), "token")
        .limit(MAX_HOT_TOKENS)
        .toArrow()
    )


def _hash_partition(keys: np.ndarray, n_tasks: int) -> np.ndarray:
    # Cast to the narrowest dtype so that numpy uses radix sort.
    return (keys % MODULUS * MULTIPLIER % MODULUS % n_tasks).astype(
        np.min_scalar_type(n_tasks)
    )


def _batch_by_partition(
    partition_ids: np.ndarray, **columns: np.ndarray
) -> pa.RecordBatch:
    order = np.argsort(partition_ids, kind="stable")
    lengths = np.bincount(partition_ids)
    nonempty_ids = np.flatnonzero(lengths)
    list_columns = {
        name: to_list_array(values[order], lengths[nonempty_ids])
        for name, values in columns.items()
    }
    return pa.record_batch({"task": nonempty_ids.astype(np.int32), **list_columns})
