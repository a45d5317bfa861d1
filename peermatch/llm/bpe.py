"""Byte-level BPE encoding and decoding, with merges ordered by a hierarchical-bitmap rank queue.

The symbols of a pre-token form a linked list. Each adjacent pair found in the vocabulary is queued in
the bucket for its rank, a bitmap tree locates the lowest non-empty bucket, and entries invalidated by
a neighbouring merge are skipped when dequeued. A pre-token of n bytes therefore takes O(n) queue
operations, compared with O(n^2) steps when rescanning for the best pair after each merge.
All uncached words in a batch share one list and one queue, so each bucket is merged in one vectorized step.
"""

from __future__ import annotations

import base64
from array import array
from collections.abc import Iterable, Iterator, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from peermatch.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    unflatten_bytes,
    flatten_bytes,
    list_lengths,
    map_slices,
    slices_by_bytes,
)
from peermatch.llm.word_cache import BATCH_BYTES, PACKED_ID, SPLIT_PATTERN, WordCache
from peermatch.session import broadcast_object

ROWS_DECODED_AT_ONCE = 512
BYTES_MERGED_AT_ONCE = 1024 * 1024
NO_RANK = -1


def load_ranks(path: str) -> dict[bytes, int]:
    """Read a rank file. Each line contains a base64-encoded token and its rank, which is also its token id."""
    lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in lines}


class BytePairCodec:
    """Column functions that convert between text and token ids using a fixed-size broadcast vocabulary."""

    def __init__(self, spark: SparkSession, ranks: Mapping[bytes, int]) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary needs a token for every byte")
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        self._words = broadcast_object(
            spark, WordCache(PairMerger(dict(ranks)).encode_words)
        )
        self._tokens = spark.sparkContext.broadcast(
            pa.array(
                map(tokens_by_rank.get, range(max(tokens_by_rank) + 1)), pa.binary()
            )
        )

    def encode(self, text: Column) -> Column:
        """Encode the full text as token ids, without special tokens. Null or empty text yields an empty array."""
        word_cache = self._words

        def encode_batch(texts: pa.Array) -> pa.Array:
            ids, lengths = word_cache.value.encode(texts)
            return to_list_array(ids.astype(np.int32), lengths)

        @F.arrow_udf("array<int>")
        def encode_texts(texts: pa.Array) -> pa.Array:
            return map_slices(encode_batch, texts, BATCH_BYTES)

        return encode_texts(text)

    def decode(self, ids: Column) -> Column:
        """Decode token ids to bytes. Null arrays, null ids and unknown ids decode to empty bytes."""
        vocab = self._tokens

        def decode_batch(id_lists: pa.Array) -> pa.Array:
            flat_ids = id_lists.flatten().fill_null(-1).to_numpy()
            data, offsets = flatten_bytes(
                vocab.value.take(
                    pa.array(
                        flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(vocab.value))
                    )
                )
            )
            return unflatten_bytes(
                data, offsets[lengths_to_offsets(list_lengths(id_lists))]
            )

        @F.arrow_udf("binary")
        def decode_ids(id_lists: pa.Array) -> pa.Array:
            starts = range(0, max(len(id_lists), 1), ROWS_DECODED_AT_ONCE)
            return pa.concat_arrays(
                [
                    decode_batch(id_lists[start : start + ROWS_DECODED_AT_ONCE])
                    for start in starts
                ]
            )

        return decode_ids(ids)


class RankQueue:
    """A bucket priority queue of positions, ordered by ascending rank.

    A three-level bitmap tracks non-empty buckets: a leaf word covers 64 ranks, a branch word covers
    64 leaves, and the root covers all branches.
    """

    def __init__(self, n_ranks: int) -> None:
        self._buckets: dict[int, array] = {}
        self._leaves = [0] * ((n_ranks >> 6) + 1)
        self._branches = [0] * ((n_ranks >> 12) + 1)
        self._root = 0

    def push(self, ranks: Iterable[int], positions: Iterable[int]) -> None:
        buckets = self._buckets
        for rank, position in zip(ranks, positions):
            if rank in buckets:
                buckets[rank].append(position)
            else:
                buckets[rank] = array("q", [position])
                self._leaves[rank >> 6] |= 1 << (rank & 63)
                self._branches[rank >> 12] |= 1 << (rank >> 6 & 63)
                self._root |= 1 << (rank >> 12)

    def drain(self) -> Iterator[tuple[int, array]]:
        """Pop and yield the lowest rank and its bucket until the queue is empty. Pushing during iteration is safe."""
        while self._root:
            branch = _lowest_set_bit(self._root)
            leaf = (branch << 6) + _lowest_set_bit(self._branches[branch])
            rank = (leaf << 6) + _lowest_set_bit(self._leaves[leaf])
            self._leaves[leaf] ^= 1 << (rank & 63)
            if not self._leaves[leaf]:
                self._branches[branch] ^= 1 << (leaf & 63)
                if not self._branches[branch]:
                    self._root ^= 1 << branch
            yield rank, self._buckets.pop(rank)


class PairMerger:
    """Apply a vocabulary's BPE merges, lowest rank first, breaking ties by leftmost position."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self._ranks = ranks
        # Sentinel that separates pre-tokens. It is above every valid rank, so it never merges.
        self._gap = max(ranks.values()) + 1
        self._byte_ranks = np.array([ranks[bytes([byte])] for byte in range(256)])
        pairs = sorted(
            (ranks[token[:split_at]] << 32 | ranks[token[split_at:]], rank)
            for token, rank in ranks.items()
            for split_at in range(1, len(token))
            if token[:split_at] in ranks and token[split_at:] in ranks
        )
        self._pair_keys, self._pair_ranks = np.array(
            [*pairs, (2**62, NO_RANK)]
        ).T.copy()

    def encode_words(self, words: list[bytes]) -> list[bytes]:
        """Return the packed token ids for each UTF-8 encoded word."""
        batch_slices = slices_by_bytes(
            pa.array(words, pa.binary()), BYTES_MERGED_AT_ONCE
        )
        return [
            ids
            for batch_slice in batch_slices
            for ids in self._encode_together(words[batch_slice])
        ]

    def _encode_together(self, words: list[bytes]) -> list[bytes]:
        pre_tokenize = regex.compile(SPLIT_PATTERN).findall
        pieces, word_offsets = [], [0]
        for word in words:
            pieces += pre_tokenize(word.decode(errors="surrogateescape"))
            word_offsets.append(len(pieces))
        pieces = [piece.encode(errors="surrogateescape") for piece in pieces]
        # A pre-token found in the vocabulary is emitted as one token, even if no merge sequence produces it.
        piece_ranks = np.array(
            [self._ranks.get(piece, NO_RANK) for piece in pieces], np.int64
        )
        for index in np.flatnonzero(piece_ranks != NO_RANK).tolist():
            pieces[index] = b"?"
        separator_pos = lengths_to_offsets(
            np.array([len(piece) + 1 for piece in pieces])
        )
        symbols = self._byte_ranks[
            np.frombuffer(b" ".join([b"", *pieces, b""]), np.uint8)
        ]
        symbols[separator_pos] = self._gap
        symbols[separator_pos[:-1][piece_ranks != NO_RANK] + 1] = piece_ranks[
            piece_ranks != NO_RANK
        ]
        self._merge(symbols, separator_pos)
        is_token = symbols != self._gap
        byte_offsets = (
            lengths_to_offsets(is_token)[separator_pos[word_offsets]]
            * PACKED_ID.itemsize
        )
        return unflatten_bytes(
            symbols[is_token].astype(PACKED_ID).view(np.uint8), byte_offsets
        ).to_pylist()

    def _rank_of(self, left: np.ndarray | int, right: np.ndarray | int) -> np.ndarray:
        keys = left << 32 | right
        indices = self._pair_keys.searchsorted(keys)
        return np.where(
            self._pair_keys[indices] == keys, self._pair_ranks[indices], NO_RANK
        )

    def _merge(self, symbols: np.ndarray, separator_pos: np.ndarray) -> None:
        """Merge pairs in place, replacing the left symbol with the merged token and the right with the sentinel."""
        positions = np.arange(len(symbols))
        next_pos, prev_pos = positions + 1, positions - 1
        # Current rank of the pair starting at each position. Queue entries with a different rank are stale.
        current_ranks = np.full(len(symbols), NO_RANK)
        queue = RankQueue(self._gap)

        def enqueue(starts: np.ndarray, ranks: np.ndarray) -> None:
            current_ranks[starts] = ranks
            mergeable = ranks != NO_RANK
            queue.push(ranks[mergeable].data, starts[mergeable].data)

        enqueue(positions[:-1], self._rank_of(symbols[:-1], symbols[1:]))
        for rank, bucket in queue.drain():
            candidates = np.frombuffer(bucket, np.int64)
            candidates = candidates[current_ranks[candidates] == rank]
            if not len(candidates):
                continue
            candidates.sort()
            starts = _drop_overlapping_pairs(candidates, next_pos)
            left_pos, removed_pos = prev_pos[starts], next_pos[starts]
            right_pos, left_symbols = next_pos[removed_pos], symbols[left_pos]
            adjacent = np.flatnonzero(right_pos[:-1] == starts[1:])
            left_pos[adjacent + 1], left_symbols[adjacent + 1] = starts[adjacent], rank
            left_ranks, right_ranks = self._rank_of(left_symbols, rank), self._rank_of(
                rank, symbols[right_pos]
            )
            preempts = (left_ranks < rank) & (left_ranks != NO_RANK) | (
                right_ranks < rank
            ) & (right_ranks != NO_RANK)
            if preempts.any():
                # If a merge creates a lower-rank pair, defer the later merges in the same pre-token.
                pre_token_ids = separator_pos.searchsorted(starts)
                n_prior_preemptions = np.cumsum(preempts) - preempts
                is_ready = (
                    n_prior_preemptions
                    == n_prior_preemptions[pre_token_ids.searchsorted(pre_token_ids)]
                )
                enqueue(candidates, current_ranks[candidates])
                starts, left_pos, removed_pos, right_pos, left_ranks, right_ranks = (
                    values[is_ready]
                    for values in (
                        starts,
                        left_pos,
                        removed_pos,
                        right_pos,
                        left_ranks,
                        right_ranks,
                    )
                )
            symbols[starts], symbols[removed_pos], current_ranks[removed_pos] = (
                rank,
                self._gap,
                NO_RANK,
            )
            next_pos[starts], prev_pos[right_pos] = right_pos, starts
            enqueue(starts, right_ranks)
            enqueue(left_pos, left_ranks)


def _lowest_set_bit(bits: int) -> int:
    return (bits & -bits).bit_length() - 1


def _drop_overlapping_pairs(starts: np.ndarray, next_pos: np.ndarray) -> np.ndarray:
    """Keep every other pair in each run of overlapping pairs (as in ``aaaa``), starting with the first."""
    overlaps = next_pos[starts[:-1]] == starts[1:]
    if not overlaps.any():
        return starts
    indices = np.arange(len(starts))
    run_starts = np.maximum.accumulate(np.where(np.append(False, overlaps), 0, indices))
    return starts[(indices - run_starts) % 2 == 0]
