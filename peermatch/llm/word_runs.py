"""Word n-grams, ignoring punctuation, and the anchor hashes used as keys to match identical ones.

An n-gram's anchor is the minimum hash of the shorter shingles it contains (winnowing). It depends only on those words,
so identical n-grams have the same anchor. Consecutive n-grams usually share an anchor and are merged into one segment.
"""

from __future__ import annotations

import numpy as np
import xxhash

from peermatch.llm.arrays import positions_within_runs
from peermatch.llm.words import TokenizedTexts, hash_words

# Shorter anchors produce fewer segments but more false-positive candidates. The length does not affect results.
ANCHOR_WORDS = 20
ANCHOR_WEIGHTS = np.cumprod(np.full(ANCHOR_WORDS, 0x9E3779B97F4A7C15, np.uint64))


def runs(words: TokenizedTexts, ngram_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start (inclusive) and end (exclusive) word index of each n-gram."""
    counts = np.maximum(np.diff(words.bounds) - ngram_size + 1, 0)
    starts = np.repeat(words.bounds[:-1], counts) + positions_within_runs(counts)
    return starts, starts + ngram_size


def find_anchored_segments(
    words: TokenizedTexts, ngram_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each segment's bounds, as in `runs`, and its anchor. Every n-gram belongs to exactly one segment."""
    if len(words) < ngram_size:
        return (np.empty(0, np.int64),) * 3
    weights = ANCHOR_WEIGHTS[:ngram_size]
    shingle_hashes = np.correlate(
        hash_words(words.values, xxhash.xxh3_64_intdigest), weights
    ).view(np.int64)
    anchors = _sliding_min(shingle_hashes, ngram_size - len(weights) + 1)
    # Start a segment at each text boundary, when a smaller hash enters the window, and when the current minimum leaves it.
    is_boundary = np.zeros(len(words) + 1, bool)
    is_boundary[1 : len(anchors)] = (anchors[1:] < anchors[:-1]) | (
        shingle_hashes[: len(anchors) - 1] == anchors[:-1]
    )
    is_boundary[words.bounds] = True
    bounds = np.flatnonzero(is_boundary)
    starts = bounds[:-1]
    ends = np.minimum(bounds[1:] - 1 + ngram_size, words.bounds[words.rows(starts) + 1])
    has_ngram = ends - starts >= ngram_size
    return starts[has_ngram], ends[has_ngram], anchors[starts[has_ngram]]


def _sliding_min(values: np.ndarray, window_size: int) -> np.ndarray:
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = np.minimum(values[:-step], values[step:])
        current_size = current_size + step
    return values
