"""Task-level kernels of the similarity join: generate candidate pairs per tile and compute their metrics."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

from peermatch.operators.blocks import Vectors, ranges
from peermatch.operators.tiles import MEMBER, VISITOR

# Below this many candidates per attempt, brute-force comparison is cheaper than building bitmaps.
BRUTE_FORCE_THRESHOLD = 48
INDEXED_POSITIONS = 48
# A tile's build-side rows are indexed in chunks of this size to bound the bitmap width.
INDEXED_RESIDENTS = 5120
# Scores compared per vectorized step; small enough to fit in the CPU cache.
SCORES_PER_STEP = 1 << 17
PAIRS_PER_BATCH = 1 << 18

RowPairs = tuple[np.ndarray, np.ndarray]


def get_search_radius(cap: float) -> float:
    """Return the cap plus a floating-point tolerance, to include differences that round down to it."""
    return cap * (1 + 1e-9)


def generate_candidate_pairs(
    vectors: Vectors,
    roles: np.ndarray,
    edges: np.ndarray,
    cap: float,
    max_violations: int,
) -> Iterator[RowPairs]:
    """Yield row indices of candidate pairs that may exceed the cap at no more than `max_violations` positions.

    Each tile must list its build-side rows (members and hosts) first. A visitor probes all of them,
    while a member probes only those that precede it.
    """
    starts, sizes = edges[:-1], np.diff(edges)
    build_sizes = np.add.reduceat(roles != VISITOR, starts, dtype=np.int64)
    row_indices = np.arange(len(roles))
    tile_offsets = np.repeat(starts, sizes)
    n_candidates = np.select(
        [roles == MEMBER, roles == VISITOR],
        [row_indices - tile_offsets, np.repeat(build_sizes, sizes)],
    )
    use_index = np.add.reduceat(n_candidates, starts) > BRUTE_FORCE_THRESHOLD * sizes

    n_brute_force = np.where(np.repeat(use_index, sizes), 0, n_candidates)
    yield np.repeat(row_indices, n_brute_force), ranges(tile_offsets, n_brute_force)
    for start, size, build_size in zip(
        starts[use_index], sizes[use_index], build_sizes[use_index]
    ):
        tile = slice(start, start + size)
        scores = vectors.matrix(
            tile, min(vectors.lengths[tile].max(), INDEXED_POSITIONS)
        )
        for offset in range(0, build_size, INDEXED_RESIDENTS):
            n_indexed = min(INDEXED_RESIDENTS, build_size - offset)
            n_chunk_candidates = (n_candidates[tile][offset:] - offset).clip(
                0, n_indexed
            )
            for probe_rows, build_rows in _decode_bitmap_pairs(
                *_build_candidate_bitmaps(
                    scores[offset:],
                    n_indexed,
                    n_chunk_candidates,
                    get_search_radius(cap),
                    max_violations,
                )
            ):
                yield probe_rows + start + offset, build_rows + start + offset


def _build_candidate_bitmaps(
    scores: np.ndarray,
    n_indexed: int,
    n_candidates: np.ndarray,
    radius: float,
    max_violations: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return probe row indices and a candidate bitmap for each. Missing scores count as in range.

    When sorted by one position, the indexed rows within `radius` of a score form a contiguous range,
    whose bitmap is the XOR of two prefix bitmaps. This tests 64 pairs per instruction.
    """
    probe_rows = np.flatnonzero(n_candidates)
    # candidates[k] holds the candidates that have been out of range at no more than k positions.
    candidates = np.repeat(
        _build_prefix_bitmaps(np.arange(n_indexed))[None, n_candidates[probe_rows]],
        max_violations + 1,
        axis=0,
    )
    for column in scores.T:
        order = np.argsort(column[:n_indexed])
        sorted_scores = column[order]
        prefixes = _build_prefix_bitmaps(order)
        probe_scores = column[probe_rows]
        in_range = prefixes[
            np.searchsorted(sorted_scores, probe_scores + radius, "right")
        ]
        in_range ^= prefixes[
            np.searchsorted(sorted_scores, probe_scores - radius, "left")
        ]
        in_range |= ~prefixes[np.count_nonzero(~np.isnan(sorted_scores))]
        in_range[np.isnan(probe_scores)] = prefixes[-1]
        candidates[1:] = candidates[1:] & in_range | candidates[:-1]
        candidates[0] &= in_range
        has_candidates = candidates[-1].any(axis=1)
        if 2 * np.count_nonzero(has_candidates) < len(probe_rows):
            probe_rows = probe_rows[has_candidates]
            candidates = candidates[:, has_candidates]
    return probe_rows, candidates[-1]


def _build_prefix_bitmaps(order: np.ndarray) -> np.ndarray:
    """Build bitmaps in which row k has a bit set for each of the first k indices in `order`."""
    bits = np.zeros((len(order) + 1, (len(order) + 63) // 64), "<u8")
    bits[np.arange(1, len(order) + 1), order // 64] = np.uint64(1) << (
        order % 64
    ).astype(np.uint64)
    return np.bitwise_or.accumulate(bits, out=bits)


def _decode_bitmap_pairs(
    probe_rows: np.ndarray, bitmaps: np.ndarray
) -> Iterator[RowPairs]:
    rows, words = np.nonzero(bitmaps)
    batch_size = PAIRS_PER_BATCH // 8
    for start in range(0, len(rows), batch_size):
        batch_rows = rows[start : start + batch_size]
        batch_words = words[start : start + batch_size]
        set_bits = np.flatnonzero(
            np.unpackbits(
                bitmaps[batch_rows, batch_words].view(np.uint8), bitorder="little"
            ).view(bool)
        )
        yield probe_rows[batch_rows[set_bits >> 6]], batch_words[set_bits >> 6] * 64 + (
            set_bits & 63
        )


def compute_pair_metrics(
    vectors: Vectors,
    a: np.ndarray,
    b: np.ndarray,
    cap: float,
    weighting: Sequence[Vectors] = (),
) -> dict[str, np.ndarray]:
    """Compute pair metrics over the length of vector a. Vector b is zero-padded, and NaNs are skipped."""
    int_metrics = {
        name: np.zeros(len(a), np.int32)
        for name in ("n_shared", "n_wide", "widest_position")
    }
    float_metrics = {name: np.zeros(len(a)) for name in ("max_diff", "distance")}
    lengths = vectors.lengths[a]
    for length in np.flatnonzero(np.bincount(lengths)[1:]) + 1:
        pair_indices = np.flatnonzero(lengths == length)
        for batch in np.array_split(
            pair_indices,
            min(len(pair_indices), len(pair_indices) * length // SCORES_PER_STEP + 1),
        ):
            with np.errstate(over="ignore"):
                diffs = np.abs(
                    vectors.matrix(a[batch], length)
                    - vectors.matrix(b[batch], length, fill=0.0)
                )
                diffs = np.ascontiguousarray(diffs.T)
                is_missing = np.isnan(diffs)
                diffs[is_missing] = 0.0
                terms = diffs
                if weighting:
                    units, weights = (
                        factor.matrix(a[batch], length).T for factor in weighting
                    )
                    terms = (
                        diffs
                        * units
                        * np.sqrt(
                            weights
                            / weights.sum(axis=0, where=~is_missing, initial=1e-300)
                        )
                    )
                # Sum position by position; numpy's sum would use a different floating-point addition order.
                float_metrics["distance"][batch] = np.sqrt(
                    sum(term * term for term in terms)
                )
            exceeds_cap = diffs > cap
            float_metrics["max_diff"][batch] = diffs.max(axis=0)
            int_metrics["n_shared"][batch] = length - is_missing.sum(
                axis=0, dtype=np.int32
            )
            int_metrics["n_wide"][batch] = exceeds_cap.sum(axis=0, dtype=np.int32)
            has_violation = exceeds_cap.any(axis=0)
            int_metrics["widest_position"][batch[has_violation]] = diffs[
                :, has_violation
            ].argmax(axis=0)
    return int_metrics | float_metrics
