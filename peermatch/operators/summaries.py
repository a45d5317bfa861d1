"""Count, rank and cluster matches within each tile of the similarity join, to avoid emitting every pair.

Users with identical score vectors form an equivalence class and are compared once per tile. A tile's output
is linear in its row count, except for matches of users whose retakes can span several tiles: these are
emitted with user ids so that they can be deduplicated before counting.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peermatch.functions.numbers import RANK_DECIMALS
from peermatch.functions.vectors import similarity
from peermatch.operators.attempts import PERSON_KEY, TEST_KEY
from peermatch.operators.blocks import dense_ranks, ranges, find_component_roots
from peermatch.operators.joins import join_lookup
from peermatch.operators.pairs import ClosePairs, TileAggregator, summarise_close_pairs
from peermatch.operators.tiles import MEMBER
from peermatch.rules import Rules
from peermatch.session import TILE_ROWS

TEST_SCHEMA = "tenant_id string, test_id string"
# Integer similarity bands, from 0 through 100.
N_BANDS = 101
# A user's attempts stay co-located if they take up at most this fraction of one side of a tile.
WHOLE_PERSON_FRACTION = 1 / 8


def count_matches_per_tile(qualified: DataFrame, rules: Rules) -> DataFrame:
    """Return `n_matches` and the highest `similarity` for each matched attempt, per tile.

    A similar user counts towards only one of a user's attempts. If retakes span several tiles, because of
    grid partitioning or because there are too many, each match is emitted separately with its `partner`.

    A row represents `n_copies` identical attempts under one `row_key`. The edges from each user to
    `connected_to` form the same connected components as the full set of matches.
    """
    attempt_cols = [*PERSON_KEY, "row_key", "n_copies"]

    def count_matches(
        close_pairs: ClosePairs, rows: pa.Table, tile_offsets: np.ndarray
    ) -> Iterator[dict]:
        classes = _EquivalenceClasses(rows, tile_offsets)
        n_matches = np.zeros(classes.n, np.int64)
        max_sims = np.zeros(classes.n)
        roots = np.arange(classes.n)
        seen_pairs = _PartnerBitmaps(classes)
        is_scattered = rows["is_scattered"].to_numpy()[classes.first_row]
        for a, b, _, sims in classes.close_classes(close_pairs, rules):
            is_match, needs_ids = (
                sims > rules.min_similarity,
                is_scattered[a] | is_scattered[b],
            )
            emit_idx = np.flatnonzero(is_match & needs_ids)
            pair_idx, *pair_rows = classes.row_pairs(a[emit_idx], b[emit_idx])
            metrics = {
                "n_matches": np.ones(len(pair_idx), np.int64),
                "similarity": sims[emit_idx][pair_idx],
            }
            for user_rows, partner_rows in (pair_rows, pair_rows[::-1]):
                partner_cols = dict.fromkeys(
                    ["partner", "connected_to"], rows["user_id"].take(partner_rows)
                )
                yield _take_rows(rows, user_rows, attempt_cols) | partner_cols | metrics
            a, b, sims = (column[is_match & ~needs_ids] for column in (a, b, sims))
            is_first = seen_pairs.record(a, b)
            np.add.at(n_matches, a, is_first * (classes.size[b] - (a == b)))
            np.add.at(n_matches, b, (is_first & (a != b)) * classes.size[a])
            np.maximum.at(max_sims, a, sims)
            np.maximum.at(max_sims, b, sims)
            merge_idx = np.flatnonzero(roots[a] != roots[b])
            roots_a = roots[a[merge_idx]]
            roots_b = roots[b[merge_idx]]
            roots = find_component_roots(
                classes.n, np.append(roots_a, roots_b), np.append(roots_b, roots_a)
            )[roots]
        user_rows = np.flatnonzero(max_sims[classes.of_row])
        class_ids = classes.of_row[user_rows]
        yield _take_rows(rows, user_rows, attempt_cols) | {
            "partner": pa.nulls(len(user_rows), pa.string()),
            "connected_to": rows["user_id"].take(classes.first_row[roots[class_ids]]),
            "n_matches": n_matches[class_ids],
            "similarity": max_sims[class_ids],
        }

    schema = f"""{TEST_SCHEMA}, user_id string, row_key string, n_copies bigint,
        partner string, connected_to string, n_matches bigint, similarity double"""
    aggregator = TileAggregator(
        count_matches,
        schema,
        ["has_retakes", "is_scattered", "row_key"],
        whole_people=True,
    )
    return summarise_close_pairs(_with_retake_flags(qualified), aggregator, rules)


def deduplicate_partners(match_counts: DataFrame) -> DataFrame:
    """Deduplicate `count_matches_per_tile` output by partner, so `n_similar` sums to each user's distinct matches."""
    n_similar = (
        F.when(F.isnull("partner"), F.sum("n_matches")).otherwise(1).alias("n_similar")
    )
    return match_counts.groupBy(*PERSON_KEY, "partner").agg(
        n_similar, F.max("similarity").alias("similarity")
    )


def count_pairs_per_band(qualified: DataFrame, rules: Rules) -> DataFrame:
    """Count close attempt pairs as `n_pairs`, per tile and integer similarity `band`."""

    def count_pairs(
        close_pairs: ClosePairs, rows: pa.Table, tile_offsets: np.ndarray
    ) -> Iterator[dict]:
        classes = _EquivalenceClasses(rows, tile_offsets)
        n_copies = rows["n_copies"].to_numpy()
        n_attempts = classes.totals(n_copies)
        n_intra_class = (n_attempts**2 - classes.totals(n_copies**2)) // 2
        totals = np.zeros((len(tile_offsets) - 1) * N_BANDS, np.int64)
        for a, b, _, sims in classes.close_classes(close_pairs, rules):
            band = sims.round(RANK_DECIMALS).astype(np.int64)
            n_pairs = np.where(a == b, n_intra_class[a], n_attempts[a] * n_attempts[b])
            np.add.at(totals, classes.tile[a] * N_BANDS + band, n_pairs)
        tile, band = np.divmod(np.flatnonzero(totals), N_BANDS)
        yield _take_rows(rows, tile_offsets[tile], [*TEST_KEY, "is_percent"]) | {
            "band": band,
            "n_pairs": totals[totals > 0],
        }

    schema = f"{TEST_SCHEMA}, is_percent boolean, band int, n_pairs bigint"
    return summarise_close_pairs(
        qualified, TileAggregator(count_pairs, schema, ["is_percent"]), rules
    )


def find_top_candidates(qualified: DataFrame, k: int, rules: Rules) -> DataFrame:
    """Return each user's top `k` or `k` + 1 matches per tile, as `similar_user_id` and `similarity`."""

    def rank_candidates(
        close_pairs: ClosePairs, rows: pa.Table, tile_offsets: np.ndarray
    ) -> Iterator[dict]:
        classes = _EquivalenceClasses(rows, tile_offsets)
        # Keep k + 1 candidates per class, since one of them may be a self-match.
        class_ids, partner_rows, top_sims = (
            np.empty(0, np.int64),
            np.empty(0, np.int64),
            np.empty(0),
        )
        thresholds = np.zeros(classes.n)
        for src, dst, sims in classes.directed_matches(close_pairs, rules):
            candidates = np.flatnonzero(sims.round(RANK_DECIMALS) >= thresholds[src])
            pair_idx, member_rows = classes.members(dst[candidates], limit=k + 1)
            class_ids = np.append(class_ids, src[candidates][pair_idx])
            top_sims = np.append(top_sims, sims[candidates][pair_idx])
            partner_rows = np.append(partner_rows, member_rows)
            top_idx = _top_n_indices_per_group(
                1, class_ids * len(rows) + classes.users[partner_rows], -top_sims
            )
            top_idx = top_idx[
                _top_n_indices_per_group(
                    k + 1,
                    class_ids[top_idx],
                    -top_sims[top_idx].round(RANK_DECIMALS),
                    classes.users[partner_rows[top_idx]],
                )
            ]
            class_ids, partner_rows, top_sims = (
                class_ids[top_idx],
                partner_rows[top_idx],
                top_sims[top_idx],
            )
            cutoff_idx = (
                np.flatnonzero(class_ids[k:] == class_ids[: len(class_ids[k:])]) + k
            )
            thresholds[class_ids[cutoff_idx]] = top_sims[cutoff_idx].round(
                RANK_DECIMALS
            )
        match_idx, user_rows = classes.members(class_ids)
        match_idx, user_rows = (
            column[user_rows != partner_rows[match_idx]]
            for column in (match_idx, user_rows)
        )
        match_cols = {
            "similar_user_id": rows["user_id"].take(partner_rows[match_idx]),
            "similarity": top_sims[match_idx],
        }
        yield _take_rows(rows, user_rows, PERSON_KEY) | match_cols

    schema = f"{TEST_SCHEMA}, user_id string, similar_user_id string, similarity double"
    return summarise_close_pairs(
        qualified, TileAggregator(rank_candidates, schema), rules
    )


def count_matches_per_setting(
    qualified: DataFrame, settings: Sequence[tuple[float, float, int]], rules: Rules
) -> DataFrame:
    """Count matching attempt pairs per tile, with one ``attempts<i>`` column for each setting i.

    A setting is a tuple of (maximum score difference, similarity threshold, minimum `min_dims`).
    Pairs involving retakes are emitted individually, with `user_a` and `user_b`. The maximum score
    difference in `rules` must be at least that of every setting.
    """
    diff_caps, sim_thresholds, required_dims = (
        np.array(values)[:, None] for values in zip(*settings)
    )
    count_cols = [f"attempts{number}" for number in range(len(settings))]

    def count_matches(
        close_pairs: ClosePairs, rows: pa.Table, tile_offsets: np.ndarray
    ) -> Iterator[dict]:
        classes = _EquivalenceClasses(rows, tile_offsets)
        n_copies, min_dims = (
            rows[name].to_numpy()[classes.first_row]
            for name in ("n_copies", "min_dims")
        )
        totals = np.zeros((len(count_cols), len(tile_offsets) - 1), np.int64)
        for a, b, max_diff, sims in classes.close_classes(close_pairs, rules):
            is_match = (
                (max_diff <= diff_caps)
                & (sims > sim_thresholds)
                & (min_dims[a] >= required_dims)
            )
            has_retakes = classes.has_retakes[a] | classes.has_retakes[b]
            n_pairs = np.where(
                a == b,
                classes.size[a] * (classes.size[a] - 1) // 2,
                classes.size[a] * classes.size[b],
            )
            for total, mask in zip(totals, is_match & ~has_retakes):
                np.add.at(total, classes.tile[a[mask]], n_pairs[mask])
            emit_idx = np.flatnonzero(has_retakes & is_match.any(axis=0))
            pair_idx, *pair_rows = classes.row_pairs(a[emit_idx], b[emit_idx])
            rows_a, rows_b = np.where(
                classes.users[pair_rows[0]] < classes.users[pair_rows[1]],
                pair_rows,
                pair_rows[::-1],
            )
            user_cols = {
                "user_a": rows["user_id"].take(rows_a),
                "user_b": rows["user_id"].take(rows_b),
            }
            counts = is_match[:, emit_idx] * (
                n_copies[a[emit_idx]] * n_copies[b[emit_idx]]
            )
            yield _take_rows(rows, rows_a, TEST_KEY) | user_cols | dict(
                zip(count_cols, counts[:, pair_idx])
            )
        tiles = np.flatnonzero(totals.any(axis=0))
        null_user_cols = dict.fromkeys(
            ["user_a", "user_b"], pa.nulls(len(tiles), pa.string())
        )
        yield _take_rows(rows, tile_offsets[tiles], TEST_KEY) | null_user_cols | dict(
            zip(count_cols, totals[:, tiles])
        )

    schema = ", ".join(
        [
            TEST_SCHEMA,
            "user_a string, user_b string",
            *(f"{name} bigint" for name in count_cols),
        ]
    )
    return summarise_close_pairs(
        _with_retake_flags(qualified),
        TileAggregator(count_matches, schema, ["has_retakes", "min_dims"]),
        rules,
    )


class _EquivalenceClasses:
    """Groups the rows of a batch of tiles into classes whose members compare identically with every other row.

    Score vectors of different lengths are compared using the length of the one with the smaller user id, so a
    class's user id range never includes a row of another length. Each row of a user known to have retakes
    is a singleton class.
    """

    def __init__(self, rows: pa.Table, tile_offsets: np.ndarray) -> None:
        tile = np.repeat(np.arange(len(tile_offsets) - 1), np.diff(tile_offsets))
        role = rows["role"].to_numpy()
        self.users = dense_ranks(rows["user_id"])
        has_retake_column = "has_retakes" in rows.column_names
        has_retakes = (
            rows["has_retakes"].to_numpy()
            if has_retake_column
            else np.zeros(len(rows), bool)
        )
        _, user_idx, n_rows = np.unique(
            tile * len(rows) + self.users, return_inverse=True, return_counts=True
        )
        singleton_ids = np.where(
            has_retakes | (n_rows[user_idx] > 1), np.arange(len(rows)), -1
        )
        lengths = pc.list_value_length(rows["scores"]).to_numpy()
        user_order = np.argsort(user_idx, kind="stable")
        length_run_ids = np.cumsum(np.diff(lengths[user_order], prepend=0) != 0)[
            np.argsort(user_order)
        ]
        class_keys = np.stack(
            [
                singleton_ids,
                _dictionary_encode_vectors(rows["scores"], lengths),
                length_run_ids,
                role,
                tile,
            ]
        )

        self._by_class = np.lexsort((self.users, *class_keys))
        is_first = np.append(True, np.diff(class_keys[:, self._by_class]).any(axis=0))
        self._starts = np.flatnonzero(is_first)
        self.n, self.size = len(self._starts), np.diff(self._starts, append=len(rows))
        self.of_row = (np.cumsum(is_first) - 1)[np.argsort(self._by_class)]
        self.first_row = self._by_class[self._starts]
        self.tile, self.has_retakes = tile[self.first_row], has_retakes[self.first_row]
        self._meeting_themselves = np.flatnonzero(
            (self.size > 1) & (role[self.first_row] == MEMBER)
        )
        self._representatives = rows.take(self.first_row), np.searchsorted(
            self.tile, np.arange(len(tile_offsets))
        )

    def close_classes(
        self, close_pairs: ClosePairs, rules: Rules
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield batches of close class pairs as (a, b, maximum score difference, similarity).

        A class is also paired with itself if its members must be compared with each other.
        """
        zero_diffs = np.zeros(len(self._meeting_themselves))
        yield self._meeting_themselves, self._meeting_themselves, zero_diffs, similarity(
            zero_diffs, rules
        )
        for a, b, metrics in close_pairs(*self._representatives):
            yield a, b, metrics["max_diff"], similarity(metrics["distance"], rules)

    def directed_matches(
        self, close_pairs: ClosePairs, rules: Rules
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the class pairs above the similarity threshold in both directions, with their similarity."""
        for a, b, _, sims in self.close_classes(close_pairs, rules):
            forward = sims > rules.min_similarity
            reverse = forward & (a != b)
            yield np.append(a[forward], b[reverse]), np.append(
                b[forward], a[reverse]
            ), np.append(sims[forward], sims[reverse])

    def totals(self, row_values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(row_values[self._by_class], self._starts)

    def members(
        self, class_ids: np.ndarray, limit: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Expand classes into their rows, returning (indices into `class_ids`, row indices).

        If `limit` is set, keep at most that many rows per class, taking the smallest user ids.
        """
        sizes = self.size[class_ids].clip(max=limit)
        return (
            np.repeat(np.arange(len(class_ids)), sizes),
            self._by_class[ranges(self._starts[class_ids], sizes)],
        )

    def row_pairs(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, ...]:
        """Expand class pairs into row pairs, returning the class pair index and both row indices for each."""
        pair_idx, rows_a = self.members(a)
        repeat_idx, rows_b = self.members(b[pair_idx])
        return pair_idx[repeat_idx], rows_a[repeat_idx], rows_b


class _PartnerBitmaps:
    """Tracks the user pairs seen in a batch of tiles. Each user with retakes gets one bit per class in their tile."""

    def __init__(self, classes: _EquivalenceClasses) -> None:
        user_keys = classes.tile * len(classes.users) + classes.users[classes.first_row]
        _, first_class, user_idx = np.unique(
            user_keys, return_index=True, return_inverse=True
        )
        self._person = first_class[user_idx]
        self._has_retakes = classes.has_retakes
        start, end = (
            np.searchsorted(classes.tile, classes.tile, side)
            for side in ("left", "right")
        )
        n_bits = np.where(
            self._has_retakes & (self._person == np.arange(classes.n)), end - start, 0
        )
        self._offset = np.cumsum(n_bits) - n_bits - start
        self._bits = np.zeros(n_bits.sum() // 8 + 1, np.uint8)

    def record(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Mark class pairs as seen and return a mask of those that are the first occurrence of their user pair."""
        is_first = ~(self._has_retakes[a] | self._has_retakes[b])
        retake_idx = np.flatnonzero(~is_first)
        users_a = self._person[a[retake_idx]]
        users_b = self._person[b[retake_idx]]
        low = np.minimum(users_a, users_b)
        high = np.maximum(users_a, users_b)
        bit_idx = np.where(
            self._has_retakes[low], self._offset[low] + high, self._offset[high] + low
        )
        bit_idx, pair_idx = np.unique(bit_idx, return_index=True)
        byte_idx = bit_idx >> 3
        bit_mask = (1 << (bit_idx & 7)).astype(np.uint8)
        is_unseen = (self._bits[byte_idx] & bit_mask) == 0
        np.add.at(self._bits, byte_idx[is_unseen], bit_mask[is_unseen])
        is_first[retake_idx[pair_idx[is_unseen]]] = True
        return is_first


def _with_retake_flags(qualified: DataFrame) -> DataFrame:
    retakers = qualified.groupBy(*PERSON_KEY).count().filter("count > 1")
    with_counts = join_lookup(
        qualified,
        retakers,
        PERSON_KEY,
        ["row_key"],
        "left",
        reused=True,
        key_size="count",
    )
    exceeds_limit = (
        F.col("count") > TILE_ROWS.of(qualified.sparkSession) * WHOLE_PERSON_FRACTION
    )
    flags = {
        "has_retakes": F.isnotnull("count"),
        "is_scattered": exceeds_limit.eqNullSafe(True),
    }
    return with_counts.withColumns(flags).drop("count")


def _dictionary_encode_vectors(
    scores: pa.ChunkedArray, lengths: np.ndarray
) -> np.ndarray:
    offsets = np.append(0, np.cumsum(lengths, dtype=np.int64)) * 8
    buffers = [
        None,
        pa.py_buffer(offsets),
        pa.py_buffer(pc.list_flatten(scores).to_numpy()),
    ]
    return (
        pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers)
        .dictionary_encode()
        .indices.to_numpy()
    )


def _top_n_indices_per_group(
    n: int, group_ids: np.ndarray, *order: np.ndarray
) -> np.ndarray:
    """Return the indices of the first `n` entries of each group, sorted by group and then by `order`."""
    indices = np.lexsort((*order[::-1], group_ids))
    return indices[
        np.arange(len(indices))
        - np.searchsorted(group_ids[indices], group_ids[indices])
        < n
    ]


def _take_rows(
    rows: pa.Table, indices: np.ndarray, columns: Sequence[str]
) -> dict[str, pa.ChunkedArray]:
    return {name: rows[name].take(indices) for name in columns}
