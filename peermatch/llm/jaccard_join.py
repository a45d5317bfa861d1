"""Exact Jaccard similarity self-join on word shingles using a token-group matrix (Li, Yu and Koudas 2021).

1. Deduplicate identical shingle sets and drop tokens that occur in only one document.
2. Group similar sets by their minimum typical token.
3. Build the matrix, which stores the union of each group's tokens.
4. Probe the matrix with each set's rarest tokens. The hits in a group plus the number of unprobed
   tokens give an upper bound on the set's overlap with any member.
5. Compare each group with only the sets whose bound allows a link, in tiles of bounded size.
6. Merge the tiles' spanning forests into connected components.

Grouping affects only performance: no link is lost however the sets are grouped. A large cluster of
near-duplicates takes linear time to the extent that leaders, or one page of each group, connect its
members. Only sets that remain unconnected and are not pruned by the bound are compared with all of it.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from peermatch.graph.clusters import connected_components_distributed
from peermatch.llm.arrays import lengths_to_offsets, flatten_lists, list_lengths
from peermatch.llm.documents import filter_kept_documents, join_document_attributes
from peermatch.llm.shingles import map_shared_tokens, set_digests
from peermatch.operators.blocks import find_component_roots
from peermatch.operators.joins import join_lookup, with_join_hint, hash_slice_id
from peermatch.session import parallelism
from peermatch.storage.scratch import (
    StagedTable,
    stage_with_metrics,
    stage,
    staged_result,
)

Numbers = TypeVar("Numbers", Column, np.ndarray)

SET_COLUMNS = ["set_id", "n_rows", "size", "tokens"]
# Fixed overhead added to each set's token count when sizing pages. Also bounds the number of sets per page.
SET_WEIGHT = 256
TILES_PER_TASK = 16
# If comparing groups would replicate the average set more times than this, a trial pass connects large clusters first.
COPIES_WORTH_A_TRIAL = 4
# Maximum number of binary matrix cells that a tile holds in memory at once.
DENSE_CELLS = 4_000_000


@dataclass(frozen=True)
class JaccardRule:
    """Links two documents if their `shingle_words`-word shingle sets have Jaccard similarity of at least `threshold`.

    Each tile compares two pages of about `page_tokens` tokens each. Page size does not affect the result.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    page_tokens: int = 262_144

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingles need a word, and the threshold must be above 0 and at most 1"
            )

    def least_overlap(self, size: int, other_size: int) -> int:
        numerator, denominator = self._ratio()
        return -(-numerator * (size + other_size) // (numerator + denominator))

    def links(self, overlap: Numbers, size: Numbers, other_size: Numbers) -> Numbers:
        numerator, denominator = self._ratio()
        return overlap * denominator >= (size + other_size - overlap) * numerator

    def _ratio(self) -> tuple[int, int]:
        return Fraction(self.threshold).limit_denominator(1_000_000).as_integer_ratio()


def find_near_duplicates(
    docs: DataFrame, rule: JaccardRule = JaccardRule(), count_links: bool = False
) -> DataFrame:
    """Return `n_shingles` and `component_id` (the component's smallest ID) for each (`doc_id`, `text`) row.

    Null and blank texts are never linked. Rows with a null ID are not matched and get a null component.
    Rows that share an ID are each matched on their own text. Other columns are ignored. `count_links` adds
    `n_links`, the number of other rows linked to each row, at quadratic cost within a near-duplicate cluster.
    """
    columns = [
        "doc.doc_id",
        F.col("size").alias("n_shingles"),
        "component_id",
        *["n_links"] * count_links,
    ]
    return _find_components(docs, rule, count_links).select(*columns)


def drop_near_duplicates(
    docs: DataFrame, rule: JaccardRule = JaccardRule()
) -> DataFrame:
    """Keep the row with the smallest ID in each `find_near_duplicates` component, with all its columns."""
    components = _find_components(docs, rule, count_links=False)
    return filter_kept_documents(
        docs, components.groupBy("doc", "kept").agg(F.count("*").alias("n_rows"))
    )


@staged_result
def _find_components(
    docs: DataFrame, rule: JaccardRule, count_links: bool
) -> DataFrame:
    digests = set_digests(docs, rule.shingle_words)
    staged_digests = stage(
        digests.withColumn(
            "digest", F.when(F.col("doc.doc_id").isNotNull(), F.col("digest"))
        )
    )
    distinct_sets, texts = _deduplicate_sets(
        docs, staged_digests.filter("digest IS NOT NULL")
    )
    set_stats = distinct_sets.select("set_id", "n_rows", "size")
    sets = stage_with_metrics(
        _candidate_sets(texts, set_stats, rule), weight=F.sum(_set_cost())
    )
    linked_sets = stage_with_metrics(_find_linked_sets(sets, rule, count_links))

    members = distinct_sets.join(with_join_hint(linked_sets), "set_id", "left").filter(
        "n_rows > 1 OR root IS NOT NULL"
    )
    members = stage(members.withColumn("root", F.coalesce("root", "set_id")))
    components = members.groupBy("root").agg(
        F.min("doc").alias("first"), F.count("*").alias("n_sets")
    )
    component_lookup = join_lookup(
        members, components, ["root"], ["set_id"], key_size="n_sets"
    )
    component_lookup = component_lookup.selectExpr(
        "digest", "first", "n_rows", "n_rows - 1 + coalesce(n_linked, 0) AS n_links"
    )
    canonical_doc = F.coalesce("first", "doc")
    return join_lookup(
        staged_digests, component_lookup, ["digest"], ["doc"], "left", key_size="n_rows"
    ).select(
        "doc",
        "size",
        canonical_doc["doc_id"].alias("component_id"),
        (canonical_doc == F.col("doc")).alias("kept"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
    )


def _deduplicate_sets(
    docs: DataFrame, digests: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return one row per `digest` with its smallest `doc`, `n_rows` and `set_id`, plus texts covering those set IDs.

    Unique integer document IDs are reused as set IDs, which avoids shuffling the texts to assign them.
    """
    distinct_sets = digests.groupBy("digest", "size").agg(
        F.min("doc").alias("doc"), F.count("*").alias("n_rows")
    )
    duplicate_ids = digests.groupBy("doc.doc_id").count().filter("count > 1")
    if (
        isinstance(docs.schema["doc_id"].dataType, IntegralType)
        and duplicate_ids.isEmpty()
    ):
        texts = docs.filter("doc_id IS NOT NULL").selectExpr(
            "bigint(doc_id) AS set_id", "text"
        )
        return (
            stage(distinct_sets.withColumn("set_id", F.col("doc.doc_id").cast("long"))),
            texts,
        )
    sets_with_ids = stage_with_metrics(
        distinct_sets.withColumn("set_id", F.monotonically_increasing_id())
    )
    texts = join_document_attributes(
        docs, sets_with_ids.select("doc", "set_id"), "inner"
    ).select("doc", "set_id", "row.text")
    return sets_with_ids.frame, texts.dropDuplicates(["doc"])


def _find_linked_sets(
    sets: StagedTable, rule: JaccardRule, count_links: bool
) -> DataFrame:
    """Return each linked `set_id` with its component `root` and, if `count_links`, its neighbors' total row count."""
    # Members of a core are already connected, so they are compared with each other only when counting links.
    cores = None if count_links else _extract_cores(sets.frame, rule)
    prev_cost = math.inf
    while True:
        grouped_sets = _assign_groups(sets.frame, cores)
        candidates = _candidate_groups(grouped_sets, rule)
        cost = candidates.figures["work"] or 0
        if (
            not cores
            or not COPIES_WORTH_A_TRIAL * sets.figures["weight"] < cost < prev_cost / 2
        ):
            break
        trial_links = _open_groups(
            grouped_sets,
            candidates.view(candidates.frame.filter("n_pages > 1")),
            rule,
            is_trial=True,
        )
        cores = stage_with_metrics(_find_component_roots(trial_links, cores))
        prev_cost = cost
    tile_links = stage(_open_groups(grouped_sets, candidates, rule))
    roots = _find_component_roots(tile_links, cores)
    if not count_links:
        return roots.withColumn("n_linked", F.lit(None).cast("long"))
    return roots.join(
        tile_links.groupBy("set_id").agg(F.sum("n_linked").alias("n_linked")), "set_id"
    )


def _assign_groups(sets: DataFrame, cores: StagedTable | None) -> DataFrame:
    """Add a `group` column: an odd ID derived from the set's core if it has one, otherwise its `family`."""
    if not cores:
        return sets.withColumn("group", F.col("family"))
    group = F.coalesce(F.shiftleft("root", 1) + 1, "family")
    return sets.join(with_join_hint(cores), "set_id", "left").withColumn("group", group)


def _find_component_roots(
    tile_links: DataFrame, cores: StagedTable | None
) -> DataFrame:
    """Return each `set_id` linked to another by a tile or core, with its component's smallest set ID as `root`."""
    forest = (
        tile_links.select("set_id", "root").union(cores.frame) if cores else tile_links
    )
    edges = forest.filter("set_id != root").selectExpr(
        "stack(2, set_id, root, root, set_id) AS (src, dst)"
    )
    return connected_components_distributed(stage(edges.distinct())).withColumnRenamed(
        "id", "set_id"
    )


def _candidate_sets(texts: DataFrame, sets: DataFrame, rule: JaccardRule) -> DataFrame:
    """Return the sets with enough shared `tokens` to form a link, with columns derived from token frequencies.

    A token is typical if its frequency is close to the set's median, which excludes both document-specific
    edits and boilerplate. `family` is the minimum typical token with its lowest bit cleared, and `n_rare`
    counts the rarer tokens. Any linked set of equal or greater size contains one of the first `n_probes` tokens.
    """

    def profile_set(
        tokens: np.ndarray, counts: np.ndarray, size: int
    ) -> tuple[int, int, int]:
        median = counts[len(counts) // 2]
        low, high = np.searchsorted(counts, [median // 2, 2 * median], side="right")
        min_probes = len(tokens) - rule.least_overlap(size, size) + 1
        # Probing extra tokens of the same frequency tightens the bound at little cost.
        n_probes = (
            min(
                np.searchsorted(counts, counts[min_probes - 1], side="right"),
                2 * min_probes,
            )
            if min_probes > 0
            else 0
        )
        return tokens[low:high].min() & ~1, size - len(tokens) + low, n_probes

    def profile_batch(batch: pa.Table) -> pa.Table:
        tokens = flatten_lists(batch["tokens"])
        counts = flatten_lists(batch["counts"])
        spans = zip(
            pairwise(lengths_to_offsets(list_lengths(batch["tokens"]))),
            batch["size"].to_pylist(),
        )
        profiles = [
            profile_set(tokens[start:stop], counts[start:stop], size)
            for (start, stop), size in spans
        ]
        columns = [
            *batch.select(SET_COLUMNS).columns,
            *np.array(profiles, np.int64).reshape(-1, 3).T,
        ]
        return pa.table(columns, names=[*SET_COLUMNS, "family", "n_rare", "n_probes"])

    schema = "set_id long, n_rows long, size long, tokens array<long>, family long, n_rare long, n_probes long"
    return map_shared_tokens(
        texts, sets, rule.shingle_words, rule.threshold, profile_batch, schema
    )


def _set_cost() -> Column:
    # The set's size is an upper bound on its number of shared tokens and is cheaper to read.
    return F.col("size") + SET_WEIGHT


def _extract_cores(sets: DataFrame, rule: JaccardRule) -> StagedTable | None:
    """Repeatedly extract the sets linked to a leader from families larger than a page, until too few sets match.

    Returns each extracted `set_id` with its leader as `root`.
    """
    cores, remaining = [], sets
    while (leaders := _select_leaders(remaining, rule)) is not None:
        overlap = F.size(F.array_intersect("tokens", "leader.tokens")).cast("long")
        root = F.when(
            rule.links(overlap, F.col("size"), F.col("leader.size")),
            F.col("leader.set_id"),
        )
        sets_with_leaders = join_lookup(
            remaining, leaders, ["family"], ["set_id"], key_size="n"
        )
        comparisons = stage_with_metrics(
            sets_with_leaders.select(*sets.columns, root.alias("root")),
            n_taken=F.count("root"),
        )
        cores.append(
            comparisons.frame.filter("root IS NOT NULL").select("set_id", "root")
        )
        remaining = comparisons.frame.filter("root IS NULL").drop("root")
        if 8 * comparisons.figures["n_taken"] < comparisons.n_rows:
            break
    return stage_with_metrics(reduce(DataFrame.union, cores)) if cores else None


def _select_leaders(sets: DataFrame, rule: JaccardRule) -> DataFrame | None:
    """Select each oversized family's most typical set as the `leader` of every `family` keyed by one of its tokens.

    This recovers near-duplicates whose edits changed the token used as their family key. If several leaders
    qualify for a family, the one from the largest family is chosen.
    """
    leader_id = F.min_by("set_id", F.struct("n_rare", "set_id")).alias("set_id")
    families = sets.groupBy("family").agg(
        leader_id, F.count("*").alias("n"), F.sum(_set_cost()).alias("weight")
    )
    oversized = stage_with_metrics(
        families.filter(F.col("weight") > rule.page_tokens)
        .filter("n > 2")
        .select("set_id", "weight")
    )
    if not oversized.n_rows:
        return None
    leaders = sets.join(with_join_hint(oversized), "set_id")
    assignments = (
        leaders.select("set_id", "weight", F.explode("tokens").alias("token"))
        .groupBy(F.col("token").bitwiseAND(~1).alias("family"))
        .agg(F.max_by("set_id", F.struct("weight", "set_id")).alias("set_id"))
        .join(families.select("family", "n"), "family")
    )
    return assignments.join(
        leaders.select("set_id", F.struct(*SET_COLUMNS).alias("leader")), "set_id"
    ).drop("set_id")


def _candidate_groups(sets: DataFrame, rule: JaccardRule) -> StagedTable:
    """Pair each `set_id` with every `group` (and its `n_pages`) that may contain a linked set at least as large."""
    matrix = sets.select("group", F.explode("tokens").alias("token")).distinct()
    probes = sets.filter("n_probes > 0").select(
        "set_id",
        "size",
        F.col("group").alias("home"),
        (F.size("tokens") - F.col("n_probes")).alias("n_unprobed"),
        F.explode(F.slice("tokens", 1, F.col("n_probes").cast("int"))).alias("token"),
    )
    is_own_group = F.col("group") == F.col("home")
    overlap_bounds = (
        probes.join(matrix.hint("merge"), "token")
        .filter(~is_own_group | (F.col("group") % 2 == 0))
        .groupBy("set_id", "size", "home", "n_unprobed", "group")
        .agg((F.count("*") + F.col("n_unprobed")).alias("bound"))
    )
    group_stats = sets.groupBy("group").agg(
        F.count("*").alias("n_members"),
        F.min("size").alias("smallest"),
        F.max("size").alias("largest"),
        F.least(F.ceil(F.sum(_set_cost()) / rule.page_tokens), F.count("*")).alias(
            "n_pages"
        ),
    )
    is_candidate = (
        (F.col("largest") >= F.col("size"))
        & (~is_own_group | (F.col("n_members") > 1))
        & rule.links(F.col("bound"), F.col("size"), F.greatest("size", "smallest"))
    )
    set_group_pairs = join_lookup(
        overlap_bounds, group_stats, ["group"], ["set_id"], key_size="n_members"
    )
    candidates = set_group_pairs.filter(is_candidate).select(
        "set_id", "size", "group", "n_pages"
    )
    return stage_with_metrics(
        candidates, work=F.sum(_set_cost().cast("double") * F.col("n_pages"))
    )


def _open_groups(
    sets: DataFrame, visits: StagedTable, rule: JaccardRule, is_trial: bool = False
) -> DataFrame:
    """Compare each page of a group's candidates (`visits`) with each page of its members; see `_links_in_tile`.

    A trial pass compares each page with only the first page of the other side, which takes linear time.
    """
    n_candidate_pages = F.least(
        F.ceil(F.sum(_set_cost()) / rule.page_tokens), F.count("*")
    ).alias("n_visit_pages")
    weight_in_pages = F.col("weight") / rule.page_tokens
    group_stats = stage_with_metrics(
        visits.frame.groupBy("group", "n_pages").agg(
            n_candidate_pages, F.sum(_set_cost()).alias("weight")
        ),
        work=F.sum(
            weight_in_pages + F.col("n_pages")
            if is_trial
            else weight_in_pages * F.col("n_pages")
        ),
    )
    n_tasks = max(
        parallelism(sets.sparkSession),
        int(group_stats.figures["work"] or 0) // TILES_PER_TASK,
    )
    tile_keys = ["group", "page", "visit_page"]

    def partition_into_tiles(
        df: DataFrame, page_col: str, other_page_col: str
    ) -> DataFrame:
        return (
            join_lookup(
                df.select("group", *SET_COLUMNS), group_stats, ["group"], ["set_id"]
            )
            .withColumn(page_col, hash_slice_id(["set_id"], F.col(f"n_{page_col}s")))
            .withColumn(
                other_page_col,
                F.explode(
                    F.sequence(F.lit(0), F.col(f"n_{other_page_col}s").cast("int") - 1)
                ),
            )
            .filter("page = 0 OR visit_page = 0" if is_trial else "true")
            # Re-alias the columns to avoid ambiguous references, as both sides of the cogroup read the same table.
            .select(*(F.col(name).alias(name) for name in [*tile_keys, *SET_COLUMNS]))
            .repartition(n_tasks, *tile_keys)
        )

    candidates = sets.select(SET_COLUMNS).join(
        with_join_hint(visits.select("set_id", "group")), "set_id"
    )
    candidates = partition_into_tiles(candidates, "visit_page", "page")
    members = partition_into_tiles(sets, "page", "visit_page")
    tiles = candidates.groupBy(*tile_keys).cogroup(members.groupBy(*tile_keys))
    schema = "set_id long, root long, n_linked long"
    return tiles.applyInArrow(
        lambda left, right: _links_in_tile(left, right, rule, is_trial), schema
    )


def _links_in_tile(
    candidates: pa.Table, members: pa.Table, rule: JaccardRule, is_trial: bool
) -> pa.Table:
    """Return one row per linked set (not per pair) with its smallest connected set in the tile and linked row count."""
    set_id, n_rows, size = (
        np.concatenate([candidates[name], members[name]])
        for name in ("set_id", "n_rows", "size")
    )
    n = candidates.num_rows
    left, right = np.nonzero(
        rule.links(
            _intersection_sizes(candidates["tokens"], members["tokens"]),
            size[:n, None],
            size[n:],
        )
    )
    right += n
    # To avoid double counting, keep a link only if the candidate is the smaller set. A trial pass keeps every link.
    is_smaller = (size[left] < size[right]) | (size[left] == size[right]) & (
        set_id[left] < set_id[right]
    )
    keep_mask = set_id[left] != set_id[right] if is_trial else is_smaller
    left, right = left[keep_mask], right[keep_mask]
    src = np.concatenate([left, right])
    dst = np.concatenate([right, left])
    unique_ids, node_idx = np.unique(set_id, return_inverse=True)
    root = unique_ids[
        find_component_roots(len(unique_ids), node_idx[src], node_idx[dst])[node_idx]
    ]
    n_linked = np.bincount(src, n_rows[dst], len(set_id)).astype(np.int64)
    return pa.table({"set_id": set_id, "root": root, "n_linked": n_linked}).filter(
        n_linked > 0
    )


def _intersection_sizes(left: pa.ChunkedArray, right: pa.ChunkedArray) -> np.ndarray:
    """Compute pairwise intersection sizes between the `left` and `right` sets by multiplying binary matrices."""
    tokens = [flatten_lists(left), flatten_lists(right)]
    vocabulary, token_indices = np.unique(np.concatenate(tokens), return_inverse=True)
    token_indices = np.split(token_indices, [len(tokens[0])])
    is_shared = np.logical_and(
        *(np.bincount(indices, minlength=len(vocabulary)) for indices in token_indices)
    )
    column_by_token = np.where(is_shared, np.cumsum(is_shared) - 1, -1)
    n_shared = int(is_shared.sum())
    block_width = DENSE_CELLS // (len(left) + len(right))

    def build_dense_block(
        sets: pa.ChunkedArray, indices: np.ndarray, start: int
    ) -> np.ndarray:
        rows = np.repeat(np.arange(len(sets)), list_lengths(sets))
        cols = column_by_token[indices] - start
        in_block = (cols >= 0) & (cols < block_width)
        matrix = np.zeros((len(sets), min(block_width, n_shared - start)), np.float32)
        matrix[rows[in_block], cols[in_block]] = 1
        return matrix

    overlaps = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, n_shared, block_width):
        overlaps += (
            build_dense_block(left, token_indices[0], start)
            @ build_dense_block(right, token_indices[1], start).T
        ).astype(np.int64)
    return overlaps
