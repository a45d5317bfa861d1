import re
from fractions import Fraction
from itertools import combinations

import pytest

from peermatch.llm import jaccard_join
from peermatch.llm.jaccard_join import (
    JaccardRule,
    drop_near_duplicates,
    find_near_duplicates,
)
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    sort_rows,
    collect_sorted_rows,
    table,
    words,
)


def brute_force_jaccard_clusters(rows, rule):
    shingle_sets = []
    for _, text in rows:
        tokens = re.findall(rb"[^ \t-\r]+", (text or "").encode().lower())
        starts = range(max(len(tokens) - rule.shingle_words + 1, bool(tokens)))
        shingle_sets.append(
            {tuple(tokens[start : start + rule.shingle_words]) for start in starts}
        )
    roots, n_links = [(doc_id, i) for i, (doc_id, _) in enumerate(rows)], [0] * len(
        rows
    )
    for a, b in combinations(
        [i for i, row in enumerate(rows) if shingle_sets[i] and row[0] is not None], 2
    ):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and overlap >= Fraction(str(rule.threshold)) * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            n_links[a] += 1
            n_links[b] += 1
            min_root, max_root = sorted([roots[a], roots[b]])
            roots = [min_root if root == max_root else root for root in roots]
    return sort_rows(
        (row[0], len(shingles), root[0], n)
        for row, shingles, root, n in zip(rows, shingle_sets, roots, n_links)
    )


def apply_random_edits(rng, original, n_edits):
    edited = list(original)
    for _ in range(n_edits):
        position = rng.randrange(len(edited))
        edited[position : position + rng.randrange(3)] = words(rng, rng.randrange(3))
    return edited


@pytest.fixture
def rows(rng):
    """Generate small clusters, a large cluster near the threshold, a chain of overlapping texts, boilerplate and edge cases."""
    cluster_seed = words(rng, 120)
    boilerplate = words(rng, 15)
    chain = words(rng, 200)
    long_doc = words(rng, 50_000)
    small_cluster_seeds = [words(rng, rng.randint(8, 150)) for _ in range(15)]
    texts = [
        apply_random_edits(rng, original, rng.randrange(4))
        for original in small_cluster_seeds
        for _ in range(4)
    ]
    texts += [
        apply_random_edits(rng, cluster_seed, rng.randrange(6)) for _ in range(70)
    ]
    texts += [chain[start : start + 80] for start in range(0, 120, 6)]
    texts += [boilerplate + words(rng, rng.randrange(12)) for _ in range(25)]
    texts += [
        long_doc,
        apply_random_edits(rng, long_doc, 50),
        long_doc[:25_000] + words(rng, 25_000),
    ]
    texts = [*map(" ".join, texts), *EDGE_CASE_TEXTS * 2, "One\tTWO ", "É", "é"]
    rng.shuffle(texts)
    return [
        *enumerate(texts, -5),
        (500, "a repeated row"),
        (500, "a repeated row"),
        (None, "x"),
        (None, None),
    ]


@pytest.mark.parametrize(
    "rule", [JaccardRule(), JaccardRule(1, 0.5), JaccardRule(2, 1.0)]
)
def test_links_and_components_match_brute_force(spark, rows, rule):
    assert collect_sorted_rows(
        find_near_duplicates(table(spark, rows), rule, count_links=True)
    ) == brute_force_jaccard_clusters(rows, rule)


@pytest.mark.parametrize("count_links", [False, True])
def test_split_groups_and_hot_tokens_preserve_all_links(
    spark, rows, tight_limits, count_links
):
    rule, rows = JaccardRule(4, 0.85, page_tokens=3000), list(dict.fromkeys(rows))
    result_df = find_near_duplicates(table(spark, rows).coalesce(2), rule, count_links)
    assert collect_sorted_rows(result_df) == sort_rows(
        row[: 3 + count_links] for row in brute_force_jaccard_clusters(rows, rule)
    )


def test_threshold_is_inclusive(spark):
    texts = [
        " ".join(f"{prefix}{i}" for i in range(n))
        for prefix, n in [("a", 20), ("a", 17), ("b", 20), ("b", 16)]
    ]
    result_df = find_near_duplicates(
        table(spark, enumerate(texts)), JaccardRule(1, 0.85)
    )
    assert collect_sorted_rows(result_df) == [
        (0, 20, 0),
        (1, 17, 0),
        (2, 20, 2),
        (3, 16, 3),
    ]


def test_large_near_duplicate_cluster_skips_pairwise_comparison(
    spark, rng, monkeypatch
):
    visit_counts = []
    original_open_groups = jaccard_join._open_groups

    def spy_open_groups(sets, visits, rule):
        visit_counts.append(visits.n_rows)
        return original_open_groups(sets, visits, rule)

    monkeypatch.setattr(jaccard_join, "_open_groups", spy_open_groups)
    original = words(rng, 200)
    result_df = find_near_duplicates(
        table(
            spark,
            [(i, " ".join(apply_random_edits(rng, original, 1))) for i in range(3000)],
        )
    )
    assert set(collect_sorted_rows(result_df, "component_id")) == {(0,)}
    assert visit_counts == [0]


def test_trial_pass_connects_cluster_not_covered_by_single_leader(
    spark, rng, monkeypatch
):
    calls = []
    original_open_groups = jaccard_join._open_groups

    def spy_open_groups(sets, visits, rule, is_trial=False):
        calls.append((is_trial, visits.n_rows > 0))
        return original_open_groups(sets, visits, rule, is_trial)

    monkeypatch.setattr(jaccard_join, "_open_groups", spy_open_groups)
    # Each revision replaces three more words, so it links only to the previous and next revisions.
    revision, texts = words(rng, 200), []
    for start in range(10, 190, 30):
        revision[start : start + 30 : 10] = words(rng, 3)
        texts += [
            " ".join([*revision, f"copy{start}-{copy_index}"])
            for copy_index in range(200)
        ]
    result_df = find_near_duplicates(
        table(spark, enumerate(texts)), JaccardRule(page_tokens=20_000)
    )
    assert set(collect_sorted_rows(result_df, "component_id")) == {(0,)}
    assert calls == [(True, True), (False, False)]


def test_trial_passes_preserve_all_links(spark, rows, monkeypatch):
    monkeypatch.setattr(jaccard_join, "COPIES_WORTH_A_TRIAL", 0)
    rule = JaccardRule(4, 0.85, page_tokens=1500)
    assert collect_sorted_rows(
        find_near_duplicates(table(spark, rows), rule)
    ) == sort_rows(row[:3] for row in brute_force_jaccard_clusters(rows, rule))


def test_dedup_keeps_one_full_row_per_component(spark, rows):
    docs_df = table(spark, rows)
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    roots = {
        component
        for _, _, component, _ in brute_force_jaccard_clusters(rows, JaccardRule())
    }
    assert collect_sorted_rows(deduped_df, "doc_id") == sort_rows(
        (doc_id,) for doc_id in [*roots, None]
    )
    assert {row[2:] for row in collect_sorted_rows(deduped_df)} == {
        tuple(CONFLICTING_COLUMNS)
    }


@pytest.mark.parametrize("few", [[], [(1, None)], [(1, "a b"), (1, "c d"), (0, "c d")]])
def test_handles_empty_tables_and_duplicate_ids(spark, few):
    assert collect_sorted_rows(
        find_near_duplicates(table(spark, few), count_links=True)
    ) == brute_force_jaccard_clusters(few, JaccardRule())
