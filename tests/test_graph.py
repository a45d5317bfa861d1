"""Compare the graph algorithms with reference implementations, in both single-task and iterative-join modes."""

from __future__ import annotations

from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest

from peermatch.graph.clusters import find_clusters
from peermatch.graph.communities import detect_communities
from peermatch.session import GRAPH_BLOCK_PAIRS, settings
from tests.support import (
    ODD,
    SAMPLE,
    DatasetCase,
    assert_rows,
    assert_same_rows,
    group_rows,
    extract_key,
    parametrize_cases,
    sample_data_path,
)

TEST_KEY = ("tenant_id", "test_id")
PAIRS_SCHEMA = (
    "tenant_id string, test_id string, user_a string, user_b string, similarity double"
)
FORCE_JOIN_SETTINGS = {GRAPH_BLOCK_PAIRS.key: 5}

Graph = dict[str, dict[str, float]]


@pytest.fixture(params=["sample", "odd", "odd_by_joins"])
def solved(request, spark, odd_data):
    with settings(
        spark, FORCE_JOIN_SETTINGS if request.param == "odd_by_joins" else {}
    ):
        yield DatasetCase(
            spark, sample_data_path("sf0.01") if request.param == "sample" else odd_data
        )


def build_graphs(case: DatasetCase) -> dict[tuple, Graph]:
    graphs = defaultdict(lambda: defaultdict(dict))
    for row in case.expected("publish_similar_people").to_pylist():
        graphs[extract_key(row, *TEST_KEY)][row["user_id"]][row["similar_user_id"]] = (
            row["similarity"]
        )
    return graphs


def distances_from(start: str, graph: Graph) -> dict[str, int]:
    distances, queue = {start: 0}, [start]
    for user in queue:
        for neighbour in graph[user].keys() - distances.keys():
            distances[neighbour] = distances[user] + 1
            queue.append(neighbour)
    return distances


def modularity(graph: Graph, communities: list[set[str]]) -> float:
    total_degree = sum(map(len, graph.values()))
    internal_degree = sum(
        len(graph[user].keys() & members) for members in communities for user in members
    )
    return internal_degree / total_degree - sum(
        (sum(len(graph[user]) for user in members) / total_degree) ** 2
        for members in communities
    )


def test_centrality_solves_pagerank_equations(solved):
    expected = []
    for test_key, graph in build_graphs(solved).items():
        users = list(graph)
        weights = np.array(
            [[graph[src].get(dst, 0.0) for dst in users] for src in users]
        )
        strength = weights.sum(axis=0)
        ranks = np.linalg.solve(
            np.eye(len(users)) - 0.85 * weights / strength,
            np.full(len(users), 0.15 / len(users)),
        )
        expected += [
            (*test_key, *values)
            for values in zip(users, strength.tolist(), ranks.tolist())
        ]
    assert_rows(solved.run("central_people"), expected)


def test_core_numbers_match_k_core_peeling(solved):
    expected = []
    for test_key, graph in build_graphs(solved).items():
        remaining, core_number = set(graph), 0
        while remaining:
            degree, user = min(
                (len(graph[user].keys() & remaining), user) for user in remaining
            )
            core_number = max(core_number, degree)
            expected.append((*test_key, user, len(graph[user]), core_number))
            remaining.remove(user)
    assert_rows(solved.run("similarity_cores"), expected)


def test_hop_counts_match_breadth_first_search(solved):
    hired_keys = {
        row["row_key"]
        for row in solved.sql("SELECT row_key FROM hiring_labels WHERE hired")
    }
    hires = {
        extract_key(row, *TEST_KEY, "user_id")
        for row in solved.attempts()
        if row["row_key"] in hired_keys
    }
    expected = []
    for test_key, graph in build_graphs(solved).items():
        for user in graph:
            reachable = [
                (hops, dst)
                for dst, hops in distances_from(user, graph).items()
                if (*test_key, dst) in hires
            ]
            expected.append((*test_key, user, *min(reachable, default=(None, None))))
    assert {None, 0, 1, 2} <= {row[3] for row in expected}
    assert_rows(solved.run("hops_from_hires"), expected)


def test_shortlist_matches_sequential_greedy_selection(solved):
    expected, graphs = [], build_graphs(solved)
    for test_key, attempts in group_rows(solved.qualified(), *TEST_KEY).items():
        best_scores = {
            user: max(row["mean_score"] for row in rows)
            for (user,), rows in group_rows(attempts, "user_id").items()
        }
        selected = []
        for user in sorted(
            best_scores, key=lambda user: (-round(best_scores[user], 9), user)
        ):
            representative = next(
                (other for other in selected if other in graphs[test_key][user]), user
            )
            if representative == user:
                selected.append(user)
            expected.append(
                (
                    *test_key,
                    user,
                    best_scores[user],
                    representative == user,
                    representative,
                )
            )
    assert_rows(solved.run("diverse_shortlist"), expected)


@parametrize_cases(SAMPLE, ODD)
def test_communities_are_connected_and_have_higher_modularity_than_clusters(case):
    graphs = build_graphs(case)
    community_rows = group_rows(case.rows("similarity_communities"), *TEST_KEY)
    cluster_rows = group_rows(
        case.expected("similarity_clusters").to_pylist(), *TEST_KEY
    )
    assert community_rows.keys() == graphs.keys()

    def group_users(rows: list[dict], label_col: str) -> list[set[str]]:
        return [
            {row["user_id"] for row in group}
            for group in group_rows(rows, label_col).values()
        ]

    gains = []
    for test_key, graph in graphs.items():
        communities = group_users(community_rows[test_key], "community_id")
        assert sorted(row["user_id"] for row in community_rows[test_key]) == sorted(
            graph
        )
        for members in communities:
            subgraph = {
                user: dict.fromkeys(graph[user].keys() & members) for user in members
            }
            assert (
                len(members) > 1
                and distances_from(min(members), subgraph).keys() == members
            )
            for row in (
                row for row in community_rows[test_key] if row["user_id"] in members
            ):
                actual = extract_key(
                    row, "community_id", "community_size", "n_inside", "n_similar"
                )
                assert actual == (
                    min(members),
                    len(members),
                    len(subgraph[row["user_id"]]),
                    len(graph[row["user_id"]]),
                )
        gains.append(
            modularity(graph, communities)
            - modularity(graph, group_users(cluster_rows[test_key], "cluster_id"))
        )
    assert sum(gains) > 0 and min(gains) > -1e-12


def test_communities_separate_cliques_connected_by_bridges(spark):
    cliques = [[f"{clique}{member}" for member in range(6)] for clique in "abcd"]
    edges = [pair for clique in cliques for pair in combinations(clique, 2)]
    edges += [("a5", "b4"), ("b5", "c4"), ("c5", "d4")]
    pairs_df = spark.createDataFrame(
        [("1", "t", *edge, 90.0) for edge in edges], PAIRS_SCHEMA
    )
    expected = [(user, clique[0]) for clique in cliques for user in clique]
    assert_rows(
        detect_communities(pairs_df).select("user_id", "community_id"), expected
    )


@pytest.mark.parametrize(
    "limits", [{}, FORCE_JOIN_SETTINGS], ids=["in_task", "by_joins"]
)
def test_disjoint_pairs_produce_no_singleton_communities(spark, limits):
    pairs_df = spark.range(1000).selectExpr(
        "'1'", "'t'", "id || 'a'", "id || 'b'", "90D"
    )
    with settings(spark, limits):
        communities_df = detect_communities(
            pairs_df.toDF(*TEST_KEY, "user_a", "user_b", "similarity")
        )
        assert_rows(
            communities_df.groupBy("community_size", "n_inside").count(), [(2, 1, 2000)]
        )


def test_largest_sample_has_no_isolated_community_members(spark):
    assert (
        DatasetCase(spark, sample_data_path("sf0.1"))
        .run("similarity_communities")
        .filter("n_inside = 0")
        .isEmpty()
    )


@parametrize_cases(ODD)
@pytest.mark.parametrize("query", ["similarity_clusters", "similarity_communities"])
def test_iterative_joins_match_single_task_result(case, query):
    single_task_result = case.run(query).toArrow()
    with settings(case.spark, FORCE_JOIN_SETTINGS):
        assert_same_rows(case.run(query), single_task_result)


def test_long_chain_and_large_star_each_form_one_cluster(spark, tight_limits):
    chain = [f"c{i * 37 % 200:03d}" for i in range(200)]
    edges = [sorted(edge) for edge in zip(chain, chain[1:])] + [
        (f"s{i:03d}", "star") for i in range(100)
    ]
    pairs_df = spark.createDataFrame(
        [("1", "t", *edge, 90.0) for edge in edges], PAIRS_SCHEMA
    )
    sizes_df = find_clusters(pairs_df).groupBy("cluster_id", "cluster_size").count()
    assert_rows(sizes_df, [("c000", 200, 200), ("s000", 101, 101)])
