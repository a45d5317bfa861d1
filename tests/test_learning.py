"""Test the learned models against NumPy reference implementations and against baselines on held-out attempts."""

from __future__ import annotations

from collections import Counter
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from peermatch.learning.hiring import HiringModel
from peermatch.learning.holdout import is_held_out
from peermatch.learning.imputation import impute
from peermatch.learning.metric import (
    build_example_diffs,
    evaluate_holdout_match_rates,
    learn_metric,
)
from peermatch.operators.attempts import stage_valid
from peermatch.operators.groups import with_scale
from peermatch.session import MATRIX_CELLS, settings
from peermatch.sources.dataset import SCORES, load_attempts, read_table, table_path
from peermatch.sources.raw_rows import decode, validate_decoded
from peermatch.storage.scratch import stage
from peermatch.storage.tables import AppendTable
from tests.support import (
    ODD,
    SAMPLE,
    SPLIT,
    DatasetCase,
    assert_rows,
    assert_same_rows,
    group_rows,
    extract_key,
    parametrize_cases,
    sample_data_path,
    make_score_table,
)


def held_out(row: dict) -> bool:
    return row["row_key"][-1] in "0123"


def units(attempt: dict) -> int:
    return 10 if attempt["is_percent"] else 1


def group_by_questionnaire(case: DatasetCase) -> dict[str, list[dict]]:
    groups = group_rows(case.attempts(min_dims=10), "dimensions", "is_percent").values()
    return {
        min(row["row_key"] for row in attempts): attempts
        for attempts in groups
        if len(attempts) >= 30
    }


def matrix(attempts: list[dict]) -> np.ndarray:
    return np.array([attempt["scores"] for attempt in attempts])


def read_output_rows(case: DatasetCase, path) -> list[dict]:
    return AppendTable(case.spark, str(path)).read().toArrow().to_pylist()


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.square(points[:, None] - centroids).sum(axis=2)


def fit_kmeans_inertia(points: np.ndarray, rng: np.random.Generator) -> float:
    """Run k-means++ with up to six centroids to convergence and return the within-cluster sum of squares."""
    centroids = rng.choice(points, 1)
    while (
        len(centroids) < 6
        and (sq_dists := squared_distances(points, centroids).min(axis=1)).any()
    ):
        centroids = np.vstack(
            [centroids, rng.choice(points, p=sq_dists / sq_dists.sum())]
        )
    inertia = np.inf
    while (sq_dists := squared_distances(points, centroids)).min(
        axis=1
    ).sum() < inertia:
        inertia, labels = sq_dists.min(axis=1).sum(), sq_dists.argmin(axis=1)
        centroids = np.array(
            [points[labels == label].mean(axis=0) for label in np.unique(labels)]
        )
    return inertia


def compute_roc_auc(scores: list[float], hired: np.ndarray) -> float:
    ranks = pd.Series(scores).rank().to_numpy()
    return (ranks[hired].mean() - (hired.sum() + 1) / 2) / (~hired).sum()


def test_profile_type_inertia_is_close_to_best_of_ten_kmeans_runs(case, tmp_path):
    actual = group_rows(
        case.rows("learn_profile_types", out_dir=str(tmp_path)),
        "questionnaire_id",
        "row_key",
    )
    inertia = 0.0
    best_inertia = 0.0
    is_nearest = []
    profiles = []
    for questionnaire_id, attempts in group_by_questionnaire(case).items():
        rows = [
            row
            for attempt in attempts
            for row in actual.pop((questionnaire_id, attempt["row_key"]))
        ]
        points = matrix(attempts) / units(attempts[0])
        type_ids, labels, sizes = np.unique(
            [row["type_id"] for row in rows], return_inverse=True, return_counts=True
        )
        assert type_ids.tolist() == list(range(min(len(type_ids), 6)))
        centroids = np.array(
            [points[labels == type_id].mean(axis=0) for type_id in type_ids]
        )
        sq_dists = squared_distances(points, centroids)
        assigned_sq_dists = sq_dists[np.arange(len(points)), labels]
        assert np.allclose(
            [row["distance"] for row in rows], np.sqrt(assigned_sq_dists), atol=1e-9
        )
        is_nearest.extend(assigned_sq_dists <= sq_dists.min(axis=1) + 1e-12)
        inertia += assigned_sq_dists.sum()
        best_inertia += min(
            fit_kmeans_inertia(points, np.random.default_rng(seed))
            for seed in range(10)
        )
        for type_id, size, centroid in zip(
            type_ids.tolist(), sizes.tolist(), centroids.tolist()
        ):
            profiles += [
                (questionnaire_id, type_id, size, *cell)
                for cell in zip(attempts[0]["dimensions"], centroid)
            ]
    assert not actual
    assert np.mean(is_nearest) >= 0.97
    assert inertia <= 1.1 * best_inertia
    assert_rows(AppendTable(case.spark, str(tmp_path / "profiles")).read(), profiles)


def test_components_are_the_leading_eigenvectors(case):
    actual = group_rows(
        case.rows("learn_score_components"), "questionnaire_id", "component"
    )
    for questionnaire_id, attempts in group_by_questionnaire(case).items():
        covariance = np.cov(matrix(attempts).T)
        eigenvectors = []
        for component, eigenvalue in enumerate(
            np.linalg.eigvalsh(covariance)[:-4:-1], 1
        ):
            rows = sorted(
                actual.pop((questionnaire_id, component)),
                key=lambda row: row["qualifier"],
            )
            assert [row["qualifier"] for row in rows] == attempts[0]["dimensions"]
            variance_stats = [
                extract_key(row, "eigenvalue", "explained_share") for row in rows
            ]
            assert np.allclose(
                variance_stats, (eigenvalue, eigenvalue / covariance.trace()), rtol=1e-9
            )
            eigenvectors.append(np.array([row["loading"] for row in rows]))
            assert np.allclose(
                covariance @ eigenvectors[-1], eigenvalue * eigenvectors[-1]
            )
        assert np.allclose(np.inner(eigenvectors, eigenvectors), np.eye(3))
    assert not actual


def test_outlier_score_is_squared_mahalanobis_distance_per_dimension(case):
    expected = []
    for questionnaire_id, attempts in group_by_questionnaire(case).items():
        centred = matrix(attempts) - matrix(attempts).mean(axis=0)
        precision = np.linalg.inv(np.cov(centred.T) + 0.01 * np.eye(centred.shape[1]))
        outlier_scores = (centred @ precision * centred).mean(axis=1).tolist()
        expected += [
            (row["row_key"], questionnaire_id, score, score > 3)
            for row, score in zip(attempts, outlier_scores)
        ]
    assert_rows(case.run("flag_unusual_attempts"), expected)


def test_extreme_outlier_is_flagged_without_breaking_models(spark, tmp_path):
    scores = np.random.default_rng(0).normal(70, 9, (60, 10)).round(1)
    scores[7, 3] = -1e308
    scores_df = make_score_table(
        spark, [("1", "t", user, row) for user, row in enumerate(scores)]
    )
    scores_df.write.parquet(table_path(tmp_path, SCORES))
    case = DatasetCase(spark, str(tmp_path))
    assert case.run("flag_unusual_attempts").where("row_key = '7'").first().is_unusual
    assert (
        case.run("learn_score_components")
        .where("component = 1 AND qualifier = 'D_003'")
        .first()
        .loading
        == 1
    )


def create_single_test_case(spark, data_dir, scores):
    scores_df = make_score_table(
        spark, [("1", "t", user, row) for user, row in enumerate(scores)]
    )
    scores_df.write.parquet(table_path(data_dir, SCORES))
    return DatasetCase(spark, str(data_dir))


@pytest.mark.parametrize("extreme", [1e120, 1e150])
def test_extreme_score_is_not_clipped(spark, tmp_path, extreme):
    scores = np.random.default_rng(0).normal(70, 9, (60, 10)).round(1)
    scores[7, 3] = extreme
    case = create_single_test_case(spark, tmp_path, scores)
    eigenvalue = (
        case.run("learn_score_components").where("component = 1").first().eigenvalue
    )
    assert eigenvalue == pytest.approx(
        np.linalg.eigvalsh(np.cov(scores.T))[-1], rel=1e-9
    )
    scales = np.abs(scores).max(axis=0)
    centred = scores / scales - (scores / scales).mean(axis=0)
    expected = (
        centred @ np.linalg.inv(np.cov(centred.T) + np.diag(0.01 / scales**2)) * centred
    ).mean(axis=1)
    assert_rows(
        case.run("flag_unusual_attempts").select("row_key", "oddness"),
        zip(map(str, range(60)), expected),
    )
    case.run("learn_profile_types", out_dir=str(tmp_path / "out"))
    assert (
        max(
            row["mean_score"]
            for row in read_output_rows(case, tmp_path / "out" / "profiles")
        )
        == extreme / 10
    )


def test_norms_and_correlations_stay_finite_near_max_double(spark, tmp_path):
    scores = np.random.default_rng(0).normal(70, 9, (60, 10)).round(1)
    scores[7:9, 3] = 1e308
    case = create_single_test_case(spark, tmp_path, scores)
    scaled = scores[:, 3] / 1e308
    norm = case.run("dimension_norms").where("qualifier = 'D_003'").first()
    assert (norm.mean_score, norm.stddev_score) == pytest.approx(
        (scaled.mean() * 1e308, scaled.std(ddof=1) * 1e308)
    )
    actual = (
        case.run("dimension_correlations")
        .where("qualifier_a = 'D_003' AND qualifier_b = 'D_004'")
        .first()
    )
    assert actual.correlation == pytest.approx(
        np.corrcoef(scaled, scores[:, 4])[0, 1], abs=1e-8
    )


def test_rare_outlier_clusters_are_found_in_any_matrix_block(spark, tmp_path):
    scores = np.random.default_rng(0).normal(50, 1, (6000, 10)).round(1)
    scores[range(5), range(5)] = 5000
    with settings(spark, {MATRIX_CELLS.key: 800}):
        type_counts = (
            create_single_test_case(spark, tmp_path, scores)
            .run("learn_profile_types")
            .groupBy("type_id")
            .count()
        )
    assert sorted(row["count"] for row in type_counts.collect()) == [
        1,
        1,
        1,
        1,
        1,
        5995,
    ]


def test_imputation_fills_expected_cells_and_beats_mean_baseline(case, tmp_path):
    rows = group_rows(
        case.rows("impute_missing_scores", out_dir=str(tmp_path)),
        "row_key",
        "qualifier",
        "cell_kind",
    )
    errors = []
    for attempts in group_rows(
        case.attempts(min_dims=10), "tenant_id", "test_id"
    ).values():
        dim_counts = Counter(
            dim for attempt in attempts for dim in attempt["dimensions"]
        )
        majority_dims = {dim for dim, n in dim_counts.items() if 2 * n > len(attempts)}
        for attempt in attempts:
            missing_cells = [
                (dim, "missing") for dim in majority_dims - set(attempt["dimensions"])
            ]
            for dim, kind in missing_cells + [
                (attempt["dimensions"][0], "held_out")
            ] * held_out(attempt):
                [row] = rows.pop((attempt["row_key"], dim, kind))
                assert 0 <= row["predicted_score"] <= 10 * units(attempt)
                if kind == "held_out":
                    target, *other_scores = attempt["scores"]
                    errors.append(
                        (
                            np.array([row["predicted_score"], np.mean(other_scores)])
                            - target
                        )
                        / units(attempt)
                    )
    assert not rows
    rmse, baseline_rmse = np.sqrt(np.square(errors).mean(axis=0))
    assert rmse <= 0.9 * baseline_rmse
    expected_report = {
        "n_held_out": len(errors),
        "error": rmse,
        "baseline_error": baseline_rmse,
    }
    assert read_output_rows(case, tmp_path / "report") == [
        pytest.approx(expected_report)
    ]


def test_held_out_scores_do_not_affect_imputation(spark, odd_data):
    attempts = with_scale(load_attempts(spark, odd_data, "dimensions")).where(
        "n_dims >= 10"
    )
    masked_scores = F.transform(
        "scores",
        lambda score, i: F.when(is_held_out() & (i == 0), 0.0).otherwise(score),
    )
    assert_same_rows(
        impute(attempts.withColumn("scores", masked_scores)), impute(attempts)
    )


def test_hiring_model_beats_mean_score_baseline_on_held_out_attempts(spark, tmp_path):
    case = DatasetCase(spark, sample_data_path("sf0.1"))
    labels = {
        row["row_key"]: row["hired"]
        for row in case.sql("FROM hiring_labels WHERE hired IS NOT NULL")
    }
    attempts = {attempt["row_key"]: attempt for attempt in case.attempts(min_dims=10)}
    rows = case.rows("predict_hiring", out_dir=str(tmp_path))
    assert sorted(row["row_key"] for row in rows) == sorted(attempts)
    assert all(
        0 <= row["hire_probability"] <= 1 and row["is_held_out"] == held_out(row)
        for row in rows
    )

    eval_rows = [
        row | attempts[row["row_key"]]
        for row in rows
        if held_out(row) and row["row_key"] in labels
    ]
    hired = np.array([labels[row["row_key"]] for row in eval_rows])
    auc = compute_roc_auc([row["hire_probability"] for row in eval_rows], hired)
    baseline_auc = compute_roc_auc(
        [row["mean_score"] / units(row) for row in eval_rows], hired
    )
    assert auc >= baseline_auc + 0.05
    expected_report = {
        "n_held_out": len(eval_rows),
        "area": auc,
        "baseline_area": baseline_auc,
    }
    assert read_output_rows(case, tmp_path / "report") == [
        pytest.approx(expected_report)
    ]


@parametrize_cases(ODD)
def test_held_out_labels_do_not_affect_the_hiring_model(case, tmp_path):
    labels = read_table(case.spark, case.data_dir, "hiring_labels")
    labels.withColumn("hired", F.col("hired") != is_held_out()).write.parquet(
        table_path(tmp_path, "hiring_labels")
    )
    read_table(case.spark, case.data_dir, SCORES).write.parquet(
        table_path(tmp_path, SCORES)
    )
    assert_same_rows(
        DatasetCase(case.spark, str(tmp_path)).run("predict_hiring"),
        case.run("predict_hiring"),
    )


@parametrize_cases(SAMPLE)
def test_learned_metric_separates_retakes_from_different_users_better_than_baseline(
    case, tmp_path
):
    metric = case.rows("learn_similarity_weights", out_dir=str(tmp_path))
    expected_keys = {
        (row["is_percent"], dim)
        for row in case.attempts(min_dims=10)
        for dim in row["dimensions"]
    }
    assert sorted(
        extract_key(row, "is_percent", "qualifier") for row in metric
    ) == sorted(expected_keys)
    for rows in group_rows(metric, "is_percent").values():
        assert np.mean([row["weight"] for row in rows]) == pytest.approx(1)
        assert all(
            row["weight"] > 0 and 0 < row["max_diff"] < 10 * units(row) for row in rows
        )

    [report] = read_output_rows(case, tmp_path / "report")
    learned, baseline = (
        report[f"{prefix}retakes_matched"] - report[f"{prefix}strangers_matched"]
        for prefix in ("", "baseline_")
    )
    assert learned > baseline > 0


def test_learned_metric_beats_baseline_on_independent_dataset(spark):
    raw_rows = read_table(spark, sample_data_path("sf0.1"), "raw_score_rows")
    valid_attempts = stage_valid(
        validate_decoded(decode(raw_rows)), "layout", "dimensions", "etlinserttime"
    )
    attempts = with_scale(valid_attempts).where("n_dims >= 10")
    diffs = build_example_diffs(attempts)
    rates = evaluate_holdout_match_rates(
        stage(learn_metric(attempts, diffs, HiringModel(0.0, 1.0, {}))), diffs
    )
    learned, baseline = (
        rates[f"{prefix}retakes_matched"] - rates[f"{prefix}strangers_matched"]
        for prefix in ("", "baseline_")
    )
    assert learned > baseline > 0


@parametrize_cases(ODD, SPLIT)
def test_learned_metric_matching_equals_brute_force(case):
    metric = {
        extract_key(row, "is_percent", "qualifier"): row
        for row in case.rows("learn_similarity_weights")
    }
    best_by_pair = {}
    for test_key, attempts in group_rows(
        case.qualified(), "tenant_id", "test_id"
    ).items():
        for a, b in combinations(sorted(attempts, key=lambda row: row["user_id"]), 2):
            left, right = (
                dict(zip(attempt["dimensions"], attempt["scores"]))
                for attempt in (a, b)
            )
            diffs = [
                (abs(left[dim] - right[dim]), metric[a["is_percent"], dim])
                for dim in left
                if dim in right
            ]
            if (
                a["user_id"] != b["user_id"]
                and len(diffs) >= 10
                and all(diff <= term["max_diff"] for diff, term in diffs)
            ):
                sq_diffs = [
                    (term["distance_weight"] * diff) ** 2 for diff, term in diffs
                ]
                distance = (
                    np.average(sq_diffs, weights=[term["weight"] for _, term in diffs])
                    ** 0.5
                )
                pair_key = (*test_key, a["user_id"], b["user_id"])
                best_by_pair[pair_key] = max(
                    best_by_pair.get(pair_key, 0), 100 / (1 + distance)
                )
    expected = [
        (*pair_key, similarity)
        for pair_key, similarity in best_by_pair.items()
        if similarity > 80
    ]
    assert expected
    assert_rows(case.run("similarity_with_learned_weights"), expected)
