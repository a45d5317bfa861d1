"""Entry points for running the machine learning jobs on a data directory.

Models and holdout metrics are written to `out_dir`, which defaults to a new subdirectory of the
shared checkpoint directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peermatch.functions.vectors import to_ten_point_scale
from peermatch.learning.hiring import HiringModel, evaluate_holdout_auc
from peermatch.learning.holdout import is_held_out, report
from peermatch.learning.imputation import evaluate_holdout_rmse, impute
from peermatch.learning.metric import (
    build_example_diffs,
    evaluate_holdout_match_rates,
    learn_metric,
    similar_people_by_metric,
)
from peermatch.learning.profile_types import ProfileTypes
from peermatch.learning.questionnaires import (
    Questionnaires,
    oddness,
    principal_components,
)
from peermatch.operators.groups import qualify, with_scale
from peermatch.rules import DEFAULT_RULES
from peermatch.sources.dataset import SCORES, load_attempts, read_table
from peermatch.sources.wide import LOAD_TIME, dimension_names
from peermatch.storage.scratch import new_shared_subdir, stage
from peermatch.storage.tables import AppendTable


def learn_profile_types(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Cluster each questionnaire's attempts, write the cluster profiles and return the assignments."""
    attempts = _filter_trainable_attempts(
        _load_attempts_with_dimensions(spark, data_dir)
    )
    scaled_attempts = attempts.withColumn(
        "scores", to_ten_point_scale(F.col("scores"), F.col("is_percent"))
    )
    profile_types = ProfileTypes(Questionnaires.of(scaled_attempts, one_unit=True))
    AppendTable(
        spark, f"{out_dir or new_shared_subdir(spark, 'profile-types')}/profiles"
    ).replace(profile_types.profiles())
    return profile_types.assignments()


def learn_score_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three principal components of each questionnaire's scores."""
    return principal_components(
        Questionnaires.of(
            _filter_trainable_attempts(_load_attempts_with_dimensions(spark, data_dir))
        )
    )


def flag_unusual_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each attempt's anomaly score and flag outliers, such as careless or mis-scaled attempts."""
    return oddness(
        Questionnaires.of(
            _filter_trainable_attempts(_load_attempts_with_dimensions(spark, data_dir))
        )
    )


def impute_missing_scores(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Impute missing and held-out scores, and report the holdout RMSE."""
    attempts = _filter_trainable_attempts(load_attempts(spark, data_dir, "dimensions"))
    predictions = stage(impute(attempts))
    report(
        spark,
        f"{out_dir or new_shared_subdir(spark, 'imputation')}/report",
        evaluate_holdout_rmse(predictions, attempts),
    )
    return predictions


def predict_hiring(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train, save, reload and evaluate the hiring model, and return each attempt's hire probability."""
    out_dir = out_dir or new_shared_subdir(spark, "hiring")
    attempts = _filter_trainable_attempts(
        _load_attempts_with_dimensions(spark, data_dir)
    )
    _fit_hiring_model(spark, data_dir, attempts).save(spark, f"{out_dir}/model")
    scored = HiringModel.load(spark, f"{out_dir}/model").score(attempts)
    report(
        spark,
        f"{out_dir}/report",
        evaluate_holdout_auc(scored, read_table(spark, data_dir, "hiring_labels")),
    )
    return scored.select(
        "row_key", is_held_out().alias("is_held_out"), "hire_probability"
    )


def learn_similarity_weights(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Learn a weight and a cap per dimension and scale from retakes and hiring decisions."""
    attempts = _filter_trainable_attempts(
        _load_attempts_with_dimensions(spark, data_dir, LOAD_TIME)
    )
    diffs = build_example_diffs(attempts)
    metric = stage(
        learn_metric(attempts, diffs, _fit_hiring_model(spark, data_dir, attempts))
    )
    report(
        spark,
        f"{out_dir or new_shared_subdir(spark, 'metric')}/report",
        evaluate_holdout_match_rates(metric, diffs),
    )
    return metric


def similarity_with_learned_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find similar high scorers using weights and caps learned as in `learn_similarity_weights`."""
    all_attempts = _load_attempts_with_dimensions(spark, data_dir, LOAD_TIME)
    attempts = _filter_trainable_attempts(all_attempts)
    metric = learn_metric(
        attempts,
        build_example_diffs(attempts),
        _fit_hiring_model(spark, data_dir, attempts),
    )
    return similar_people_by_metric(qualify(all_attempts), metric)


def _load_attempts_with_dimensions(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    return load_attempts(spark, data_dir, "layout", "dimensions", *extra_columns)


def _filter_trainable_attempts(attempts: DataFrame) -> DataFrame:
    """Add the test-level scale to each attempt and keep those with enough dimensions for training."""
    return with_scale(attempts).filter(F.col("n_dims") >= DEFAULT_RULES.min_dims)


def _fit_hiring_model(
    spark: SparkSession, data_dir: str, attempts: DataFrame
) -> HiringModel:
    qualifiers = dimension_names(read_table(spark, data_dir, SCORES))
    return HiringModel.fit(
        attempts, read_table(spark, data_dir, "hiring_labels"), qualifiers
    )
