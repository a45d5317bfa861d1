"""Predict hiring outcomes with a logistic regression on an attempt's level and shape.

The level is the mean score on a ten-point scale; the shape is each dimension's deviation from it.
Missing dimensions have a feature value of 0, so one model covers every questionnaire.
Regularization shrinks the coefficients of rarely labelled dimensions towards zero.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from peermatch.functions.vectors import mean_score, scale_factor, rescale_and_clip
from peermatch.learning.holdout import is_held_out
from peermatch.operators.joins import join_lookup
from peermatch.storage.scratch import stage_with_metrics, new_scratch_dir
from peermatch.storage.tables import AppendTable

# The L2 penalty, as the precision of a Gaussian prior on each coefficient.
L2_PENALTY = 10.0
# Fitting raises an error if it reaches the iteration limit.
MAX_ITERATIONS, TOLERANCE = 1000, 1e-4
# The level is centered on this value to reduce collinearity with the intercept.
BASELINE_LEVEL = 7.0


@dataclass(frozen=True)
class HiringModel:
    """Log-odds of being hired: an `intercept`, a `level` coefficient and per-dimension `shape` coefficients."""

    intercept: float
    level: float
    shape: dict[str, float]

    @classmethod
    def fit(
        cls, attempts: DataFrame, labels: DataFrame, qualifiers: Sequence[str]
    ) -> HiringModel:
        """Fit the model on labelled attempts outside the holdout set.

        `attempts` must have `is_percent`, `layout` and `dimensions`; `qualifiers` lists all dimensions in
        byte order. Falls back to a level-only model unless both classes are present.
        """
        examples = build_training_examples(attempts, labels, qualifiers)
        n_examples, n_hired = examples.selectExpr(
            "count(*)", "count_if(label = 1)"
        ).first()
        if not 0 < n_hired < n_examples:
            return cls(0.0, 1.0, dict.fromkeys(qualifiers, 0.0))
        regression = LogisticRegression(
            regParam=L2_PENALTY / n_examples,
            standardization=False,
            maxIter=MAX_ITERATIONS,
            tol=TOLERANCE,
        ).fit(examples)
        if regression.summary.totalIterations >= MAX_ITERATIONS:
            raise RuntimeError(
                f"the hiring model did not converge in {MAX_ITERATIONS} iterations"
            )
        level, *shape = regression.coefficients.toArray().tolist()
        return cls(regression.intercept, level, dict(zip(qualifiers, shape)))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as a single JSON row, overwriting any existing model at `path`."""
        model_df = spark.range(1, numPartitions=1).select(
            F.lit(json.dumps(vars(self))).alias("model")
        )
        AppendTable(spark, path).replace(model_df)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> HiringModel:
        return cls(**json.loads(AppendTable(spark, path).read().first().model))

    def score(self, attempts: DataFrame) -> DataFrame:
        """Add `hire_probability`. Dimensions unseen in training contribute only to the level."""
        contributions_sql = "zip_with(points, per_dimension, (score, effect) -> (score - level) * nvl(effect, 0))"
        shape_term = F.expr(
            f"aggregate({contributions_sql}, 0D, (total, effect) -> total + effect)"
        )
        log_odds = (
            self.intercept + self.level * (F.col("level") - BASELINE_LEVEL) + shape_term
        )
        enriched = _with_mean_score(
            _with_dimension_values(attempts, self.shape, "double")
        )
        return enriched.select(
            *attempts.columns, (1 / (1 + F.exp(-log_odds))).alias("hire_probability")
        )


def build_training_examples(
    attempts: DataFrame, labels: DataFrame, qualifiers: Sequence[str]
) -> DataFrame:
    """Build and stage `label` and `features` for labelled attempts outside the holdout set.

    Each attempt has only a few of the dimensions, so the vectors are sparse. Spark has no SQL function
    to build sparse vectors, so they are written to Parquet as structs and read back as `VectorUDT`.
    """
    spark = attempts.sparkSession
    labelled = attempts.join(_non_null_labels(labels).filter(~is_held_out()), "row_key")
    feature_names = F.from_json(F.lit(json.dumps(list(qualifiers))), "array<string>")
    slots = F.transform(
        "dimensions",
        lambda name, position: F.struct(
            F.array_position(feature_names, name), position
        ),
    )
    known_slots = F.filter(
        slots.cast("array<struct<feature: int, place: int>>"),
        lambda slot: slot.feature > 0,
    )
    layouts = (
        attempts.select("layout", "dimensions")
        .distinct()
        .select("layout", F.sort_array(known_slots).alias("slots"))
    )
    shape_sql = "transform(slots.place, place -> nvl(get(points, place) - level, 0))"
    features_sql = f"""struct(
        0Y AS type, {len(qualifiers) + 1} AS size, array_prepend(slots.feature, 0) AS indices,
        array_prepend({shape_sql}, level - {BASELINE_LEVEL}D) AS values) AS features"""
    scratch_dir = str(new_scratch_dir(spark))
    enriched = _with_mean_score(join_lookup(labelled, layouts, ["layout"], ["row_key"]))
    enriched.selectExpr("label", features_sql).write.parquet(scratch_dir)
    return spark.read.schema(
        StructType().add("label", "double").add("features", VectorUDT())
    ).parquet(scratch_dir)


def evaluate_holdout_auc(
    predictions: DataFrame, labels: DataFrame
) -> dict[str, float | None]:
    """Compute holdout ROC AUC for the model and for a baseline that ranks by mean score."""
    holdout = stage_with_metrics(
        predictions.filter(is_held_out())
        .join(_non_null_labels(labels).filter(is_held_out()), "row_key")
        .select(
            "label",
            "hire_probability",
            (F.col("mean_score") / scale_factor(F.col("is_percent"))).alias("mean"),
        ),
        n_hired=F.sum("label"),
    )
    has_both_classes = 0 < (holdout.figures["n_hired"] or 0) < holdout.n_rows

    def compute_auc(column: str) -> float | None:
        evaluator = BinaryClassificationEvaluator(rawPredictionCol=column, numBins=0)
        return evaluator.evaluate(holdout.frame) if has_both_classes else None

    return {
        "n_held_out": holdout.n_rows,
        "area": compute_auc("hire_probability"),
        "baseline_area": compute_auc("mean"),
    }


def _non_null_labels(labels: DataFrame) -> DataFrame:
    return labels.filter("hired IS NOT NULL").selectExpr(
        "row_key", "double(hired) AS label"
    )


def _with_mean_score(attempts: DataFrame) -> DataFrame:
    points = rescale_and_clip(F.col("scores"), F.col("is_percent"))
    return attempts.withColumn("points", points).withColumn(
        "level", mean_score("points")
    )


def _with_dimension_values(
    attempts: DataFrame, values: dict[str, float], value_type: str
) -> DataFrame:
    """Add `per_dimension`, the value for each of an attempt's dimensions, looked up once per layout."""
    value_map = F.from_json(F.lit(json.dumps(values)), f"map<string, {value_type}>")
    layouts = attempts.select("layout", "dimensions").distinct()
    layout_values = layouts.select(
        "layout",
        F.transform("dimensions", lambda name: value_map[name]).alias("per_dimension"),
    )
    return join_lookup(attempts, layout_values, ["layout"], ["row_key"])
