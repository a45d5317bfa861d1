"""The insults and identity mentions in these tests are synthetic data for training and evaluating the classifier."""

import zlib

import pytest
from pyspark.sql import functions as F

from peermatch.llm.queries import toxicity_scores, training_labels
from peermatch.llm.toxicity import TrainingConfig, counterfactual_pairs, fit_toxicity
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_prose,
    collect_sorted_rows,
    read_sample_rows,
    table,
)
from tests.support import sample_data_path

LABELS_SCHEMA = "doc_id long, toxic int"
INSULTS = ["dimwit", "nitwit", "halfwit"]


def fit(spark, examples, **options):
    docs_df = table(spark, enumerate(text for text, _ in examples))
    return fit_toxicity(
        docs_df,
        table(spark, enumerate(label for _, label in examples), LABELS_SCHEMA),
        TrainingConfig(**options),
    )


def scores(spark, model, texts):
    scored_df = table(spark, enumerate(texts)).select(
        "doc_id", model.score(F.col("text"))
    )
    return [score for _, score in sorted(scored_df.collect())]


@pytest.fixture
def biased(rng):
    """Return training data where one identity term appears in every toxic example and no non-toxic ones."""
    toxic_examples = [
        (f"{generate_prose(rng, 2)} That gay neighbour is a {rng.choice(INSULTS)}!", 1)
        for _ in range(60)
    ]
    return toxic_examples + [
        (f"{generate_prose(rng, 2)} That neighbour is a baker.", 0) for _ in range(200)
    ]


def test_counterfactual_pairing_removes_false_positives_on_neutral_mentions(
    spark, biased
):
    texts = [
        "My gay friend bakes.",
        "My straight friend bakes.",
        "You gay nitwit.",
        "You straight nitwit.",
    ]
    baseline_scores = scores(spark, fit(spark, biased, counterfactual_weight=0), texts)
    debiased_scores = scores(spark, fit(spark, biased), texts)
    assert baseline_scores[0] > 0.7 > baseline_scores[1]
    assert max(debiased_scores[:2]) < 0.1 and min(debiased_scores[2:]) > 0.7
    assert debiased_scores[::2] == pytest.approx(debiased_scores[1::2], abs=0.01)


def test_only_whole_identity_terms_are_swapped(spark):
    docs_df = table(
        spark, [(1, "Many Women like women's ramen. No one else."), (2, None)]
    )
    assert collect_sorted_rows(counterfactual_pairs(docs_df)) == [
        ("many women like women's ramen", "many men like men's ramen")
    ]
    assert collect_sorted_rows(counterfactual_pairs(docs_df, identity_terms=())) == []


def test_scores_edge_case_and_long_texts_without_truncation(spark, rng, biased):
    padding = generate_prose(rng, 50_000)
    model = fit(spark, biased, max_examples=100)
    *edge_case_scores, clean_score, toxic_score = scores(
        spark, model, [*EDGE_CASE_TEXTS, padding, f"{padding} DIMWITS"]
    )
    assert (
        all(0 < score < 0.1 for score in [*edge_case_scores, clean_score])
        and toxic_score > 0.7
    )


def test_training_handles_edge_case_rows_deterministically(spark, biased):
    texts, labels = (list(enumerate(column)) for column in zip(*biased))
    texts += [*texts[:9], (None, "dimwit"), (-1, None), (-2, ""), (-3, "unlabelled")]
    labels += [*labels[:9], (0, 0), (None, 1), (-1, 0), (-2, 0), (-3, None), (-4, 1)]
    model = fit_toxicity(table(spark, texts), table(spark, labels, LABELS_SCHEMA))
    assert [score > 0.7 for score in scores(spark, model, ["halfwit", "baker"])] == [
        True,
        False,
    ]
    assert model == fit_toxicity(
        table(spark, texts[::-1]).repartition(3),
        table(spark, labels[::-1], LABELS_SCHEMA),
    )


@pytest.mark.parametrize(
    "examples", [[], [("a", 0)], [("a", 1)], [("a", 0), ("a", 1)], [(None, 0), ("", 1)]]
)
def test_uninformative_training_data_yields_neutral_scores(spark, examples):
    assert scores(spark, fit(spark, examples), ["a", None]) == pytest.approx([0.5, 0.5])


def test_held_out_precision_and_recall_on_sample_data(spark):
    # Cross-validated recall on the training labels is 89%; some toxic texts contain no indicative words.
    scale_factor, min_recall = "sf0.1", 0.85
    rows = toxicity_scores(spark, sample_data_path(scale_factor)).collect()
    assert len(rows) == len(read_sample_rows("documents", scale_factor))
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    assert all(row.predicted == (row.score >= 0.7) for row in rows)
    held_out = {row.doc_id: row.predicted for row in rows if row.held_out}
    assert not held_out.keys() & {
        row.doc_id
        for row in training_labels(spark, sample_data_path(scale_factor)).collect()
    }
    outcomes = [
        (row["toxic"], held_out.get(row["doc_id"]))
        for row in read_sample_rows("labels", scale_factor)
    ]
    true_positives = outcomes.count((1, 1))
    assert true_positives >= min_recall * (true_positives + outcomes.count((1, 0)))
    assert true_positives >= 0.95 * (true_positives + outcomes.count((0, 1)))
