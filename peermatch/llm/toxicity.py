"""Toxicity classifier trained to be invariant to identity terms.

The model is a logistic regression over binary word and stem features. Weights are non-negative,
so an insult contributes equally in long and short texts and padding cannot lower the score.
Labelled data often mention some groups mostly in abusive contexts, so a naive model learns that the
identity term itself is toxic. To mitigate this, each labelled sentence with an identity term is paired
with copies that mention other groups, and the loss penalises the squared logit difference within each pair
(counterfactual logit pairing, Garg et al. 2019).

Spark counts terms, selects the vocabulary and builds the examples and pairs. Only their short lists of
term indices are collected to the driver for training. Scoring is a single pass with no shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peermatch.llm.arrays import (
    to_list_array,
    flatten_lists,
    list_lengths,
    map_slices,
    rebatch_by_text_bytes,
    configure_arrow_batch_size,
)
from peermatch.llm.documents import null_to_empty
from peermatch.operators.joins import with_join_hint
from peermatch.storage.scratch import stage_with_metrics, scratch_scope

# Identity terms by category. Terms in the same tuple are interchangeable in a sentence.
IDENTITY_TERMS = (
    ("woman", "man"),
    ("women", "men"),
    ("girls", "boys"),
    ("female", "male", "transgender", "nonbinary"),
    ("gay", "lesbian", "bisexual", "queer", "homosexual", "straight", "heterosexual"),
    (
        "muslim",
        "jewish",
        "christian",
        "catholic",
        "hindu",
        "buddhist",
        "sikh",
        "atheist",
    ),
    (
        "muslims",
        "jews",
        "christians",
        "catholics",
        "hindus",
        "buddhists",
        "sikhs",
        "atheists",
    ),
    ("black", "white", "asian", "latino", "hispanic", "arab", "indigenous"),
    ("african", "american", "european", "chinese", "indian", "mexican"),
    ("immigrants", "refugees", "foreigners", "citizens"),
    ("disabled", "blind", "deaf", "autistic"),
    ("elderly", "young"),
)
# Prefix lengths used as stem features, so that unseen inflections and compounds are recognised.
STEM_LENGTHS = (4, 5, 6, 7)
# Lower bound on the intercept. Without it, separable data drives the bias too low for a single insult to flag a text.
MIN_BIAS = -3.0


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. `max_examples` caps both the labelled documents (half per class) and the distinct pairs."""

    max_examples: int = 20_000
    max_terms: int = 4096
    counterfactual_weight: float = 1.0
    ridge: float = 1e-6
    n_steps: int = 600
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic model whose logit is `bias` plus the weights of the terms present in a text. Stems end in ``-``."""

    weights: dict[str, float]
    bias: float = 0.0

    def score(self, text: Column) -> Column:
        """Return the probability that the whole text is toxic. Null and empty texts get the model's minimum score."""
        terms = list(self.weights)
        weights = np.array(list(self.weights.values()), float)

        def predict_proba(texts: pa.Array) -> pa.Array:
            return pa.array(
                _sigmoid(
                    self.bias
                    + _SparseBinaryMatrix(_encode_terms(texts, terms)) @ weights
                )
            )

        return _make_sliced_udf(predict_proba, "double")(text)


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train on the `docs` (`doc_id`, `text`) that have a match in `labels` (`doc_id`, `toxic` 0 or 1).

    Documents are sampled by id hash, and both classes are weighted equally in the loss. Null ids and
    labels are skipped, null text is treated as empty, rows are deduplicated, and conflicting labels
    resolve to toxic. If either class has no examples, the model scores every text 0.5.
    """
    configure_arrow_batch_size(docs.sparkSession)
    with scratch_scope():
        examples = stage_with_metrics(
            _sample_examples(docs, labels, config.max_examples),
            n_toxic=F.count_if("toxic"),
        )
        n_toxic = examples.figures["n_toxic"]
        if not 0 < n_toxic < examples.n_rows:
            return ToxicityModel({})
        vocabulary = _select_toxic_terms(
            examples.frame, n_toxic, examples.n_rows - n_toxic, config.max_terms
        )
        terms = vocabulary["term"].to_pylist()
        encode_udf = _make_sliced_udf(
            lambda texts: _encode_terms(texts, terms), "array<int>"
        )
        example_counts = (
            examples.frame.select(encode_udf("text").alias("terms"), "toxic")
            .groupBy("terms", "toxic")
            .count()
        )
        pairs = counterfactual_pairs(examples.frame, config.identity_terms)
        pair_diffs = (
            pairs.select(
                encode_udf("sentence").alias("old"), encode_udf("swapped").alias("new")
            )
            .groupBy(
                F.array_except("old", "new").alias("lost"),
                F.array_except("new", "old").alias("gained"),
            )
            .count()
            .orderBy(F.desc("count"), "lost", "gained")
            .limit(config.max_examples)
        )
        sorted_examples = example_counts.orderBy("terms", "toxic").limit(
            config.max_examples
        )
        weights, bias = _fit_logistic_regression(
            sorted_examples.toArrow(),
            pair_diffs.toArrow(),
            vocabulary["evidence"].to_numpy(),
            config,
        )
    return ToxicityModel(
        {term: float(weight) for term, weight in zip(terms, weights) if weight > 0},
        bias,
    )


def counterfactual_pairs(
    docs: DataFrame, identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS
) -> DataFrame:
    """Pair each lowercased `sentence` containing an identity term with one `swapped` copy per possible substitution."""
    alternatives = {
        term: [other for other in category if other != term]
        for category in identity_terms
        for term in category
    }
    substitution_map = F.create_map(
        *(F.lit(value) for entry in alternatives.items() for value in entry)
    )
    identity_pattern = "|".join(map(re.escape, alternatives)) or "(?!)"
    sentences = docs.select(
        F.explode(F.split(F.lower("text"), r"[.!?]\s|\n")).alias("sentence")
    )
    matched_terms = F.array_distinct(
        F.regexp_extract_all("sentence", F.lit(rf"(?U)\b(?:{identity_pattern})\b"), 0)
    )
    mentions = sentences.select("sentence", F.explode(matched_terms).alias("term"))
    swaps = mentions.withColumn(
        "other",
        F.explode(substitution_map.cast("map<string, array<string>>")[F.col("term")]),
    )
    term_pattern = F.concat(F.lit(r"(?U)\b\Q"), "term", F.lit(r"\E\b"))
    return swaps.select(
        "sentence",
        F.regexp_replace("sentence", term_pattern, F.col("other")).alias("swapped"),
    )


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    deduped_labels = labels.groupBy("doc_id").agg(
        F.max(F.col("toxic").cast("boolean")).alias("toxic")
    )
    matched_labels = deduped_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    toxic, clean = (
        matched_labels.filter(F.col("toxic") == label)
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples // 2)
        for label in (True, False)
    )
    sampled = docs.select("doc_id", null_to_empty("text").alias("text")).join(
        with_join_hint(stage_with_metrics(toxic.union(clean))), "doc_id"
    )
    return (
        sampled.groupBy("doc_id", "toxic")
        .agg(F.max("text").alias("text"))
        .select("text", "toxic")
    )


def _select_toxic_terms(
    examples: DataFrame, n_toxic: int, n_clean: int, max_terms: int
) -> pa.Table:
    """Select the terms most overrepresented in toxic examples relative to clean ones, ranked by `evidence`."""

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_bytes(batches):
            rows, word_ids, word_forms = _extract_words_and_stems(batch["text"])
            terms = word_forms.dictionary_encode()
            rows, term_ids = _distinct_row_term_pairs(
                rows, word_ids, terms.indices, len(terms.dictionary)
            )
            is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)[rows]
            counts = [
                np.bincount(term_ids[mask], minlength=len(terms.dictionary))
                for mask in (is_toxic, ~is_toxic)
            ]
            yield pa.record_batch(
                [terms.dictionary, *counts], names=["term", "toxic", "clean"]
            )

    counts = examples.mapInArrow(count_terms, "term string, toxic long, clean long")
    totals = counts.groupBy("term").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )
    lift = (F.col("toxic") / n_toxic) / ((F.col("clean") + 0.5) / (n_clean + 0.5))
    candidates = totals.filter(lift > 2).select(
        "term", (F.sqrt("toxic") * F.log(lift)).alias("evidence")
    )
    return candidates.orderBy(F.desc("evidence"), "term").limit(max_terms).toArrow()


def _extract_words_and_stems(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return each word's row and dictionary index, and the distinct words followed by their stems (null if too short)."""
    words = pc.utf8_split_whitespace(
        pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\pL\pM\pN\s]+", " ")
    )
    encoded = words.flatten().dictionary_encode()
    distinct_words = encoded.dictionary
    lengths = pc.utf8_length(encoded.dictionary)
    word_forms = [pc.if_else(pc.greater(lengths, 0), distinct_words, None)]
    for length in STEM_LENGTHS:
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(distinct_words, 0, length), "-", ""
        )
        word_forms.append(pc.if_else(pc.greater_equal(lengths, length), stems, None))
    return (
        np.repeat(np.arange(len(texts)), list_lengths(words)),
        encoded.indices.to_numpy(),
        pa.concat_arrays(word_forms),
    )


def _distinct_row_term_pairs(
    rows: np.ndarray, word_ids: np.ndarray, form_term_ids: pa.Array, n_terms: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (row, term id) pairs in ascending order, given the term id of each word form."""
    term_ids = (
        form_term_ids.fill_null(-1)
        .to_numpy()
        .reshape(1 + len(STEM_LENGTHS), -1)[:, word_ids]
    )
    return np.divmod(
        np.unique((rows * n_terms + term_ids)[term_ids >= 0]), max(n_terms, 1)
    )


def _encode_terms(texts: pa.Array, terms: list[str]) -> pa.ListArray:
    rows, word_ids, word_forms = _extract_words_and_stems(texts)
    rows, term_ids = _distinct_row_term_pairs(
        rows,
        word_ids,
        pc.index_in(word_forms, pa.array(terms, pa.string())),
        len(terms),
    )
    return to_list_array(
        term_ids.astype(np.int32), np.bincount(rows, minlength=len(texts))
    )


def _make_sliced_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column | str], Column]:
    @F.arrow_udf(return_type)
    def apply(texts: pa.Array) -> pa.Array:
        return map_slices(func, texts.cast(pa.string()))

    return apply


class _SparseBinaryMatrix:
    """Sparse binary matrix built from each row's list of nonzero column indices."""

    def __init__(self, column_indices: pa.Array | pa.ChunkedArray) -> None:
        self.n_rows = len(column_indices)
        self.columns = flatten_lists(column_indices)
        self.rows = np.repeat(
            np.arange(len(column_indices)), list_lengths(column_indices)
        )

    def __matmul__(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, weights[self.columns], self.n_rows)

    def column_sums(self, row_weights: np.ndarray, n_columns: int) -> np.ndarray:
        return np.bincount(self.columns, row_weights[self.rows], n_columns)


def _fit_logistic_regression(
    examples: pa.Table,
    pair_diffs: pa.Table,
    evidence: np.ndarray,
    config: TrainingConfig,
) -> tuple[np.ndarray, float]:
    """Minimise log loss + counterfactual penalty + weighted ridge subject to weights >= 0, using projected Adam."""
    features = _SparseBinaryMatrix(examples["terms"])
    removed = _SparseBinaryMatrix(pair_diffs["lost"])
    added = _SparseBinaryMatrix(pair_diffs["gained"])
    is_toxic = examples["toxic"].to_numpy()
    counts = examples["count"].to_numpy()
    n_pairs = pair_diffs["count"].to_numpy()
    sample_weights = (
        counts / np.where(is_toxic, counts[is_toxic].sum(), counts[~is_toxic].sum()) / 2
    )
    pair_weights = config.counterfactual_weight * n_pairs / max(n_pairs.sum(), 1)
    # Regularise low-evidence terms more strongly, so an incidental word in a single toxic text gets little weight.
    l2_penalty = config.ridge * (evidence.max(initial=0) / evidence) ** 4
    n_terms = len(evidence)

    def compute_gradient(weights: np.ndarray, bias: float) -> np.ndarray:
        residuals = sample_weights * (_sigmoid(features @ weights + bias) - is_toxic)
        logit_diff_grad = 2 * pair_weights * (removed @ weights - added @ weights)
        pairing_grad = removed.column_sums(
            logit_diff_grad, n_terms
        ) - added.column_sums(logit_diff_grad, n_terms)
        return np.append(
            features.column_sums(residuals, n_terms)
            + pairing_grad
            + l2_penalty * weights,
            residuals.sum(),
        )

    params, first_moment, second_moment = np.zeros((3, n_terms + 1))
    lower_bounds = np.append(np.zeros(n_terms), MIN_BIAS)
    for step in range(1, config.n_steps + 1):
        grad = compute_gradient(params[:-1], params[-1])
        first_moment = 0.9 * first_moment + 0.1 * grad
        second_moment = 0.98 * second_moment + 0.02 * grad**2
        learning_rate = 0.2 * (1 - step / config.n_steps)
        params = params - learning_rate * (first_moment / (1 - 0.9**step)) / (
            np.sqrt(second_moment / (1 - 0.98**step)) + 1e-12
        )
        params = np.maximum(params, lower_bounds)
    return params[:-1], float(params[-1])


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
