"""Document quality grading by ordinal regression on hashed text features.

All grades share one weight per feature, and ordered thresholds map the score (the sum of the weights) to grades:
P(grade above level j) = sigmoid(score - threshold j). The features are a text's terms, plus thermometer-encoded style
metrics such as its fraction of uppercase letters.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, size, xxhash64

from claimsieve.llm.arrays import (
    to_list_array,
    flag_run_starts,
    flatten,
    concat_ranges,
    lengths_to_row_indices,
    sigmoid,
)
from claimsieve.llm.frames import (
    make_arrow_udf,
    split_into_blocks,
    broadcast_model,
    valid_text,
    with_struct_fields,
)
from claimsieve.llm.texts import Texts, Words, split_lowercase_terms

HASH_BITS = 20
STEPS_PER_SCALE = 24

# A chi-squared value that almost none of a million uninformative features would reach by chance.
STRONG_EVIDENCE_CHI2 = 50

# Uppercase letters, digits, sentence punctuation, and all other visible ASCII symbols.
_BYTE_CLASSES = (
    bytes(range(65, 91)),
    b"0123456789",
    b".,",
    rb"""!"#$%&'()*+-/:;<=>?@[\]^_`{|}~""",
)
_NUM_SCALES = len(_BYTE_CLASSES) + 4
_NUM_FEATURES = (1 << HASH_BITS) + _NUM_SCALES * STEPS_PER_SCALE


@dataclass(frozen=True)
class OrdinalModel:
    """The observed grades in ascending order, the thresholds between adjacent grades, and one weight per feature."""

    grades: np.ndarray
    thresholds: np.ndarray
    weights: np.ndarray


def train(
    docs: DataFrame,
    ratings: DataFrame,
    max_ratings: int = 20_000,
    max_features: int = 4_000_000,
    ridge: float = 0.01,
) -> OrdinalModel:
    """Fit a model to ``ratings``: rows of ``doc_id`` and an integer ``grade``, where higher is better.

    Training data is sampled by a hash of the ids, and capped at ``max_ratings`` ratings and ``max_features`` features
    summed over documents. Ratings containing nulls are dropped and duplicates count once; conflicting grades for the
    same document all count.
    """

    def extract_feature_lists(texts: pa.Array) -> list:
        rows, features = _extract_features(texts)
        return [
            to_list_array(np.searchsorted(rows, np.arange(len(texts) + 1)), features)
        ]

    valid_ratings = (
        ratings.select("doc_id", col("grade").cast("long")).dropna().distinct()
    )
    sampled_ratings = (
        valid_ratings.withColumn("draw", xxhash64("doc_id"))
        .orderBy("draw", "grade")
        .limit(max_ratings)
    )
    features = make_arrow_udf(extract_feature_lists, "features array<int>")(
        valid_text()
    )["features"].alias("features")
    examples = docs.select("doc_id", "text").join(broadcast(sampled_ratings), "doc_id")
    examples = examples.select("draw", "grade", features).distinct()
    first_block = next(
        split_into_blocks(
            examples, examples.columns, size("features") + 1, max_features
        ),
        None,
    )
    if first_block is None:
        return OrdinalModel(np.empty(0, np.int64), np.empty(0), np.zeros(_NUM_FEATURES))
    sample = first_block.orderBy(*examples.columns).toArrow()
    rows, features = flatten(sample["features"].combine_chunks())
    return fit(rows, features.to_numpy(), sample["grade"].to_numpy(), ridge)


def grade(
    docs: DataFrame, model: OrdinalModel, min_grade: int, min_probability: float = 0.5
) -> DataFrame:
    """Add ``expected_grade``, ``tail_probability`` (of ``min_grade`` or better) and a ``selected`` flag.

    Each row is graded on its full text, without a shuffle; null text is treated as empty. A row is selected if its tail
    probability is at least ``min_probability``. A model trained on no ratings returns nulls and selects every row.
    """
    model_bc = broadcast_model(docs.sparkSession, model)

    def predict(texts: pa.Array) -> tuple:
        grades = model_bc.value.grades
        thresholds = model_bc.value.thresholds
        weights = model_bc.value.weights
        if not len(grades):
            return pa.nulls(len(texts)), pa.nulls(len(texts)), np.ones(len(texts), bool)
        rows, features = _extract_features(texts)
        scores = np.bincount(rows, weights[features], len(texts))
        prob_at_least = sigmoid(
            scores[:, None] - np.concatenate([[-np.inf], thresholds, [np.inf]])
        )
        tail_prob = prob_at_least[:, np.searchsorted(grades, min_grade)]
        return -np.diff(prob_at_least) @ grades, tail_prob, tail_prob >= min_probability

    schema = "expected_grade double, tail_probability double, selected boolean"
    return with_struct_fields(docs, make_arrow_udf(predict, schema)(valid_text()))


def _get_distinct_hashes(words: Words, bits: int) -> np.ndarray:
    """Return ``row << 32 | hash`` for each distinct hash of each text."""
    keys = np.sort(
        lengths_to_row_indices(words.counts) << 32
        | (words.hashes() >> 64 - bits).view(np.int64)
    )
    return keys[flag_run_starts(keys)]


def _extract_features(array: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and feature index of each active feature, in ascending order."""
    texts = Texts.of(array)
    terms = split_lowercase_terms(array)
    lines = texts.lines()
    term_keys = _get_distinct_hashes(terms, HASH_BITS)

    def get_distinct_ratio(keys: np.ndarray, words: Words) -> np.ndarray:
        return np.bincount(keys >> 32, minlength=len(array)) / np.maximum(
            words.counts, 1
        )

    def get_byte_ratio(byte_class: bytes) -> np.ndarray:
        positions = np.flatnonzero(
            texts.flags(bytes(byte in byte_class for byte in range(256)))
        )
        return np.diff(np.searchsorted(positions, texts.offsets)) / np.maximum(
            texts.lengths, 1
        )

    style_metrics = [
        *(np.sqrt(get_byte_ratio(byte_class)) for byte_class in _BYTE_CLASSES),
        get_distinct_ratio(term_keys, terms),
        get_distinct_ratio(_get_distinct_hashes(lines, 32), lines),
        np.log2(1 + terms.counts) / 12,
        np.log2(1 + terms.counts / np.maximum(lines.counts, 1)) / 8,
    ]
    step_counts = (
        np.minimum(np.column_stack(style_metrics), 1) * STEPS_PER_SCALE
    ).astype(np.int64)
    start_keys = np.arange(len(array))[:, None] << 32 | (
        1 << HASH_BITS
    ) + STEPS_PER_SCALE * np.arange(_NUM_SCALES)
    keys = np.sort(
        np.concatenate(
            [term_keys, concat_ranges(start_keys.ravel(), step_counts.ravel())]
        ),
        kind="stable",
    )
    return keys >> 32, keys & 0xFFFFFFFF


def fit(
    rows: np.ndarray, features: np.ndarray, ratings: np.ndarray, ridge: float
) -> OrdinalModel:
    """Maximize the cumulative-link likelihood, given the active features as (row, feature) index pairs."""
    grades, levels = np.unique(ratings, return_inverse=True)
    weights = np.zeros(_NUM_FEATURES)
    num_thresholds = len(grades) - 1
    if not num_thresholds:
        return OrdinalModel(grades, np.empty(0), weights)
    selected, weight_scales = _select_features(rows, features, levels)
    feature_to_column = np.full(_NUM_FEATURES, -1, np.int32)
    feature_to_column[selected] = np.arange(len(selected))
    columns = feature_to_column[features]
    rows, columns = rows[columns >= 0], columns[columns >= 0].astype(np.intp)

    # The parameters are the first threshold, the log gaps between thresholds, and the weights divided by their scales.
    def unpack_params(params: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return (
            np.cumsum([params[0], *np.exp(params[1:num_thresholds])]),
            weight_scales * params[num_thresholds:],
        )

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        thresholds, coefs = unpack_params(params)
        scores = np.bincount(rows, coefs[columns], len(levels))
        bounds = np.concatenate([[-np.inf], thresholds, [np.inf]])
        lower = bounds[levels] - scores
        upper = bounds[levels + 1] - scores
        raw_coefs = params[num_thresholds:]
        gap_factor = -np.expm1(lower - upper)
        loss = (
            np.sum(
                np.logaddexp(0, lower) + np.logaddexp(0, -upper) - np.log(gap_factor)
            )
            + ridge * raw_coefs @ raw_coefs / 2
        )
        grad_lower = sigmoid(lower) + 1 / gap_factor - 1
        grad_upper = 1 - 1 / gap_factor - sigmoid(-upper)
        grad_thresholds = (
            np.bincount(levels, grad_lower)[1:] + np.bincount(levels, grad_upper)[:-1]
        )
        grad_gaps = np.cumsum(grad_thresholds[::-1])[::-1] * [1, *np.diff(thresholds)]
        grad_coefs = ridge * raw_coefs - weight_scales * np.bincount(
            columns, (grad_lower + grad_upper)[rows], len(selected)
        )
        return loss / len(levels), np.concatenate([grad_gaps, grad_coefs]) / len(levels)

    thresholds, weights[selected] = unpack_params(
        _minimize_lbfgs(loss_and_gradient, np.zeros(num_thresholds + len(selected)))
    )
    return OrdinalModel(grades, thresholds, weights)


def _select_features(
    rows: np.ndarray, features: np.ndarray, levels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the selected features and a weight scale for each, from 0 to 1, based on its chi-squared statistic.

    With a uniform penalty, thousands of noise terms would outweigh a rare term that always indicates a low grade.
    """
    overall_freq = np.bincount(features, minlength=_NUM_FEATURES) / len(levels)
    explained_variance = np.zeros(_NUM_FEATURES)
    for level, count in enumerate(np.bincount(levels)):
        level_freq = (
            np.bincount(features[(levels == level)[rows]], minlength=_NUM_FEATURES)
            / count
        )
        explained_variance += count / len(levels) * (level_freq - overall_freq) ** 2
    chi2 = (
        len(levels)
        * explained_variance
        / np.maximum(overall_freq * (1 - overall_freq), 1e-12)
    )
    # An uninformative feature has an expected chi-squared of about 1 per threshold.
    selected = np.flatnonzero(chi2 > 2 * levels.max())
    return selected, chi2[selected] ** 2 / (
        chi2[selected] ** 2 + STRONG_EVIDENCE_CHI2**2
    )


def _minimize_lbfgs(
    objective: Callable, params: np.ndarray, max_iter: int = 300, history_size: int = 10
) -> np.ndarray:
    """Minimize using L-BFGS with a backtracking line search. ``objective`` returns its value and gradient."""
    value, gradient = objective(params)
    history: list[tuple[np.ndarray, np.ndarray]] = []
    for _ in range(max_iter):
        direction, alphas = -gradient, []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction = direction - alphas[-1] * grad_diff
        if history:
            step, grad_diff = history[-1]
            direction *= step @ grad_diff / (grad_diff @ grad_diff)
        for step, grad_diff in history:
            direction += (
                alphas.pop() - grad_diff @ direction / (step @ grad_diff)
            ) * step

        for _ in range(40):
            with np.errstate(all="ignore"):
                new_value, new_gradient = objective(params + direction)
            if new_value <= value + 1e-4 * (gradient @ direction):
                break
            direction /= 2
        if not value - new_value > 1e-7 * value:
            break
        if direction @ (new_gradient - gradient) > 0:
            history = [*history, (direction, new_gradient - gradient)][-history_size:]
        params = params + direction
        value = new_value
        gradient = new_gradient
    return params
