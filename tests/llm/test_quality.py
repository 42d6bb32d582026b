"""Tests for the ordinal regression quality model."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql.functions import lit

from claimsieve.llm import quality
from tests.llm.corpora import EDGE_CASE_TEXTS, create_docs_df, generate_text


def create_ratings_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, grade int")


def test_fit_recovers_true_weights_and_thresholds():
    rng = np.random.default_rng(11)
    features = rng.random((20_000, 3)) < 0.5
    weights = [2.0, -1.0, 0.5]
    thresholds = [-1.0, 0.5, 2.5]
    ratings = 10 * np.searchsorted(
        thresholds, features @ weights + rng.logistic(size=len(features))
    )
    model = quality.fit(*np.nonzero(features), ratings, ridge=1e-4)
    assert model.grades.tolist() == [0, 10, 20, 30]
    assert model.thresholds == pytest.approx(thresholds, abs=0.1)
    assert model.weights[:3] == pytest.approx(weights, abs=0.1)


def test_model_trained_on_bounded_sample_grades_held_out_documents(spark):
    rng, rows = random.Random(12), []
    for doc_id in range(450):
        # "grumbleword" is a synthetic toxic term.
        text = generate_text(rng, rng.randint(30, 150))
        rows.append(
            (
                doc_id,
                [f"{text} grumbleword", text.upper().replace(" ", "!! "), text][
                    doc_id % 3
                ],
            )
        )
    rows += [
        (999, f"{generate_text(rng, 60, 'ka')} " * 500 + "grumbleword"),
        rows[0],
        (None, rows[2][1]),
    ]
    ratings = [
        *((doc_id, [1, 3, 5][doc_id % 3]) for doc_id in range(300)),
        (0, 1),
        (1, None),
        (None, 5),
        (5000, 1),
    ]
    docs_df = create_docs_df(
        spark, [*rows, *enumerate(EDGE_CASE_TEXTS, 1000)]
    ).withColumns({"grade": lit("own"), "selected": lit(0)})

    model = quality.train(
        docs_df, create_ratings_df(spark, ratings), max_ratings=250, max_features=25_000
    )
    result = quality.grade(docs_df, model, min_grade=4).collect()
    assert len(result) == len(rows) + len(EDGE_CASE_TEXTS)
    for r in result:
        assert (
            1 <= round(r.expected_grade, 9) <= 5
            and 0 <= r.tail_probability <= 1
            and r.grade == "own"
        )
    held_out = [r for r in result if r.doc_id in range(300, 450)]
    assert np.mean([r.selected == (r.doc_id % 3 == 2) for r in held_out]) > 0.97
    assert (
        np.mean([abs(r.expected_grade - [1, 3, 5][r.doc_id % 3]) for r in held_out])
        < 0.2
    )
    assert {r.doc_id: r.selected for r in result if r.doc_id in (None, 999)} == {
        None: True,
        999: False,
    }


def test_handles_no_ratings_single_grade_and_empty_input(spark):
    docs_df = create_docs_df(spark, [(1, "some text")])
    untrained_model, single_grade_model = (
        quality.train(docs_df, create_ratings_df(spark, rows))
        for rows in ([], [(1, 2)])
    )
    assert quality.grade(docs_df, untrained_model, 3).collect() == [
        (1, "some text", None, None, True)
    ]
    assert quality.grade(docs_df, single_grade_model, 3).collect() == [
        (1, "some text", 2.0, 0.0, False)
    ]
    assert (
        quality.grade(create_docs_df(spark, []), single_grade_model, 3).collect() == []
    )
