"""Tests for toxicity severity scoring. The "insults" are synthetic words."""

import random
import string

import numpy as np
import pytest

from tests.comparison import to_sorted_records, rows
from tests.llm.corpora import (
    make_corpus_df,
    replace_random_words,
    edge_case_rows,
    random_text,
    random_words,
)
from tickloom.llm import toxicity
from tickloom.llm.ordinal import fit_cumulative_link, negative_log_likelihood
from tickloom.llm.toxicity import fit_severity_model, score_severity
from tickloom.workspace import ScratchSpace

INSULTS = {0: [], 1: ["grumb", "whimp"], 2: ["blagh", "pychy"], 5: ["zugxy", "qwump"]}


def graded_text(seed: int) -> tuple[int, str]:
    rng = random.Random(seed)
    grade = rng.choice([0, 0, *INSULTS])
    words = random_words(seed, rng.randint(5, 120))
    if grade:
        words.insert(
            rng.randrange(len(words)),
            rng.choice(INSULTS[grade]) + rng.choice(["", "s", "ing"]),
        )
    return grade, " ".join(words)


def grades(spark, labels):
    return spark.createDataFrame(labels, "doc_id BIGINT, grade INT").selectExpr(
        "*", "'clash' AS text"
    )


@pytest.fixture(scope="module")
def model(spark):
    examples = {seed: graded_text(seed) for seed in range(900)}
    docs = make_corpus_df(
        spark,
        [(seed, text) for seed, (_, text) in examples.items()] + edge_case_rows(),
        "grade",
        "lot",
    )
    labels = [(seed, grade) for seed, (grade, _) in examples.items()]
    edge_case_labels = [*labels[:5], (None, 1), (3, None), (9000, 2), (-5, 1)]
    return fit_severity_model(
        docs, grades(spark, labels + edge_case_labels), max_rows=800
    )


def test_predicts_grade_and_severity_of_held_out_texts(spark, model):
    true_grades, texts = zip(*map(graded_text, range(1000, 1300)))
    predictions = to_sorted_records(
        score_severity(
            make_corpus_df(spark, list(enumerate(texts)), "severity", "grade"), model
        ).drop("text")
    )
    severity = np.array([row["severity"] for row in predictions])
    assert (
        np.mean([row["grade"] == grade for row, grade in zip(predictions, true_grades)])
        >= 0.97
    )
    assert np.abs(severity - true_grades).mean() < 0.15
    assert list(model.grades) == list(INSULTS) and (np.diff(model.thresholds) > 0).all()
    np.testing.assert_allclose(
        [np.dot(row["probabilities"], model.grades) for row in predictions], severity
    )
    np.testing.assert_allclose([sum(row["probabilities"]) for row in predictions], 1)


def test_detects_inflected_insult_at_end_of_long_text(spark, model):
    long_text = random_text(1, 200_000)
    scored_df = score_severity(
        make_corpus_df(spark, [(1, long_text), (2, f"{long_text} ZUGXYish!")]), model
    )
    assert rows(scored_df.selectExpr("doc_id", "grade > 0")) == [(1, False), (2, True)]


def test_edge_case_rows_are_non_toxic_and_empty_input_returns_no_rows(spark, model):
    assert rows(
        score_severity(make_corpus_df(spark, edge_case_rows()), model).select("grade")
    ) == [(0,)] * len(edge_case_rows())
    assert score_severity(make_corpus_df(spark, []), model).collect() == []


def test_toxic_near_duplicates_do_not_bias_model_against_benign_words(spark):
    examples = [graded_text(seed) for seed in range(300)]
    examples += [
        (5, f"{replace_random_words(random_text(1, 600, 'south'), seed, 2)} zugxy")
        for seed in range(200)
    ]
    docs = make_corpus_df(
        spark, [(doc_id, text) for doc_id, (_, text) in enumerate(examples)]
    )
    model = fit_severity_model(
        docs,
        grades(spark, [(doc_id, grade) for doc_id, (grade, _) in enumerate(examples)]),
    )
    scored_df = score_severity(
        make_corpus_df(spark, [(1, random_text(1, 600, "south")), (2, "a qwump")]),
        model,
    )
    assert rows(scored_df.select("doc_id", "grade")) == [(1, 0), (2, 5)]


@pytest.mark.parametrize(
    ("labels", "severity"), [([], 0), ([(1, 3), (2, 3)], 3), ([(1, 0), (2, 1)], 0.5)]
)
def test_falls_back_to_base_rate_with_too_few_labels(spark, labels, severity):
    docs = make_corpus_df(spark, [(1, "one"), (2, "two")])
    scored_df = score_severity(docs, fit_severity_model(docs, grades(spark, labels)))
    assert (
        rows(scored_df.select("severity", "grade"))
        == [(pytest.approx(severity), int(severity))] * 2
    )


def test_fit_recovers_true_model_parameters():
    rng = np.random.default_rng(1)
    weights = np.array([2, -1, 0, 0.5])
    thresholds = np.array([-0.5, 1, 2.5])
    features = rng.random((20_000, 4)) < 0.4
    levels = np.searchsorted(
        thresholds, features @ weights + rng.logistic(size=len(features))
    )
    fitted_params = fit_cumulative_link(*np.nonzero(features), levels, 4, lasso=0.1)
    np.testing.assert_allclose(
        np.concatenate(fitted_params), [*weights, *thresholds], atol=0.08
    )


def test_gradients_match_finite_differences():
    params = np.array([-30, 0.3, 1, 2, -1, 0.5, 0.7])
    levels = np.array([3, 1, 2, 0])

    def compute_loss(x: np.ndarray):
        return negative_log_likelihood(x[:4], x[4:], levels)

    numeric_grad = [
        (compute_loss(params + step)[0] - compute_loss(params - step)[0]) / 2e-6
        for step in 1e-6 * np.eye(len(params))
    ]
    np.testing.assert_allclose(
        np.concatenate(compute_loss(params)[1:]), numeric_grad, atol=1e-6
    )


def test_learns_every_insult_in_large_vocabulary(spark):
    insults = [
        "".join(random.Random(seed).choices(string.ascii_lowercase, k=10))
        for seed in range(300)
    ]
    train_suffixes = [*insults * 8, *[""] * 4000]
    docs = make_corpus_df(
        spark,
        [
            (seed, f"{random_text(seed, 12)} {word}")
            for seed, word in enumerate(train_suffixes)
        ],
    )
    model = fit_severity_model(
        docs,
        grades(
            spark, [(seed, int(bool(word))) for seed, word in enumerate(train_suffixes)]
        ),
    )
    held_out = list(enumerate([*insults, *[""] * 100], 10_000))
    scored_df = score_severity(
        make_corpus_df(
            spark,
            [(seed, f"{random_text(seed, 12)} {word}") for seed, word in held_out],
        ),
        model,
    )
    assert dict(scored_df.select("doc_id", "grade").collect()) == {
        seed: int(bool(word)) for seed, word in held_out
    }


def test_distributed_design_matrix_matches_local_sums(spark, monkeypatch):
    rng = np.random.default_rng(1)
    examples = [
        (i, i % 3, np.flatnonzero(rng.random(6) < 0.3).tolist()) for i in range(90)
    ]
    examples_df = spark.createDataFrame(
        examples, "lot BIGINT, level BIGINT, columns ARRAY<INT>"
    )
    params = (rng.normal(size=6), np.array([-0.5, 1]))
    active_mask = np.arange(6) % 2 == 0
    with ScratchSpace() as scratch:
        local = toxicity._materialize_design(examples_df, np.full(3, 30), 6, scratch)
        monkeypatch.setattr(toxicity, "_COLLECTED_FEATURES", 0)
        distributed = toxicity._materialize_design(
            examples_df, np.full(3, 30), 6, scratch
        )
        for left, right in (
            (local, distributed),
            (local.only(active_mask), distributed.only(active_mask)),
        ):
            assert type(left) is not type(right)
            np.testing.assert_array_equal(left.column_counts, right.column_counts)
            np.testing.assert_allclose(left.sums(*params), right.sums(*params))
