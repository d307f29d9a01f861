"""Test ordinal regression on texts with known severity. Toxic words are synthetic stems with random suffixes."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tastemill.llm import toxicity
from tastemill.llm.adam import sigmoid
from tastemill.llm.tables import read_corpus_table
from tastemill.llm.toxicity import fit_severity, grade_toxicity
from tastemill.sources.storage import create_local_df
from tests.llm.corpora import (
    documents,
    make_edge_case_documents,
    generate_text,
    generate_words,
    with_conflicting_columns,
)
from tests.support import data_dir, to_pandas, collect_rows

STEMS = ("", "grumx", "snarq", "vyzzl")


@pytest.fixture(scope="module")
def graded(spark):
    rng, rows = random.Random(0), []
    for doc_id in range(800):
        words = generate_words(rng, rng.randint(20, 150))
        for suffix in generate_words(rng, 3 * (doc_id % 4 > 0)):
            words.insert(rng.randrange(len(words)), STEMS[doc_id % 4] + suffix)
        rows.append((doc_id, " ".join(words)))
    return documents(spark, rows).withColumn("grade", F.col("doc_id") % 4)


@pytest.fixture(scope="module")
def model(graded):
    return fit_severity(graded, graded.where("doc_id < 600"))


def test_predicts_held_out_grades_with_increasing_thresholds(graded, model):
    scored = to_pandas(grade_toxicity(graded.where("doc_id >= 600"), model))
    true_grades = scored.doc_id % 4
    assert (np.diff(model.thresholds) > 0).all() and (
        scored.grade == true_grades
    ).mean() > 0.97
    assert (scored.expected_severity - true_grades).abs().mean() < 0.15 and (
        scored.toxic == (true_grades > 0)
    ).all()


def test_ordinal_fit_recovers_true_parameters():
    rng = np.random.default_rng(1)
    counts = rng.integers(6, size=(8000, 2))
    exceedance_probs = sigmoid(
        (np.log1p(counts) @ [2.0, -1.0])[:, None] - [0.0, 1.0, 3.0]
    )
    grades = (rng.random((8000, 1)) < exceedance_probs).sum(axis=1)
    features = toxicity.FeatureCounts(
        *np.indices(counts.shape).reshape(2, -1), counts.ravel(), np.full(8000, 147)
    )
    fitted_model = toxicity._fit_ordinal_model(np.arange(2), features, grades, lasso=0)
    assert [*fitted_model.weights, *fitted_model.thresholds] == pytest.approx(
        [2, -1, 0, 1, 3], abs=0.15
    )


def test_binary_labels_produce_tiers_and_generalize_to_held_out_documents(spark):
    docs_df, labels_df = (
        read_corpus_table(spark, data_dir("sf0.1"), name)
        for name in ("documents", "labels")
    )
    grades_df = labels_df.select("doc_id", F.col("toxic").alias("grade"))
    fitted_model = fit_severity(docs_df, grades_df.where("doc_id % 4 > 0"), tiers=3)
    held_out_df = grades_df.where("doc_id % 4 = 0").toDF("doc_id", "truth")
    scored = to_pandas(
        grade_toxicity(docs_df, fitted_model).join(held_out_df, "doc_id")
    )
    assert set(scored.grade) == {0, 1, 2, 3}
    assert (
        scored.toxic[scored.truth == 1].mean() > 0.9
        and scored.toxic[scored.truth == 0].mean() < 0.01
    )


def test_scores_edge_case_rows_and_detects_toxicity_at_end_of_long_text(spark, model):
    rows = [
        *make_edge_case_documents(),
        (99, generate_text(7, 20_000) + " VYZZLED, vyzzling vyzzlers! Vyzzl."),
    ]
    scored = to_pandas(
        grade_toxicity(with_conflicting_columns(documents(spark, rows)), model)
    )
    assert len(scored) == len(rows) and scored.doc_id[scored.toxic].tolist() == [99]
    assert (scored.expected_severity[scored.doc_id.isin([1, 2, 3])] == 0).all()


@pytest.mark.parametrize("labels", [[], [(0, 0), (None, 2), (1, None), (2, -1)]])
def test_predicts_non_toxic_when_trained_without_toxic_examples(spark, graded, labels):
    fitted_model = fit_severity(
        graded, create_local_df(spark, labels, "doc_id long, grade int"), tiers=3
    )
    assert collect_rows(
        grade_toxicity(graded, fitted_model).drop("doc_id").distinct()
    ) == [(False, 0.0, 0, 0.0)]
