"""Test the ordinal quality classifier on held-out documents."""

import random

import numpy as np
import pytest

from replenish.llm.quality_grades import fit_grade_model, grade_documents
from replenish.llm.queries import GOOD, JUNK, TOXIC, ratings_from_labels
from replenish.sources.tables import read_table
from tests.helpers import collect_sorted, table
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

RATINGS_SCHEMA = "doc_id BIGINT, grade INT"
GRADES = [1, 2, 4, 5]


@pytest.fixture(scope="module")
def rated(spark):
    """Return rated documents in which lower grades have a higher fraction of noisy words."""
    rng, rows = random.Random(0), []
    for doc_id in range(1200):
        noise_rate = [0.9, 0.5, 0.2, 0.0][doc_id % 4]
        words = [
            word + "##" * (rng.random() < noise_rate)
            for word in generate_text(doc_id, 120).split()
        ]
        rows.append((doc_id, " ".join(words), GRADES[doc_id % 4]))
    return make_documents_df(spark, rows, "doc_id BIGINT, text STRING, grade INT")


@pytest.fixture(scope="module")
def model(rated):
    return fit_grade_model(rated, rated.where("doc_id < 1000"))


def test_predicts_ordinal_grades_for_held_out_documents(rated, model):
    graded_pdf = grade_documents(
        rated.where("doc_id >= 1000"), model, min_grade=4
    ).toPandas()
    assert list(model.grades) == GRADES and all(np.diff(model.thresholds) > 0)
    assert (graded_pdf.expected_grade - graded_pdf.grade).abs().mean() < 0.3
    assert (graded_pdf.kept == (graded_pdf.grade >= 4)).mean() > 0.95

    tail_probs = 1 / (
        1
        + np.exp(
            np.array(model.thresholds) - graded_pdf.quality_score.to_numpy()[:, None]
        )
    )
    grade_probs = -np.diff(tail_probs, prepend=1, append=0)
    assert np.allclose(grade_probs @ GRADES, graded_pdf.expected_grade)
    assert np.allclose(grade_probs[:, 2:].sum(axis=1), graded_pdf.tail_probability)


def test_predicts_held_out_labels_on_sample_corpus(spark, larger_shop):
    docs_df = read_table(spark, larger_shop, "documents").repartition(4)
    ratings_df = ratings_from_labels(read_table(spark, larger_shop, "labels"))
    fitted_model = fit_grade_model(docs_df, ratings_df.where("doc_id % 5 > 0"))
    held_out_df = docs_df.join(ratings_df.where("doc_id % 5 = 0"), "doc_id")
    graded_pdf = (
        grade_documents(held_out_df, fitted_model, GOOD)
        .select("grade", "kept")
        .toPandas()
    )
    toxic_keep_rate, junk_keep_rate, good_keep_rate = graded_pdf.groupby(
        "grade"
    ).kept.mean()
    assert toxic_keep_rate < 0.03 and junk_keep_rate < 0.02 and good_keep_rate > 0.99


def test_toxic_label_maps_to_lowest_grade_regardless_of_quality(spark):
    flags = [(1, 1), (0, 1), (None, 1), (0, 0), (0, None), (1, 0), (1, None), (None, 0)]
    rows = [(doc_id, *pair) for doc_id, pair in enumerate(flags)]
    ratings_df = ratings_from_labels(
        table(spark, rows, "doc_id BIGINT, quality INT, toxic INT")
    )
    assert collect_sorted(ratings_df) == list(
        enumerate([TOXIC, TOXIC, TOXIC, JUNK, JUNK, GOOD, None, None])
    )


def test_training_sample_is_bounded_and_independent_of_partitioning_and_duplicates(
    rated,
):
    baseline_model = fit_grade_model(rated, rated, max_ratings=40)
    duplicated_df = rated.union(rated).repartition(5)
    assert np.array_equal(
        fit_grade_model(duplicated_df, duplicated_df, max_ratings=40).weights,
        baseline_model.weights,
    )
    assert len(fit_grade_model(rated, rated, max_ratings=1).grades) == 1


def test_grades_all_edge_case_rows(spark, model):
    docs_df = with_conflicting_columns(
        make_documents_df(spark, make_edge_case_rows()),
        "kept",
        "quality_score",
        "record",
    )
    graded_pdf = grade_documents(docs_df, model, min_grade=4).toPandas()
    assert len(graded_pdf) == len(make_edge_case_rows()) and set(graded_pdf.record) == {
        "mine"
    }
    assert graded_pdf.expected_grade.between(1, 5).all()
    assert graded_pdf[graded_pdf.text.fillna("") == ""].quality_score.nunique() == 1


def test_fit_returns_none_for_invalid_ratings_and_constant_model_for_single_grade(
    spark,
):
    docs_df = with_conflicting_columns(
        make_documents_df(spark, make_edge_case_rows(100)), "grade", "key", "features"
    )
    assert (
        fit_grade_model(
            docs_df, table(spark, [(None, 1), (1, None), (999, 1)], RATINGS_SCHEMA)
        )
        is None
    )
    assert set(
        collect_sorted(grade_documents(docs_df, None, 1), "expected_grade", "kept")
    ) == {(None, True)}
    constant_model = fit_grade_model(
        docs_df, table(spark, [(0, 3), (50, 3), (50, 3), (51, 3)], RATINGS_SCHEMA)
    )
    graded_df = grade_documents(docs_df, constant_model, min_grade=4)
    assert set(collect_sorted(graded_df, "expected_grade", "kept")) == {(3, False)}


def test_empty_input_returns_no_rows(spark, rated, model):
    assert fit_grade_model(make_documents_df(spark, []), rated) is None
    assert grade_documents(make_documents_df(spark, []), model, 1).collect() == []
