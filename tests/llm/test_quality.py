"""Test ordinal regression on data with known parameters, and the quality classifier on held-out documents."""

import numpy as np
import pytest

from cellmeter.llm.ordinal import fit_ordinal
from cellmeter.llm.quality import (
    CLEAN,
    JUNK,
    TOXIC,
    TrainingConfig,
    drop_low_quality,
    grade_documents,
    grades_from_labels,
    train_quality_model,
)
from cellmeter.llm.tables import load
from tests.llm.corpus import documents, sorted_rows, edge_case_documents, stored


@pytest.fixture(scope="module")
def ratings(spark, large_dir):
    return grades_from_labels(load(spark, large_dir, "labels"))


@pytest.fixture(scope="module")
def model(spark, large_dir, ratings):
    # Split on the text hash so exact duplicates cannot leak between the training and test sets.
    return train_quality_model(
        load(spark, large_dir, "documents").where("hash(text) % 3 != 0"), ratings
    )


def test_known_weights_and_thresholds_are_recovered():
    rng = np.random.default_rng(0)
    matrix = rng.standard_normal((20_000, 4))
    levels = np.searchsorted(
        [-1, 0.5, 3], matrix @ [2, -1, 0, 0] + rng.logistic(size=len(matrix))
    )
    rows, columns = np.nonzero(matrix)
    weights, thresholds = fit_ordinal(
        rows, columns, matrix[rows, columns], levels, 1.0, 100
    )
    assert weights[:2] == pytest.approx([2, -1], abs=0.15)
    assert not weights[2:].any()
    assert thresholds == pytest.approx([-1, 0.5, 3], abs=0.15)


def test_refit_is_numerically_stable_with_correlated_features():
    rng = np.random.default_rng(0)
    latent = rng.standard_normal(1_000)
    sparse_features = rng.random((1_000, 40)) < 0.02
    scales = np.geomspace(0.02, 2, 30)
    correlated_features = 8 + scales * (
        latent[:, None] + 0.5 * rng.standard_normal((1_000, 30))
    )
    levels = np.searchsorted(
        [-4, 0],
        4 * latent - 6 * sparse_features.sum(axis=1) + rng.logistic(size=len(latent)),
    )
    matrix = np.hstack([correlated_features, sparse_features])
    rows, columns = np.nonzero(matrix)
    # Without regularization every feature is selected, so both input orders refit the same features.
    forward_params, reversed_params = (
        np.concatenate(
            fit_ordinal(
                rows[::step],
                columns[::step],
                matrix[rows, columns][::step],
                levels,
                0.0,
                150,
            )
        )
        for step in (1, -1)
    )
    assert forward_params == pytest.approx(reversed_params, abs=1e-3)


def test_held_out_documents_are_ranked_and_filtered_by_grade(
    spark, large_dir, ratings, model
):
    held_out_df = load(spark, large_dir, "documents").where("hash(text) % 3 = 0")
    graded_df = grade_documents(held_out_df, model).join(ratings, "doc_id")
    means_by_grade = (
        graded_df.selectExpr("grade", "expected_grade", "int(keep) AS keep")
        .toPandas()
        .groupby("grade")
        .mean()
    )
    assert means_by_grade["expected_grade"].tolist() == pytest.approx(
        [TOXIC, JUNK, CLEAN], abs=0.2
    )
    assert means_by_grade["keep"][CLEAN] >= 0.99
    assert means_by_grade["keep"][[TOXIC, JUNK]].max() <= 0.05


def test_detects_toxicity_at_end_of_long_text(large_dir, model):
    texts = (text for (text,) in stored(large_dir, "documents", "text")[:60])
    clean_text = "\n".join(
        text for text in texts if model.assess(text.encode(), CLEAN)[1] > 0.9
    ).encode()
    assert len(clean_text) > 50_000
    assert (
        model.assess(clean_text, CLEAN)[1]
        > 0.5
        > model.assess(clean_text + b" idiot moron loser", CLEAN)[1]
    )


def test_grades_and_filters_edge_case_rows_preserving_schema(spark, model):
    docs_df = documents(spark, edge_case_documents())
    graded_rows = grade_documents(docs_df, model).collect()
    assert [tuple(row[1:]) for row in graded_rows[:4]] == [(TOXIC, 0, False)] * 4
    filtered_df = drop_low_quality(docs_df, model)
    assert filtered_df.dtypes == docs_df.dtypes
    assert sorted_rows(filtered_df.select("doc_id").collect()) == sorted_rows(
        row[:1] for row in graded_rows if row.keep
    )


def test_null_flags_yield_null_grade_unless_toxic(spark):
    flags = [(1, 1, 0), (2, 0, 0), (3, 1, 1), (4, None, 1), (5, None, 0), (6, 1, None)]
    grades_df = grades_from_labels(
        spark.createDataFrame(flags, "doc_id int, quality int, toxic int")
    )
    assert [row.grade for row in grades_df.collect()] == [
        CLEAN,
        JUNK,
        TOXIC,
        TOXIC,
        None,
        None,
    ]


@pytest.mark.parametrize(
    "rows, expected", [([], None), ([(904, 2), (904, 2), (None, 0), (905, None)], 2)]
)
def test_training_with_fewer_than_two_distinct_grades(spark, rows, expected):
    grades_df = spark.createDataFrame(rows, "doc_id bigint, grade int")
    trained_model = train_quality_model(
        documents(spark, edge_case_documents()), grades_df
    )
    (row,) = grade_documents(documents(spark, [(1, "word")]), trained_model).collect()
    assert (row.expected_grade, row.keep) == (expected, True)


def test_bounded_training_sample_is_independent_of_partitioning(
    spark, large_dir, ratings
):
    docs_df = load(spark, large_dir, "documents")
    config = TrainingConfig(max_examples=200, max_entries=30_000)
    baseline_model = train_quality_model(docs_df, ratings, config)
    repartitioned_model = train_quality_model(
        docs_df.repartition(5), ratings.repartition(3), config
    )
    assert baseline_model.weights.tolist() == repartitioned_model.weights.tolist() != []
