"""Test secret patterns on hand-written cases, and the Markov models on held-out strings. All credentials are fake."""

import base64
import random
import string
from hashlib import sha256

import pyspark.errors
import pyspark.ml.feature
import pyspark.sql.functions
import pytest

from cellmeter.llm import queries
from cellmeter.llm.secret_samples import generate_training_samples
from cellmeter.llm.secret_scan import find_secrets, redact_secrets, train_secret_model
from cellmeter.llm.tables import load
from tests.llm.corpus import documents, sorted_rows, edge_case_documents, generate_text

HEX = "0123456789abcdef01234567"
AWS_ACCESS_KEY = "AKIA" + "EXAMPLE0" * 2
HIGH_ENTROPY_TOKEN = "q7Zx9KpW3vJm2XbT8rYc5NdG"


@pytest.fixture(scope="module")
def model(spark, tiny_dir):
    return train_secret_model(
        generate_training_samples(load(spark, tiny_dir, "documents"))
    )


@pytest.mark.parametrize(
    "text, expected",
    [
        ("😀 PassWord = 'hunter2'", [("assign", 14, 21)]),
        ('"api_key":"abcdef" apikey=abcde', [("assign", 11, 17)]),
        ("token\t= abcdefgh toKen = abcdefgh", []),
        ("token=token: abcdefgh", []),
        (f"secret={HEX}", [("assign", 7, 31), ("hex", 7, 31)]),
        (f"{AWS_ACCESS_KEY} {AWS_ACCESS_KEY[:12]}", [("access", 0, 20)]),
        ("a" * 23 + " " + "a" * 24, [("hex", 24, 48)]),
        (f"use {HIGH_ENTROPY_TOKEN}.", [("random", 4, 28)]),
        (
            "getUserAccountSettingsById /usr/local/share/applications 4000123412341234 "
            + "-" * 40,
            [],
        ),
    ],
)
def test_detects_secret_spans(model, text, expected):
    assert model.spans(text) == expected


def test_flags_held_out_keys_but_not_real_identifiers(model):
    rng = random.Random(99)
    keys = [base64.urlsafe_b64encode(rng.randbytes(24)).decode() for _ in range(300)]
    keys += [
        "".join(rng.choices(string.ascii_lowercase + string.digits, k=32))
        for _ in range(300)
    ]
    keys += [rng.randbytes(20).hex().upper() for _ in range(300)]
    modules = (
        pyspark.errors,
        pyspark.ml.feature,
        pyspark.sql.functions,
        pyspark.sql.DataFrame,
        pytest,
    )
    identifiers = [
        name for module in modules for name in dir(module) if len(name) >= 16
    ]
    assert len(identifiers) > 150
    assert sum(map(model.looks_random, keys)) >= 0.98 * len(keys)
    assert sum(map(model.looks_random, identifiers)) <= 0.01 * len(identifiers)


def test_model_scores_reflect_training_labels(spark):
    rows = [
        ("abc" * 9, True),
        ("cba" * 9, False),
        (None, True),
        ("abc", None),
        ("", False),
        ("é ?", True),
    ]
    trained_model = train_secret_model(
        spark.createDataFrame(rows, "sample string, is_random boolean")
    )
    assert (
        trained_model.log_likelihood_ratio("abcabc")
        > 0
        > trained_model.log_likelihood_ratio("cbacba")
    )
    untrained_model = train_secret_model(
        spark.createDataFrame([], "sample string, is_random boolean")
    )
    assert untrained_model.log_likelihood_ratio(HIGH_ENTROPY_TOKEN) == 0


def test_edge_case_rows_have_no_secrets_and_long_texts_are_fully_scanned(spark, model):
    long_text = generate_text(1, 300_000)
    rows = find_secrets(
        documents(spark, [*edge_case_documents(), (1, f"{long_text} {HEX}")]), model
    ).collect()
    assert len(rows) == len(edge_case_documents()) + 1
    spans = [(row.doc_id, *span) for row in rows for span in row.secrets]
    assert spans == [(1, "hex", len(long_text) + 1, len(long_text) + 25)]


def test_redaction_changes_only_secrets(spark, model):
    docs_df = documents(
        spark,
        [*edge_case_documents(), (1, f"é token='{HEX}' and {HIGH_ENTROPY_TOKEN}!")],
    )
    docs_df = docs_df.selectExpr("*", "-1 AS n_chars")
    redacted_df = redact_secrets(docs_df, model, "#")
    assert redacted_df.dtypes == docs_df.dtypes
    expected = [
        *((*row, -1) for row in edge_case_documents()),
        (1, "é token='#' and #!", 18),
    ]
    assert sorted_rows(
        redacted_df.select("doc_id", "text", "n_chars").collect()
    ) == sorted_rows(expected)


def test_query_does_not_flag_corpus_prose_as_random(spark, sample_dir):
    rows = queries.secret_spans(spark, sample_dir).collect()
    assert sum(row.n_assign for row in rows) > 0
    assert sum(row.n_random for row in rows) == 0
    assert all(
        row.base_sha256 == sha256(row.spans.encode()).hexdigest() for row in rows
    )
    assert all(row.spans.count("hex:") == row.n_hex for row in rows)


def test_query_assignment_spans_start_at_key_name(spark, tmp_path):
    # These credentials are fake test values.
    cases = [
        ("😀 PassWord = 'hunter2'", (1, 0, 0), "assign:2:21", ""),
        ('"api_key":"abcdef" apikey=abcde', (1, 0, 0), "assign:1:17", ""),
        (
            f"secret={HEX} token: {AWS_ACCESS_KEY}",
            (2, 1, 1),
            "assign:0:31,hex:7:31,assign:32:59,access:39:59",
            "",
        ),
        (f"{HEX}api_key=qwerty", (1, 0, 1), "hex:0:25,assign:24:38", ""),
        (
            f"passwd={HIGH_ENTROPY_TOKEN} {HIGH_ENTROPY_TOKEN}",
            (1, 0, 0),
            "assign:0:31",
            ",random:32:56",
        ),
        ("password=short token=token: abcdefgh", (0, 0, 0), "", ""),
        (None, (0, 0, 0), "", ""),
    ]
    documents(spark, enumerate(case[0] for case in cases)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    result_df = queries.secret_spans(spark, str(tmp_path)).drop("n_random")
    assert sorted_rows(result_df.collect()) == [
        (
            doc_id,
            *counts,
            sha256(pattern_spans.encode()).hexdigest(),
            pattern_spans + model_spans,
        )
        for doc_id, (_, counts, pattern_spans, model_spans) in enumerate(cases)
    ]
