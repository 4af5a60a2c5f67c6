"""Test benchmark overlap against hand-computed cases and reference SQL. The benchmark items are synthetic."""

import pytest

from cellmeter.llm import queries
from cellmeter.llm.decontamination import (
    AUTOMATON_BYTES,
    drop_contaminated,
    find_contamination,
    build_item_windows,
)
from tests.llm.corpus import (
    documents,
    sorted_rows,
    edge_case_documents,
    generate_text,
    sql_rows,
)

QUESTION = "Which of the twelve moons is the smallest one of them all?"


@pytest.fixture(scope="module")
def windows(spark):
    items = [
        (10, QUESTION, "École 42"),
        (9, QUESTION, None),
        (3, "?!", ""),
        (None, "no id", None),
        (4, "ha ha", None),
    ]
    items_df = spark.createDataFrame(
        items * 2, "item_id bigint, question string, answer string"
    )
    return build_item_windows(items_df, ["question", "answer"])


@pytest.mark.parametrize("automaton_bytes", [AUTOMATON_BYTES, 150])
def test_match_spans_map_to_original_text(spark, windows, automaton_bytes):
    cases = {
        "😀 é -- WHICH of\nthe twelve_moons, is the smallest ONE of... us": (
            ["10", "9"],
            ["WHICH of\nthe twelve_moons, is the smallest ONE of"],
        ),
        "which of the twelve moons is the smallest one": ([], []),
        "(École, 42) but not école 42 or École 421; no id": (
            ["10"],
            ["École, 42", "no id"],
        ),
        "aha ha ha ha no id hat": (["4"], ["ha ha ha no id"]),
        f"{generate_text(1, 300_000)} {QUESTION}": (["10", "9"], [QUESTION[:-1]]),
    }
    matches_df = find_contamination(
        documents(spark, enumerate(cases)), windows, automaton_bytes
    )
    for row, (text, expected) in zip(
        matches_df.orderBy("doc_id").collect(), cases.items(), strict=True
    ):
        assert (
            row.item_ids,
            [text[span.start : span.end] for span in row.spans],
        ) == expected


def test_only_contaminated_rows_are_dropped(spark, windows):
    docs_df = documents(
        spark, [*edge_case_documents(), (904, QUESTION), (None, QUESTION)]
    )
    clean_df = drop_contaminated(docs_df, windows)
    assert clean_df.dtypes == docs_df.dtypes
    assert sorted_rows(clean_df.select("doc_id", "text").collect()) == sorted_rows(
        edge_case_documents()
    )


def test_handles_empty_benchmark_or_corpus(spark, windows):
    assert (
        drop_contaminated(documents(spark, [(1, QUESTION)]), windows.limit(0)).count()
        == 1
    )
    assert find_contamination(documents(spark, []), windows).collect() == []


def test_query_matches_reference_sql(spark, odd_corpus):
    actual = queries.benchmark_overlap(spark, odd_corpus).collect()
    assert any(row.contaminated for row in actual)
    assert sorted_rows(actual) == sorted_rows(sql_rows("benchmark_overlap", odd_corpus))
