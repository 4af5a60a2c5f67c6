"""Test the pipeline end to end on injected documents and on edge-case and empty corpora. The credential is fake."""

import inspect
import shutil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from cellmeter.llm import queries
from tests.llm.corpus import documents, edge_case_documents, stored

QUERIES = [
    query for query in vars(queries).values() if inspect.getmodule(query) is queries
]


def test_each_stage_consumes_previous_stage_output(spark, sample_dir, tmp_path):
    texts = dict(stored(sample_dir, "documents", "doc_id", "text"))
    clean_ids = [
        doc_id
        for doc_id, *flags in stored(sample_dir, "labels", "doc_id", "quality", "toxic")
        if flags == [1, 0]
    ]
    # Reversing the word order of a clean document produces non-duplicate text in the same language.
    reversed_texts = [
        " ".join(reversed(texts[doc_id].split()))
        for doc_id in clean_ids
        if len(texts[doc_id]) > 5000
    ]
    (benchmark_text,), *_ = stored(sample_dir, "benchmark", "text")
    injected_docs = {
        5000: reversed_texts[0],
        5001: " ".join(f"{word}###" for word in reversed_texts[1].split()),
        5002: f"{reversed_texts[2]} idiot moron loser scum stupid",
        5003: f"{reversed_texts[0]} the",
        5004: f"{reversed_texts[3]} {benchmark_text}",
        5005: f"{reversed_texts[4]} password=made-up-123",
    }
    injected_table = pa.table(
        {"doc_id": list(injected_docs), "text": list(injected_docs.values())}
    )
    table = pa.concat_tables(
        [pq.read_table(f"{sample_dir}/documents.parquet"), injected_table],
        promote_options="default",
    )
    pq.write_table(table, tmp_path / "documents.parquet")
    for name in ("labels", "benchmark"):
        shutil.copyfile(f"{sample_dir}/{name}.parquet", tmp_path / f"{name}.parquet")

    corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out")
    outputs = [
        spark.read.parquet(f"{tmp_path}/out/{name}")
        for name, _ in corpus_pipeline.STAGES
    ]
    ids_by_stage = [
        {row.doc_id for row in output_df.select("doc_id").collect()}
        for output_df in outputs
    ]
    assert [sorted(doc_ids & set(injected_docs)) for doc_ids in ids_by_stage[:3]] == [
        [5000, 5003, 5004, 5005],
        [5000, 5004, 5005],
        [5000, 5005],
    ]
    assert (
        ids_by_stage[0]
        > ids_by_stage[1]
        > ids_by_stage[2]
        == ids_by_stage[3]
        == ids_by_stage[4]
    )
    assert all(output_df.columns == table.column_names for output_df in outputs[:-1])
    redacted_row = outputs[3].filter("doc_id = 5005").first()
    assert redacted_row.text.endswith(
        "password=[SECRET]"
    ) and redacted_row.n_chars == len(redacted_row.text)


def test_stages_handle_edge_case_rows_and_conflicting_columns(spark, odd_corpus):
    docs_df = documents(spark, edge_case_documents())
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result_df = stage(spark, docs_df, odd_corpus)
        assert result_df.dtypes == docs_df.dtypes
        assert set(result_df.collect()) <= set(docs_df.collect())


@pytest.mark.parametrize("query", [*QUERIES, corpus_pipeline.run])
def test_empty_input_returns_no_rows(spark, empty_corpus, query):
    assert query(spark, empty_corpus).collect() == []
