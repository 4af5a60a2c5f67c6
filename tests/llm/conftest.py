"""Fixtures that provide test corpus directories."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cellmeter.llm.tables import CORPUS_TABLES


def _derived_corpus(source_dir, output_dir, transform):
    for name in CORPUS_TABLES:
        pq.write_table(
            transform(pq.read_table(f"{source_dir}/{name}.parquet")),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


@pytest.fixture(scope="session")
def odd_corpus(tiny_dir, tmp_path_factory):
    """Copy the smallest corpus, adding duplicate rows and nulls in every column."""

    def add_edge_case_rows(table):
        rows = table.to_pylist()
        null_rows = [
            rows[10 + i] | {name: None} for i, name in enumerate(table.column_names)
        ]
        edge_case_rows = [*rows[:3], *null_rows, dict.fromkeys(table.column_names)]
        return pa.Table.from_pylist(rows + 2 * edge_case_rows, table.schema)

    return _derived_corpus(tiny_dir, tmp_path_factory.mktemp("odd"), add_edge_case_rows)


@pytest.fixture(scope="session")
def empty_corpus(tiny_dir, tmp_path_factory):
    return _derived_corpus(
        tiny_dir, tmp_path_factory.mktemp("empty"), lambda table: table[:0]
    )
