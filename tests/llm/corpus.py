"""Small test corpora and shared helpers. All texts are synthetic."""

import random
from collections.abc import Iterable

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from cellmeter.llm.tables import CORPUS_TABLES
from cellmeter.specs import load_sql

# Column names the operators use internally, added to inputs to test for name collisions.
CONFLICTING_COLUMNS = "row key copy node found redacted first place bytes spans ids vector content features a.b".split()


def generate_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    syllables = "an ble ca den er fi go hu in jo ka le mi no pa ré sa tü ve wo".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def edge_case_documents() -> list[tuple[int | None, str | None]]:
    """Return rows covering nulls, empty and blank text, duplicate rows and IDs, and 1- to 4-byte UTF-8 characters."""
    return [
        (900, None),
        (901, ""),
        (902, " \t\r\n"),
        (None, None),
        (None, generate_text(903, 120)),
        (904, generate_text(904, 120)),
        (904, generate_text(904, 120)),
        (905, generate_text(905, 120)),
        (905, generate_text(906, 120)),
        (-(2**63), "one"),
        (2**63 - 1, "ÉCOLE 日本語 😀 \x00 a b K İ"),
    ]


def make_df(
    spark,
    rows: Iterable[tuple],
    schema: dict[str, pa.DataType],
    add_conflicting_columns: bool = True,
):
    rows = list(rows)
    columns = {
        name: pa.array([row[i] for row in rows], dtype)
        for i, (name, dtype) in enumerate(schema.items())
    }
    if add_conflicting_columns:
        columns |= {
            name: pa.array([name] * len(rows), pa.string())
            for name in CONFLICTING_COLUMNS
            if name not in schema
        }
    return spark.createDataFrame(pa.table(columns))


def documents(spark, rows: Iterable[tuple]):
    """Build a DataFrame with ``doc_id``, ``text`` and every column in ``CONFLICTING_COLUMNS``."""
    return make_df(spark, rows, {"doc_id": pa.int64(), "text": pa.string()})


def stored(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def sql_rows(query_name: str, data_dir: str) -> list[tuple]:
    with duckdb.connect() as conn:
        for table_name in CORPUS_TABLES:
            conn.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
                table_name
            )
        return conn.sql(load_sql(query_name)).fetchall()


def sorted_rows(rows: Iterable) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)


def connected_component_labels(
    num_nodes: int, edges: Iterable[tuple[int, int]]
) -> list[int]:
    """Label each node with the smallest node index in its connected component."""
    labels = list(range(num_nodes))
    for src, dst in edges:
        low, high = sorted((labels[src], labels[dst]))
        if low != high:
            labels = [low if label == high else label for label in labels]
    return labels


def min_ids_by_group(ids: list[int | None], labels: list[int]) -> list[int | None]:
    min_id_by_label = {}
    for row_id, label in zip(ids, labels, strict=True):
        if row_id is not None:
            min_id_by_label[label] = min(min_id_by_label.get(label, row_id), row_id)
    return [min_id_by_label.get(label) for label in labels]
