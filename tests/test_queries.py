"""Compare each query's result with its reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from cellmeter import catalog
from cellmeter.operators.skew import MIN_ROWS_PER_TASK_CONF
from cellmeter.specs import has_sql, load_sql
from tests.compare import assert_matches_sql

QUERIES = catalog.queries()

# JSON formatting can vary, so published messages are compared by their parsed fields.
READ_BACK_SQL_NAMES = {
    "publish_cdr_messages": "published_cdr_fields",
    "publish_price_messages": "published_price_fields",
}
QUERIES_WITH_SQL = [
    name for name in QUERIES if has_sql(READ_BACK_SQL_NAMES.get(name, name))
]
EMPTY_INPUT_ROW_COUNTS = {"cdr_ingest_metrics": 1}


class ConcurrentQueryTestBase:
    """Run a test class's selected queries concurrently, since small jobs leave most cores idle."""

    min_rows_per_share = None

    @pytest.fixture(scope="class")
    @classmethod
    def results(cls, request, spark, data_dir):
        query_names = [
            test.callspec.params["name"]
            for test in request.session.items
            if test.cls is cls
        ]
        if cls.min_rows_per_share:
            spark.conf.set(MIN_ROWS_PER_TASK_CONF, cls.min_rows_per_share)
        with ThreadPoolExecutor(5) as pool:
            futures = {
                name: pool.submit(compute, spark, name, data_dir)
                for name in query_names
            }
        spark.conf.unset(MIN_ROWS_PER_TASK_CONF)
        return futures


class SqlComparisonTestBase(ConcurrentQueryTestBase):
    @pytest.mark.parametrize("name", QUERIES_WITH_SQL)
    def test_matches_reference_sql(self, results, data_dir, name):
        result = results[name].result()
        if name in READ_BACK_SQL_NAMES:
            result = result.drop("msg_value")
        assert_matches_sql(
            result, load_sql(READ_BACK_SQL_NAMES.get(name, name)), data_dir
        )


class TestSampleTables(SqlComparisonTestBase):
    @pytest.fixture(scope="class")
    @classmethod
    def data_dir(cls, sample_dir):
        return sample_dir


def compute(spark, name, data_dir):
    return QUERIES[name](spark, data_dir).toArrow()
