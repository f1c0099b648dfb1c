"""Check that each query with reference SQL matches the result of running that SQL in DuckDB."""

import duckdb
import pytest

from evenmeans.queries.catalog import QUERIES, get_reference_sql
from evenmeans.sources.tables import SCHEMAS
from tests.awkward_tables import write_tables
from tests.helpers import assert_same_rows, physical_plan, run_queries_concurrently

WITH_SQL = [name for name in QUERIES if get_reference_sql(name)]


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def tables(request, spark, data_dir, tmp_path_factory):
    if request.param == "sample":
        return data_dir
    output_dir = tmp_path_factory.mktemp(request.param)
    return write_tables(spark, output_dir, data_dir, empty=request.param == "empty")


@pytest.fixture(scope="module")
def results(spark, tables):
    return run_queries_concurrently(spark, tables, WITH_SQL)


@pytest.mark.parametrize("name", WITH_SQL)
def test_query_matches_reference_sql(tables, results, name):
    with duckdb.connect() as conn:
        for table in SCHEMAS:
            conn.execute(f"CREATE VIEW {table} AS FROM '{tables}/{table}.parquet'")
        expected = conn.sql(get_reference_sql(name))
        expected_columns = expected.columns
        expected_rows = expected.fetchall()
    actual_df, actual_rows = results[name].result()
    assert actual_df.columns == expected_columns
    assert_same_rows(actual_rows, expected_rows)
    assert not any(
        join in physical_plan(actual_df) for join in ("Cartesian", "NestedLoop")
    )
