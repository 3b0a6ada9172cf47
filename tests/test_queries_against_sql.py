"""Check that every query with a SQL equivalent returns the same columns, types and rows as DuckDB."""

import duckdb
import pytest
from pyspark.sql.pandas.types import from_arrow_schema

from courseloom.queries.registry import QUERIES
from courseloom.queries.sql import has_sql, get_sql
from courseloom.schemas import SCHEMAS
from tests.support import assert_same_rows, assert_scalable, get_physical_plan


def run_sql(name: str, data_dir: str):
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM '{data_dir}/{table}.parquet'"
            )
        return connection.sql(get_sql(name)).to_arrow_table()


@pytest.mark.parametrize("name", list(filter(has_sql, QUERIES)))
def test_query_matches_reference_sql(spark, data_dir, name, written_plans):
    expected = run_sql(name, data_dir)
    result = QUERIES[name](spark, data_dir)
    assert (
        result.schema.simpleString()
        == from_arrow_schema(expected.schema).simpleString()
    )
    assert_same_rows(result, expected.to_pylist())
    assert_scalable(get_physical_plan(result), *written_plans)
