"""Test helpers for building small tables, comparing results and inspecting query plans."""

import re
from collections import Counter
from collections.abc import Callable, Iterable
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from py4j.java_gateway import JavaObject
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from courseloom.schemas import SCHEMAS


def parse_utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def create_arrow_table(table_name: str, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table with the named input schema, filling missing columns with nulls."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(SCHEMAS[table_name]))


def table(spark: SparkSession, table_name: str, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(
        create_arrow_table(table_name, rows), SCHEMAS[table_name]
    )


def write_tables(folder: Path, **rows: Iterable[dict]) -> str:
    """Write all input tables to `folder` as Parquet and return its path. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for table_name in SCHEMAS:
        pq.write_table(
            create_arrow_table(table_name, rows.get(table_name, [])),
            folder / f"{table_name}.parquet",
        )
    return str(folder)


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def _normalize_value(value):
    if isinstance(value, dict):
        return tuple(
            (name, _normalize_value(field)) for name, field in sorted(value.items())
        )
    if isinstance(value, list):
        return tuple(map(_normalize_value, value))
    return float(f"{value:.11g}") if isinstance(value, float) else value


def assert_same_rows(
    actual: DataFrame | Iterable[dict], expected: DataFrame | Iterable[dict]
) -> None:
    """Assert that both inputs contain the same rows, including duplicates, ignoring order."""
    actual_counts, expected_counts = (
        Counter(
            map(
                _normalize_value,
                collect_rows(rows) if isinstance(rows, DataFrame) else rows,
            )
        )
        for rows in (actual, expected)
    )
    unexpected, missing = (
        [dict(row) for row in rows.elements()]
        for rows in (actual_counts - expected_counts, expected_counts - actual_counts)
    )
    assert not (
        unexpected or missing
    ), f"{len(unexpected)} unexpected rows like {unexpected[:3]}\n{len(missing)} missing rows like {missing[:3]}"


def get_final_plan(df: DataFrame) -> str:
    """Execute the query and return the final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def get_physical_plan(df: DataFrame) -> JavaObject:
    return df._jdf.queryExecution().executedPlan()


def assert_scalable(*plans: JavaObject) -> None:
    """Assert that no plan uses a Cartesian product, nested loop join or row-at-a-time Python UDF."""
    for plan in plans:
        assert not re.findall(
            "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan.toString()
        )


def find_exchanges_with_column(column: str, *plans: JavaObject) -> list[str]:
    """Return the plan subtree of each shuffle or broadcast exchange whose schema includes `column`."""
    exchanges, stack = [], list(plans)
    while stack:
        node = stack.pop()
        if "Exchange" in node.nodeName() and column in list(node.schema().fieldNames()):
            exchanges.append(node.toString())
        initial_plans = (
            [node.initialPlan()] if node.nodeName() == "AdaptiveSparkPlan" else []
        )
        stack += initial_plans or [
            node.children().apply(i) for i in range(node.children().size())
        ]
    return exchanges


def evaluate_expression(
    spark: SparkSession,
    expression: Callable[[Column], Column],
    values: Iterable[str | None],
) -> dict:
    """Evaluate a column expression on each string and return the results keyed by input."""
    df = spark.createDataFrame(pa.table({"text": pa.array(list(values), pa.string())}))
    return {
        row["text"]: row["result"]
        for row in collect_rows(df.withColumn("result", expression(df["text"])))
    }


def create_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a DataFrame from tuples via Arrow, so reading it does not require a Python worker."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        )
    )


def collect_as_dict(df: DataFrame, key: str, value: str) -> dict:
    return {row[key]: row[value] for row in collect_rows(df.select(key, value))}
