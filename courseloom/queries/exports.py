"""Catalogue export queries. Each result is computed from the exported files."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courseloom.operators.keyed import union_all
from courseloom.plans import archives
from courseloom.plans.course_views import with_child_counts
from courseloom.queries.workspace import RUN_TIME, create_store
from courseloom.schemas import COURSES
from courseloom.sources.exports import Export, export_catalogue, find_exports
from courseloom.sources.scratch import new_folder
from courseloom.sources.tables import Tables

# A day's exports: every format in the morning, and fresh CSV files in the evening.
EXPORT_CALLS = (
    ("all", RUN_TIME),
    ("csv", datetime(2026, 1, 5, 18, 45, 10, tzinfo=UTC)),
)


def _export(tables: Tables, export_format: str, run_time: datetime) -> Export:
    return export_catalogue(
        tables.spark,
        tables,
        new_folder(tables.spark, "exports"),
        export_format,
        run_time,
    )[0]


def export_json(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Export the four tables as dated JSON sections, and return every object with its values as strings."""
    export = _export(Tables(spark, data_dir), "json", run_time)
    records = archives.records_as_text(export).withColumnRenamed("data_set", "section")
    return records.withColumn("export_date", F.lit(export.manifest()["export_date"]))


def export_csv(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Export universities and courses as spreadsheet-compatible CSV, and return every record's fields."""
    return archives.records_as_text(_export(Tables(spark, data_dir), "csv", run_time))


def export_all_tables(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Export the four tables as typed workbook sheets, and describe every sheet's columns."""
    return archives.describe_sheets(_export(Tables(spark, data_dir), "excel", run_time))


def export_dispatch(
    spark: SparkSession,
    data_dir: str,
    calls: Sequence[tuple[str, datetime]] = EXPORT_CALLS,
) -> DataFrame:
    """Run each (format, run time) export into one folder, and return row counts for the datasets found there."""
    tables = Tables(spark, data_dir)
    root = new_folder(spark, "exports")
    for export_format, run_time in calls:
        export_catalogue(spark, tables, root, export_format, run_time)
    return union_all(export.row_counts() for export in find_exports(spark, root))


def restore_from_export(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Restore a store using only a JSON export, and return its courses with their child row counts."""
    tables = Tables(spark, data_dir)
    restored = archives.restore(create_store(tables), _export(tables, "json", run_time))
    return with_child_counts(restored[COURSES.name], restored)
