"""Inspect exports and restore a store from an export."""

from collections.abc import Mapping

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from courseloom.operators.keyed import union_all
from courseloom.plans.integrity import count_constraint_violations, describe_columns
from courseloom.schemas import TEXT, struct_of
from courseloom.sources import files
from courseloom.sources.exports import CSV, InvalidExportError, Export
from courseloom.sources.store import Snapshot, Store


def records_as_text(export: Export) -> DataFrame:
    """Return the `data_set`, `record_key` and raw `field_values` of every record in a JSON or CSV export."""

    def read_data_set(data_set: str) -> DataFrame:
        table = export.format.data_sets[data_set]
        records = export.read(data_set, struct_of(**dict.fromkeys(table.columns, TEXT)))
        if export.format is CSV:
            records = records.fillna("")
        return records.select(F.lit(data_set), table.key, F.array(*table.columns))

    return union_all(
        read_data_set(name).toDF("data_set", "record_key", "field_values")
        for name in export.format.data_sets
    )


def describe_sheets(workbook: Export) -> DataFrame:
    """Profile a workbook export: type, row count, null count and total text length per sheet and column."""

    def build_stats(field: StructField) -> Mapping[str, Column]:
        text_length = (
            F.zeroifnull(F.sum(F.length(field.name)))
            if field.dataType == TEXT
            else F.lit(None)
        )
        return {
            "row_count": F.count("*"),
            "null_count": F.count("*") - F.count(field.name),
            "text_length": text_length.cast("bigint"),
        }

    return union_all(
        describe_columns(workbook.read(sheet), build_stats).select(
            F.lit(sheet).alias("sheet"), "*"
        )
        for sheet in workbook.format.data_sets
    )


def restore(store: Store, export: Export) -> Snapshot:
    """Atomically replace the store's four tables with those from a JSON or workbook export.

    Raises InvalidExportError if a section or record is missing or unreadable, or if a constraint is violated.
    """
    if export.format is CSV:
        raise ValueError("a CSV export holds only part of the catalogue")
    sections = export.format.data_sets
    manifest_counts = export.manifest()["sections"]
    present = [
        name for name in manifest_counts if files.exists(store.spark, export.path(name))
    ]
    if missing := [name for name in sections if name not in present]:
        raise InvalidExportError(
            f"{export.target} lacks the sections {', '.join(missing)}"
        )
    try:
        staged = store.stage(
            store.current(),
            {table.name: export.read(name) for name, table in sections.items()},
        )
    except Py4JJavaError as error:
        if "FAILED_READ_FILE" not in str(error):
            raise
        raise InvalidExportError(
            f"{export.target} holds an unreadable record"
        ) from error

    expected_rows = {
        table.name: manifest_counts[name] for name, table in sections.items()
    }
    for (
        table_name,
        row_count,
        null_keys,
        repeated_keys,
        null_values,
    ) in count_constraint_violations(staged).collect():
        if row_count != expected_rows[table_name]:
            raise InvalidExportError(
                f"{table_name} has {row_count} rows, but {expected_rows[table_name]} were exported"
            )
        if null_keys or repeated_keys or null_values:
            raise InvalidExportError(
                f"{table_name} has {null_keys=}, {repeated_keys=} and {null_values=}"
            )
    return store.publish(staged)
