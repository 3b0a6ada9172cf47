"""Catalogue exports in JSON, CSV and workbook formats.

Each data set is a folder of files written in parallel by the executors. The manifest is written
last, so an export without one is incomplete.
"""

import json
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from courseloom.functions.times import to_utc, format_file_timestamp
from courseloom.operators.keyed import union_all
from courseloom.schemas import CATALOGUE, COURSES, UNIVERSITIES, CatalogueTable
from courseloom.session import map_concurrently
from courseloom.sources import files
from courseloom.sources.tables import TableSet

MANIFEST = "manifest.json"
ALL_FORMATS = "all"

_TEXT_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss",
    "timeZone": "UTC",
    "lineSep": "\n",
}

# RFC 4180 quoting. Spark's defaults would escape with backslashes, trim whitespace,
# quote a leading "#" and drop NUL characters.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "emptyValue": "",
    "comment": "\0",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true",
}


class InvalidExportError(ValueError):
    """Raised when an export is incomplete, is corrupt or violates the catalogue's constraints."""


@dataclass(frozen=True)
class ExportFormat:
    name: str
    target_pattern: str
    data_sets: Mapping[str, CatalogueTable]
    file_format: str
    options: Mapping[str, str] = field(default_factory=dict)


JSON = ExportFormat(
    name="json",
    target_pattern="json/university_data_{stamp}",
    data_sets={table.export_name: table for table in CATALOGUE},
    file_format="json",
    options={**_TEXT_OPTIONS, "ignoreNullFields": "false"},
)
CSV = ExportFormat(
    name="csv",
    target_pattern="csv/{stamp}",
    data_sets={table.export_name: table for table in (UNIVERSITIES, COURSES)},
    file_format="csv",
    options={**_TEXT_OPTIONS, **_CSV_OPTIONS},
)
# Spreadsheets are limited to about a million rows, so each workbook sheet is a typed Parquet folder.
WORKBOOK = ExportFormat(
    name="excel",
    target_pattern="excel/university_data_{stamp}",
    data_sets={table.export_name.capitalize(): table for table in CATALOGUE},
    file_format="parquet",
)
FORMATS = {export_format.name: export_format for export_format in (JSON, CSV, WORKBOOK)}


@dataclass(frozen=True)
class Export:
    """An export in a single format, located at `target` relative to the export folder `root`."""

    spark: SparkSession
    root: str
    target: str
    format: ExportFormat

    def path(self, name: str) -> str:
        return f"{self.root}/{self.target}/{name}"

    def manifest(self) -> dict:
        """Read the manifest, which holds the `export_date` and the `sections` with their row counts."""
        try:
            return json.loads(files.read_text(self.spark, self.path(MANIFEST)))
        except FileNotFoundError as error:
            raise InvalidExportError(f"{self.target} has no manifest") from error

    def read(self, data_set: str, schema: StructType | None = None) -> DataFrame:
        """A data set with its table's schema, or another. An unreadable record fails the job."""
        reader = self.spark.read.schema(
            schema or self.format.data_sets[data_set].schema
        ).option("mode", "FAILFAST")
        return reader.load(
            self.path(data_set), self.format.file_format, **self.format.options
        )

    def write(self, catalogue: TableSet, exported_at: datetime) -> None:
        def write_data_set(data_set: str) -> int:
            table = self.format.data_sets[data_set]
            observation = Observation()
            df = (
                catalogue[table.name]
                .select(table.columns)
                .observe(observation, F.count("*").alias("rows"))
            )
            df.write.save(
                self.path(data_set), self.format.file_format, **self.format.options
            )
            return observation.get["rows"]

        counts = map_concurrently(self.spark, write_data_set, self.format.data_sets)
        manifest = {
            "export_date": to_utc(exported_at).replace(tzinfo=None).isoformat(),
            "sections": dict(zip(self.format.data_sets, counts)),
        }
        files.write_text_atomically(
            self.spark, self.path(MANIFEST), json.dumps(manifest, indent=2)
        )

    def row_counts(self) -> DataFrame:
        """Return one row per data set with the number of records in its files."""
        labels = {"target": F.lit(self.target), "format": F.lit(self.format.name)}
        counts = union_all(
            self.read(data_set).agg(
                F.lit(data_set).alias("data_set"), F.count("*").alias("row_count")
            )
            for data_set in self.format.data_sets
        )
        return counts.withColumns(labels).select(
            "target", "data_set", "format", "row_count"
        )


def select_formats(format_name: str) -> list[ExportFormat]:
    if format_name not in (*FORMATS, ALL_FORMATS):
        raise ValueError(
            f"unknown export format {format_name!r}; choose {', '.join(FORMATS)} or {ALL_FORMATS}"
        )
    return [
        export_format
        for name, export_format in FORMATS.items()
        if format_name in (name, ALL_FORMATS)
    ]


def export_catalogue(
    spark: SparkSession,
    catalogue: TableSet,
    root: str,
    format_name: str,
    exported_at: datetime,
) -> list[Export]:
    """Export the selected formats to paths timestamped with `exported_at`. Fail if a target already exists."""
    exports = [
        Export(
            spark,
            root,
            export_format.target_pattern.format(
                stamp=format_file_timestamp(exported_at)
            ),
            export_format,
        )
        for export_format in select_formats(format_name)
    ]
    for export in exports:
        if files.exists(spark, f"{root}/{export.target}"):
            raise FileExistsError(f"{root}/{export.target}")
    map_concurrently(
        spark, lambda export: export.write(catalogue, exported_at), exports
    )
    return exports


def find_exports(spark: SparkSession, root: str) -> list[Export]:
    """List the completed exports under `root`, ordered by format and then oldest first."""
    exports = (
        Export(spark, root, f"{name}/{folder}", export_format)
        for name, export_format in FORMATS.items()
        for folder in files.list_names(spark, f"{root}/{name}")
    )
    return [export for export in exports if files.exists(spark, export.path(MANIFEST))]
