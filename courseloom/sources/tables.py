"""Access to a folder of input tables, each stored as NAME.parquet (a single file or a folder of files)."""

from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from courseloom.schemas import SCHEMAS
from courseloom.session import apply_default_settings


class TableSet(Protocol):
    """Any object that provides tables by name: a data folder, a store snapshot or a plain dict."""

    def __getitem__(self, name: str, /) -> DataFrame: ...


class Tables:
    """Reader for a data folder; `tables["page_captures"]` reads that table with its declared schema."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = apply_default_settings(spark)
        self.folder = folder

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    def checked(self, name: str) -> DataFrame:
        """Read a table, failing if its files are missing a declared column that would otherwise be read as nulls."""
        require_columns(self.spark.read.parquet(self.path(name)), name)
        return self[name]

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"


def require_columns(df: DataFrame, table: str) -> None:
    if missing_columns := [
        name for name in SCHEMAS[table].fieldNames() if name not in df.columns
    ]:
        raise ValueError(f"{table} lacks the columns {', '.join(missing_columns)}")
