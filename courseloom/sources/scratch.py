"""Intermediate tables stored in the cluster's shared checkpoint folder, so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from courseloom.session import is_local
from courseloom.sources import files

# Scratch folders allocated inside the innermost `temporary_tables` block.
_scratch_folders: ContextVar[list[str]] = ContextVar("made_here")


def _get_checkpoint_root(spark: SparkSession) -> str:
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="courseloom-"))
    return context.getCheckpointDir()


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared checkpoint folder, grouped by Spark application."""
    return f"{_get_checkpoint_root(spark)}/courseloom-{spark.sparkContext.applicationId}/{prefix}-{uuid.uuid4().hex}"


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Allocate a folder for intermediate data. Inside `temporary_tables`, it is deleted when the block exits."""
    folder = new_folder(spark, prefix)
    _scratch_folders.get([]).append(folder)
    return folder


def _delete_folder(spark: SparkSession, folder: str) -> None:
    file_system, hadoop_path = files.resolve_hadoop_path(spark, folder)
    file_system.delete(hadoop_path, True)


class ScratchTable:
    """A DataFrame written to a new scratch folder, which iterative jobs can delete once it is no longer needed."""

    def __init__(self, rows: DataFrame, reader: SparkSession | None = None):
        spark = reader or rows.sparkSession
        self._folder = scratch_folder(spark, "table")
        rows.write.parquet(self._folder)
        self.rows = spark.read.schema(rows.schema).parquet(self._folder)

    def remove(self) -> None:
        _delete_folder(self.rows.sparkSession, self._folder)


def materialise(rows: DataFrame, reader: SparkSession | None = None) -> DataFrame:
    """Write `rows` to a scratch table and read it back, so that it is computed only once.

    This truncates the lineage like a checkpoint, but preserves column pruning and gives downstream
    steps accurate size statistics for join planning. `reader` is the session those steps run in,
    if it differs from the one that `rows` belongs to.
    """
    return ScratchTable(rows, reader).rows


def materialise_and_count(
    rows: DataFrame, condition: Column | bool = True
) -> tuple[DataFrame, int]:
    """Materialise `rows` and count those matching `condition` during the write."""
    observation = Observation()
    return (
        materialise(
            rows.observe(observation, F.count_if(F.lit(condition)).alias("rows"))
        ),
        observation.get["rows"],
    )


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch folders created inside this block on exit. Intended for jobs that end in a write."""
    folders = []
    token = _scratch_folders.set(folders)
    try:
        yield
    finally:
        _scratch_folders.reset(token)
        for folder in folders:
            _delete_folder(spark, folder)
