"""Streaming sources: a landing folder for incoming files, or a replay of an existing table."""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from courseloom.schemas import SCHEMAS
from courseloom.sources import files
from courseloom.sources.scratch import scratch_folder, temporary_tables
from courseloom.sources.tables import Tables

StreamJob = Callable[[DataFrame], DataStreamWriter]

REPLAY_BATCHES = 3

_UNBOUNDED_DAYS = 36_500


def read_inbox(
    spark: SparkSession, folder: str, table: str, **options: str
) -> DataFrame:
    """Stream the Parquet files arriving anywhere under `folder`, using the table's declared schema."""
    return (
        spark.readStream.schema(SCHEMAS[table])
        .options(recursiveFileLookup="true", **options)
        .parquet(folder)
    )


def process_available(
    spark: SparkSession, job: StreamJob, folder: str, table: str, **options: str
) -> None:
    """Resume a job from its checkpoint, process all available data and wait for it to terminate."""
    job(read_inbox(spark, folder, table, **options)).trigger(
        availableNow=True
    ).start().awaitTermination()


def replay(
    tables: Tables, table: str, job: StreamJob, num_batches: int = REPLAY_BATCHES
) -> None:
    """Replay all rows of a table through a streaming job, in micro-batches and in arrival order.

    The job is stopped and restarted during the replay, as under a scheduler, so only persisted state carries
    over. If the table has fewer files than `num_batches`, it is first split into a temporary copy.
    """
    spark, df = tables.spark, tables[table]
    if (file_count := len(df.inputFiles())) >= num_batches:
        options = {
            "maxFilesPerTrigger": str(math.ceil(file_count / num_batches)),
            "maxFileAge": f"{_UNBOUNDED_DAYS}d",
        }
        _run_one_batch(job(read_inbox(spark, tables.path(table), table, **options)))
        process_available(spark, job, tables.path(table), table, **options)
        return
    with temporary_tables(spark):
        staging_folder = scratch_folder(spark, "portions")
        inbox = scratch_folder(spark, "inbox")
        _write_batches(df, staging_folder, num_batches)
        for index, name in enumerate(files.list_names(spark, staging_folder)):
            files.move(spark, f"{staging_folder}/{name}", f"{inbox}/{index}")
            process_available(spark, job, inbox, table)


def _run_one_batch(writer: DataStreamWriter) -> None:
    query = writer.trigger(processingTime=f"{_UNBOUNDED_DAYS} days").start()
    try:
        while not query.status["message"].startswith("Waiting for"):
            if query.awaitTermination(0.1):
                break
    finally:
        query.stop()


def _write_batches(df: DataFrame, folder: str, num_batches: int) -> None:
    """Write one sequentially named subfolder per batch. Each holds the next row range of every input file."""
    row_index = F.col("_metadata.row_index")
    max_row_index = df.agg(F.max(row_index)).first()[0]
    if max_row_index is None:
        # Jobs create their tables in the first micro-batch, so write one even for an empty table.
        df.write.parquet(f"{folder}/empty")
    else:
        batch_id = F.format_string(
            "%06d", F.floor(row_index * num_batches / (max_row_index + 1))
        )
        df.withColumn("portion", batch_id).write.partitionBy("portion").parquet(folder)
