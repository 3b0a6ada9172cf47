"""Streaming sink that commits each micro-batch to a store exactly once."""

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from courseloom.sources.scratch import materialise, temporary_tables
from courseloom.sources.store import Changes, Snapshot, Store


def build_store_writer(
    stream_df: DataFrame,
    store: Store,
    name: str,
    build_changes: Callable[[Snapshot, DataFrame], Changes],
) -> DataStreamWriter:
    """Return a writer that commits `build_changes(current snapshot, new and updated rows)` for each micro-batch.

    The batch ID is part of the commit. If the job stops after a commit but before Spark checkpoints
    it, the replayed batch is detected and not committed again. The store also records the stream's
    checkpoint path, so the two stay consistent: after a reset the stream restarts from the beginning.
    Set a trigger and start the writer; build a new writer for every start.
    """
    checkpoint = (
        store.current()
        .progress.get(name, {})
        .get("checkpoint", f"streams/{name}-{uuid.uuid4().hex}")
    )

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_tables(store.spark):
            # Evaluating the batch also advances Spark's state, so materialise it once, even on replay.
            materialised_df = materialise(batch_df, reader=store.spark)
            snapshot = store.current()
            if batch_id > snapshot.progress.get(name, {}).get("portion", -1):
                store.commit(
                    snapshot,
                    build_changes(snapshot, materialised_df),
                    {name: {"checkpoint": checkpoint, "portion": batch_id}},
                )

    writer = stream_df.writeStream.outputMode("update").foreachBatch(commit_batch)
    return writer.option("checkpointLocation", f"{store.root}/{checkpoint}")
