"""A streaming job that detects new page content, so that unchanged pages are not parsed again.

A version is keyed by `url` and the SHA-256 `digest` of the body. Bodies are hashed once at read time, and only
digests are shuffled and kept in streaming state. The few new bodies are then re-read from their source files.
"""

import re
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from courseloom.functions.captures import CAPTURE_ORDER, is_good_capture
from courseloom.operators.keyed import with_bloom_match_flag, lookup_join
from courseloom.sources import files
from courseloom.sources.store import Changes, Snapshot, Store, Upsert
from courseloom.streaming.sink import build_store_writer

PAGE_VERSIONS = "page_versions"

VERSION_KEY = ["url", "digest"]


def follow_versions(
    store: Store, bodies_folder: str, captures: DataFrame
) -> DataStreamWriter:
    """Track when and how often each version was captured, and write its body to `bodies_folder` exactly once.

    `captures` must be a file stream. Micro-batches are published atomically, so other jobs can stream from the folder.
    """

    def build_changes(snapshot: Snapshot, versions: DataFrame) -> Changes:
        _write_bodies(
            versions.where("arrival.portion = portion").select(
                *VERSION_KEY, "arrival.*"
            ),
            bodies_folder,
        )
        return {PAGE_VERSIONS: Upsert(versions.drop("arrival", "portion"), VERSION_KEY)}

    # In a stream, this is the time the micro-batch was planned, and it is stable across retries.
    batch_timestamp = F.unix_millis(F.current_timestamp()).alias("portion")
    hashed_captures = captures.where(is_good_capture()).select(
        "url",
        F.sha2("html", 256).alias("digest"),
        *CAPTURE_ORDER,
        F.length("html").cast("bigint").alias("length"),
        F.struct(batch_timestamp, "capture_id", "_metadata.file_path").alias("arrival"),
    )
    first_capture = F.min(F.struct(*CAPTURE_ORDER))
    versions = (
        hashed_captures.dropDuplicates(["capture_id"])
        .groupBy(VERSION_KEY)
        .agg(
            first_capture["capture_id"].alias("first_capture_id"),
            first_capture["fetched_at"].alias("first_seen_at"),
            F.max("fetched_at").alias("last_seen_at"),
            F.count("*").alias("captures"),
            F.max("length").alias("html_length"),
            F.min("arrival").alias("arrival"),
        )
    )
    return build_store_writer(
        versions.select("*", batch_timestamp), store, PAGE_VERSIONS, build_changes
    )


def _write_bodies(new_versions: DataFrame, folder: str) -> None:
    """Publish the bodies of a micro-batch's `new_versions`, unless a previous attempt already did."""
    spark = new_versions.sparkSession
    batch_timestamp, paths = new_versions.agg(
        F.max("portion"), F.collect_set("file_path")
    ).first()
    target = f"{folder}/portion={batch_timestamp}"
    if paths and not files.exists(spark, target):
        escaped_paths = (
            re.sub(r"[][{}*?\\]", r"\\\g<0>", unquote(path)) for path in paths
        )
        captures = spark.read.schema("capture_id long, html string").parquet(
            *escaped_paths
        )
        candidates = with_bloom_match_flag(
            captures, new_versions, "capture_id", "is_likely"
        ).where("is_likely")
        bodies = lookup_join(
            candidates.dropDuplicates(["capture_id"]),
            new_versions,
            "capture_id",
            "inner",
        )
        staging_path = files.make_staging_path(f"{folder}/portion")
        bodies.select(*VERSION_KEY, "html").write.parquet(staging_path)
        files.move(spark, staging_path, target)
