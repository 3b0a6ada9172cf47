"""Stream that tracks each university's world rank from its JSON records.

A standing is an aggregate of consecutive records, and consecutive standings can be merged. A single
record is also a standing, so in-order records are merged incrementally into the stored standing.
Only universities with a late or duplicate record are recomputed from their stored history.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from courseloom.operators.sequences import Sequences
from courseloom.plans.universities import (
    ACCEPTED,
    RECORD_ORDER,
    quarantine_rejected_records,
    parse_records,
)
from courseloom.sources.scratch import materialise
from courseloom.sources.store import Changes, Snapshot, Store, Upsert, with_hash_bucket
from courseloom.streaming.sink import build_store_writer

RANK_HISTORY = "rank_history"
RANK_STANDINGS = "rank_standings"


def _as_standings(ranks: DataFrame) -> DataFrame:
    return ranks.select(
        "university_id",
        F.lit(1).cast("bigint").alias("records"),
        *(
            F.col("university_ranking_world").alias(name)
            for name in ("first_rank", "current_rank", "best_rank")
        ),
        F.lit(0).cast("bigint").alias("moves"),
        F.lit(None).cast("timestamp").alias("last_moved_at"),
        F.struct(*RECORD_ORDER).alias("last_record"),
    )


def _merge_standings(standings: DataFrame) -> DataFrame:
    """Merge standings into one per university. Each standing after a university's first must be a single record."""
    ordered = Sequences.of(standings, ["university_id"], ["last_record"]).annotate(
        previous=["current_rank"]
    )
    rank_changed = F.col("first_rank") != F.col("previous.current_rank")
    return ordered.rows.groupBy("university_id").agg(
        F.sum("records").alias("records"),
        F.min_by("first_rank", "last_record").alias("first_rank"),
        F.max_by("current_rank", "last_record").alias("current_rank"),
        F.min("best_rank").alias("best_rank"),
        (F.sum("moves") + F.count_if(rank_changed)).alias("moves"),
        F.max(
            F.when(rank_changed, F.col("last_record.received_at")).otherwise(
                F.col("last_moved_at")
            )
        ).alias("last_moved_at"),
        F.max("last_record").alias("last_record"),
    )


def _read_stored_rows(
    state: Snapshot, table: str, template: DataFrame, universities: DataFrame
) -> DataFrame:
    lookup_keys = with_hash_bucket(
        universities.select("university_id"), "university_id"
    )
    return state.find(table, template.schema, lookup_keys).select(template.columns)


def _build_rank_upserts(state: Snapshot, judged: DataFrame) -> Changes:
    accepted = judged.where(F.col("verdict") == ACCEPTED)
    ranks = accepted.select(
        "university_id", *RECORD_ORDER, "university_ranking_world"
    ).dropna()
    incoming = _as_standings(ranks)

    earliest = incoming.groupBy("university_id").agg(
        F.min("last_record").alias("earliest")
    )
    existing = materialise(
        _read_stored_rows(state, RANK_STANDINGS, incoming, earliest).join(
            earliest, "university_id"
        )
    )
    is_late = F.col("earliest") <= F.col("last_record")
    unmerged = _as_standings(
        _read_stored_rows(state, RANK_HISTORY, ranks, existing.where(is_late))
        .unionByName(ranks)
        .distinct()
    )
    standings = existing.where(~is_late).drop("earliest").unionByName(unmerged)
    return {
        RANK_STANDINGS: Upsert(
            with_hash_bucket(_merge_standings(standings), "university_id"),
            ["university_id"],
        ),
        RANK_HISTORY: Upsert(
            with_hash_bucket(ranks.distinct(), "university_id"), ["record_id"]
        ),
        **quarantine_rejected_records(judged),
    }


def follow_rankings(store: Store, records: DataFrame) -> DataStreamWriter:
    """Track each university's first, current and best world rank and rank changes, and quarantine rejected records."""
    return build_store_writer(
        parse_records(records), store, RANK_STANDINGS, _build_rank_upserts
    )
