"""Upsert universities from the source registry and from incoming JSON records."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, VariantType

from courseloom.functions.payloads import (
    is_json_object,
    parse_json_object,
    variant_to_long,
)
from courseloom.functions.times import last_updated_timestamp, truncate_to_seconds
from courseloom.operators.keyed import latest_per_key
from courseloom.plans.sites import FAILED, Sites
from courseloom.schemas import TEXT, UNIVERSITIES, UNIVERSITY_FIELDS, struct_of
from courseloom.sources.scratch import materialise, temporary_tables
from courseloom.sources.store import Changes, Snapshot, Store, Upsert

REJECTED_SOURCES = "refused_sources"
REJECTED_RECORDS = "refused_university_records"

NO_UNIVERSITY_NAME = "the source states no university name"
ACCEPTED = "accepted"

RECORD_ORDER = ("received_at", "record_id")

# These fields must be present in a record, though only the first two must be non-null.
REQUIRED_FIELDS = (
    "university_id",
    "university_name",
    "university_city",
    "university_region",
    "university_website",
)
RANKING_FIELDS = ("university_ranking_national", "university_ranking_world")


def get_source_universities(sites: Sites, run_time: datetime) -> DataFrame:
    """Return the active sources' universities, deduplicated by keeping the row with the greatest source name."""
    candidates = sites.running().sources.select("source_name", *UNIVERSITY_FIELDS)
    deduplicated = latest_per_key(candidates, UNIVERSITIES.key, ["source_name"])
    return deduplicated.select(
        *UNIVERSITY_FIELDS, last_updated_timestamp(run_time).alias("last_updated")
    )


def save_source_universities(
    store: Store, sites: Sites, run_time: datetime
) -> Snapshot:
    """Upsert the active sources' universities, and record the rejected sources."""
    rejected = sites.sources.where(sites.why_left_out() == FAILED)
    changes = {
        UNIVERSITIES.name: Upsert(
            get_source_universities(sites, run_time), [UNIVERSITIES.key]
        ),
        REJECTED_SOURCES: rejected.select(
            "source_name", "university_id", F.lit(NO_UNIVERSITY_NAME).alias("reason")
        ),
    }
    return store.commit(store.current(), changes)


def _names_where(conditions: Mapping[str, Column]) -> Column:
    return F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in conditions.items()))
    )


def parse_records(records: DataFrame) -> DataFrame:
    """Parse each record's `payload` into university fields and add a validation `verdict`. Supports streaming.

    `missing_fields` lists the absent required fields. `unreadable_fields` lists the rankings that
    are not integers; they become null but do not cause the record to be rejected.
    """
    payload = F.col("payload")
    variants = F.col("fields")
    strings = F.col("texts")

    def parse_as(data_type: DataType) -> Column:
        return parse_json_object(
            payload, struct_of(**dict.fromkeys(UNIVERSITY_FIELDS, data_type))
        )

    # Parsing as variants distinguishes absent from null, and 12 from "12". Parsing as strings also captures
    # values that a variant cannot represent, such as an object with duplicate keys.
    values = {
        name: F.coalesce(variants[name].try_cast("string"), strings[name])
        for name in UNIVERSITY_FIELDS
    }
    values |= {name: variant_to_long(variants[name]) for name in RANKING_FIELDS}
    missing = {
        name: variants.isNotNull() & variants[name].isNull() & strings[name].isNull()
        for name in REQUIRED_FIELDS
    }
    unparseable = {
        name: strings[name].isNotNull() & F.col(name).isNull()
        for name in RANKING_FIELDS
    }
    validation_status = (
        F.when(variants.isNull(), "malformed")
        .when(F.size("missing_fields") > 0, "missing_field")
        .when(F.col("university_name").isNull(), "null_name")
        .when(F.col("university_id").isNull(), "null_id")
        .otherwise(ACCEPTED)
    )
    return (
        records.withColumn(
            "fields", F.when(is_json_object(payload), parse_as(VariantType()))
        )
        .withColumn("texts", F.when(variants.isNotNull(), parse_as(TEXT)))
        .withColumns({**values, "missing_fields": _names_where(missing)})
        .withColumns(
            {
                "unreadable_fields": _names_where(unparseable),
                "verdict": validation_status,
            }
        )
        .drop("fields", "texts")
    )


def quarantine_rejected_records(validated: DataFrame) -> Changes:
    """Build the upsert that quarantines the rows rejected by `parse_records`."""
    rejected = validated.where(F.col("verdict") != ACCEPTED)
    rows = rejected.select(
        "record_id", "received_at", "payload", F.col("verdict").alias("reason")
    ).distinct()
    return {REJECTED_RECORDS: Upsert(rows, ["record_id"])}


def save_records(store: Store, records: DataFrame) -> Snapshot:
    """Upsert the latest accepted record for each university, and quarantine the rejected records."""
    with temporary_tables(store.spark):
        validated = materialise(parse_records(records))
        accepted = validated.where(F.col("verdict") == ACCEPTED).select(
            *RECORD_ORDER, *UNIVERSITY_FIELDS
        )
        latest = latest_per_key(accepted, UNIVERSITIES.key, RECORD_ORDER)
        rows = latest.select(
            *UNIVERSITY_FIELDS, truncate_to_seconds("received_at").alias("last_updated")
        )
        changes = {
            UNIVERSITIES.name: Upsert(rows, [UNIVERSITIES.key]),
            **quarantine_rejected_records(validated),
        }
        return store.commit(store.current(), changes)
