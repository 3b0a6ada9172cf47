"""Data quality checks for the stored catalogue and its input data."""

from pyspark.sql import DataFrame, SparkSession

from courseloom.plans import integrity, registry_checks, universities, updates
from courseloom.plans.sites import Sites
from courseloom.queries.workspace import write_tables
from courseloom.sources.tables import Tables


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null keys, duplicate keys and null names per catalogue table, as Parquet does not prevent them."""
    return integrity.count_constraint_violations(Tables(spark, data_dir))


def fk_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows that violate any of the catalogue's four foreign keys. Orphans are reported, never deleted."""
    return integrity.find_orphans(Tables(spark, data_dir))


def module_owner_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find modules whose university differs from that of their course."""
    return integrity.find_module_owner_mismatches(Tables(spark, data_dir))


def catalogue_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each catalogue column for completeness, cardinality and cleanliness."""
    return integrity.profile_columns(Tables(spark, data_dir))


def registry_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find errors in the source and listing registry that cause a run to miss or duplicate courses."""
    tables = Tables(spark, data_dir)
    return registry_checks.validate_registry(
        Sites.of(tables), tables["page_captures"], tables["area_rules"]
    )


def quarantine_course_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rejected updates and return them with the reason and the row that caused the rejection."""
    tables = Tables(spark, data_dir)
    rejected = write_tables(
        tables, updates.quarantine_rejected_updates(tables["course_updates"])
    )[updates.REJECTED_UPDATES]
    return rejected.select(
        "update_id",
        "batch_id",
        "degree_course_code",
        "degree_course_name",
        "reason",
        "caused_by",
    )


def check_unique_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate course codes in the updates and flag whether their rows conflict."""
    return updates.find_duplicate_update_keys(Tables(spark, data_dir)["course_updates"])


def validate_university_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each university record as malformed, missing a field, violating a not-null constraint, or accepted."""
    validated = universities.parse_records(
        Tables(spark, data_dir)["university_records"]
    )
    return validated.select(
        "record_id", "university_id", "verdict", "missing_fields", "unreadable_fields"
    ).distinct()
