"""Queries that parse the catalogue's free-text columns. None of them requires a shuffle."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courseloom.functions import courses, text
from courseloom.plans.fees import with_fee_range
from courseloom.sources.tables import Tables

CREDITS_PATTERN = r"(?<!\d)\d++(?= credits)"


def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise whitespace in each admission requirement's description and flag the rows that changed."""
    description = F.col("requirement_description")
    requirements = Tables(spark, data_dir)["admission_requirements"].withColumn(
        "cleaned", text.clean_text(description)
    )
    changed = ~description.eqNullSafe(F.col("cleaned"))
    return requirements.select("requirement_id", "cleaned", changed.alias("changed"))


def extract_number(
    spark: SparkSession, data_dir: str, pattern: str = CREDITS_PATTERN
) -> DataFrame:
    """Extract each admission requirement's first number, and the first matching `pattern` (credits by default)."""
    description = F.col("requirement_description")
    return Tables(spark, data_dir)["admission_requirements"].select(
        "requirement_id",
        text.extract_number(description).alias("first_number"),
        text.extract_number(description, pattern).alias("credit_number"),
    )


def level_from_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive degree level and duration from the award in each course name, and compare with the editors' level."""
    level = courses.level_from_name(F.col("degree_course_name"))
    level_matches = F.col("derived.level").eqNullSafe(F.col("degree_course_type"))
    with_level = Tables(spark, data_dir)["degree_courses"].withColumn("derived", level)
    return with_level.select(
        "degree_course_code", "derived.*", level_matches.alias("agrees")
    )


def tuition_fee_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each course's free-text tuition fees into a currency and a range of amounts."""
    with_fees = with_fee_range(Tables(spark, data_dir)["degree_courses"])
    return with_fees.select(
        "degree_course_code", "currency", "amounts", "fee_min", "fee_max"
    )
