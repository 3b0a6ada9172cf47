"""Queries for keyword-based subject area classification and keyword rule maintenance."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courseloom.functions.courses import GENERAL_AREAS, SOCIAL_AREAS, classify_area
from courseloom.plans import areas
from courseloom.queries.workspace import RUN_TIME, create_store
from courseloom.schemas import COURSES
from courseloom.sources.tables import Tables


def classify_area_general(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each course's area using the ordered keyword list for general universities."""
    area = classify_area(F.col("degree_course_name"), GENERAL_AREAS)
    return Tables(spark, data_dir)["degree_courses"].select(
        COURSES.key, area.alias("area")
    )


def classify_area_social(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each course's area using the ordered keyword list for social-science schools."""
    area = classify_area(F.col("degree_course_name"), SOCIAL_AREAS)
    return Tables(spark, data_dir)["degree_courses"].select(
        COURSES.key, area.alias("area")
    )


def classify_by_rules_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each course's area and applied rule, using the keyword rules configured for its university's source."""
    tables = Tables(spark, data_dir)
    return areas.classify_by_rules(
        tables["degree_courses"], tables["site_sources"], tables["area_rules"]
    )


def rule_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the courses where each keyword rule matches, applies or is overridden, to find dead and shadowed rules."""
    tables = Tables(spark, data_dir)
    return areas.count_rule_outcomes(
        tables["degree_courses"], tables["site_sources"], tables["area_rules"]
    )


def backfill_course_areas(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Backfill the stored courses' unassigned areas from the rule sets, and return each area before and after."""
    tables = Tables(spark, data_dir)
    after = areas.backfill_areas(
        create_store(tables, COURSES),
        tables["site_sources"],
        tables["area_rules"],
        run_time,
    )
    before = tables["degree_courses"].select(
        COURSES.key, F.col("course_area").alias("previous_area")
    )
    joined = before.join(
        after[COURSES.name].select(COURSES.key, "course_area", "last_updated"),
        COURSES.key,
    )
    return joined.withColumn(
        "backfilled", ~F.col("course_area").eqNullSafe(F.col("previous_area"))
    )


def area_rule_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a confusion matrix of editor-assigned areas against those from both built-in keyword lists."""
    return areas.compare_with_editors(Tables(spark, data_dir)["degree_courses"])


def unclassified_terms(
    spark: SparkSession, data_dir: str, terms: int = 100
) -> DataFrame:
    """Return the most frequent words in names that match no built-in keyword, as candidates for new rules."""
    return areas.top_unclassified_terms(
        Tables(spark, data_dir)["degree_courses"], terms
    )
