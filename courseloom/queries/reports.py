"""Statistics, listings and searches over the stored catalogue."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from courseloom.plans import course_views, fees, statistics
from courseloom.sources.tables import Tables

SEARCH_PHRASES = ("data science", "finance", "straße", "c++", "économie")


def statistics_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a single report of catalogue totals and course counts by university name and by area."""
    return statistics.catalogue_statistics(Tables(spark, data_dir))


def courses_by_university(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count courses per university ID, flagging universities hidden in the statistics report by a name collision."""
    return statistics.university_counts(Tables(spark, data_dir))


def university_course_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join universities to their courses, keeping universities that have none."""
    tables = Tables(spark, data_dir)
    return course_views.universities_with_courses(
        tables["universities"], tables["degree_courses"]
    )


def search_courses(
    spark: SparkSession, data_dir: str, phrases: Sequence[str] = SEARCH_PHRASES
) -> DataFrame:
    """Return courses whose name contains any of `phrases` (case-insensitive), with their universities."""
    tables = Tables(spark, data_dir)
    return course_views.search(
        tables["degree_courses"], tables["universities"], phrases
    )


def course_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one nested document per course with its university, modules and requirements, for an index or an API."""
    return course_views.build_course_documents(Tables(spark, data_dir))


def course_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each course's modules and requirements into a summary of its workload and admission criteria."""
    return course_views.build_study_profiles(Tables(spark, data_dir))


def catalogue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count courses for every combination of region, area and degree level, with all subtotals."""
    tables = Tables(spark, data_dir)
    return statistics.compute_subtotals(
        tables["degree_courses"], tables["universities"]
    )


def top_universities_per_area(
    spark: SparkSession, data_dir: str, places: int = 10
) -> DataFrame:
    """Return the universities that offer the most courses in each area."""
    tables = Tables(spark, data_dir)
    return statistics.top_universities_by_area(
        tables["degree_courses"], tables["universities"], places
    )


def fees_by_ranking_band(
    spark: SparkSession, data_dir: str, band_width: int = 100
) -> DataFrame:
    """Compute mean and median tuition fees by world ranking band, currency and degree level."""
    tables = Tables(spark, data_dir)
    return fees.aggregate_fees_by_band(
        tables["degree_courses"], tables["universities"], band_width
    )


def approx_catalogue_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct name, link and university counts per area, unaffected by duplicates from reruns."""
    return statistics.estimate_cardinality(Tables(spark, data_dir)["degree_courses"])


def frequent_course_names(
    spark: SparkSession, data_dir: str, one_in: int = 1000
) -> DataFrame:
    """Find course names that account for at least 1 / `one_in` of all courses (0.1% by default)."""
    return statistics.find_frequent_names(
        Tables(spark, data_dir)["degree_courses"], one_in
    )
