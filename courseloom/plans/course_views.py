"""Views that join courses to their university, modules and admission requirements."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courseloom.functions.text import name_key
from courseloom.operators.keyed import (
    with_child_count,
    lookup_join,
    most_frequent,
    anti_join,
    union_all,
)
from courseloom.schemas import COURSES, MODULES, REQUIREMENTS, UNIVERSITIES
from courseloom.sources.tables import TableSet

# Fields of each child table to include in a course document, in addition to its key.
_DOCUMENT_FIELDS = {
    MODULES: ("learning_ssd", "learning_cfu", "learning_hour", "semester"),
    REQUIREMENTS: ("requirement_type", "requirement_description", "is_mandatory"),
}


def with_child_counts(courses: DataFrame, catalogue: TableSet) -> DataFrame:
    """Add `modules` and `requirements` count columns to each course."""
    for table in (MODULES, REQUIREMENTS):
        courses = with_child_count(
            courses, catalogue[table.name], COURSES.key, table.export_name
        )
    return courses


def universities_with_courses(universities: DataFrame, courses: DataFrame) -> DataFrame:
    """Left join universities to courses. A university with no courses gets one row with null course columns.

    Uses an inner join plus an anti join because Spark cannot split a skewed key on the nullable side of an outer join.
    """
    universities = universities.select(
        "university_id", "university_name", "university_region"
    )
    course_columns = [
        COURSES.key,
        "degree_course_name",
        "degree_course_type",
        "course_area",
        "website_course",
    ]
    matched = lookup_join(courses, universities, "university_id", "inner").select(
        *universities.columns, *course_columns
    )
    unmatched = anti_join(
        universities, courses.select("university_id").distinct(), "university_id"
    )
    return union_all([matched, unmatched], fill_missing=True)


def search(
    courses: DataFrame, universities: DataFrame, phrases: Sequence[str]
) -> DataFrame:
    """Return one row per phrase and course whose name contains it, ignoring case and whitespace type."""
    match_exprs = [
        F.when(F.col("name_key").contains(phrase.upper()), phrase)
        for phrase in dict.fromkeys(phrases)
    ]
    normalised = courses.withColumn("name_key", name_key("degree_course_name"))
    matches = normalised.withColumn(
        "phrase", F.explode(F.array(*match_exprs).cast("array<string>"))
    ).dropna(subset="phrase")
    enriched = lookup_join(
        matches,
        universities.select("university_id", "university_name"),
        "university_id",
    )
    return enriched.select(
        "phrase", COURSES.key, "degree_course_name", "university_name"
    )


def build_course_documents(catalogue: TableSet) -> DataFrame:
    """Build one nested row per course with child records sorted by key. They must all fit in a single row."""
    university = F.struct("university_id", "university_name", "university_city").alias(
        "university"
    )
    universities = catalogue[UNIVERSITIES.name].select("university_id", university)
    courses = catalogue[COURSES.name]
    documents = lookup_join(courses, universities, "university_id").select(
        COURSES.key, "degree_course_name", "university"
    )
    for table, fields in _DOCUMENT_FIELDS.items():
        # Drop orphans first: any number may share a null or dangling key, and would be collected only to be discarded.
        children = catalogue[table.name].join(courses, COURSES.key, "left_semi")
        child_array = F.sort_array(F.collect_list(F.struct(table.key, *fields))).alias(
            table.export_name
        )
        documents = documents.join(
            children.groupBy(COURSES.key).agg(child_array), COURSES.key, "left"
        )
        documents = documents.withColumn(
            table.export_name, F.coalesce(table.export_name, F.array())
        )
    return documents


def build_study_profiles(catalogue: TableSet) -> DataFrame:
    """Aggregate module workload and admission requirement counts for each course."""
    modules = catalogue[MODULES.name]
    credits = F.col("learning_cfu")
    hours = F.col("learning_hour")
    workload = (
        modules.groupBy(COURSES.key, "learning_language")
        .agg(
            F.count("*").alias("modules"),
            F.sum(F.when(credits > 0, credits)).alias("credits"),
            F.sum(F.when(hours > 0, hours)).alias("hours"),
        )
        .groupBy(COURSES.key)
        .agg(
            *(F.sum(name).alias(name) for name in ("modules", "credits", "hours")),
            most_frequent("learning_language", "modules").alias("main_language"),
        )
    )
    lecturer_counts = modules.groupBy(COURSES.key).agg(
        F.count_distinct("learning_ref").alias("lecturers")
    )
    requirement_counts = (
        catalogue[REQUIREMENTS.name]
        .groupBy(COURSES.key)
        .agg(
            F.count("*").alias("requirements"),
            F.count_if("is_mandatory").alias("mandatory_requirements"),
        )
    )
    return (
        catalogue[COURSES.name]
        .join(workload, COURSES.key, "left")
        .join(lecturer_counts, COURSES.key, "left")
        .join(requirement_counts, COURSES.key, "left")
        .select(
            COURSES.key,
            "modules",
            "credits",
            "hours",
            "lecturers",
            "main_language",
            *requirement_counts.columns[1:],
        )
        .fillna(0, ["modules", "lecturers", "requirements", "mandatory_requirements"])
    )
