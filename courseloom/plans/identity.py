"""Entity resolution for courses and universities, and fuzzy matching of course names."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courseloom.functions.text import name_key
from courseloom.operators.graphs import connected_components
from courseloom.operators.keyed import with_child_count, lookup_join
from courseloom.operators.similarity import NGRAM_SIZE, nearest_texts
from courseloom.plans.statistics import count_by_name
from courseloom.schemas import COURSES, UNIVERSITIES

CONTACT_COLUMNS = ("university_website", "university_email", "university_phone")


def _with_connected_component(
    df: DataFrame, key: str, match_keys: Sequence[Column], scope: Column
) -> DataFrame:
    """Add a `component` ID shared by rows that are transitively linked by a match key within the same `scope`.

    Null and empty values never match.
    """
    values = df.select(
        key,
        scope.alias("scope"),
        F.posexplode(F.array(*match_keys)).alias("trait", "value"),
    )
    valid_values = values.where(F.col("scope").isNotNull() & (F.col("value") != ""))
    components = connected_components(
        valid_values.select(key, F.struct("scope", "trait", "value")).toDF(
            "node", "tie"
        )
    )
    labelled = df.join(components.withColumnRenamed("node", key), key, "left")
    return labelled.withColumn("component", F.coalesce("component", key))


def cluster_courses(courses: DataFrame) -> DataFrame:
    """Cluster each university's courses by shared names and URLs, ignoring links to the site root."""
    match_keys = [
        name_key("degree_course_name"),
        F.nullif("website_course", "website_university"),
    ]
    members = _with_connected_component(
        courses, COURSES.key, match_keys, scope=F.col("university_id")
    )
    clusters = members.groupBy("component").agg(
        F.min(COURSES.key).alias("cluster_code"),
        F.count("*").alias("cluster_size"),
        F.max(F.struct("last_updated", COURSES.key))[COURSES.key].alias("current_code"),
    )
    return lookup_join(
        members.select(COURSES.key, "component"), clusters, "component"
    ).drop("component")


def cluster_universities(universities: DataFrame, courses: DataFrame) -> DataFrame:
    """Cluster universities by shared contact details, and count each cluster's courses."""
    members = _with_connected_component(
        universities,
        UNIVERSITIES.key,
        list(map(name_key, CONTACT_COLUMNS)),
        scope=F.lit(0),
    )
    clusters = (
        with_child_count(members, courses, UNIVERSITIES.key, "courses")
        .groupBy("component")
        .agg(
            F.min(UNIVERSITIES.key).alias("cluster_id"),
            F.count("*").alias("cluster_size"),
            F.sum("courses").alias("cluster_courses"),
        )
    )
    return lookup_join(
        members.select(UNIVERSITIES.key, "component"), clusters, "component"
    ).drop("component")


def find_similar_names(courses: DataFrame, min_similarity: float) -> DataFrame:
    """Return each course name with its course count and a fuzzy match among the other names, if any."""
    names = count_by_name(courses).where(F.length("name_key") >= NGRAM_SIZE)
    matches = nearest_texts(
        names.select(F.col("name_key").alias("text")), min_similarity
    )
    return names.join(
        matches.toDF("name_key", "match_key", "similarity"), "name_key", "left"
    )
