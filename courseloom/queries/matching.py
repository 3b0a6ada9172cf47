"""Entity resolution and fuzzy matching over the stored catalogue."""

from pyspark.sql import DataFrame, SparkSession

from courseloom.plans import identity
from courseloom.sources.tables import Tables


def course_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stored rows that refer to the same course, matching transitively across renames and URL changes."""
    return identity.cluster_courses(Tables(spark, data_dir)["degree_courses"])


def university_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find universities stored under multiple IDs, with their consolidated course counts."""
    tables = Tables(spark, data_dir)
    return identity.cluster_universities(
        tables["universities"], tables["degree_courses"]
    )


def nearest_course_name(
    spark: SparkSession, data_dir: str, least_similarity: float = 0.7
) -> DataFrame:
    """Fuzzy-match each course name to a similar one, to detect misspellings and equivalent courses."""
    return identity.find_similar_names(
        Tables(spark, data_dir)["degree_courses"], least_similarity
    )
