"""Group courses that match no keyword into themes, as proposals for new areas and their keywords.

Clustering whole names groups them by award and language, since words like "MSc" or "Laurea" are
the most frequent. So non-subject words are identified first: those that are spread across the
known areas. A course's theme is its first remaining word, in its canonical spelling.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courseloom.functions.courses import (
    GENERAL_AREAS,
    OTHER,
    classify_area,
    is_unclassified,
)
from courseloom.functions.text import words
from courseloom.operators.keyed import lookup_join, most_frequent
from courseloom.operators.spelling import find_canonical_spellings
from courseloom.plans.areas import MIN_TERM_LENGTH
from courseloom.schemas import COURSES
from courseloom.sources.scratch import materialise

# A word is a subject word if at least this share of its courses with a known area fall in a single area.
MIN_FOCUS = 0.5

# A subject word must occur in more than one course, regardless of catalogue size.
MIN_COURSES = 2

MAX_TYPICAL_WORDS = 5

# A word is typical of a theme if at least this share of the theme's courses contain it.
MIN_TYPICAL_SHARE = 0.1


def _explode_words(courses: DataFrame) -> DataFrame:
    terms = F.array_distinct(words(F.upper("degree_course_name"), MIN_TERM_LENGTH))
    return courses.select("*", F.posexplode(terms).alias("place", "word"))


def extract_subject_words(courses: DataFrame) -> DataFrame:
    """Return each course-name `word` that denotes a subject, not an award, with its canonical spelling as `usual`."""
    areas = F.col("course_area"), classify_area(
        F.col("degree_course_name"), GENERAL_AREAS
    )
    known_area = F.coalesce(*(F.nullif(area, F.lit(OTHER)) for area in areas))
    word_counts = materialise(
        _explode_words(courses.withColumn("known_area", known_area))
        .groupBy("word", "known_area")
        .count()
    )
    spellings = materialise(
        find_canonical_spellings(
            word_counts.groupBy("word").agg(F.sum("count").alias("count"))
        )
    )

    known_area_count = F.when(
        F.col("known_area").isNotNull(), F.col("count")
    ).otherwise(0)
    is_subject = (F.max(known_area_count) >= MIN_FOCUS * F.sum(known_area_count)) & (
        F.sum("count") >= MIN_COURSES
    )
    area_counts = (
        lookup_join(word_counts, spellings, "word")
        .groupBy("usual", "known_area")
        .agg(F.sum("count").alias("count"))
    )
    subjects = area_counts.groupBy("usual").agg(is_subject.alias("is_subject"))
    return (
        lookup_join(spellings, subjects, "usual")
        .where("is_subject")
        .select("word", "usual")
    )


def find_unclassified_themes(courses: DataFrame) -> DataFrame:
    """Return each course matching neither built-in keyword list, with its `theme` (null if it has no subject word).

    `theme_courses` and `typical_words` describe the theme. `suggested_area` is the area that editors
    assigned most often to its courses, which may not be in any keyword list yet.
    """
    unclassified = courses.where(is_unclassified(F.col("degree_course_name")))
    subjects = lookup_join(
        _explode_words(unclassified), extract_subject_words(courses), "word", "inner"
    ).groupBy(COURSES.key)
    ordered_words = F.sort_array(F.collect_list(F.struct("place", "usual")))["usual"]
    subjects = subjects.agg(F.array_distinct(ordered_words).alias("words"))
    course_themes = materialise(
        unclassified.join(subjects, COURSES.key, "left").select(
            COURSES.key,
            "degree_course_name",
            F.get("words", 0).alias("theme"),
            "words",
            F.nullif("course_area", F.lit(OTHER)).alias("area"),
        )
    )

    themes = (
        course_themes.dropna(subset="theme")
        .groupBy("theme", "area")
        .count()
        .groupBy("theme")
    )
    themes = themes.agg(
        F.sum("count").alias("theme_courses"),
        most_frequent("area", "count").alias("suggested_area"),
    )
    theme_summaries = (
        course_themes.select("theme", F.explode("words").alias("word"))
        .groupBy("theme", "word")
        .count()
        .withColumn(
            "rank",
            F.row_number().over(
                Window.partitionBy("theme").orderBy(F.desc("count"), "word")
            ),
        )
        .where(F.col("rank") <= MAX_TYPICAL_WORDS)
        .join(themes, "theme")
        .where(F.col("count") >= MIN_TYPICAL_SHARE * F.col("theme_courses"))
        .groupBy(themes.columns)
        .agg(
            F.sort_array(F.collect_list(F.struct("rank", "word")))["word"].alias(
                "typical_words"
            )
        )
    )
    return lookup_join(course_themes.drop("words", "area"), theme_summaries, "theme")
