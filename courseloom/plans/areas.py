"""Classify subject areas with user-defined keyword rules, and evaluate the rules and built-in keyword lists."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courseloom.functions.courses import (
    GENERAL_AREAS,
    OTHER,
    SOCIAL_AREAS,
    classify_area,
    is_unclassified,
    is_undecided,
)
from courseloom.functions.text import words
from courseloom.functions.times import last_updated_timestamp
from courseloom.operators.keyed import lookup_join
from courseloom.schemas import COURSES
from courseloom.sources.store import Snapshot, Store

BUILT_IN_LISTS = {"general": GENERAL_AREAS, "social": SOCIAL_AREAS}

# When several rules match a name, the first in this sort order takes precedence.
RULE_ORDER = ("priority", "label", "keyword")

MIN_TERM_LENGTH = 4

_NAME_KEY_COLUMNS = ["rule_set", "upper_name"]


def _with_rule_set(courses: DataFrame, sources: DataFrame) -> DataFrame:
    """Return each course's code, `upper_name` and the `rule_set` of its university's last source by name."""
    rule_sets = sources.groupBy("university_id").agg(
        F.max_by("rule_set", "source_name").alias("rule_set")
    )
    joined = lookup_join(courses, rule_sets, "university_id")
    return joined.select(
        COURSES.key, "rule_set", F.upper("degree_course_name").alias("upper_name")
    )


def _prepare_rules(rules: DataFrame) -> DataFrame:
    return rules.select(
        "rule_set",
        F.struct(*RULE_ORDER).alias("rule"),
        F.upper("keyword").alias("needle"),
    )


def _with_matching_rules(names: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each name to every distinct matching `rule` in its rule set, without producing non-matching pairs."""
    return lookup_join(names, _prepare_rules(rules).distinct(), "rule_set").where(
        F.col("upper_name").contains(F.col("needle"))
    )


def classify_by_rules(
    courses: DataFrame, sources: DataFrame, rules: DataFrame
) -> DataFrame:
    """Return each course's `area` under its university's rule set, along with the rule applied.

    Rules are maintained by hand, so each rule set is small enough to join as a single sorted array.
    """
    sorted_rules = F.sort_array(F.collect_set(F.struct("rule", "needle"))).alias(
        "rules"
    )
    joined = lookup_join(
        _with_rule_set(courses, sources),
        _prepare_rules(rules).groupBy("rule_set").agg(sorted_rules),
        "rule_set",
    )
    matching_rules = F.filter(
        "rules", lambda rule: F.col("upper_name").contains(rule["needle"])
    )
    classified = joined.withColumn("rule", F.get(matching_rules, 0)["rule"])
    area = F.coalesce("rule.label", F.lit(OTHER)).alias("area")
    return classified.select(
        COURSES.key, "rule_set", area, "rule.priority", "rule.keyword"
    )


def count_rule_outcomes(
    courses: DataFrame, sources: DataFrame, rules: DataFrame
) -> DataFrame:
    """Count the courses each rule `matched`, `won`, and lost to a different label (`overruled`)."""
    name_counts = _with_rule_set(courses, sources).groupBy(_NAME_KEY_COLUMNS).count()
    # Each window partition contains only the rules matching one distinct name.
    winning_rule = F.min("rule").over(Window.partitionBy(_NAME_KEY_COLUMNS))
    outcomes = (
        _with_matching_rules(name_counts, rules)
        .withColumn("winner", winning_rule)
        .groupBy("rule_set", *(F.col("rule")[name].alias(name) for name in RULE_ORDER))
        .agg(
            F.sum("count").alias("matched"),
            F.sum(F.when(F.col("rule") == F.col("winner"), F.col("count"))).alias(
                "won"
            ),
            F.sum(
                F.when(F.col("rule.label") != F.col("winner.label"), F.col("count"))
            ).alias("overruled"),
        )
    )
    rule_key = ["rule_set", *RULE_ORDER]
    return (
        rules.select(rule_key)
        .distinct()
        .join(outcomes, rule_key, "left")
        .fillna(0, ["matched", "won", "overruled"])
    )


def backfill_areas(
    store: Store, sources: DataFrame, rules: DataFrame, run_time: datetime
) -> Snapshot:
    """Backfill undecided course areas from each course's rule set. Areas set by editors are never overwritten."""
    snapshot = store.current()
    courses = snapshot.read_or_empty(COURSES.name, COURSES.schema)
    classified = classify_by_rules(
        courses.where(is_undecided(F.col("course_area"))), sources, rules
    )
    updates = classified.where(F.col("area") != OTHER).select(
        COURSES.key, "area", last_updated_timestamp(run_time).alias("at")
    )
    backfilled = courses.join(updates, COURSES.key, "left").withColumns(
        {
            "course_area": F.coalesce("area", "course_area"),
            "last_updated": F.coalesce("at", "last_updated"),
        }
    )
    return store.commit(snapshot, {COURSES.name: backfilled.select(COURSES.columns)})


def compare_with_editors(courses: DataFrame) -> DataFrame:
    """Build a confusion matrix of editor-assigned areas against each built-in keyword list."""
    name = F.col("degree_course_name")
    predictions = (
        classify_area(name, areas).alias(rule_list)
        for rule_list, areas in BUILT_IN_LISTS.items()
    )
    # Each window partition contains only one row per area of a built-in list.
    stored_area_total = F.sum("courses").over(
        Window.partitionBy("rule_list", "stored_area")
    )
    return (
        courses.groupBy(F.col("course_area").alias("stored_area"), *predictions)
        .count()
        .unpivot(
            ["stored_area", "count"], list(BUILT_IN_LISTS), "rule_list", "rule_area"
        )
        .groupBy("rule_list", "stored_area", "rule_area")
        .agg(F.sum("count").alias("courses"))
        .withColumn("share", F.col("courses") / stored_area_total)
    )


def top_unclassified_terms(courses: DataFrame, top_n: int) -> DataFrame:
    """Return the most frequent terms in course names that match neither built-in list."""
    name = F.col("degree_course_name")
    order = [F.desc("courses"), F.asc("term")]
    return (
        courses.where(is_unclassified(name))
        .select(
            "university_id",
            F.explode(F.array_distinct(words(F.upper(name), MIN_TERM_LENGTH))).alias(
                "term"
            ),
        )
        .groupBy("term")
        .agg(
            F.count("*").alias("courses"),
            F.count_distinct("university_id").alias("universities"),
        )
        .orderBy(order)
        .limit(top_n)
        .select(
            "term",
            F.row_number().over(Window.orderBy(order)).alias("term_rank"),
            "courses",
            "universities",
        )
    )
