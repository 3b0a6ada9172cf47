"""Statistics over the stored catalogue. Courses are always aggregated before being joined to another table."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courseloom.functions.text import is_blank, name_key
from courseloom.operators.keyed import with_child_count, lookup_join, union_all
from courseloom.schemas import COURSES, UNIVERSITIES
from courseloom.sources.tables import TableSet

# HyperLogLog sketches with 2^14 registers have a standard error of 0.8 percent.
SKETCH_BITS = 14


def count_by_area(courses: DataFrame) -> DataFrame:
    return courses.groupBy("course_area").agg(F.count("*").alias("courses"))


def count_by_name(courses: DataFrame) -> DataFrame:
    """Count `courses` per non-empty `name_key`."""
    named_courses = courses.where(~is_blank(F.col("degree_course_name")))
    return named_courses.groupBy(name_key("degree_course_name").alias("name_key")).agg(
        F.count("*").alias("courses")
    )


def to_report_rows(
    df: DataFrame, metric: str, label_column: str | None, value_column: str
) -> DataFrame:
    """Convert counts to the schema of the statistics report."""
    label = F.col(label_column) if label_column else F.lit(None).cast("string")
    return df.select(F.lit(metric), label, value_column).toDF(
        "metric", "label", "value"
    )


def catalogue_statistics(catalogue: TableSet) -> DataFrame:
    """Return totals and course counts by university name and by area, as (metric, label, value) rows.

    When universities share a name, the report shows the one with the greatest id.
    """
    universities = catalogue[UNIVERSITIES.name]
    # All course metrics roll up from these counts, so Spark scans the courses once and reuses the shuffle.
    base_counts = (
        catalogue[COURSES.name].groupBy("university_id", "course_area").count()
    )
    course_count = F.zeroifnull(F.sum("count")).alias("courses")
    by_name = (
        lookup_join(
            universities,
            base_counts.groupBy("university_id").agg(course_count),
            "university_id",
        )
        .groupBy("university_name")
        .agg(F.zeroifnull(F.max_by("courses", "university_id")).alias("courses"))
    )
    return union_all(
        [
            to_report_rows(
                universities.groupBy().count(), "universities", None, "count"
            ),
            to_report_rows(base_counts.agg(course_count), "courses", None, "courses"),
            to_report_rows(by_name, "by_university", "university_name", "courses"),
            to_report_rows(
                base_counts.groupBy("course_area").agg(course_count),
                "by_area",
                "course_area",
                "courses",
            ),
        ]
    )


def university_counts(catalogue: TableSet) -> DataFrame:
    """Count courses per university id, and flag which university the statistics report shows for each name."""
    universities = catalogue[UNIVERSITIES.name].select(
        "university_id", "university_name"
    )
    counts = with_child_count(
        universities, catalogue[COURSES.name], "university_id", "course_count"
    )
    by_name = universities.groupBy("university_name")
    by_name = by_name.agg(
        (F.count("*") - 1).alias("namesakes"), F.max("university_id").alias("shown_id")
    )
    is_shown = F.col("university_id") == F.col("shown_id")
    return (
        lookup_join(counts, by_name, "university_name")
        .withColumn("shown_in_report", is_shown)
        .drop("shown_id")
    )


def compute_subtotals(courses: DataFrame, universities: DataFrame) -> DataFrame:
    """Compute course count, university count and mean duration over a cube of region, area and degree level.

    `totalled` is a bitmask of the rolled-up dimensions: 4 for region, 2 for area, 1 for level.
    """
    dimensions = ["university_region", "course_area", "degree_course_type"]
    course_stats = courses.groupBy(
        "university_id", "course_area", "degree_course_type"
    ).agg(
        F.count("*").alias("courses"),
        F.sum(F.col("degree_course_period_years").cast("double")).alias("years"),
        F.count("degree_course_period_years").alias("with_years"),
    )
    regions = universities.select(
        "university_id", "university_region", F.col("university_id").alias("known_id")
    )
    return (
        lookup_join(course_stats, regions, "university_id")
        .cube(*dimensions)
        .agg(
            F.grouping_id().cast("int").alias("totalled"),
            F.sum("courses").alias("courses"),
            F.count_distinct("known_id").alias("universities"),
            F.try_divide(F.sum("years"), F.sum("with_years")).alias("mean_years"),
        )
        .select("totalled", *dimensions, "courses", "universities", "mean_years")
    )


def top_universities_by_area(
    courses: DataFrame, universities: DataFrame, top_n: int
) -> DataFrame:
    """Return the `top_n` universities per area by distinct course names; better world rank breaks ties."""
    name_counts = (
        courses.where(
            F.col("course_area").isNotNull() & ~is_blank(F.col("degree_course_name"))
        )
        .groupBy("course_area", "university_id")
        .agg(F.count_distinct(name_key("degree_course_name")).alias("distinct_courses"))
    )
    # Spark applies the top-N limit within each partition before the shuffle by area.
    rank_window = Window.partitionBy("course_area").orderBy(
        F.desc("distinct_courses"),
        F.asc_nulls_last("university_ranking_world"),
        "university_id",
    )
    return (
        lookup_join(name_counts, universities, "university_id", "inner")
        .withColumn("place", F.row_number().over(rank_window))
        .where(F.col("place") <= top_n)
        .select(
            "course_area",
            "place",
            "university_id",
            "university_name",
            "distinct_courses",
        )
    )


def estimate_cardinality(courses: DataFrame) -> DataFrame:
    """Estimate distinct counts of names, links and universities, per area and overall, in one scan."""
    sketch_inputs = {
        "distinct_names": F.nullif(F.col("name_key"), F.lit("")),
        "distinct_links": F.nullif("website_course", F.lit("")),
        # The sketch skips empty strings, so add a prefix to count empty ids too.
        "distinct_universities": F.concat(F.lit("#"), "university_id"),
    }
    by_area = (
        courses.withColumn("name_key", name_key("degree_course_name"))
        .groupBy("course_area")
        .agg(
            F.count("*").alias("courses"),
            *(
                F.hll_sketch_agg(value, SKETCH_BITS).alias(name)
                for name, value in sketch_inputs.items()
            ),
        )
    )
    total = by_area.agg(
        F.zeroifnull(F.sum("courses")).alias("courses"),
        *(F.hll_union_agg(name).alias(name) for name in sketch_inputs),
    )
    flagged = [
        by_area.withColumn("is_total", F.lit(False)),
        total.withColumn("is_total", F.lit(True)),
    ]
    estimates = (F.hll_sketch_estimate(name).alias(name) for name in sketch_inputs)
    return union_all(flagged, fill_missing=True).select(
        "is_total", "course_area", "courses", *estimates
    )


def find_frequent_names(courses: DataFrame, support_denominator: int) -> DataFrame:
    """Return the names that occur in at least 1 / `support_denominator` of the named courses.

    Partial aggregation makes frequent names cheap to count, so the counts are exact.
    """
    named_courses = courses.where(~is_blank(F.col("degree_course_name")))
    return (
        count_by_name(courses)
        .withColumn("total_courses", named_courses.agg(F.count("*")).scalar())
        .where(F.col("courses") * support_denominator >= F.col("total_courses"))
        .withColumnRenamed("courses", "estimated_courses")
    )
