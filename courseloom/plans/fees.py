"""Parse and aggregate tuition fees, which the catalogue stores as free text."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courseloom.functions.fees import amounts_in, currency_of
from courseloom.operators.keyed import lookup_join
from courseloom.operators.sequences import exact_medians
from courseloom.sources.scratch import materialise


def with_fee_range(df: DataFrame) -> DataFrame:
    """Parse `tuition_fees` into `currency`, `amounts` (the number of amounts found), `fee_min` and `fee_max`."""
    fee_columns = {
        "currency": currency_of("tuition_fees"),
        "amounts": F.size("amounts"),
        "fee_min": F.array_min("amounts"),
        "fee_max": F.array_max("amounts"),
    }
    return df.withColumn("amounts", amounts_in("tuition_fees")).withColumns(fee_columns)


def aggregate_fees_by_band(
    courses: DataFrame, universities: DataFrame, band_width: int
) -> DataFrame:
    """Compute the mean and exact median of the minimum fee per world ranking band, currency and degree level."""
    rank = F.col("university_ranking_world")
    group_keys = ["band_start", "currency", "degree_course_type"]
    bands = universities.select(
        "university_id",
        F.when(rank >= 1, rank - (rank - 1) % band_width).alias("band_start"),
    )
    # Most of a university's courses share the same fee text, so pre-aggregate to parse it once per group.
    parsed_fees = with_fee_range(
        courses.groupBy("university_id", "degree_course_type", "tuition_fees").count()
    )
    banded_fees = lookup_join(parsed_fees, bands, "university_id", "inner").select(
        *group_keys, "university_id", "fee_min", "count"
    )
    valid_fees = materialise(banded_fees).dropna(subset=["currency", "fee_min"])

    fee_stats = valid_fees.groupBy(group_keys).agg(
        F.sum("count").alias("courses"),
        F.count_distinct("university_id").alias("universities"),
        (F.sum(F.col("fee_min") * F.col("count")) / F.sum("count")).alias("mean_fee"),
    )
    histogram = valid_fees.groupBy(*group_keys, "fee_min").agg(
        F.sum("count").alias("count")
    )
    medians = exact_medians(
        histogram, group_keys, "fee_min", "count"
    ).withColumnRenamed("median", "median_fee")
    return lookup_join(fee_stats, medians, group_keys)
