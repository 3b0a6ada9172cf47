"""Check the source registry for errors that make a run silently miss or duplicate courses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courseloom.operators.keyed import semi_join, anti_join, union_all
from courseloom.plans.sites import Sites


def _find_duplicate_keys(df: DataFrame, *key_columns: str) -> DataFrame:
    return df.groupBy(*key_columns).count().where(F.col("count") > 1)


def validate_registry(sites: Sites, captures: DataFrame, rules: DataFrame) -> DataFrame:
    """Return one row per violation: `source_name`, `fault` (the failed check) and `detail` (the offending value)."""
    sources = sites.sources
    tagged_urls = sites.listing_urls.distinct()
    listings = sites.listing_urls.select("source_name", "url").distinct()
    with_rule_set = sources.where(F.col("rule_set").isNotNull())
    violations = {
        "unknown_layout": (sources.where(~sites.has_known_layout()), "layout"),
        "no_university_name": (
            sources.where(F.col("university_name").isNull()),
            "university_id",
        ),
        "shared_university": (
            semi_join(
                sources, _find_duplicate_keys(sources, "university_id"), "university_id"
            ),
            "university_id",
        ),
        "unknown_rule_set": (
            anti_join(with_rule_set, rules.select("rule_set").distinct(), "rule_set"),
            "rule_set",
        ),
        "no_listing": (
            anti_join(
                sources, listings.select("source_name").distinct(), "source_name"
            ),
            "source_name",
        ),
        "unknown_source": (anti_join(listings, sources, "source_name"), "url"),
        "never_captured": (
            anti_join(listings, captures.select("url").distinct(), "url"),
            "url",
        ),
        "several_tags": (
            _find_duplicate_keys(tagged_urls, "source_name", "url"),
            "url",
        ),
    }
    return union_all(
        df.select(
            "source_name",
            F.lit(check_name).alias("fault"),
            F.col(detail_column).alias("detail"),
        )
        for check_name, (df, detail_column) in violations.items()
    )
