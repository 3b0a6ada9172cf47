"""Queries that learn from the stored catalogue to impute values, discover areas and infer selectors for new sites."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courseloom.plans import learning, selector_learning, themes
from courseloom.plans.sites import Sites
from courseloom.queries.workspace import write_tables
from courseloom.sources.scratch import materialise
from courseloom.sources.store import Store
from courseloom.sources.tables import Tables

# Courses saved at or after this time are held out of training and used to evaluate the models.
HELD_OUT_FROM = datetime(2024, 11, 1, tzinfo=UTC)


def _save_score_and_get_predictions(
    tables: Tables, result: learning.PredictionResult, store: Store | None
) -> DataFrame:
    """Write the holdout score to `model_scores` in the given store (or a new one) and return the predictions."""
    write_tables(tables, result.report(), store)
    return result.rows


def learn_course_area(
    spark: SparkSession,
    data_dir: str,
    held_out_from: datetime = HELD_OUT_FROM,
    report_to: Store | None = None,
) -> DataFrame:
    """Predict each course's area from editor-labelled data, including for names that match no keyword."""
    tables = Tables(spark, data_dir)
    return _save_score_and_get_predictions(
        tables,
        learning.predict_areas(tables["degree_courses"], held_out_from),
        report_to,
    )


def learn_course_language(
    spark: SparkSession,
    data_dir: str,
    held_out_from: datetime = HELD_OUT_FROM,
    report_to: Store | None = None,
) -> DataFrame:
    """Predict each course's teaching language from its name instead of using the site-wide default."""
    tables = Tables(spark, data_dir)
    return _save_score_and_get_predictions(
        tables,
        learning.predict_languages(tables["degree_courses"], held_out_from),
        report_to,
    )


def impute_module_hours(
    spark: SparkSession,
    data_dir: str,
    held_out_ending: str = "7",
    report_to: Store | None = None,
) -> DataFrame:
    """Impute missing or implausible module teaching hours. Codes ending in `held_out_ending` form the holdout set."""
    tables = Tables(spark, data_dir)
    is_holdout = F.col("learning_code").endswith(held_out_ending)
    return _save_score_and_get_predictions(
        tables,
        learning.predict_hours(tables["learning_modules"], is_holdout),
        report_to,
    )


def group_unclassified_courses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster courses that match no keyword into themes with representative terms, as candidates for new areas."""
    return themes.find_unclassified_themes(Tables(spark, data_dir)["degree_courses"])


def learn_item_selectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer item, name and link selectors for each site from its latest pages and the stored course names."""
    tables = Tables(spark, data_dir)
    return selector_learning.propose_selectors(
        Sites.of(tables), tables["page_captures"], tables["degree_courses"]
    )


def learnt_layout_courses(
    spark: SparkSession, data_dir: str, report_to: Store | None = None
) -> DataFrame:
    """Extract each site's current courses using an inferred layout, and record the sites where inference fails."""
    tables = Tables(spark, data_dir)
    sites = Sites.of(tables)
    captures = tables["page_captures"]
    courses = tables["degree_courses"]
    proposals = materialise(
        selector_learning.propose_selectors(sites, captures, courses)
    )
    changes = {
        "site_layouts": proposals.select("source_name", "declaration").dropna(),
        "sources_without_layout": proposals.where(F.col("declaration").isNull()).select(
            "source_name"
        ),
    }
    layouts = write_tables(tables, changes, report_to)["site_layouts"]
    return selector_learning.extract_declared_courses(sites, layouts, captures, courses)
