"""Move delisted courses from the catalogue to the store's archive tables."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courseloom.functions.captures import CAPTURE_ORDER, is_good_capture
from courseloom.operators.keyed import lookup_join, semi_join, anti_join, unnest
from courseloom.plans.course_views import with_child_counts
from courseloom.plans.listings import LISTING, identify, read_listing_pages
from courseloom.plans.sites import Sites
from courseloom.schemas import COURSES, MODULES, REQUIREMENTS
from courseloom.sources.scratch import materialise, temporary_tables
from courseloom.sources.store import Snapshot, Store, Upsert

# Archive table names for the courses table and its child tables.
ARCHIVE_TABLES = {
    table: f"retired_{table.name}" for table in (COURSES, MODULES, REQUIREMENTS)
}

# Join key between stored courses and listed courses.
COURSE_LINK_KEY = ("university_id", "website_course")


def get_link_listing_status(
    sites: Sites, captures: DataFrame, recent_captures: int
) -> DataFrame:
    """Return `last_seen_at` and `is_listed` for every COURSE_LINK_KEY that has ever appeared in a listing.

    A link is listed if it appears in one of the latest `recent_captures` captures of any listing. Captures with
    no courses are ignored, so an outage or a redesign does not retire anything. Empty links and links to the
    site root are excluded because they do not identify a course.
    """
    parsed = read_listing_pages(sites, captures.where(is_good_capture()))
    pages = materialise(
        parsed.select(*LISTING, F.struct(*CAPTURE_ORDER).alias("place"), "courses")
    )
    pages = pages.where(F.size("courses") > 0)

    # The rank limit is applied map-side, so each task shuffles only its latest few captures per listing.
    rank = F.row_number().over(Window.partitionBy(*LISTING).orderBy(F.desc("place")))
    recent = (
        pages.drop("courses")
        .distinct()
        .withColumn("age", rank)
        .where(F.col("age") <= recent_captures)
    )
    cutoffs = recent.groupBy(*LISTING).agg(F.min("place").alias("recent_from"))

    items = (
        unnest(pages, "courses")
        .groupBy(*LISTING, "name", "href")
        .agg(F.max("place").alias("last"))
    )
    links = identify(sites, lookup_join(items, cutoffs, LISTING), per_tag=False)
    return (
        links.where(
            ~F.col("website_course").isin(F.lit(""), F.col("university_website"))
        )
        .groupBy(*COURSE_LINK_KEY)
        .agg(
            F.max("last.fetched_at").alias("last_seen_at"),
            F.expr("some(last >= recent_from)").alias("is_listed"),
        )
    )


def archive_delisted_courses(store: Store, link_status: DataFrame) -> Snapshot:
    """Archive previously listed courses that are no longer listed, along with their modules and requirements.

    Rows move from the catalogue to the archive in a single atomic commit. Existing archive rows are retained.
    """
    state, changes = store.open(), {}
    with temporary_tables(store.spark):
        delisted = semi_join(
            state[COURSES.name], link_status.where(~F.col("is_listed")), COURSE_LINK_KEY
        )
        course_codes = materialise(delisted.select(COURSES.key).dropna())
        for table, archive in ARCHIVE_TABLES.items():
            changes[archive] = Upsert(
                semi_join(state[table.name], course_codes, COURSES.key), [table.key]
            )
            changes[table.name] = anti_join(
                state[table.name], course_codes, COURSES.key
            )
        return store.commit(state, changes)


def get_retirement_status(state: Snapshot, link_status: DataFrame) -> DataFrame:
    """Return the `retired` flag, `last_seen_at` and child row counts for every current and archived course."""

    def build_status(
        tables: dict[str, DataFrame] | Snapshot, retired: bool
    ) -> DataFrame:
        courses = lookup_join(tables[COURSES.name], link_status, COURSE_LINK_KEY)
        return with_child_counts(
            courses.select(
                COURSES.key, F.lit(retired).alias("retired"), "last_seen_at"
            ),
            tables,
        )

    archived = {table.name: state[archive] for table, archive in ARCHIVE_TABLES.items()}
    return build_status(state, False).unionByName(build_status(archived, True))
