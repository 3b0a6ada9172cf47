"""Extract course rows from captured listing pages.

`read_listing_pages` parses each page in the task that read it and keeps only the extracted item fields.
All shuffles happen afterwards, so page bodies, which make up nearly all of the data, never cross the
network, and even a skewed URL with a third of all captures is parsed across all executors.
Only sites with custom selectors need an earlier join, between the parsed pages and their selectors.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courseloom.functions.captures import (
    CAPTURE_ORDER,
    GOOD,
    capture_outcome,
    is_good_capture,
)
from courseloom.functions.courses import classify_area, code_prefix, code_suffix
from courseloom.functions.text import clean_text
from courseloom.functions.urls import is_unresolvable, resolve_url
from courseloom.operators.feeds import Feed, get_string_field, extract_scripts
from courseloom.operators.keyed import latest_per_key, lookup_join, union_all, unnest
from courseloom.operators.markup import parse_pages
from courseloom.operators.selectors import (
    LINK,
    SELECTOR_SCHEMA,
    Selector,
    get_attribute,
    find_all,
    find_first,
    find_all_dynamic,
    href_of,
    parse_for_selectors,
    get_raw_text,
    find_self_or_first,
    text_of,
)
from courseloom.plans.builders import BAD_HREF, apply_builders
from courseloom.plans.layouts import HEADING, CUSTOM_LAYOUT, Layout, Layouts, by_layout
from courseloom.plans.pages import flag_possible_duplicates
from courseloom.plans.sites import Sites
from courseloom.schemas import COURSE_FIELDS, SOURCE_WIDE_FIELDS
from courseloom.sources.scratch import materialise
from courseloom.sources.store import Changes, Upsert

DROPPED_ITEMS = "dropped_items"

PRIMARY = "primary"
FALLBACK = "fallback"
NO_ITEMS = "none"

# Natural key of a course: occurrences that match on these columns are the same course.
COURSE_IDENTITY = ("source_name", "tag", "website_course", "degree_course_name")

# Join key between a parsed page and its sources.
LISTING = ("url", "layout")

# Source-level attributes shared by all of a source's courses.
_SOURCE_COLUMNS = ("university_id", "university_website", *SOURCE_WIDE_FIELDS)

_DECLARATION_SCHEMA = (
    f"items {SELECTOR_SCHEMA}, fallback {SELECTOR_SCHEMA}, heading {SELECTOR_SCHEMA}"
)


def _select_capture_columns(captures: DataFrame, *columns: str) -> DataFrame:
    """Select the capture ID, URL, `columns` (which may include `outcome`) and `html`, null for failed captures."""
    html = F.when(F.col("outcome") == GOOD, F.col("html")).alias("html")
    return captures.withColumn("outcome", capture_outcome()).select(
        "capture_id", "url", *columns, html
    )


def _with_items(pages: DataFrame, primary: Column, fallback: Column) -> DataFrame:
    has_primary = F.size("primary_items") > 0
    return (
        pages.withColumn("primary_items", primary)
        .withColumn(
            "items", F.when(has_primary, F.col("primary_items")).otherwise(fallback)
        )
        .withColumn(
            "selector",
            F.when(~has_primary & (F.size("items") > 0), FALLBACK).otherwise(PRIMARY),
        )
    )


def _find_items(
    layouts: Layouts,
    captures: DataFrame,
    *columns: str,
    also: tuple[Selector, ...] = (),
) -> DataFrame:
    """Parse captures into one row per `layout`, with the `items` and the `selector` that matched them."""

    def find_matches(selector: Selector | None) -> Column:
        return find_all(selector) if selector else F.slice("elements", 1, 0)

    pages = _select_capture_columns(captures, *columns, "layouts")
    if feeds := [name for name, layout in layouts.items() if layout.feed]:
        pages = pages.withColumn(
            "scripts",
            F.when(F.arrays_overlap("layouts", F.lit(feeds)), extract_scripts("html")),
        )
    selectors = [
        LINK,
        HEADING,
        *also,
        *(selector for layout in layouts.values() for selector in layout.selectors),
    ]
    return _with_items(
        parse_for_selectors(pages, selectors).withColumn(
            "layout", F.explode("layouts")
        ),
        primary=by_layout(layouts, lambda layout: find_matches(layout.items)),
        fallback=by_layout(layouts, lambda layout: find_matches(layout.fallback)),
    )


def _build_item_struct(item_no: Column, **values: Column) -> Column:
    """Build one element of PARSED_ITEMS_SCHEMA. Omitted string fields default to null."""
    fields = (
        dict.fromkeys(
            ["name", "href", "reason", "item_text"], F.lit(None).cast("string")
        )
        | values
    )
    return F.struct(
        item_no.alias("item_no"), *(value.alias(name) for name, value in fields.items())
    )


def _read_elements(find_heading: Callable[[Column], Column] | None) -> Column:
    """Convert `items` to PARSED_ITEMS_SCHEMA. Without `find_heading`, names come from the link text."""

    def find_parts(item: Column) -> Column:
        heading = [find_heading(item).alias("heading")] if find_heading else []
        return F.struct(find_self_or_first(LINK, item).alias("link"), *heading)

    def parse_item(parts: Column, index: Column) -> Column:
        name_field = "heading" if find_heading else "link"
        href = href_of(parts["link"])
        reason = F.when(parts[name_field].isNull(), f"no_{name_field}").when(
            is_unresolvable(href), BAD_HREF
        )
        return _build_item_struct(
            index + 1, name=get_raw_text(parts[name_field]), href=href, reason=reason
        )

    return F.transform(F.transform("items", find_parts), parse_item)


def _read_feed(feed: Feed) -> Column:
    """Parse the feed embedded in the page's `scripts` into PARSED_ITEMS_SCHEMA."""

    def parse_entry(entry: Column, index: Column) -> Column:
        name = get_string_field(entry, feed.name_field)
        href = get_string_field(entry, feed.link_field)
        reason = F.when(name.isNull(), "no_name").when(is_unresolvable(href), BAD_HREF)
        return _build_item_struct(
            index + 1, name=name, href=href, reason=reason, item_text=entry
        )

    scripts = F.col("scripts")
    error = F.array(_build_item_struct(F.lit(0), reason=F.lit("unreadable_feed")))
    return F.coalesce(
        F.transform(feed.entries(scripts), parse_entry),
        F.when(feed.is_in(scripts), error),
        F.array(),
    )


def _read_items(layout: Layout) -> Column:
    if layout.feed:
        return _read_feed(layout.feed)
    return _read_elements(
        layout.heading and (lambda item: find_first(layout.heading, item))
    )


def _summarise(pages: DataFrame, *columns: Column | str) -> DataFrame:
    """Split `read_items` into `courses` and `dropped`, keeping page metadata and discarding the parsed markup."""

    def to_dropped_item(item: Column) -> Column:
        item_text = F.coalesce(
            item["item_text"], text_of(F.get("items", item["item_no"] - 1))
        )
        return item.dropFields("name").withField("item_text", item_text)

    valid_items = F.filter("read_items", lambda item: item["reason"].isNull())
    invalid_items = F.filter("read_items", lambda item: item["reason"].isNotNull())
    item_count = F.zeroifnull(F.array_max("read_items.item_no"))
    return pages.select(
        *("capture_id", "url", "fetched_at", "outcome", *columns, "layout"),
        F.when(item_count > 0, F.col("selector")).otherwise(NO_ITEMS).alias("selector"),
        item_count.alias("item_count"),
        F.transform(
            valid_items, lambda item: item.dropFields("reason", "item_text")
        ).alias("courses"),
        F.transform(invalid_items, to_dropped_item).alias("dropped"),
    )


def read_pages(
    layouts: Layouts, captures: DataFrame, *columns: str, **link_selectors: Selector
) -> DataFrame:
    """Parse captures that already have a `layouts` column. See `read_listing_pages` for the output.

    Each entry in `link_selectors` adds a column with the href of its first match.
    """
    pages = _find_items(
        layouts,
        captures,
        "fetched_at",
        "outcome",
        *columns,
        also=tuple(link_selectors.values()),
    )
    pages = pages.withColumn("read_items", by_layout(layouts, _read_items))
    if builders := {
        name: layout.builder for name, layout in layouts.items() if layout.builder
    }:
        built_items = apply_builders(
            builders,
            F.col("layout"),
            F.when(F.col("outcome") == GOOD, F.col("read_items")),
        )
        pages = pages.withColumn("read_items", F.coalesce(built_items, "read_items"))
    hrefs = (
        get_attribute(find_first(selector), "href").alias(name)
        for name, selector in link_selectors.items()
    )
    return _summarise(pages, *columns, *hrefs)


def _read_with_custom_selectors(
    sites: Sites, captures: DataFrame, *columns: str
) -> DataFrame:
    """Extract items with custom selectors. These vary by site, so they are joined to the parsed pages as data."""
    selectors = F.col("declared")

    def find_heading(item: Column) -> Column:
        heading = F.get(find_all_dynamic(selectors["heading"], item), 0)
        return F.when(
            selectors["heading"].isNull(), find_self_or_first(LINK, item)
        ).otherwise(heading)

    parsed = parse_pages(
        _select_capture_columns(
            sites.route(captures), "fetched_at", "outcome", *columns
        )
    )
    pages = lookup_join(
        parsed, sites.listings().select(*LISTING).distinct(), "url", "inner"
    )
    pages = pages.withColumn("declared", F.from_json("layout", _DECLARATION_SCHEMA))
    pages = _with_items(
        pages,
        find_all_dynamic(selectors["items"]),
        find_all_dynamic(selectors["fallback"]),
    )
    return _summarise(
        pages.withColumn("read_items", _read_elements(find_heading)), *columns
    )


def read_listing_pages(sites: Sites, captures: DataFrame, *columns: str) -> DataFrame:
    """Parse each capture with every layout that may apply to it. Captures are not deduplicated.

    Returns the capture's ID, URL, fetch time, `outcome` and any extra `columns`, plus:

        selector, item_count   the selector that matched and the number of items; a failed capture has none
        courses                the valid items: item_no, name, href
        dropped                the invalid items: item_no (0 for a page-level error), href, reason, item_text

    Names and hrefs are left raw, since most jobs drop the bulk of them as duplicates before calling `identify`.
    """
    page_dfs = []
    if named_layouts := [name for name in sites.layouts if name != CUSTOM_LAYOUT]:
        named_layout_sites = sites.only_layouts(*named_layouts)
        page_dfs.append(
            read_pages(
                named_layout_sites.layouts, named_layout_sites.route(captures), *columns
            )
        )
    if CUSTOM_LAYOUT in sites.layouts:
        page_dfs.append(
            _read_with_custom_selectors(
                sites.only_layouts(CUSTOM_LAYOUT), captures, *columns
            )
        )
    return union_all(page_dfs)


def get_latest_pages(pages: DataFrame, *columns: str) -> DataFrame:
    """Return the listing key and `columns` from the latest page of each listing."""
    return latest_per_key(
        pages.select(*LISTING, *CAPTURE_ORDER, *columns), LISTING, CAPTURE_ORDER
    ).drop(*CAPTURE_ORDER)


def join_sources(sites: Sites, df: DataFrame, *source_columns: str) -> DataFrame:
    """Join `df` to the listings on `url` and `layout`, producing one row per matching source."""
    return lookup_join(df, sites.listings(*source_columns), LISTING, "inner")


def extract_items(sites: Sites, captures: DataFrame) -> DataFrame:
    """Return one row per successful capture, source and item, with the item's first heading and unresolved link.

    Only possible duplicates are deduplicated. Other pages stream through the listings join without being buffered.
    """

    def to_item_struct(item: Column, index: Column) -> Column:
        link = find_self_or_first(LINK, item)
        return F.struct(
            (index + 1).alias("item_no"),
            text_of(find_first(HEADING, item)).alias("heading"),
            text_of(link).alias("link_text"),
            href_of(link).alias("href"),
        )

    pages = _find_items(sites.layouts, sites.route(captures)).withColumn(
        "items", F.transform("items", to_item_struct)
    )
    pages = materialise(
        flag_possible_duplicates(
            captures, pages.select("capture_id", *LISTING, "selector", "items")
        )
    )
    deduplicated = pages.where(~F.col("may_repeat")).union(
        pages.where("may_repeat").distinct()
    )
    items = unnest(
        lookup_join(
            deduplicated, sites.listings().hint("shuffle_hash"), LISTING, "inner"
        ),
        "items",
    )
    return items.select(
        "capture_id",
        "source_name",
        "item_no",
        "selector",
        "heading",
        "link_text",
        "href",
    )


def build_source_visits(sites: Sites, pages: DataFrame) -> DataFrame:
    """Return each capture's outcome and dropped items, once per source that lists its URL."""
    return join_sources(
        sites,
        pages.select(
            "capture_id", *LISTING, "fetched_at", "outcome", "dropped"
        ).distinct(),
    )


def quarantine_dropped_items(visits: DataFrame) -> Changes:
    """Build the upsert that quarantines items that did not yield a course."""
    dropped = unnest(visits.where(F.size("dropped") > 0), "dropped")
    key = ["capture_id", "source_name", "item_no"]
    return {
        DROPPED_ITEMS: Upsert(dropped.select(*key, "reason", "item_text", "href"), key)
    }


def _course_link(href: Column) -> Column:
    return F.coalesce(resolve_url(F.col("university_website"), href), F.lit(""))


def _with_identity(items: DataFrame) -> DataFrame:
    return items.withColumns(
        {
            "degree_course_name": clean_text("name"),
            "website_course": _course_link(F.col("href")),
        }
    )


def identify(sites: Sites, items: DataFrame, per_tag: bool = True) -> DataFrame:
    """Add `university_id` and the COURSE_IDENTITY columns to listing items that have a `name` and `href`."""
    listings = sites.listings("university_id", "university_website", per_tag=per_tag)
    return _with_identity(lookup_join(items, listings, LISTING, "inner"))


def _with_derived_fields(layouts: Layouts, courses: DataFrame) -> DataFrame:
    name = F.col("degree_course_name")
    level = by_layout(layouts, lambda layout: layout.level(name, F.col("tag")))
    prefix = code_prefix(
        F.col("university_id"),
        name,
        by_layout(layouts, lambda layout: F.lit(layout.prefix_length)),
    )
    return courses.withColumns(
        {
            "website_university": F.col("university_website"),
            "code_prefix": prefix,
            "degree_course_code": F.concat(prefix, code_suffix(*COURSE_IDENTITY)),
            "degree_course_type": level["level"],
            "degree_course_period_years": level["years"],
            "course_area": by_layout(
                layouts, lambda layout: classify_area(name, layout.areas)
            ),
        }
    )


def with_course_fields(sites: Sites, courses: DataFrame) -> DataFrame:
    """Enrich rows keyed by COURSE_IDENTITY with the remaining catalogue columns, `layout` and `code_prefix`."""
    source_attributes = sites.sources.select("source_name", "layout", *_SOURCE_COLUMNS)
    return _with_derived_fields(
        sites.layouts, lookup_join(courses, source_attributes, "source_name")
    )


def extract_courses(layouts: Layouts, pages: DataFrame) -> DataFrame:
    """Explode `courses` into catalogue rows. `pages` must include `tag` and the source-level columns."""
    return _with_derived_fields(layouts, _with_identity(unnest(pages, "courses")))


def extract_course_occurrences(
    sites: Sites, pages: DataFrame, item_limit: int | None = None
) -> DataFrame:
    """Return one catalogue row per capture, source, tag and item. Dropped items count towards `item_limit`."""
    if item_limit is not None:
        pages = pages.withColumn(
            "courses",
            F.filter("courses", lambda course: course["item_no"] <= item_limit),
        )
    pages = pages.select("capture_id", *LISTING, "courses").distinct()
    joined = lookup_join(
        pages, sites.listings(*_SOURCE_COLUMNS, per_tag=True), LISTING, "inner"
    )
    return extract_courses(sites.layouts, joined).select(
        "capture_id", "source_name", "tag", "item_no", *COURSE_FIELDS
    )


def get_distinct_items(pages: DataFrame) -> DataFrame:
    """Return each listing's distinct `name` and `href` pairs, with `first_seen_at` and `last_seen_at`.

    Listings change little between fetches, so this greatly reduces the data before it is joined.
    """
    items = unnest(pages.select(*LISTING, "fetched_at", "courses"), "courses")
    aggs = F.min("fetched_at").alias("first_seen_at"), F.max("fetched_at").alias(
        "last_seen_at"
    )
    return items.groupBy(*LISTING, "name", "href").agg(*aggs)


def get_distinct_courses(sites: Sites, pages: DataFrame) -> DataFrame:
    """Return one catalogue row per course, with its natural key, `code_prefix`, `first_seen_at` and `last_seen_at`."""
    aggs = F.min("first_seen_at").alias("first_seen_at"), F.max("last_seen_at").alias(
        "last_seen_at"
    )
    return with_course_fields(
        sites,
        identify(sites, get_distinct_items(pages)).groupBy(*COURSE_IDENTITY).agg(*aggs),
    )


def _explode_course_names(pages: DataFrame, *columns: str) -> DataFrame:
    """These columns once for each `degree_course_name` of a page, with the distinct `hrefs` that it has there."""

    def clean_course(course: Column) -> Column:
        return F.struct(
            clean_text(course["name"]).alias("name"), course["href"].alias("href")
        )

    def mark_group_start(course: Column, index: Column) -> Column:
        return F.when(
            ~course["name"].eqNullSafe(F.get("by_name", index - 1)["name"]), index
        )

    def build_name_group(start: Column, index: Column) -> Column:
        end = F.coalesce(F.get("starts", index + 1), F.size("by_name"))
        hrefs = F.slice("by_name", start + 1, end - start)["href"]
        return F.struct(
            F.get("by_name", start)["name"].alias("degree_course_name"),
            hrefs.alias("hrefs"),
        )

    return (
        pages.withColumn("by_name", F.sort_array(F.transform("courses", clean_course)))
        .withColumn("starts", F.array_compact(F.transform("by_name", mark_group_start)))
        .select(*columns, F.inline(F.transform("starts", build_name_group)))
        .withColumn("hrefs", F.array_distinct("hrefs"))
    )


def count_captures_per_course(sites: Sites, captures: DataFrame) -> DataFrame:
    """Return one catalogue row per course, with its natural key, `layout` and the number of `captures` containing it.

    Each capture yields one row per name, which allows map-side aggregation. Only possible duplicates
    keep their capture ID through the shuffle, so that they are counted once.
    """
    pages = flag_possible_duplicates(captures, read_listing_pages(sites, captures))
    pages = pages.withColumn(
        "repeat_id", F.when(F.col("may_repeat"), F.col("capture_id"))
    )
    occurrences = _explode_course_names(pages, *LISTING, "repeat_id")
    capture_count = F.when(F.col("repeat_id").isNull(), F.count("*")).otherwise(1)
    counts = occurrences.groupBy(occurrences.columns).agg(
        capture_count.alias("captures")
    )

    joined = lookup_join(
        counts,
        sites.listings("university_website", per_tag=True).distinct(),
        LISTING,
        "inner",
    )
    links = joined.withColumn(
        "website_course",
        F.explode(F.array_distinct(F.transform("hrefs", _course_link))),
    )
    return with_course_fields(
        sites, links.groupBy(*COURSE_IDENTITY).agg(F.sum("captures").alias("captures"))
    )


def resolve_listing_links(sites: Sites, captures: DataFrame) -> DataFrame:
    """Resolve and count every distinct href on each source's listing pages, regardless of layout."""
    pages = parse_for_selectors(
        captures.where(is_good_capture()).select("capture_id", "url", "html"), [LINK]
    )
    hrefs = pages.select(
        "capture_id", "url", F.transform("elements", href_of).alias("hrefs")
    ).distinct()
    url_counts = (
        hrefs.select("url", F.explode_outer("hrefs").alias("href"))
        .dropna()
        .groupBy("url", "href")
        .count()
    )
    joined = lookup_join(
        url_counts,
        sites.listing_urls.select("source_name", "url").distinct(),
        "url",
        "inner",
    )
    totals = joined.groupBy("source_name", "href").agg(F.sum("count").alias("uses"))
    enriched = lookup_join(
        totals,
        sites.sources.select("source_name", "university_website"),
        "source_name",
        "inner",
    )
    resolved_url = resolve_url(F.col("university_website"), F.col("href"))
    return enriched.select(
        "source_name", "href", resolved_url.alias("resolved_url"), "uses"
    )
