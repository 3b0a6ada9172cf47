"""Infer a site's selectors from its latest pages, without knowing its layout.

Any element may contain a course name, and any of its ancestors may be the item. Each such candidate is scored
by its items whose name consists of words from stored course names. Navigation, buttons and wrappers score
poorly: they have no such names, or only one.
"""

import math
from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courseloom.functions.captures import CAPTURE_ORDER
from courseloom.functions.text import name_key, words
from courseloom.operators.keyed import (
    with_child_count,
    with_match_flag,
    latest_per_key,
    lookup_join,
    semi_join,
    unnest,
)
from courseloom.operators.markup import attribute_field, parse_pages
from courseloom.operators.selectors import (
    LINK,
    SELECTOR_SCHEMA,
    get_attribute,
    get_classes,
    descendants,
    get_raw_text,
    find_self_or_first,
)
from courseloom.plans.listings import identify, get_latest_pages, read_listing_pages
from courseloom.plans.pages import prefilter_latest_captures
from courseloom.plans.sites import Sites
from courseloom.sources.scratch import materialise, materialise_and_count

# An item's contribution to its candidate's score: recognised name, exact match of a stored name, unrecognised name.
RECOGNISED, STORED, MISSED = 1.0, 1.5, -0.5

# Selector weights. A CSS class describes an element's purpose and is stable across URL and nesting changes, so
# other selector types must score clearly higher to be chosen.
BY_CLASS = 1.0
BY_HREF_WORD = 0.6
BY_PARENT_CLASS = 0.5
BY_PARENT = 0.45
BY_TAG = 0.4

# The selector of the item itself.
SCOPE_SELECTOR = ":scope"

# Target number of pages per task. Each page yields on the order of a hundred candidates.
PAGES_PER_TASK = 2000

_CANDIDATE_KEY = ["selector", "name_kind"]

# All tags of the kind "heading", in order. Every other kind is a single tag.
_HEADING_TAGS = ["h1", "h2", "h3", "h4", "h5", "h6", "heading"]


def _normalise_tag(tag: Column) -> Column:
    """Map h1-h6 to a single tag, because sites mix heading levels."""
    return F.regexp_replace(tag, "^h[1-6]$", "heading")


def _selector_features(element: Column) -> Column:
    """Return the element fields that a selector can match on."""
    return F.struct(
        *(
            element[name].alias(name)
            for name in ("tag", *map(attribute_field, ("class", "href")))
        )
    )


def _parent_positions() -> Column:
    """Return the parent's `pos` for each of the `elements`, or null for root elements."""

    def pair_with_parent(elements: Column, depth: Column, parent_pos: Column) -> Column:
        children = F.filter(elements, lambda element: element["depth"] == depth)
        return F.transform(
            children,
            lambda child: F.struct(
                child["pos"].alias("pos"), parent_pos.alias("parent")
            ),
        )

    nested = F.transform(
        "elements",
        lambda node: pair_with_parent(
            descendants(node), node["depth"] + 1, node["pos"]
        ),
    )
    roots = pair_with_parent(F.col("elements"), F.lit(0), F.lit(None).cast("int"))
    return F.sort_array(F.concat(roots, F.flatten(nested)))["parent"]


def _candidate_selectors(item: Column, parent: Column) -> Column:
    """Return the selectors that match an item, each with its `weight`."""

    def make_selector(weight: float, **fields: Column) -> Column:
        spec = F.struct(
            item["tag"],
            *(
                fields.get(name, F.lit(None))
                for name in ("css_class", "pattern", "inside")
            )
        )
        return F.struct(
            spec.cast(SELECTOR_SCHEMA).alias("selector"), F.lit(weight).alias("weight")
        )

    def map_distinct(values: Column, func: Callable[[Column], Column]) -> Column:
        return F.transform(F.coalesce(F.array_distinct(values), F.array()), func)

    href_words = F.regexp_extract_all(
        get_attribute(item, "href"), F.lit("[A-Za-z]{3,}"), 0
    )
    return F.concat(
        map_distinct(
            get_classes(item), lambda name: make_selector(BY_CLASS, css_class=name)
        ),
        map_distinct(
            href_words, lambda word: make_selector(BY_HREF_WORD, pattern=word)
        ),
        map_distinct(
            get_classes(parent),
            lambda name: make_selector(
                BY_PARENT_CLASS, inside=F.struct(parent["tag"], name)
            ),
        ),
        map_distinct(
            F.split(parent["tag"], " "),
            lambda tag: make_selector(BY_PARENT, inside=F.struct(tag, F.lit(None))),
        ),
        F.array(make_selector(BY_TAG)),
    )


def _get_latest_outlines(
    captures: DataFrame, listings: DataFrame, max_name_length: int
) -> DataFrame:
    """Return each listing's latest valid capture with a `page` id, its `elements` and their texts as `names`.

    An element without text has a null name. Text longer than `max_name_length` is assumed to belong to a
    container; it is replaced with an empty string and counts as a miss.
    """

    def to_name(text: Column) -> Column:
        return F.when(F.length(text) > max_name_length, "").when(text != "", text)

    parsed = parse_pages(
        prefilter_latest_captures(captures, among=listings).select(
            "url", *CAPTURE_ORDER, "html"
        )
    )
    names = F.transform(
        F.transform("elements", lambda element: name_key(get_raw_text(element))),
        to_name,
    )
    outline_columns = (
        F.monotonically_increasing_id().alias("page"),
        "url",
        "elements",
        names.alias("names"),
    )
    # Materialise so that the generated page ids stay stable across later stages and retries.
    return materialise(
        latest_per_key(parsed, "url", CAPTURE_ORDER).select(*outline_columns)
    )


def _candidate_items(pages: DataFrame, *columns: str) -> DataFrame:
    """Return one row per candidate item and kind of element inside it, with the first such element's score as `earned`.

    An element is the first of its kind only in items that start after the previous element of that
    kind. So each element is visited once per kind, not once per element of the page.
    """

    def get_items_for_entry(entry: Column, index: Column) -> Column:
        previous = F.get("by_kind", index - 1)
        start_pos = F.when(
            previous["kind"] == entry["kind"], previous["pos"]
        ).otherwise(1)

        def is_candidate(item: Column) -> Column:
            return F.when(item["pos"] == entry["pos"], LINK.accepts(item)).otherwise(
                item["end_pos"] >= entry["pos"]
            )

        def to_struct(item: Column) -> Column:
            return F.struct(
                _selector_features(item).alias("item"),
                _selector_features(
                    F.element_at("elements", F.element_at("parents", item["pos"]))
                ).alias("parent"),
                F.when(item["pos"] == entry["pos"], SCOPE_SELECTOR)
                .otherwise(entry["tag"])
                .alias("tag"),
                F.get("earnings", entry["pos"] - 1).alias("earned"),
                find_self_or_first(LINK, item).isNotNull().alias("has_link"),
            )

        items = F.filter(
            F.slice("elements", start_pos, entry["pos"] - start_pos + 1), is_candidate
        )
        return F.when(
            F.element_at("has_text", entry["pos"]), F.transform(items, to_struct)
        ).otherwise(F.array())

    def to_entry(element: Column) -> Column:
        return F.struct(
            _normalise_tag(element["tag"]).alias("kind"),
            *(element[key].alias(key) for key in ("pos", "tag"))
        )

    by_kind = F.sort_array(F.transform("elements", to_entry))
    pages = pages.withColumns({"by_kind": by_kind, "parents": _parent_positions()})
    return pages.select(
        *columns, F.inline(F.flatten(F.transform("by_kind", get_items_for_entry)))
    )


def _score_names(pages: DataFrame, stored_names: DataFrame) -> DataFrame:
    """Score each name on a `page`; null unless more than half of its text consists of words from stored names.

    Words are shuffled with their name's position rather than the name itself, so cost is linear in text length.
    """

    def pad_with_nulls(hit: Column, index: Column) -> Column:
        gap = (
            hit["place"] - F.coalesce(F.get("hits", index - 1)["place"], F.lit(-1)) - 1
        )
        return F.concat(
            F.array_repeat(F.lit(None).cast("double"), gap), F.array(hit["earned"])
        )

    vocabulary = materialise(
        stored_names.select(F.explode(words("name")).alias("word")).distinct()
    )
    names = pages.select("page", F.posexplode("names").alias("place", "name")).where(
        F.col("name") != ""
    )
    names = names.withColumn("length", F.length("name"))
    group_keys = ["page", "place", "length"]
    # Use a shuffle hash join with the vocabulary as the build side to avoid sorting the words.
    name_words = names.select(*group_keys, F.explode(words("name")).alias("word"))
    known_words = semi_join(name_words, vocabulary.hint("shuffle_hash"), "word")
    recognised = (
        known_words.select(
            *group_keys,
            (F.length("word") + 1).alias("known"),
            F.lit(False).alias("is_stored")
        )
        .union(
            semi_join(names, stored_names, "name").select(
                *group_keys, F.lit(0), F.lit(True)
            )
        )
        .groupBy(group_keys)
        .agg(
            F.sum("known").alias("known"),
            F.when(F.some("is_stored"), STORED).otherwise(RECOGNISED).alias("earned"),
        )
        .where(2 * F.col("known") > F.col("length"))
    )
    hits = recognised.groupBy("page").agg(
        F.sort_array(F.collect_list(F.struct("place", "earned"))).alias("hits")
    )
    return hits.select(
        "page", F.flatten(F.transform("hits", pad_with_nulls)).alias("earnings")
    )


def _score_candidates(
    pages: DataFrame, listings: DataFrame, stored_names: DataFrame
) -> DataFrame:
    """Return each source's candidates that have a positive `score`.

    Pages are partitioned by source, so candidates are generated and aggregated in one task without a shuffle.
    A source with too many pages for one task is salted into several `parts`, whose partial sums are combined.
    """
    source_pages = lookup_join(
        pages.select("page", "url"), listings, "url", "inner"
    ).drop("url")
    source_pages, page_count = materialise_and_count(
        with_child_count(source_pages, source_pages, "source_name", "pages")
    )
    source_pages = source_pages.withColumn(
        "parts", F.ceil(F.col("pages") / PAGES_PER_TASK)
    )
    source_pages = lookup_join(
        source_pages, _score_names(pages, stored_names), "page"
    ).withColumn("part", F.pmod(F.xxhash64("page"), "parts"))
    outlines = pages.select(
        "page",
        "elements",
        F.transform("names", lambda name: name.isNotNull()).alias("has_text"),
    )
    num_partitions = max(
        math.ceil(page_count / PAGES_PER_TASK),
        pages.sparkSession.sparkContext.defaultParallelism,
    )
    partition_keys = ["source_name", "part", "parts"]
    items = _candidate_items(
        lookup_join(outlines, source_pages, "page", "inner").repartition(
            num_partitions, *partition_keys
        ),
        *partition_keys
    )

    # Most of a site's items share the same features, so pre-aggregate them before generating their selectors.
    item_groups = items.groupBy(*partition_keys, "item", "parent", "tag").agg(
        F.count("*").alias("items"),
        F.count("earned").alias("recognised_names"),
        F.sum(F.coalesce("earned", F.lit(MISSED))).alias("earned"),
        F.some("has_link").alias("has_link"),
    )
    # Aggregate heading tags as a bitmask. Collecting them in a set would make Spark sort all candidates on disk.
    item_groups = item_groups.withColumn(
        "level", F.array_position(F.lit(_HEADING_TAGS), F.col("tag")).cast("int")
    )
    item_groups = item_groups.withColumns(
        {
            "levels": F.expr("shiftleft(1, level)"),
            "name_kind": _normalise_tag(F.col("tag")),
        }
    )
    aggs = [F.sum(name).alias(name) for name in ("items", "recognised_names", "earned")]
    aggs += [
        F.max("weight").alias("weight"),
        F.bit_or("levels").alias("levels"),
        F.some("has_link").alias("has_link"),
    ]
    headings = F.filter(
        F.lit(_HEADING_TAGS), lambda _, index: F.bit_get("levels", index + 1) == 1
    )
    name_tags = F.when(F.col("name_kind") == "heading", headings).otherwise(
        F.array("name_kind")
    )
    return (
        item_groups.select(
            "*", F.inline(_candidate_selectors(F.col("item"), F.col("parent")))
        )
        .groupBy(*partition_keys, *_CANDIDATE_KEY)
        .agg(*aggs)
        .where((F.col("earned") > 0) | (F.col("parts") > 1))
        .groupBy("source_name", *_CANDIDATE_KEY)
        .agg(*aggs)
        .withColumns(
            {"score": F.col("weight") * F.col("earned"), "name_tags": name_tags}
        )
        .where(F.col("score") > 0)
        .drop("weight", "earned", "levels")
    )


def _as_css(selector: Column) -> Column:
    def format_compound(spec: Column) -> Column:
        return F.nullif(F.concat_ws(".", spec["tags"], spec["css_class"]), F.lit(""))

    href_filter = F.concat(F.lit('[href*="'), selector["pattern"], F.lit('"]'))
    return F.concat_ws(
        "",
        F.concat_ws(
            " ", format_compound(selector["inside"]), format_compound(selector)
        ),
        href_filter,
    )


def propose_selectors(
    sites: Sites, captures: DataFrame, courses: DataFrame
) -> DataFrame:
    """Return the best-scoring selectors for each source's listings, or null if none finds a course name.

    Selectors are returned as human-readable CSS, and as a `declaration` for the configuration and `Sites.declaring`.
    `items` counts the matched items that have a name, and `recognised_names` how many of those look like
    course names. Ties are broken by how well a candidate performs across all sites.
    """
    listings = semi_join(
        sites.listing_urls.select("source_name", "url").distinct(),
        sites.sources,
        "source_name",
    )
    stored_names = materialise(
        courses.select(name_key("degree_course_name").alias("name")).distinct()
    )
    max_name_length = 2 * (stored_names.agg(F.max(F.length("name"))).first()[0] or 0)
    candidates = materialise(
        _score_candidates(
            _get_latest_outlines(captures, listings, max_name_length),
            listings,
            stored_names,
        )
    )
    totals = candidates.groupBy(_CANDIDATE_KEY).agg(
        F.sum("recognised_names").alias("overall")
    )
    # Each task keeps only a source's top-ranked candidates before this window's shuffle.
    rank = F.rank().over(Window.partitionBy("source_name").orderBy(F.desc("score")))
    top_ranked = candidates.withColumn("rank", rank).where(F.col("rank") == 1)
    best = latest_per_key(
        lookup_join(top_ranked, totals, _CANDIDATE_KEY),
        "source_name",
        ["score", "overall", *_CANDIDATE_KEY],
    )

    selector = F.col("selector")
    has_selector = F.col("selector").isNotNull()
    heading = F.when(
        F.col("name_kind") != SCOPE_SELECTOR,
        F.struct(F.array_join("name_tags", " ").alias("tags")),
    )
    return lookup_join(sites.sources, best, "source_name").select(
        "source_name",
        "layout",
        F.when(has_selector, _as_css(selector)).alias("item_selector"),
        F.array_join("name_tags", ", ").alias("name_selector"),
        F.when(selector["tags"] == "a", SCOPE_SELECTOR)
        .when(F.col("has_link"), "a")
        .alias("link_selector"),
        F.zeroifnull("items").alias("items"),
        F.zeroifnull("recognised_names").alias("recognised_names"),
        F.when(
            has_selector,
            F.to_json(F.struct(selector.alias("items"), heading.alias("heading"))),
        ).alias("declaration"),
    )


def extract_declared_courses(
    sites: Sites, declarations: DataFrame, captures: DataFrame, courses: DataFrame
) -> DataFrame:
    """Extract current courses using only each source's `declaration`, and flag names `known` at their university."""
    declared_sites = replace(sites, layouts={}).declaring(declarations)
    pages = get_latest_pages(
        read_listing_pages(
            declared_sites,
            prefilter_latest_captures(captures, among=declared_sites.listing_urls),
        ),
        "courses",
    )
    items = identify(declared_sites, unnest(pages, "courses"), per_tag=False)
    extracted = items.select(
        "source_name", "degree_course_name", "website_course", "university_id"
    ).distinct()

    key = name_key("degree_course_name").alias("name_key")
    stored_keys = courses.select("university_id", key).distinct()
    flagged = with_match_flag(
        extracted.select("*", key), stored_keys, stored_keys.columns, "known"
    )
    return flagged.where(F.col("degree_course_name") != "").drop(*stored_keys.columns)
