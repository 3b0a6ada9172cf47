"""Row-by-row reference implementations of the HTML parsing queries, in plain Python.

No code is shared with the library: pages are parsed with the standard library's HTML parser, and
links are resolved with its `urljoin`. Each public method of `BruteForce` is named after a query.
"""

import hashlib
import json
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import cache, cached_property
from html.parser import HTMLParser
from itertools import groupby, pairwise
from operator import itemgetter
from urllib.parse import urljoin, urlsplit

from tests.support import parse_utc, read_rows

RUN_TIME = parse_utc("2026-01-05 06:30:00")
HEADING_TAGS = ("h2", "h3", "h4")
IDENTITY_COLUMNS = ("source_name", "tag", "website_course", "degree_course_name")
STATED_COLUMNS = (
    "degree_course_language",
    "programme_access",
    "academic_year",
    "remote_mode",
    "tuition_fees",
    "university_id",
)
DERIVED_COLUMNS = (
    "degree_course_code",
    "degree_course_type",
    "degree_course_period_years",
    "course_area",
)
COURSE_COLUMNS = (
    "degree_course_name",
    "website_course",
    "website_university",
    *STATED_COLUMNS,
    *DERIVED_COLUMNS,
)

# The subject areas of both built-in keyword lists, in order of precedence.
GENERAL_AREA_PATTERNS = {
    "Engineering": "Engineering|Computer|Electronic|Mechanical",
    "Medicine": "Medicine|Medical|Health|Pharmaceutical",
    "Economics": "Economics|Business|Finance|Management",
    "Sciences": "Physics|Chemistry|Biology|Mathematics",
    "Humanities": "History|Philosophy|Literature|Languages",
    "Law": "Law|Legal|Juridical",
}
SOCIAL_AREA_PATTERNS = {
    "Economics": "Economics|Econometrics|Economic",
    "Finance": "Finance|Accounting|Actuarial",
    "Politics": "Politics|Government|International Relations",
    "Social Sciences": "Sociology|Anthropology|Social",
    "Management": "Management|Business",
    "Data Science": "Data|Statistics",
    "Law": "Law|Legal",
}


def clean(text: str) -> str:
    return re.sub(r"\s+", " ", text).strip(" ")


@dataclass(eq=False)
class Node:
    tag: str
    attributes: dict = field(default_factory=dict)
    around: tuple = ()
    inside: list = field(default_factory=list)
    pieces: list = field(default_factory=list)

    @property
    def text(self) -> str:
        return clean("".join(self.pieces))

    @property
    def href(self) -> str:
        return self.attributes.get("href", "")

    def all(self, *tags: str, css_class: str | None = None) -> list["Node"]:
        tag_matches = [node for node in self.inside if node.tag in tags]
        return [
            node
            for node in tag_matches
            if css_class in (None, *node.attributes.get("class", "").split())
        ]

    def first(self, *tags: str) -> "Node | None":
        return next(iter(self.all(*tags)), None)


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.open = [Node("")]

    def handle_starttag(self, tag, attrs):
        node = Node(
            tag,
            {name: value or "" for name, value in reversed(attrs)},
            tuple(self.open),
        )
        for ancestor in self.open:
            ancestor.inside.append(node)
        if tag not in ("br", "img", "meta"):
            self.open.append(node)

    def handle_endtag(self, tag):
        if indices := [
            index for index, node in enumerate(self.open) if node.tag == tag
        ]:
            del self.open[indices[-1] :]

    def handle_data(self, data):
        if self.open[-1].tag not in ("script", "style"):
            for ancestor in self.open:
                ancestor.pieces.append(data)


@cache
def tree(html: str) -> Node:
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    return builder.open[0]


def parse_element_rows(capture_id: int, html: str) -> Iterator[dict]:
    tags = ("a", "div", "article", *HEADING_TAGS)
    for pos, node in enumerate(tree(html).all(*tags), start=1):
        position = {
            "pos": pos,
            "end_pos": pos + len(node.all(*tags)),
            "depth": sum(n.tag in tags for n in node.around),
        }
        attributes = {
            "class_attr": node.attributes.get("class"),
            "href": node.attributes.get("href"),
        }
        yield {
            "capture_id": capture_id,
            "element": node.tag,
            "text": node.text,
            **position,
            **attributes,
        }


def resolve_url(base_url: str, href: str) -> str | None:
    try:
        if (scheme := urlsplit(href).scheme) and scheme == urlsplit(base_url).scheme:
            return re.sub(r"^[\0- ]+|[\t\r\n]", "", href)
        return urljoin(base_url, href)
    except ValueError:
        return None


def select_fields(row: dict, *columns: str, **extra_fields) -> dict:
    return {column: row[column] for column in columns} | extra_fields


def group_rows(rows: Iterable[dict], *key_columns: str) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[itemgetter(*key_columns)(row)].append(row)
    return groups


def is_good(capture: dict) -> bool:
    return (capture["status"] or 0) < 400 and bool((capture["html"] or "").strip())


def is_running(source: dict) -> bool:
    return (
        source["layout"] in ("links", "cards")
        and source["enabled"]
        and source["university_name"] is not None
    )


def match_item_nodes(page: Node, layout: str) -> tuple[str, list[Node]]:
    course_links = [
        link for link in page.all("a") if re.search("/en/study/.*degree", link.href)
    ]
    primary, fallback = {
        "links": (page.all("div", css_class="course-item"), course_links),
        "cards": (
            page.all("div", css_class="programme-item"),
            page.all("article", css_class="course"),
        ),
        "rows": (page.all("tr", css_class="offer"), []),
    }.get(layout, ([], []))
    return (
        ("primary", primary)
        if primary
        else ("fallback" if fallback else "none", fallback)
    )


def parse_item(visit: dict, item_no: int, node: Node) -> dict:
    link = node if node.tag == "a" else node.first("a")
    heading = node.first(*HEADING_TAGS)
    name_node = {"links": link, "cards": heading, "rows": node.first("td")}[
        visit["layout"]
    ]
    course_url = resolve_url(visit["university_website"], link.href) if link else ""
    missing_name_reason = "no_link" if visit["layout"] == "links" else "no_heading"
    return visit | {
        "item_no": item_no,
        "item_text": node.text,
        "heading": heading and heading.text,
        "link_text": link and link.text,
        "href": link and link.href,
        "degree_course_name": name_node and name_node.text,
        "website_course": course_url,
        "reason": (
            missing_name_reason
            if not name_node
            else "bad_href" if course_url is None else None
        ),
    }


def item_to_course(item: dict, tag: str) -> dict:
    name = item["degree_course_name"]
    is_links_layout = item["layout"] == "links"
    degree_rules = [
        (
            tag == "first_cycle" if is_links_layout else re.search("BSc|BA", name),
            "Bachelor's Degree",
            3,
        ),
        (
            is_links_layout or re.search("MSc|MA", name),
            "Master's Degree",
            2 if is_links_layout else 1,
        ),
        (True, "Other", 1),
    ]
    degree_type, years = next(result for matches, *result in degree_rules if matches)
    area_patterns = GENERAL_AREA_PATTERNS if is_links_layout else SOCIAL_AREA_PATTERNS
    areas = [
        area
        for area, pattern in area_patterns.items()
        if re.search(pattern.upper(), name.upper())
    ]
    prefix = "_".join(
        [item["university_id"], name[: 3 if is_links_layout else 4].upper(), ""]
    )
    identity = [item["source_name"], tag, item["website_course"], name]
    digest = hashlib.sha256(
        json.dumps(identity, ensure_ascii=False, separators=(",", ":")).encode()
    ).hexdigest()
    derived_values = prefix + digest[:32], degree_type, years, [*areas, "Other"][0]
    listing_fields = {
        "tag": tag,
        "code_prefix": prefix,
        "website_university": item["university_website"],
    }
    return item | listing_fields | dict(zip(DERIVED_COLUMNS, derived_values))


class BruteForce:
    def __init__(self, data_dir: str):
        self._table = cache(lambda name: read_rows(data_dir, name))
        captures = {
            row["capture_id"]: row for row in self._table("page_captures")
        }.values()
        self._captures = sorted(captures, key=itemgetter("fetched_at", "capture_id"))
        self._good = list(filter(is_good, self._captures))
        self._sources = {row["source_name"]: row for row in self._table("site_sources")}
        self._listings = group_rows(self._table("listing_urls"), "source_name", "url")

    @cached_property
    def _all_visits(self) -> list[dict]:
        """One record per successful capture and source that lists its URL, with the parsed items."""
        captures_by_url = group_rows(self._good, "url")
        visits = []
        for (name, url), rows in self._listings.items():
            for capture in captures_by_url[url] if name in self._sources else ():
                selector, nodes = match_item_nodes(
                    tree(capture["html"]), self._sources[name]["layout"]
                )
                visit = self._sources[name] | capture | {"selector": selector}
                items = [
                    parse_item(visit, item_no, node)
                    for item_no, node in enumerate(nodes, start=1)
                ]
                tags = {row["tag"] for row in rows}
                courses = [
                    item_to_course(item, tag)
                    for item in items
                    if not item["reason"]
                    for tag in tags
                ]
                visits.append(visit | {"items": items, "courses": courses})
        return visits

    def _visits(self, layouts=("links", "cards")) -> list[dict]:
        return [visit for visit in self._all_visits if visit["layout"] in layouts]

    def _courses(self, layouts=("links", "cards")) -> list[dict]:
        return [
            course for visit in self._visits(layouts) for course in visit["courses"]
        ]

    def _distinct_courses(self) -> Iterator[dict]:
        for occurrences in group_rows(self._courses(), *IDENTITY_COLUMNS).values():
            fetch_times = [course["fetched_at"] for course in occurrences]
            yield occurrences[0] | {
                "first_seen_at": min(fetch_times),
                "last_seen_at": max(fetch_times),
            }

    def _new_courses(self) -> list[dict]:
        return list(filter(is_running, self._distinct_courses()))

    def html_elements(self):
        return [
            row
            for capture in self._good
            for row in parse_element_rows(capture["capture_id"], capture["html"])
        ]

    def select_by_attr_regex(self):
        for capture in self._good:
            for link_no, link in enumerate(tree(capture["html"]).all("a"), start=1):
                if re.search("/en/study/.*degree", link.href):
                    yield select_fields(
                        capture,
                        "capture_id",
                        "url",
                        link_no=link_no,
                        href=link.href,
                        link_text=link.text,
                    )

    def extract_generic_pages(self):
        for page in self._table("pages"):
            document, origin_match = tree(page["html"] or ""), re.match(
                r"[A-Za-z]+://[^/?#]*", page["url"] or ""
            )
            titles = [
                n.text
                for n in document.all("h1", "h2", "h3")
                if any(ancestor.tag == "article" for ancestor in n.around)
            ]
            links = [
                link
                for link in document.all("a")
                if any(ancestor.tag == "nav" for ancestor in link.around)
            ]
            for item_no, link in enumerate(links, start=1):
                link_fields = {
                    "link_text": link.text,
                    "link_url": origin_match
                    and resolve_url(origin_match[0], link.href),
                }
                yield select_fields(
                    page,
                    "page_id",
                    item_no=item_no,
                    page_title=[*titles, None][0],
                    **link_fields,
                )

    def select_with_fallback(self):
        columns = (
            "capture_id",
            "source_name",
            "item_no",
            "selector",
            "heading",
            "link_text",
            "href",
        )
        return [
            select_fields(item, *columns)
            for visit in self._visits()
            for item in visit["items"]
        ]

    def quarantine_bad_items(self):
        columns = (
            "capture_id",
            "source_name",
            "item_no",
            "reason",
            "item_text",
            "href",
        )
        return [
            select_fields(item, *columns)
            for visit in self._visits()
            for item in visit["items"]
            if item["reason"]
        ]

    def resolve_links(self):
        href_counts = Counter(
            (v["source_name"], link.href)
            for v in self._all_visits
            for link in tree(v["html"]).all("a")
        )
        for (name, href), count in href_counts.items():
            resolved_url = resolve_url(self._sources[name]["university_website"], href)
            yield {
                "source_name": name,
                "href": href,
                "resolved_url": resolved_url,
                "uses": count,
            }

    def build_link_courses(self):
        return [
            select_fields(
                row, "capture_id", "item_no", *IDENTITY_COLUMNS, *COURSE_COLUMNS
            )
            for row in self._courses(["links"])
        ]

    def build_card_courses(self):
        return [
            select_fields(
                row, "capture_id", "item_no", *IDENTITY_COLUMNS, *COURSE_COLUMNS
            )
            for row in self._courses(["cards"])
        ]

    def first_ten_per_page(self):
        columns = (
            "capture_id",
            "item_no",
            *IDENTITY_COLUMNS,
            "degree_course_type",
            "course_area",
        )
        return [
            select_fields(course, *columns)
            for course in self._courses()
            if course["item_no"] <= 10
        ]

    def stable_course_codes(self):
        columns = (
            *IDENTITY_COLUMNS,
            "code_prefix",
            "degree_course_code",
            "first_seen_at",
            "last_seen_at",
        )
        return [select_fields(course, *columns) for course in self._distinct_courses()]

    def custom_layout_courses(self):
        enabled_courses = filter(
            itemgetter("enabled"), self._courses(["links", "cards", "rows"])
        )
        for occurrences in group_rows(enabled_courses, *IDENTITY_COLUMNS).values():
            capture_count = len(group_rows(occurrences, "capture_id"))
            yield select_fields(
                occurrences[0],
                *IDENTITY_COLUMNS,
                "layout",
                "degree_course_type",
                "course_area",
                captures=capture_count,
            )

    def _feed_courses(self) -> Iterator[dict]:
        for visit in self._visits(["feed"]):
            try:
                state, _ = json.JSONDecoder().raw_decode(
                    re.sub("<!--.*?-->", "", visit["html"]).split("var state=")[1]
                )
            except (IndexError, ValueError):
                continue
            for entry in (
                entry for entry in state if isinstance(entry, dict) and "title" in entry
            ):
                course_url = (
                    resolve_url(visit["university_website"], entry["path"])
                    if "path" in entry
                    else ""
                )
                item = visit | {
                    "degree_course_name": clean(entry["title"]),
                    "website_course": course_url,
                }
                listings = self._listings[visit["source_name"], visit["url"]]
                yield from (
                    item_to_course(item, row["tag"])
                    for row in listings
                    if course_url is not None
                )

    def embedded_feed_courses(self):
        courses = self._feed_courses()
        for rows in group_rows(courses, *IDENTITY_COLUMNS).values():
            yield select_fields(
                rows[0],
                *IDENTITY_COLUMNS,
                *COURSE_COLUMNS,
                last_seen_at=max(row["fetched_at"] for row in rows),
            )

    def fetch_mode_advice(self):
        known_layouts = ("links", "cards", "rows", "feed")
        feed_by_capture = group_rows(self._feed_courses(), "capture_id")
        visits_by_source = group_rows(self._visits(known_layouts), "source_name")
        for name, source in self._sources.items():
            http_has_items, browser_has_items = (
                [
                    bool(v["items"]) or v["capture_id"] in feed_by_capture
                    for v in visits_by_source[name]
                    if v["fetch_mode"] == mode
                ]
                for mode in ("http", "browser")
            )
            advice_rules = {
                "unknown_layout": source["layout"] not in known_layouts,
                "no_good_capture": not visits_by_source[name],
                "http": http_has_items
                and 2 * sum(http_has_items) >= len(http_has_items),
                "browser": any(browser_has_items),
                "try_browser": not browser_has_items,
                "check_selectors": True,
            }
            counts = {
                "http_captures": len(http_has_items),
                "http_with_items": sum(http_has_items),
            }
            counts |= {
                "browser_captures": len(browser_has_items),
                "browser_with_items": sum(browser_has_items),
            }
            yield {
                "source_name": name,
                "advice": next(filter(advice_rules.get, advice_rules)),
                **counts,
            }

    def listed_courses_by_area(self):
        courses_by_area = group_rows(self._new_courses(), "course_area")
        return [
            {"course_area": area, "courses": len(courses)}
            for area, courses in courses_by_area.items()
        ]

    def refresh_catalogue(self):
        new_rows = [
            select_fields(row, *COURSE_COLUMNS, last_updated=RUN_TIME)
            for row in self._new_courses()
        ]
        return self._table("degree_courses") + new_rows

    def refresh_configured_layouts(self):
        course_groups = group_rows(
            [*self._courses(["rows"]), *self._feed_courses()], *IDENTITY_COLUMNS
        ).values()
        eligible_courses = (
            rows[0]
            for rows in course_groups
            if is_running(rows[0] | {"layout": "cards"})
        )
        return self.refresh_catalogue() + [
            select_fields(row, *COURSE_COLUMNS, last_updated=RUN_TIME)
            for row in eligible_courses
        ]

    def retry_failed_sources(self):
        visits_by_source = group_rows(
            self._visits(["links", "cards", "rows"]), "source_name"
        )

        def simulate_run(source: dict, run_at, inject_faults: bool) -> dict:
            visits = visits_by_source[source["source_name"]]
            error = None
            courses = [
                c
                for v in visits
                for c in v["courses"]
                if not (inject_faults and "MSc" in c["degree_course_name"])
            ]
            if source["layout"] not in ("links", "cards", "rows"):
                state = "ignored"
            elif not source["enabled"]:
                state = "skipped"
            elif source["university_name"] is None:
                state = "failed"
                error = "the source states no university name"
            elif inject_faults and any(len(visit["items"]) > 12 for visit in visits):
                state = "failed"
                error = "OverflowError: the page has over 12 items"
            else:
                state = "saved" if courses else "empty"
            saved_count = (
                len(group_rows(courses, *IDENTITY_COLUMNS)) if state == "saved" else 0
            )
            return select_fields(
                source,
                "source_name",
                run_at=run_at,
                state=state,
                courses_saved=saved_count,
                error=error,
            )

        for source in self._sources.values():
            yield (
                first_run := simulate_run(
                    source, RUN_TIME, inject_faults=source["layout"] == "rows"
                )
            )
            if first_run["state"] == "failed":
                yield simulate_run(
                    source, parse_utc("2026-01-06 06:30:00"), inject_faults=False
                )

    def paginated_listing_courses(self):
        latest_pages = {capture["url"]: tree(capture["html"]) for capture in self._good}
        courses = []
        for (name, tag), rows in group_rows(
            self._table("listing_urls"), "source_name", "tag"
        ).items():
            source, hops = self._sources.get(name, {"layout": None}), {
                row["url"]: 0 for row in rows
            }
            for url in (
                queue := list(hops) if source["layout"] in ("links", "cards") else []
            ):
                page = latest_pages.get(url, Node(""))
                items = (
                    parse_item(source, 0, node)
                    for node in match_item_nodes(page, source["layout"])[1]
                )
                courses += [
                    item_to_course(i, tag) | {"hops": hops[url], "page_url": url}
                    for i in items
                    if not i["reason"]
                ]
                for link in [
                    link
                    for link in page.all("a")
                    if link.attributes.get("rel") == "next"
                ][:1]:
                    if (
                        next_url := (resolve_url(url, link.href) or url).partition("#")[
                            0
                        ]
                    ) not in hops:
                        hops[next_url] = hops[url] + 1
                        queue.append(next_url)
        for rows in group_rows(courses, *IDENTITY_COLUMNS).values():
            nearest = min(rows, key=itemgetter("hops", "page_url"))
            yield select_fields(
                nearest,
                *IDENTITY_COLUMNS,
                "degree_course_type",
                "course_area",
                "page_url",
                "hops",
            )

    def retire_withdrawn_courses(self):
        course_key = itemgetter("university_id", "website_course")
        fetch_times_by_key = defaultdict(list)
        recent_keys = set()
        for visits in group_rows(
            filter(itemgetter("courses"), self._visits()), "source_name", "url"
        ).values():
            for course in (course for visit in visits for course in visit["courses"]):
                if course["website_course"] not in ("", course["website_university"]):
                    fetch_times_by_key[course_key(course)].append(course["fetched_at"])
            recent_keys.update(
                course_key(course)
                for visit in visits[-2:]
                for course in visit["courses"]
            )
        child_tables = {
            "modules": "learning_modules",
            "requirements": "admission_requirements",
        }
        child_tables = {
            name: group_rows(self._table(table), "degree_course_code")
            for name, table in child_tables.items()
        }
        for course in self._table("degree_courses"):
            fetch_times = fetch_times_by_key[course_key(course)]
            counts = {
                name: len(by_code[course["degree_course_code"]])
                for name, by_code in child_tables.items()
            }
            retired = bool(fetch_times) and course_key(course) not in recent_keys
            yield select_fields(
                course,
                "degree_course_code",
                retired=retired,
                last_seen_at=max(fetch_times, default=None),
                **counts,
            )

    def stream_refresh_catalogue(self):
        for course in self._new_courses():
            yield select_fields(
                course,
                *IDENTITY_COLUMNS,
                *COURSE_COLUMNS,
                last_updated=course["last_seen_at"].replace(microsecond=0),
            )

    def source_run_status(self):
        courses_by_source = group_rows(self._new_courses(), "source_name")
        captures_by_url = group_rows(self._captures, "url")
        capture_counts = Counter(
            (name, is_good(capture))
            for name, url in self._listings
            for capture in captures_by_url[url]
        )
        for name, source in self._sources.items():
            state_rules = {
                "ignored": source["layout"] not in ("links", "cards"),
                "skipped": not source["enabled"],
                "failed": source["university_name"] is None,
                "empty": not courses_by_source[name],
                "saved": True,
            }
            state = next(filter(state_rules.get, state_rules))
            yield select_fields(
                source,
                "source_name",
                "university_id",
                state=state,
                courses_saved=len(courses_by_source[name]),
            ) | {
                "good_captures": (
                    capture_counts[name, True] if is_running(source) else 0
                ),
                "failed_captures": (
                    capture_counts[name, False] if is_running(source) else 0
                ),
                "error": (
                    "the source states no university name"
                    if state == "failed"
                    else None
                ),
            }

    def resume_interrupted_refresh(self):
        final_courses = self._table("degree_courses") + self._new_courses()
        for university_id, rows in group_rows(final_courses, "university_id").items():
            layout_counts = Counter(row.get("layout") for row in rows)
            counts = {
                "courses_before": layout_counts[None],
                "courses_at_stop": layout_counts[None] + layout_counts["links"],
            }
            yield {"university_id": university_id, **counts, "courses_after": len(rows)}

    def clean_run_with_exports(self):
        active_sources = filter(
            is_running, (self._sources[name] for name in sorted(self._sources))
        )
        university_names = {
            row["university_id"]: row["university_name"] for row in active_sources
        }
        courses = self._new_courses()
        courses_by_university = group_rows(courses, "university_id")
        row_counts = {
            "universities": len(university_names),
            "courses": len(courses),
            "modules": 0,
            "requirements": 0,
        }
        tables = (
            "universities",
            "degree_courses",
            "learning_modules",
            "admission_requirements",
        )
        report = {
            "universities": {None: len(university_names)},
            "courses": {None: len(courses)},
            "by_university": {
                university_names[key]: len(courses_by_university[key])
                for key in sorted(university_names)
            },
            "by_area": Counter(course["course_area"] for course in courses),
            "backup": {name: len(self._table(name)) for name in tables},
            "export_json": row_counts,
            "export_csv": select_fields(row_counts, "universities", "courses"),
            "export_excel": {name.title(): count for name, count in row_counts.items()},
        }
        for metric, values in report.items():
            yield from (
                {"metric": metric, "label": label, "value": value}
                for label, value in values.items()
            )

    def listing_changes(self):
        for visits in group_rows(self._visits(), "source_name", "url").values():
            for pair in pairwise(visits):
                old, new = (
                    {
                        c["website_course"]: c["degree_course_name"]
                        for c in v["courses"][::-1]
                    }
                    for v in pair
                )
                capture_fields = select_fields(
                    pair[1], "source_name", "capture_id", "fetched_at"
                )
                capture_fields["previous_capture_id"] = pair[0]["capture_id"]
                for url in {url for url, _ in old.items() ^ new.items()} - {""}:
                    change = (
                        "added"
                        if url not in old
                        else "removed" if url not in new else "renamed"
                    )
                    yield dict(
                        capture_fields,
                        website_course=url,
                        change=change,
                        old_name=old.get(url),
                        new_name=new.get(url),
                    )

    def course_listing_spells(self):
        key_columns = ("degree_course_name", "website_course")
        for visits in group_rows(self._visits(), "source_name", "url").values():
            keys_per_visit = [
                set(group_rows(visit["courses"], *key_columns)) for visit in visits
            ]
            fetch_times = [*(visit["fetched_at"] for visit in visits), None]
            for key in set().union(*keys_per_visit):
                runs = groupby(
                    range(len(visits)),
                    [key in visit_keys for visit_keys in keys_per_visit].__getitem__,
                )
                for indices in (
                    list(indices) for is_listed, indices in runs if is_listed
                ):
                    yield select_fields(
                        visits[0],
                        "source_name",
                        "url",
                        **dict(zip(key_columns, key)),
                        captures=len(indices),
                    ) | {
                        "first_capture_id": visits[indices[0]]["capture_id"],
                        "first_seen_at": fetch_times[indices[0]],
                        "last_seen_at": fetch_times[indices[-1]],
                        "gone_at": fetch_times[indices[-1] + 1],
                    }

    def selector_drift(self):
        for name, visits in group_rows(self._visits(), "source_name").items():
            visits_by_month = group_rows(
                (v | {"month": v["fetched_at"].date().replace(day=1)} for v in visits),
                "month",
            )
            previous_selector = None
            for month in sorted(visits_by_month):
                selector_counts = Counter(
                    visit["selector"] for visit in visits_by_month[month]
                )
                main_selector = max(
                    ("primary", "fallback", "none"), key=selector_counts.__getitem__
                )
                yield {
                    "source_name": name,
                    "month_start": month,
                    "primary_captures": selector_counts["primary"],
                    "fallback_captures": selector_counts["fallback"],
                    "empty_captures": selector_counts["none"],
                    "item_count": sum(
                        len(visit["items"]) for visit in visits_by_month[month]
                    ),
                    "main_selector": main_selector,
                    "drifted": previous_selector not in (None, main_selector),
                }
                previous_selector = main_selector

    def reconcile_catalogue(self):
        latest_visits = [
            visits[-1]
            for visits in group_rows(self._visits(), "source_name", "url").values()
        ]
        visits_by_university = group_rows(latest_visits, "university_id")
        rows = [course for visit in latest_visits for course in visit["courses"]]
        rows += [
            course
            for course in self._table("degree_courses")
            if course["university_id"] in visits_by_university
        ]
        keyed_rows = (
            row | {"name_key": clean(row["degree_course_name"]).upper()} for row in rows
        )
        for group in group_rows(
            filter(itemgetter("name_key"), keyed_rows), "university_id", "name_key"
        ).values():
            listed_urls = {
                row["website_course"] for row in group if "capture_id" in row
            }
            update_times = [
                row["last_updated"] for row in group if "last_updated" in row
            ]
            state = (
                "both"
                if listed_urls and update_times
                else "listed_only" if listed_urls else "stored_only"
            )
            metrics = {
                "listed_links": len(listed_urls),
                "stored_rows": len(update_times),
                "last_updated": max(update_times, default=None),
            }
            yield select_fields(
                group[0], "university_id", "name_key", state=state, **metrics
            )

    def crawl_frontier(self):
        captures_by_url = group_rows(self._captures, "url")
        frontier = []
        listed_courses = (
            row | {"target": row["website_course"].partition("#")[0]}
            for row in self._courses()
        )
        for target, rows in group_rows(listed_courses, "target").items():
            if (host_match := re.match("https?://([^/?]*)", target)) and not any(
                map(is_good, captures_by_url[target])
            ):
                priority_fields = {
                    "failed_attempts": len(captures_by_url[target]),
                    "first_seen_at": min(r["fetched_at"] for r in rows),
                }
                frontier.append(
                    {"target": target, "host": host_match[1], **priority_fields}
                )
        frontier.sort(key=itemgetter("failed_attempts", "first_seen_at", "target"))
        for queue in group_rows(frontier, "host").values():
            yield from (
                row | {"queue_no": queue_no}
                for queue_no, row in enumerate(queue, start=1)
            )

    def link_depth_from_listings(self):
        pages = {capture["url"]: tree(capture["html"]) for capture in self._good}
        shortest_paths = {url: (0, url) for _, url in self._listings if url in pages}
        frontier = set(shortest_paths)
        while frontier:
            url = frontier.pop()
            candidate = shortest_paths[url][0] + 1, shortest_paths[url][1]
            for target in {
                (resolve_url(url, link.href) or "").partition("#")[0]
                for link in pages[url].all("a")
            }:
                if target in pages and (
                    target not in shortest_paths or candidate < shortest_paths[target]
                ):
                    shortest_paths[target] = candidate
                    frontier.add(target)
        return [
            dict(
                zip(("depth", "origin_url"), shortest_paths.get(url, (None, None))),
                url=url,
            )
            for url in pages
        ]

    def stream_new_page_versions(self):
        for (url, html), captures in group_rows(self._good, "url", "html").items():
            first_seen = {
                "first_capture_id": captures[0]["capture_id"],
                "first_seen_at": captures[0]["fetched_at"],
            }
            metrics = {"captures": len(captures), "html_length": len(html)}
            yield {
                "url": url,
                "last_seen_at": captures[-1]["fetched_at"],
                **first_seen,
                **metrics,
            }

    def extract_number(self):
        def extract_first_int(pattern: str, text: str | None) -> int | None:
            matches = [int(digits) for digits in re.findall(pattern, text or "")[:1]]
            return matches[0] if matches and matches[0] < 2**63 else None

        for row in self._table("admission_requirements"):
            text = row["requirement_description"]
            numbers = {
                "first_number": extract_first_int(r"\d+", text),
                "credit_number": extract_first_int(r"(\d+) credits", text),
            }
            yield select_fields(row, "requirement_id", **numbers)
