"""A small set of input tables in which nearly every row is an edge case.

All data is synthetic: sites, people, contact details, and the malformed markup and JSON.
"""

import json
from datetime import timedelta
from itertools import count

from tests.support import parse_utc


def make_source(name: str, layout: str, **fields) -> dict:
    return {
        "source_name": name,
        "layout": layout,
        "enabled": True,
        "university_id": f"U{name.upper()}",
        "university_name": f"University of {name.title()}",
        "university_website": f"https://{name}.example",
        "degree_course_language": "English",
        "tuition_fees": "€2,000",
        **fields,
    }


def make_listing(name: str, url: str, tag: str = "search") -> dict:
    return {"source_name": name, "url": url, "tag": tag}


def make_capture(
    capture_id: int,
    url: str,
    fetched_at: str,
    html: str | None,
    status: int | None = 200,
    **fields,
) -> dict:
    metadata = {
        "fetched_at": parse_utc(fetched_at),
        "fetch_mode": "http",
        "status": status,
        "elapsed_ms": 10 * capture_id,
    }
    return {"capture_id": capture_id, "url": url, "html": html, **metadata, **fields}


def make_course(
    code: str | None, name: str | None, university: str | None = "UASH", **fields
) -> dict:
    defaults = {
        "university_id": university,
        "last_updated": parse_utc("2024-03-09 17:05:00.987654"),
    }
    return {
        "degree_course_code": code,
        "degree_course_name": name,
        **defaults,
        **fields,
    }


def update(
    update_id: int,
    batch_id: int,
    saved_at: str,
    code: str | None,
    name: str | None,
    **fields,
) -> dict:
    return {
        "update_id": update_id,
        "batch_id": batch_id,
        "saved_at": parse_utc(saved_at),
        **make_course(code, name, **fields),
    }


def make_university(university_id: str, name: str, **fields) -> dict:
    details = {f"university_{field}": value for field, value in fields.items()}
    return {
        "university_id": university_id,
        "university_name": name,
        "last_updated": parse_utc("2024-04-06 16:45"),
        **details,
    }


def make_payload(university_id: str | None, *omitted: str, **fields) -> str:
    defaults = {
        "id": university_id,
        "name": " Ash ",
        "city": None,
        "region": "",
        "website": "https://a.example",
    }
    return json.dumps(
        {
            f"university_{name}": value
            for name, value in (defaults | fields).items()
            if name not in omitted
        }
    )


def make_link_items(*names_and_hrefs: tuple[str, str]) -> str:
    return "".join(
        f'<div class="course-item"><a href="{href}">{name}</a></div>'
        for name, href in names_and_hrefs
    )


ASH = "https://ash.example/list"
ASH_ART = "https://ash.example/art"
BEECH = "https://beech.example/find"

LINKS_PAGE = """<!DOCTYPE html><html><head><style>a > b {}</style>
<script>var t = '<div class="course-item"><a href="/script">no</a></div>';</script></head><body>
<!-- <div class="course-item"><a href="/comment">no</a></div> -->
<a href="/en/study/unused-degree">only a fallback</a> <a href="?page=2#top">next</a>
<div class="course-items">
<DIV CLASS=course-item><A HREF=/bare>Health&nbsp;  Economics</A></DIV>
<div class="course-item">no link, only <b>text</div>
<div class='wide\tcourse-item big'><a title="a > b" href='../up/./x?a=1&amp;b=2'>Meßtechnik<br>BSc</a></div>
<div class="course-item"><a>No href</a></div>
<div class="course-item"><a href="https://[broken.example/x">Bad host</a></div>
<div class="Course-Item"><a href="/case">Wrong case</a></div>
<div class="course-item"><div class="course-item"><a href="//cdn.example/n">Nested &amp; Law</a></div></div>
<div class="course-item"><a data-href="/no" href="mailto:x@ash.example"> </a><p>open paragraph</div>
<div class="course-item"><a href="/bare">Second name</a></div>
<div class="course-item"><a href="/old/../bare">Health Economics</a></div>
<div class="course-item"><a href="#part">ﬁnance</a></div>
<div class="course-item"><a href="/cut">Cut short"""

CARDS_PAGE = """
<div class="programme-item"><h3>Executive MBA</h3><h2>Later heading</h2><a href="/mba#top">more</a></div>
<div class="programme-item"><h5><a href="/small">No proper heading</a></h5></div>
<div class="programme-item"><h4>MSc Finance and Economics</h4></div>
<div class="programme-item"><a><h2>MA Data</h2></a></div>
<div class="programme-item"><h2></h2><a href="//broken.example]/">more</a></div>
<article class="course"><h2>Only a fallback</h2></article>"""

LINKS_ONLY_PAGE = '<a href="/en/study/x-degree">BA Legal</a><a href="/en/study/\ndegree">no</a><a>no</a>'
ARTICLES_PAGE = f'<article class="x course"><h3>BSc Law</h3></article><a href="{ASH}?page=2">ash</a>'
ROWS_PAGE = '<tr class="offer"><td>MA Government<td>x</tr><tr class=offer>'
FEED = [
    {"title": ' MSc "Économie" {A}', "path": "eco"},
    {"title": "BSc Data", "path": "/data", "fees": {"title": "Tuition", "eur": [1, 2]}},
    {"title": "No link"},
    {"title": "Bad", "path": "//[x"},
    {"path": "/no-name"},
    None,
]
FEED_PAGE = f"""<p>{{"title": "Outside any script"}}</p>
<!-- <script>var state=[{{"title": "Commented out"}}];</script> -->
<script>var page={{"title": "Cookie settings"}}; function f() {{}} var state={json.dumps(FEED)};</script>"""

LAW = ("Law", "/law")
ART = ("Art", "/art")
ART_RENAMED = ("Fine Art", "./art")
LAST_PAGE = (
    make_link_items(LAW, ART)
    + '<a href="law#fees">law</a><a rel=next href="?page=2">round again</a>'
)

CAPTURES = [
    make_capture(1, ASH, "2025-01-31 23:59:59.5", LINKS_PAGE),
    make_capture(7, ASH, "2025-02-01 01:00:00.3", make_link_items(LAW, ART_RENAMED)),
    make_capture(
        2,
        ASH,
        "2025-02-01 00:00:00.4",
        make_link_items(LAW, ART),
        status=None,
        fetch_mode="browser",
    ),
    make_capture(
        3,
        ASH,
        "2025-02-01 00:00:01.4",
        make_link_items(("Error page", "/error")),
        status=503,
    ),
    make_capture(5, ASH, "2025-02-01 00:00:01.4", make_link_items(ART, LAW)),
    make_capture(4, ASH, "2025-02-01 00:00:01.4", None, status=None, elapsed_ms=None),
    make_capture(8, ASH, "2025-02-01 01:30:00.3", "a body without tags"),
    make_capture(9, ASH, "2025-05-01", LINKS_ONLY_PAGE),
    make_capture(
        10,
        ASH,
        "2025-06-01",
        make_link_items(LAW) + '<a rel=next href=" ?page=2#top">next</a>',
    ),
    make_capture(11, ASH, "2025-06-02", "\xa0 \n\u3000"),
    make_capture(
        12,
        f"{ASH}?page=2",
        "2025-06-03",
        '<a rel=next href="?page=3">next</a><a href="list">back</a>',
    ),
    make_capture(13, f"{ASH}?page=3", "2025-06-03", LAST_PAGE),
    make_capture(
        14,
        "https://ash.example/law",
        "2025-06-04",
        "<h2>Law</h2></div><p>stray end tag",
    ),
    make_capture(15, ASH_ART, "2025-06-04", "gone", status=404),
    make_capture(16, "no-scheme", "2025-06-05", "", elapsed_ms=None),
    make_capture(
        17,
        "https://lonely.example/",
        "2025-06-05",
        "<a href='https://ash.example/law'>law</a>",
    ),
    make_capture(
        20,
        BEECH,
        "2025-03-01",
        CARDS_PAGE + make_link_items(("Read by both layouts", "/both")),
    ),
    make_capture(21, BEECH, "2025-04-01", ARTICLES_PAGE),
    make_capture(22, "https://cedar.example/", "2025-04-01", ROWS_PAGE),
    make_capture(
        23,
        "https://dogwood.example/",
        "2025-04-01",
        make_link_items(("Disabled source", "/d")),
    ),
    make_capture(
        24,
        "https://elm.example/",
        "2025-04-01",
        make_link_items(("Nameless source", "/e")),
    ),
    make_capture(25, "https://fir.example/", "2025-04-01", FEED_PAGE),
    make_capture(26, "https://fir.example/", "2025-04-02", FEED_PAGE[:-40]),
    make_capture(
        6, ASH, "2025-02-01 00:30:01.3", make_link_items(LAW, ART), status=399
    ),
]

SOURCES = [
    make_source("ash", "links", rule_set="own", university_ranking_world=7),
    make_source(
        "ash_cards",
        "cards",
        university_id="UASH",
        university_name="Ash, by its cards",
        rule_set="greater",
    ),
    make_source("beech", "cards", rule_set="own"),
    make_source("birch", "links", rule_set="unknown"),
    make_source("cedar", "rows"),
    make_source("dogwood", "links", enabled=False),
    make_source("elm", "links", university_name=None),
    make_source("fir", "feed", enabled=False),
    make_source("gum", "cards", enabled=False),
    make_source("hazel", "tiles"),
]

LISTINGS = [
    *[make_listing("ash", ASH, "first_cycle")] * 2,
    make_listing("ash", ASH, "third_cycle"),
    make_listing("ash_cards", "https://ash.example/never-captured"),
    make_listing("beech", BEECH),
    make_listing("birch", BEECH),
    *(
        make_listing(name, f"https://{name}.example/")
        for name in ("cedar", "dogwood", "elm", "fir")
    ),
    make_listing("unregistered", ASH_ART),
]

UNIVERSITIES = [
    make_university(
        "UASH",
        "Ash",
        region="North",
        email="office@ash.example",
        phone="",
        ranking_world=100,
    ),
    make_university(
        "UBEECH", "Twin", email=" OFFICE@ash.example", phone="+999 1", ranking_world=101
    ),
    make_university(
        "UTWIN",
        "Twin",
        city='"Quoted", town',
        region="North",
        phone="+999\xa01",
        ranking_world=0,
    ),
    make_university("#idle", "  padded\\  ", website="office@ash.example", phone=""),
]

COURSES = [
    make_course(
        "C1",
        "Health Economics",
        course_area="Other",
        tuition_fees="€2,925 - €3,295",
        website_course=f"{ASH}#x",
    ),
    make_course(
        "C2",
        " Health\u2003Economics ",
        tuition_fees="4.380 €",
        website_course=f"{ASH}#x",
    ),
    make_course(
        "C3",
        "HEALTH ECONOMICS",
        course_area="Medicine",
        tuition_fees="€10.5",
        website_course=ASH_ART,
    ),
    make_course(
        "C4", "C++ in Straßenbau", tuition_fees="1,2345 or 7.", website_course=ASH_ART
    ),
    make_course(
        "C5",
        "MBA ﬁnance",
        "UBEECH",
        degree_course_type="Bachelor's Degree",
        tuition_fees="$6,080.50, £9",
    ),
    make_course(
        "C6", "", course_area="", website_course=BEECH, website_university=BEECH
    ),
    make_course(
        "C7", " ", course_area="Law", website_course=BEECH, website_university=BEECH
    ),
    make_course(
        "C8",
        'Lawn "Care",\r\nline\ttwo\\',
        None,
        course_area="Law",
        tuition_fees="free €",
        website_course="",
    ),
    make_course(
        "c8 ",
        "e\u0301conomie\rÉconomie\n😀",
        "UNKNOWN",
        degree_course_period_years=2,
        website_course="#only",
    ),
    make_course(
        "007",
        "msc data  science",
        "UTWIN",
        course_area="Law",
        tuition_fees="£0",
        degree_course_period_years=5,
    ),
    make_course(
        "",
        "null",
        "UTWIN",
        degree_course_language="English",
        last_updated=parse_utc("2024-11-01"),
    ),
]

MODULES = [
    dict(
        zip(
            (
                "learning_code",
                "degree_course_code",
                "university_id",
                "learning_language",
                "learning_ref",
            ),
            string_values,
        )
    )
    | {"learning_cfu": credits, "learning_hour": hours, "learning_ssd": sector}
    for *string_values, credits, hours, sector in [
        ("M2", "C1", "UASH", "Italian", "Dr Oak", 6, 48, "LAW/01"),
        ("M10", "C1", "uash", "English", "Dr Oak", 0, -1, "LAW/01"),
        ("M3", "C1", None, None, None, None, 9999, None),
        ("M4", "C2", "UBEECH", None, "Dr Yew", -3, 0, "NEW/01"),
        ("M5", "gone", "", "German", None, 9, None, "NEW/02"),
        ("M6", None, "UASH", None, None, 3, 30, None),
        ("M7", "c8 ", "UASH", None, None, 12, 1000, "LAW/01"),
    ]
]

REQUIREMENTS = [
    dict(
        zip(
            (
                "requirement_id",
                "degree_course_code",
                "is_mandatory",
                "requirement_description",
            ),
            values,
        )
    )
    for values in [
        ("R1", "C1", True, "Level B2 and 0120 credits"),
        ("R2", "C1", None, None),
        ("R3", "C2", False, "\x1c grade\u200b ९०/१००\u2028 and ٣٠ credits\x85"),
        ("R4", "C1 ", True, "99999999999999999999 credits or 5 credits"),
        ("R5", None, True, '-1,030 "quoted" \\n 12  credits, 13 Credits'),
        ("R6", "C5", True, ""),
    ]
]

UPDATES = [
    update(
        11,
        3,
        "2025-08-01 10:00:00.9",
        "C1",
        "Newest, first to arrive",
        course_area="Law",
    ),
    update(1, 1, "2025-02-01", "N1", "Inserted", course_area="Arts"),
    update(2, 1, "2025-02-01", "N1", "Inserted", course_area=""),
    update(3, 1, "2025-02-01", None, "No code"),
    update(4, 1, "2025-02-01", "C1", "Older, later to arrive", course_area="Passing"),
    update(5, 2, "2025-06-30", "C2", "Rolled back", course_area="Arts"),
    update(6, 2, "2025-07-02", None, None),
    update(7, 2, "2025-07-02", "C3", None),
    update(8, 4, "2025-07-01", "N1", "Inserted", course_area="Arts"),
    update(9, 4, "2025-07-01", "N1", "Inserted", course_area="Arts"),
    update(
        10,
        5,
        "2023-01-01",
        "",
        "null",
        university_id="UTWIN",
        degree_course_language="English",
    ),
    update(
        12, 5, "2023-01-01", "N2", "", university_id=None, degree_course_period_years=4
    ),
]

PAYLOADS = [
    make_payload("UASH", ranking_world=50),
    make_payload(
        "UASH",
        ranking_world="040",
        ranking_national="first",
        unknown={"university_id": "X"},
    ),
    make_payload("UASH", ranking_world=40),
    make_payload("UASH", ranking_world=50),
    make_payload(
        "UNEW", ranking_world=-5, ranking_national=2**63 - 1, name="École 😀\n"
    ),
    make_payload("UODD", ranking_world=5.0, ranking_national=2**63),
    make_payload("UODD", ranking_world="-5", ranking_national="٥"),
    make_payload("UODD", ranking_world="5\n", ranking_national=True),
    make_payload("UODD", ranking_world=[5], ranking_national=str(2**63)),
    " \n" + make_payload("UBEECH", ranking_world=None).replace(", ", ",\r\n") + "\n",
    make_payload("UASH", "city", "website", name=None, ranking_world=""),
    make_payload(None, name=None),
    make_payload(None),
    make_payload("UASH") + " and more",
    make_payload("UASH") + make_payload("UBEECH"),
    make_payload("UASH")[:-1],
    make_payload("UASH").replace('"', "'"),
    f"[{make_payload('UASH')}]",
    *("{}", "null", "", None),
]

# Each pair of records shares a timestamp, and the second and third records arrive late, after all the others.
RECORDS = [
    {
        "record_id": record_id,
        "received_at": parse_utc("2025-01-01 00:00:00.75")
        + timedelta(days=record_id // 2),
        "payload": payload,
    }
    for record_id, payload in sorted(
        enumerate(PAYLOADS), key=lambda record: record[0] in (1, 2)
    )
]

RULES = [
    dict(zip(("rule_set", "priority", "label", "keyword"), values))
    for values in [
        *[("greater", 2, "Medicine", "health")] * 2,
        ("greater", 2, "Medicine", "HEALTH"),
        ("greater", 2, "Economy", "economics"),
        ("greater", 1, "Computing", "c++"),
        ("greater", 3, "Roads", "straße"),
        ("greater", 1, "Never", "h.alth%"),
        ("own", 1, "Other", "MBA"),
        ("own", 5, "Finance", "Finance"),
        ("unused", 1, "Anything", ""),
    ]
]

_request_ids = count(1)


def make_request(
    config: str | None,
    source_names: list | None = None,
    export_format: str | None = None,
    *flags: str,
) -> dict:
    flag_values = {
        flag: flag in flags for flag in ("no_scrape", "show_stats", "clean_first")
    }
    request_fields = {
        "request_id": next(_request_ids),
        "requested_at": parse_utc("2025-01-01"),
        "export_format": export_format,
    }
    return {
        "config_json": config,
        "source_names": source_names,
        **request_fields,
        **flag_values,
    }


REQUESTS = [
    make_request(None),
    make_request(
        None, ["dogwood", "dogwood", None, "ASH", "cedar"], None, "show_stats"
    ),
    make_request(
        '{"universities": ["beech", null, 3, ["ash"], "beech"]}',
        ["ash", "all"],
        "all",
        "clean_first",
    ),
    make_request('{"universities": "ash"}', [], "CSV", "show_stats"),
    make_request(
        '{"universities": "[\\"ash\\"]"}', None, None, "show_stats", "no_scrape"
    ),
    make_request('{"universities": ["ash"]}', [None], "excel", "no_scrape"),
    make_request('{"universities": ["ash"]', ["ash"], "json"),
    make_request('["ash"]'),
]

PAGES = [
    {"page_id": page_id, "url": url, "html": html}
    for page_id, (url, html) in enumerate(
        [
            (
                "https://a.example/x?y#z",
                "<h1>Out</h1><nav><nav><a href=p>1</a></nav><a>2</a></nav><a href=/n>No</a>",
            ),
            (
                "HTTP://B.example:80",
                "<article><p><h3> First </h3><h1>x</h1></article><nav><a href='//[x'>Bad</a>",
            ),
            (
                "a.example/no-scheme",
                "<nav><a href='https://absolute.example/'>Away</a></nav>",
            ),
            (None, "<nav><a href=/x>Nowhere</a></nav>"),
            ("https://c.example", None),
        ]
    )
]

# For each table that allows duplicates, append a copy of its first rows.
EDGE_CASE_TABLES = {
    "site_sources": SOURCES,
    "listing_urls": LISTINGS,
    "page_captures": CAPTURES + CAPTURES[:4],
    "universities": UNIVERSITIES,
    "degree_courses": COURSES,
    "learning_modules": MODULES,
    "admission_requirements": REQUIREMENTS,
    "course_updates": UPDATES + UPDATES[:4],
    "university_records": RECORDS + RECORDS[:1],
    "area_rules": RULES,
    "run_requests": REQUESTS,
    "pages": PAGES,
}
