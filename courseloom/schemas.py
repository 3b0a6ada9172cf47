"""Explicit schemas for the catalogue and its input tables. Schema inference is never used."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
FLAG = BooleanType()
TIME = TimestampType()


def struct_of(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


@dataclass(frozen=True, eq=False)
class CatalogueTable:
    """Definition of one of the four catalogue tables, including the constraints that Parquet cannot enforce."""

    name: str
    export_name: str
    schema: StructType
    not_null: tuple[str, ...] = ()
    foreign_keys: Mapping[str, "CatalogueTable"] = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def key(self) -> str:
        return self.columns[0]

    @property
    def required(self) -> tuple[str, ...]:
        return (self.key, *self.not_null)


UNIVERSITY_FIELDS = {
    "university_id": TEXT,
    "university_name": TEXT,
    "university_city": TEXT,
    "university_region": TEXT,
    "university_website": TEXT,
    "university_email": TEXT,
    "university_phone": TEXT,
    "university_ranking_national": LONG,
    "university_ranking_world": LONG,
}

COURSE_FIELDS = {
    "degree_course_code": TEXT,
    "degree_course_name": TEXT,
    "degree_course_language": TEXT,
    "degree_course_period_years": LONG,
    "degree_course_type": TEXT,
    "programme_access": TEXT,
    "academic_year": TEXT,
    "course_area": TEXT,
    "remote_mode": TEXT,
    "tuition_fees": TEXT,
    "website_university": TEXT,
    "website_course": TEXT,
    "university_id": TEXT,
}

# Non-key course columns: every field except the course code.
COURSE_DETAILS = list(COURSE_FIELDS)[1:]

# Course fields that are set once per source and apply to all of its courses.
SOURCE_WIDE_FIELDS = [
    "degree_course_language",
    "programme_access",
    "academic_year",
    "remote_mode",
    "tuition_fees",
]

UNIVERSITIES = CatalogueTable(
    name="universities",
    export_name="universities",
    schema=struct_of(**UNIVERSITY_FIELDS, last_updated=TIME),
    not_null=("university_name",),
)

COURSES = CatalogueTable(
    name="degree_courses",
    export_name="courses",
    schema=struct_of(**COURSE_FIELDS, last_updated=TIME),
    not_null=("degree_course_name",),
    foreign_keys={"university_id": UNIVERSITIES},
)

MODULES = CatalogueTable(
    name="learning_modules",
    export_name="modules",
    schema=struct_of(
        learning_code=TEXT,
        learning_ssd=TEXT,
        learning_cfu=LONG,
        learning_hour=LONG,
        learning_language=TEXT,
        learning_ref=TEXT,
        degree_course_code=TEXT,
        university_id=TEXT,
        semester=TEXT,
    ),
    foreign_keys={"degree_course_code": COURSES, "university_id": UNIVERSITIES},
)

REQUIREMENTS = CatalogueTable(
    name="admission_requirements",
    export_name="requirements",
    schema=struct_of(
        requirement_id=TEXT,
        requirement_type=TEXT,
        requirement_description=TEXT,
        is_mandatory=FLAG,
        degree_course_code=TEXT,
    ),
    foreign_keys={"degree_course_code": COURSES},
)

CATALOGUE = (UNIVERSITIES, COURSES, MODULES, REQUIREMENTS)

SCHEMAS = {
    **{table.name: table.schema for table in CATALOGUE},
    "site_sources": struct_of(
        source_name=TEXT,
        layout=TEXT,
        enabled=FLAG,
        rule_set=TEXT,
        **UNIVERSITY_FIELDS,
        **dict.fromkeys(SOURCE_WIDE_FIELDS, TEXT),
    ),
    "listing_urls": struct_of(source_name=TEXT, url=TEXT, tag=TEXT),
    "page_captures": struct_of(
        capture_id=LONG,
        url=TEXT,
        fetched_at=TIME,
        fetch_mode=TEXT,
        status=INT,
        elapsed_ms=INT,
        html=TEXT,
    ),
    "pages": struct_of(page_id=LONG, url=TEXT, html=TEXT),
    "course_updates": struct_of(
        update_id=LONG, batch_id=LONG, saved_at=TIME, **COURSE_FIELDS
    ),
    "university_records": struct_of(record_id=LONG, received_at=TIME, payload=TEXT),
    "area_rules": struct_of(rule_set=TEXT, priority=INT, label=TEXT, keyword=TEXT),
    "run_requests": struct_of(
        request_id=LONG,
        requested_at=TIME,
        config_json=TEXT,
        source_names=ArrayType(TEXT),
        export_format=TEXT,
        no_scrape=FLAG,
        show_stats=FLAG,
        clean_first=FLAG,
    ),
}
