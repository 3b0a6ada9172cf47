"""Derive a course's subject area, level and stable code from its name and listing."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maps subject areas, in order of precedence, to their keywords.
AreaKeywords = Mapping[str, Sequence[str]]

OTHER = "Other"
BACHELOR = "Bachelor's Degree"
MASTER = "Master's Degree"

# Subject areas for general universities.
GENERAL_AREAS: AreaKeywords = {
    "Engineering": ("Engineering", "Computer", "Electronic", "Mechanical"),
    "Medicine": ("Medicine", "Medical", "Health", "Pharmaceutical"),
    "Economics": ("Economics", "Business", "Finance", "Management"),
    "Sciences": ("Physics", "Chemistry", "Biology", "Mathematics"),
    "Humanities": ("History", "Philosophy", "Literature", "Languages"),
    "Law": ("Law", "Legal", "Juridical"),
}

# Subject areas for social-science schools.
SOCIAL_AREAS: AreaKeywords = {
    "Economics": ("Economics", "Econometrics", "Economic"),
    "Finance": ("Finance", "Accounting", "Actuarial"),
    "Politics": ("Politics", "Government", "International Relations"),
    "Social Sciences": ("Sociology", "Anthropology", "Social"),
    "Management": ("Management", "Business"),
    "Data Science": ("Data", "Statistics"),
    "Law": ("Law", "Legal"),
}

# Degree abbreviations that identify the level. Matched as case-sensitive substrings, even inside words.
BACHELOR_AWARDS = ("BSc", "BA")
MASTER_AWARDS = ("MSc", "MA")

# Use 128 bits of the digest, so the collision risk is negligible even with trillions of courses.
CODE_SUFFIX_LENGTH = 32


def contains_any(text: Column, substrings: Sequence[str]) -> Column:
    return reduce(or_, map(text.contains, substrings), F.lit(False))


def classify_area(name: Column, areas: AreaKeywords) -> Column:
    """Return the first of `areas` with a keyword anywhere in the name (case-insensitive), or "Other"."""
    upper_name = F.upper(name)
    matches = (
        F.when(
            contains_any(upper_name, [keyword.upper() for keyword in keywords]), area
        )
        for area, keywords in areas.items()
    )
    return F.coalesce(*matches, F.lit(OTHER))


def is_unclassified(name: Column) -> Column:
    """Check whether the name matches no keyword in either built-in area mapping."""
    keywords = {
        word.upper()
        for areas in (GENERAL_AREAS, SOCIAL_AREAS)
        for words in areas.values()
        for word in words
    }
    return ~contains_any(F.upper(name), sorted(keywords))


def is_undecided(area: Column) -> Column:
    """Check whether the area is null or "Other", meaning no editor has assigned one yet."""
    return area.isNull() | (area == OTHER)


def _level_struct(level: str, years: int) -> Column:
    return F.struct(
        F.lit(level).alias("level"), F.lit(years).cast("bigint").alias("years")
    )


def level_from_tag(tag: Column) -> Column:
    """Derive a struct of `level` and `years` from the listing tag."""
    return F.when(tag == "first_cycle", _level_struct(BACHELOR, 3)).otherwise(
        _level_struct(MASTER, 2)
    )


def level_from_name(name: Column) -> Column:
    """Derive a struct of `level` and `years` from the degree abbreviation in the course name."""
    return (
        F.when(contains_any(name, BACHELOR_AWARDS), _level_struct(BACHELOR, 3))
        .when(contains_any(name, MASTER_AWARDS), _level_struct(MASTER, 1))
        .otherwise(_level_struct(OTHER, 1))
    )


def code_prefix(university_id: Column, name: Column, length: Column | int) -> Column:
    """Build the human-readable prefix of a course code, e.g. "UABC_ECO_"."""
    return F.concat(
        university_id, F.lit("_"), F.upper(F.substring(name, 1, length)), F.lit("_")
    )


def code_suffix(*key_cols: Column | str) -> Column:
    """Hash the key columns into a unique code suffix. It depends only on the key, so reruns match existing rows."""
    return F.substring(
        F.sha2(F.to_json(F.array(*key_cols)), 256), 1, CODE_SUFFIX_LENGTH
    )
