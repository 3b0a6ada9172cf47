"""Tests for column expressions against hand-computed expected values."""

import sys

from pyspark.sql import functions as F

from courseloom.functions import courses, fees, payloads, text, urls
from tests.support import evaluate_expression


def assert_evaluates_to(spark, expression, expected: dict) -> None:
    assert evaluate_expression(spark, expression, expected) == expected


def test_clean_text_only_normalises_whitespace(spark):
    expected = {
        None: "",
        "": "",
        " \t": "",
        "  a\t\n b ": "a b",
        "a\u200bb": "a\u200bb",
        "&amp; É": "&amp; É",
    }
    assert_evaluates_to(spark, text.clean_text, expected)


def test_whitespace_handling_matches_python_split(spark):
    characters = [chr(code_point) for code_point in range(0x3100)] + ["\ufeff"]
    texts = [
        f"{character}a{character}{character}b {character}c{character}d"
        for character in characters
    ]
    assert_evaluates_to(
        spark, text.clean_text, {value: " ".join(value.split()) for value in texts}
    )


def test_extract_number_returns_first_integer(spark):
    expected = {
        "in 3 years": 3,
        "€2,925": 2,
        "-5": 5,
        "007": 7,
        "1٢३": 123,
        "²½": None,
        "none": None,
        None: None,
    }
    boundary_cases = {
        str(2**63 - 1): 2**63 - 1,
        f"{2**63} or 1": None,
        "0" * 30 + "1": 1,
    }
    assert_evaluates_to(spark, text.extract_number, expected | boundary_cases)


def test_extract_number_supports_all_unicode_decimal_digits(spark):
    digits = filter(str.isdecimal, map(chr, range(sys.maxunicode + 1)))
    assert_evaluates_to(
        spark, text.extract_number, {digit: int(digit) for digit in digits}
    )


def test_extract_number_with_custom_pattern(spark):
    expected = {"B2, 90 points": 90, "B2, ٩٠ points": 90, "B2": None}
    assert_evaluates_to(
        spark, lambda value: text.extract_number(value, r"\d+(?= points)"), expected
    )


def test_custom_pattern_is_applied_before_digit_normalisation(spark):
    for pattern, number in {
        "[0-9]+": 7,
        "[٠-٩]+": 34,
        r"[\d]+": 34,
        r"(?<=\D)\d": 7,
    }.items():
        assert_evaluates_to(
            spark,
            lambda value: text.extract_number(value, pattern),
            {"٣٤ then 7": number},
        )


def test_trigrams_use_code_points(spark):
    expected = {"a😀 b": ["a😀 ", "😀 b"], "aaaa": ["aaa"], "ab": []}
    assert_evaluates_to(spark, lambda value: text.character_ngrams(value, 3), expected)


def test_resolve_url_matches_rfc_3986_examples(spark):
    expected = {
        "g:h": "g:h",
        "g": "http://a/b/c/g",
        "./g": "http://a/b/c/g",
        "g/": "http://a/b/c/g/",
        "/g": "http://a/g",
        "//g": "http://g",
        "?y": "http://a/b/c/d;p?y",
        "#s": "http://a/b/c/d;p?q#s",
        "g;x?y#s": "http://a/b/c/g;x?y#s",
        "": "http://a/b/c/d;p?q",
        ".": "http://a/b/c/",
        "..": "http://a/b/",
        "../../g": "http://a/g",
        "../../../../g": "http://a/g",
        "/./g": "http://a/g",
        "/../g": "http://a/g",
        "g.": "http://a/b/c/g.",
        "..g": "http://a/b/c/..g",
        "./g/.": "http://a/b/c/g/",
        "g;x=1/../y": "http://a/b/c/y",
        "g?y/../x": "http://a/b/c/g?y/../x",
        "g#s/../x": "http://a/b/c/g#s/../x",
    }
    assert_evaluates_to(
        spark,
        lambda href: urls.resolve_url(F.lit("http://a/b/c/d;p?q"), href),
        expected,
    )


def test_resolve_url_against_site_root(spark):
    root = "https://h.example"
    expected = {
        "": root,
        "?q=1": f"{root}?q=1",
        "#top": f"{root}#top",
        "../É %41": f"{root}/É %41",
        "/a//b/../[c": f"{root}/a//[c",
        "//cdn.example/a/../b": "https://cdn.example/b",
        "HTTP://O.example/a/../b": "HTTP://O.example/a/../b",
        "//[::1]:80/x": "https://[::1]:80/x",
        "//[open/x": None,
        "ftp://closed]/x": None,
        " \x01/a\tb\r\n c\xa0 ": f"{root}/ab c\xa0 ",
        " \n": root,
        " ht\ntps://o.example/../x": "https://o.example/../x",
        " mailto:\tx": " mailto:\tx",
        " /\n/[open/x": None,
        None: None,
    }
    assert_evaluates_to(
        spark, lambda href: urls.resolve_url(F.lit(root), href), expected
    )


def test_host_is_extracted_verbatim(spark):
    expected = {
        "https://A.example:80/x://y": "A.example:80",
        "a://b?c": "b",
        "a://#c": "",
        "a.example/x": None,
    }
    assert_evaluates_to(spark, urls.host_of, expected)


def test_classify_area_returns_first_matching_area(spark):
    def classify_with_both_taxonomies(name):
        return F.array(
            *(
                courses.classify_area(name, areas)
                for areas in (courses.GENERAL_AREAS, courses.SOCIAL_AREAS)
            )
        )

    expected = {
        "Health Economics": ["Medicine", "Economics"],
        "MSc Finance and Economics": ["Economics", "Economics"],
        "Flawed Data": ["Law", "Data Science"],
        "ﬁnance": ["Economics", "Finance"],
        "international relations": ["Other", "Politics"],
        "International  Relations": ["Other", "Other"],
        "": ["Other", "Other"],
    }
    assert_evaluates_to(spark, classify_with_both_taxonomies, expected)


def test_degree_abbreviations_match_as_case_sensitive_substrings(spark):
    expected = {
        "Executive MBA": {"level": "Bachelor's Degree", "years": 3},
        "MSc Biology BA": {"level": "Bachelor's Degree", "years": 3},
        "MATHEMATICS": {"level": "Master's Degree", "years": 1},
        "B.Sc. or msc": {"level": "Other", "years": 1},
    }
    assert_evaluates_to(spark, courses.level_from_name, expected)


def test_only_first_cycle_tag_maps_to_bachelors(spark):
    expected = {
        "first_cycle": {"level": "Bachelor's Degree", "years": 3},
        "search": {"level": "Master's Degree", "years": 2},
    }
    assert_evaluates_to(spark, courses.level_from_tag, expected)


def test_code_prefix_truncates_before_uppercasing(spark):
    expected = {
        "Meßtechnik": "U_MESS_",
        "ﬁnance": "U_FINA_",
        "😀 Art": "U_😀 A_",
        "": "U__",
    }
    assert_evaluates_to(
        spark, lambda name: courses.code_prefix(F.lit("U"), name, 3), expected
    )


def test_code_suffix_avoids_field_boundary_collisions(spark):
    def build_suffix(delimited):
        return courses.code_suffix(
            F.substring_index(delimited, "|", 1), F.substring_index(delimited, "|", -1)
        )

    suffixes = evaluate_expression(
        spark, build_suffix, ["ab|c", "a|bc", "abc|", '","|', '|","']
    )
    assert len(set(suffixes.values())) == len(suffixes)
    assert all(value.isascii() and value.isalnum() for value in suffixes.values())


def test_amount_parsing_infers_separator_type_from_digit_count(spark):
    expected = {
        "4.380 €": [4380.0],
        "$6,080.50": [6080.5],
        "1.234.567,8 or -9": [1234567.8, 9.0],
        "1,2345": [1.0, 2345.0],
        "1.50.25": [1.5, 25.0],
        "free, or ٩": [],
        None: [],
    }
    assert_evaluates_to(spark, fees.amounts_in, expected)


def test_currency_is_detected_from_first_symbol(spark):
    assert_evaluates_to(
        spark,
        fees.currency_of,
        {"9 £ or €10": "GBP", "US$ 5": "USD", "10 EUR": None, None: None},
    )


def test_is_json_object_validates_entire_string(spark):
    valid_inputs = ["{}", ' \n{"a": [1, {"b": null}]}\t', '{"a": "}],"}']
    invalid_inputs = [
        None,
        "",
        "[{}]",
        "null",
        "{}{}",
        "{},{}",
        "{}]",
        '{},"x"]',
        "{} x",
    ]
    invalid_inputs += ['{"a": 1,}', "{'a': 1}", '{"a": NaN}']
    assert_evaluates_to(
        spark,
        payloads.is_json_object,
        dict.fromkeys(valid_inputs, True) | dict.fromkeys(invalid_inputs, False),
    )
