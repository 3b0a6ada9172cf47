"""Clean and parse free text from web pages."""

import re
import sys
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode whitespace and the four separator control characters, for use inside a regex character class.
# Java's \s only matches ASCII whitespace.
WHITE_SPACE = r"\p{IsWhite_Space}\x1c-\x1f"

# Matches a non-ASCII digit, or a code point that is unassigned in the JVM's Unicode version.
_NON_ASCII_DIGIT = r"[[^\x00-\x7f]&&[\p{Nd}\p{Cn}]]"


def clean_text(text: Column | str) -> Column:
    """Collapse consecutive whitespace to a single space and trim. Null becomes an empty string."""
    return F.coalesce(
        F.trim(F.regexp_replace(text, f"[{WHITE_SPACE}]+", " ")), F.lit("")
    )


def is_blank(text: Column) -> Column:
    """Check whether the text is empty or only whitespace. Null input returns null."""
    return ~text.rlike(f"[^{WHITE_SPACE}]")


def name_key(name: Column | str) -> Column:
    """Normalise a name's case and whitespace for use as a comparison key."""
    return F.upper(clean_text(name))


def words(text: Column | str, min_length: int = 1) -> Column:
    """Extract sequences of letters and combining marks that are at least `min_length` code points long."""
    return F.regexp_extract_all(text, F.lit(rf"[\p{{L}}\p{{M}}]{{{min_length},}}+"), 0)


def character_ngrams(text: Column | str, size: int) -> Column:
    """Return the distinct character n-grams of `size` code points."""
    return F.array_distinct(
        F.regexp_extract_all(text, F.lit(rf"(?s)(?=(.{{{size}}}))."), 1)
    )


@cache
def _non_ascii_digit_mapping() -> tuple[str, str]:
    """Return all non-ASCII decimal digits and their ASCII equivalents."""
    digits = "".join(filter(str.isdecimal, map(chr, range(128, sys.maxunicode + 1))))
    return digits, "".join(str(int(digit)) for digit in digits)


def extract_number(text: Column, pattern: str = r"\d+") -> Column:
    """Extract the first match of `pattern` as an integer, or null if there is no match or it overflows 64 bits.

    The pattern runs on the unmodified text. `\\d` matches all Unicode digits, including those the JVM doesn't support.
    """
    digits, ascii_digits = _non_ascii_digit_mapping()
    ranges = "".join(
        f"{zero}-{nine}" for zero, nine in zip(digits[::10], digits[9::10])
    )
    any_digit = rf"[0-9[[^\x00-\x7f]&&[{ranges}]]]"
    char_classes = {r"\d": any_digit, r"\D": f"[^{any_digit}]"}
    unicode_pattern = re.sub(
        r"\\.", lambda escape: char_classes.get(escape[0], escape[0]), pattern
    )
    converted = F.translate(
        F.regexp_extract(text, unicode_pattern, 0), digits, ascii_digits
    )
    # The Unicode pattern is several times slower, so only use it for the few rows that need it.
    has_non_ascii_digit = (F.octet_length(text) > F.length(text)) & text.rlike(
        _NON_ASCII_DIGIT
    )
    return (
        F.when(has_non_ascii_digit, converted)
        .otherwise(F.regexp_substr(text, F.lit(pattern)))
        .try_cast("bigint")
    )
