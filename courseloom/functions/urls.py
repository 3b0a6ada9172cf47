"""Parse and resolve URLs without encoding, decoding or changing case."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_SCHEME = r"[A-Za-z][A-Za-z0-9+.\-]*+:"
_ORIGIN = rf"(?:{_SCHEME})?+(?://[^/?#]*+)?+"
_ORIGIN_PATH_REST = rf"(?s)^({_ORIGIN})([^?#]*+)(.*)"
_HOST_TEXT = r"[^/?#\[\]]"
_UNMATCHED_BRACKET = rf"^(?:{_SCHEME})?//(?:{_HOST_TEXT}++|\[{_HOST_TEXT}*+\])*+[\[\]]"


def host_of(url: Column) -> Column:
    """Extract the text between the first "://" and the path, query or fragment, or null if there is no "://"."""
    return F.when(url.contains("://"), F.regexp_extract(url, "://([^/?#]*)", 1))


def site_root(url: Column) -> Column:
    """Return the scheme and authority of an absolute URL, or null for any other input."""
    return F.regexp_substr(url, F.lit(f"^{_SCHEME}//[^/?#]*"))


def strip_fragment(url: Column | str) -> Column:
    return F.substring_index(url, "#", 1)


def is_http_url(url: Column) -> Column:
    return url.startswith("http://") | url.startswith("https://")


def _clean_href(href: Column) -> Column:
    """Strip leading spaces and control characters, and all tabs and line breaks, as browsers do."""
    return F.regexp_replace(href, r"^[\x00-\x20]++|[\t\r\n]", "")


def is_unresolvable(href: Column) -> Column:
    """Check whether the href's host contains an unmatched square bracket."""
    return (href.contains("[") | href.contains("]")) & _clean_href(href).rlike(
        _UNMATCHED_BRACKET
    )


def resolve_url(base: Column, raw_href: Column) -> Column:
    """Resolve an href against `base` per RFC 3986, returning an absolute URL or null if it is unresolvable.

    An href with the same scheme as the base is only cleaned (see `_clean_href`), and one with a different
    scheme is returned as is. An empty href returns the base unchanged.
    """
    # A single-element transform evaluates its input only once, however often the lambda references it.
    resolved = F.transform(
        F.array(_clean_href(raw_href)), lambda href: _resolve(base, href, raw_href)
    )[0]
    return F.when(~is_unresolvable(raw_href), resolved)


def _resolve(base: Column, href: Column, raw_href: Column) -> Column:
    scheme = F.regexp_extract(base, f"^{_SCHEME}", 0)
    absolute = F.when(
        (href != raw_href) & F.lower(href).startswith(F.lower(scheme)), href
    ).otherwise(raw_href)
    origin = F.regexp_extract(base, f"^{_ORIGIN}", 0)
    directory = F.coalesce(
        F.regexp_substr(base, F.lit(f"^{_ORIGIN}[^?#]*/")), F.concat(origin, F.lit("/"))
    )
    base_prefix = (
        F.when(href.startswith("//"), scheme)
        .when(href.startswith("/"), origin)
        .otherwise(directory)
    )
    joined = F.concat(base_prefix, href)
    may_have_dot_segments = F.concat_ws("/", base, href).contains("/.")
    return (
        F.when(href.contains(":") & href.rlike(f"^{_SCHEME}"), absolute)
        .when(href == "", base)
        .when(href.startswith("#"), F.concat(strip_fragment(base), href))
        .when(
            href.startswith("?"),
            F.concat(F.substring_index(strip_fragment(base), "?", 1), href),
        )
        .when(
            may_have_dot_segments, F.transform(F.array(joined), _remove_dot_segments)[0]
        )
        .otherwise(joined)
    )


def _remove_dot_segments(url: Column) -> Column:
    origin, path, suffix = (
        F.regexp_extract(url, _ORIGIN_PATH_REST, group) for group in (1, 2, 3)
    )
    # A trailing "." or ".." refers to a directory, so the result keeps a trailing slash.
    segments = F.regexp_extract_all(
        F.regexp_replace(path, r"/\.\.?\z", "$0/"), F.lit("/[^/]*"), 0
    )

    def apply_segment(acc: Column, segment: Column) -> Column:
        return (
            F.when(segment == "/.", acc)
            .when(segment == "/..", F.regexp_replace(acc, r"/[^/]*+\z", ""))
            .otherwise(F.concat(acc, segment))
        )

    return F.concat(
        origin,
        F.aggregate(segments, F.substring_index(path, "/", 1), apply_segment),
        suffix,
    )
