"""Parse HTML into arrays of elements and text nodes that Spark expressions can query.

Matching start tags to end tags requires a stack, so this step runs in Python over Arrow batches.
Selection, cleaning and all other processing run in Spark (see `selectors`).

Malformed markup never raises. An end tag closes the nearest open tag of the same name, along with
any unclosed tags inside it. Unmatched end tags are ignored, and remaining open tags are closed at
the end of the page.
"""

import html
import re
import sys
from collections.abc import Callable, Collection, Iterator, Sequence
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import ArrayType, StringType, StructType

from courseloom.session import apply_missing_settings

# Pickle this module by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_TAG_BODY = rb"""(?:[^>=]++|=\s*+"[^"]*+"?|=\s*+'[^']*+'?|=)*+"""
_NOT_A_PLAIN_TAG = re.compile(
    rb"""<(?:
          (?i:(script|style))(?=[\s/>]) BODY > .*? (?:</(?i:\1)(?=[\s/>])[^>]*+>?|\Z)
        | (?! /?[A-Za-z][^<>=]*+(?:="[^"<]*+"[^<>=]*+)*+> )
          (?: (?P<tag> /?[A-Za-z] BODY > )    # a tag that may have a "<" inside
            | !--(?:-?>|.*?(?:--!?>|\Z))      # a comment
            | /?[A-Za-z].*                    # a tag that the end of the page cut off
            | [!?/][^>]*+>?                   # a declaration or a nameless end tag
            | (?P<stray>)                     # a "<" that is just text
          )
    )""".replace(b"BODY", _TAG_BODY),
    re.DOTALL | re.VERBOSE,
)
_TAG_AND_TEXT = re.compile(rb"(/?)([^\s/>=]*+)(%s)>?(.*)" % _TAG_BODY, re.DOTALL)
_ATTRIBUTE = re.compile(rb"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
# In attribute values, an entity name without a semicolon is usually a query parameter, e.g. "?a=1&region=2".
_VALUE_ENTITY = re.compile(
    r"&(?:#[A-Za-z0-9]{1,32};?|[A-Za-z0-9]{1,32};|(?:amp|lt|gt|quot|nbsp)(?![A-Za-z0-9=]))"
)
_TEXT_ENTITY = re.compile(r"&#?[A-Za-z0-9]{1,32};?")

# HTML void elements have no content and no end tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# Synthetic root tag that cannot collide with a real one. Its end tag closes any tags the page left open.
_PAGE_TAG = "#page"

_POSITION_FIELDS = ("pos", "end_pos", "depth", "first_text", "text_count")
_LEVELS_PER_PASS = 6

# Parsing uses many times the input size in memory, so both the batch size and the token cache are capped in bytes.
_MAX_BATCH_BYTES = 1 << 20
_REMEMBERED_TOKENS = 16_384
_LONGEST_REMEMBERED = 256

# A worker holds the previous batch while reading the next, and Spark defaults to up to 64 MB per batch.
_BATCH_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}


def _normalize_markup(markup: re.Match) -> bytes:
    """Rewrite markup so that every "<" starts a tag. Markup with no text or elements becomes "<>"."""
    if markup["tag"]:
        return b"<" + markup["tag"].replace(b"<", b"&lt;")
    return b"<>" if markup["stray"] is None else b"&lt;"


def _decode(text: bytes, entity_pattern: re.Pattern) -> str:
    decoded = text.decode(errors="replace")
    return (
        entity_pattern.sub(lambda match: html.unescape(match[0]), decoded)
        if "&" in decoded
        else decoded
    )


def _read_token(
    token: bytes, tags: Collection[str] | None, attributes: Sequence[bytes]
) -> tuple:
    """Parse a tag and its trailing text into (depth delta, starts a selected element, text, tag, *attributes)."""
    slash, name, body, text = _TAG_AND_TEXT.match(token).groups()
    tag = name.lower().decode(errors="replace")
    depth_delta = 0 if not tag or tag in _VOID_TAGS else -1 if slash else 1
    is_selected = (
        not slash and tag not in ("", _PAGE_TAG) and (tags is None or tag in tags)
    )
    values = {}
    for attribute, *value_groups in _ATTRIBUTE.findall(body) if is_selected else ():
        values.setdefault(
            attribute.lower(), _decode(b"".join(value_groups), _VALUE_ENTITY)
        )
    return (
        depth_delta,
        is_selected,
        _decode(text, _TEXT_ENTITY) or None,
        tag,
        *map(values.get, attributes),
    )


def _pair_tags(codes: np.ndarray) -> np.ndarray:
    """Return the index at which each start tag is closed. Codes are positive for start tags, negative for end tags."""
    end_indices = np.arange(len(codes))
    indices = np.flatnonzero(codes)
    # Fast path: most start and end tags are adjacent once their children are removed, so they need no stack.
    for _ in range(_LEVELS_PER_PASS):
        remaining = codes[indices]
        starts = np.flatnonzero(
            (remaining[:-1] > 0) & (remaining[:-1] == -remaining[1:])
        )
        end_indices[indices[starts]] = indices[starts + 1]
        indices = np.delete(indices, np.append(starts, starts + 1))

    open_tags = []
    open_counts = [0] * (abs(codes).max() + 1)
    for index, code in zip(indices.tolist(), codes[indices].tolist()):
        if code > 0:
            open_tags.append((index, code))
            open_counts[code] += 1
        elif open_counts[-code]:
            closed_code = 0
            while closed_code != -code:
                start, closed_code = open_tags.pop()
                end_indices[start] = index
                open_counts[closed_code] -= 1
    return end_indices


def _parse(
    pages: pa.Array, read_token: Callable, element_type: pa.StructType
) -> tuple[pa.Array, pa.Array]:
    """Parse pages into `texts` and `elements`. Markup is repetitive, so each distinct token is parsed once."""
    page_template = f"{_PAGE_TAG}>%s</{_PAGE_TAG}>".encode()
    normalized = [
        page_template % _NOT_A_PLAIN_TAG.sub(_normalize_markup, page)
        for page in pages.to_pylist()
    ]
    page_tokens = pc.split_pattern(pa.array(normalized), "<")
    tokens = page_tokens.values.dictionary_encode()
    ids = tokens.indices.to_numpy()
    page_offsets = page_tokens.offsets.to_numpy()

    depth_deltas, is_selected, *string_columns = zip(
        *map(read_token, tokens.dictionary.to_pylist())
    )
    text, tag, *values = (pa.array(column, pa.string()) for column in string_columns)
    codes = np.array(depth_deltas) * (tag.dictionary_encode().indices.to_numpy() + 1)
    is_element = np.array(is_selected)[ids]
    has_text = np.array(text.is_valid())[ids]

    starts = np.flatnonzero(is_element)
    ends = _pair_tags(codes[ids])[starts]
    element_offsets, text_offsets = (
        np.append(0, np.cumsum(mask)) for mask in (is_element, has_text)
    )
    page_starts = np.repeat(page_offsets[:-1], np.diff(element_offsets[page_offsets]))
    positions = {
        "pos": element_offsets[starts + 1] - element_offsets[page_starts],
        "end_pos": element_offsets[ends + 1] - element_offsets[page_starts],
        "depth": element_offsets[starts] - np.searchsorted(np.sort(ends), starts),
        "first_text": text_offsets[starts] - text_offsets[page_starts] + 1,
        "text_count": text_offsets[ends] - text_offsets[starts],
    }
    fields = [pa.array(positions[name], pa.int32()) for name in _POSITION_FIELDS]
    fields += [column.take(ids[starts]) for column in (tag, *values)]
    return (
        pa.ListArray.from_arrays(text_offsets[page_offsets], text.take(ids[has_text])),
        pa.ListArray.from_arrays(
            element_offsets[page_offsets],
            pa.StructArray.from_arrays(fields, type=element_type),
        ),
    )


def _split_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Split a batch into chunks of at most _MAX_BATCH_BYTES of HTML. An oversized page gets its own chunk."""
    byte_offsets = np.append(
        0, np.cumsum(pc.binary_length(batch["html"]).fill_null(0).to_numpy())
    )
    start = 0
    while start < batch.num_rows:
        end = max(
            start + 1,
            np.searchsorted(
                byte_offsets, byte_offsets[start] + _MAX_BATCH_BYTES, "right"
            )
            - 1,
        )
        yield batch.slice(start, end - start)
        start = end


def _parse_batches(
    read_token: Callable, element_type: pa.StructType, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    read_cached = lru_cache(_REMEMBERED_TOKENS)(read_token)

    def read(token: bytes) -> tuple:
        return (
            read_cached(token)
            if len(token) <= _LONGEST_REMEMBERED
            else read_token(token)
        )

    for batch in batches:
        for chunk in _split_batch(batch):
            encoded = chunk["html"].fill_null(b"").dictionary_encode()
            texts, elements = (
                array.take(encoded.indices)
                for array in _parse(encoded.dictionary, read, element_type)
            )
            yield chunk.append_column("texts", texts).append_column(
                "elements", elements
            ).drop_columns("html")
        # Arrow's allocator retains freed memory, and workers are reused across batches and tasks.
        pa.default_memory_pool().release_unused()


def attribute_field(attribute: str) -> str:
    """Return the name of the element field for an attribute. The field is null if the attribute is missing."""
    return f"attr_{attribute}"


def parse_pages(
    pages: DataFrame,
    tags: Collection[str] | None = None,
    attributes: Sequence[str] = ("class", "href"),
) -> DataFrame:
    """Replace the `html` column with `texts` and `elements`, without a shuffle. Null pages are treated as empty.

    `texts` contains the decoded text nodes. `elements` contains the elements matching the lowercase
    `tags` (all elements if None) in document order:

        pos                      1-based position in the array
        end_pos                  position of the last descendant, or `pos` if there is none
        depth                    number of ancestors in the array
        first_text, text_count   slice of `texts` inside the element
        tag, attr_NAME           lowercase tag name and the decoded value of each of `attributes`

    Text is returned once per page rather than once per element, so output size is linear in page
    size regardless of nesting depth. Spark cannot prune columns through Python, so select the
    required columns first.

    Sets the session's Arrow batch size limit to 4 MB unless one is already configured.
    Larger pages are still processed whole.
    """
    apply_missing_settings(pages.sparkSession, _BATCH_SETTINGS)
    passthrough_fields = [field for field in pages.schema if field.name != "html"]
    element_type = pa.struct(
        [(name, pa.int32()) for name in _POSITION_FIELDS]
        + [(name, pa.string()) for name in ("tag", *map(attribute_field, attributes))]
    )
    read_token = partial(
        _read_token, tags=tags, attributes=list(map(str.encode, attributes))
    )
    parse = partial(_parse_batches, read_token, element_type)

    binary_pages = pages.select(
        *(field.name for field in passthrough_fields), F.col("html").cast("binary")
    )
    schema = StructType(passthrough_fields).add("texts", ArrayType(StringType()))
    return binary_pages.mapInArrow(
        parse, schema.add("elements", from_arrow_type(pa.list_(element_type)))
    )
