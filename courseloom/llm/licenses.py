"""Licence detection with a positional index of rare words, using only built-in Spark functions.

A first pass computes the document frequency of each template word. Each template is then indexed by the word in
its key phrases with the highest IDF. Documents are looked up by these rare words only, which loses no matches
because key phrases are required. Each hit gives a candidate start position, where the template's postings are
intersected with the document's words by relative position and its key phrases are verified.

The index is a literal whose size depends only on the templates. The scan is one expression per row, with no shuffle.
"""

import json
import math
from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courseloom.llm.frames import select_texts
from courseloom.llm.license_templates import LICENSE_NAMES, NOTICES, WORD, Template

_TEMPLATES_SCHEMA = """array<struct<
    label string, is_base boolean, strength double, slack int,
    postings array<struct<word string, offset int, weight double>>,
    key_phrases array<struct<offset int, words array<string>>>
>>"""
# Allow one extra position of tolerance (slack) per this many template words.
_WORDS_PER_SLACK = 8
# Templates shorter than this are weaker evidence, so their scores are scaled down proportionally.
_CONCLUSIVE_WORDS = 8


def scan_licenses(
    docs: DataFrame,
    base: Sequence[Template] = LICENSE_NAMES,
    notices: Sequence[Template] = NOTICES,
    min_coverage: float = 0.6,
) -> DataFrame:
    """Match licence templates against the full text of each document.

    A match requires all key phrases, and matched words covering at least `min_coverage` of the template's total IDF.
    Returns `doc_id`, `n_words`, all `matches` (`label`, zero-based word offset `start`, `score`, `is_base`), their
    distinct comma-separated `labels`, and the highest `score` for each row. Matches of the `base` templates are
    also summarised as `n_base`, `base_labels`, `first_word` (minimum start) and `last_word` (maximum start).

    Texts with no match, including null and empty ones, get empty labels, null start positions and score 0.
    Keeps duplicates and ignores other columns. Empty input returns no rows.
    """
    lower_text = F.translate("text", ascii_uppercase, ascii_lowercase)
    words_df = select_texts(docs).select(
        "doc_id", F.regexp_extract_all(lower_text, F.lit(WORD), 0).alias("words")
    )
    templates = [*base, *notices]
    idf = _compute_idf(
        words_df, sorted({word for template in templates for word in template.words})
    )

    compiled = [
        _compile_template(template, idf, is_base=i < len(base))
        for i, template in enumerate(templates)
    ]
    matches_expr = _find_matches(
        F.col("words"), _rare_word_index(templates, idf), compiled, min_coverage
    )
    matches_df = words_df.select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        matches_expr.alias("matches"),
    )

    matches = F.col("matches")
    base_matches = F.filter(matches, lambda match: match["is_base"])
    return matches_df.select(
        "doc_id",
        "n_words",
        F.size(base_matches).cast("long").alias("n_base"),
        F.array_min(base_matches["start"]).cast("long").alias("first_word"),
        F.array_max(base_matches["start"]).cast("long").alias("last_word"),
        _labels(base_matches).alias("base_labels"),
        _labels(matches).alias("labels"),
        F.coalesce(F.array_max(matches["score"]), F.lit(0.0)).alias("score"),
        matches,
    )


def _compute_idf(words_df: DataFrame, vocabulary: list[str]) -> dict[str, float]:
    """Compute the IDF of each vocabulary word. An empty-string sentinel counts the total number of documents."""
    doc_terms = F.array_append(
        F.array_intersect("words", _json_literal(vocabulary, "array<string>")), ""
    )
    doc_freqs = dict(
        words_df.select(F.explode_outer(doc_terms).alias("word"))
        .groupBy("word")
        .count()
        .collect()
    )
    return {
        word: 1 + math.log((1 + doc_freqs.get("", 0)) / (1 + doc_freqs.get(word, 0)))
        for word in vocabulary
    }


def _compile_template(template: Template, idf: dict[str, float], is_base: bool) -> dict:
    words = template.words
    total_idf = sum(idf[word] for word in words)
    return {
        "label": template.label,
        "is_base": is_base,
        "strength": min(1.0, len(words) / _CONCLUSIVE_WORDS),
        "slack": len(words) // _WORDS_PER_SLACK,
        "postings": [
            {"word": word, "offset": pos, "weight": idf[word] / total_idf}
            for pos, word in enumerate(words)
        ],
        "key_phrases": [
            {"offset": offset, "words": phrase}
            for offset, phrase in template.key_phrases
        ],
    }


def _rare_word_index(
    templates: list[Template], idf: dict[str, float]
) -> dict[str, list[dict]]:
    """Build an inverted index from each template's rarest key phrase word to its template `number` and `offset`."""
    index = {}
    for template_id, template in enumerate(templates):
        required = [
            (word, pos)
            for offset, phrase in template.key_phrases
            for pos, word in enumerate(phrase, offset)
        ]
        word, offset = max(required, key=lambda posting: idf[posting[0]])
        index.setdefault(word, []).append({"number": template_id, "offset": offset})
    return index


def _find_matches(
    words: Column,
    index: dict[str, list[dict]],
    compiled: list[dict],
    min_coverage: float,
) -> Column:
    """Look up a document's rare words in the index and verify each candidate template at its implied start."""
    postings = _json_literal(
        index, "map<string, array<struct<number int, offset int>>>"
    )
    templates = _json_literal(compiled, _TEMPLATES_SCHEMA)

    def find_matches_at(pos: Column) -> Column:
        def verify_candidate(posting: Column) -> Column:
            # Transform a one-element array so the template lookup is evaluated once instead of per reference.
            candidate = F.array(templates[posting["number"]])
            start = pos - posting["offset"]
            return F.transform(
                candidate,
                lambda template: _match_template(words, template, start, min_coverage),
            )

        return F.array_compact(
            F.flatten(F.transform(postings[words[pos]], verify_candidate))
        )

    hit_positions = F.filter(
        F.sequence(F.lit(0), F.size(words)), lambda pos: F.get(words, pos).isin(*index)
    )
    return F.flatten(F.transform(hit_positions, find_matches_at))


def _match_template(
    words: Column, template: Column, start: Column, min_coverage: float
) -> Column:
    """Return a match struct if the template matches at `start`, otherwise null."""

    def get_positions_near(offset: Column) -> Column:
        return F.sequence(
            start + offset - template["slack"], start + offset + template["slack"]
        )

    def contains_phrase(phrase: Column) -> Column:
        def matches_at(pos: Column) -> Column:
            return F.when(
                pos >= 0,
                F.slice(words, pos + 1, F.size(phrase["words"])) == phrase["words"],
            )

        return F.exists(get_positions_near(phrase["offset"]), matches_at)

    def add_matched_weight(acc: Column, posting: Column) -> Column:
        is_matched = F.exists(
            get_positions_near(posting["offset"]),
            lambda pos: F.get(words, pos) == posting["word"],
        )
        return acc + F.when(is_matched, posting["weight"]).otherwise(0.0)

    def build_match(coverage: Column) -> Column:
        fields = {
            "label": template["label"],
            "start": F.greatest(start, F.lit(0)),
            "score": F.round(coverage * template["strength"], 6),
            "is_base": template["is_base"],
        }
        meets_threshold = F.round(coverage, 6) >= min_coverage
        return F.when(
            meets_threshold,
            F.struct(*(value.alias(name) for name, value in fields.items())),
        )

    has_key_phrases = F.forall(template["key_phrases"], contains_phrase)
    return F.when(
        has_key_phrases,
        F.aggregate(template["postings"], F.lit(0.0), add_matched_weight, build_match),
    )


def _labels(matches: Column) -> Column:
    return F.array_join(F.sort_array(F.array_distinct(matches["label"])), ",")


def _json_literal(value: list | dict, schema: str) -> Column:
    return F.from_json(F.lit(json.dumps(value)), schema)
