"""Score text for abusive language using lexicon matches and their context.

A word matches if it is a lexicon term or a misspelling of one. Each match is then weighted by its context:
lower if it is quoted or in reported speech, higher if it is directed at someone.
"""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from courseloom.llm.batches import WordCache, lengths_to_offsets
from courseloom.llm.fuzzy_trie import FuzzyTrie
from courseloom.llm.text_tokens import QUOTE_MARKS, token_isin, tokenize_batch

# Minimum word lengths for matching at edit distance 1 and 2, respectively.
FUZZY_MATCH_LENGTHS = (5, 9)
EDIT_FACTOR = 0.75

CUE_WINDOW = 4
QUOTE_WINDOW = 24
QUOTED_FACTOR = 0.2
REPORTED_FACTOR = 0.4
ADDRESSED_FACTOR = 1.5

# Cue words for reported speech or mentions of a term, and for direct address, in English, German, French and Spanish.
REPORTING_WORDS = """
    said says wrote called quote quoted reported word words term slur insult
    sagte schrieb nannte zitat wort beleidigung
    écrit traité citation insulte
    dijo escribió llamó palabra insulto
""".split()
ADDRESSING_WORDS = """
    you your yours yourself
    dich dir dein deine bist
    tu toi vous
    tú usted ustedes
""".split()


@dataclass(frozen=True)
class Lexicon:
    # Maps lowercase terms to their base weights.
    terms: Mapping[str, float]
    # Valid words that resemble a misspelt term and are excluded from fuzzy matching.
    harmless: frozenset[str] = frozenset()


class LexiconMatcher:
    """Score each word against the lexicon, returning zero for words that don't match."""

    def __init__(self, lexicon: Lexicon):
        terms = sorted(lexicon.terms, key=lambda term: (-lexicon.terms[term], term))
        self._trie = FuzzyTrie(terms)
        self._harmless = lexicon.harmless
        self._weights = np.array([*(lexicon.terms[term] for term in terms), 0])

    def __call__(self, words: pa.Array) -> pa.Array:
        max_edits = np.digitize(pc.utf8_length(words), FUZZY_MATCH_LENGTHS)
        words = words.to_pylist()
        max_edits[np.fromiter(map(self._harmless.__contains__, words), bool)] = 0
        term_indices, edit_distances = self._trie.nearest(words, max_edits)
        return pa.array(
            self._weights[term_indices] * EDIT_FACTOR**edit_distances, pa.float32()
        )


class EvidenceScorer:
    def __init__(self, lexicon: Lexicon):
        self._worth_of = WordCache(LexiconMatcher(lexicon))

    def measure(self, batch: pa.RecordBatch) -> dict[str, np.ndarray]:
        """Compute `n_words`, `evidence` and `variety` for each document.

        `evidence` sums the scores of all matches; `variety` sums the maximum score of each distinct word.
        """
        tokens, row_indices = tokenize_batch(batch)
        token_ids = tokens.indices.to_numpy()
        scores = self._worth_of(tokens.dictionary).to_numpy()[token_ids]
        matches = np.flatnonzero(scores)
        scores = scores[matches] * _context_factors(tokens, row_indices, matches)

        row_token_keys, key_indices = np.unique(
            row_indices[matches] << 32 | token_ids[matches], return_inverse=True
        )
        max_scores = np.zeros(len(row_token_keys))
        np.maximum.at(max_scores, key_indices, scores)
        return {
            "n_words": np.bincount(
                row_indices[~token_isin(tokens, [*QUOTE_MARKS, "\n"])],
                minlength=len(batch),
            ),
            "evidence": np.bincount(row_indices[matches], scores, len(batch)).astype(
                float
            ),
            "variety": np.bincount(row_token_keys >> 32, max_scores, len(batch)).astype(
                float
            ),
        }


def _context_factors(
    tokens: pa.DictionaryArray, row_indices: np.ndarray, matches: np.ndarray
) -> np.ndarray:
    window_start = np.maximum(
        matches - CUE_WINDOW, np.searchsorted(row_indices, row_indices[matches])
    )
    window_stop = np.minimum(
        matches + CUE_WINDOW + 1,
        np.searchsorted(row_indices, row_indices[matches], side="right"),
    )

    def has_cue(cues: list[str]) -> np.ndarray:
        cue_positions = np.flatnonzero(token_isin(tokens, cues))
        return np.searchsorted(cue_positions, window_stop) > np.searchsorted(
            cue_positions, window_start
        )

    reported_factors = np.where(has_cue(REPORTING_WORDS), REPORTED_FACTOR, 1)
    addressed_factors = np.where(has_cue(ADDRESSING_WORDS), ADDRESSED_FACTOR, 1)
    return reported_factors * np.where(
        _is_quoted(tokens, matches), QUOTED_FACTOR, addressed_factors
    )


def _is_quoted(tokens: pa.DictionaryArray, matches: np.ndarray) -> np.ndarray:
    """Check whether each match is enclosed in quotes that are on the same line and within `QUOTE_WINDOW` tokens."""
    quotes_before = lengths_to_offsets(token_isin(tokens, list(QUOTE_MARKS)))
    line_starts = np.append(0, np.flatnonzero(token_isin(tokens, ["\n"])) + 1)
    next_line = np.searchsorted(line_starts, matches, side="right")
    start = line_starts[next_line - 1]
    stop = line_starts[next_line]
    quotes_before_match = quotes_before[matches]
    is_open = (quotes_before_match - quotes_before[start]) % 2 == 1
    opens_in_window = (
        quotes_before_match > quotes_before[np.maximum(start, matches - QUOTE_WINDOW)]
    )
    closes_in_window = (
        quotes_before_match
        < quotes_before[np.minimum(stop, matches + QUOTE_WINDOW + 1)]
    )
    return is_open & opens_in_window & closes_in_window
