"""Fuzzy lexicon lookup that traverses a trie with each word's Levenshtein automaton.

The automaton uses bit-parallel simulation (Wu and Manber, 1992): bit i of state e is set when the current trie
prefix is within e edits of the word's first i characters. A branch is pruned as soon as no bit is set. Traversal
is vectorised over a batch of words and advances one trie level per step.
"""

from collections.abc import Sequence

import numpy as np

MAX_WORD_LENGTH = 63

_WORDS_PER_TRAVERSAL = 2048


class FuzzyTrie:
    """Array-backed trie with nodes numbered breadth-first, so each node's children are contiguous."""

    def __init__(self, terms: Sequence[str]):
        prefixes = {term[:end] for term in terms for end in range(1, len(term) + 1)}
        prefixes = sorted(prefixes, key=lambda prefix: (len(prefix), prefix))
        nodes = {prefix: node_id for node_id, prefix in enumerate(["", *prefixes])}
        self._first_child = 1 + np.searchsorted(
            [nodes[prefix[:-1]] for prefix in prefixes], range(len(nodes) + 1)
        )
        self._alphabet, self._letter = np.unique(
            [0, *(ord(prefix[-1]) for prefix in prefixes)], return_inverse=True
        )
        self._term = np.full(len(nodes), -1)
        self._term[[nodes[term] for term in terms]] = range(len(terms))

    def nearest(
        self, words: Sequence[str], max_edits: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the index and edit distance of each word's nearest term within its `max_edits`, or -1 for both.

        Ties go to the lowest term index. Words longer than `MAX_WORD_LENGTH` never match.
        """
        term_ids, distances = np.full((2, len(words)), -1)
        has_valid_length = (
            np.fromiter(map(len, words), np.int64, len(words)) <= MAX_WORD_LENGTH
        )
        for edit_limit in np.unique(max_edits).tolist():
            indices = np.flatnonzero(has_valid_length & (max_edits == edit_limit))
            for start in range(0, len(indices), _WORDS_PER_TRAVERSAL):
                batch_indices = indices[start : start + _WORDS_PER_TRAVERSAL]
                matches = np.unique(
                    self._walk(np.array([words[i] for i in batch_indices]), edit_limit),
                    axis=0,
                )
                word_idx, distance, term_id = matches[
                    np.diff(matches[:, 0], prepend=-1) > 0
                ].T
                (
                    term_ids[batch_indices[word_idx]],
                    distances[batch_indices[word_idx]],
                ) = (term_id, distance)
        return term_ids, distances

    def _walk(self, words: np.ndarray, max_edits: int) -> np.ndarray:
        """Return (word index, edit distance, term index) rows for all terms within `max_edits`."""
        letter_masks = self._letter_masks(words)
        accept_bit = np.uint64(1) << np.char.str_len(words).astype(np.uint64)
        word_mask = accept_bit | (accept_bit - 1)
        word_idx, node = np.arange(len(words)), np.zeros(len(words), np.int64)
        states = [
            word_mask & np.uint64((2 << edits) - 1) for edits in range(max_edits + 1)
        ]
        matches = []
        while len(word_idx):
            fanout = self._first_child[node + 1] - self._first_child[node]
            node = np.arange(fanout.sum()) + (
                self._first_child[node] - fanout.cumsum() + fanout
            ).repeat(fanout)
            word_idx, prev_states = word_idx.repeat(fanout), [
                state.repeat(fanout) for state in states
            ]

            match_mask = letter_masks[word_idx, self._letter[node]]
            states = [(prev_states[0] & match_mask) << 1]
            for state, one_edit_fewer in zip(prev_states[1:], prev_states):
                states.append(
                    (state & match_mask | one_edit_fewer | states[-1]) << 1
                    | one_edit_fewer
                )

            active = np.flatnonzero(states[-1] & word_mask[word_idx])
            word_idx, node, states = (
                word_idx[active],
                node[active],
                [state[active] for state in states],
            )
            terminal = np.flatnonzero(self._term[node] >= 0)
            edits = sum(
                state[terminal] & accept_bit[word_idx[terminal]] == 0
                for state in states
            )
            matches.append(
                np.column_stack(
                    [word_idx[terminal], edits, self._term[node[terminal]]]
                )[edits <= max_edits]
            )
        return np.concatenate(matches)

    def _letter_masks(self, words: np.ndarray) -> np.ndarray:
        """Build a bitmask of each letter's positions in each word, indexed by (word, letter)."""
        masks = np.zeros((len(words), len(self._alphabet)), np.uint64)
        for position, code_points in enumerate(
            words.view(np.uint32).reshape(len(words), -1).T
        ):
            letter_ids = np.searchsorted(self._alphabet, code_points, side="right") - 1
            in_alphabet = np.flatnonzero(self._alphabet[letter_ids] == code_points)
            masks[in_alphabet, letter_ids[in_alphabet]] |= np.uint64(1 << position)
        return masks
