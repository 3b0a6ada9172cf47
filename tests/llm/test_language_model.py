import math
import random
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from courseloom.llm.language_model import (
    load_language_model,
    score_texts,
    train_language_model,
)
from courseloom.llm.sorted_hashes import distinct_hashes, interpolation_search
from courseloom.llm.word_hashes import word_hashes
from tests.llm.corpus import (
    create_documents_df,
    sort_rows,
    make_document_rows,
    make_edge_case_rows,
    generate_text,
    collect_sorted_tuples,
    split_words,
)


class ReferenceKneserNey:
    """Pure-Python reference implementation of an interpolated modified Kneser-Ney model."""

    def __init__(self, texts: list[str | None], order: int):
        self.order = order
        self.raw = Counter(
            ngram[start:]
            for text in texts
            for ngram in self.grams(text)
            for start in range(len(ngram))
        )
        continuation_counts = Counter(ngram[1:] for ngram in self.raw)
        self.adjusted = {
            ngram: continuation_counts[ngram] or count
            for ngram, count in self.raw.items()
        }
        self.discounts = {
            length: self.estimate(length) for length in range(1, order + 1)
        }
        self.totals = Counter()
        self.spare = defaultdict(float)
        for ngram, count in self.adjusted.items():
            self.totals[ngram[:-1]] += count
            self.spare[ngram[:-1]] += self.discounts[len(ngram)][min(count, 3)]
        self.unigrams = {
            ngram[0]: count for ngram, count in self.raw.items() if len(ngram) == 1
        }

    def grams(self, text: str | None) -> list[tuple]:
        tokens = ("<s>", *split_words(text), "</s>")
        return [
            tokens[max(0, end - self.order) : end] for end in range(2, len(tokens) + 1)
        ]

    def estimate(self, length: int) -> list[float]:
        n = Counter(
            count for ngram, count in self.adjusted.items() if len(ngram) == length
        )
        if all(n[count] for count in (1, 2, 3, 4)):
            y = n[1] / (n[1] + 2 * n[2])
            discounts = [
                1 - 2 * y * n[2] / n[1],
                2 - 3 * y * n[3] / n[2],
                3 - 4 * y * n[4] / n[3],
            ]
            if min(discounts) > 0:
                return [0, *discounts]
        return [0, 0.5, 1, 1.5]

    def probability(self, ngram: tuple) -> float:
        if not ngram:
            return 1 / (len(self.unigrams) + 1)
        lower_order_prob = self.probability(ngram[1:])
        count = self.adjusted.get(ngram, 0)
        total = self.totals[ngram[:-1]]
        if not total:
            return lower_order_prob
        return (
            count
            - self.discounts[len(ngram)][min(count, 3)]
            + self.spare[ngram[:-1]] * lower_order_prob
        ) / total

    def describe(self, text: str | None) -> tuple:
        ngrams = self.grams(text)
        counts = [self.unigrams.get(ngram[-1], 0) for ngram in ngrams]
        smoothed_total = sum(self.unigrams.values()) + len(self.unigrams) + 1
        base_score = sum(math.log10((count + 1) / smoothed_total) for count in counts)
        score = sum(
            frequency * math.log10(self.probability(ngram))
            for ngram, frequency in Counter(ngrams).items()
        )
        return len(ngrams), sum(map(bool, counts)), base_score, score


def generate_zipf_texts(count: int) -> list[str]:
    rng = random.Random(0)
    return [
        " ".join(f"w{int(rng.paretovariate(0.5))}" for _ in range(rng.randint(0, 80)))
        for _ in range(count)
    ]


@pytest.mark.parametrize("order", [1, 2, 3, 4])
def test_scores_match_reference_model(spark, order):
    edge_case_rows = [
        row for row in make_edge_case_rows() if order == 3 or len(row[1] or "") < 1000
    ]
    rows = edge_case_rows + make_document_rows(generate_zipf_texts(400))
    train_rows = rows[:-80]
    model = train_language_model(
        create_documents_df(spark, train_rows), order, shard_text_bytes=200_000
    )
    reference = ReferenceKneserNey([row[1] for row in train_rows], order)
    assert any(
        discounts != [0, 0.5, 1, 1.5] for discounts in reference.discounts.values()
    )

    actual = collect_sorted_tuples(
        score_texts(create_documents_df(spark, rows), model),
        "doc_id",
        "n_tokens",
        "n_known",
        "base_score",
        "score",
    )
    expected = sort_rows(
        (doc_id, *reference.describe(text)) for doc_id, text, *_ in rows
    )
    assert actual == [
        (*row[:3], *(pytest.approx(score, rel=1e-9) for score in row[3:]))
        for row in expected
    ]


@settings(max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from([*"aA\0é \t\r\x0e\x08", "abcdefgh", "12345678"])).map(
            "".join
        ),
        min_size=1,
    )
)
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    hashes, offsets = word_hashes([text.encode() for text in texts])
    words = [word for text in texts for word in split_words(text)]
    assert offsets.tolist() == list(
        accumulate((len(split_words(text)) for text in texts), initial=0)
    )
    assert len(set(words)) == len(set(hashes)) == len(set(zip(words, hashes)))


def test_reference_model_probabilities_sum_to_one():
    reference = ReferenceKneserNey(generate_zipf_texts(100), 3)
    for context in [("<s>",), (b"w1", b"w1"), (b"new", b"w2"), (b"new", b"new")]:
        assert sum(
            reference.probability((*context, word))
            for word in [*reference.unigrams, b"new"]
        ) == pytest.approx(1)


def test_loaded_model_gives_lower_perplexity_to_training_word_order(spark, tmp_path):
    sentence = generate_text(0, 50)
    train_language_model(
        create_documents_df(spark, make_document_rows([sentence])),
        folder=f"{tmp_path}/my model",
        shard_text_bytes=4,
    )
    model = load_language_model(spark, f"{tmp_path}/my model")
    eval_df = create_documents_df(
        spark, make_document_rows([sentence, " ".join(reversed(sentence.split()))])
    )
    (_, original_perplexity), (_, reversed_perplexity) = collect_sorted_tuples(
        score_texts(eval_df, model), "doc_id", "perplexity"
    )
    assert 5 * original_perplexity < reversed_perplexity


def test_learns_end_token_from_texts_without_trigrams(spark):
    docs = create_documents_df(spark, make_document_rows([None, ""]))
    actual = collect_sorted_tuples(
        score_texts(docs, train_language_model(docs)),
        "n_tokens",
        "n_known",
        "base_score",
        "score",
    )
    assert actual == [pytest.approx(ReferenceKneserNey([None, ""], 3).describe(""))] * 2


def test_empty_input_produces_empty_model(spark):
    model = train_language_model(create_documents_df(spark, []))
    assert score_texts(create_documents_df(spark, []), model).collect() == []
    assert collect_sorted_tuples(
        score_texts(create_documents_df(spark, make_document_rows(["a b"])), model), "*"
    ) == [(0, 3, 0, 0.0, 0.0, 1.0)]


HASHES = (
    st.integers(0, 40) | st.integers(2**64 - 40, 2**64 - 1) | st.integers(0, 2**64 - 1)
)


@given(st.lists(HASHES))
def test_distinct_hashes_distinguishes_low_bits(values):
    distinct, inverse_indices = distinct_hashes(np.array(values, np.uint64))
    assert (
        distinct.tolist() == sorted(set(values))
        and distinct[inverse_indices].tolist() == values
    )


@given(st.lists(HASHES, min_size=1), st.lists(HASHES), st.sampled_from([0, 3000]))
def test_interpolation_search_matches_binary_search(
    skewed_hashes, extra_keys, num_uniform
):
    uniform_hashes = np.random.default_rng(0).integers(
        2**64, size=num_uniform, dtype=np.uint64
    )
    entries = np.sort(np.append(uniform_hashes, np.array(skewed_hashes, np.uint64)))
    search_keys = np.append(entries, np.array(extra_keys, np.uint64))
    assert np.array_equal(
        interpolation_search(entries, search_keys),
        np.searchsorted(entries, search_keys),
    )
