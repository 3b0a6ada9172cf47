"""Tests for toxicity scoring. All abusive examples are synthetic test data."""

import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from courseloom.llm.abuse_evidence import Lexicon
from courseloom.llm.fuzzy_trie import FuzzyTrie
from courseloom.llm.queries import read_table, toxicity_scores
from courseloom.llm.text_tokens import QUOTE_MARKS, tokenize_batch
from courseloom.llm.toxicity import (
    ToxicityModel,
    ToxicitySettings,
    drop_toxic,
    score_toxicity,
    train_toxicity,
)
from tests.llm.corpus import (
    create_documents_df,
    sort_rows,
    make_document_rows,
    make_edge_case_rows,
    generate_text,
    collect_sorted_tuples,
)
from tests.support import create_df, collect_as_dict

LABELS_SCHEMA = "doc_id long, toxic int"
MODEL = ToxicityModel(
    Lexicon({"numbskull": 1.0, "dunce": 1.0, "oaf": 1.0}, harmless=frozenset(["dance"]))
)


def edit_distance(source: str, target: str) -> int:
    row = list(range(len(target) + 1))
    for source_char in source:
        previous_row, row = row, [row[0] + 1]
        for i, target_char in enumerate(target):
            row.append(
                min(
                    row[-1] + 1,
                    previous_row[i + 1] + 1,
                    previous_row[i] + (source_char != target_char),
                )
            )
    return row[-1]


def score_texts(spark, model: ToxicityModel, *texts: str) -> list[float]:
    scores_by_doc = collect_as_dict(
        score_toxicity(create_documents_df(spark, make_document_rows(texts)), model),
        "doc_id",
        "score",
    )
    return [scores_by_doc[doc_id] for doc_id in range(len(texts))]


@settings(max_examples=300)
@given(
    terms=st.lists(st.text("abcé", min_size=1, max_size=7), unique=True),
    asked=st.lists(
        st.tuples(st.text("abcdé🙂", min_size=1, max_size=8), st.integers(0, 3))
    ),
)
def test_fuzzy_trie_finds_nearest_term(terms, asked):
    actual = FuzzyTrie(terms).nearest(
        [word for word, _ in asked], np.array([max_edits for _, max_edits in asked])
    )
    for (word, max_edits), term_index, edits in zip(asked, *actual):
        nearest = min(
            ((edit_distance(word, candidate), i) for i, candidate in enumerate(terms)),
            default=(9, 9),
        )
        assert (edits, term_index) == (nearest if nearest[0] <= max_edits else (-1, -1))


@settings(max_examples=200, deadline=None)
@given(st.lists(st.text('aZ9İΣé*@!_ \n"«\0') | st.text(), min_size=1))
@example(["", "Wörter, l*nes\n" * 20_000, "x" * 100_000, ""])
def test_tokenization_matches_reference_regex(texts):
    pattern = rf"[^\W_]+(?:[*@$!]+[^\W_]+)*|[{QUOTE_MARKS}\n]"
    expected = [
        (token, row_index)
        for row_index, text in enumerate(texts)
        for token in re.findall(pattern, text.lower() + "\n")
    ]
    tokens, row_indices = tokenize_batch(pa.record_batch({"text": texts}))
    assert list(zip(tokens.to_pylist(), row_indices.tolist())) == expected


def test_fuzzy_trie_matches_only_up_to_max_word_length():
    term_indices, _ = FuzzyTrie(["a" * 63]).nearest(
        ["a" * 62 + "b", "a" * 64, "a" * 100_000], np.array([2, 2, 2])
    )
    assert term_indices.tolist() == [0, -1, -1]


def test_flags_misspellings_but_not_similar_benign_words(spark):
    scores = score_texts(
        spark,
        MODEL,
        "What a DUNCE!",
        "what a d*nce",
        "what a numbscul1",
        "what a dance",
        "what an oak",
    )
    assert [score >= 0.5 for score in scores] == [
        True,
        True,
        True,
        False,
        False,
    ] and scores[0] > scores[1] > scores[2]


def test_context_distinguishes_quotation_from_abuse(spark):
    (
        second_person,
        baseline,
        unclosed_quote,
        multiline_quote,
        reported_speech,
        quoted,
    ) = score_texts(
        spark,
        MODEL,
        "you are a real dunce",
        "there goes a real dunce",
        'there goes a "real dunce',
        'there goes "a\nreal dunce"',
        "he was called a dunce",
        "the sign said “you dunce”",
    )
    assert (
        second_person
        > baseline
        == unclosed_quote
        == multiline_quote
        > 0.5
        > reported_speech
        > quoted
    )


def test_detects_abuse_at_end_of_long_text(spark):
    long_text = generate_text(0, 400_000)
    clean_score, toxic_score = score_texts(
        spark, MODEL, long_text, long_text + " you dunce, you oaf, you numbskull" * 3
    )
    assert clean_score < 0.1 and toxic_score > 0.5


def test_learns_terms_despite_many_duplicate_documents(spark):
    toxic_texts = [
        f"{generate_text(seed, 20)} dunce {generate_text(-seed, 20)} numbskull"
        for seed in range(1, 41)
    ]
    clean_texts = [f"{generate_text(seed, 40)} dance" for seed in range(100, 400)]
    rows = make_document_rows(toxic_texts + toxic_texts[:1] * 500 + clean_texts)
    labels = [(doc_id, int(doc_id < 540)) for doc_id in range(len(rows))]
    labels = create_df(
        spark,
        [*labels, *labels[:5], (0, 0), (None, 1), (600, None), (99_999, 1)],
        LABELS_SCHEMA,
    )
    docs = create_documents_df(spark, rows + make_edge_case_rows())

    model = train_toxicity(docs, labels)
    assert set(model.lexicon.terms) == {
        "dunce",
        "numbskull",
    } and model.lexicon.harmless == {"dance"}
    filtered_df = drop_toxic(docs, model)
    assert filtered_df.dtypes == docs.dtypes
    assert collect_sorted_tuples(filtered_df, "doc_id") == sort_rows(
        row[:1] for row in rows[540:] + make_edge_case_rows()
    )
    assert all(
        0 < score < 1
        for (score,) in collect_sorted_tuples(score_toxicity(docs, model), "score")
    )


@pytest.mark.parametrize("labels", [[], [(0, 0), (1, 0)]])
def test_uses_only_known_terms_without_toxic_examples(spark, labels):
    docs = create_documents_df(
        spark, make_document_rows(["a fine day", None, "you oaf"])
    )
    model = train_toxicity(
        docs,
        create_df(spark, labels, LABELS_SCHEMA),
        ToxicitySettings(known_terms={"oaf": 1.0}),
    )
    assert collect_sorted_tuples(drop_toxic(docs, model), "doc_id") == [(0,), (1,)]


def test_empty_input_returns_no_rows(spark):
    docs = create_documents_df(spark, [])
    assert (
        score_toxicity(
            docs, train_toxicity(docs, create_df(spark, [], LABELS_SCHEMA))
        ).collect()
        == []
    )


def test_held_out_precision_and_recall(spark, data_root):
    input_dir = f"{data_root}/sf0.1"
    eval_df = (
        toxicity_scores(spark, input_dir)
        .where("held_out")
        .join(read_table(spark, input_dir, "labels"), "doc_id")
    )
    outcomes = collect_sorted_tuples(eval_df, "toxic", "predicted")
    true_positives, false_negatives, false_positives = (
        outcomes.count(outcome) for outcome in [(1, 1), (1, 0), (0, 1)]
    )
    assert (
        true_positives / (true_positives + false_negatives) > 0.9
        and true_positives / (true_positives + false_positives) > 0.95
    )
