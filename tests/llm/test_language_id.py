from collections import Counter

import pytest
from pyspark.sql import functions as F

from courseloom.llm.language_id import (
    NgramHasher,
    identify_languages,
    train_language_classifier,
)
from courseloom.llm.queries import document_languages, read_table
from tests.llm.corpus import (
    create_documents_df,
    sort_rows,
    make_document_rows,
    make_edge_case_rows,
    generate_text,
    collect_sorted_tuples,
)

SYLLABLES = {
    "en": "th ing wh er ly ou",
    "de": "sch ung ei keit ü er",
    "ru": "ов на ст ий пр ть",
}


def make_labelled_examples() -> list[tuple]:
    return [
        (seed, generate_text(seed, 40, syllables), lang, None)
        for lang, syllables in SYLLABLES.items()
        for seed in range(10)
    ]


def test_held_out_accuracy(spark, data_root):
    dataset_dir = f"{data_root}/sf0.01"
    held_out_df = (
        document_languages(spark, dataset_dir)
        .where("held_out")
        .join(read_table(spark, dataset_dir, "documents"), "doc_id")
    )
    assert (
        held_out_df.agg(
            F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))
        ).first()[0]
        > 0.98
    )


def test_counts_each_ngram_in_long_text_once(spark):
    words = generate_text(0, 40_000, "a bé").split()
    padded_word_counts = Counter(f" {word} " for word in words)
    ngram_counts = Counter()
    for word, count in padded_word_counts.items():
        for ngram in (
            word[i : i + size]
            for size in (1, 2, 3)
            for i in range(len(word) - size + 1)
        ):
            ngram_counts[ngram] += count * (ngram != " ")

    docs_df = create_documents_df(
        spark,
        make_document_rows(
            [", ".join(words[:30_000]).upper(), "1".join(words[30_000:])]
        ),
    )
    log_probs = train_language_classifier(
        docs_df, NgramHasher(longest=3), smoothing=1e-9
    ).log_probabilities[0]
    probs = sorted(
        2.718281828459045 ** float(log_prob) for log_prob in log_probs[log_probs != 0]
    )
    assert [round(prob * ngram_counts.total()) for prob in probs] == sorted(
        (+ngram_counts).values()
    )


def test_prediction_uses_entire_text(spark):
    classifier = train_language_classifier(
        create_documents_df(spark, make_labelled_examples())
    )
    mostly_german = (
        generate_text(1, 20_000, SYLLABLES["en"])
        + " "
        + generate_text(1, 60_000, SYLLABLES["de"])
    )
    docs_df = create_documents_df(spark, make_document_rows([mostly_german, "НАСТОВ"]))
    assert collect_sorted_tuples(
        identify_languages(docs_df, classifier), "doc_id", "lang_pred"
    ) == [(0, "de"), (1, "ru")]


def test_returns_prediction_for_every_edge_case_row(spark):
    docs_df = create_documents_df(spark, make_edge_case_rows())
    predictions = collect_sorted_tuples(
        identify_languages(docs_df, train_language_classifier(docs_df)), "*"
    )
    expected = sort_rows(
        (doc_id, not any(map(str.isalpha, text or "")))
        for doc_id, text, *_ in make_edge_case_rows()
    )
    assert (
        sort_rows((doc_id, lang == "und") for doc_id, lang, _ in predictions)
        == expected
    )
    assert all(
        score == 0 if lang == "und" else 0.5 <= score <= 1
        for _, lang, score in predictions
    )


def test_breaks_language_ties_alphabetically(spark):
    docs_df = create_documents_df(
        spark, [(1, "same", "fr", None), (2, "same", "de", None)]
    )
    assert collect_sorted_tuples(
        identify_languages(docs_df, train_language_classifier(docs_df)), "*"
    ) == [(1, "de", 0.5), (2, "de", 0.5)]


def test_predicts_undetermined_without_training_data(spark):
    classifier = train_language_classifier(create_documents_df(spark, []))
    assert collect_sorted_tuples(
        identify_languages(
            create_documents_df(spark, make_document_rows(["word"])), classifier
        ),
        "*",
    ) == [(0, "und", 0.0)]
    assert (
        identify_languages(create_documents_df(spark, []), classifier).collect() == []
    )


def test_rejects_matrix_too_large_to_broadcast(spark):
    with pytest.raises(ValueError):
        train_language_classifier(
            create_documents_df(spark, make_labelled_examples()),
            NgramHasher(bucket_bits=23),
        )
