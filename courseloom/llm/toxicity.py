"""Toxicity scoring with a learned lexicon, matched using Levenshtein automata and weighted by context.

Lexicon terms are words that are significantly overrepresented in texts labelled toxic. `abuse_evidence` computes
metrics from their matches in a text, and logistic regression maps these to a score. Scoring needs no shuffle.
"""

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courseloom.llm.abuse_evidence import EvidenceScorer, Lexicon, LexiconMatcher
from courseloom.llm.batches import PerWorker, split_text_batches
from courseloom.llm.frames import (
    bounded_sample,
    freeing_shuffles,
    text_or_empty,
    select_texts,
)
from courseloom.llm.fuzzy_trie import MAX_WORD_LENGTH
from courseloom.llm.text_tokens import QUOTE_MARKS, token_isin, tokenize_batch
from courseloom.sources.scratch import materialise, materialise_and_count

_TEXT_BATCH_BYTES = 4 << 20
# Priors: one word in a thousand is abusive, and a text containing one is a tenth as likely to be clean.
_TERM_PRIOR_ODDS = 1e-3
_CLEAN_USAGE_RATE = 0.1
_MIN_TERM_WEIGHT = 0.2
# One fold is held out from a preliminary lexicon so that the regression is fitted on unseen texts.
_CALIBRATION_FOLDS = 4
# Coefficients used when there are no examples, and the regularization target. One per entry in `_features`.
_PRIOR_COEFFICIENTS = (-4.0, 2.5, -0.7, 2.0, 4.0)
_PRIOR_STRENGTH = 2.0


@dataclass(frozen=True)
class ToxicitySettings:
    # The model is fitted on a sample of at most this many labels.
    max_examples: int = 200_000
    max_terms: int = 2_000
    max_harmless: int = 100_000
    # Terms and weights that are always included, overriding any learned weights.
    known_terms: Mapping[str, float] = field(default_factory=dict)


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: Lexicon
    curve: tuple[float, ...] = _PRIOR_COEFFICIENTS


def train_toxicity(
    docs_df: DataFrame,
    labels_df: DataFrame,
    settings: ToxicitySettings = ToxicitySettings(),
) -> ToxicityModel:
    """Train a model on the full text of documents whose `toxic` value in `labels_df` is 0 or 1.

    Labels containing a null are ignored, and a document with multiple labels takes the maximum. Texts are
    deduplicated. Without labels, the lexicon contains only `known_terms`.
    """
    examples_df = _sample_training_examples(docs_df, labels_df, settings.max_examples)
    doc_freq_df = examples_df.mapInArrow(
        _count_document_frequencies,
        "word string, toxic long, clean long, early_toxic long, early_clean long",
    )
    with freeing_shuffles(docs_df.sparkSession):
        doc_freq_df = materialise(
            doc_freq_df.groupBy("word").agg(
                *(F.sum(name).alias(name) for name in doc_freq_df.columns[1:])
            )
        )

    preliminary_lexicon = _learn_lexicon(
        doc_freq_df.selectExpr("word", "early_toxic AS toxic", "early_clean AS clean"),
        settings,
    )
    holdout_df = examples_df.where(~F.col("is_early")).select(
        "toxic",
        _measure_evidence(docs_df.sparkSession, preliminary_lexicon).alias("measure"),
    )
    calibration_table = (
        holdout_df.select("toxic", *_features(F.col("measure")))
        .limit(settings.max_examples)
        .toArrow()
    )
    is_toxic, *features = (column.to_numpy() for column in calibration_table.columns)
    return ToxicityModel(
        _learn_lexicon(doc_freq_df, settings),
        _fit_logistic_regression(np.column_stack(features), is_toxic),
    )


def score_toxicity(docs_df: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's `doc_id`, the toxicity `score` of its full text from 0 to 1, and the supporting `evidence`.

    All texts without a lexicon match, including null and empty ones, get the same score. Duplicate rows are
    preserved and other columns are ignored. Empty input produces empty output.
    """
    metrics_df = select_texts(
        docs_df, _measure_evidence(docs_df.sparkSession, model.lexicon).alias("measure")
    )
    return metrics_df.select(
        "doc_id", _score(F.col("measure"), model).alias("score"), "measure.evidence"
    )


def drop_toxic(
    docs_df: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score below `threshold`, preserving the input schema."""
    return docs_df.where(
        _score(_measure_evidence(docs_df.sparkSession, model.lexicon), model)
        < threshold
    )


def _measure_evidence(spark: SparkSession, lexicon: Lexicon) -> Column:
    scorer = PerWorker(spark, partial(EvidenceScorer, lexicon))

    @F.arrow_udf("n_words long, evidence double, variety double")
    def compute_metrics(texts: pa.Array) -> pa.Array:
        batches = split_text_batches(
            pa.table({"text": texts}).to_batches(), _TEXT_BATCH_BYTES
        )
        return pa.concat_arrays(
            [
                pa.record_batch(scorer.get().measure(batch)).to_struct_array()
                for batch in batches
            ]
        )

    return compute_metrics(text_or_empty())


def _features(metrics: Column) -> list[Column]:
    has_matches = (metrics["evidence"] > 0).cast("double")
    length_penalty = has_matches * F.log1p(metrics["n_words"])
    return [
        F.lit(1.0),
        has_matches,
        length_penalty,
        F.log1p(metrics["evidence"]),
        F.log1p(metrics["variety"]),
    ]


def _score(metrics: Column, model: ToxicityModel) -> Column:
    return _logistic(
        sum(
            feature * weight for feature, weight in zip(_features(metrics), model.curve)
        )
    )


def _logistic(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def _sample_training_examples(
    docs_df: DataFrame, labels_df: DataFrame, max_examples: int
) -> DataFrame:
    """Sample labelled texts and deduplicate them within each label by the MinHash of their word trigrams."""
    valid_df = labels_df.where(
        F.col("doc_id").isNotNull() & F.col("toxic").cast("int").isin(0, 1)
    )
    doc_labels_df, n_labels = materialise_and_count(
        valid_df.groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    )
    labelled_df = select_texts(docs_df).join(
        F.broadcast(bounded_sample(doc_labels_df, max_examples, n_labels)), "doc_id"
    )

    words = F.col("words")
    trigram_hashes = F.transform(
        words,
        lambda word, i: F.xxhash64(word, F.get(words, i + 1), F.get(words, i + 2)),
    )
    tokenized_df = labelled_df.withColumn("words", F.split("text", r"\s+"))
    deduplicated_df = tokenized_df.groupBy(
        F.array_min(trigram_hashes).alias("family"), "toxic"
    ).agg(F.min("text").alias("text"))
    is_train = F.pmod("family", F.lit(_CALIBRATION_FOLDS)) > 0
    with freeing_shuffles(docs_df.sparkSession):
        return materialise(
            deduplicated_df.select("text", "toxic", is_train.alias("is_early"))
        )


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count the toxic and clean examples containing each word, overall and in the training folds (`early_*`)."""
    for batch in split_text_batches(batches, _TEXT_BATCH_BYTES):
        tokens, row_indices = tokenize_batch(batch)
        row_word_pairs = np.sort(
            (row_indices << 32 | tokens.indices.to_numpy())[
                ~token_isin(tokens, [*QUOTE_MARKS, "\n"])
            ]
        )
        row_indices, word_indices = np.divmod(
            row_word_pairs[np.diff(row_word_pairs, prepend=-1) > 0], 1 << 32
        )
        is_toxic = np.asarray(batch["toxic"])[row_indices] == 1
        is_train = np.asarray(batch["is_early"])[row_indices]
        masks = {
            "toxic": is_toxic,
            "clean": ~is_toxic,
            "early_toxic": is_toxic & is_train,
            "early_clean": ~is_toxic & is_train,
        }
        counts = {
            name: np.bincount(word_indices[mask], minlength=len(tokens.dictionary))
            for name, mask in masks.items()
        }
        yield pa.record_batch({"word": tokens.dictionary, **counts})


def _learn_lexicon(doc_freq_df: DataFrame, settings: ToxicitySettings) -> Lexicon:
    """Learn weighted terms and an allowlist of false-positive matches from document frequencies.

    A term's weight is its posterior probability of being abusive times its normalized excess toxic rate.
    """
    toxic, clean = F.col("toxic"), F.col("clean")
    base_rate = (
        doc_freq_df.agg((F.sum(toxic) + 1) / (F.sum(toxic + clean) + 2)).first()[0]
        or 0.5
    )
    toxic_rate_if_abusive = 1 - _CLEAN_USAGE_RATE * (1 - base_rate)
    log_odds = (
        toxic * math.log(toxic_rate_if_abusive / base_rate)
        + clean * math.log(_CLEAN_USAGE_RATE)
        + math.log(_TERM_PRIOR_ODDS)
    )
    excess_rate = (F.try_divide(toxic, toxic + clean) - base_rate) / (1 - base_rate)

    words_df = doc_freq_df.where(F.length("word") <= MAX_WORD_LENGTH).withColumn(
        "weight", _logistic(log_odds) * excess_rate
    )
    top_terms_df = (
        words_df.where(F.col("weight") >= _MIN_TERM_WEIGHT)
        .orderBy(log_odds.desc(), "word")
        .limit(settings.max_terms)
    )
    terms = {
        **dict(top_terms_df.select("word", "weight").collect()),
        **settings.known_terms,
    }
    matcher = LexiconMatcher(Lexicon(terms))

    @F.arrow_udf("float")
    def score_words(words: pa.Array) -> pa.Array:
        return matcher(words)

    false_positives_df = words_df.where(clean > toxic).where(score_words("word") > 0)
    allowlist_df = (
        false_positives_df.orderBy(clean.desc(), "word")
        .limit(settings.max_harmless)
        .select("word")
    )
    return Lexicon(terms, frozenset(row.word for row in allowlist_df.collect()))


def _fit_logistic_regression(
    features: np.ndarray, is_toxic: np.ndarray
) -> tuple[float, ...]:
    """Fit logistic regression coefficients using the damped Newton method."""
    coefficients = np.array(_PRIOR_COEFFICIENTS)
    for _ in range(200):
        scores = (1 + np.tanh(features @ coefficients / 2)) / 2
        gradient = features.T @ (scores - is_toxic) + _PRIOR_STRENGTH * (
            coefficients - _PRIOR_COEFFICIENTS
        )
        hessian = (
            features.T * scores * (1 - scores)
        ) @ features + _PRIOR_STRENGTH * np.eye(len(coefficients))
        step = np.linalg.solve(hessian, gradient)
        coefficients -= step / (1 + math.sqrt(max(0, step @ gradient)))
    return tuple(coefficients.round(6).tolist())
