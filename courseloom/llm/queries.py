"""Queries that run each operator with its production settings on the tables in a data directory."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courseloom.llm.exact_dedup import exact_duplicates
from courseloom.llm.language_id import identify_languages, train_language_classifier
from courseloom.llm.language_model import score_texts, train_language_model
from courseloom.llm.licenses import scan_licenses
from courseloom.llm.mixing import MixtureConfig, mix_sources
from courseloom.llm.neighbours import nearest_neighbours
from courseloom.llm.packing import pack_documents, explode_pieces
from courseloom.llm.simhash import near_duplicates
from courseloom.llm.token_store import read_tokens, write_tokens
from courseloom.llm.tokenizing import tokenizer_file
from courseloom.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity
from courseloom.session import apply_default_settings
from courseloom.sources.scratch import new_folder

# Web data makes up half of the mixture, even if the crawl holds far more. No document is sampled more than twice.
TRAINING_MIX = MixtureConfig(
    max_epochs=2,
    domains={
        f"src{number}": domain
        for domain, numbers in {
            "web": range(10),
            "books": range(10, 16),
            "wikis": range(16, 20),
        }.items()
        for number in numbers
    },
    domain_weights={"web": 5, "books": 3, "wikis": 2, "other": 1},
    lang_weights={"en": 5, "de": 2, "fr": 2, "es": 2},
    source_weights={"src0": 3},
    seed=42,
)
# The same weights, with each document sampled at most once.
SINGLE_EPOCH_MIX = replace(TRAINING_MIX, size=0.8, max_epochs=1)

# Each model's held-out fold, as (modulus, remainder) of the CRC-32 of the document id.
_LANGUAGE_MODEL_FOLD = (7, 2)
_LANGUAGE_ID_FOLD = (3, 1)
_TOXICITY_FOLD = (5, 0)


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return apply_default_settings(spark).read.parquet(f"{sf_dir}/{name}.parquet")


def training_sequences(docs: DataFrame) -> DataFrame:
    """Pack documents into sequences of up to 1,024 byte-level BPE token ids."""
    return pack_documents(
        docs, tokenizer_file("byte_bpe_50k.json"), end_id=2, capacity=1024
    )


def toxicity_model(spark: SparkSession, docs: DataFrame, sf_dir: str) -> ToxicityModel:
    """Train a toxicity model on the `labels` table, holding out a fifth of the labels for evaluation."""
    return train_toxicity(
        docs, read_table(spark, sf_dir, "labels").where(~_is_held_out(*_TOXICITY_FOLD))
    )


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate cluster."""
    return near_duplicates(read_table(spark, sf_dir, "documents"))


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document piece's position in the training sequences, with a checksum of its token ids."""
    pieces = explode_pieces(training_sequences(read_table(spark, sf_dir, "documents")))
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset"
    )


def exact_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For each document, return the number of documents with identical text and which one deduplication keeps."""
    return exact_duplicates(read_table(spark, sf_dir, "documents"))


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours, among all vectors, of each vector whose id is divisible by 20."""
    vectors = read_table(spark, sf_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 20 == 0), k=20)


def perplexities(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document with a trigram language model trained on six sevenths of the corpus."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = _is_held_out(*_LANGUAGE_MODEL_FOLD)
    model = train_language_model(docs.where(~held_out), order=3)
    train_tokens = F.lit(model.train_tokens).cast("long").alias("train_tokens")
    return score_texts(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )


def license_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the licences that each document names or quotes."""
    return scan_licenses(read_table(spark, sf_dir, "documents")).drop("matches")


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language with a classifier trained on two thirds of the corpus."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = _is_held_out(*_LANGUAGE_ID_FOLD)
    predictions = identify_languages(
        docs, train_language_classifier(docs.where(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def stored_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents to token files, read them back, and return each document's offset, length and checksum."""
    folder = new_folder(spark, "tokens")
    write_tokens(
        read_table(spark, sf_dir, "documents"),
        folder,
        tokenizer_file("word_bpe_49k.json"),
        end_id=1,
    )
    return read_tokens(spark, folder).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def source_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the documents sampled for the training mixture, one row per document and epoch."""
    mixture = mix_sources(read_table(spark, sf_dir, "documents"), TRAINING_MIX)
    return mixture.select(
        "document.doc_id",
        "epoch",
        "domain",
        "document.lang",
        "document.source",
        "n_tokens",
        "quota",
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's toxicity score and predicted label."""
    docs = read_table(spark, sf_dir, "documents")
    return score_toxicity(docs, toxicity_model(spark, docs, sf_dir)).select(
        "doc_id",
        _is_held_out(*_TOXICITY_FOLD).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        "evidence",
    )


def _is_held_out(modulus: int, remainder: int) -> Column:
    """Check whether a document is in the held-out fold. Evaluates to false for a null id."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % modulus
    ).eqNullSafe(remainder)
