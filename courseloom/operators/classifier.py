"""A multinomial naive Bayes classifier for short texts.

The model is a table of words and labels that is joined to the texts, so neither the vocabulary nor
the set of labels has to fit on one machine.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courseloom.functions.text import words
from courseloom.operators.keyed import lookup_join, most_frequent
from courseloom.sources.scratch import materialise

# Pseudocount added to each word, distributed across labels in proportion to their sizes.
SMOOTHING = 1.0


def _weighted_words(texts_df: DataFrame, decay: float) -> DataFrame:
    """Explode texts into position-weighted words. A text with no words yields a null word, learned like any other."""
    exploded_df = texts_df.select(
        "*", F.posexplode_outer(words("text")).alias("place", "word")
    )
    return exploded_df.withColumn("weight", F.pow(F.lit(decay), F.zeroifnull("place")))


def _train(examples_df: DataFrame, decay: float) -> DataFrame:
    """Compute the `evidence` of each observed word-label pair, along with the label's `prior`.

    With this smoothing an unseen word is equally likely under all labels, so it needs no row.
    """
    word_counts = _weighted_words(examples_df, decay).groupBy("word", "label")
    word_counts = word_counts.agg(F.sum(F.col("weight") * F.col("count")).alias("seen"))
    label_sizes_df = word_counts.groupBy("label").agg(F.sum("seen").alias("size"))
    label_stats_df = (
        examples_df.groupBy("label")
        .agg(F.log(F.sum("count")).alias("prior"))
        .join(label_sizes_df, "label")
    )
    label_share = F.col("size") / label_sizes_df.agg(F.sum("size")).scalar()
    evidence = F.log1p(F.col("seen") / (SMOOTHING * label_share))
    return lookup_join(word_counts, label_stats_df, "label").select(
        "word", "label", "prior", evidence.alias("evidence")
    )


def classify_texts(df: DataFrame, decay: float = 1.0) -> DataFrame:
    """Train on rows with a `label`, and return a `prediction` and its `confidence` for each distinct `text`.

    Each word has `decay` times the weight of the previous one. Texts with only out-of-vocabulary words
    fall back to the most frequent label. Both output columns are null only if no row has a label.
    """
    counts_df = materialise(df.groupBy("text", "label").count())
    texts_df = counts_df.select("text").distinct()
    examples_df = counts_df.where(F.col("label").isNotNull())
    # Each window partition holds one text's labels. Subtract the maximum score so that exp() cannot overflow.
    odds = F.exp(F.col("score") - F.max("score").over(Window.partitionBy("text")))
    predictions_df = (
        lookup_join(
            _weighted_words(texts_df, decay),
            materialise(_train(examples_df, decay)),
            "word",
        )
        .groupBy("text", "label")
        .agg(
            (F.max("prior") + F.sum(F.col("weight") * F.col("evidence"))).alias("score")
        )
        .withColumn("odds", odds)
        .groupBy("text")
        .agg(
            most_frequent("label", "odds").alias("prediction"),
            (1 / F.sum("odds")).alias("confidence"),
        )
    )
    label_counts_df = examples_df.groupBy("label").agg(F.sum("count").alias("count"))
    majority_class = label_counts_df.agg(
        most_frequent("label", "count"), F.max("count") / F.sum("count")
    ).first()
    fallbacks = zip(("prediction", "confidence"), majority_class)
    return predictions_df.withColumns(
        {name: F.coalesce(name, F.lit(value)) for name, value in fallbacks}
    )
