"""Map typos and cross-language variants of a word to a canonical spelling."""

import unicodedata

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courseloom.operators.keyed import lookup_join
from courseloom.sources.scratch import materialise

# A word is treated as a typo of a near match that is at least this many times as frequent.
TYPO_FREQUENCY_RATIO = 5
# Shorter words too often differ by a single letter by chance.
MIN_TYPO_LENGTH = 5
MIN_STEM_LENGTH = 5

# Accented Latin letters and their corresponding base letters.
_ACCENTED = "".join(
    letter
    for letter in map(chr, range(0xC0, 0x250))
    if not unicodedata.is_normalized("NFD", letter)
)
_UNACCENTED = "".join(unicodedata.normalize("NFD", letter)[0] for letter in _ACCENTED)


def _stem(word: Column) -> Column:
    """Strip accents from an uppercase word, then trim trailing vowels and a final S down to MIN_STEM_LENGTH."""
    unaccented = F.regexp_replace(
        F.translate(word, _ACCENTED, _UNACCENTED), r"\p{M}", ""
    )
    return F.regexp_replace(
        unaccented, rf"(?<=.{{{MIN_STEM_LENGTH}}})[AEIOUY]*S?\z", ""
    )


def find_canonical_spellings(word_counts: DataFrame) -> DataFrame:
    """Map each uppercase `word` to its canonical spelling (`usual`), the variant with the highest `count`.

    Two words are a near match if deleting at most one letter from each makes them equal (symmetric delete).
    Only the most frequent word is kept per deletion variant, which avoids enumerating pairs.
    """
    word = F.col("word")
    most_frequent = F.max(F.struct("count", "word")).alias("commonest")

    def hash_deletion(pos: Column) -> Column:
        return F.xxhash64(F.overlay(word, F.lit(""), pos, 1))

    deletion_hashes = F.explode(
        F.transform(F.sequence(F.lit(1), F.length(word) + 1), hash_deletion)
    ).alias("remainder")
    variants = word_counts.where(F.length(word) >= MIN_TYPO_LENGTH).select(
        "word", "count", deletion_hashes
    )
    candidates = lookup_join(
        variants, variants.groupBy("remainder").agg(most_frequent), "remainder"
    )
    typos = candidates.where(
        F.col("commonest.count") >= TYPO_FREQUENCY_RATIO * F.col("count")
    )
    corrections = typos.groupBy("word").agg(F.max("commonest")["word"].alias("meant"))

    stemmed = materialise(
        lookup_join(word_counts, corrections, "word").withColumn(
            "stem", _stem(F.coalesce("meant", "word"))
        )
    )
    spellings = stemmed.groupBy("stem").agg(most_frequent)
    return lookup_join(stemmed, spellings, "stem").select(
        "word", F.col("commonest.word").alias("usual")
    )
