"""Impute missing catalogue values with models trained on the values that editors have entered.

Every model is evaluated on rows held out from training.
"""

import logging
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from courseloom.functions.courses import OTHER
from courseloom.functions.text import name_key
from courseloom.functions.times import to_utc
from courseloom.operators.classifier import classify_texts
from courseloom.operators.keyed import lookup_join
from courseloom.schemas import COURSES, MODULES
from courseloom.session import map_concurrently
from courseloom.sources.scratch import materialise, temporary_tables
from courseloom.sources.store import Changes, Upsert

logger = logging.getLogger(__name__)

# A name like "Law and Economics" may be labelled by its first subject, so later words can be down-weighted.
# The best of these decay factors is selected on a validation split of one fifth of the training rows.
WORD_DECAYS = (1.0, 2 / 3, 1 / 3)
VALIDATION_FOLDS = 5

MODEL_SCORES = "model_scores"

VALID_HOURS_RANGE = (1, 1000)

# With fewer examples, the median for a (sector, credits) group is less reliable than the sector's hours per credit.
MIN_TRAINING_EXAMPLES = 10


class PredictionResult(NamedTuple):
    """Predictions and their score on the held-out rows. The score is None if there are no rows to evaluate."""

    rows: DataFrame
    held_out_score: float | None
    measure: str

    def report(self) -> Changes:
        """Return an upsert that records the score in the model scores table."""
        score = F.lit(self.held_out_score).cast("double").alias("held_out_score")
        score_row = self.rows.sparkSession.range(1, numPartitions=1).select(
            F.lit(self.measure).alias("measure"), score
        )
        return {MODEL_SCORES: Upsert(score_row, ["measure"])}


def _score_predictions(
    predictions: DataFrame, score: Column, metric_name: str, *columns: Column | str
) -> PredictionResult:
    observation = Observation()
    mean_score = F.avg(F.when(F.col("held_out"), score.cast("double"))).alias("score")
    result = PredictionResult(
        materialise(predictions.observe(observation, mean_score).select(*columns)),
        observation.get["score"],
        metric_name,
    )
    logger.info("%s on the held-out rows: %s", metric_name, result.held_out_score)
    return result


def _predict_from_names(
    courses: DataFrame, label: Column, held_out: Column, decay: float
) -> DataFrame:
    examples = courses.withColumns(
        {"text": name_key("degree_course_name"), "held_out": held_out, "truth": label}
    )
    predictions = classify_texts(
        examples.select("text", F.when(~held_out, label).alias("label")), decay
    )
    return lookup_join(examples, predictions, "text").withColumn(
        "correct", F.col("prediction") == F.col("truth")
    )


def _tune_decay(training: DataFrame, label: Column) -> float:
    is_validation = F.pmod(F.xxhash64(COURSES.key), F.lit(VALIDATION_FOLDS)) == 0

    def count_correct(decay: float) -> int:
        with temporary_tables(training.sparkSession):
            return (
                _predict_from_names(training, label, is_validation, decay)
                .where("held_out AND correct")
                .count()
            )

    return max(
        zip(
            map_concurrently(training.sparkSession, count_correct, WORD_DECAYS),
            WORD_DECAYS,
        )
    )[1]


def _is_updated_since(cutoff: datetime) -> Column:
    return F.col("last_updated") >= to_utc(cutoff)


def predict_areas(courses: DataFrame, held_out_from: datetime) -> PredictionResult:
    """Predict each course's area from its name, training on labelled courses last updated before `held_out_from`."""
    label = F.nullif("course_area", F.lit(OTHER))
    held_out = _is_updated_since(held_out_from)
    decay = _tune_decay(courses.where(~held_out & label.isNotNull()), label)
    predictions = _predict_from_names(courses, label, held_out, decay)
    columns = (
        COURSES.key,
        "held_out",
        F.col("prediction").alias("predicted_area"),
        "confidence",
    )
    return _score_predictions(
        predictions, F.col("correct"), "accuracy of course areas", *columns
    )


def predict_languages(courses: DataFrame, held_out_from: datetime) -> PredictionResult:
    """Predict each course's teaching language from its name, training on rows last updated before `held_out_from`."""
    predictions = _predict_from_names(
        courses,
        F.col("degree_course_language"),
        _is_updated_since(held_out_from),
        decay=1.0,
    )
    columns = COURSES.key, "held_out", F.col("prediction").alias("predicted_language")
    return _score_predictions(
        predictions, F.col("correct"), "accuracy of course languages", *columns
    )


def predict_hours(modules: DataFrame, held_out: Column) -> PredictionResult:
    """Predict each module's teaching hours from its credits and sector, and impute missing or out-of-range values.

    The estimate uses the most specific median available in the training data, in this order: hours by sector
    and credits, hours per credit by sector, overall hours per credit, hours by sector, overall hours.
    Hours and rates (rounded up to hundredths) have bounded cardinality, which limits each median's memory use.
    """
    hours = F.col("learning_hour")
    credits = F.when(F.col("learning_cfu") > 0, F.col("learning_cfu"))
    has_valid_hours = F.coalesce(hours.between(*VALID_HOURS_RANGE), F.lit(False))
    flagged = modules.withColumns({"usable": has_valid_hours, "held_out": held_out})
    training = modules.where(has_valid_hours & ~held_out)
    median_hours = F.median(hours)
    median_rate = F.median(F.ceil(100 * hours / credits)) / 100

    group_keys = ["learning_ssd", "learning_cfu"]
    group_medians = training.groupBy(group_keys).agg(
        F.when(F.count("*") >= MIN_TRAINING_EXAMPLES, median_hours).alias("kind_hours")
    )
    sector_medians = training.groupBy("learning_ssd").agg(
        median_hours.alias("sector_hours"), median_rate.alias("sector_rate")
    )
    overall_hours, overall_rate = map(
        F.lit, training.agg(median_hours, median_rate).first()
    )
    hours_from_credits = credits * F.coalesce("sector_rate", overall_rate)
    estimate = F.coalesce(
        "kind_hours", hours_from_credits, "sector_hours", overall_hours
    ).cast("double")

    predictions = lookup_join(
        lookup_join(flagged, group_medians, group_keys), sector_medians, "learning_ssd"
    ).withColumn("predicted_hours", estimate)
    actual_hours = F.when(F.col("usable"), hours)
    filled_hours = F.coalesce(actual_hours, "predicted_hours").alias("filled_hours")
    columns = MODULES.key, "usable", "held_out", "predicted_hours", filled_hours
    return _score_predictions(
        predictions,
        F.abs(actual_hours - F.col("predicted_hours")),
        "mean absolute error of hours",
        *columns
    )
