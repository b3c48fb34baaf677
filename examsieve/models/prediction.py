"""Predict whether a student will earn full credit on an item from earlier responses."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from examsieve.models.rasch import RaschFit, fit_rasch
from examsieve.operators.grouping import attach
from examsieve.schemas import ITEM_KEY

# Clip probabilities so they are never exactly 0 or 1.
_MIN_PROBABILITY = 1e-4


def predict_later_sittings(examples: DataFrame, cutoff: datetime) -> DataFrame:
    """Fit on the ``label`` of sittings created before ``cutoff``, and score all later examples."""
    is_earlier = f"timestamp_created < TIMESTAMP_NTZ '{cutoff}'"
    training = examples.filter(is_earlier).selectExpr(
        "student_id", *ITEM_KEY, "label = 1 AS is_correct"
    )
    return with_probability(
        examples.filter(f"NOT {is_earlier}"), fit_rasch(training, centred=True)
    )


def with_probability(df: DataFrame, fit: RaschFit) -> DataFrame:
    """Add the ``probability`` of a correct answer, which depends only on the student and item.

    Unseen students and items are treated as average. The more uncertain the ability estimate, the
    more the probability shrinks towards 0.5 (MacKay's approximation of the logistic-normal mean).
    """
    joined = attach(df, fit.items.selectExpr(*ITEM_KEY, "difficulty"), ITEM_KEY, "left")
    joined = attach(joined, fit.students, ["student_id"], "left")
    log_odds = f"({fit.baseline!r}D + coalesce(ability, 0) - coalesce(difficulty, 0))"
    variance = "(coalesce(pow(ability_error, 2), 1) + if(difficulty IS NULL, 1, 0))"
    prob = f"1 / (1 + exp(-{log_odds} / sqrt(1 + pi() * {variance} / 8)))"
    return joined.selectExpr(
        *df.columns,
        f"least(greatest({prob}, {_MIN_PROBABILITY}D), {1 - _MIN_PROBABILITY}D) AS probability",
    )
