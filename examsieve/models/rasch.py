"""The Rasch model: item difficulty and student ability on one logit scale."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from examsieve.models.alternating import fit_by_joins
from examsieve.models.fitting import (
    Chunk,
    PackedStudents,
    SizeLimits,
    Terms,
    TooManyItemsError,
)
from examsieve.operators.classical_statistics import scored_attempts
from examsieve.operators.grouping import summarize
from examsieve.schemas import ITEM_KEY
from examsieve.sources.scratch import stage

_ABILITY_TOLERANCE = 1e-9


@dataclass(frozen=True)
class RaschFit:
    """A fitted Rasch model, where a correct answer has log odds ``baseline + ability - difficulty``.

    Attributes:
        items: ``content_item_name``, ``observations``, ``correct`` and ``difficulty``.
        students: ``student_id``, ``ability`` and its standard error, ``ability_error``.
    """

    items: DataFrame
    students: DataFrame
    baseline: float


def build_full_credit_observations(cleaned: DataFrame) -> DataFrame:
    """Return scored attempts with positive ``max_points``, flagging full credit as ``is_correct``."""
    attempts = scored_attempts(cleaned).filter("max_points > 0")
    return attempts.selectExpr(
        "student_id", *ITEM_KEY, "item_score >= max_points AS is_correct"
    )


def fit_rasch(
    observations: DataFrame, *, centred: bool = False, limits: SizeLimits = SizeLimits()
) -> RaschFit:
    """Maximise the joint likelihood, with a standard normal prior on every parameter.

    The prior makes the solution unique, and finite even for perfect scores. It shrinks estimates
    towards even odds or, if ``centred``, towards the overall odds of a correct answer.
    """
    cells = summarize(
        observations,
        ["student_id", *ITEM_KEY],
        tries="count(*)",
        hits="count_if(is_correct)",
    )
    cells = stage(cells, "cells")
    items = summarize(cells, ITEM_KEY, observations="sum(tries)", correct="sum(hits)")
    log_odds = "coalesce(ln((sum(hits) + 1) / (sum(tries - hits) + 1)), 0)"
    baseline = (
        summarize(cells, [], log_odds=log_odds).first().log_odds if centred else 0.0
    )
    try:
        packed = PackedStudents(cells, items, limits)
    except TooManyItemsError:
        return _fit_by_joins(cells, items, baseline)
    correct = packed.items["correct"].to_numpy()
    attempts = packed.items["observations"].to_numpy()
    initial = baseline + np.log((attempts - correct + 2) / (correct + 2))
    difficulty = packed.fit(
        partial(_compute_loss_terms, baseline=baseline), initial, penalty=1.0
    )
    estimate_abilities = partial(_estimate_abilities, easiness=baseline - difficulty)
    return RaschFit(
        packed.item_table(difficulty=difficulty),
        packed.student_table(estimate_abilities, ["ability", "ability_error"]),
        baseline,
    )


def _fit_by_joins(cells: DataFrame, items: DataFrame, baseline: float) -> RaschFit:
    prob = f"(1 / (1 + exp(-({baseline!r}D + effect))))"
    students, item_effects = fit_by_joins(
        cells,
        items.selectExpr(*ITEM_KEY, "0D AS item_effect"),
        surplus=f"hits - tries * {prob}",
        weight=f"tries * {prob} * (1 - {prob})",
        item_penalty=1.0,
    )
    return RaschFit(
        items.join(item_effects, *ITEM_KEY).selectExpr(
            *items.columns, "-item_effect AS difficulty"
        ),
        students.selectExpr(
            "student_id",
            "student_effect AS ability",
            "1 / sqrt(information) AS ability_error",
        ),
        baseline,
    )


def _compute_residual_and_variance(
    chunk: Chunk, log_odds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each cell's residual (observed minus expected correct answers) and its variance."""
    prob = (1 + np.tanh(log_odds / 2)) / 2
    attempts = chunk.values["tries"]
    return chunk.values["hits"] - attempts * prob, attempts * prob * (1 - prob)


def _estimate_abilities(
    chunk: Chunk, easiness: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    ability = np.zeros(len(chunk.student_ids))
    offset = easiness[chunk.item]
    while True:
        residual, variance = _compute_residual_and_variance(
            chunk, ability[chunk.student] + offset
        )
        information = chunk.per_student(variance) + 1
        step = (chunk.per_student(residual) - ability) / information
        if not np.abs(step).max() > _ABILITY_TOLERANCE:
            return ability + step, information**-0.5
        # On a logistic loss, a Newton step damped this way never overshoots.
        ability += np.sign(step) * np.log1p(np.abs(step))


def _compute_loss_terms(chunk: Chunk, difficulty: np.ndarray, baseline: float) -> Terms:
    ability, std_error = _estimate_abilities(chunk, baseline - difficulty)
    log_odds = baseline + ability[chunk.student] - difficulty[chunk.item]
    residual, variance = _compute_residual_and_variance(chunk, log_odds)
    log_loss = (
        chunk.values["tries"] @ np.logaddexp(0, log_odds)
        - chunk.values["hits"] @ log_odds
    )
    return Terms(
        loss=log_loss + ability @ ability / 2,
        gradient=(chunk.item, residual),
        curvature=(chunk.item, chunk.item, variance),
        coupling=(chunk.student, chunk.item, variance * std_error[chunk.student]),
    )
