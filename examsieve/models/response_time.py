"""A log-normal response time model: an item's time demand multiplied by a student's time factor."""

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
from examsieve.operators.content import lowercase_item_names
from examsieve.operators.grouping import summarize, filter_not_null
from examsieve.schemas import ITEM_KEY
from examsieve.sources.scratch import stage


@dataclass(frozen=True)
class ResponseTimeFit:
    """A fitted model that predicts response time as ``typical_milliseconds * time_factor``.

    Attributes:
        items: ``content_item_name``, ``observations`` and ``typical_milliseconds``.
        students: ``student_id``, ``observations`` and ``time_factor``; 0.5 is half the usual time.
    """

    items: DataFrame
    students: DataFrame


def fit_response_times(
    responses: DataFrame, limits: SizeLimits = SizeLimits()
) -> ResponseTimeFit:
    """Fit the log response times of deduplicated, answered rows by least squares.

    An L2 penalty on student effects makes the scale identifiable and shrinks students with few
    responses towards the typical speed.
    """
    answered = responses.filter("item_status = 'responded' AND milliseconds_used > 0")
    cells = summarize(
        lowercase_item_names(
            filter_not_null(answered, ["student_id", *ITEM_KEY]).distinct()
        ),
        ["student_id", *ITEM_KEY],
        answers="count(*)",
        log_time="avg(ln(milliseconds_used))",
    )
    cells = stage(cells, "cells")
    items = summarize(
        cells,
        ITEM_KEY,
        observations="sum(answers)",
        log_time="sum(answers * log_time) / sum(answers)",
    )
    try:
        packed = PackedStudents(cells, items, limits)
    except TooManyItemsError:
        return _fit_by_joins(cells, items)
    demand = packed.fit(
        _compute_loss_terms,
        packed.items["log_time"].to_numpy(),
        penalty=0.0,
        tolerance=1e-9,
    )
    students = packed.student_table(
        partial(_estimate_student_effects, demand=demand), ["pace", "answers"]
    )
    return ResponseTimeFit(
        packed.item_table(typical_milliseconds=np.exp(demand)).drop("log_time"),
        students.selectExpr(
            "student_id", "bigint(answers) AS observations", "exp(pace) AS time_factor"
        ),
    )


def _fit_by_joins(cells: DataFrame, items: DataFrame) -> ResponseTimeFit:
    students, item_effects = fit_by_joins(
        cells,
        items.selectExpr(*ITEM_KEY, "log_time AS item_effect"),
        surplus="answers * (log_time - effect)",
        weight="answers",
        item_penalty=0.0,
    )
    return ResponseTimeFit(
        items.join(item_effects, *ITEM_KEY).selectExpr(
            *ITEM_KEY, "observations", "exp(item_effect) AS typical_milliseconds"
        ),
        summarize(cells, ["student_id"], observations="sum(answers)")
        .join(students, "student_id")
        .selectExpr("student_id", "observations", "exp(student_effect) AS time_factor"),
    )


def _estimate_student_effects(
    chunk: Chunk, demand: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    counts = chunk.values["answers"]
    totals = chunk.per_student(counts)
    residual_sums = chunk.per_student(
        counts * (chunk.values["log_time"] - demand[chunk.item])
    )
    return residual_sums / (totals + 1), totals


def _compute_loss_terms(chunk: Chunk, demand: np.ndarray) -> Terms:
    student_effects, totals = _estimate_student_effects(chunk, demand)
    counts = chunk.values["answers"]
    residual = (
        demand[chunk.item] + student_effects[chunk.student] - chunk.values["log_time"]
    )
    return Terms(
        loss=(counts @ residual**2 + student_effects @ student_effects) / 2,
        gradient=(chunk.item, counts * residual),
        curvature=(chunk.item, chunk.item, counts),
        coupling=(
            chunk.student,
            chunk.item,
            counts / np.sqrt(totals + 1)[chunk.student],
        ),
    )
