"""Fit additive student and item effects using only joins, for any number of items.

The effects are never collected or sent to tasks, but every iteration shuffles the student-item
cells and convergence is slow. This is only a fallback for data beyond the limits of ``fitting``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from examsieve.operators.grouping import attach, derive_columns, summarize
from examsieve.schemas import ITEM_KEY
from examsieve.sources.scratch import RollingStage

_STUDENT_KEY = ("student_id",)
_MAX_ITERATIONS = 2000


def fit_by_joins(
    cells: DataFrame,
    items: DataFrame,
    surplus: str,
    weight: str,
    item_penalty: float,
    tolerance: float = 1e-6,
) -> tuple[DataFrame, DataFrame]:
    """Alternately update ``student_effect`` and ``item_effect``, and return a DataFrame of each.

    ``surplus`` and ``weight`` are SQL expressions for the gradient and curvature of a cell's
    log-likelihood in terms of ``effect``, the sum of both effects. ``items`` holds the initial item
    effects. The L2 penalty is half the sum of squared student effects, plus ``item_penalty`` times
    half the sum of squared item effects.
    """
    students = cells.selectExpr(*_STUDENT_KEY, "0D AS student_effect").distinct()
    checkpoints = {key: RollingStage("effects") for key in (_STUDENT_KEY, ITEM_KEY)}

    def update_effects(key: tuple[str, ...], column: str, penalty: float) -> DataFrame:
        joined = attach(cells, items.selectExpr(*ITEM_KEY, "item_effect"), ITEM_KEY)
        joined = attach(
            joined, students.selectExpr(*_STUDENT_KEY, "student_effect"), _STUDENT_KEY
        )
        sums = summarize(
            derive_columns(joined, effect="student_effect + item_effect"),
            [*key, column],
            slope=f"sum({surplus}) - {penalty!r}D * {column}",
            information=f"sum({weight}) + {penalty!r}D",
        )
        with_step = derive_columns(
            sums, step="signum(slope) * log1p(abs(slope / information))"
        )
        return checkpoints[key].replace(
            derive_columns(with_step, **{column: f"{column} + step"})
        )

    def get_stats(effects: DataFrame, column: str):
        aggregations = {
            "total": f"sum({column})",
            "size": "count(*)",
            "step": "max(abs(step))",
        }
        return summarize(effects, [], **aggregations).first()

    for _ in range(_MAX_ITERATIONS):
        students = update_effects(_STUDENT_KEY, "student_effect", 1.0)
        items = update_effects(ITEM_KEY, "item_effect", item_penalty)
        student_stats = get_stats(students, "student_effect")
        item_stats = get_stats(items, "item_effect")
        # Shifting a constant from student to item effects changes only the penalties. Alternating
        # updates converge very slowly to the optimal shift, so compute it in closed form.
        imbalance = student_stats.total - item_penalty * item_stats.total
        shift = imbalance / (student_stats.size + item_penalty * item_stats.size)
        students = derive_columns(
            students, student_effect=f"student_effect - {shift!r}D"
        )
        items = derive_columns(items, item_effect=f"item_effect + {shift!r}D")
        if max(student_stats.step, item_stats.step, abs(shift)) < tolerance:
            return students, items.selectExpr(*ITEM_KEY, "item_effect")
    raise RuntimeError(f"The fit did not converge in {_MAX_ITERATIONS} sweeps.")
