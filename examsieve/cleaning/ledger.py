"""Audit reports for a cleaning run, computed from its tagged records in one pass for all rules."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from examsieve.cleaning.rules import STAGE_BY_RULE
from examsieve.operators.grouping import summarize

REJECT_COLUMNS = ("student_id", "enrollment_id", "template_id", "reason")


def reject_ledger(records: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Return the distinct student, enrollment, form and ``reason`` of rejected records."""
    return (
        records.filter("reason IS NOT NULL")
        .selectExpr(*scope, *REJECT_COLUMNS)
        .distinct()
    )


def build_removal_funnel(
    rows: DataFrame, steps: Sequence[str], scope: Sequence[str] = ()
) -> DataFrame:
    """Count the input records, those removed by each of the ``steps``, and those remaining.

    A sitting, student or item counts as removed with its last row, at its maximum ``dropped_at``.
    """
    entities = {
        "sittings": "activity_id",
        "students": "student_id",
        "item_names": "content_item_name",
    }
    step_counts = _count_by_step(
        rows, "dropped_at", "max", entities, scope, last_step=len(steps) + 1
    )
    agg_exprs = {
        name: f"sum(if(step IN (0, mark), {name}, 0))"
        for name in [*entities, "response_rows"]
    }
    return summarize(step_counts, [*scope, "step"], **agg_exprs).selectExpr(
        *scope,
        "step",
        f"{_label([None, *(STAGE_BY_RULE[name] for name in steps), None])} AS stage",
        f"{_label(['start', *steps, 'final'])} AS rule",
        *agg_exprs,
    )


def omission_funnel(
    rows: DataFrame, rules: Sequence[str], scope: Sequence[str] = ()
) -> DataFrame:
    """Count unattempted rows, and the sittings and students affected, after each of ``rules``.

    ``rows`` must not be recoded yet. They have an ``omit_reason``, and a ``reason`` if a rule
    removes them instead. Each row gets a bitmask of the steps at which it is present and
    unattempted, so the mask of a sitting or student is the bitwise OR of its rows' masks.
    """
    rule_literals = ", ".join(["string(NULL)", *(f"'{name}'" for name in rules)])
    step_template = (
        f"(nullif(int(array_position(array({rule_literals}), {{}})), 0) - 1)"
    )
    start_step = f"if(attempted, {step_template.format('omit_reason')}, 0)"
    end_step = f"coalesce({step_template.format('reason')}, {len(rules) + 1})"
    step_mask = f"greatest(shiftleft(1, {end_step}) - shiftleft(1, {start_step}), 0)"
    omitted = rows.filter("NOT attempted OR omit_reason IS NOT NULL")
    entities = {"sittings": "activity_id", "students": "student_id"}
    step_counts = _count_by_step(
        omitted, step_mask, "bit_or", entities, scope, last_step=len(rules)
    )
    current_bit = "bit_get(mark, step)"
    previous_bit = "if(step > 0, bit_get(mark * 2, step), NULL)"
    agg_exprs = {
        "omitted_rows": f"sum({current_bit} * response_rows)",
        "sittings": f"sum({current_bit} * sittings)",
        "students": f"sum({current_bit} * students)",
        "added_rows": f"sum(({current_bit} - {previous_bit}) * response_rows)",
        "added_sittings": f"sum(({current_bit} - {previous_bit}) * sittings)",
        "added_students": f"sum(({current_bit} - {previous_bit}) * students)",
    }
    return summarize(step_counts, [*scope, "step"], **agg_exprs).selectExpr(
        *scope, "step", f"{_label(['start', *rules])} AS rule", *agg_exprs
    )


def count_before_and_after(rows: DataFrame, condition: str) -> DataFrame:
    """Count rows, items, students and sittings before and after filtering on ``condition``."""
    entities = {
        "item_names": "content_item_name",
        "students": "student_id",
        "sittings": "activity_id",
    }
    step_counts = _count_by_step(
        rows, f"if({condition}, 1, 0)", "max", entities, (), last_step=1
    )
    agg_exprs = {
        name: f"sum(if(step <= mark, {name}, 0))"
        for name in ["response_rows", *entities]
    }
    totals = summarize(step_counts, ["step"], **agg_exprs)
    return totals.selectExpr(f"{_label(['before', 'after'])} AS moment", *agg_exprs)


def _count_by_step(
    rows: DataFrame,
    tag_expr: str,
    agg_func: str,
    entities: Mapping[str, str],
    scope: Sequence[str],
    last_step: int,
) -> DataFrame:
    """Count rows by ``tag_expr``, and entities by their rows' tags aggregated with ``agg_func``.

    The small result is replicated for every ``step`` from 0, so that every step has a row.
    """
    keys = [*entities.values(), "row_mark"]
    groups = (
        rows.selectExpr(
            *scope,
            *entities.values(),
            f"{tag_expr} AS row_mark",
            f"{tag_expr} AS unit_mark",
        )
        .groupingSets([[*scope, key] for key in keys], *scope, *keys)
        .agg(expr(f"{agg_func}(unit_mark) AS mark"), expr("count(*) AS size"))
    )
    agg_exprs = {name: f"count({column})" for name, column in entities.items()}
    agg_exprs["response_rows"] = "sum(if(row_mark IS NULL, 0, size))"
    tag_counts = summarize(groups, [*scope, "mark"], **agg_exprs)
    if not scope:
        zeros = ", ".join(f"0L AS {name}" for name in agg_exprs)
        tag_counts = tag_counts.unionByName(
            rows.sparkSession.sql(f"SELECT 0 AS mark, {zeros}")
        )
    return tag_counts.selectExpr("*", f"explode(sequence(0, {last_step})) AS step")


def _label(labels: Sequence[str | None]) -> str:
    literals = ", ".join(f"'{label}'" if label else "string(NULL)" for label in labels)
    return f"array({literals})[step]"
