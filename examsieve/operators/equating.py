"""Linear equating of total scores across forms, using common anchor items."""

from __future__ import annotations

from pyspark.sql import DataFrame

from examsieve.functions import settled
from examsieve.operators.grouping import attach, derive_columns, summarize
from examsieve.schemas import ITEM_KEY
from examsieve.sources.scratch import stage

_FORM_PAIR_KEY = ["from_form", "to_form"]


def equate_forms(cleaned: DataFrame) -> DataFrame:
    """Equate each sitting's total score to every form that shares *anchor* items with its own.

    Uses Tucker linear equating: the regression of total on anchor score predicts how the takers of
    one form would have scored on the other. Items missing from a sitting count as 0. Sittings with
    a repeated item are excluded, since that item's score does not reflect the response. The
    ``equated_score`` is null if computing it would divide by a zero variance.
    """
    scores = summarize(
        cleaned.withColumnRenamed("template_name", "from_form"),
        ["from_form", "activity_id", *ITEM_KEY],
        score="coalesce(sum(item_score), 0)",
        is_repeat="bool_or(repeat_omitted)",
    )
    scores = stage(scores, "item-scores")
    sittings_with_repeats = scores.filter("is_repeat").select("activity_id").distinct()
    scores = attach(scores, sittings_with_repeats, ["activity_id"], "left_anti")

    forms_by_item = summarize(scores, ITEM_KEY, forms="collect_set(from_form)")
    anchors = forms_by_item.selectExpr("*", "explode(forms) AS from_form").selectExpr(
        *ITEM_KEY, "from_form", "explode(array_remove(forms, from_form)) AS to_form"
    )
    anchors = stage(anchors, "anchors")
    anchor_scores = summarize(
        attach(scores, anchors, ["from_form", *ITEM_KEY]),
        ["activity_id", "to_form"],
        anchor=settled("sum(score)"),
    )
    totals = summarize(
        scores, ["from_form", "activity_id"], raw_correct=settled("sum(score)")
    )
    paired_totals = attach(
        totals,
        summarize(anchors, _FORM_PAIR_KEY, anchor_items="count(*)"),
        ["from_form"],
    )
    sittings = paired_totals.join(
        anchor_scores, ["activity_id", "to_form"], "left"
    ).fillna(0, ["anchor"])
    sittings = stage(sittings, "paired-sittings")
    return attach(
        sittings, _fit_linear_conversions(sittings), _FORM_PAIR_KEY
    ).selectExpr(
        "activity_id",
        "to_form",
        "from_form",
        "anchor_items",
        "to_sittings",
        "raw_correct",
        "equated_mean + (raw_correct - mean) * stretch AS equated_score",
    )


def _fit_linear_conversions(sittings: DataFrame) -> DataFrame:
    """Fit the linear conversion of total scores for each ordered pair of forms."""
    variance_template = "if(min({0}) < max({0}), var_pop({0}), 0)"
    moments = summarize(
        sittings,
        _FORM_PAIR_KEY,
        sittings="count(*)",
        mean="avg(raw_correct)",
        variance=variance_template.format("raw_correct"),
        anchor_mean="avg(anchor)",
        anchor_variance=variance_template.format("anchor"),
        slope=f"try_divide(covar_pop(raw_correct, anchor), {variance_template.format('anchor')})",
    )
    target_moments = moments.selectExpr(
        "to_form AS from_form", "from_form AS to_form", "struct(*) AS to"
    )
    equated_moments = derive_columns(
        moments.join(target_moments, _FORM_PAIR_KEY),
        equated_mean="to.mean + to.slope * (anchor_mean - to.anchor_mean)",
        equated_variance="to.variance + pow(to.slope, 2) * (anchor_variance - to.anchor_variance)",
    )
    return equated_moments.selectExpr(
        *_FORM_PAIR_KEY,
        "to.sittings AS to_sittings",
        "mean",
        "equated_mean",
        # The equated variance can be negative only through rounding error.
        "sqrt(try_divide(abs(equated_variance), variance)) AS stretch",
    )
