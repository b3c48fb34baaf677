"""Checks that scores reflect ability rather than the delivery system, time limits or cleaning."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from examsieve.cleaning.rules import STAGED_ITEM_ID
from examsieve.operators.classical_statistics import scored_attempts
from examsieve.operators.cohort import IS_BANK
from examsieve.operators.content import lowercase_item_names
from examsieve.operators.grouping import (
    attach,
    derive_columns,
    summarize,
    filter_not_null,
)
from examsieve.schemas import ITEM_KEY, SITTING_KEY, VERSION_KEY

# Converts a log odds ratio to the ETS delta scale, on which 1.5 or more is a large effect.
DELTA_PER_LOG_ODDS = -2.35


def compute_differential_item_functioning(
    cleaned: DataFrame, is_focal: Column
) -> DataFrame:
    """Compare each item's odds of full credit between a focal and a matched reference group.

    Uses the Mantel-Haenszel method, stratified by form and total score rounded down. A negative
    ``delta`` means that the item is harder for the focal group, and ``chi_square`` has one degree
    of freedom. Rows for which ``is_focal`` is null are excluded from both groups.
    """
    attempts = derive_columns(
        scored_attempts(cleaned).filter("max_points > 0"),
        is_focal=is_focal,
        is_right="item_score >= max_points",
        level="floor(raw_correct)",
    )
    strata = summarize(
        attempts.filter("is_focal IS NOT NULL"),
        [*ITEM_KEY, "template_name", "level"],
        size="double(count(*))",
        focal="double(count_if(is_focal))",
        correct="double(count_if(is_right))",
        hits="double(count_if(is_focal AND is_right))",
    )
    item_stats = summarize(
        strata,
        ITEM_KEY,
        focal_attempts="bigint(sum(focal))",
        other_attempts="bigint(sum(size - focal))",
        odds_ratio="""try_divide(sum((correct - hits) * (focal - hits) / size),
                                 sum((size - focal - correct + hits) * hits / size))""",
        excess="sum(hits - focal * correct / size)",
        variance="""sum(try_divide(focal * (size - focal) * correct * (size - correct),
                                   size * size * (size - 1)))""",
    )
    return item_stats.selectExpr(
        "* EXCEPT (excess, variance)",
        f"{DELTA_PER_LOG_ODDS}D * ln(odds_ratio) AS delta",
        "try_divide(pow(greatest(abs(excess) - 0.5D, 0), 2), variance) AS chi_square",
    )


def compute_form_speededness(
    responses: DataFrame, sittings: DataFrame, versions: DataFrame
) -> DataFrame:
    """Measure how far completed sittings got on each form; many unreached items mean too little time.

    All positions up to a sitting's last answer count as reached. Only presented questions are
    counted, which excludes staged rows and break screens (the latter are absent from ``versions``).
    Practice banks are excluded because they have no fixed length.
    """
    presented = filter_not_null(responses, ["item_position"]).filter(
        f"content_item_id != {STAGED_ITEM_ID}"
    )
    progress = summarize(
        attach(lowercase_item_names(presented), versions, VERSION_KEY, "left_semi"),
        SITTING_KEY,
        offered="bigint(max(item_position)) - min(item_position) + 1",
        reached="""coalesce(bigint(max(item_position) FILTER (WHERE raw_response IS NOT NULL))
                            - min(item_position) + 1, 0)""",
    )
    completed = sittings.filter(
        "lower(activity_status) = 'completed' AND template_name IS NOT NULL"
    )
    return summarize(
        attach(
            progress, completed.filter(f"NOT {IS_BANK}"), SITTING_KEY, hot_keys=False
        ),
        ["template_name"],
        sittings="count(*)",
        reached_end="count_if(reached = offered) / count(*)",
        reached_three_quarters="count_if(4 * reached >= 3 * offered) / count(*)",
        mean_unreached="avg(offered - reached)",
    )


def compute_cleaning_effect(prepared: DataFrame, cleaned: DataFrame) -> DataFrame:
    """Compute each item's p-value (mean credit) before and after cleaning, and the ``shift``."""

    def normalize_scores(responses: DataFrame, output_column: str) -> DataFrame:
        attempts = scored_attempts(responses).filter("max_points > 0")
        return attempts.selectExpr(
            *ITEM_KEY, f"item_score / max_points AS {output_column}"
        )

    return summarize(
        normalize_scores(prepared, "raw").unionByName(
            normalize_scores(cleaned, "kept"), allowMissingColumns=True
        ),
        ITEM_KEY,
        raw_attempts="count(raw)",
        raw_p_value="avg(raw)",
        clean_attempts="count(kept)",
        clean_p_value="avg(kept)",
        shift="avg(kept) - avg(raw)",
    )
