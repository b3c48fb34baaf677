"""Helpers for applying individual rules outside a full cleaning run."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

from examsieve.cleaning.lookups import Lookups, with_form_limits
from examsieve.cleaning.rules import RulePhase, RuleChain
from examsieve.cleaning.settings import CleaningSettings
from examsieve.operators.grouping import derive_columns


def tag(
    df: DataFrame,
    rules: Iterable[str],
    settings: CleaningSettings | None = None,
    lookups: Lookups | None = None,
) -> DataFrame:
    """Add a ``reason`` column naming the first rule each row matches, or null if none does."""
    lookups = lookups or Lookups()
    chain = RuleChain(rules, (settings or CleaningSettings()).limits)
    if missing := {rule.needs for rule in chain.rules if not lookups.serves(rule)}:
        raise ValueError(f"These rules need the lookups {sorted(missing)}.")
    enriched = lookups.attach_for(df, chain.rules)
    if any(rule.needs == "test_map" for rule in chain.rules):
        enriched = with_form_limits(enriched, lookups.test_map)
    return enriched.selectExpr(*df.columns, f"{chain.first_name(*RulePhase)} AS reason")


def omit(
    df: DataFrame,
    rules: Iterable[str],
    settings: CleaningSettings | None = None,
    lookups: Lookups | None = None,
) -> DataFrame:
    """Recode responses that match any of ``rules`` as omitted; see :func:`recode_omitted`."""
    return recode_omitted(tag(df, rules, settings, lookups), "reason").drop("reason")


def recode_omitted(df: DataFrame, reason_expr: str) -> DataFrame:
    """Recode responses as omitted, with a score of 0, where ``reason_expr`` is not null.

    Every row keeps its original values in ``orig_response`` and ``orig_score``, and its first
    ``omit_reason``, so the operation is idempotent.
    """
    defaults = {
        "orig_response": "response",
        "orig_score": "item_score",
        "attempted": "response IS NOT NULL",
    }
    missing_cols = {
        name: sql for name, sql in defaults.items() if name not in df.columns
    }
    prior_reason = "omit_reason" if "omit_reason" in df.columns else "NULL"
    df = derive_columns(
        df, **missing_cols, omit_reason=f"coalesce({prior_reason}, {reason_expr})"
    )
    return derive_columns(
        df,
        response="if(omit_reason IS NULL, response, '0')",
        item_score="if(omit_reason IS NULL, item_score, 0)",
        item_status="if(omit_reason IS NULL, item_status, 'omitted')",
        attempted="attempted AND omit_reason IS NULL",
    )
