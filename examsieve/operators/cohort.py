"""Cohort selection: filtering sittings by account type, program and purchase."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from examsieve.operators.grouping import attach, derive_columns, summarize

# Email domains of staff and test accounts.
TEST_DOMAINS = ("staff.example.com", "qa.example.com", "throwaway.example.net")
# Activity types of practice banks, which have no fixed set of questions.
BANK_TYPES = ("qbank", "adaptive-qbank", "test.qbank")
# Transaction codes of repeat purchases.
REPEAT_PURCHASE_CODES = ("404", "405", "406")

IS_BANK = f"coalesce(activity_type IN {BANK_TYPES}, false)"
_DATE_COLUMNS = {"completed": "timestamp_completed", "created": "timestamp_created"}


@dataclass(frozen=True)
class Cohort:
    """Filter criteria for a project's sittings. An empty list or a missing date applies no filter.

    Dates are inclusive ISO strings, and apply to when a sitting was 'completed' or 'created'.
    """

    start_date: str | None = None
    end_date: str | None = None
    dates_apply_to: str = "completed"
    source_systems: Sequence[str] = ("platform",)
    forms: Sequence[str] = ()
    activity_types: Sequence[str] = ()
    programs: Sequence[str] = ()
    product_ids: Sequence[int] = ()
    enrollment_ids: Sequence[int] = ()
    include_tutor_mode: bool = False
    include_banks: bool = False
    include_test_accounts: bool = False
    test_domains: Sequence[str] = TEST_DOMAINS

    def __post_init__(self) -> None:
        if self.dates_apply_to not in _DATE_COLUMNS:
            raise ValueError(f"dates_apply_to must be one of {sorted(_DATE_COLUMNS)}.")
        dates = [
            datetime.fromisoformat(date)
            for date in (self.start_date, self.end_date)
            if date
        ]
        if dates != sorted(dates):
            raise ValueError("start_date lies after end_date.")


def exclude_test_accounts(
    contacts: DataFrame, test_domains: Sequence[str] = TEST_DOMAINS
) -> DataFrame:
    """Return the people whose latest email address is non-null and not in ``test_domains``."""
    latest_contacts = summarize(
        contacts, ["person_id"], contact="max(struct(list_index, email))"
    )
    people = latest_contacts.selectExpr("person_id", "contact.*").filter(
        "email IS NOT NULL"
    )
    for domain in test_domains:
        people = people.filter(~expr("email").endswith(f"@{domain}"))
    return people


def select_cohort(
    activities: DataFrame,
    enrollments: DataFrame,
    products: DataFrame,
    contacts: DataFrame | None,
    cohort: Cohort,
    *,
    keep_copies: bool = False,
) -> DataFrame:
    """Return the cohort's distinct ``activities`` rows, each with its buyer's ``person_id``.

    ``contacts`` may be None if the cohort includes test accounts. Callers that deduplicate
    downstream should set ``keep_copies`` to save a shuffle.
    """
    selected_products = _filter_allowed_values(
        products, program_short_name=cohort.programs, product_id=cohort.product_ids
    )
    selected_enrollments = _filter_allowed_values(
        enrollments, enrollment_id=cohort.enrollment_ids
    )
    cohort_enrollments = attach(
        selected_enrollments, selected_products, ["product_id"], "left_semi"
    )
    if not cohort.include_test_accounts:
        people = exclude_test_accounts(contacts, cohort.test_domains)
        cohort_enrollments = attach(
            cohort_enrollments, people, ["person_id"], "left_semi"
        )
    sittings = _filter_sittings(activities, cohort)
    return attach(
        sittings if keep_copies else sittings.distinct(),
        cohort_enrollments.selectExpr("enrollment_id", "person_id"),
        ["enrollment_id"],
    )


def _filter_sittings(activities: DataFrame, cohort: Cohort) -> DataFrame:
    """Apply the cohort's sitting-level filters, all of which are pushed down to the scan."""
    sittings = _filter_allowed_values(
        activities,
        source_system=cohort.source_systems,
        template_name=cohort.forms,
        activity_type=cohort.activity_types,
    )
    for comparison, date in ((">=", cohort.start_date), ("<=", cohort.end_date)):
        if date:
            column = _DATE_COLUMNS[cohort.dates_apply_to]
            bound = datetime.fromisoformat(date)
            sittings = sittings.filter(f"{column} {comparison} TIMESTAMP_NTZ '{bound}'")
    if not cohort.include_tutor_mode:
        sittings = sittings.filter("NOT tutor_mode <=> true")
    if not cohort.include_banks:
        sittings = sittings.filter(f"NOT {IS_BANK}")
    return sittings


def excluded_enrollments(
    enrollments: DataFrame,
    products: DataFrame,
    repeat_codes: Sequence[str] = REPEAT_PURCHASE_CODES,
) -> DataFrame:
    """Return one row per enrollment and purchase ``category`` that is excluded from analysis."""
    purchases = derive_columns(
        attach(enrollments, products, ["product_id"]),
        is_repeat=expr("transaction_code").isin(*repeat_codes),
    )
    categories_expr = """array(
        CASE lower(product_subtype)
            WHEN 'free trial' THEN 'free_trial'
            WHEN 'online companion' THEN 'online_companion'
        END,
        if(is_repeat, 'repeat_purchase', NULL))"""
    exploded = purchases.selectExpr(
        "enrollment_id", f"explode({categories_expr}) AS category"
    )
    return exploded.filter("category IS NOT NULL")


def _filter_allowed_values(df: DataFrame, **allowed_values: Sequence) -> DataFrame:
    for column, values in allowed_values.items():
        if values:
            df = df.filter(expr(column).isin(*values))
    return df
