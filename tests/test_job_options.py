"""Tests of non-default job options against reference SQL adjusted to match."""

from __future__ import annotations

from functools import partial

import pytest

from examsieve.cli import find_jobs
from examsieve.expected import build_statement
from tests.comparing import assert_matches_sql, run_concurrently, records

FORM_THRESHOLD = """(SELECT response_threshold FROM merged_test_maps m
                     WHERE m.template_name = s.template_name AND m.section_title IS NULL)"""

# Job name -> (keyword arguments, corresponding replacements in the reference SQL).
VARIANTS = {
    "clean_sectioned_tests": (
        {"use_form_threshold": True},
        {"perc_attempted < response_threshold": f"perc_attempted < {FORM_THRESHOLD}"},
    ),
    "omit_old_versions": (
        {"after_cutoff": True},
        {"< cutoff_date": "> cutoff_date", "'before_cutoff'": "'after_cutoff'"},
    ),
    "prepare_responses": (
        {"required_columns": ["raw_response"]},
        {"WHERE student_id": "WHERE raw_response IS NOT NULL AND student_id"},
    ),
    "infer_keys": (
        {"credited": "item_score >= max_points"},
        {"item_score = 1": "item_score >= max_points"},
    ),
    "frequent_wrong_answers": (
        {"min_share": 0.25},
        {"10 * frequency": "4 * frequency"},
    ),
}


@pytest.fixture(scope="module")
def results(spark, data_dir):
    def run_job(name, **options):
        return find_jobs()[name](spark, data_dir, **options).toArrow()

    variants = {
        name: partial(run_job, name, **options)
        for name, (options, _) in VARIANTS.items()
    }
    return run_concurrently(
        {"wide": partial(run_job, "score_frequencies", wide=True), **variants}
    )


@pytest.mark.parametrize("name", VARIANTS)
def test_job_with_options_matches_adjusted_reference_sql(results, duck, name):
    sql = build_statement(name)
    for original, replacement in VARIANTS[name][1].items():
        assert sql.count(original) == 1
        sql = sql.replace(original, replacement)
    assert_matches_sql(results[name].result(), duck, sql)


def test_wide_score_frequencies_match_long_format(results, duck):
    frequencies = {
        (row["content_item_name"], label): frequency
        for row in results["wide"].result().to_pylist()
        for label, frequency in row.items()
        if label != "content_item_name" and frequency
    }
    reference_sql = f"""SELECT content_item_name AS item, coalesce(score::VARCHAR, bucket) AS label,
                          frequency FROM ({build_statement("score_frequencies")})"""
    assert frequencies == {
        (r["item"], r["label"]): r["frequency"] for r in records(duck, reference_sql)
    }
