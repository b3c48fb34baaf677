"""Tests for job results and shuffle counts when responses span multiple buckets."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from datetime import timedelta
from functools import partial

import pytest

from examsieve.cleaning import PRESETS, facts
from examsieve.expected import build_statement
from examsieve.operators import buckets, prepare, reports
from examsieve.plans import steps
from examsieve.plans.cleaning import clean_responses, clean_strict_preset
from examsieve.plans.parameters import LoadingOptions, ProjectParameters
from examsieve.plans.project_batch import run_project_batch
from examsieve.plans.project_exports import audit_project_run
from examsieve.plans.projects import ProjectCleaning, run_project
from examsieve.plans.refresh import open_cleaned_store
from examsieve.sources import files, scratch
from examsieve.sources.tables import Tables
from tests.builders import NOON, make_df, write_tables
from tests.comparing import connect, run_concurrently, collect_sorted_rows
from tests.small_exam import ITEMS, answers, make_exam_tables, sitting


def in_two_deliveries(spark, folder):
    tables = Tables(spark, folder)
    store = open_cleaned_store(tables)
    store.apply(0, tables["responses"].filter("item_position <= 5"))
    store.apply(1, tables["responses"].filter("item_position >= 5"))
    return store.read()


# Job name -> (function, reference SQL name, maximum shuffles that include response times).
JOBS = {
    "deliveries": (in_two_deliveries, "clean_responses", 4),
    "audit": (audit_project_run, "audit_project_run", 3),
    "project": (run_project, "run_project", 3),
    "strict": (clean_strict_preset, None, 1),
    "batch": (run_project_batch, "run_project_batch", 4),
    "cleaning": (clean_responses, "clean_responses", 2),
}


@pytest.fixture(scope="module", autouse=True)
def small_buckets():
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(buckets, "ROWS_PER_BUCKET", 10_000)
        yield


@pytest.fixture(scope="module")
def exam(tmp_path_factory) -> str:
    """Synthetic data with repeats, resets, rapid responses, duplicates and mismatched DB IDs."""
    sittings, rows = [], []
    for n in range(6000):
        sitting_row = sitting(
            n % 5000,
            n * 2654435761 % 2**40,
            timestamp_created=NOON + timedelta(seconds=n),
            activity_status="completed" if n % 97 else "reset",
            history_db_id="200" if n % 7 else None,
            enrollment_id=1 + n % 2,
        )
        overrides = {"history_db_id": "other"} if n % 53 == 0 else {}
        duration_ms = 9000 + n if n % 11 else 100
        responses = answers(
            sitting_row, ITEMS[n % 3 :], milliseconds_used=duration_ms, **overrides
        )
        sittings.append(sitting_row)
        rows += responses + responses[: n % 2]
    test_maps = [
        {"template_name": "form", "num_questions": 8, "response_threshold": 0.75}
    ]
    folder = tmp_path_factory.mktemp("exam")
    return write_tables(folder, **make_exam_tables(sittings, rows), test_maps=test_maps)


@pytest.fixture(scope="module")
def shuffled() -> dict[object, list[set[str]]]:
    """The columns in each shuffle, keyed by job function and populated by ``outcomes``."""
    return defaultdict(list)


@pytest.fixture(scope="module")
def outcomes(spark, exam, small_buckets, shuffled):
    """Each job's result and response shuffle count when items, but not sittings, are broadcast."""
    shuffle_counts = Counter()
    writer_class = type(spark.range(1).write)
    job_by_session = {}

    def record_shuffles(df) -> None:
        plan = spark._jvm.PythonSQLUtils.explainString(
            df._jdf.queryExecution(), "formatted"
        )
        shuffle_counts.update(
            [id(df.sparkSession)] * len(re.findall(r"\) Exchange\n.*ds_used#", plan))
        )
        for columns in re.findall(r"\) Exchange\n(.*)", plan):
            shuffled[job_by_session.get(id(df.sparkSession))].append(
                set(re.findall(r"(\w+)#", columns))
            )

    def with_shuffle_tracking(write):
        def wrapper(writer, *args, **kwargs):
            record_shuffles(writer._df)
            write(writer, *args, **kwargs)

        return wrapper

    def run_job(job, session):
        job_by_session[id(session)] = job
        session.conf.set("spark.sql.autoBroadcastJoinThreshold", "12k")
        record_shuffles(result_df := job(session, exam))
        return result_df.toArrow(), shuffle_counts[id(session)]

    runs = {
        name: partial(run_job, job, spark.newSession())
        for name, (job, _, _) in JOBS.items()
    }
    with pytest.MonkeyPatch.context() as patch:
        for method in ("parquet", "csv", "saveAsTable"):
            patch.setattr(
                writer_class,
                method,
                with_shuffle_tracking(getattr(writer_class, method)),
            )
        yield run_concurrently(runs)


@pytest.mark.parametrize("name", ["audit", "project", "batch", "cleaning"])
def test_sitting_facts_are_not_shuffled(outcomes, shuffled, name):
    outcomes[name].result()
    shuffled_columns = set().union(*shuffled[JOBS[name][0]])
    assert "activity_id" in shuffled_columns
    assert not shuffled_columns & {
        "has_duplicate_item",
        "screened_at",
        "last_row_dropped_at",
    }


def test_project_prunes_staged_columns_and_aggregates_sittings_without_shuffle(
    spark, exam
):
    tables = Tables(spark, exam)
    loading = LoadingOptions(extra_columns=["is_reviewed"])
    cleaning = ProjectCleaning(tables, ProjectParameters("all", loading=loading))
    optional_columns = {
        "is_reviewed",
        "item_submitted_timestamp",
        "milliseconds_review_total",
    }
    assert optional_columns & set(cleaning._loaded.columns) == {"is_reviewed"}
    summary_df = reports.activity_summary(cleaning.clean())
    assert "Exchange" not in summary_df._jdf.queryExecution().executedPlan().toString()
    loaded_df = prepare.load_responses(tables["responses"])
    expected_df = prepare.join_row_counts(
        loaded_df, tables["activities"], cleaning.versions
    )
    assert collect_sorted_rows(
        cleaning.losses()["join_row_counts"]
    ) == collect_sorted_rows(expected_df)


def test_batch_shuffles_sitting_metadata_once(outcomes, shuffled):
    outcomes["batch"].result()
    assert sum("tutor_mode" in columns for columns in shuffled[run_project_batch]) == 1


def test_first_exposure_search_is_limited_to_repeat_candidates(
    spark, exam, monkeypatch
):
    student_counts = []
    original = facts.repeats_by_sitting

    def spy(responses_df, dated_df, *args):
        student_counts.extend(
            df.select("student_id").distinct().count()
            for df in (responses_df, dated_df)
        )
        return original(responses_df, dated_df, *args)

    monkeypatch.setattr(facts, "repeats_by_sitting", spy)
    steps.start_run(Tables(spark, exam)).recoded_rows()
    # Of the 5,000 students, 1,000 have two sittings.
    assert len(student_counts) == 2 and all(
        900 < count <= 1000 for count in student_counts
    )


def test_repeat_candidates_include_all_repeats_despite_bitmask_collisions(spark):
    versions = [None, *range(-100, 100)]
    repeat_rows = [(1, 11, version) for version in versions[::25]] + [
        (2, 20, 7),
        (2, 20, 7),
    ]
    base_rows = [
        (student, 10 * student, version) for student in (1, 3) for version in versions
    ]
    df = make_df(
        spark,
        "student_id long, activity_id long, content_item_id long",
        base_rows + repeat_rows,
    )
    candidates_df = facts.find_repeat_candidates(
        df, facts.repeat_masks(df, df), buckets.SittingBuckets(3)
    )
    candidate_counts = Counter(map(tuple, candidates_df.collect()))
    assert candidate_counts >= Counter(
        repeat_rows + [(1, 10, version) for version in versions[::25]]
    )
    assert candidate_counts.total() < len(versions) / 2


@pytest.mark.parametrize("preset", ["strict", "sections"])
def test_bucketing_preserves_cleaning_results_on_dirty_data(
    spark, data_dir, preset, monkeypatch
):
    start_run = (
        steps.start_section_run if PRESETS[preset].by_section else steps.start_run
    )
    settings = PRESETS[preset].change(
        rules={*PRESETS[preset].rules, "section_over_time"}
    )
    unbucketed = start_run(Tables(spark, data_dir), settings)
    monkeypatch.setattr(
        buckets.SittingBuckets, "for_rows", lambda df: buckets.SittingBuckets(3)
    )
    bucketed = start_run(Tables(spark, data_dir), settings)
    futures = run_concurrently(
        {"plain": unbucketed.sittings, "bucketed": bucketed.sittings}
    )
    assert (
        collect_sorted_rows(futures["bucketed"].result())
        == collect_sorted_rows(futures["plain"].result())
        != []
    )


@pytest.mark.parametrize(
    "rows, sitting_id, has_buckets",
    [
        (90_000, "id DIV 9", True),
        (90_000, "if(id % 3 = 0, id, 0)", False),
        (900, "id", False),
    ],
)
def test_bucketing_is_skipped_for_small_or_skewed_input(
    spark, rows, sitting_id, has_buckets
):
    responses_df = spark.range(rows).selectExpr(f"{sitting_id} AS activity_id")
    assert bool(buckets.SittingBuckets.for_rows(responses_df).count) == has_buckets


def test_bucketed_staging_cleans_up_files_and_catalog_entry(spark):
    df = make_df(spark, "activity_id long", [(1,), (2,)])
    with scratch.temporary_stages():
        staged_df = buckets.SittingBuckets(3).stage(df, "answers")
        assert collect_sorted_rows(staged_df) == [(1,), (2,)]
    assert not any(files.exists(spark, path) for path in staged_df.inputFiles())
    assert not spark.catalog.listTables(pattern="examsieve_*")
