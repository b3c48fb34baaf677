"""Tests for the physical plan properties that jobs need to scale on a large cluster."""

from __future__ import annotations

import re

import pytest

from examsieve.cleaning import PRESETS
from examsieve.operators import events
from examsieve.operators.cohort import Cohort
from examsieve.operators.grouping import attach, flag_listed, summarize
from examsieve.plans import extraction, keys, project_batch, projects, reports, steps
from examsieve.sources import files, scratch
from examsieve.sources.records import read_records
from examsieve.sources.tables import Tables
from tests.comparing import collect_sorted_rows

ROWS = 120_000


@pytest.fixture(scope="module")
def cluster(spark):
    """Return a session configured to produce terabyte-scale query plans for small test data."""
    session = spark.newSession()
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "12",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        # Skew splitting must not rely on this setting, since callers may supply their own session.
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }
    for key, value in settings.items():
        session.conf.set(key, value)
    return session


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def staged(spark, monkeypatch) -> dict[str, tuple[list[str], str]]:
    """Record the columns and physical plan of each table staged during the test, keyed by path."""
    tables = {}
    writer_class = type(spark.range(1).write)
    original_parquet = writer_class.parquet

    def parquet_spy(writer, path, *args, **kwargs):
        tables[path] = writer._df.columns, get_executed_plan(writer._df)
        original_parquet(writer, path, *args, **kwargs)

    monkeypatch.setattr(writer_class, "parquet", parquet_spy)
    return tables


def make_skewed_facts(session, hot_key: str = "0"):
    key_expr = f"if(id % 3 = 0, {hot_key}, id DIV 10) AS key"
    return session.range(ROWS, numPartitions=12).selectExpr(
        key_expr, "md5(string(id)) AS payload"
    )


def assert_balanced_partitions(joined_df) -> None:
    partition_ids_df = joined_df.selectExpr(
        "spark_partition_id() AS task", "hash(*) AS checksum"
    )
    partition_stats_df = summarize(
        partition_ids_df, ["task"], rows="count(*)", checksum="max(checksum)"
    )
    sizes = [size for _, size, _ in collect_sorted_rows(partition_stats_df)]
    assert sum(sizes) == ROWS
    assert max(sizes) < ROWS / 6


@pytest.mark.parametrize(
    "hot_key, how", [("0", "inner"), ("0", "left_semi"), ("NULL", "left")]
)
def test_skewed_join_key_is_split_across_tasks(cluster, hot_key, how):
    facts_df = make_skewed_facts(cluster, hot_key)
    assert_balanced_partitions(
        attach(facts_df, summarize(facts_df, ["key"], size="count(*)"), ["key"], how)
    )


def test_chained_joins_on_same_key_do_not_block_skew_splitting(cluster):
    keys_df = cluster.range(ROWS // 10).toDF("key")
    facts_df = flag_listed(make_skewed_facts(cluster), keys_df, ["key"], "first")
    assert_balanced_partitions(
        attach(facts_df, flag_listed(keys_df, keys_df, ["key"], "second"), ["key"])
    )


def test_latest_events_partially_aggregates_before_shuffle(cluster, data_dir):
    plan = get_executed_plan(
        events.latest_events(Tables(cluster, data_dir)["item_events"])
    )
    assert plan.count("Exchange") == 1
    assert "partial_max" in plan.partition("Exchange")[2] and "Window" not in plan


def test_cleaning_avoids_broadcasts_and_windows_over_responses(
    cluster, data_root, staged
):
    run = steps.start_run(Tables(cluster, data_root / "sf0.001"), PRESETS["strict"])
    assert not scratch.stage(run.cleaned(), "cleaned").isEmpty()
    all_plans = "\n".join(plan for _, plan in staged.values())
    assert not re.search("Broadcast|Cartesian|SinglePartition|EvalPython", all_plans)
    assert set(re.findall(r"windowspecdefinition\(([a-z_]+)", all_plans)) == {
        "content_item_name"
    }


def test_scans_use_predicate_pushdown_and_column_pruning(cluster, data_dir):
    cluster.conf.set("spark.sql.maxMetadataStringLength", "2000")
    cohort_plan = get_executed_plan(extraction.select_cohort(cluster, data_dir))
    pushed_filters = " ".join(re.findall("PushedFilters: .*?ReadSchema", cohort_plan))
    assert (
        "GreaterThanOrEqual(timestamp_completed" in pushed_filters
        and "In(template_name" in pushed_filters
    )
    keys_plan = get_executed_plan(keys.infer_keys(cluster, data_dir))
    assert (
        "EqualTo(item_score,1.0)" in keys_plan
        and "milliseconds_review_total" not in keys_plan
    )


def test_lookup_filter_is_pushed_down_to_fact_table_scan(cluster, data_dir):
    cluster.conf.set("spark.sql.maxMetadataStringLength", "2000")
    tables = Tables(cluster, data_dir)
    items_df = tables["item_catalogue"].filter("item_id < 100").select("item_id")
    plan = get_executed_plan(attach(tables["item_events"], items_df, ["item_id"]))
    assert re.search(
        r"item_events.parquet.*PushedFilters: .*LessThan\(item_id,100\)", plan
    )


def test_join_without_hot_keys_reuses_aggregate_partitioning(cluster):
    left_df, right_df = (
        summarize(make_skewed_facts(cluster), ["key"], **{n: "count(*)"}) for n in "ab"
    )
    assert (
        get_executed_plan(attach(left_df, right_df, ["key"], hot_keys=False)).count(
            "Exchange"
        )
        == 2
    )


@pytest.mark.parametrize("job", [projects.pull_extract, extraction.rescore_rationale])
def test_id_range_filters_are_pushed_down_to_every_event_log_scan(
    spark, data_root, staged, job
):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "100000")
    plans = [
        get_executed_plan(job(session, data_root / "sf0.001")),
        *(plan for _, plan in staged.values()),
    ]
    scans = re.findall(r"item_events.parquet.*PushedFilters: (.*)", "\n".join(plans))
    range_columns = {
        frozenset(re.findall(r"GreaterThanOrEqual\((\w+)", scan)) for scan in scans
    }
    assert range_columns == {
        frozenset({"activity_id"}),
        frozenset({"item_id", "parent_instance_id"}),
    }


@pytest.mark.parametrize(
    "job, most", [(reports.item_statistics, 1), (projects.run_project, 2)]
)
def test_jobs_limit_response_staging_and_clean_up_intermediate_tables(
    spark, data_root, staged, job, most
):
    assert not job(spark, data_root / "sf0.001").isEmpty()
    response_columns = {"student_id", "content_item_name"}
    assert (
        sum(response_columns <= set(columns) for columns, _ in staged.values()) == most
    )
    assert sum(files.exists(spark, path) for path in staged) == 1


def test_projects_with_different_programs_share_one_sittings_scan(spark, data_dir):
    cohorts = [Cohort(programs=[f"program {n}"]) for n in range(50)]
    plan = get_executed_plan(
        project_batch.select_project_sittings(Tables(spark, data_dir), cohorts)
    )
    assert len(re.findall(r"FileScan parquet \[activity_id", plan)) == 1


def test_read_records_stages_only_lines_of_multiline_records(spark, tmp_path, staged):
    (tmp_path / "lines.tsv").write_text("1\tplain\n" * 50 + '2\t"two\nlines"\n')
    assert read_records(spark, str(tmp_path / "lines.tsv"), 2).count() == 51
    assert [spark.read.parquet(path).count() for path in staged] == [2]
