"""Batch jobs that run multiple projects, on a shared extract or on per-project files."""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Hashable, Sequence
from dataclasses import replace
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit

from examsieve.cleaning import EmptyInputError
from examsieve.concurrency import run_concurrently
from examsieve.operators import lists, reports
from examsieve.operators.cohort import Cohort
from examsieve.operators.grouping import attach, derive_columns, stack
from examsieve.plans import exports, steps
from examsieve.plans.parameters import (
    ProjectParameters,
    read_parameters,
    validate_unique_names,
)
from examsieve.plans.projects import Project
from examsieve.sources import files
from examsieve.sources.scratch import new_scratch_path, stage, temporary_stages
from examsieve.sources.tables import Tables

SUMMARY_FILENAME = "_batch_summary.json"

_RESULT = """project string, content_item_name string, count_seen long, count_att long,
             total_score double, p_value double"""
_TOTALS = "project string, table_name string, row_count long, score_sum double"

_log = logging.getLogger(__name__)


def run_listed_projects(
    spark: SparkSession,
    data_dir: str,
    parameter_files: Sequence[str],
    output_dir: str | None = None,
) -> DataFrame:
    """Run the full ``run_project`` pipeline per parameter file, with its own extracts and settings.

    A project without responses or form lengths is skipped without failing the others, and recorded
    in a summary file in the output root. Returns the table totals for each ``project``.
    """
    projects = [read_parameters(spark, path) for path in parameter_files]
    validate_unique_names(projects)
    tables = Tables(spark, data_dir)
    output_root = str(output_dir or new_scratch_path(spark, "projects"))
    empty_df = spark.createDataFrame([], _TOTALS).limit(0)
    skip_reasons = {}

    @temporary_stages()
    def run_or_skip_project(parameters: ProjectParameters) -> DataFrame:
        project = Project(tables, parameters, output_root)
        name = parameters.report_name
        try:
            return derive_columns(
                project.deliver(project.cleaning()), project=lit(name)
            )
        except EmptyInputError as error:
            _log.warning("Project %s is refused: %s", name, error)
            skip_reasons[name] = str(error)
            return empty_df

    totals_dfs = run_concurrently(
        spark, [partial(run_or_skip_project, project) for project in projects]
    )
    _write_summary(
        spark, output_root, projects, refused=dict(sorted(skip_reasons.items()))
    )
    return stack([empty_df, *totals_dfs])


@temporary_stages()
def run_project_batch(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    parameter_file: str | None = None,
) -> DataFrame:
    """Clean and report on multiple projects, each scoped to its own cohort's sittings.

    ``parameter_file`` holds a JSON list with one parameter set per project; by default there is one
    project per program. Each project's cleaned responses, funnel, rejects and item report are
    written to its own directory, and a summary file in the output root lists projects with no
    input. Every table is overwritten, so an interrupted batch is safe to rerun. Returns the main
    columns of all item reports.
    """
    tables = Tables(spark, data_dir)
    if parameter_file:
        configs = json.loads(files.read_text(spark, parameter_file))
        projects = [ProjectParameters.from_json(config) for config in configs]
    else:
        projects = _build_projects_per_program(tables)
    validate_unique_names(projects)
    if any(project.extract_dir for project in projects):
        raise ValueError(
            "A batch shares one extract; use run_listed_projects for an extract_dir."
        )

    output_root = str(output_dir or new_scratch_path(spark, "projects"))
    versions_df = stage(steps.versions(tables), "versions")
    result_df = spark.createDataFrame([], _RESULT).limit(0)
    empty_projects = []
    for indices in _group_indices_by_key(
        projects, lambda project: (project.cleaning, repr(project.loading))
    ):
        shared_run = _MultiProjectRun(
            tables, versions_df, [projects[index] for index in indices]
        )
        run_concurrently(
            spark,
            [
                partial(shared_run.deliver, index, output_root)
                for index in range(len(indices))
            ],
        )
        result_df = result_df.union(
            shared_run.item_reports().select(*result_df.columns)
        )
        empty_projects += shared_run.without_input()
    if empty_projects:
        _log.warning("These projects have no responses: %s", ", ".join(empty_projects))
    _write_summary(spark, output_root, projects, without_input=empty_projects)
    return result_df


def select_project_sittings(
    tables: Tables, cohorts: Sequence[Cohort | None]
) -> DataFrame:
    """Return each cohort's sittings, tagged with its index in ``cohorts`` as ``project_no``.

    All cohorts that differ only in their programs are selected in a single pass.
    Duplicate sittings are retained, since response preparation deduplicates them.
    """

    def get_grouping_key(cohort: Cohort | None) -> Hashable:
        return cohort and (repr(replace(cohort, programs=())), bool(cohort.programs))

    cohort_dfs = []
    for indices in _group_indices_by_key(cohorts, get_grouping_key):
        cohort = cohorts[indices[0]]
        if not (cohort and cohort.programs):
            sittings_df = steps.load_cohort_sittings(tables, cohort, keep_copies=True)
            cohort_dfs.append(
                derive_columns(sittings_df, project_no=explode(lit(indices)))
            )
            continue
        program_rows = [
            (name, index) for index in indices for name in set(cohorts[index].programs)
        ]
        schema = pa.schema(
            {"program_short_name": pa.string(), "project_no": pa.int32()}
        )
        programs_df = tables.spark.createDataFrame(
            pa.table(list(zip(*program_rows)), schema=schema)
        )
        products_df = tables["products"].join(programs_df, "program_short_name")
        enrollments_df = attach(tables["enrollments"], products_df, ["product_id"])
        # Stage the enrollments so Spark knows their size early enough to avoid shuffling sittings.
        enrollments_df = stage(
            enrollments_df["enrollment_id", "project_no"], "project-enrollments"
        )
        sittings_df = steps.load_cohort_sittings(
            tables, replace(cohort, programs=()), keep_copies=True
        )
        cohort_dfs.append(attach(sittings_df, enrollments_df, ["enrollment_id"]))
    return stack(cohort_dfs)


def _write_summary(
    spark: SparkSession,
    output_root: str,
    projects: Sequence[ProjectParameters],
    **extra_fields: object,
) -> None:
    summary = {
        "projects": [project.report_name for project in projects],
        **extra_fields,
    }
    files.write_text(
        spark, f"{output_root}/{SUMMARY_FILENAME}", json.dumps(summary, indent=2)
    )


def _build_projects_per_program(tables: Tables) -> list[ProjectParameters]:
    build_cohort = partial(
        Cohort,
        source_systems=(),
        include_tutor_mode=True,
        include_banks=True,
        include_test_accounts=True,
    )
    programs = (
        tables["products"].select("program_short_name").dropna().distinct().collect()
    )
    return [
        ProjectParameters(name, build_cohort(programs=[name]))
        for (name,) in sorted(programs)
    ]


def _group_indices_by_key(
    values: Sequence, key: Callable[..., Hashable]
) -> list[list[int]]:
    """Return the indices of ``values``, grouped by ``key``."""
    groups: dict[Hashable, list[int]] = {}
    for index, value in enumerate(values):
        groups.setdefault(key(value), []).append(index)
    return list(groups.values())


class _MultiProjectRun:
    """A single cleaning run shared by projects with identical settings, keyed by ``project_no``."""

    def __init__(
        self,
        tables: Tables,
        versions_df: DataFrame,
        projects: Sequence[ProjectParameters],
    ) -> None:
        self._tables, self._projects = tables, projects
        run = steps.start_run(
            tables.replace(
                activities=select_project_sittings(
                    tables, [project.cohort for project in projects]
                )
            ),
            projects[0].cleaning,
            item_versions=versions_df,
            loading=projects[0].loading,
            scope=["project_no"],
        )
        cleaned_df = run.cleaned()
        item_stats_df = reports.item_statistics(cleaned_df, versions_df, run.scope)
        columns = exports.get_export_columns(cleaned_df, projects[0].loading)
        output_dfs = [
            cleaned_df.selectExpr(*run.scope, *columns),
            run.funnel(),
            run.rejects(),
            item_stats_df,
        ]
        stage_tasks = [
            partial(stage, df, "by-project", "project_no", keep=df is item_stats_df)
            for df in output_dfs
        ]
        self._outputs = run_concurrently(tables.spark, stage_tasks)
        self._by_list = _group_indices_by_key(
            projects, lambda project: (project.item_list, project.item_list_file)
        )
        self._orders: dict[int, DataFrame | None] = {}
        for indices in self._by_list:
            item_list_df = steps.load_project_item_list(tables, projects[indices[0]])
            self._orders.update(dict.fromkeys(indices, item_list_df))

    def item_reports(self) -> DataFrame:
        """Union all item reports, each filtered to its item list and tagged with ``project``."""
        project_names = lit([project.report_name for project in self._projects])
        item_stats_df = derive_columns(
            self._outputs[-1], project=project_names[col("project_no")]
        )
        return stack(
            lists.restrict_to_items(
                item_stats_df.filter(item_stats_df.project_no.isin(indices)),
                self._orders[indices[0]],
            )
            for indices in self._by_list
        )

    def without_input(self) -> list[str]:
        """Return the names of projects that have no prepared responses."""
        _, funnels_df, _, _ = self._outputs
        nonempty_indices = {
            row.project_no for row in funnels_df.filter("step = 0").collect()
        }
        return [
            p.report_name
            for index, p in enumerate(self._projects)
            if index not in nonempty_indices
        ]

    def deliver(self, project_no: int, output_root: str) -> None:
        """Write one project's reports."""
        project = self._projects[project_no]
        item_list_df = self._orders[project_no]
        cleaned_df, funnel_df, rejects_df, item_stats_df = (
            df.filter(f"project_no = {project_no}").drop("project_no")
            for df in self._outputs
        )
        filtered_df = lists.restrict_to_items(cleaned_df, item_list_df)
        Project(self._tables, project, output_root).report_folder().write(
            clean_responses=exports.format_responses_for_export(
                filtered_df, project.loading
            ),
            cleaning_funnel=exports.sort_funnel_for_export(funnel_df),
            reject_ledger=exports.sort_rejects_for_export(rejects_df),
            item_statistics=exports.sort_by_item_list(item_stats_df, item_list_df),
        )
