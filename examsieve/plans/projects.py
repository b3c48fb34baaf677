"""End-to-end project pipelines: extract a cohort's data, clean it, and write its reports.

A project writes to ``<output_dir>/<report_name>``: extracts to ``data_pull``, reports to
``cleaning``, data loss diagnostics to ``diagnostics``, and audit results to ``audit``. Every table
is overwritten on write, so an interrupted run can safely be rerun.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import replace
from functools import cached_property, partial
from itertools import chain

from pyspark.sql import DataFrame, SparkSession

from examsieve.concurrency import run_concurrently
from examsieve.operators import events, lists, matrices, prepare, reports
from examsieve.operators.buckets import SittingBuckets
from examsieve.operators.grouping import attach, stack
from examsieve.plans import exports, steps
from examsieve.plans.parameters import ProjectParameters, read_parameters
from examsieve.schemas import ACTIVITIES, RESPONSES
from examsieve.sources import extracts, files
from examsieve.sources.bundle import ReportFolder
from examsieve.sources.scratch import new_scratch_path, stage, temporary_stages
from examsieve.sources.tables import Tables

PULL = "data_pull"
CLEANING = "cleaning"
DIAGNOSTICS = "diagnostics"
AUDIT = "audit"
PARAMETERS_FILENAME = "parameters.json"

# The column in each report that sums to the project's total score.
_SCORE_COLUMNS = {
    "clean_responses": "item_score",
    "activity_summary": "raw_correct",
    "student_summary": "total_correct",
    "item_statistics": "total_score",
}


@temporary_stages()
def run_project(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    parameter_file: str | None = None,
) -> DataFrame:
    """Load, rescore, prepare and clean a project's responses, and write its nine report tables.

    Returns each table's row count and score total, as read back from the files.
    """
    parameters = read_parameters(spark, parameter_file, "whole_extract")
    project = Project(Tables(spark, data_dir), parameters, output_dir)
    return project.deliver(project.cleaning())


def pull_extract(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    parameter_file: str | None = None,
) -> DataFrame:
    """Rebuild a cohort's responses from the event log, and export the three extract files.

    Returns the responses as read back from the export.
    """
    parameters = read_parameters(spark, parameter_file, "nursing_cohort")
    project = Project(Tables(spark, data_dir), parameters, output_dir)
    project.pull()
    return extracts.read_extract(spark, project.folder(PULL), "responses").rows


@temporary_stages()
def pull_and_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    parameter_file: str | None = None,
    reuse_pull: bool = False,
) -> DataFrame:
    """Extract a cohort's data, clean the exported files, and return the cohort's item report.

    With ``reuse_pull``, cleaning reads the files from a previously completed pull, if one exists.
    A cohort with no responses raises an error and leaves existing reports unchanged.
    """
    parameters = read_parameters(spark, parameter_file, "nursing_cohort")
    project = Project(Tables(spark, data_dir), parameters, output_dir)
    if not (reuse_pull and project.is_pulled()):
        project.pull()
    input_tables, quarantine = project.with_extracts(project.folder(PULL))
    cleaning = ProjectCleaning(input_tables, parameters)
    cleaning.run.require_input()
    project.report_folder().write(**cleaning.core_reports())
    ReportFolder(spark, project.folder(DIAGNOSTICS)).write(quarantined_lines=quarantine)
    return cleaning.item_report


class Project:
    """Manages a project's directory layout, inputs and outputs."""

    def __init__(
        self, tables: Tables, parameters: ProjectParameters, output_dir: str | None
    ) -> None:
        self._tables = tables
        self._parameters = parameters
        self._spark = tables.spark
        base_dir = output_dir or new_scratch_path(self._spark, "projects")
        self._root = files.child(base_dir, parameters.report_name)
        self._saved_parameters = files.child(self.folder(PULL), PARAMETERS_FILENAME)

    def folder(self, name: str) -> str:
        """Return the output directory for the named pipeline stage."""
        return files.child(self._root, name)

    def report_folder(self) -> ReportFolder:
        """Return the ``ReportFolder`` for the cleaning stage's reports."""
        header_styles = {"clean_responses": self._parameters.header_style}
        return ReportFolder(self._spark, self.folder(CLEANING), header_styles)

    def with_extracts(self, extract_dir: str) -> tuple[Tables, DataFrame]:
        """Return the tables with extracts read from ``extract_dir``, and the quarantined lines."""
        extracts_by_name = extracts.read_extracts(self._spark, extract_dir)
        tables = self._tables.replace(
            **{name: extract.rows for name, extract in extracts_by_name.items()}
        )
        return tables, stack(
            extract.quarantine for extract in extracts_by_name.values()
        )

    def inputs(self) -> tuple[Tables, DataFrame | None]:
        """Return the tables filtered to the cohort, and quarantined lines if reading extracts."""
        extract_dir = self._parameters.extract_dir
        cohort = self._parameters.cohort
        tables, quarantine = (
            self.with_extracts(extract_dir) if extract_dir else (self._tables, None)
        )
        if cohort is not None:
            sittings = stage(steps.load_cohort_sittings(tables, cohort), "cohort")
            tables = tables.replace(activities=sittings)
        return tables, quarantine

    def cleaning(self) -> ProjectCleaning:
        """Load the project's responses and initialize the cleaning stage."""
        tables, quarantine = self.inputs()
        return ProjectCleaning(tables, self._parameters, quarantine)

    def deliver(self, cleaning: ProjectCleaning) -> DataFrame:
        """Write all reports and diagnostics, and return each report's totals from its files."""
        cleaning.run.require_input()
        report_folder = self.report_folder()
        diagnostics_folder = ReportFolder(self._spark, self.folder(DIAGNOSTICS))

        def write_tables(
            target: ReportFolder, builder: Callable[[], dict[str, DataFrame]]
        ) -> list[str]:
            tables = builder()
            target.write(**tables)
            return list(tables)

        def clean_and_report() -> list[str]:
            cleaning.clean()
            builders = [cleaning.matrices, cleaning.core_reports, cleaning.summaries]
            write_tasks = [
                partial(write_tables, report_folder, builder) for builder in builders
            ]
            write_list_effect = partial(
                write_tables, diagnostics_folder, cleaning.list_effect
            )
            *names_per_task, _ = run_concurrently(
                self._spark, [*write_tasks, write_list_effect]
            )
            return list(chain(*names_per_task))

        write_losses = partial(write_tables, diagnostics_folder, cleaning.losses)
        report_names, _ = run_concurrently(
            self._spark, [clean_and_report, write_losses]
        )
        return exports.compute_table_totals(
            {name: report_folder.read(name) for name in report_names}, _SCORE_COLUMNS
        )

    @temporary_stages()
    def pull(self) -> None:
        """Export the cohort's responses, sittings and content, then save the parameters used."""
        tables = self._tables
        sittings = stage(
            steps.load_cohort_sittings(tables, self._parameters.cohort), "cohort"
        )
        event_log = tables["item_events"]
        cohort_placements = attach(
            events.placements(event_log), sittings, ["activity_id"], "left_semi"
        )
        log_context = steps.build_log_context(tables.replace(activities=sittings))
        rebuilt_responses = events.rebuild_response_subset(
            event_log, log_context, cohort_placements
        )
        responses = stage(
            events.to_extract_schema(rebuilt_responses), "pulled-responses"
        )
        referenced_items = responses.selectExpr(
            "lower(content_item_name) AS item"
        ).distinct()
        content = tables["content_info"].selectExpr(
            "*", "lower(content_item_name) AS item"
        )
        # The parameters file is the completion marker, so clear it before overwriting the extracts.
        files.write_text(self._spark, self._saved_parameters, "{}")
        extracts.write_extracts(
            self._spark,
            self.folder(PULL),
            {
                "responses": responses.orderBy(
                    "activity_id", "item_position", "content_item_id"
                ),
                "activities": sittings,
                "content_info": attach(
                    content, referenced_items, ["item"], "left_semi"
                ).distinct(),
            },
        )
        files.write_text(
            self._spark, self._saved_parameters, self._parameters.to_json()
        )

    def is_pulled(self) -> bool:
        """Return whether the pull directory contains a completed export of the same cohort."""
        if not files.exists(self._spark, self._saved_parameters):
            return False
        saved_parameters = json.loads(
            files.read_text(self._spark, self._saved_parameters)
        )
        return (
            saved_parameters.get("cohort")
            == json.loads(self._parameters.to_json())["cohort"]
        )


class ProjectCleaning:
    """A project's second stage: clean responses, filter to the item list, and build reports.

    Responses are staged twice with the same bucketing: after loading and after cleaning.
    """

    def __init__(
        self,
        tables: Tables,
        parameters: ProjectParameters,
        quarantine: DataFrame | None = None,
    ) -> None:
        self._tables = tables
        self._parameters = parameters
        self._quarantine = quarantine
        self._all_cleaned: DataFrame | None = None
        load_options = parameters.loading
        buckets = SittingBuckets.for_rows(tables["responses"])
        self._buckets = buckets
        matrix_source_columns = {*parameters.matrix_columns.values()} & {
            *RESPONSES.names,
            *ACTIVITIES.names,
        }
        extra_columns = sorted({*load_options.extra_columns, *matrix_source_columns})

        def load_responses() -> DataFrame:
            responses = steps.load_complete_responses(tables, load_options, buckets)
            return buckets.stage(
                prepare.drop_unused_columns(responses, extra_columns), "loaded"
            )

        self._loaded, self.versions, self.order = run_concurrently(
            tables.spark,
            [
                load_responses,
                lambda: stage(steps.versions(tables), "versions"),
                lambda: steps.load_project_item_list(tables, parameters),
            ],
        )
        self.run = steps.start_run(
            tables,
            parameters.cleaning,
            item_versions=self.versions,
            loaded=self._loaded,
            buckets=buckets,
            loading=replace(load_options, extra_columns=extra_columns),
        )

    def clean(self) -> DataFrame:
        """Return cleaned responses filtered to the item list. Cleaning runs on first call only."""
        if self._all_cleaned is None:
            self._all_cleaned = self._buckets.stage(self.run.cleaned(), "cleaned")
        return lists.restrict_to_items(self._all_cleaned, self.order)

    @cached_property
    def item_report(self) -> DataFrame:
        """Statistics for the items in the item list."""
        return stage(
            reports.item_statistics(self.clean(), self.versions),
            "item-report",
            keep=True,
        )

    def core_reports(self) -> dict[str, DataFrame]:
        """Return the cleaned responses, funnel, rejects and item report, each sorted for export."""
        return {
            "clean_responses": exports.format_responses_for_export(
                self.clean(), self._parameters.loading
            ),
            **exports.build_funnel_and_rejects(self.run),
            "item_statistics": exports.sort_by_item_list(self.item_report, self.order),
        }

    def summaries(self) -> dict[str, DataFrame]:
        """Build the per-sitting and per-student summaries."""
        test_map = (
            None if self._parameters.cleaning.question_bank else self.run.test_map
        )
        student_summary = stage(
            reports.student_summary(self.clean(), test_map), "student-summary"
        )
        return {
            "activity_summary": reports.activity_summary(self.clean()),
            "student_summary": exports.pivot_student_summary(student_summary),
        }

    def matrices(self) -> dict[str, DataFrame]:
        """Build wide-format matrices for the configured columns."""
        parameters = self._parameters
        item_order = self.order
        cleaned_responses = self.clean()
        if item_order is None and parameters.items_by_position:
            item_order = matrices.build_display_order(cleaned_responses)
        return exports.build_wide_matrices(
            cleaned_responses,
            item_order,
            parameters.matrices,
            parameters.matrix_columns,
        )

    def losses(self) -> dict[str, DataFrame]:
        """Report data lost to quarantine, joins or missing content before the cleaning rules."""
        activities = self._tables["activities"]
        content = self._tables["content_info"]
        row_counts = prepare.join_row_counts(
            self._loaded, activities, self.versions, self._buckets
        )
        return {
            "join_row_counts": row_counts,
            "unmatched_content": prepare.reconcile_content(self._loaded, content),
            **(
                {}
                if self._quarantine is None
                else {"quarantined_lines": self._quarantine}
            ),
        }

    def list_effect(self) -> dict[str, DataFrame]:
        """Report the data excluded by the item list filter."""
        self.clean()
        return {
            "item_list_effect": exports.item_list_effect(self._all_cleaned, self.order)
        }
