"""Additional exports driven by a project's parameter file: scores, matrices and an audit."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from examsieve.concurrency import run_concurrently
from examsieve.operators import audit, lists, matrices
from examsieve.operators.grouping import derive_columns, stack
from examsieve.plans import exports, steps
from examsieve.plans.audit import build_audit_tables, write_audit
from examsieve.plans.parameters import (
    ProjectParameters,
    read_parameters,
    validate_unique_names,
)
from examsieve.plans.projects import AUDIT, Project
from examsieve.schemas import CLEANED_RESPONSES, FUNNEL, SCORED_RESPONSES
from examsieve.sources.bundle import ParquetBundle
from examsieve.sources.scratch import stage, temporary_stages
from examsieve.sources.tables import Tables


@temporary_stages()
def export_scored_responses(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    parameter_files: Sequence[str] = (),
) -> DataFrame:
    """Export bank and sectioned projects' responses, with section, sitting and student scores.

    Each parameter file sets ``question_bank`` or ``by_section``; by default there is one project of
    each type. Also writes their funnels and rejects. Returns the main columns of all exported rows,
    read back from the output. Scores that do not apply to a project's type are null.
    """
    projects = [read_parameters(spark, path) for path in parameter_files] or [
        read_parameters(spark, None, name)
        for name in ("bank_sessions", "sectioned_tests")
    ]
    validate_unique_names(projects)
    export_project = partial(_export_scored, Tables(spark, data_dir), output_dir)
    return stack(
        run_concurrently(
            spark, [partial(export_project, project) for project in projects]
        )
    )


@temporary_stages()
def export_chosen_matrices(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    parameter_file: str | None = None,
) -> DataFrame:
    """Write a student-by-item matrix for each of a project's ``matrix_columns``.

    Returns each written cell with its ``matrix`` and ``column_no``, excluding unseen items.
    """
    parameters = read_parameters(spark, parameter_file, "chosen_matrices")
    project = Project(Tables(spark, data_dir), parameters, output_dir)
    wide_matrices = project.cleaning().matrices()
    report_folder = project.report_folder()
    report_folder.write(**wide_matrices)
    item_columns = next(iter(wide_matrices.values())).columns[1:]
    exported_matrices = {
        parameters.matrix_columns[name]: report_folder.read(name)
        for name in wide_matrices
    }
    return matrices.get_seen_cells(exported_matrices, item_columns, parameters.matrices)


@temporary_stages()
def audit_project_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    parameter_file: str | None = None,
    reuse_run: bool = False,
) -> DataFrame:
    """Run a project, then audit the responses and funnel read back from its output.

    With ``reuse_run``, the existing reports in ``output_dir`` are audited without being rewritten.
    Writes the ten audit tables to the project directory and returns a per-item overview.
    """
    parameters = read_parameters(spark, parameter_file, "whole_extract")
    project = Project(Tables(spark, data_dir), parameters, output_dir)
    cleaning = project.cleaning()
    report_folder = project.report_folder()
    if not reuse_run:
        project.deliver(cleaning)
    exported_df = derive_columns(
        report_folder.read_leading("clean_responses", CLEANED_RESPONSES),
        # Empty strings are read from CSV as null, but an attempted item never has a null response.
        response="if(attempted, coalesce(response, ''), response)",
    )
    audit_tables = build_audit_tables(
        stage(exported_df, "written-responses"),
        report_folder.read_leading("cleaning_funnel", FUNNEL),
        cleaning.run.prepared_rows(),
        cleaning.versions,
        cleaning.order,
    )
    return audit.build_item_overview(
        write_audit(ParquetBundle(spark, project.folder(AUDIT)), audit_tables)
    )


def _export_scored(
    tables: Tables, output_dir: str | None, parameters: ProjectParameters
):
    project = Project(tables, parameters, output_dir)
    settings = parameters.cleaning
    input_tables, _ = project.inputs()
    if settings.question_bank:
        run = steps.start_bank_run(input_tables, settings, parameters.loading)
    elif settings.by_section:
        run = steps.start_section_run(input_tables, settings)
    else:
        raise ValueError(
            f"{parameters.report_name} sets neither question_bank nor by_section."
        )
    filtered_df = lists.restrict_to_items(
        run.cleaned(), steps.load_project_item_list(input_tables, parameters)
    )
    report_folder = project.report_folder()
    report_folder.write(
        clean_responses=exports.format_responses_for_export(
            filtered_df, parameters.loading
        ),
        **exports.build_funnel_and_rejects(run),
    )
    exported_df = report_folder.read("clean_responses").to(SCORED_RESPONSES)
    return exported_df.select(lit(parameters.report_name).alias("project"), "*")
