"""Jobs that apply the cleaning rules in order and expose the result of each stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from examsieve.cleaning import PRESETS, PROJECT, CleaningRun, CleaningSettings, scores
from examsieve.cleaning.ledger import REJECT_COLUMNS
from examsieve.operators import lists
from examsieve.plans import exports, steps
from examsieve.schemas import CLEANED_RESPONSES, SITTING_KEY, VERSION_KEY
from examsieve.sources.bundle import ReportFolder
from examsieve.sources.scratch import temporary_stages
from examsieve.sources.tables import Tables


def disqualify_sittings(
    spark: SparkSession, data_dir: str, settings: CleaningSettings = PROJECT
) -> DataFrame:
    """Return every sitting with its disqualification reason, if any (stage 1)."""
    sittings = steps.start_scoring_run(
        Tables(spark, data_dir), settings
    ).disqualifications()
    return sittings.selectExpr(
        "activity_id", "student_id", "template_name", "row_count", "reason"
    )


def recode_responses(
    spark: SparkSession, data_dir: str, settings: CleaningSettings = PROJECT
) -> DataFrame:
    """Recode outdated, repeated and too-fast responses in valid sittings as omitted (stage 2)."""
    return (
        steps.start_run(Tables(spark, data_dir), settings)
        .recoded_rows()
        .selectExpr(
            *SITTING_KEY,
            "item_position",
            *VERSION_KEY,
            "response",
            "item_score",
            "item_status",
            "attempted",
            "repeat_omitted",
            "omit_reason",
            "orig_response",
            "orig_score",
        )
    )


def sitting_verdicts(
    spark: SparkSession, data_dir: str, settings: CleaningSettings = PROJECT
) -> DataFrame:
    """Return every sitting with the first rule that rejects it, or null if retained (stage 3)."""
    sittings = steps.start_scoring_run(Tables(spark, data_dir), settings).sittings()
    return sittings.selectExpr("activity_id", *REJECT_COLUMNS)


def clean_responses(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: CleaningSettings = PROJECT,
) -> DataFrame:
    """Return the responses that pass all cleaning rules, with their sitting-level scores.

    Also writes them with the run's funnel and rejects. Fails if there are no responses or no
    test map.
    """
    run = steps.start_run(Tables(spark, data_dir), settings)
    run.require_input()
    cleaned = run.cleaned()
    ReportFolder(spark, output_dir).write(
        clean_responses=exports.format_responses_for_export(cleaned),
        **exports.build_funnel_and_rejects(run),
    )
    return cleaned.selectExpr(*CLEANED_RESPONSES.names)


def cleaning_funnel(
    spark: SparkSession, data_dir: str, settings: CleaningSettings = PROJECT
) -> DataFrame:
    """Count the sittings, students, items and rows loaded, removed by each rule, and retained."""
    return steps.start_scoring_run(Tables(spark, data_dir), settings).funnel()


def reject_ledger(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: CleaningSettings = PROJECT,
) -> DataFrame:
    """Return rejection reasons by student, enrollment and form, and write them as CSV."""
    rejects = steps.start_scoring_run(Tables(spark, data_dir), settings).rejects()
    ReportFolder(spark, output_dir).write(
        reject_ledger=exports.sort_rejects_for_export(rejects)
    )
    return rejects


def omission_funnel(
    spark: SparkSession, data_dir: str, settings: CleaningSettings = PROJECT
) -> DataFrame:
    """Count the responses, sittings and students each recoding rule adds to the unattempted set."""
    return steps.start_scoring_run(Tables(spark, data_dir), settings).omission_funnel()


def clean_default_preset(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each sitting's outcome under the default preset and the analyst-provided test map.

    Attempt counts and scores are null for rejected sittings. Writes the cleaned responses, funnel
    and rejects.
    """
    run = steps.start_run(Tables(spark, data_dir), PRESETS["default"])
    run.require_input()
    _write_cleaning_outputs(run, ReportFolder(spark, output_dir))
    total_exprs = (
        f"if(reason IS NULL, {c}, NULL) AS {c}"
        for c in ("num_attempted", "raw_correct")
    )
    return run.sittings().selectExpr(
        "activity_id", "student_id", "reason", *total_exprs
    )


@temporary_stages()
def clean_strict_preset(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean with all optional rules and analyst-provided lists and limits, and return the funnel.

    Writes the cleaned responses, funnel and rejects.
    """
    run = steps.start_run(Tables(spark, data_dir), PRESETS["strict"])
    run.require_input()
    folder = ReportFolder(spark, output_dir)
    _write_cleaning_outputs(run, folder)
    return folder.read("cleaning_funnel")


def clean_bank_sessions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: CleaningSettings = PRESETS["bank"],
) -> DataFrame:
    """Return the practice-bank sessions that meet the attempt threshold.

    Each row includes the session order and the session- and student-level scores. Writes the
    retained responses with these scores, plus the funnel and rejects.
    """
    run = steps.start_bank_run(Tables(spark, data_dir), settings)
    _write_cleaning_outputs(run, ReportFolder(spark, output_dir))
    return (
        run.sittings()
        .filter("reason IS NULL")
        .selectExpr(
            "activity_id",
            "student_id",
            "session_order",
            "row_count",
            "num_attempted",
            "raw_correct",
            "p_total",
            "p_plus",
            *scores.STUDENT_SCORES,
        )
    )


def section_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute scores per sitting and mapped section."""
    tables = Tables(spark, data_dir)
    responses = steps.load_raw_response_set(tables)
    sections = responses.with_sitting(
        scores.aggregate_section_totals(responses.answers)
    )
    return scores.score_sections(
        sections, lists.get_section_limits(tables["test_maps"])
    ).selectExpr(
        "activity_id",
        "section_title",
        "student_id",
        "template_name",
        "section_questions AS num_questions",
        *scores.SECTION_SCORES,
    )


def clean_sectioned_tests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    use_form_threshold: bool = False,
) -> DataFrame:
    """Score sittings with mapped sections and check each section against its attempt threshold.

    Writes the retained responses with section, sitting and student scores, plus the funnel and
    rejects.
    """
    settings = PRESETS["sections"].change(
        sections_use_form_threshold=use_form_threshold
    )
    run = steps.start_section_run(Tables(spark, data_dir), settings)
    _write_cleaning_outputs(run, ReportFolder(spark, output_dir))
    mapped_sittings = run.sittings().filter("NOT reason <=> 'unmapped_section'")
    result_cols = ["num_attempted", "raw_correct", "reason", *scores.STUDENT_SCORES]
    return mapped_sittings.selectExpr("activity_id", "student_id", *result_cols)


def _write_cleaning_outputs(run: CleaningRun, folder: ReportFolder) -> None:
    folder.write(clean_responses=run.cleaned(), **exports.build_funnel_and_rejects(run))
