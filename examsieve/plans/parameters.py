"""Project parameters, loaded from and serialized to JSON."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field
from importlib import resources
from typing import Any

from pyspark.sql import SparkSession

from examsieve.cleaning import PROJECT, CleaningSettings
from examsieve.operators.cohort import Cohort
from examsieve.operators.columns import NAME_STYLES
from examsieve.operators.matrices import MATRIX_VALUE_COLUMNS, MatrixStyle
from examsieve.sources import files

# Report tables that a project writes in addition to its matrices.
REPORT_NAMES = (
    "clean_responses",
    "cleaning_funnel",
    "reject_ledger",
    "item_statistics",
    "activity_summary",
    "student_summary",
)


@dataclass(frozen=True)
class LoadingOptions:
    """Options for loading and preparing responses.

    Attributes:
        required_columns: Rows missing any of these values are dropped, as are rows missing a
            student or sitting ID.
        rescore_rationale: Take the scores of rationale questions from the event log.
        ordered_types: Interaction types for which choice order is preserved in the answer.
        extra_columns: Additional response or sitting columns to include in the cleaned responses.
        item_info_columns: Content columns joined by the 'no_item_info' rule.
        item_info_tags: Interaction tags retained by that rule. If empty, all tags are retained.
    """

    required_columns: Sequence[str] = ()
    rescore_rationale: bool = False
    ordered_types: Sequence[str] = ()
    extra_columns: Sequence[str] = ()
    item_info_columns: Sequence[str] = ()
    item_info_tags: Sequence[str] = ()


@dataclass(frozen=True)
class ProjectParameters:
    """Configuration for one project: cohort selection, cleaning settings and report layout.

    Attributes:
        cohort: The sittings to extract and clean. If None, all sittings are used.
        extract_dir: Directory with the three extract files, read instead of the source tables.
        item_list: Name of the analyst-defined list that filters and orders the reported items.
        item_list_file: CSV file containing an item list. Takes precedence over ``item_list``.
        items_by_position: Without a list, order matrix columns by form and position, not by name.
        matrix_columns: Mapping of matrix table name to value column. Accepts any column of the
            responses, the sittings or the cleaned responses.
        header_style: Header style of the cleaned responses: 'unchanged', 'snake' or 'camel'.
    """

    report_name: str
    cohort: Cohort | None = None
    extract_dir: str | None = None
    loading: LoadingOptions = LoadingOptions()
    cleaning: CleaningSettings = PROJECT
    item_list: str | None = None
    item_list_file: str | None = None
    items_by_position: bool = False
    matrices: MatrixStyle = MatrixStyle()
    matrix_columns: Mapping[str, str] = field(default_factory=MATRIX_VALUE_COLUMNS.copy)
    header_style: str = "unchanged"

    def __post_init__(self) -> None:
        if self.header_style not in NAME_STYLES:
            raise ValueError(f"header_style must be one of {list(NAME_STYLES)}.")
        if not self.matrix_columns or not self.matrix_columns.keys().isdisjoint(
            REPORT_NAMES
        ):
            raise ValueError(
                f"matrix_columns needs one or more names other than {REPORT_NAMES}."
            )

    @classmethod
    def from_json(cls, config: Mapping[str, Any]) -> ProjectParameters:
        """Build parameters from parsed JSON. Unknown keys are rejected as likely typos."""
        cohort = config.get("cohort")
        sections = {
            "cohort": None if cohort is None else Cohort(**cohort),
            "loading": LoadingOptions(**config.get("loading", {})),
            "cleaning": CleaningSettings.from_json(config.get("cleaning", {})),
            "matrices": MatrixStyle(**config.get("matrices", {})),
        }
        return cls(**{**config, **sections})

    def to_json(self) -> str:
        """Serialize all parameters, including defaults, in the format :meth:`from_json` expects."""
        return json.dumps(asdict(self), default=sorted, indent=2, ensure_ascii=False)


def validate_unique_names(projects: Sequence[ProjectParameters]) -> None:
    """Raise ValueError on duplicate report names, whose outputs would overwrite each other."""
    if len({project.report_name for project in projects}) < len(projects):
        raise ValueError(
            "Two projects have the same report_name, and would share a folder."
        )


def read_parameters(
    spark: SparkSession, path: str | None, default_name: str = "whole_extract"
) -> ProjectParameters:
    """Read parameters from ``path`` if given, otherwise from the named bundled defaults file."""
    if path:
        text = files.read_text(spark, path)
    else:
        text = (
            resources.files(__package__)
            .joinpath("defaults", f"{default_name}.json")
            .read_text()
        )
    return ProjectParameters.from_json(json.loads(text))
