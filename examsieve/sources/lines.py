"""Parse raw TSV lines into typed records and assign each line a validation status.

Spark's CSV parser accepts unclosed quotes and loosely formatted numbers, and cannot report which
line failed to parse. These expressions validate strictly and never raise errors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField

from examsieve.schemas import EXTRACT_FILES, TABLE_SCHEMAS

# Columns that must be non-null for a record to be usable, per extract.
REQUIRED_COLUMNS = {
    "responses": ("student_id", "activity_id", "item_section_position", "raw_response"),
    "activities": ("student_id", "activity_id"),
    "content_info": ("content_item_id", "content_item_name"),
}

# Possessive quantifiers keep matching linear-time and avoid stack overflows on long fields.
QUOTED_TEXT_PATTERN = r'(?:[^"]++|"")*+'
TEXT_FIELD_PATTERN = rf'(?:"{QUOTED_TEXT_PATTERN}"|(?!")[^\t]*+)'
_VALUE_PATTERNS = {
    "int": r"[+-]?\d++",
    "bigint": r"[+-]?\d++",
    "double": r"[+-]?(?:\d++\.?\d*+|\.\d++)",
    "boolean": r"(?:True|False)",
    "timestamp_ntz": r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d",
}
SPLIT_LINE_EXPR = rf"""
    transform(
        if(contains(line_text, '"'),
           regexp_extract_all(concat(line_text, '\t'), r'({TEXT_FIELD_PATTERN})\t', 1),
           split(line_text, '\t', -1)),
        field -> CASE WHEN field = '' OR field = '""' THEN NULL
                      WHEN NOT startswith(field, '"') THEN field
                      ELSE replace(substr(field, 2, length(field) - 2), '""', '"') END)"""


def has_field_count(count: int) -> str:
    """Build a SQL predicate: ``line_text`` has exactly ``count`` plain or validly quoted fields."""
    return rf"line_text RLIKE r'\A{TEXT_FIELD_PATTERN}(?:\t{TEXT_FIELD_PATTERN}){{{count - 1}}}+\z'"


def parse_lines(
    lines_df: DataFrame, table: str, required: Sequence[str] | None = None
) -> DataFrame:
    """Parse and validate the lines of the extract file for ``table``.

    Each line keeps its ``pull_id``, ``file_name`` and ``line_no``, and gains the table's columns
    and a ``verdict``: 'skipped' for the header and empty lines; 'malformed' for a wrong field
    count, an unclosed quote or a type mismatch; 'incomplete' if a required column is null;
    otherwise 'complete'. Only malformed and incomplete lines keep their ``line_text``.
    """
    schema = TABLE_SCHEMAS[table]
    required = REQUIRED_COLUMNS[table] if required is None else required
    line_pattern = r"\A" + r"\t".join(map(_field_pattern, schema)) + r"\z"
    cast_exprs = [
        f"try_cast(get(fields, {position}) AS {field.dataType.simpleString()}) AS {field.name}"
        for position, field in enumerate(schema)
    ]
    # A value that matches the pattern may still be out of range or an invalid date.
    has_cast_failure = " OR ".join(
        f"(get(fields, {position}) IS NOT NULL AND {field.name} IS NULL)"
        for position, field in enumerate(schema)
        if field.dataType != StringType()
    )
    is_incomplete = " OR ".join(f"{name} IS NULL" for name in required) or "false"
    verdict_expr = f"""
        CASE
            WHEN line_no = 1 OR line_text = '' THEN 'skipped'
            WHEN fields IS NULL OR {has_cast_failure} THEN 'malformed'
            WHEN {is_incomplete} THEN 'incomplete'
            ELSE 'complete'
        END"""
    return (
        lines_df.filter(f"file_name = '{EXTRACT_FILES[table]}'")
        .selectExpr(
            "*",
            f"if(line_text RLIKE r'{line_pattern}', {SPLIT_LINE_EXPR}, NULL) AS fields",
        )
        .selectExpr("*", *cast_exprs)
        .selectExpr("*", f"{verdict_expr} AS verdict")
        .selectExpr(
            "* EXCEPT (fields, line_text)",
            "if(verdict IN ('malformed', 'incomplete'), line_text, NULL) AS line_text",
        )
    )


def get_valid_records(parsed: DataFrame) -> DataFrame:
    """Return the complete records, deduplicated within each pull."""
    valid_df = parsed.filter("verdict = 'complete'")
    return valid_df.drop("file_name", "line_no", "verdict", "line_text").distinct()


def quarantined_lines(parsed: DataFrame) -> DataFrame:
    """Return malformed and incomplete lines with their source location, text and ``reason``."""
    return parsed.filter("verdict IN ('malformed', 'incomplete')").selectExpr(
        "pull_id", "file_name", "line_no", "verdict AS reason", "line_text"
    )


def _field_pattern(field: StructField) -> str:
    pattern = _VALUE_PATTERNS.get(field.dataType.simpleString())
    return f'(?:{pattern}||"{pattern}"|"")' if pattern else TEXT_FIELD_PATTERN
