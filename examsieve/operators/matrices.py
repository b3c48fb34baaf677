"""Student-by-item matrices, in long format for processing and wide format for export."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    expr,
    from_json,
    lit,
    posexplode,
    when,
)

from examsieve.functions import plain_decimal
from examsieve.operators.grouping import (
    attach,
    derive_columns,
    sort_key,
    stack,
    summarize,
)
from examsieve.operators.reports import first_exposures
from examsieve.schemas import ITEM_KEY

# Maps each exported matrix to its source column in the cleaned responses.
MATRIX_VALUE_COLUMNS = {
    "score": "item_score",
    "response": "response",
    "milliseconds": "milliseconds_used",
}


@dataclass(frozen=True)
class MatrixStyle:
    """Missing-value codes, and whether rows without a positive duration count as not seen."""

    omitted_code: str = "."
    not_seen_code: str = "-99"
    positive_durations_only: bool = False


def get_earliest_exposures(cleaned: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per student and item, with ``columns`` from the earliest exposure."""
    order_key = sort_key("timestamp_created", "activity_id", "item_position")
    value_columns = sorted(
        {"item_status", "attempted", *columns} - {"student_id", *ITEM_KEY}
    )
    exposures = summarize(
        first_exposures(cleaned),
        ["student_id", *ITEM_KEY],
        earliest=f"min_by(struct({', '.join(value_columns)}), {order_key})",
    )
    return exposures.selectExpr("student_id", *ITEM_KEY, "earliest.*")


def build_matrix_cells(
    cleaned: DataFrame,
    style: MatrixStyle = MatrixStyle(),
    matrices: Mapping[str, str] = MATRIX_VALUE_COLUMNS,
) -> DataFrame:
    """Build one row per student and item, with a ``<matrix>_cell`` string column per matrix."""
    if style.positive_durations_only:
        cleaned = cleaned.filter("milliseconds_used > 0")
    not_seen = lit(style.not_seen_code)
    missing_code = when(expr("item_status = 'not-reached'"), not_seen).when(
        expr("NOT attempted"), style.omitted_code
    )
    dtypes = dict(cleaned.dtypes)
    cell_exprs = {
        f"{matrix}_cell": coalesce(
            missing_code,
            (
                plain_decimal(column)
                if dtypes[column] == "double"
                else expr(f"string({column})")
            ),
            not_seen,
        )
        for matrix, column in matrices.items()
    }
    exposures = get_earliest_exposures(cleaned, list(matrices.values()))
    return derive_columns(exposures, **cell_exprs).selectExpr(
        "student_id", *ITEM_KEY, *cell_exprs
    )


def build_display_order(cleaned: DataFrame) -> DataFrame:
    """Assign each item an ``ordinal`` that sorts by its first form, then its display position."""
    order_key = sort_key("template_name", "item_section_position")
    return summarize(first_exposures(cleaned), ITEM_KEY, ordinal=f"min({order_key})")


def collect_pivot_values(
    df: DataFrame, column: str, order_by: Sequence[str] = ()
) -> list[str]:
    """Collect the distinct non-null pivot values of ``column``, sorted by ``order_by``, then value.

    As with Spark's own pivot, exceeding ``spark.sql.pivotMaxValues`` raises an error: such a table
    is only usable in long format.
    """
    limit = int(df.sparkSession.conf.get("spark.sql.pivotMaxValues"))
    ranked = summarize(df, [column], place=f"min({sort_key(*order_by, column)})")
    top_values = (
        ranked.filter(f"{column} IS NOT NULL").orderBy("place").limit(limit + 1)
    )
    values = [row[0] for row in top_values.selectExpr(column).collect()]
    if len(values) > limit:
        raise ValueError(
            f"Over {limit} values of {column}; use the long form of this table."
        )
    return values


def gather_cells(
    cells: DataFrame,
    key: str,
    label_column: str,
    labels: Sequence[str],
    value_columns: Sequence[str],
) -> DataFrame:
    """Aggregate the cells matching ``labels`` into a sorted ``entries`` array per ``key``.

    Cells must be unique per key and label, so the array size is bounded by the number of labels.
    """
    entry_struct = f"struct(place, {', '.join(value_columns)})"
    indexed_cells = attach(
        cells,
        _enumerate_labels(cells.sparkSession, labels, label_column),
        [label_column],
    )
    return summarize(
        indexed_cells, [key], entries=f"sort_array(collect_list({entry_struct}))"
    )


def sort_by_key(gathered: DataFrame, key: str, value_column: str) -> DataFrame:
    """Sort :func:`gather_cells` output by ``key``, shuffling and keeping only one value column."""
    projected = gathered.selectExpr(
        key, "entries.place AS place", f"entries.{value_column} AS {value_column}"
    )
    return projected.orderBy(key).selectExpr(
        key, f"arrays_zip(place, {value_column}) AS entries"
    )


def pivot_cells(
    gathered: DataFrame,
    key: str,
    labels: Sequence[str],
    value_column: str,
    fill_value: str | int,
) -> DataFrame:
    """Pivot one value column of :func:`gather_cells` output to ``key`` plus a column per label.

    Spark's pivot on strings compares every cell with every column. This builds each row in a
    single pass instead, by padding the gap before each entry with ``fill_value``.
    """
    gap_size = "entry.place - coalesce(get(entries, n - 1).place, -1) - 1"
    row_expr = f"""concat(
        flatten(transform(entries, (entry, n) ->
            array_append(array_repeat(absent, {gap_size}), entry.{value_column}))),
        array_repeat(absent, {len(labels)} - element_at(entries, -1).place - 1))"""
    value_type = gathered.schema["entries"].dataType.elementType[value_column].dataType
    dense_rows = derive_columns(
        gathered, absent=lit(fill_value).cast(value_type)
    ).selectExpr(key, f"{row_expr} AS row")
    return dense_rows.selectExpr(key, *(f"row[{i}]" for i in range(len(labels)))).toDF(
        key, *labels
    )


def with_form_columns(students: DataFrame, forms: Sequence[str]) -> DataFrame:
    """Replace a student summary's ``form_list`` with ``incl_<form>`` columns, null if not taken."""
    base_columns = [name for name in students.columns if name != "form_list"]
    form_exprs = (
        f"if(array_contains(form_list, all_forms[{i}]), forms_taken, NULL)"
        for i in range(len(forms))
    )
    wide = derive_columns(students, all_forms=_string_array(forms)).selectExpr(
        *base_columns, *form_exprs
    )
    return wide.toDF(*base_columns, *(f"incl_{form}" for form in forms))


def count_cells(
    wide: Mapping[str, DataFrame], items: Sequence[str], style: MatrixStyle
) -> DataFrame:
    """Count the populated, omitted and not-seen cells per wide matrix and item column."""
    cells = _unpivot_matrices(wide)
    counts = summarize(
        cells,
        ["matrix", "place"],
        cells="count(*)",
        omitted=count_if(expr("cell") == style.omitted_code),
        not_seen=count_if(expr("cell") == style.not_seen_code),
    )
    matrix_names = explode(_string_array(list(wide)))
    matrix_columns = derive_columns(
        _enumerate_labels(cells.sparkSession, items, *ITEM_KEY), matrix=matrix_names
    )
    return matrix_columns.join(counts, ["matrix", "place"], "left").selectExpr(
        "matrix",
        "place + 1 AS column_no",
        *ITEM_KEY,
        "coalesce(cells - omitted - not_seen, 0) AS value_cells",
        "coalesce(omitted, 0) AS omitted_cells",
        "coalesce(not_seen, 0) AS not_seen_cells",
    )


def get_seen_cells(
    wide: Mapping[str, DataFrame], items: Sequence[str], style: MatrixStyle
) -> DataFrame:
    """Unpivot wide matrices to cells with their item and column number, excluding not-seen ones."""
    cells = _unpivot_matrices(wide).filter(~col("cell").eqNullSafe(style.not_seen_code))
    return attach(
        cells, _enumerate_labels(cells.sparkSession, items, *ITEM_KEY), ["place"]
    ).selectExpr("matrix", "student_id", *ITEM_KEY, "place + 1 AS column_no", "cell")


def _unpivot_matrices(wide: Mapping[str, DataFrame]) -> DataFrame:
    explode_expr = "posexplode(CAST(array(* EXCEPT (student_id)) AS ARRAY<STRING>)) AS (place, cell)"
    return stack(
        derive_columns(df.selectExpr("student_id", explode_expr), matrix=lit(name))
        for name, df in wide.items()
    )


def _enumerate_labels(
    spark: SparkSession, labels: Sequence[str], name: str
) -> DataFrame:
    one_row = spark.range(1, numPartitions=1)
    return one_row.select(posexplode(_string_array(labels))).toDF("place", name)


def _string_array(values: Sequence[str]) -> Column:
    # A JSON literal is sent to the JVM in a single call and avoids SQL-quoting the values.
    return from_json(lit(json.dumps(list(values))), "array<string>")
