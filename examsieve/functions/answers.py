"""Normalization of answers and answer keys, so that equivalent choices compare equal."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

# All Unicode whitespace characters as a SQL string literal; the last is the ideographic space.
_WHITE_SPACE = "'{}'".format(
    "".join(f"\\u{c:04x}" for c in range(0x3001) if chr(c).isspace())
)


def strip_white_space(text: str) -> Column:
    """Strip surrounding whitespace. Unlike ``trim``, this includes tabs and line breaks."""
    return expr(f"btrim({text}, {_WHITE_SPACE})")


def canonical_answer(answer: str, *, keep_order: bool = False) -> Column:
    """Normalize an answer with ``|``-delimited parts and ``,``-delimited choices.

    Choices are trimmed, and a single letter becomes its position in the alphabet. Each part is
    deduplicated and sorted lexicographically: ``'c, a,A|B'`` becomes ``'1,3|2'``. For ordering
    questions, set ``keep_order`` to keep choices in order of first occurrence.
    """
    sort_func = "" if keep_order else "sort_array"

    def build_normalized_expr(choices_expr: str) -> str:
        part_expr = f"array_join({sort_func}(array_distinct({choices_expr})), ',')"
        return rf"array_join(transform(split({answer}, r'\|', -1), part -> {part_expr}), '|')"

    raw_choices = "split(part, ',', -1)"
    normalized_choices = f"""transform(
        transform({raw_choices}, choice -> btrim(choice, {_WHITE_SPACE})),
        choice -> if(octet_length(choice) = 1 AND choice RLIKE '[A-Za-z]',
                     string(ascii(choice) % 32),
                     choice))"""
    # Fast paths: most answers are a number or a list of numbers and can skip some or all steps.
    return expr(f"""
        CASE WHEN NOT {answer} RLIKE '[^0-9]' THEN {answer}
             WHEN NOT {answer} RLIKE '[^0-9,|]' THEN {build_normalized_expr(raw_choices)}
             ELSE {build_normalized_expr(normalized_choices)} END""")
