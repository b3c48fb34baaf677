"""Numeric parsing, formatting and correlation expressions that do not raise in ANSI mode."""

from __future__ import annotations

import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import expr, when

_CODE_POINT_SCAN_LIMIT = 0x20000
_MAX_FRACTION_DIGITS = 340


def is_digit_string(text: str) -> Column:
    """Check whether ``text`` consists solely of one or more Unicode decimal digits."""
    return expr(rf"{text} RLIKE r'\A\p{{Nd}}+\z'")


def digits_to_long(text: str) -> Column:
    """Parse a digit string as a long; null for any other text or on 64-bit overflow."""
    unicode_digits, ascii_digits = _build_digit_translation()
    number = expr(
        f"try_cast(translate({text}, '{unicode_digits}', '{ascii_digits}') AS BIGINT)"
    )
    return when(is_digit_string(text), number)


def plain_decimal(number: str) -> Column:
    """Format a double as its shortest string with at least one decimal place and no exponent."""
    pattern = "0.0" + "#" * (_MAX_FRACTION_DIGITS - 1)
    text = f"string({number})"
    return expr(
        f"if(contains({text}, 'E'), format_number({number}, '{pattern}'), {text})"
    )


def settled(total: str) -> Column:
    """Round a score total so that ties compare equal regardless of floating-point sum order."""
    return expr(f"round({total}, 9)")


def pearson(x: str, y: str) -> Column:
    """Aggregate the Pearson correlation of two non-null columns; null if either is constant.

    The built-in ``corr`` raises on a constant column, and merged partial variances may not be
    exactly zero, so constant columns are detected by comparing their min and max.
    """
    return expr(f"""
        if(min({x}) < max({x}) AND min({y}) < max({y}),
           try_divide(covar_pop({x}, {y}), stddev_pop({x}) * stddev_pop({y})),
           NULL)""")


@cache
def _build_digit_translation() -> tuple[str, str]:
    digits = [c for c in map(chr, range(_CODE_POINT_SCAN_LIMIT)) if c.isdecimal()]
    return "".join(digits), "".join(str(unicodedata.decimal(c)) for c in digits)
