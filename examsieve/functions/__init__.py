"""Column expressions. Each takes a column name or SQL expression and runs inside the JVM."""

from examsieve.functions.answers import canonical_answer, strip_white_space
from examsieve.functions.numbers import (
    digits_to_long,
    is_digit_string,
    pearson,
    plain_decimal,
    settled,
)
from examsieve.functions.times import time_slot, truncate_time

__all__ = [
    "canonical_answer",
    "digits_to_long",
    "is_digit_string",
    "pearson",
    "plain_decimal",
    "settled",
    "strip_white_space",
    "time_slot",
    "truncate_time",
]
