"""``TIMESTAMP_NTZ`` arithmetic that is independent of the session time zone.

``date_trunc`` converts to the session time zone first, which shifts timestamps that fall in a
daylight saving gap.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

_FIELDS = ("year", "month", "day", "hour", "minute", "second")
_FIELD_MINIMUMS = ("1", "1", "1", "0", "0", "0")


def truncate_time(timestamp: str, unit: str) -> Column:
    """Truncate ``timestamp`` to the start of its year, month, day, hour, minute or second."""
    cutoff = _FIELDS.index(unit) + 1
    fields = [
        *(f"{field}({timestamp})" for field in _FIELDS[:cutoff]),
        *_FIELD_MINIMUMS[cutoff:],
    ]
    return expr(f"make_timestamp_ntz({', '.join(fields)})")


def time_slot(timestamp: str, minutes: int) -> Column:
    """Return the index of the ``minutes``-long tumbling window that contains ``timestamp``."""
    return expr(
        f"({timestamp} - TIMESTAMP_NTZ '0001-01-01') DIV INTERVAL {minutes:d} MINUTES"
    )
