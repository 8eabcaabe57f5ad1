"""Wall-clock time expressions.

Gauges and solvers both record local time without a time zone. Operators store it in a column ``t`` as
microseconds since 1970-01-01 00:00 local time, which is independent of the session time zone, and results
expose it as ``timestamp_ntz``. Each function takes column names or SQL expressions.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr

EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"

SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR
# Time bucket width for long gauge records. Readings are at least a minute apart, so a bucket has at most 46,080.
SPAN = 32 * DAY


def from_micros(t: str) -> Column:
    """Convert epoch microseconds to a ``timestamp_ntz``."""
    return expr(f"timestampadd(MICROSECOND, {t}, {EPOCH})")


def to_micros(timestamp: str) -> Column:
    """Convert a ``timestamp_ntz`` to epoch microseconds."""
    return expr(f"bigint(CAST({timestamp} - {EPOCH} AS decimal(18, 6)) * {SECOND})")


def _floor_sql(t: str, width: int) -> str:
    return f"{t} - pmod({t}, {width}L)"


def floor_to(t: str, width: int) -> Column:
    """Round ``t`` down to the start of its period of the given width."""
    return expr(_floor_sql(t, width))


def periods_between(start: str, end: str, width: int) -> Column:
    """Return an array of the start times of all periods of the given width that overlap ``[start, end]``."""
    return expr(
        f"sequence({_floor_sql(start, width)}, {_floor_sql(end, width)}, {width}L)"
    )
