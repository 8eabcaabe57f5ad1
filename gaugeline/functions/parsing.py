"""Lenient parsing of string columns: malformed values become null instead of failing the job.

Each function takes a column name or a SQL expression.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr, upper

from gaugeline.functions.clock import SECOND

_DECIMAL_CHARS_PATTERN = r"^[-+.0-9eE ]++\z"
_GAUGE_TIME_FORMAT = "yyyy-MM-dd HH:mm"
_MAX_SOLVER_SECONDS = 9e9


def _parse_decimal_sql(text: str) -> str:
    return f"if({text} RLIKE r'{_DECIMAL_CHARS_PATTERN}', try_cast({text} AS double), NULL)"


def number(text: str) -> Column:
    """Parse ASCII decimal notation as a finite double, ignoring surrounding spaces.

    The cast alone would also accept ``nan``, ``inf``, ``1d`` and hexadecimal notation.
    """
    return expr(
        f"nullif(nullif({_parse_decimal_sql(text)}, double('inf')), double('-inf'))"
    )


def numbers(texts: str) -> Column:
    """Parse each element of a string array with the same rules as ``number``."""
    parsed = f"transform({texts}, text -> {_parse_decimal_sql('text')})"
    return expr(
        f"transform({parsed}, parsed -> if(abs(parsed) < double('inf'), parsed, NULL))"
    )


def strip_whitespace(text: str) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return expr(rf"regexp_replace({text}, r'(?U)^\s+|\s+\z', '')")


def is_true(text: str) -> Column:
    """Return true if the trimmed value is TRUE (case-insensitive), and false otherwise, including for null."""
    return upper(strip_whitespace(text)).eqNullSafe("TRUE")


def parse_gauge_time(text: str) -> Column:
    """Parse a valid timestamp in the exact format ``yyyy-MM-dd HH:mm`` as a ``timestamp_ntz``.

    The cast validates the digits and the calendar date, but also accepts other formats. Checking a few bytes
    rejects those at a fraction of the cost of a regular expression.
    """
    separators = [
        (pos, char)
        for pos, char in enumerate(_GAUGE_TIME_FORMAT, start=1)
        if not char.isalpha()
    ]
    format_checks = [
        f"octet_length({text}) = {len(_GAUGE_TIME_FORMAT)}",
        *(
            f"substr(binary({text}), {pos}, 1) = binary('{char}')"
            for pos, char in separators
        ),
        f"substr(binary({text}), -1) >= binary('0') AND substr(binary({text}), -1) <= binary('9')",
    ]
    return expr(
        f"if({' AND '.join(format_checks)}, try_cast({text} AS timestamp_ntz), NULL)"
    )


def parse_solver_time(seconds: str) -> Column:
    """Convert a solver TIME from seconds to the nearest microsecond, or null if it is out of range."""
    # Scale the fractional part separately to avoid losing precision on large TIME values.
    fraction_micros = f"floor(({seconds} - floor({seconds})) * {SECOND} + 0.5D)"
    in_range = f"{seconds} >= 0 AND {seconds} <= {_MAX_SOLVER_SECONDS}D"
    return expr(
        f"if({in_range}, floor({seconds}) * {SECOND} + {fraction_micros}, NULL)"
    )
