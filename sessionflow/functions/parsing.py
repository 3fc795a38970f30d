"""Column expressions that turn event text into typed values.

Every function returns a `Column` built from Spark's own expressions, so it
runs inside whole-stage code generation and works on batch and streaming
frames alike.  None of them depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sessionflow.schemas import EVENT_TIME_PATTERN

# A decimal number with optional sign, fraction and exponent, or one of the
# special values NaN and Infinity; white space around it is allowed.
DECIMAL_TEXT = r"(?i)^\s*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)(e[+-]?[0-9]+)?|[+-]?inf(inity)?|nan)\s*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def event_instant(c: Column | str) -> Column:
    """Event time text as a timestamp, NULL when the text is not a valid time.

    A valid time is ``yyyy-MM-dd HH:mm:ss``, one space and a zone id such as
    ``UTC``; the local time is read in that zone.  Impossible dates, other
    layouts and junk give NULL instead of an error.
    """
    return F.try_to_timestamp(_col(c), F.lit(EVENT_TIME_PATTERN))


def event_seconds(c: Column | str) -> Column:
    """Event time text as whole seconds since 1970-01-01 00:00:00 UTC."""
    return F.unix_seconds(event_instant(c))


def empty_to_null(c: Column | str) -> Column:
    """Text with the empty string turned into NULL; other text is unchanged."""
    c = _col(c)
    return F.when(c != "", c)


def parse_integer(c: Column | str) -> Column:
    """A base-10 integer that fits a BIGINT, else NULL.

    Surrounding white space and a sign are allowed; ``123.0`` is not an integer.
    """
    return _col(c).try_cast("bigint")


def parse_decimal(c: Column | str) -> Column:
    """A decimal number as DOUBLE, else NULL (``12,99``, ``$5.00`` and ``n/a`` are NULL)."""
    c = _col(c)
    return F.when(c.rlike(DECIMAL_TEXT), c.try_cast("double"))


def parse_price(c: Column | str) -> Column:
    """Price as the producer types it: empty or NULL is 0.0, malformed is NULL."""
    c = _col(c)
    return F.when(c.isNull() | (c == ""), F.lit(0.0)).otherwise(parse_decimal(c))


def is_malformed_integer(c: Column | str) -> Column:
    """True for text that is present, non-empty and not a BIGINT."""
    c = _col(c)
    return c.isNotNull() & (c != "") & parse_integer(c).isNull()


def is_malformed_decimal(c: Column | str) -> Column:
    """True for text that is present, non-empty and not a decimal number."""
    c = _col(c)
    return c.isNotNull() & (c != "") & ~c.rlike(DECIMAL_TEXT)


def is_malformed_time(c: Column | str) -> Column:
    """True for text that is present, non-empty and not a valid event time."""
    c = _col(c)
    return c.isNotNull() & (c != "") & event_instant(c).isNull()
