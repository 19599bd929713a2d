"""Column expressions shared by the jobs.

All helpers return built-in Spark expressions, so they stay inside whole-stage
code generation; none of them is a Python UDF.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def utc_instant(text: str) -> Column:
    """A TIMESTAMP literal for a UTC wall-clock text such as ``2026-01-01 00:00:00``.

    Built from epoch microseconds, so it does not depend on the session zone.
    """
    parsed = datetime.fromisoformat(text)
    if parsed.tzinfo is None:
        parsed = parsed.replace(tzinfo=timezone.utc)
    micros = int(parsed.timestamp()) * 1_000_000 + parsed.microsecond
    return F.timestamp_micros(F.lit(micros))


def utc_day(ts: Column | str) -> Column:
    """The UTC calendar day of a timestamp, independent of the session zone."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(col) / F.lit(MICROS_PER_DAY)).cast("int"))


def all_not_null(columns: Iterable[str]) -> Column:
    """True when every listed column holds a value."""
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in columns], F.lit(True))


def any_null(columns: Iterable[str]) -> Column:
    return ~all_not_null(columns)


def null_safe_equal(left: Iterable[Column], right: Iterable[Column]) -> Column:
    """True when each pair is equal, counting NULL equal to NULL."""
    pairs = [a.eqNullSafe(b) for a, b in zip(left, right, strict=True)]
    return reduce(lambda a, b: a & b, pairs, F.lit(True))


def sum_or_zero(column: Column | str) -> Column:
    """Document-store style sum: NULL terms are skipped and an all-NULL group sums to 0."""
    col = F.col(column) if isinstance(column, str) else column
    return F.coalesce(F.sum(col), F.lit(0))
