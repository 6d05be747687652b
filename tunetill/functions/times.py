"""Derive UTC calendar fields from epoch milliseconds, independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND_MS = 1000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

EPOCH = date(1970, 1, 1)

# Timestamps are 64-bit microsecond counts, so values beyond this limit get null calendar fields.
_MAX_TIMESTAMP_MS = (2**63 - 1) // 1000 - DAY_MS


def midnight_ms(day: date) -> int:
    """Return midnight UTC of the given date in epoch milliseconds."""
    return (day - EPOCH).days * DAY_MS


def floor_div(value: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding toward negative infinity."""
    return F.call_function("div", value, F.lit(divisor)) - (value % divisor < 0).cast(
        "long"
    )


def utc_date(ts: Column) -> Column:
    """Convert epoch milliseconds to a UTC date."""
    return F.date_from_unix_date(
        floor_div(_null_if_out_of_range(ts), DAY_MS).cast("int")
    )


def utc_hour(ts: Column) -> Column:
    """Extract the UTC hour (0-23) from epoch milliseconds."""
    return (F.pmod(ts, F.lit(DAY_MS)) / HOUR_MS).cast("int")


def week_start(day: Column) -> Column:
    """Truncate a date to the Monday of its week."""
    return F.trunc(day, "week")


def month_start(day: Column) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(day, "month")


def year_and_month(ts: Column) -> dict[str, Column]:
    """Return the ``year`` and ``month`` partition columns for event datasets."""
    day = utc_date(ts)
    return {"year": F.year(day), "month": F.month(day)}


def calendar_year_and_month(ts: Column) -> dict[str, Column]:
    """Like :func:`year_and_month`, but uses :func:`calendar_fields`; differs only before 1970."""
    fields = calendar_fields(ts)
    return {name: fields[name] for name in ("year", "month")}


def calendar_fields(ts: Column) -> dict[str, Column]:
    """Return ``start_time`` and its calendar fields, truncating ``ts`` toward zero to seconds.

    ``week`` is the ISO week although ``year`` is the calendar year, and Sunday is ``weekday`` 1.
    """
    seconds = F.call_function("div", _null_if_out_of_range(ts), F.lit(SECOND_MS))
    start_time = F.timestamp_add("SECOND", seconds, F.lit(EPOCH).cast("timestamp_ntz"))
    # Extract fields from a date; using the timestamp would cost a time zone conversion per field.
    day = F.date_from_unix_date(F.floor(seconds / (DAY_MS // SECOND_MS)).cast("int"))
    return {
        "start_time": start_time.cast("string"),
        "year": F.year(day),
        "month": F.month(day),
        "week": F.weekofyear(day),
        "weekday": F.dayofweek(day),
        "day": F.dayofmonth(day),
        "hour": utc_hour(seconds * SECOND_MS),
    }


def _null_if_out_of_range(ts: Column) -> Column:
    return F.when(ts.between(-_MAX_TIMESTAMP_MS, _MAX_TIMESTAMP_MS), ts)
