"""Hour and day buckets and calendar parts of wall-clock (timestamp_ntz) values.

``date_trunc`` returns a zoned timestamp, so buckets are built from the date
and the hour instead: the result never depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def day_start(ts: Column) -> Column:
    """Midnight of the day, as timestamp_ntz."""
    return ts.cast("date").cast("timestamp_ntz")


def hour_start(ts: Column) -> Column:
    """The timestamp truncated to its hour, as timestamp_ntz."""
    return F.timestamp_add("HOUR", F.hour(ts), day_start(ts))


def day_of_week(ts: Column) -> Column:
    """0 = Sunday ... 6 = Saturday."""
    return (F.dayofweek(ts) - 1).cast("int")


def day_number(ts: Column) -> Column:
    """Days since 1970-01-01, for range frames over dates."""
    return F.unix_date(ts.cast("date"))


def calendar_columns(ts: Column, names: dict[str, str]) -> dict[str, Column]:
    """Calendar parts of ``ts`` under the given output names.

    ``names`` maps any of hour, date, dow, hour_of_day, month, year to a column name.
    """
    parts = {
        "hour": hour_start(ts),
        "date": day_start(ts),
        "dow": day_of_week(ts),
        "hour_of_day": F.hour(ts).cast("int"),
        "month": F.month(ts).cast("int"),
        "year": F.year(ts).cast("int"),
    }
    return {out: parts[part] for part, out in names.items()}
