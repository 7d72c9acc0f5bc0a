"""Calendar fields of event times.

The survey tables store times as ``TIMESTAMP_NTZ`` holding UTC wall-clock
values, so dates, months and hours come straight from the stored value and
do not depend on the session time zone. (For zone-aware ``TIMESTAMP``
columns the session time zone applies; sessions built by ``session.py`` use
UTC.)
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MICROS_PER_HOUR = 3_600_000_000


def utc_date(ts: Column) -> Column:
    """The calendar date of a time."""
    return F.to_date(ts)


def utc_month(ts: Column) -> Column:
    """First day of the month of a time."""
    return F.trunc(F.to_date(ts), "month")


def utc_hour(ts: Column) -> Column:
    """The time truncated to its hour, of the same timestamp type as the input."""
    return F.window(ts, "1 hour").getField("start")


def hours_between(later: Column, earlier: Column) -> Column:
    """later minus earlier in hours, as a double."""
    return F.timestamp_diff("MICROSECOND", earlier, later).cast("double") / F.lit(float(_MICROS_PER_HOUR))


def epoch_micros(ts: Column) -> Column:
    """Microseconds from 1970 to a UTC wall-clock time, as a whole number."""
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), ts)


def utc_instant(ts: Column) -> Column:
    """A UTC wall-clock ``TIMESTAMP_NTZ`` as the ``TIMESTAMP`` instant it names.

    Exact whatever the session time zone: the microseconds since the epoch
    are counted on the wall clock, then read as an instant.
    """
    return F.timestamp_micros(epoch_micros(ts))


def with_instants(df: DataFrame, columns) -> DataFrame:
    """df with the named UTC wall-clock columns turned into instants (others unchanged)."""
    kinds = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    return df.select(
        *[utc_instant(F.col(c)).alias(c) if c in columns and kinds[c] == "timestamp_ntz" else F.col(c) for c in df.columns]
    )
