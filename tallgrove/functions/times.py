"""UTC date and time expressions that are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SECONDS_PER_DAY = 86_400


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def utc_clock(timestamp: Column | str) -> Column:
    """Format the UTC time of day as ``HHmmss``, e.g. ``150407``."""
    second_of_day = F.pmod(F.unix_seconds(timestamp), F.lit(_SECONDS_PER_DAY))
    hhmmss = (
        F.floor(second_of_day / 3600) * 10_000
        + F.floor(second_of_day % 3600 / 60) * 100
        + second_of_day % 60
    )
    return F.lpad(hhmmss.cast("string"), 6, "0")


def utc_stamp(timestamp: Column | str) -> Column:
    """Format the UTC date and time as ``yyyyMMdd_HHmmss``, e.g. ``20241005_150407``."""
    return F.concat(
        F.date_format(utc_date(timestamp), "yyyyMMdd"), F.lit("_"), utc_clock(timestamp)
    )
