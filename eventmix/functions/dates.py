"""Day handling: event days from added-timestamps, UTC days, file names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventmix import params


def event_day(date_added: Column | str) -> Column:
    """The event day: the first 8 characters of ``date_added`` read as ``yyyyMMdd``.

    Null when the value is null, shorter than 8 characters, not 8 leading
    digits, or not a calendar date (month 13, day 30 of February, zeros).
    Characters after the eighth are ignored.
    """
    c = F.col(date_added) if isinstance(date_added, str) else date_added
    return F.when(
        c.rlike("^[0-9]{8}"), F.try_to_date(F.substring(c, 1, 8), "yyyyMMdd")
    )


def utc_day(ts: Column | str) -> Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_seconds(c) / F.lit(86400)).cast("int"))


def day_text(day: Column | str) -> Column:
    """A date written as ``yyyyMMdd``."""
    c = F.col(day) if isinstance(day, str) else day
    return F.date_format(c, "yyyyMMdd")


def day_file_name(day: Column | str) -> Column:
    """Name of the daily event file of a day, e.g. ``news_events_20200530.csv``."""
    return F.concat(F.lit(params.FILE_PREFIX), day_text(day), F.lit(params.FILE_SUFFIX))
