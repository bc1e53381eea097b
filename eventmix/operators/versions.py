"""Versions of events: later files re-issue events, and each version is current for a while."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventmix.functions.dates import event_day

# What decides which of an event's rows is current, most important first.
VERSION_ORDER = ["file_day", "date_added", "num_mentions", "event_code", "actor1_country_code"]


def version_intervals(events: DataFrame) -> DataFrame:
    """The versions of each event, with the file days from and until which they were current.

    Output: ``global_event_id``, the columns of ``VERSION_ORDER``, ``day``,
    ``known_from`` and ``known_until``, the latter excluded and null for the
    current version. Rows without a valid event day are left out. Of the rows of
    one file day only the greatest counts, which a partial aggregate finds, so an
    event repeated very often is a row per file day when its versions are put in
    order.
    """
    rows = events.where(event_day("date_added").isNotNull())
    best = rows.groupBy("global_event_id", "file_day").agg(F.max(F.struct(*VERSION_ORDER)).alias("version"))
    following = F.lead("file_day").over(Window.partitionBy("global_event_id").orderBy("file_day"))
    return best.select(
        "global_event_id", "version.*", F.col("file_day").alias("known_from"), following.alias("known_until")
    ).withColumn("day", event_day("date_added"))


def known_on(versions: DataFrame, days: Sequence[dt.date]) -> DataFrame:
    """The versions that were current on each of some days, with ``known_on``."""
    listed = F.array(*map(F.lit, sorted(days)))
    current = lambda day: (F.col("known_from") <= day) & (F.col("known_until").isNull() | (day < F.col("known_until")))
    return versions.select("*", F.explode(F.filter(listed, current)).alias("known_on"))
