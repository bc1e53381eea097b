"""Incremental ingest of daily event files into the day store.

A day is pending when the listing has no entry of status ``'complete'`` for
it. Each run copies the source rows of the pending days into the store,
replacing any partly written day folder, and then appends one ``complete``
listing entry per day. It does so for a group of days at a time. Because the
listing is appended only after the data is committed, a run stopped midway
leaves only the days of its current group and later ones pending, and the next
run writes exactly those; days completed before the stop are not touched. A run
with nothing pending writes nothing.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmix.functions.dates import day_file_name
from eventmix.operators import calendar as cal
from eventmix.sources import day_store
from eventmix.sources.store_index import COMPLETE, complete_days

# Days that are written and listed together: few enough that a stop costs little
# work, many enough to keep a cluster busy.
DAYS_AT_A_TIME = 60

LISTING_COLUMNS = ("file_day", "file_name", "stored_at", "origin", "status", "size_bytes")


def spec_days(spark: SparkSession, spec: cal.AnalysisSpec) -> DataFrame:
    """Distinct calendar days of a parameter set as ``file_day`` (bounded by the calendar)."""
    days = cal.calendar_days(cal.slice_calendar(spec.to_frame(spark))).select(
        F.col("day").alias("file_day")
    ).distinct()
    return F.broadcast(days) if spec.calendar_rows <= cal.BROADCAST_CALENDAR_ROWS else days


def read_listing(spark: SparkSession, listing_path: str) -> DataFrame | None:
    """Entries this store has recorded so far, or ``None`` before the first run."""
    try:
        return spark.read.parquet(listing_path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def full_listing(spark: SparkSession, listing: DataFrame, listing_path: str) -> DataFrame:
    """The given listing together with the entries recorded by earlier runs."""
    base = listing.select(*LISTING_COLUMNS)
    ours = read_listing(spark, listing_path)
    return base if ours is None else base.unionByName(ours.select(*LISTING_COLUMNS))


def ingest_pending(
    spark: SparkSession,
    *,
    source: DataFrame,
    listing: DataFrame,
    spec: cal.AnalysisSpec,
    store_path: str,
    listing_path: str,
    days: DataFrame | None = None,
    files_per_day: int | None = None,
    days_at_a_time: int = DAYS_AT_A_TIME,
) -> DataFrame:
    """Ingest the pending days of ``spec``'s calendar (or of ``days``) from ``source``.

    Returns this run's report, ``file_day, rows_written``, read back from the
    listing entries the run appended. A pending day without source rows
    becomes an empty day of the store.
    """
    wanted = spec_days(spark, spec) if days is None else days.select("file_day").distinct()
    stored = complete_days(full_listing(spark, listing, listing_path))
    # The calendar bounds these days; as literals they prune both the source and the store.
    pending = sorted(r[0] for r in wanted.join(stored, "file_day", "left_anti").collect())
    if not pending:
        return spark.createDataFrame([], "file_day date, rows_written bigint")
    run_id = uuid.uuid4().hex
    for start in range(0, len(pending), days_at_a_time):
        some = pending[start : start + days_at_a_time]
        in_group = F.col("file_day").isin(some)
        day_store.write_days(source.where(in_group), store_path, files_per_day=files_per_day, days=some)
        written = (
            day_store.read_days(spark, store_path, source.columns)
            .where(in_group)
            .groupBy("file_day")
            .agg(F.count(F.lit(1)).alias("rows_written"))
        )
        _list_complete(spark, some, written, run_id, listing_path)
    return spark.read.parquet(listing_path).where(F.col("run_id") == run_id).select("file_day", "rows_written")


def _list_complete(spark: SparkSession, days: Sequence[dt.date], written: DataFrame, run_id: str, listing_path: str) -> None:
    """Append a ``complete`` entry for each of the days, with the rows that the store now holds."""
    entries = spark.createDataFrame([(day,) for day in days], "file_day date").join(written, "file_day", "left")
    entries.select(
        "file_day",
        day_file_name("file_day").alias("file_name"),
        F.current_timestamp().alias("stored_at"),
        F.lit("ingest").alias("origin"),
        F.lit(COMPLETE).alias("status"),
        F.lit(None).cast("bigint").alias("size_bytes"),
        F.coalesce("rows_written", F.lit(0).cast("bigint")).alias("rows_written"),
        F.lit(run_id).alias("run_id"),
    ).write.mode("append").parquet(listing_path)
