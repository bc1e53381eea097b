"""Jobs on the store of daily event files: what is stored, what to read, what to ingest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmix.functions.dates import day_file_name
from eventmix.operators.analysis import analyse
from eventmix.operators.calendar import AnalysisSpec
from eventmix.plans.analysis import write_results
from eventmix.plans.common import DEFAULT_SPEC
from eventmix.session import scratch_path
from eventmix.sources import day_store
from eventmix.sources.ingest import ingest_pending, spec_days
from eventmix.sources.store_index import complete_days, latest_entries
from eventmix.sources.tables import NEWS_EVENT_COLUMNS, news_events, read_table

_PENDING_CAL_SQL = """
SELECT DISTINCT CAST(DATE '2020-05-30' - CAST(b * 365 + k AS INTEGER) AS DATE) AS file_day
FROM range(2) tb(b), range(180) tk(k)
"""


def _listing(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "store_index")


def pending_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default-calendar days whose daily file is not stored complete, with the file name."""
    days = spec_days(spark, DEFAULT_SPEC)
    stored = complete_days(_listing(spark, data_dir))
    return days.join(stored, "file_day", "left_anti").select(
        "file_day", day_file_name("file_day").alias("file_name")
    )


PENDING_DAYS_SQL = f"""
SELECT file_day, 'news_events_' || strftime(file_day, '%Y%m%d') || '.csv' AS file_name
FROM ({_PENDING_CAL_SQL})
WHERE file_day NOT IN (SELECT file_day FROM store_index WHERE status = 'complete')
"""


def calendar_file_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every day the default analysis reads, its file name and whether it is stored complete."""
    days = spec_days(spark, DEFAULT_SPEC)
    stored = complete_days(_listing(spark, data_dir)).withColumn("_stored", F.lit(True))
    return days.join(stored, "file_day", "left").select(
        "file_day",
        day_file_name("file_day").alias("file_name"),
        F.coalesce("_stored", F.lit(False)).alias("stored"),
    )


CALENDAR_FILE_LIST_SQL = f"""
SELECT file_day, 'news_events_' || strftime(file_day, '%Y%m%d') || '.csv' AS file_name,
       file_day IN (SELECT file_day FROM store_index WHERE status = 'complete') AS stored
FROM ({_PENDING_CAL_SQL})
"""


def store_day_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current state of each listed day file, from its latest listing entry."""
    return latest_entries(_listing(spark, data_dir))


STORE_DAY_STATUS_SQL = """
SELECT file_day, status, origin, file_name, timezone('UTC', stored_at) AS stored_at, size_bytes FROM store_index
QUALIFY row_number() OVER (PARTITION BY file_day ORDER BY stored_at DESC) = 1
"""


def pruned_day_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event rows of the default calendar's file days only; the day ranges reach the scan."""
    return news_events(spark, data_dir).where(DEFAULT_SPEC.day_predicate("file_day")).select(
        "global_event_id", "file_day", "date_added", "actor1_country_code", "event_code"
    )


PRUNED_DAY_SCAN_SQL = f"""
SELECT global_event_id, file_day, date_added, actor1_country_code, event_code FROM news_events
WHERE file_day IN ({_PENDING_CAL_SQL})
"""


def write_day_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the event table as one headered text folder per file day, rewrite the latest day, read back.

    The second write of the latest day's rows replaces that day's folder, so
    every day reads back with exactly its source rows.
    """
    events = news_events(spark, data_dir)
    path = scratch_path(spark, "day-store")
    day_store.write_days(events, path)
    latest = events.agg(F.max("file_day")).first()[0]
    day_store.write_days(events.where(F.col("file_day") == F.lit(latest)), path)
    stored = day_store.read_days(spark, path, NEWS_EVENT_COLUMNS)
    return stored.groupBy("file_day").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("global_event_id").alias("distinct_ids")
    )


WRITE_DAY_PARTITIONS_SQL = """
SELECT file_day, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(DISTINCT global_event_id) AS BIGINT) AS distinct_ids
FROM news_events GROUP BY 1
"""


def ingest_pending_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the rows of every pending default-calendar day into a new day store.

    Days stored complete according to the listing are neither read nor
    written. The report (one row per pending day with ``rows_written``) is the
    listing entry the run recorded; a second run finds nothing to do.
    """
    root = scratch_path(spark, "ingest")
    return ingest_pending(
        spark,
        source=news_events(spark, data_dir),
        listing=_listing(spark, data_dir),
        spec=DEFAULT_SPEC,
        store_path=f"{root}/store",
        listing_path=f"{root}/listing",
    )


INGEST_PENDING_DAYS_SQL = f"""
SELECT p.file_day, CAST(COUNT(e.file_day) AS BIGINT) AS rows_written
FROM ({PENDING_DAYS_SQL}) p LEFT JOIN news_events e ON e.file_day = p.file_day
GROUP BY 1
"""


def report_on_store(
    spark: SparkSession,
    *,
    source: DataFrame,
    listing: DataFrame,
    store_path: str,
    listing_path: str,
    out: str,
    spec: AnalysisSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Complete the day store from ``source``, analyse the stored files and write the results to ``out``.

    Only the calendar's day folders are read. A second run finds no pending day,
    so it leaves the store as it is; it needs an ``out`` folder of its own.
    """
    ingest_pending(
        spark, source=source, listing=listing, spec=spec, store_path=store_path, listing_path=listing_path
    )
    columns = ["global_event_id", "date_added", "actor1_country_code", "event_code", "file_day"]
    return write_results(spark, analyse(spark, day_store.read_days(spark, store_path, columns), spec), out)
