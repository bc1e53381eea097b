"""Data-quality jobs on the raw event table: dates, repeats, versions, unknown codes.

Exact repeats are found by grouping on every column, which spreads rows by a
hash of the whole row, so a day or an id holding a large share of the rows
does not land in one task; the per-day and per-id summaries that follow are
partial aggregates over the already reduced groups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventmix.functions.dates import event_day
from eventmix.operators.events import split_event_rows
from eventmix.operators.profile import day_profile, whole_row_groups
from eventmix.plans.common import write_table
from eventmix.plans.sql_parts import EVENT_DAY_SQL, GROUPS_SQL
from eventmix.session import scratch_path
from eventmix.sources.tables import news_events, read_table

# Rank error allowed to approximate quantiles, as 1 / accuracy of the sketch.
QUANTILE_ACCURACY = 10_000
# Size (log2 of buckets) of the distinct-count sketch: relative standard error
# about 0.4%. The sketch counts small sets exactly (list and set modes) and
# switches to HyperLogLog only once a day holds many ids.
DISTINCT_SKETCH_LG_K = 16
# A day's file arrives in segments of 15 minutes.
SEGMENTS_PER_DAY = 96


def event_day_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per file day and lag (file day minus event day, in days)."""
    events = news_events(spark, data_dir)
    day = event_day("date_added")
    return (
        events.select("file_day", day.alias("day"))
        .where(F.col("day").isNotNull())
        .groupBy("file_day", F.datediff("file_day", "day").cast("int").alias("lag_days"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )


EVENT_DAY_LAG_SQL = f"""
SELECT file_day, CAST(date_diff('day', day, file_day) AS INTEGER) AS lag_days, CAST(COUNT(*) AS BIGINT) AS rows
FROM (SELECT file_day, {EVENT_DAY_SQL} AS day FROM news_events) WHERE day IS NOT NULL GROUP BY 1, 2
"""


def sql_date_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribution of event day (from date_added) minus the reported sql_date, in days."""
    events = news_events(spark, data_dir)
    reported = F.when(F.col("sql_date").rlike("^[0-9]{8}$"), F.try_to_date("sql_date", "yyyyMMdd"))
    return (
        events.select("global_event_id", event_day("date_added").alias("day"), reported.alias("sql_day"))
        .where(F.col("day").isNotNull() & F.col("sql_day").isNotNull())
        .groupBy(F.datediff("day", "sql_day").cast("int").alias("lag_days"))
        .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("global_event_id").alias("ids"))
    )


SQL_DATE_LAG_SQL = f"""
SELECT CAST(date_diff('day', sql_day, day) AS INTEGER) AS lag_days, CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(COUNT(DISTINCT global_event_id) AS BIGINT) AS ids
FROM (SELECT global_event_id, {EVENT_DAY_SQL} AS day,
             CASE WHEN regexp_matches(sql_date, '^[0-9]{{8}}$')
                  THEN CAST(try_strptime(sql_date, '%Y%m%d') AS DATE) END AS sql_day
      FROM news_events)
WHERE day IS NOT NULL AND sql_day IS NOT NULL GROUP BY 1
"""


def file_day_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality profile per daily file: volume, distinct ids, exact repeats, bad dates, late and listed rows."""
    return day_profile(whole_row_groups(news_events(spark, data_dir)))


FILE_DAY_PROFILE_SQL = f"""
WITH d AS (SELECT file_day, COUNT(*) AS distinct_rows FROM (SELECT DISTINCT * FROM news_events) GROUP BY 1)
SELECT e.file_day, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(DISTINCT global_event_id) AS BIGINT) AS distinct_ids,
       CAST(COUNT(*) - MAX(d.distinct_rows) AS BIGINT) AS repeated_rows,
       CAST(SUM(CASE WHEN ({EVENT_DAY_SQL}) IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS bad_dates,
       CAST(SUM(CASE WHEN ({EVENT_DAY_SQL}) < e.file_day THEN 1 ELSE 0 END) AS BIGINT) AS late_rows,
       CAST(SUM(CASE WHEN actor1_country_code IN {GROUPS_SQL} THEN 1 ELSE 0 END) AS BIGINT) AS listed_rows
FROM news_events e JOIN d ON d.file_day = e.file_day GROUP BY 1
"""


def repeated_event_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event ids with more than one row: copies, distinct versions, first and last file day."""
    groups = whole_row_groups(news_events(spark, data_dir), ["global_event_id", "file_day"])
    return (
        groups.groupBy("global_event_id")
        .agg(
            F.sum("n").cast("bigint").alias("copies"),
            F.count(F.lit(1)).alias("versions"),
            F.min("file_day").alias("first_file_day"),
            F.max("file_day").alias("last_file_day"),
        )
        .where(F.col("copies") > 1)
    )


REPEATED_EVENT_IDS_SQL = """
WITH v AS (SELECT global_event_id, COUNT(*) AS versions FROM (SELECT DISTINCT * FROM news_events) GROUP BY 1)
SELECT e.global_event_id, CAST(COUNT(*) AS BIGINT) AS copies, CAST(MAX(v.versions) AS BIGINT) AS versions,
       MIN(file_day) AS first_file_day, MAX(file_day) AS last_file_day
FROM news_events e JOIN v ON v.global_event_id = e.global_event_id
GROUP BY 1 HAVING COUNT(*) > 1
"""


def latest_event_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current row per event id (latest file day, then latest added time, then most mentions).

    The choice is a partial ``max_by`` aggregate; the current-version table is
    written and returned as read back.
    """
    events = news_events(spark, data_dir)
    cols = ["file_day", "date_added", "num_mentions", "event_code", "actor1_country_code"]
    order = F.struct("file_day", "date_added", "num_mentions")
    current = events.groupBy("global_event_id").agg(F.max_by(F.struct(*cols), order).alias("_v"))
    table = current.select("global_event_id", *[F.col(f"_v.{c}").alias(c) for c in cols])
    return write_table(spark, table, "latest-event-version")


LATEST_EVENT_VERSION_SQL = """
SELECT global_event_id, file_day, date_added, num_mentions, event_code, actor1_country_code
FROM news_events
QUALIFY row_number() OVER (PARTITION BY global_event_id
                           ORDER BY file_day DESC, date_added DESC NULLS LAST, num_mentions DESC) = 1
"""


def _trimmed(column: str) -> Column:
    return F.regexp_replace(column, r"^\s+|\s+$", "")


def clean_events(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Each event once, in its current version and with mended country and event codes.

    Country codes lose padding and lower case, event codes padding and a missing
    leading zero, wherever that gives a listed code. Rows without an event day
    are written to ``quarantine`` beside the table ``events`` below ``out`` (a new
    folder under the checkpoint root unless given).
    """
    valid, bad = split_event_rows(news_events(spark, data_dir))
    countries = read_table(spark, data_dir, "countries").select("country_code")
    codes = read_table(spark, data_dir, "code_book").select(F.col("event_code").alias("code"))
    spellings = (
        codes.select("code", F.col("code").alias("spelling"))
        .unionByName(codes.where("code like '0%'").select("code", F.expr("substring(code, 2)").alias("spelling")))
        .groupBy("spelling")
        .agg(F.max_by("code", F.col("code") == F.col("spelling")).alias("code"))
    )
    version = F.struct(
        "file_day",
        "date_added",
        "num_mentions",
        F.coalesce("code", "event_code").alias("event_code"),
        F.coalesce("country_code", "actor1_country_code").alias("actor1_country_code"),
    )
    current = (
        valid.join(countries, F.upper(_trimmed("actor1_country_code")) == F.col("country_code"), "left")
        .join(spellings, _trimmed("event_code") == F.col("spelling"), "left")
        .groupBy("global_event_id")
        .agg(F.max(version).alias("v"))
    )
    out = (out or scratch_path(spark, "clean-events")).rstrip("/")
    write_table(spark, bad, "quarantine", f"{out}/quarantine")
    table = current.select(
        "global_event_id", "v.file_day", event_day("v.date_added").alias("event_day"),
        "v.event_code", "v.actor1_country_code",
    )
    return write_table(spark, table, "events", f"{out}/events")


CLEAN_EVENTS_SQL = f"""
WITH e AS (SELECT *, {EVENT_DAY_SQL} AS event_day, regexp_replace(event_code, '^\\s+|\\s+$', '', 'g') AS code,
                  upper(regexp_replace(actor1_country_code, '^\\s+|\\s+$', '', 'g')) AS country FROM news_events),
m AS (SELECT e.global_event_id, e.file_day, e.event_day, e.date_added, e.num_mentions,
             COALESCE(b.event_code, z.event_code, e.event_code) AS event_code,
             COALESCE(c.country_code, e.actor1_country_code) AS actor1_country_code
      FROM e LEFT JOIN countries c ON c.country_code = e.country
             LEFT JOIN code_book b ON b.event_code = e.code LEFT JOIN code_book z ON z.event_code = '0' || e.code
      WHERE e.event_day IS NOT NULL)
SELECT global_event_id, file_day, event_day, event_code, actor1_country_code FROM m
QUALIFY row_number() OVER (PARTITION BY global_event_id
                           ORDER BY file_day DESC, date_added DESC, num_mentions DESC,
                                    m.event_code DESC NULLS LAST, m.actor1_country_code DESC NULLS LAST) = 1
"""


def missing_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unbroken runs of 15-minute segments that daily event files lack, from the first to the last file day.

    A segment is present when a row of the file was added on that day within its
    quarter hour; a day without any gives one run from 00:00 to 23:45.
    """
    events = news_events(spark, data_dir)
    added = F.col("date_added")
    on_time = (
        (F.length(added) == 14)
        & added.rlike("^[0-9]{8}([01][0-9]|2[0-3])[0-5][0-9][0-5][0-9]$")
        & (event_day(added) == F.col("file_day"))
    )
    hour, minute = (F.substring(added, i, 2).cast("int") for i in (9, 11))
    present = events.where(on_time).select("file_day", (hour * 4 + F.floor(minute / 15)).cast("int").alias("segment"))
    days = events.agg(F.min("file_day").alias("low"), F.max("file_day").alias("high")).select(
        F.explode(F.sequence("low", "high")).alias("file_day")
    )
    # Segments just outside the day close its first and last run.
    edges = days.select("file_day", F.explode(F.array(F.lit(-1), F.lit(SEGMENTS_PER_DAY))).alias("segment"))
    following = F.lead("segment").over(Window.partitionBy("file_day").orderBy("segment"))
    runs = (
        present.distinct()
        .unionByName(edges)
        .select("file_day", (F.col("segment") + 1).alias("first"), (following - 1).alias("last"))
        .where("first <= last")
    )
    return runs.select(
        "file_day",
        _segment_time("first").alias("gap_start"),
        _segment_time("last").alias("gap_end"),
        (F.col("last") - F.col("first") + 1).alias("segments"),
    )


def _segment_time(segment: str) -> Column:
    """The start of a segment as ``HH:mm``."""
    return F.format_string("%02d:%02d", F.floor(F.col(segment) / 4), F.col(segment) % 4 * 15)


MISSING_SEGMENTS_SQL = f"""
WITH d AS (SELECT CAST(unnest(generate_series(MIN(file_day), MAX(file_day), INTERVAL 1 DAY)) AS DATE) AS file_day
           FROM news_events),
p AS (SELECT DISTINCT file_day, date_trunc('hour', t) + INTERVAL 15 MINUTE * CAST(floor(minute(t) / 15) AS INTEGER) AS s
      FROM (SELECT file_day, try_strptime(date_added, '%Y%m%d%H%M%S') AS t FROM news_events
            WHERE regexp_matches(date_added, '^[0-9]{{14}}$')) WHERE CAST(t AS DATE) = file_day),
a AS (SELECT d.file_day, k, d.file_day + INTERVAL 15 MINUTE * CAST(k AS INTEGER) AS s FROM d, range(96) r(k)),
g AS (SELECT a.*, k - row_number() OVER (PARTITION BY a.file_day ORDER BY k) AS run
      FROM a ANTI JOIN p ON p.file_day = a.file_day AND p.s = a.s)
SELECT file_day, strftime(MIN(s), '%H:%M') AS gap_start, strftime(MAX(s), '%H:%M') AS gap_end,
       CAST(COUNT(*) AS INTEGER) AS segments
FROM g GROUP BY file_day, run
"""


def unknown_event_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event code values (compared exactly, null included) that the code book does not list."""
    counts = news_events(spark, data_dir).groupBy("event_code").agg(F.count(F.lit(1)).alias("rows"))
    book = read_table(spark, data_dir, "code_book").select("event_code")
    return counts.join(book, "event_code", "left_anti")


UNKNOWN_EVENT_CODES_SQL = """
SELECT event_code, CAST(COUNT(*) AS BIGINT) AS rows FROM news_events
WHERE event_code IS NULL OR event_code NOT IN (SELECT event_code FROM code_book)
GROUP BY 1
"""


def group_code_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actor country codes that miss a listed code only by case or surrounding white space."""
    counts = (
        news_events(spark, data_dir)
        .where(F.col("actor1_country_code").isNotNull())
        .groupBy(F.col("actor1_country_code").alias("raw_code"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    listed = read_table(spark, data_dir, "countries").select("country_code")
    inexact = counts.join(listed, counts.raw_code == listed.country_code, "left_anti")
    folded = F.upper(_trimmed("raw_code"))
    return inexact.join(listed, folded == listed.country_code).select("raw_code", "country_code", "rows")


GROUP_CODE_VARIANTS_SQL = """
SELECT e.actor1_country_code AS raw_code, c.country_code, CAST(COUNT(*) AS BIGINT) AS rows
FROM news_events e
JOIN countries c ON upper(regexp_replace(e.actor1_country_code, '^\\s+|\\s+$', '', 'g')) = c.country_code
WHERE e.actor1_country_code NOT IN (SELECT country_code FROM countries)
GROUP BY 1, 2
"""


def validate_event_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rows whose added date gives no event day; valid rows pass on unchanged.

    Both outputs are written (valid rows and quarantined rows with a reason);
    the quarantine is returned as read back.
    """
    valid, bad = split_event_rows(news_events(spark, data_dir))
    out = scratch_path(spark, "validated-events")
    write_table(spark, valid, "valid", f"{out}/valid")
    return write_table(
        spark, bad.select("global_event_id", "file_day", "date_added", "reason"), "quarantine",
        f"{out}/quarantine",
    )


VALIDATE_EVENT_ROWS_SQL = f"""
SELECT global_event_id, file_day, date_added,
       CASE WHEN date_added IS NULL THEN 'null_date' ELSE 'bad_date' END AS reason
FROM news_events WHERE ({EVENT_DAY_SQL}) IS NULL
"""


def approx_daily_distinct_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and an approximate count of distinct event ids per file day (mergeable HLL sketch)."""
    sketch = F.hll_sketch_agg("global_event_id", DISTINCT_SKETCH_LG_K)
    return news_events(spark, data_dir).groupBy("file_day").agg(
        F.count(F.lit(1)).alias("rows"),
        F.hll_sketch_estimate(sketch).alias("distinct_events"),
    )


def approx_event_day_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of the file-day lag per month of file days."""
    events = news_events(spark, data_dir)
    lags = events.select(
        F.date_format("file_day", "yyyy-MM").alias("month"),
        F.datediff("file_day", event_day("date_added")).alias("lag_days"),
    ).where(F.col("lag_days").isNotNull())
    q = F.percentile_approx("lag_days", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        lags.groupBy("month")
        .agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
        .select(
            "month",
            "rows",
            F.col("_q")[0].cast("int").alias("p50"),
            F.col("_q")[1].cast("int").alias("p90"),
            F.col("_q")[2].cast("int").alias("p99"),
        )
    )
