"""Jobs on daily prevalence: how much of each country's daily news is meetings.

All of them read the whole event table and reduce it with one partial
aggregation by day and group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmix import params
from eventmix.functions.dates import event_day
from eventmix.operators.events import code_hit, flag_events
from eventmix.operators.rates import count_hits, daily_vectors as to_vectors, with_prevalence
from eventmix.plans.sql_parts import EVENT_DAY_SQL, GROUPS_SQL, MEETING_CODES_SQL
from eventmix.sources.tables import news_events, read_table

_CODES = params.MEETING_CODES
_GROUPS = params.ANALYSIS_GROUPS


def event_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the listed countries with a valid event day, flagged 1 for a meeting code."""
    return flag_events(news_events(spark, data_dir), _CODES, _GROUPS)


EVENT_FLAGS_SQL = f"""
SELECT global_event_id, file_day, day, strftime(day, '%Y%m%d') AS day_text,
       actor1_country_code AS grp,
       CAST(CASE WHEN event_code IN {MEETING_CODES_SQL} THEN 1 ELSE 0 END AS INTEGER) AS hit
FROM (SELECT *, {EVENT_DAY_SQL} AS day FROM news_events)
WHERE actor1_country_code IN {GROUPS_SQL} AND day IS NOT NULL
"""


def daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Meeting-code hits and all events per event day and listed country."""
    return count_hits(event_flags(spark, data_dir), ["day", "grp"])


DAILY_COUNTS_SQL = f"""
SELECT day, actor1_country_code AS grp,
       CAST(SUM(CASE WHEN event_code IN {MEETING_CODES_SQL} THEN 1 ELSE 0 END) AS BIGINT) AS hits,
       CAST(COUNT(*) AS BIGINT) AS total
FROM (SELECT *, {EVENT_DAY_SQL} AS day FROM news_events)
WHERE actor1_country_code IN {GROUPS_SQL} AND day IS NOT NULL
GROUP BY 1, 2
"""


def daily_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each listed country's events per event day that carry a meeting code."""
    return with_prevalence(daily_counts(spark, data_dir))


DAILY_PREVALENCE_SQL = f"""
SELECT day, grp, hits, total, hits / total AS prevalence FROM ({DAILY_COUNTS_SQL})
"""


def daily_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """One sparse ``map<country, prevalence>`` per event day, without zero filling."""
    return to_vectors(daily_prevalence(spark, data_dir))


def all_group_daily_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily meeting prevalence for every actor country code exactly as written."""
    flags = flag_events(news_events(spark, data_dir), _CODES, None)
    return with_prevalence(count_hits(flags, ["day", "grp"]))


ALL_GROUP_DAILY_PREVALENCE_SQL = f"""
SELECT day, actor1_country_code AS grp,
       CAST(SUM(CASE WHEN event_code IN {MEETING_CODES_SQL} THEN 1 ELSE 0 END) AS BIGINT) AS hits,
       CAST(COUNT(*) AS BIGINT) AS total,
       SUM(CASE WHEN event_code IN {MEETING_CODES_SQL} THEN 1 ELSE 0 END) / COUNT(*) AS prevalence
FROM (SELECT *, {EVENT_DAY_SQL} AS day FROM news_events)
WHERE actor1_country_code IS NOT NULL AND day IS NOT NULL
GROUP BY 1, 2
"""


def region_daily_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily meeting prevalence per world region of the actor country.

    Events are first reduced to counts per (day, country code); only that small
    table meets the country lookup, so the join never sees raw rows.
    """
    flags = flag_events(news_events(spark, data_dir), _CODES, None)
    per_code = count_hits(flags, ["day", "grp"])
    countries = read_table(spark, data_dir, "countries").select(
        F.col("country_code").alias("grp"), "region"
    )
    per_region = (
        per_code.join(countries, "grp")
        .groupBy("day", "region")
        .agg(F.sum("hits").cast("bigint").alias("hits"), F.sum("total").cast("bigint").alias("total"))
    )
    return with_prevalence(per_region)


REGION_DAILY_PREVALENCE_SQL = f"""
SELECT day, c.region,
       CAST(SUM(CASE WHEN event_code IN {MEETING_CODES_SQL} THEN 1 ELSE 0 END) AS BIGINT) AS hits,
       CAST(COUNT(*) AS BIGINT) AS total,
       SUM(CASE WHEN event_code IN {MEETING_CODES_SQL} THEN 1 ELSE 0 END) / COUNT(*) AS prevalence
FROM (SELECT *, {EVENT_DAY_SQL} AS day FROM news_events) e
JOIN countries c ON e.actor1_country_code = c.country_code
WHERE day IS NOT NULL
GROUP BY 1, 2
"""


def root_code_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each listed country's daily events in every two-digit root family.

    Rows with a null or unknown root code count in the day's total only.
    """
    events = news_events(spark, data_dir)
    rows = events.where(F.col("actor1_country_code").isin(list(_GROUPS))).select(
        event_day("date_added").alias("day"),
        F.col("actor1_country_code").alias("grp"),
        F.col("event_root_code").alias("root_code"),
    ).where(F.col("day").isNotNull())
    per_root = rows.groupBy("day", "grp", "root_code").agg(F.count(F.lit(1)).alias("rows"))
    totals = per_root.groupBy("day", "grp").agg(F.sum("rows").alias("total"))
    families = read_table(spark, data_dir, "code_book").select("root_code").distinct()
    return (
        per_root.join(families, "root_code")
        .join(totals, ["day", "grp"])
        .select("day", "grp", "root_code", "rows", (F.col("rows") / F.col("total")).alias("share"))
    )


ROOT_CODE_PREVALENCE_SQL = f"""
WITH r AS (SELECT {EVENT_DAY_SQL} AS day, actor1_country_code AS grp, event_root_code AS root_code
           FROM news_events WHERE actor1_country_code IN {GROUPS_SQL}),
     t AS (SELECT day, grp, COUNT(*) AS total FROM r WHERE day IS NOT NULL GROUP BY 1, 2)
SELECT r.day, r.grp, r.root_code, CAST(COUNT(*) AS BIGINT) AS rows, COUNT(*) / MAX(t.total) AS share
FROM r JOIN t ON r.day = t.day AND r.grp = t.grp
WHERE r.root_code IN (SELECT root_code FROM code_book)
GROUP BY 1, 2, 3
"""


def prevalence_by_file_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Meeting prevalence per daily file and listed country, with the share of off-day rows.

    ``late_share`` is the share of a file's rows whose event day is missing,
    invalid or another day than the file's.
    """
    events = news_events(spark, data_dir).where(F.col("actor1_country_code").isin(list(_GROUPS)))
    day = event_day("date_added")
    off_day = F.when(day.isNull() | (day != F.col("file_day")), F.lit(1)).otherwise(F.lit(0))
    counts = (
        events.select(
            "file_day",
            F.col("actor1_country_code").alias("grp"),
            code_hit("event_code", _CODES).alias("hit"),
            off_day.alias("off_day"),
        )
        .groupBy("file_day", "grp")
        .agg(
            F.sum("hit").cast("bigint").alias("hits"),
            F.count(F.lit(1)).alias("total"),
            F.sum("off_day").alias("_off"),
        )
    )
    return with_prevalence(counts).select(
        "file_day", "grp", "hits", "total", "prevalence", (F.col("_off") / F.col("total")).alias("late_share")
    )


PREVALENCE_BY_FILE_DAY_SQL = f"""
SELECT file_day, actor1_country_code AS grp,
       CAST(SUM(CASE WHEN event_code IN {MEETING_CODES_SQL} THEN 1 ELSE 0 END) AS BIGINT) AS hits,
       CAST(COUNT(*) AS BIGINT) AS total,
       SUM(CASE WHEN event_code IN {MEETING_CODES_SQL} THEN 1 ELSE 0 END) / COUNT(*) AS prevalence,
       SUM(CASE WHEN day IS NULL OR day <> file_day THEN 1 ELSE 0 END) / COUNT(*) AS late_share
FROM (SELECT *, {EVENT_DAY_SQL} AS day FROM news_events)
WHERE actor1_country_code IN {GROUPS_SQL}
GROUP BY 1, 2
"""
