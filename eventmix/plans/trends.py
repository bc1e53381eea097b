"""Jobs that ask how meetings changed: by region, by country, by pair of countries."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmix.functions.dates import event_day
from eventmix.operators import calendar as cal
from eventmix.operators.analysis import spec_daily_counts
from eventmix.operators.events import code_hit
from eventmix.operators.rates import with_prevalence
from eventmix.operators.slices import slice_means
from eventmix.operators.trends import best_split, block_change, in_block
from eventmix.plans.analysis import default_analysis
from eventmix.plans.common import DEFAULT_SPEC
from eventmix.plans.sql_parts import (
    DEFAULT_CAL_DAYS_SQL,
    DEFAULT_DAILY_SQL,
    DEFAULT_MEANS_SQL,
    EVENT_DAY_SQL,
    MEETING_CODES_SQL,
)
from eventmix.sources.tables import news_events, read_table


def slice_means_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slice means with the world regions of the actor countries as the groups."""
    counts = spec_daily_counts(news_events(spark, data_dir), replace(DEFAULT_SPEC, groups=None))
    regions = read_table(spark, data_dir, "countries").select(F.col("country_code").alias("grp"), "region")
    pooled = (
        counts.join(regions, "grp")
        .groupBy("spec_id", "day", F.col("region").alias("grp"))
        .agg(F.sum("hits").alias("hits"), F.sum("total").alias("total"))
    )
    means = slice_means(with_prevalence(pooled), cal.spec_calendar_days(spark, DEFAULT_SPEC))
    return means.select("slice_start", F.col("grp").alias("region"), "mean_prevalence", "n_days")


SLICE_MEANS_BY_REGION_SQL = f"""
WITH c AS ({DEFAULT_CAL_DAYS_SQL}),
d AS (SELECT e.day, r.region, SUM(CASE WHEN e.event_code IN {MEETING_CODES_SQL} THEN 1 ELSE 0 END) / COUNT(*) AS prevalence
      FROM (SELECT *, {EVENT_DAY_SQL} AS day FROM news_events WHERE file_day IN (SELECT day FROM c)) e
      JOIN countries r ON r.country_code = e.actor1_country_code WHERE e.day IS NOT NULL GROUP BY 1, 2)
SELECT c.slice_start, d.region, AVG(d.prevalence) AS mean_prevalence, CAST(COUNT(*) AS INTEGER) AS n_days
FROM d JOIN c ON c.day = d.day GROUP BY 1, 2
"""


def block_prevalence_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each listed country's daily prevalence in the latest block against the year before, with its uncertainty."""
    return block_change(default_analysis(spark, data_dir).daily, DEFAULT_SPEC)


BLOCK_PREVALENCE_CHANGE_SQL = f"""
WITH d AS (SELECT grp, prevalence AS p, day BETWEEN DATE '2020-05-30' - 179 AND DATE '2020-05-30' AS recent,
                  day BETWEEN DATE '2019-05-31' - 179 AND DATE '2019-05-31' AS prior FROM ({DEFAULT_DAILY_SQL})),
s AS (SELECT grp, CAST(COUNT(*) FILTER (recent) AS INTEGER) AS recent_days, CAST(COUNT(*) FILTER (prior) AS INTEGER) AS prior_days,
             AVG(p) FILTER (recent) AS recent_mean, AVG(p) FILTER (prior) AS prior_mean,
             AVG(p) FILTER (recent) - AVG(p) FILTER (prior) AS c,
             sqrt(var_samp(p) FILTER (recent) / COUNT(*) FILTER (recent)
                  + var_samp(p) FILTER (prior) / COUNT(*) FILTER (prior)) AS e
      FROM d WHERE recent OR prior GROUP BY 1),
r AS (SELECT *, CASE WHEN abs(c) < 1e-12 THEN 0 ELSE c END AS change, CASE WHEN e < 1e-12 THEN 0 ELSE e END AS std_error FROM s)
SELECT grp, recent_days, prior_days, recent_mean, prior_mean, change, std_error, change / NULLIF(std_error, 0) AS t_value FROM r
"""


def prevalence_break(spark: SparkSession, data_dir: str) -> DataFrame:
    """The slice at which each listed country's series splits best into a before and an after."""
    return best_split(default_analysis(spark, data_dir).means)


PREVALENCE_BREAK_SQL = f"""
WITH m AS ({DEFAULT_MEANS_SQL}),
s AS (SELECT k.grp, k.slice_start AS break_slice,
             AVG(m.mean_prevalence) FILTER (m.slice_start < k.slice_start) AS before_mean,
             AVG(m.mean_prevalence) FILTER (m.slice_start >= k.slice_start) AS after_mean
      FROM m k JOIN m ON m.grp = k.grp GROUP BY 1, 2),
f AS (SELECT s.*, SUM(power(m.mean_prevalence - CASE WHEN m.slice_start < break_slice THEN before_mean ELSE after_mean END, 2)) AS misfit
      FROM s JOIN m ON m.grp = s.grp WHERE before_mean IS NOT NULL GROUP BY ALL),
t AS (SELECT m.grp, SUM(power(m.mean_prevalence - a.level, 2)) AS spread
      FROM m JOIN (SELECT grp, AVG(mean_prevalence) AS level FROM m GROUP BY 1) a ON a.grp = m.grp GROUP BY 1),
b AS (SELECT *, MIN(misfit) OVER (PARTITION BY grp) AS least FROM f)
SELECT b.grp, break_slice, before_mean, after_mean, CASE WHEN spread >= 1e-9 THEN 1 - misfit / spread END AS explained
FROM b JOIN t ON t.grp = b.grp WHERE misfit <= least + 1e-9
QUALIFY row_number() OVER (PARTITION BY b.grp ORDER BY break_slice) = 1
"""


def country_pair_meetings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of meetings among the events between each two countries, latest block against a year earlier.

    Events are counted per pair of codes before the codes are looked up, so a
    pair with very many events reaches the shuffle as one row per task.
    """
    day = event_day("date_added")
    block = F.when(in_block(day, DEFAULT_SPEC, 0), 0).when(in_block(day, DEFAULT_SPEC, 1), 1)
    one, two = "actor1_country_code", "actor2_country_code"
    rows = (
        news_events(spark, data_dir)
        .where(DEFAULT_SPEC.day_predicate("file_day") & (F.col(one) != F.col(two)))
        .select(
            F.least(one, two).alias("country_a"),
            F.greatest(one, two).alias("country_b"),
            block.alias("block"),
            code_hit("event_code", DEFAULT_SPEC.codes).alias("hit"),
        )
        .where("block is not null")
    )
    recent, prior = F.col("block") == 0, F.col("block") == 1
    pairs = rows.groupBy("country_a", "country_b").agg(
        F.count(F.when(recent, 1)).alias("recent_events"),
        F.coalesce(F.sum(F.when(recent, F.col("hit"))), F.lit(0)).cast("bigint").alias("recent_meetings"),
        F.count(F.when(prior, 1)).alias("prior_events"),
        F.coalesce(F.sum(F.when(prior, F.col("hit"))), F.lit(0)).cast("bigint").alias("prior_meetings"),
    )
    listed = read_table(spark, data_dir, "countries").select("country_code")
    for side in ("country_a", "country_b"):
        pairs = pairs.join(listed.withColumnRenamed("country_code", side), side, "left_semi")
    change = F.try_divide("recent_meetings", "recent_events") - F.try_divide("prior_meetings", "prior_events")
    return pairs.select(
        "country_a", "country_b", "recent_events", "recent_meetings", "prior_events", "prior_meetings",
        change.alias("change"),
    )


COUNTRY_PAIR_MEETINGS_SQL = f"""
WITH e AS (SELECT least(actor1_country_code, actor2_country_code) AS country_a,
                  greatest(actor1_country_code, actor2_country_code) AS country_b,
                  event_code IN {MEETING_CODES_SQL} AS hit,
                  day BETWEEN DATE '2020-05-30' - 179 AND DATE '2020-05-30' AS recent,
                  day BETWEEN DATE '2019-05-31' - 179 AND DATE '2019-05-31' AS prior
           FROM (SELECT *, {EVENT_DAY_SQL} AS day FROM news_events)
           WHERE file_day IN (SELECT day FROM ({DEFAULT_CAL_DAYS_SQL})) AND actor1_country_code != actor2_country_code
             AND actor1_country_code IN (SELECT country_code FROM countries)
             AND actor2_country_code IN (SELECT country_code FROM countries)),
s AS (SELECT country_a, country_b, COUNT(*) FILTER (recent) AS recent_events, COUNT(*) FILTER (recent AND hit) AS recent_meetings,
             COUNT(*) FILTER (prior) AS prior_events, COUNT(*) FILTER (prior AND hit) AS prior_meetings
      FROM e WHERE recent OR prior GROUP BY 1, 2)
SELECT *, recent_meetings / NULLIF(recent_events, 0) - prior_meetings / NULLIF(prior_events, 0) AS change FROM s
"""
