"""Jobs that ask what stands behind a change of meeting shares: other events, or other news sites."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventmix.functions.dates import event_day
from eventmix.operators.events import code_hit, group_filter
from eventmix.operators.trends import denoised, in_block
from eventmix.plans.common import DEFAULT_SPEC
from eventmix.plans.sql_parts import DEFAULT_CAL_DAYS_SQL, EVENT_DAY_SQL, GROUPS_SQL, MEETING_CODES_SQL
from eventmix.sources.tables import news_events, read_table


def _in_blocks(events: DataFrame) -> DataFrame:
    """Events of the default calendar's files in the latest block (``recent``) or the one a year earlier."""
    day = event_day("date_added")
    recent, prior = in_block(day, DEFAULT_SPEC, 0), in_block(day, DEFAULT_SPEC, 1)
    return events.where(DEFAULT_SPEC.day_predicate("file_day")).withColumn("recent", F.when(recent, True).when(prior, False)).where("recent is not null")


def _count(condition: Column) -> Column:
    return F.count(F.when(condition, 1))


def event_mix_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year-on-year shares of every family of events, by region and country, with all subtotals.

    Events are counted per country and family first; the subtotals are made from
    that small table with grouping sets.
    """
    counts = (
        _in_blocks(news_events(spark, data_dir))
        .groupBy(F.col("actor1_country_code").alias("country_code"), F.col("event_root_code").alias("root_code"))
        .agg(_count(F.col("recent")).alias("recent"), _count(~F.col("recent")).alias("prior"))
    )
    countries = read_table(spark, data_dir, "countries").select("country_code", "region")
    families = read_table(spark, data_dir, "code_book").select("root_code").distinct().withColumn("listed", F.lit(True))
    located = counts.join(countries, "country_code").join(families, "root_code", "left")
    region, country, root = "region", "country_code", "root_code"
    sets = [[*place, *family] for place in ([region, country], [region], []) for family in ([root], [])]
    totals = located.groupingSets(sets, region, country, root).agg(
        F.sum("recent").alias("recent_events"),
        F.sum("prior").alias("prior_events"),
        F.grouping(root).alias("all_families"),
        F.bool_or("listed").alias("listed"),
        F.grouping(region).alias("all_regions"),
    )
    place = Window.partitionBy(region, country)
    share = lambda n: F.try_divide(n, F.max(F.when(F.col("all_families") == 1, F.col(n))).over(place))
    shared = totals.select("*", share("recent_events").alias("recent_share"), share("prior_events").alias("prior_share"))
    return shared.where("all_families = 1 or listed").select(
        region, country, root, "recent_events", "prior_events", "recent_share", "prior_share"
    )


EVENT_MIX_CHANGE_SQL = f"""
WITH e AS (SELECT c.region, c.country_code, event_root_code AS root_code,
                  day BETWEEN DATE '2020-05-30' - 179 AND DATE '2020-05-30' AS recent,
                  day BETWEEN DATE '2019-05-31' - 179 AND DATE '2019-05-31' AS prior
           FROM (SELECT *, {EVENT_DAY_SQL} AS day FROM news_events WHERE file_day IN (SELECT day FROM ({DEFAULT_CAL_DAYS_SQL}))) n
           JOIN countries c ON c.country_code = n.actor1_country_code),
f AS (SELECT * FROM e WHERE recent OR prior),
places AS (SELECT region, country_code, root_code, recent FROM f UNION ALL SELECT region, NULL, root_code, recent FROM f
           UNION ALL SELECT NULL, NULL, root_code, recent FROM f),
t AS (SELECT region, country_code, COUNT(*) FILTER (recent) AS r, COUNT(*) FILTER (NOT recent) AS p FROM places GROUP BY 1, 2),
g AS (SELECT region, country_code, root_code, COUNT(*) FILTER (recent) AS r, COUNT(*) FILTER (NOT recent) AS p FROM places
      WHERE root_code IN (SELECT root_code FROM code_book) GROUP BY 1, 2, 3
      UNION ALL SELECT region, country_code, NULL, r, p FROM t)
SELECT g.region, g.country_code, g.root_code, g.r AS recent_events, g.p AS prior_events,
       g.r / NULLIF(t.r, 0) AS recent_share, g.p / NULLIF(t.p, 0) AS prior_share
FROM g JOIN t ON t.region IS NOT DISTINCT FROM g.region AND t.country_code IS NOT DISTINCT FROM g.country_code
"""


def outlet(url: Column) -> Column:
    """The site of an address: its host in lower case without a leading ``www.``; empty without ``://``."""
    host = F.regexp_extract(url, r"^(?s:.*?)://([^/?#:]*)", 1)
    return F.regexp_replace(F.lower(host), r"^www\.", "")


def outlet_mix_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each listed country's change in meeting share, split into change within news sites and change of sites.

    The change within a site is weighted by the mean of its shares in the
    country's events of both blocks, which needs sums over sites only.
    """
    rows = _in_blocks(news_events(spark, data_dir).where(group_filter("actor1_country_code", DEFAULT_SPEC.groups)))
    recent, hit = F.col("recent"), code_hit("event_code", DEFAULT_SPEC.codes) == 1
    sites = rows.groupBy(F.col("actor1_country_code").alias("grp"), outlet(F.col("source_url")).alias("outlet")).agg(
        _count(recent).alias("r"), _count(recent & hit).alias("r_hits"), _count(~recent).alias("p"), _count(~recent & hit).alias("p_hits")
    )
    moved = F.try_divide("r_hits", "r") - F.try_divide("p_hits", "p")  # null unless the site is in both blocks
    sums = sites.groupBy("grp").agg(
        _count(moved.isNotNull()).alias("shared_outlets"),
        (F.try_divide(F.sum("r_hits"), F.sum("r")) - F.try_divide(F.sum("p_hits"), F.sum("p"))).alias("all"),
        F.coalesce((F.try_divide(F.sum(moved * F.col("r")), F.sum("r")) + F.try_divide(F.sum(moved * F.col("p")), F.sum("p"))) / 2, F.lit(0.0)).alias("within"),
    )
    return sums.where(F.col("all").isNotNull()).select(
        "grp",
        "shared_outlets",
        denoised(F.col("all")).alias("change"),
        denoised(F.col("within")).alias("within_outlets"),
        denoised(F.col("all") - F.col("within")).alias("outlet_mix"),
    )


OUTLET_MIX_EFFECT_SQL = f"""
WITH e AS (SELECT actor1_country_code AS grp, event_code IN {MEETING_CODES_SQL} AS hit,
                  CASE WHEN source_url LIKE '%://%' THEN regexp_replace(lower(regexp_extract(
                    substr(source_url, strpos(source_url, '://') + 3), '^[^/?#:]*')), '^www\\.', '') ELSE '' END AS site,
                  day BETWEEN DATE '2020-05-30' - 179 AND DATE '2020-05-30' AS recent,
                  day BETWEEN DATE '2019-05-31' - 179 AND DATE '2019-05-31' AS prior
           FROM (SELECT *, {EVENT_DAY_SQL} AS day FROM news_events)
           WHERE file_day IN (SELECT day FROM ({DEFAULT_CAL_DAYS_SQL})) AND actor1_country_code IN {GROUPS_SQL}),
f AS (SELECT grp, site, recent, CASE WHEN hit THEN 1 ELSE 0 END AS hit FROM e WHERE recent OR prior),
t AS (SELECT grp, COUNT(*) FILTER (recent) AS r, COUNT(*) FILTER (NOT recent) AS p,
             AVG(hit) FILTER (recent) - AVG(hit) FILTER (NOT recent) AS change FROM f GROUP BY 1),
s AS (SELECT grp, site, COUNT(*) FILTER (recent) AS r, COUNT(*) FILTER (NOT recent) AS p,
             AVG(hit) FILTER (recent) - AVG(hit) FILTER (NOT recent) AS change FROM f GROUP BY 1, 2),
w AS (SELECT t.grp, COUNT(s.change) AS shared_outlets, any_value(t.change) AS change,
             COALESCE(SUM(s.change * (s.r / t.r + s.p / t.p) / 2), 0) AS within_outlets
      FROM t LEFT JOIN s ON s.grp = t.grp WHERE t.r > 0 AND t.p > 0 GROUP BY 1)
SELECT grp, shared_outlets, CASE WHEN abs(change) < 1e-12 THEN 0 ELSE change END AS change,
       CASE WHEN abs(within_outlets) < 1e-12 THEN 0 ELSE within_outlets END AS within_outlets,
       CASE WHEN abs(change - within_outlets) < 1e-12 THEN 0 ELSE change - within_outlets END AS outlet_mix FROM w
"""
