"""Jobs about events that later files revise: what was known when."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmix.operators import calendar as cal
from eventmix.operators.analysis import Analysis
from eventmix.operators.events import code_hit, group_filter
from eventmix.operators.rates import with_prevalence
from eventmix.operators.slices import slice_means
from eventmix.operators.versions import known_on, version_intervals
from eventmix.plans.common import DEFAULT_SPEC
from eventmix.plans.sql_parts import EVENT_DAY_SQL, GROUPS_SQL, MEETING_CODES_SQL
from eventmix.session import scratch_path
from eventmix.sources.tables import news_events

ANCHORS = [dt.date(2020, 5, 1) + dt.timedelta(days=i) for i in range(30)]


def similarity_as_first_reported(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year-on-year similarity for each day of May 2020, as known that day and as known now.

    Events are reduced to counts per period in which a version was current,
    event day and country; each anchor day then picks the versions that it knew.
    """
    versions = version_intervals(news_events(spark, data_dir))
    counts = (
        versions.where(group_filter("actor1_country_code", DEFAULT_SPEC.groups))
        .groupBy("known_from", "known_until", "day", F.col("actor1_country_code").alias("grp"))
        .agg(F.sum(code_hit("event_code", DEFAULT_SPEC.codes)).alias("hits"), F.count(F.lit(1)).alias("total"))
    )
    path = scratch_path(spark, "version-counts")
    counts.write.parquet(path)
    counts = spark.read.parquet(path)

    # Each anchor is analysed twice: even ids over what was known then, odd ids over what is known now.
    ids = [2 * int(a.strftime("%Y%m%d")) for a in ANCHORS]
    specs = cal.specs_frame(spark, [cal.AnalysisSpec(anchor=a) for a in ANCHORS] * 2, ids + [i + 1 for i in ids])
    then = known_on(counts, ANCHORS).select((2 * F.date_format("known_on", "yyyyMMdd").cast("long")).alias("spec_id"), "day", "grp", "hits", "total")
    now = counts.where("known_until is null").select(F.explode(F.array(*(F.lit(i + 1).cast("long") for i in ids))).alias("spec_id"), "day", "grp", "hits", "total")
    daily = then.unionByName(now).groupBy("spec_id", "day", "grp").agg(F.sum("hits").alias("hits"), F.sum("total").alias("total"))
    cal_days = cal.calendar_days(cal.slice_calendar(specs))
    means = slice_means(with_prevalence(daily), cal_days)
    analysis = Analysis(specs, cal.block_anchors(specs), cal_days, daily, means).materialized(spark, scratch_path(spark, "version-means"))
    year_ago = analysis.blocks().where("block_idx = 1").select("spec_id", "similarity")
    found = specs.join(year_ago, "spec_id", "left").groupBy(F.col("anchor_day").alias("anchor"))
    return found.agg(
        F.max(F.when(F.col("spec_id") % 2 == 0, F.col("similarity"))).alias("similarity_then"),
        F.max(F.when(F.col("spec_id") % 2 == 1, F.col("similarity"))).alias("similarity_now"),
    )


SIMILARITY_AS_FIRST_REPORTED_SQL = f"""
WITH a AS (SELECT CAST(DATE '2020-05-01' + CAST(i AS INTEGER) AS DATE) AS anchor FROM range(30) t(i)),
e AS (SELECT DISTINCT global_event_id AS id, file_day, date_added, num_mentions, event_code, actor1_country_code AS grp, {EVENT_DAY_SQL} AS day
      FROM news_events),
r AS (SELECT a.anchor, known, e.*, row_number() OVER (PARTITION BY a.anchor, known, id
             ORDER BY file_day DESC, date_added DESC, num_mentions DESC NULLS LAST, event_code DESC NULLS LAST, grp DESC NULLS LAST) AS rank
      FROM a CROSS JOIN (VALUES ('then'), ('now')) k(known) JOIN e ON e.day IS NOT NULL AND (known = 'now' OR e.file_day <= a.anchor)),
d AS (SELECT anchor, known, day, grp, SUM(CASE WHEN event_code IN {MEETING_CODES_SQL} THEN 1 ELSE 0 END) / COUNT(*) AS prevalence
      FROM r WHERE rank = 1 AND grp IN {GROUPS_SQL} GROUP BY ALL),
c AS (SELECT anchor, b, CAST(anchor - CAST(b * 365 + i * 5 + 4 AS INTEGER) AS DATE) AS slice_start, CAST(anchor - CAST(b * 365 + i * 5 + j AS INTEGER) AS DATE) AS day
      FROM a, range(2) tb(b), range(36) ti(i), range(5) tj(j)),
m AS (SELECT d.anchor, known, slice_start, grp, AVG(prevalence) AS p FROM d JOIN c ON c.anchor = d.anchor AND c.day = d.day GROUP BY ALL),
n AS (SELECT anchor, known, COUNT(DISTINCT grp) AS groups FROM m GROUP BY ALL),
s AS (SELECT m.anchor, known, slice_start, COUNT(*) AS groups FROM m GROUP BY ALL),
p AS (SELECT anchor, known,
             arg_min(slice_start, abs(slice_start - anchor) * 10000 - (slice_start - DATE '2000-01-01') / 10000) AS x,
             arg_min(slice_start, abs(slice_start - (anchor - 365)) * 10000 - (slice_start - DATE '2000-01-01') / 10000) AS y
      FROM s GROUP BY ALL),
v AS (SELECT p.anchor, p.known, SUM(mx.p * my.p) / NULLIF(sqrt(SUM(mx.p * mx.p)) * sqrt(SUM(my.p * my.p)), 0) AS similarity, COUNT(*) AS groups
      FROM p JOIN m mx ON mx.anchor = p.anchor AND mx.known = p.known AND mx.slice_start = p.x
      JOIN m my ON my.anchor = p.anchor AND my.known = p.known AND my.slice_start = p.y AND my.grp = mx.grp GROUP BY ALL)
SELECT a.anchor, MAX(similarity) FILTER (v.known = 'then' AND v.groups = n.groups) AS similarity_then,
       MAX(similarity) FILTER (v.known = 'now' AND v.groups = n.groups) AS similarity_now
FROM a LEFT JOIN v ON v.anchor = a.anchor LEFT JOIN n ON n.anchor = v.anchor AND n.known = v.known GROUP BY 1
"""
