"""How far the year-on-year answer depends on the days that were seen and on the codes that were chosen."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmix.functions.dates import event_day
from eventmix.operators import calendar as cal
from eventmix.operators import resampling
from eventmix.operators.analysis import Analysis, spec_daily_counts
from eventmix.operators.compare import block_pairs, pair_similarity
from eventmix.operators.events import code_hit, group_filter
from eventmix.operators.rates import with_prevalence
from eventmix.operators.slices import slice_means
from eventmix.plans.common import DEFAULT_SPEC, write_table
from eventmix.plans.sql_parts import EVENT_DAY_SQL, GROUPS_SQL, MEETING_CODES_SQL
from eventmix.sources.tables import news_events, read_table


def similarity_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The similarity report with a 95% interval for each figure, from redrawing the days behind every slice."""
    spec = DEFAULT_SPEC
    daily = write_table(spark, with_prevalence(spec_daily_counts(news_events(spark, data_dir), spec)), "daily")
    specs, cal_days = spec.to_frame(spark), cal.spec_calendar_days(spark, spec)
    means = write_table(spark, slice_means(daily, cal_days), "slice-means")
    report = Analysis(specs, cal.block_anchors(specs), cal_days, daily, means).report()
    pairs = write_table(spark, report.where("kind != 'block' or pair_idx != 0"), "pairs")
    vectors = write_table(spark, resampling.redrawn_vectors(daily, cal_days, spec.slice_days), "redrawn-slices")
    return resampling.similarity_intervals(pairs, vectors).select(
        "kind", "pair_idx", "from_slice", "to_slice", "similarity", "low", "high"
    )


def code_choice_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year-on-year similarity with each code of the code book added to the meeting codes, or dropped from them.

    Events are counted once per day, country and code. Each choice then adjusts
    the hits of the calendar's days, so all choices share one scan.
    """
    spec = DEFAULT_SPEC
    counts = write_table(
        spark,
        news_events(spark, data_dir)
        .where(spec.day_predicate("file_day") & group_filter("actor1_country_code", spec.groups))
        .select(event_day("date_added").alias("day"), F.col("actor1_country_code").alias("grp"), "event_code")
        .where("day is not null")
        .groupBy("day", "grp", "event_code")
        .agg(F.count(F.lit(1)).alias("n")),
        "code-counts",
    )
    in_set = code_hit("event_code", spec.codes)
    usual = counts.groupBy("day", "grp").agg(F.sum(in_set * F.col("n")).alias("usual_hits"), F.sum("n").alias("total"))
    cal_days = cal.spec_calendar_days(spark, spec).drop("spec_id")
    usual = usual.join(cal_days, "day").withColumn("spec", F.lit(0))
    choices = read_table(spark, data_dir, "code_book").select(
        F.lit(0).alias("spec"), "event_code", F.when(in_set == 1, "dropped").otherwise("added").alias("change")
    )
    # Each code stands for one parameter set: its days are the calendar's, whatever the number of events.
    changed = usual.join(F.broadcast(choices), "spec").join(counts, ["day", "grp", "event_code"], "left")
    n = F.coalesce("n", F.lit(0))
    hits = F.col("usual_hits") + F.when(F.col("change") == "added", n).otherwise(-n)
    means = write_table(
        spark,
        with_prevalence(changed.withColumn("hits", hits))
        .groupBy(F.col("event_code").alias("spec_id"), "slice_start", "grp")
        .agg(F.avg("prevalence").alias("mean_prevalence")),
        "code-choice-means",
    )
    anchors = cal.block_anchors(spec.to_frame(spark)).where("block_idx <= 1").drop("spec_id").withColumn("spec", F.lit(0))
    anchors = choices.join(anchors, "spec").withColumnRenamed("event_code", "spec_id")
    found = pair_similarity(block_pairs(means, anchors).where("block_idx = 1"), means)
    return choices.join(found.select(F.col("spec_id").alias("event_code"), "similarity"), "event_code", "left").drop("spec")


CODE_CHOICE_SIMILARITY_SQL = f"""
WITH c AS (SELECT CAST(DATE '2020-05-30' - CAST(b * 365 + i * 5 + 4 AS INTEGER) AS DATE) AS slice_start,
                  CAST(DATE '2020-05-30' - CAST(b * 365 + i * 5 + j AS INTEGER) AS DATE) AS day
           FROM range(2) tb(b), range(36) ti(i), range(5) tj(j)),
e AS (SELECT *, {EVENT_DAY_SQL} AS day FROM news_events
      WHERE actor1_country_code IN {GROUPS_SQL} AND file_day IN (SELECT day FROM c)),
n AS (SELECT slice_start, c.day, actor1_country_code AS grp, event_code, COUNT(*) AS n FROM e JOIN c ON c.day = e.day GROUP BY ALL),
d AS (SELECT b.event_code AS choice, slice_start, day, grp,
             SUM(CASE WHEN coalesce(n.event_code IN {MEETING_CODES_SQL}, false) != coalesce(n.event_code = b.event_code, false) THEN n ELSE 0 END) / SUM(n) AS p
      FROM n, code_book b GROUP BY ALL),
m AS (SELECT choice, slice_start, grp, AVG(p) AS p FROM d GROUP BY ALL),
s AS (SELECT DISTINCT slice_start FROM m),
k AS (SELECT arg_min(slice_start, abs(slice_start - DATE '2020-05-30') * 10000 - (slice_start - DATE '2000-01-01') / 10000) AS x,
             arg_min(slice_start, abs(slice_start - DATE '2019-05-31') * 10000 - (slice_start - DATE '2000-01-01') / 10000) AS y FROM s),
v AS (SELECT mx.choice, COUNT(*) AS groups, SUM(mx.p * my.p) / NULLIF(sqrt(SUM(mx.p * mx.p)) * sqrt(SUM(my.p * my.p)), 0) AS similarity
      FROM k JOIN m mx ON mx.slice_start = k.x JOIN m my ON my.slice_start = k.y AND my.grp = mx.grp AND my.choice = mx.choice GROUP BY 1)
SELECT b.event_code, CASE WHEN b.event_code IN {MEETING_CODES_SQL} THEN 'dropped' ELSE 'added' END AS change,
       CASE WHEN v.groups = (SELECT COUNT(DISTINCT grp) FROM m) THEN similarity END AS similarity
FROM code_book b LEFT JOIN v ON v.choice = b.event_code
"""
