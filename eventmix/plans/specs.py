"""Jobs over the table of analysis parameter sets.

Invalid sets are rejected with the first rule they break; every valid set gets
its own calendar, and the multi-spec jobs run all valid sets in one Spark job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmix.functions.dates import day_file_name
from eventmix.operators import calendar as cal
from eventmix.operators.analysis import analyse_specs
from eventmix.plans.sql_parts import EVENT_DAY_SQL
from eventmix.session import scratch_path
from eventmix.sources.store_index import complete_days
from eventmix.sources.tables import news_events, read_table


def _specs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "analysis_specs")


def spec_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every parameter set with ``valid`` and the first rule a rejected set breaks."""
    return cal.validate_specs(_specs(spark, data_dir))


_VALIDITY_SQL = """
SELECT *, CASE WHEN anchor IS NULL THEN 'no_anchor'
  WHEN slice_days IS NULL OR slice_days < 1 OR slices_per_block IS NULL OR slices_per_block < 1
    OR block_every_days IS NULL OR block_every_days < 1 OR blocks IS NULL OR blocks < 1 THEN 'bad_count'
  WHEN codes IS NULL OR len(codes) = 0 THEN 'no_codes' END AS reason
FROM analysis_specs
"""

SPEC_VALIDATION_SQL = f"SELECT spec_id, reason IS NULL AS valid, reason FROM ({_VALIDITY_SQL})"

_VALID_SQL = f"""
SELECT spec_id, CAST(timezone('UTC', anchor) AS DATE) AS anchor_day, slice_days, slices_per_block,
       block_every_days, blocks, codes, groups
FROM ({_VALIDITY_SQL}) WHERE reason IS NULL
"""


def block_anchors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Anchor day of each block of each valid spec (whole days, 365 days is not a year)."""
    return cal.block_anchors(cal.valid_specs(_specs(spark, data_dir))).select(
        "spec_id", F.col("block_idx").cast("int").alias("block_idx"), "block_anchor"
    )


_BLOCKS_SQL = f"""
SELECT spec_id, CAST(b AS INTEGER) AS block_idx,
       CAST(anchor_day - CAST(b * block_every_days AS INTEGER) AS DATE) AS block_anchor
FROM (SELECT *, unnest(range(blocks)) AS b FROM ({_VALID_SQL}))
"""

BLOCK_ANCHORS_SQL = _BLOCKS_SQL


def slice_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every slice of every block of each valid spec, keyed by its earliest day."""
    return cal.slice_calendar(cal.valid_specs(_specs(spark, data_dir))).select(
        "spec_id",
        F.col("block_idx").cast("int").alias("block_idx"),
        F.col("slice_idx").cast("int").alias("slice_idx"),
        "slice_start",
        "slice_end",
    )


_CALENDAR_SQL = f"""
SELECT spec_id, block_idx, slice_idx,
       CAST(slice_end - CAST(slice_days - 1 AS INTEGER) AS DATE) AS slice_start, slice_end, slice_days
FROM (
  SELECT spec_id, CAST(b AS INTEGER) AS block_idx, CAST(i AS INTEGER) AS slice_idx, slice_days,
         CAST(anchor_day - CAST(b * block_every_days + i * slice_days AS INTEGER) AS DATE) AS slice_end
  FROM (SELECT *, unnest(range(slices_per_block)) AS i
        FROM (SELECT *, unnest(range(blocks)) AS b FROM ({_VALID_SQL}))))
"""

SLICE_CALENDAR_SQL = f"SELECT spec_id, block_idx, slice_idx, slice_start, slice_end FROM ({_CALENDAR_SQL})"


def calendar_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """The days behind each slice key of each valid spec, one row per key and day."""
    return cal.calendar_days(cal.slice_calendar(cal.valid_specs(_specs(spark, data_dir))))


_CAL_DAYS_SQL = f"""
SELECT DISTINCT spec_id, slice_start, CAST(slice_end - CAST(j AS INTEGER) AS DATE) AS day
FROM (SELECT *, unnest(range(slice_days)) AS j FROM ({_CALENDAR_SQL}))
"""

CALENDAR_DAYS_SQL = _CAL_DAYS_SQL


def multi_spec_slice_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slice means of every valid parameter set, each reading only its own calendar's file days."""
    a = analyse_specs(news_events(spark, data_dir), _specs(spark, data_dir))
    return a.means


_MULTI_MEANS_SQL = f"""
WITH v AS ({_VALID_SQL}), cd AS ({_CAL_DAYS_SQL}),
  f AS (SELECT DISTINCT spec_id, day AS file_day FROM cd),
  e AS (SELECT file_day, {EVENT_DAY_SQL} AS day, actor1_country_code AS grp, event_code AS code
        FROM news_events),
  d AS (SELECT f.spec_id, e.day, e.grp,
               SUM(CASE WHEN list_contains(v.codes, e.code) THEN 1 ELSE 0 END) / COUNT(*) AS prevalence
        FROM e JOIN f ON e.file_day = f.file_day JOIN v ON v.spec_id = f.spec_id
        WHERE e.day IS NOT NULL AND e.grp IS NOT NULL
          AND (v.groups IS NULL OR list_contains(v.groups, e.grp))
        GROUP BY 1, 2, 3)
SELECT d.spec_id, cd.slice_start, d.grp, AVG(d.prevalence) AS mean_prevalence,
       CAST(COUNT(*) AS INTEGER) AS n_days
FROM d JOIN cd ON cd.spec_id = d.spec_id AND cd.day = d.day
GROUP BY 1, 2, 3
"""

MULTI_SPEC_SLICE_MEANS_SQL = _MULTI_MEANS_SQL


def multi_spec_similarity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The similarity report of every valid parameter set, written with one folder per spec."""
    a = analyse_specs(news_events(spark, data_dir), _specs(spark, data_dir)).materialized(
        spark, scratch_path(spark, "multi-spec-means")
    )
    report = a.report()
    path = scratch_path(spark, "multi-spec-report")
    report.write.mode("overwrite").partitionBy("spec_id").parquet(path)
    return spark.read.parquet(path).select(
        F.col("spec_id").cast("bigint").alias("spec_id"), "kind", "pair_idx", "from_slice", "to_slice",
        "similarity",
    )


MULTI_SPEC_SIMILARITY_REPORT_SQL = f"""
WITH m AS ({_MULTI_MEANS_SQL}), v AS ({_VALID_SQL}),
  k AS (SELECT DISTINCT spec_id, slice_start FROM m),
  dims AS (SELECT spec_id, COUNT(DISTINCT grp) AS n FROM m GROUP BY 1),
  adj AS (SELECT * FROM (
           SELECT spec_id, 'adjacent' AS kind,
                  CAST(row_number() OVER (PARTITION BY spec_id ORDER BY slice_start) AS INTEGER) AS pair_idx,
                  slice_start AS from_slice,
                  lead(slice_start) OVER (PARTITION BY spec_id ORDER BY slice_start) AS to_slice
           FROM k) WHERE to_slice IS NOT NULL),
  b AS (SELECT spec_id, CAST(i AS INTEGER) AS block_idx,
               CAST(anchor_day - CAST(i * block_every_days AS INTEGER) AS DATE) AS block_anchor
        FROM (SELECT *, unnest(range(blocks)) AS i FROM v)),
  n AS (SELECT b.spec_id, b.block_idx, k.slice_start AS to_slice FROM b JOIN k ON k.spec_id = b.spec_id
        QUALIFY row_number() OVER (PARTITION BY b.spec_id, b.block_idx
          ORDER BY abs(date_diff('day', b.block_anchor, k.slice_start)), k.slice_start DESC) = 1),
  blk AS (SELECT n.spec_id, 'block' AS kind, n.block_idx AS pair_idx, z.to_slice AS from_slice, n.to_slice
          FROM n JOIN n z ON z.spec_id = n.spec_id AND z.block_idx = 0),
  p AS (SELECT * FROM adj UNION ALL SELECT * FROM blk),
  s AS (SELECT p.spec_id, p.kind, p.pair_idx, SUM(x.mean_prevalence * y.mean_prevalence) AS dot,
               SUM(x.mean_prevalence * x.mean_prevalence) AS xx,
               SUM(y.mean_prevalence * y.mean_prevalence) AS yy, COUNT(*) AS matched
        FROM p JOIN m x ON x.spec_id = p.spec_id AND x.slice_start = p.from_slice
               JOIN m y ON y.spec_id = p.spec_id AND y.slice_start = p.to_slice AND y.grp = x.grp
        GROUP BY 1, 2, 3)
SELECT p.spec_id, p.kind, p.pair_idx, p.from_slice, p.to_slice,
       CASE WHEN s.matched = dims.n THEN s.dot / NULLIF(sqrt(s.xx) * sqrt(s.yy), 0) END AS similarity
FROM p LEFT JOIN s ON s.spec_id = p.spec_id AND s.kind = p.kind AND s.pair_idx = p.pair_idx
LEFT JOIN dims ON dims.spec_id = p.spec_id
"""


def spec_pending_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill plan: days some valid spec needs whose event file is not stored complete."""
    days = calendar_days(spark, data_dir).groupBy(F.col("day").alias("file_day")).agg(
        F.countDistinct("spec_id").cast("int").alias("specs")
    )
    stored = complete_days(read_table(spark, data_dir, "store_index"))
    return days.join(stored, "file_day", "left_anti").select(
        "file_day", "specs", day_file_name("file_day").alias("file_name")
    )


SPEC_PENDING_DAYS_SQL = f"""
SELECT day AS file_day, CAST(COUNT(DISTINCT spec_id) AS INTEGER) AS specs,
       'news_events_' || strftime(day, '%Y%m%d') || '.csv' AS file_name
FROM ({_CAL_DAYS_SQL})
WHERE day NOT IN (SELECT file_day FROM store_index WHERE status = 'complete')
GROUP BY day
"""
