"""Jobs of the default period-over-period analysis (anchor 2020-05-30).

One slice-mean result feeds all of them: daily prevalence per event day and
country over the calendar's file days, averaged over each slice's days. Pairs
and similarities only ever touch calendar-sized tables.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventmix import params
from eventmix.functions.vectors import cosine_from_sums
from eventmix.operators import calendar as cal
from eventmix.operators.analysis import Analysis, analyse, analyse_spec_list
from eventmix.operators.compare import (
    adjacent_pairs as pairs_of_neighbours,
    all_key_pairs,
    block_pairs as pairs_of_blocks,
    connected_components,
    nearest_keys,
    pair_similarity,
)
from eventmix.operators.maps import merge_count_maps, merge_list_maps
from eventmix.operators.rates import count_hits, with_prevalence
from eventmix.operators.events import flag_events
from eventmix.operators.slices import (
    prevalence_matrix as to_matrix,
    present_keys,
    slice_coverage,
    slice_samples as samples_of,
)
from eventmix.plans.common import DEFAULT_SPEC, write_table
from eventmix.plans.sql_parts import (
    DEFAULT_CAL_DAYS_SQL,
    DEFAULT_DAILY_SQL,
    DEFAULT_MEANS_SQL,
    EVENT_DAY_SQL,
    GROUPS_SQL,
    MEETING_CODES_SQL,
)
from eventmix.session import scratch_path
from eventmix.sources.tables import news_events

# Two slices whose similarity reaches this value are treated as near-identical.
NEAR_IDENTICAL = 0.995


def default_analysis(spark: SparkSession, data_dir: str, **kwargs) -> Analysis:
    """The default analysis (anchor 2020-05-30) over the event table in ``data_dir``."""
    return analyse(spark, news_events(spark, data_dir), DEFAULT_SPEC, **kwargs)


def compared_analysis(spark: SparkSession, data_dir: str) -> Analysis:
    """The default analysis with its slice means materialized, for jobs that compare slices."""
    return default_analysis(spark, data_dir).materialized(
        spark, scratch_path(spark, "slice-means"), one_partition=True
    )


def slice_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean daily meeting prevalence per slice and listed country, calendar file days only."""
    return default_analysis(spark, data_dir).means.drop("spec_id")


SLICE_MEANS_SQL = DEFAULT_MEANS_SQL


def slice_means_all_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slice means counting every event file, so rows filed off-calendar reach their day."""
    return default_analysis(spark, data_dir, calendar_files_only=False).means.drop("spec_id")


SLICE_MEANS_ALL_FILES_SQL = f"""
WITH d AS (
  SELECT day, actor1_country_code AS grp,
         SUM(CASE WHEN event_code IN {MEETING_CODES_SQL} THEN 1 ELSE 0 END) / COUNT(*) AS prevalence
  FROM (SELECT *, {EVENT_DAY_SQL} AS day FROM news_events)
  WHERE actor1_country_code IN {GROUPS_SQL} AND day IS NOT NULL GROUP BY 1, 2)
SELECT c.slice_start, d.grp, AVG(d.prevalence) AS mean_prevalence, CAST(COUNT(*) AS INTEGER) AS n_days
FROM d JOIN ({DEFAULT_CAL_DAYS_SQL}) c ON d.day = c.day GROUP BY 1, 2
"""


def slice_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each slice's daily (day, prevalence) values per listed country, sorted by day."""
    a = default_analysis(spark, data_dir)
    return samples_of(a.daily, a.cal_days).drop("spec_id")


def slice_day_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days with data and pooled counts behind every slice key and listed country."""
    a = default_analysis(spark, data_dir)
    groups = spark.createDataFrame([(0, g) for g in params.ANALYSIS_GROUPS], "spec_id bigint, grp string")
    return slice_coverage(a.daily, a.cal_days, groups).drop("spec_id")


SLICE_DAY_COVERAGE_SQL = f"""
WITH c AS ({DEFAULT_CAL_DAYS_SQL}),
     g AS (SELECT unnest(['NZL', 'AUS', 'GBR', 'USA', 'CAN']) AS grp),
     p AS (SELECT c.slice_start, d.grp, COUNT(*) AS n, SUM(d.hits) AS hits, SUM(d.total) AS total
           FROM ({DEFAULT_DAILY_SQL}) d JOIN c ON d.day = c.day GROUP BY 1, 2)
SELECT k.slice_start, g.grp, CAST(COALESCE(p.n, 0) AS INTEGER) AS days_with_data,
       CAST(COALESCE(p.hits, 0) AS BIGINT) AS hits, CAST(COALESCE(p.total, 0) AS BIGINT) AS total
FROM (SELECT DISTINCT slice_start FROM c) k CROSS JOIN g
LEFT JOIN p ON p.slice_start = k.slice_start AND p.grp = g.grp
"""


def missing_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slice keys of the default calendar for which no mean could be computed."""
    return default_analysis(spark, data_dir).missing().drop("spec_id")


MISSING_SLICES_SQL = f"""
SELECT DISTINCT slice_start FROM ({DEFAULT_CAL_DAYS_SQL})
WHERE slice_start NOT IN (SELECT slice_start FROM ({DEFAULT_MEANS_SQL}))
"""


def _present_groups(means: DataFrame) -> list[str]:
    """Listed groups that have a mean in some slice (at most the listed groups)."""
    seen = {r[0] for r in means.select("grp").distinct().collect()}
    return [g for g in params.ANALYSIS_GROUPS if g in seen]


def prevalence_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slice-by-country matrix of mean prevalence, written as a table and read back."""
    means = compared_analysis(spark, data_dir).means
    matrix = to_matrix(means, _present_groups(means)).drop("spec_id")
    return write_table(spark, matrix, "prevalence-matrix")


PREVALENCE_MATRIX_SQL = f"""
SELECT slice_start,
  MAX(CASE WHEN grp = 'NZL' THEN mean_prevalence END) AS NZL,
  MAX(CASE WHEN grp = 'AUS' THEN mean_prevalence END) AS AUS,
  MAX(CASE WHEN grp = 'GBR' THEN mean_prevalence END) AS GBR,
  MAX(CASE WHEN grp = 'USA' THEN mean_prevalence END) AS USA,
  MAX(CASE WHEN grp = 'CAN' THEN mean_prevalence END) AS CAN
FROM ({DEFAULT_MEANS_SQL}) GROUP BY 1
"""


def nearest_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every file day of the event table, the nearest present slice key (ties to the later)."""
    keys = present_keys(compared_analysis(spark, data_dir).means)
    targets = news_events(spark, data_dir).select(
        F.lit(0).cast("bigint").alias("spec_id"), F.col("file_day").alias("target")
    )
    return nearest_keys(targets, keys).drop("spec_id")


_KEYS_SQL = f"SELECT DISTINCT slice_start FROM ({DEFAULT_MEANS_SQL})"

NEAREST_SLICE_SQL = f"""
SELECT t.target, k.slice_start AS nearest_key
FROM (SELECT DISTINCT file_day AS target FROM news_events) t, ({_KEYS_SQL}) k
QUALIFY row_number() OVER (PARTITION BY t.target
                           ORDER BY abs(date_diff('day', t.target, k.slice_start)), k.slice_start DESC) = 1
"""


def adjacent_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consecutive present slice keys, jumping over missing slices and the block gap."""
    return pairs_of_neighbours(compared_analysis(spark, data_dir).means).drop("spec_id")


_ADJACENT_SQL = f"""
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY slice_start) AS INTEGER) AS pair_idx,
         slice_start AS from_slice, lead(slice_start) OVER (ORDER BY slice_start) AS to_slice
  FROM ({_KEYS_SQL})) WHERE to_slice IS NOT NULL
"""

ADJACENT_PAIRS_SQL = f"""
SELECT pair_idx, from_slice, to_slice, CAST(date_diff('day', from_slice, to_slice) AS INTEGER) AS gap_days
FROM ({_ADJACENT_SQL})
"""


def _cosine_sql(pairs_sql: str, pair_key: str) -> str:
    """Cosine over the default slice means for a pair list with a unique ``pair_key``."""
    return f"""
WITH m AS ({DEFAULT_MEANS_SQL}), p AS ({pairs_sql}),
     dims AS (SELECT COUNT(DISTINCT grp) AS n FROM m),
     s AS (SELECT p.{pair_key} AS k, SUM(a.mean_prevalence * b.mean_prevalence) AS dot,
                  SUM(a.mean_prevalence * a.mean_prevalence) AS xx,
                  SUM(b.mean_prevalence * b.mean_prevalence) AS yy, COUNT(*) AS matched
           FROM p JOIN m a ON a.slice_start = p.from_slice
                  JOIN m b ON b.slice_start = p.to_slice AND b.grp = a.grp
           GROUP BY 1)
SELECT p.*, CASE WHEN s.matched = (SELECT n FROM dims)
                 THEN s.dot / NULLIF(sqrt(s.xx) * sqrt(s.yy), 0) END AS similarity
FROM p LEFT JOIN s ON s.k = p.{pair_key}
"""


def adjacent_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cosine similarity of the country-mix vectors of consecutive present slices."""
    return (
        compared_analysis(spark, data_dir)
        .adjacent()
        .select("pair_idx", "from_slice", "to_slice", "similarity")
    )


ADJACENT_SIMILARITY_SQL = f"""
SELECT pair_idx, from_slice, to_slice, similarity FROM ({_cosine_sql(_ADJACENT_SQL, "pair_idx")})
"""


def block_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The key nearest the anchor paired with the key nearest each block anchor."""
    a = compared_analysis(spark, data_dir)
    return pairs_of_blocks(a.means, a.anchors).drop("spec_id").select(
        F.col("block_idx").cast("int").alias("block_idx"), "block_anchor", "from_slice", "to_slice"
    )


_BLOCKS_SQL = f"""
WITH k AS ({_KEYS_SQL}),
     b AS (SELECT CAST(i AS INTEGER) AS block_idx,
                  CAST(DATE '2020-05-30' - CAST(i * 365 AS INTEGER) AS DATE) AS block_anchor
           FROM range(2) t(i)),
     n AS (SELECT b.block_idx, b.block_anchor, k.slice_start AS to_slice FROM b, k
           QUALIFY row_number() OVER (PARTITION BY b.block_idx
             ORDER BY abs(date_diff('day', b.block_anchor, k.slice_start)), k.slice_start DESC) = 1)
SELECT n.block_idx, n.block_anchor, z.to_slice AS from_slice, n.to_slice
FROM n JOIN n z ON z.block_idx = 0
"""

BLOCK_PAIRS_SQL = _BLOCKS_SQL


def block_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year-on-year similarity: the latest present slice against the nearest slice of each block."""
    return (
        compared_analysis(spark, data_dir)
        .blocks()
        .select(F.col("block_idx").cast("int").alias("block_idx"), "from_slice", "to_slice", "similarity")
    )


BLOCK_SIMILARITY_SQL = f"""
SELECT block_idx, from_slice, to_slice, similarity FROM ({_cosine_sql(_BLOCKS_SQL, "block_idx")})
"""


def write_results(spark: SparkSession, results: Analysis, out: str | None = None) -> DataFrame:
    """Write the three results of an analysis and return the similarities as read back.

    ``out`` receives the folders ``missing_slices``, ``prevalence_matrix`` and
    ``similarity_report``; it must not hold them yet. Without ``out`` they go to
    a new folder below the checkpoint root.
    """
    a = results.materialized(spark, scratch_path(spark, "slice-means"), one_partition=True)
    out = (out or scratch_path(spark, "similarity-report")).rstrip("/")
    write_table(spark, a.missing().drop("spec_id"), "missing", f"{out}/missing_slices")
    write_table(
        spark, to_matrix(a.means, _present_groups(a.means)).drop("spec_id"), "matrix",
        f"{out}/prevalence_matrix",
    )
    return write_table(spark, a.report().drop("spec_id"), "report", f"{out}/similarity_report")


def similarity_report(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """The analysis: writes missing slice keys, the prevalence matrix and the report to ``out``."""
    return write_results(spark, default_analysis(spark, data_dir), out)


SIMILARITY_REPORT_SQL = f"""
SELECT 'adjacent' AS kind, pair_idx, from_slice, to_slice, similarity
FROM ({_cosine_sql(_ADJACENT_SQL, "pair_idx")})
UNION ALL
SELECT 'block' AS kind, block_idx AS pair_idx, from_slice, to_slice, similarity
FROM ({_cosine_sql(_BLOCKS_SQL, "block_idx")})
"""


def report_days_back(
    spark: SparkSession, events: DataFrame, spec: cal.AnalysisSpec | None = None, out: str | None = None
) -> DataFrame:
    """The similarity report of a scheduled run, with slices given as days back from its anchor.

    The anchor is the current UTC day unless ``spec`` says otherwise.
    """
    spec = spec or cal.AnalysisSpec.ending_today()
    anchor = F.lit(spec.anchor)
    return write_results(spark, analyse(spark, events, spec), out).select(
        "kind",
        "pair_idx",
        F.datediff(anchor, "from_slice").alias("from_days_back"),
        F.datediff(anchor, "to_slice").alias("to_days_back"),
        "similarity",
    )


def similarity_of_choices(
    spark: SparkSession, events: DataFrame, choices: DataFrame, spec: cal.AnalysisSpec = DEFAULT_SPEC
) -> DataFrame:
    """Year-on-year similarity for every row of ``choices`` over the countries in its ``groups``.

    Adds ``from_slice, to_slice, similarity``, null where no slice has data. Events
    are reduced once to the slice means of every country; rows that choose the
    same countries share one comparison.
    """
    choices = write_table(spark, choices, "choices")
    countries = replace(spec, groups=None)
    means = analyse(spark, events, countries).means.drop("spec_id")
    chosen = F.array_sort(F.array_distinct("groups"))
    members = choices.select(chosen.alias("spec_id")).distinct().select("spec_id", F.explode("spec_id").alias("grp"))
    means = write_table(spark, members.join(means, "grp"), "choice-means")
    anchors = F.array(*(
        F.struct(F.lit(b).alias("block_idx"), F.lit(spec.block_anchor(b)).alias("block_anchor")) for b in (0, 1)
    ))
    pairs = pairs_of_blocks(means, means.select("spec_id").distinct().select("spec_id", F.inline(anchors)))
    scored = pair_similarity(pairs.where("block_idx = 1"), means).withColumnRenamed("spec_id", "_chosen")
    return choices.join(scored, chosen == F.col("_chosen"), "left").select(
        *(choices[c] for c in choices.columns), "from_slice", "to_slice", "similarity"
    )


def slice_pair_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cosine similarity between every pair of present slices (from_slice < to_slice)."""
    means = compared_analysis(spark, data_dir).means
    return pair_similarity(all_key_pairs(means), means).select("from_slice", "to_slice", "similarity")


_ALL_PAIRS_SQL = f"""
SELECT a.slice_start AS from_slice, b.slice_start AS to_slice,
       strftime(a.slice_start, '%Y%m%d') || strftime(b.slice_start, '%Y%m%d') AS pid
FROM ({_KEYS_SQL}) a JOIN ({_KEYS_SQL}) b ON a.slice_start < b.slice_start
"""

SLICE_PAIR_SIMILARITY_SQL = f"""
SELECT from_slice, to_slice, similarity FROM ({_cosine_sql(_ALL_PAIRS_SQL, "pid")})
"""


def most_changed_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five consecutive slice pairs whose country mix changed most (lowest similarity)."""
    adjacent = compared_analysis(spark, data_dir).adjacent().where(F.col("similarity").isNotNull())
    w = Window.partitionBy("spec_id").orderBy(F.col("similarity").asc(), F.col("from_slice").asc())
    return (
        adjacent.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= 5)
        .select("rank", "from_slice", "to_slice", "similarity")
    )


MOST_CHANGED_SLICES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY similarity, from_slice) AS INTEGER) AS rank,
       from_slice, to_slice, similarity
FROM ({_cosine_sql(_ADJACENT_SQL, "pair_idx")}) WHERE similarity IS NOT NULL
QUALIFY rank <= 5
"""


def year_over_year_group_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per listed country: its mean in the latest slice against the slice nearest a block earlier."""
    a = compared_analysis(spark, data_dir)
    pair = pairs_of_blocks(a.means, a.anchors).where(F.col("block_idx") == 1).select(
        "spec_id", F.col("from_slice").alias("baseline_slice"), F.col("to_slice").alias("prior_slice")
    )
    groups = spark.createDataFrame([(0, g) for g in params.ANALYSIS_GROUPS], "spec_id bigint, grp string")
    m = a.means.select("spec_id", "slice_start", "grp", "mean_prevalence")
    base = m.select(
        "spec_id", F.col("slice_start").alias("baseline_slice"), "grp",
        F.col("mean_prevalence").alias("baseline_mean"),
    )
    prior = m.select(
        "spec_id", F.col("slice_start").alias("prior_slice"), "grp",
        F.col("mean_prevalence").alias("prior_mean"),
    )
    return (
        pair.join(groups, "spec_id")
        .join(base, ["spec_id", "baseline_slice", "grp"], "left")
        .join(prior, ["spec_id", "prior_slice", "grp"], "left")
        .select(
            "grp", "baseline_slice", "prior_slice", "baseline_mean", "prior_mean",
            (F.col("baseline_mean") - F.col("prior_mean")).alias("change"),
        )
    )


YEAR_OVER_YEAR_GROUP_CHANGE_SQL = f"""
WITH m AS ({DEFAULT_MEANS_SQL}), p AS (SELECT * FROM ({_BLOCKS_SQL}) WHERE block_idx = 1),
     g AS (SELECT unnest(['NZL', 'AUS', 'GBR', 'USA', 'CAN']) AS grp)
SELECT g.grp, p.from_slice AS baseline_slice, p.to_slice AS prior_slice,
       a.mean_prevalence AS baseline_mean, b.mean_prevalence AS prior_mean,
       a.mean_prevalence - b.mean_prevalence AS change
FROM p CROSS JOIN g
LEFT JOIN m a ON a.slice_start = p.from_slice AND a.grp = g.grp
LEFT JOIN m b ON b.slice_start = p.to_slice AND b.grp = g.grp
"""


def group_pair_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cosine of two countries' slice-mean series over the slices both have."""
    means = compared_analysis(spark, data_dir).means
    pairs = spark.createDataFrame(
        [(0, g1, g2) for g1, g2 in combinations(sorted(params.ANALYSIS_GROUPS), 2)],
        "spec_id bigint, g1 string, g2 string",
    )
    x = means.select("spec_id", "slice_start", F.col("grp").alias("g1"), F.col("mean_prevalence").alias("_x"))
    y = means.select("spec_id", "slice_start", F.col("grp").alias("g2"), F.col("mean_prevalence").alias("_y"))
    sums = (
        pairs.join(x, ["spec_id", "g1"])
        .join(y, ["spec_id", "g2", "slice_start"])
        .groupBy("spec_id", "g1", "g2")
        .agg(
            F.count(F.lit(1)).cast("int").alias("n_slices"),
            F.sum(F.col("_x") * F.col("_y")).alias("_dot"),
            F.sum(F.col("_x") * F.col("_x")).alias("_xx"),
            F.sum(F.col("_y") * F.col("_y")).alias("_yy"),
        )
    )
    return pairs.join(sums, ["spec_id", "g1", "g2"], "left").select(
        "g1",
        "g2",
        F.coalesce("n_slices", F.lit(0)).alias("n_slices"),
        cosine_from_sums(F.col("_dot"), F.col("_xx"), F.col("_yy")).alias("similarity"),
    )


GROUP_PAIR_SIMILARITY_SQL = f"""
WITH m AS ({DEFAULT_MEANS_SQL}),
     g AS (SELECT unnest(['AUS', 'CAN', 'GBR', 'NZL', 'USA']) AS grp),
     p AS (SELECT a.grp AS g1, b.grp AS g2 FROM g a JOIN g b ON a.grp < b.grp),
     s AS (SELECT a.grp AS g1, b.grp AS g2, COUNT(*) AS n,
                  SUM(a.mean_prevalence * b.mean_prevalence) AS dot,
                  SUM(a.mean_prevalence * a.mean_prevalence) AS xx,
                  SUM(b.mean_prevalence * b.mean_prevalence) AS yy
           FROM m a JOIN m b ON a.slice_start = b.slice_start AND a.grp < b.grp GROUP BY 1, 2)
SELECT p.g1, p.g2, CAST(COALESCE(s.n, 0) AS INTEGER) AS n_slices,
       s.dot / NULLIF(sqrt(s.xx) * sqrt(s.yy), 0) AS similarity
FROM p LEFT JOIN s ON s.g1 = p.g1 AND s.g2 = p.g2
"""


def group_prevalence_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares trend (per year) and mean level of each country's slice means."""
    means = default_analysis(spark, data_dir).means
    x = F.unix_date("slice_start").cast("double")
    return means.groupBy("grp").agg(
        F.count(F.lit(1)).cast("int").alias("n_slices"),
        F.when(
            (F.count(F.lit(1)) >= 2) & (F.min("slice_start") < F.max("slice_start")),
            F.regr_slope(F.col("mean_prevalence"), x) * F.lit(365.0),
        ).alias("slope_per_year"),
        F.avg("mean_prevalence").alias("mean_level"),
    )


GROUP_PREVALENCE_TREND_SQL = f"""
SELECT grp, CAST(COUNT(*) AS INTEGER) AS n_slices,
       CASE WHEN COUNT(*) >= 2 AND MIN(slice_start) < MAX(slice_start)
            THEN 365.0 * regr_slope(mean_prevalence, CAST(date_diff('day', DATE '1970-01-01', slice_start) AS DOUBLE)) END
         AS slope_per_year,
       AVG(mean_prevalence) AS mean_level
FROM ({DEFAULT_MEANS_SQL}) GROUP BY 1
"""


def top_groups_per_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five actor countries (every code as written) with the highest slice mean."""
    spec = cal.AnalysisSpec(groups=None)
    means = analyse(spark, news_events(spark, data_dir), spec).means
    w = Window.partitionBy("slice_start").orderBy(F.col("mean_prevalence").desc(), F.col("grp").asc())
    return (
        means.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= 5)
        .select("slice_start", "rank", "grp", "mean_prevalence")
    )


TOP_GROUPS_PER_SLICE_SQL = f"""
WITH d AS (
  SELECT day, actor1_country_code AS grp,
         SUM(CASE WHEN event_code IN {MEETING_CODES_SQL} THEN 1 ELSE 0 END) / COUNT(*) AS prevalence
  FROM (SELECT *, {EVENT_DAY_SQL} AS day FROM news_events
        WHERE file_day IN (SELECT day FROM ({DEFAULT_CAL_DAYS_SQL})))
  WHERE actor1_country_code IS NOT NULL AND day IS NOT NULL GROUP BY 1, 2),
  m AS (SELECT c.slice_start, d.grp, AVG(d.prevalence) AS mean_prevalence
        FROM d JOIN ({DEFAULT_CAL_DAYS_SQL}) c ON d.day = c.day GROUP BY 1, 2)
SELECT slice_start, CAST(row_number() OVER (PARTITION BY slice_start
         ORDER BY mean_prevalence DESC, grp) AS INTEGER) AS rank, grp, mean_prevalence
FROM m QUALIFY rank <= 5
"""


def similar_slice_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slices grouped into sets linked by chains of near-identical country mixes."""
    means = compared_analysis(spark, data_dir).means
    sims = pair_similarity(all_key_pairs(means), means)
    edges = sims.where(F.col("similarity") >= NEAR_IDENTICAL).select(
        "spec_id", F.col("from_slice").alias("src"), F.col("to_slice").alias("dst")
    )
    nodes = present_keys(means).select("spec_id", F.col("slice_start").alias("node"))
    labels = connected_components(spark, nodes, edges)
    sizes = labels.groupBy("spec_id", "component").agg(F.count(F.lit(1)).cast("int").alias("size"))
    return labels.join(sizes, ["spec_id", "component"]).select(
        F.col("node").alias("slice_start"), "component", "size"
    )


def merge_period_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge two periods' per-country hit counts and daily prevalence lists.

    Period A is 2020-05-01..2020-05-30 and period B 2019-05-02..2019-05-31. Each
    period becomes a map from country to hit count and a map from country to
    its daily prevalences in day order; the maps are merged additively (counts
    added, lists concatenated A then B). The maps hold one entry per listed
    country, so the single-row merge is bounded by the allow-list.
    """
    periods = {
        "A": (dt.date(2020, 5, 1), dt.date(2020, 5, 30)),
        "B": (dt.date(2019, 5, 2), dt.date(2019, 5, 31)),
    }
    flags = flag_events(news_events(spark, data_dir), params.MEETING_CODES, params.ANALYSIS_GROUPS)
    period = F.lit(None).cast("string")
    for name, (lo, hi) in reversed(list(periods.items())):
        period = F.when(F.col("day").between(F.lit(lo), F.lit(hi)), F.lit(name)).otherwise(period)
    daily = with_prevalence(count_hits(flags.where(period.isNotNull()), ["day", "grp"]))
    per_group = (
        daily.withColumn("period", period)
        .groupBy("period", "grp")
        .agg(
            F.sum("hits").cast("bigint").alias("hits"),
            F.transform(
                F.sort_array(F.collect_list(F.struct("day", "prevalence"))), lambda s: s["prevalence"]
            ).alias("prevalences"),
        )
    )

    def entries(name: str, value: str):
        return F.collect_list(F.when(F.col("period") == name, F.struct("grp", value)))

    merged = per_group.agg(
        merge_count_maps(
            F.map_from_entries(entries("A", "hits")), F.map_from_entries(entries("B", "hits"))
        ).alias("hits"),
        merge_list_maps(
            F.map_from_entries(entries("A", "prevalences")),
            F.map_from_entries(entries("B", "prevalences")),
        ).alias("prevalences"),
    )
    return merged.select(
        F.explode("hits").alias("grp", "hits"), "prevalences"
    ).select("grp", "hits", F.col("prevalences")[F.col("grp")].alias("prevalences"))


def yoy_similarity_by_anchor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year-on-year block similarity for every anchor day of May 2020, as a series.

    Thirty parameter sets run as one multi-spec job: the event table is scanned
    once and every anchor reads only its own calendar's file days.
    """
    anchors = [dt.date(2020, 5, 1) + dt.timedelta(days=i) for i in range(30)]
    specs = [cal.AnalysisSpec(anchor=a) for a in anchors]
    ids = [int(a.strftime("%Y%m%d")) for a in anchors]
    a = analyse_spec_list(spark, news_events(spark, data_dir), specs, ids).materialized(
        spark, scratch_path(spark, "anchor-means")
    )
    blocks = a.blocks().where(F.col("block_idx") == 1)
    return blocks.join(a.specs.select("spec_id", F.col("anchor_day").alias("anchor")), "spec_id").select(
        "anchor", "from_slice", "to_slice", "similarity"
    )
