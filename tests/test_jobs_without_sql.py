"""Jobs without an SQL statement, checked against brute-force versions or their stated error bounds."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from eventmix.functions.dates import event_day
from eventmix.operators.analysis import analyse
from eventmix.operators.calendar import AnalysisSpec
from eventmix.plans import analysis, daily, quality
from eventmix.sources.tables import news_events


def test_approx_distinct_within_bound(spark, sf01):
    got = quality.approx_daily_distinct_events(spark, sf01)
    exact = news_events(spark, sf01).groupBy("file_day").agg(
        F.count(F.lit(1)).alias("n"), F.countDistinct("global_event_id").alias("d")
    )
    for r in got.join(exact, "file_day").collect():
        assert r.rows == r.n
        assert abs(r.distinct_events - r.d) <= 0.03 * r.d


def test_lag_quantiles_rank_bound(spark, sf01):
    got = {r.month: r for r in quality.approx_event_day_lag_quantiles(spark, sf01).collect()}
    lags = (
        news_events(spark, sf01)
        .select(F.date_format("file_day", "yyyy-MM").alias("month"), F.datediff("file_day", event_day("date_added")).alias("lag"))
        .where(F.col("lag").isNotNull())
        .groupBy("month")
        .agg(F.sort_array(F.collect_list("lag")).alias("lags"))
        .collect()
    )
    for r in lags:
        values, n = r.lags, len(r.lags)
        row = got[r.month]
        assert row.rows == n
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)


def test_merge_period_counts_brute_force(spark, sf01):
    got = {r.grp: (r.hits, r.prevalences) for r in analysis.merge_period_counts(spark, sf01).collect()}
    rows = daily.daily_prevalence(spark, sf01).orderBy("day").collect()
    a = (dt.date(2020, 5, 1), dt.date(2020, 5, 30))
    b = (dt.date(2019, 5, 2), dt.date(2019, 5, 31))
    expected = {}
    for period in (a, b):
        for r in rows:
            if period[0] <= r.day <= period[1]:
                hits, prevs = expected.get(r.grp, (0, []))
                expected[r.grp] = (hits + r.hits, prevs + [r.prevalence])
    assert set(got) == set(expected)
    for g, (hits, prevs) in expected.items():
        assert got[g][0] == hits
        assert got[g][1] == pytest.approx(prevs)


def test_yoy_by_anchor_matches_single_runs(spark, sf01):
    got = {r.anchor: r for r in analysis.yoy_similarity_by_anchor(spark, sf01).collect()}
    events = news_events(spark, sf01)
    for anchor in (dt.date(2020, 5, 1), dt.date(2020, 5, 17), dt.date(2020, 5, 30)):
        single = analyse(spark, events, AnalysisSpec(anchor=anchor)).blocks().where("block_idx = 1").first()
        row = got[anchor]
        assert (row.from_slice, row.to_slice) == (single.from_slice, single.to_slice)
        if single.similarity is None:
            assert row.similarity is None
        else:
            assert row.similarity == pytest.approx(single.similarity)


def test_daily_vectors_hold_daily_values(spark, sf01):
    vectors = {r.day: r.vector for r in daily.daily_vectors(spark, sf01).collect()}
    for r in daily.daily_prevalence(spark, sf01).collect():
        assert vectors[r.day][r.grp] == pytest.approx(r.prevalence)
    assert sum(len(v) for v in vectors.values()) == daily.daily_prevalence(spark, sf01).count()


def test_components_laws(spark, sf01):
    comps = analysis.similar_slice_components(spark, sf01).collect()
    sizes = {}
    for r in comps:
        sizes.setdefault(r.component, []).append(r.slice_start)
        assert r.component <= r.slice_start
    for r in comps:
        assert r.size == len(sizes[r.component])
    keys = analysis.slice_means(spark, sf01).select("slice_start").distinct().count()
    assert len(comps) == keys
