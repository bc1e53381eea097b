"""The analysis on a small hand-made event set whose results are worked out by hand.

The rows are made up for the test.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from eventmix.operators.analysis import analyse
from eventmix.operators.calendar import AnalysisSpec
from eventmix.operators.slices import slice_samples

D = dt.date
SPEC = AnalysisSpec(anchor=D(2020, 1, 10), slice_days=2, slices_per_block=3, block_every_days=7, blocks=2)

ROWS = [
    ("20200110000000", "NZL", "036"),
    ("20200110001500", "AUS", "044"),
    ("20200110003000", "AUS", "36"),
    ("20200110004500", "FRA", "036"),
    ("20200110010000", None, "036"),
    ("20200109001500", "NZL", "010"),
    ("20200109003000", "NZL", "010"),
    ("20200109004500", "NZL", "043"),
    ("20200109010000", "NZL", None),
    ("20200106000000", "NZL", "038"),
    ("20200106001500", "AUS", "0361"),
    ("20200104000000", "CAN", "036"),
    ("20200103000000", "NZL", "036"),
    ("20200103001500", "NZL", "010"),
    ("20200102000000", "AUS", "043"),
    ("20191231000000", "NZL", "036"),
    ("20191229000000", "NZL", "010"),
    ("20191230000000", "AUS", "010"),
]


@pytest.fixture(scope="module")
def analysis(spark):
    rows = [
        (i, D(int(a[:4]), int(a[4:6]), int(a[6:8])), a, g, c) for i, (a, g, c) in enumerate(ROWS)
    ]
    events = spark.createDataFrame(
        rows, "global_event_id long, file_day date, date_added string, actor1_country_code string, event_code string"
    )
    return analyse(spark, events, SPEC)


def test_slice_means(analysis):
    got = {(r.slice_start, r.grp): r.mean_prevalence for r in analysis.means.collect()}
    assert got == pytest.approx(
        {
            (D(2019, 12, 29), "NZL"): 0.0,
            (D(2019, 12, 29), "AUS"): 0.0,
            (D(2019, 12, 31), "NZL"): 1.0,
            (D(2020, 1, 2), "AUS"): 1.0,
            (D(2020, 1, 2), "NZL"): 0.5,
            (D(2020, 1, 5), "AUS"): 0.0,
            (D(2020, 1, 5), "NZL"): 1.0,
            (D(2020, 1, 9), "AUS"): 0.5,
            (D(2020, 1, 9), "NZL"): 0.625,
        }
    )


def test_missing_slice(analysis):
    assert [r.slice_start for r in analysis.missing().collect()] == [D(2020, 1, 7)]


def test_report(analysis):
    got = [
        (r.kind, r.pair_idx, r.from_slice, r.to_slice, r.similarity)
        for r in analysis.report().orderBy("kind", "pair_idx").collect()
    ]
    expected = [
        ("adjacent", 1, D(2019, 12, 29), D(2019, 12, 31), None),
        ("adjacent", 2, D(2019, 12, 31), D(2020, 1, 2), None),
        ("adjacent", 3, D(2020, 1, 2), D(2020, 1, 5), 0.447214),
        ("adjacent", 4, D(2020, 1, 5), D(2020, 1, 9), 0.780869),
        ("block", 0, D(2020, 1, 9), D(2020, 1, 9), 1.0),
        ("block", 1, D(2020, 1, 9), D(2020, 1, 2), 0.907959),
    ]
    assert [g[:4] for g in got] == [e[:4] for e in expected]
    for g, e in zip(got, expected):
        if e[4] is None:
            assert g[4] is None
        else:
            assert g[4] == pytest.approx(e[4], abs=2e-6)


def test_samples_average_to_means(analysis):
    samples = slice_samples(analysis.daily, analysis.cal_days)
    joined = samples.join(analysis.means, ["spec_id", "slice_start", "grp"]).select(
        F.aggregate("samples", F.lit(0.0), lambda acc, s: acc + s["prevalence"]).alias("s"),
        F.size("samples").alias("n"),
        "mean_prevalence",
    )
    for r in joined.collect():
        assert r.s / r.n == pytest.approx(r.mean_prevalence)
