import datetime as dt
import itertools
import random

import pytest
from pyspark.sql import functions as F

from eventmix.operators.calendar import AnalysisSpec, calendar_days, slice_calendar, validate_specs
from eventmix.operators.compare import adjacent_pairs, block_pairs, connected_components, nearest_keys, pair_similarity
from eventmix.operators.maps import merge_count_maps, merge_list_maps

D = dt.date


def _nearest(spark, keys, targets):
    k = spark.createDataFrame([(0, x) for x in keys], "spec_id long, slice_start date")
    t = spark.createDataFrame([(0, x) for x in targets], "spec_id long, target date")
    return {r.target: r.nearest_key for r in nearest_keys(t, k).collect()}


def test_nearest_examples(spark):
    assert _nearest(spark, [D(2020, 4, 1), D(2019, 4, 1)], [D(2020, 5, 1)]) == {D(2020, 5, 1): D(2020, 4, 1)}
    keys = [D(2020, 1, 5), D(2020, 1, 9)]
    got = _nearest(spark, keys, [D(2020, 1, 7), D(2019, 1, 1), D(2020, 1, 9)])
    assert got == {D(2020, 1, 7): D(2020, 1, 9), D(2019, 1, 1): D(2020, 1, 5), D(2020, 1, 9): D(2020, 1, 9)}
    assert _nearest(spark, [], [D(2020, 1, 1)]) == {}


def test_nearest_matches_brute_force(spark):
    rng = random.Random(7)
    base = D(2020, 1, 1)
    keys = sorted({base + dt.timedelta(days=rng.randint(0, 200)) for _ in range(15)})
    targets = sorted({base + dt.timedelta(days=rng.randint(-30, 230)) for _ in range(60)})
    expected = {t: min(keys, key=lambda k: (abs((k - t).days), -k.toordinal())) for t in targets}
    assert _nearest(spark, keys, targets) == expected


def _means(spark, vectors):
    rows = [(0, s, g, v) for s, vec in vectors.items() for g, v in vec.items()]
    return spark.createDataFrame(rows, "spec_id long, slice_start date, grp string, mean_prevalence double")


def test_cosine_rules(spark):
    a, b, c, z = D(2020, 1, 1), D(2020, 1, 2), D(2020, 1, 3), D(2020, 1, 4)
    means = _means(spark, {a: {"x": 1.0, "y": 2.0}, b: {"x": 2.0, "y": 4.0}, c: {"x": 1.0}, z: {"x": 0.0, "y": 0.0}})
    pairs = spark.createDataFrame(
        [(0, 1, a, b), (0, 2, a, c), (0, 3, z, a), (0, 4, a, a)],
        "spec_id long, pair_idx int, from_slice date, to_slice date",
    )
    got = {r.pair_idx: r.similarity for r in pair_similarity(pairs, means).collect()}
    assert got[1] == pytest.approx(1.0)
    assert got[2] is None
    assert got[3] is None
    assert got[4] == pytest.approx(1.0)


def test_merge_maps(spark):
    df = spark.createDataFrame(
        [({"a": 1, "b": 2}, {"b": 3, "c": 4}, {"a": [1.0]}, {"a": [2.0], "b": [3.0]})],
        "x map<string,bigint>, y map<string,bigint>, p map<string,array<double>>, q map<string,array<double>>",
    )
    r = df.select(merge_count_maps(F.col("x"), F.col("y")).alias("m"), merge_list_maps(F.col("p"), F.col("q")).alias("l")).first()
    assert r.m == {"a": 1, "b": 5, "c": 4}
    assert r.l == {"a": [1.0, 2.0], "b": [3.0]}


def test_overlapping_blocks(spark):
    spec = AnalysisSpec(anchor=D(2020, 1, 10), slice_days=2, slices_per_block=3, block_every_days=2, blocks=2)
    cal = slice_calendar(spec.to_frame(spark))
    days = calendar_days(cal)
    assert cal.count() == 6
    assert days.select("slice_start").distinct().count() == 4
    assert days.select("day").distinct().count() == 8


def test_spec_rules(spark):
    rows = [
        (1, None, 5, 1, 1, 1, ["036"]),
        (2, dt.datetime(2020, 1, 1), 0, 1, 1, 1, ["036"]),
        (3, dt.datetime(2020, 1, 1), 5, 1, None, 1, ["036"]),
        (4, dt.datetime(2020, 1, 1), 5, 1, 1, 1, []),
        (5, dt.datetime(2020, 1, 1), 5, 1, 1, 1, None),
        (6, dt.datetime(2020, 1, 1), 5, 1, 1, 1, ["36"]),
    ]
    specs = spark.createDataFrame(
        rows,
        "spec_id long, anchor timestamp, slice_days int, slices_per_block int, block_every_days int, blocks int, codes array<string>",
    )
    got = {r.spec_id: r.reason for r in validate_specs(specs).collect()}
    assert got == {1: "no_anchor", 2: "bad_count", 3: "bad_count", 4: "no_codes", 5: "no_codes", 6: None}


def test_components_match_brute_force(spark):
    rng = random.Random(3)
    nodes = [D(2020, 1, 1) + dt.timedelta(days=i) for i in range(25)]
    edges = [(a, b) for a, b in itertools.combinations(nodes, 2) if rng.random() < 0.06]
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        parent[max(ra, rb)] = min(ra, rb)
    expected = {n: find(n) for n in nodes}
    n_df = spark.createDataFrame([(0, n) for n in nodes], "spec_id long, node date")
    e_df = spark.createDataFrame([(0, a, b) for a, b in edges], "spec_id long, src date, dst date")
    got = {r.node: r.component for r in connected_components(spark, n_df, e_df).collect()}
    assert got == expected


# Slice means and similarities of a full analysis run over five countries, rounded to six digits.
KNOWN_MEANS = """
slice       CAN       AUS       USA       GBR       NZL
2019-05-22  0.106198  0.123159  0.107534  0.145927  0.128565
2019-05-27  0.131849  0.125520  0.108674  0.153085  0.136596
2019-12-03  0.097824  0.114523  0.102934  0.142011  0.128406
2020-05-01  0.098903  0.113858  0.093925  0.123747  0.131775
2020-05-11  0.101007  0.097510  0.096249  0.116888  0.143971
2020-05-16  0.116369  0.102339  0.098535  0.129321  0.157718
2020-05-26  0.090098  0.123441  0.086844  0.120376  0.123624
"""
KNOWN_ADJACENT = {
    (D(2019, 5, 22), D(2019, 5, 27)): 0.997573,
    (D(2019, 5, 27), D(2019, 12, 3)): 0.996371,
    (D(2020, 5, 1), D(2020, 5, 11)): 0.996318,
    (D(2020, 5, 11), D(2020, 5, 16)): 0.999337,
    (D(2020, 5, 16), D(2020, 5, 26)): 0.987257,
}
KNOWN_BLOCKS = {(D(2020, 5, 26), D(2020, 5, 26)): 1.0, (D(2020, 5, 26), D(2019, 5, 27)): 0.992508}


def test_similarities_of_a_known_run(spark):
    header, *lines = (line.split() for line in KNOWN_MEANS.strip().splitlines())
    means = _means(spark, {D.fromisoformat(day): dict(zip(header[1:], map(float, values))) for day, *values in lines})
    anchors = spark.createDataFrame(
        [(0, 0, D(2020, 5, 30)), (0, 1, D(2019, 5, 31))], "spec_id long, block_idx int, block_anchor date"
    )
    for pairs, known in ((adjacent_pairs(means), KNOWN_ADJACENT), (block_pairs(means, anchors), KNOWN_BLOCKS)):
        found = {(r.from_slice, r.to_slice): r.similarity for r in pair_similarity(pairs, means).collect()}
        assert {pair: found[pair] for pair in known} == pytest.approx(known, abs=2e-6)
