"""Intervals of similarities, compared with listing every sequence of drawn days."""

import datetime as dt
from itertools import product

import pytest

from eventmix.operators.resampling import redrawn_vectors, similarity_intervals

SLICES = {
    dt.date(2020, 1, 1): [{"A": 0.1, "B": 0.4}, {"A": 0.3}, {"A": 0.2, "B": 0.9}],
    dt.date(2020, 1, 4): [{"A": 0.5, "B": 0.1}, {"A": 0.0, "B": 0.6}],
    dt.date(2020, 1, 7): [{"A": 0.5}],  # no value of B at all
}


def brute_force(x: list[dict], y: list[dict]) -> tuple[float | None, float | None]:
    def vectors(days):
        for draw in product(days, repeat=len(days)):
            values = {g: [d[g] for d in draw if g in d] for g in "AB"}
            if all(values.values()):
                yield [sum(v) / len(v) for v in values.values()]

    found = sorted(
        (a[0] * b[0] + a[1] * b[1]) / ((a[0] ** 2 + a[1] ** 2) ** 0.5 * (b[0] ** 2 + b[1] ** 2) ** 0.5)
        for a in vectors(x)
        for b in vectors(y)
        if any(a) and any(b)
    )
    ends = [next(v for i, v in enumerate(found, 1) if i >= share * len(found) - 1e-9) for share in (0.025, 0.975) if found]
    return tuple(ends) or (None, None)


def test_intervals_equal_brute_force(spark):
    rows = [
        (0, start, start + dt.timedelta(days=i), grp, p)
        for start, days in SLICES.items()
        for i, day in enumerate(days)
        for grp, p in day.items()
    ]
    values = spark.createDataFrame(rows, "spec_id long, slice_start date, day date, grp string, prevalence double")
    vectors = redrawn_vectors(values.drop("slice_start"), values.select("spec_id", "slice_start", "day").distinct(), 3)
    starts = list(SLICES)
    pairs = spark.createDataFrame(
        [(0, "adjacent", i + 1, a, b) for i, (a, b) in enumerate(zip(starts, starts[1:]))],
        "spec_id long, kind string, pair_idx int, from_slice date, to_slice date",
    )
    got = {r.from_slice: (r.low, r.high) for r in similarity_intervals(pairs, vectors).collect()}
    assert got[starts[0]] == pytest.approx(brute_force(SLICES[starts[0]], SLICES[starts[1]]))
    assert got[starts[1]] == (None, None)
