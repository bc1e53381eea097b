"""Slice means refreshed from changed file days equal means counted anew."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from eventmix.operators.analysis import analyse
from eventmix.operators.calendar import AnalysisSpec
from eventmix.operators.refresh import day_digests, refresh_slice_means

SPEC = AnalysisSpec(anchor=dt.date(2020, 1, 20), slice_days=5, slices_per_block=2, blocks=1)
SCHEMA = "global_event_id long, date_added string, actor1_country_code string, event_code string, file_day date"


def events(spark, codes: dict[int, str]):
    rows = [(n, f"202001{day:02d}000000", "USA", codes.get(day, "010"), dt.date(2020, 1, day)) for day in range(11, 21) for n in (1, 2)]
    return spark.createDataFrame(rows, SCHEMA)


def test_only_changed_days_are_counted(spark, tmp_path):
    folders = [f"{tmp_path}/{name}" for name in "abcd"]
    first = events(spark, {12: "036"})
    refresh_slice_means(spark, first, SPEC, folders[0])
    # One day changes its codes but not its row count, one day goes.
    second = events(spark, {12: "010", 18: "043"}).where(F.col("file_day") != dt.date(2020, 1, 14))
    got = refresh_slice_means(spark, second, SPEC, folders[1], previous=folders[0])
    expected = analyse(spark, second, SPEC).means.drop("spec_id")
    assert sorted(got.collect()) == sorted(expected.collect())
    days = lambda folder: sorted(r.file_day.day for r in spark.read.parquet(f"{folder}/changed_days").collect())
    assert days(folders[1]) == [12, 14, 18]

    again = refresh_slice_means(spark, second.orderBy(F.desc("global_event_id")), SPEC, folders[2], previous=folders[1])
    assert days(folders[2]) == []
    assert sorted(again.collect()) == sorted(expected.collect())
    other = AnalysisSpec(anchor=SPEC.anchor, slice_days=5, slices_per_block=2, blocks=1, codes=("010",))
    with pytest.raises(ValueError):
        refresh_slice_means(spark, second, other, folders[3], previous=folders[2])


def test_digest_tells_moved_nulls_and_repeats_apart(spark):
    day = dt.date(2020, 1, 1)
    tables = [[("x", None)], [(None, "x")], [("x", None), ("x", None)], [("x", None), (None, "x")]]
    seen = {
        tuple(day_digests(spark.createDataFrame([(*r, day) for r in rows], "a string, b string, file_day date")).first())
        for rows in tables
    }
    assert len(seen) == len(tables)
