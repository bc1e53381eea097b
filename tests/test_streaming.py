"""Streaming jobs over a small landing folder of made-up day files, with a restart."""

import datetime as dt
import os

import pytest

from eventmix.operators.events import flag_events
from eventmix.operators.rates import count_hits, with_prevalence
from eventmix.session import scratch_path
from eventmix.streaming import jobs as S

D = dt.date
SCHEMA = "global_event_id long, file_day date, date_added string, actor1_country_code string, event_code string"
DAYS = {
    D(2020, 1, 1): [(1, "20200101000000", "NZL", "036"), (1, "20200101000000", "NZL", "036"), (2, "20191201000000", "AUS", "010")],
    D(2020, 1, 2): [(3, "20200102000000", "NZL", "010"), (4, None, "NZL", "036")],
    D(2020, 1, 3): [(5, "20191231000000", "AUS", "044"), (5, "20191231000000", "AUS", "044"), (6, "20200103000000", None, "036")],
}


@pytest.fixture(scope="module")
def landing(spark):
    folder = scratch_path(spark, "landing-test")
    for i, (day, rows) in enumerate(sorted(DAYS.items())):
        out = f"{folder}-{i}"
        spark.createDataFrame([(r[0], day, *r[1:]) for r in rows], SCHEMA).coalesce(1).write.parquet(out)
        local = out[len("file:"):] if out.startswith("file:") else out
        target = folder[len("file:"):] if folder.startswith("file:") else folder
        os.makedirs(target, exist_ok=True)
        for f in os.listdir(local):
            if f.endswith(".parquet"):
                os.rename(os.path.join(local, f), os.path.join(target, f"day{i}.parquet"))
                os.utime(os.path.join(target, f"day{i}.parquet"), (1000 + i, 1000 + i))
    return folder


def _all_rows(spark):
    return spark.createDataFrame([(r[0], d, *r[1:]) for d, rows in DAYS.items() for r in rows], SCHEMA)


def _stream(spark, landing):
    return S.event_stream(spark, landing, _all_rows(spark).schema, files_per_batch=1)


def test_daily_prevalence_survives_restart(spark, landing):
    root = scratch_path(spark, "daily-stream")
    args = (f"{root}/results", f"{root}/ckpt")
    q = S.daily_prevalence_updates(_stream(spark, landing), *args, codes=["036"], groups=["NZL", "AUS"])
    q.awaitTermination()
    q = S.daily_prevalence_updates(_stream(spark, landing), *args, codes=["036"], groups=["NZL", "AUS"])
    q.awaitTermination()
    got = sorted(tuple(r) for r in S.current_rows(spark, args[0], ["day", "grp"]).collect())
    batch = with_prevalence(count_hits(flag_events(_all_rows(spark), ["036"], ["NZL", "AUS"]), ["day", "grp"]))
    assert got == sorted(tuple(r) for r in batch.collect())


def test_repeats_dropped_once(spark, landing):
    root = scratch_path(spark, "dedup-stream")
    S.drop_repeated_rows(_stream(spark, landing), f"{root}/sink", f"{root}/ckpt").awaitTermination()
    S.drop_repeated_rows(_stream(spark, landing), f"{root}/sink", f"{root}/ckpt").awaitTermination()
    got = spark.read.parquet(f"{root}/sink")
    assert got.count() == _all_rows(spark).distinct().count() == 6


def test_late_rows_split(spark, landing):
    root = scratch_path(spark, "late-stream")
    S.late_row_split(_stream(spark, landing), f"{root}/main", f"{root}/late", f"{root}/ckpt").awaitTermination()
    late = sorted((r.global_event_id, r.lag_days) for r in spark.read.parquet(f"{root}/late").collect())
    assert late == [(2, 31)]
    assert spark.read.parquet(f"{root}/main").count() == 8


def test_repeats_are_known_when_a_file_lands_days_late(spark):
    root = scratch_path(spark, "late-files")
    start = lambda: S.drop_repeated_rows(S.event_stream(spark, f"{root}/in", _all_rows(spark).schema), f"{root}/sink", f"{root}/ckpt")
    for day in (1, 10, 11, 5, 1):
        row = (day, D(2020, 1, day), None, "NZL", "036")
        spark.createDataFrame([row, row], _all_rows(spark).schema).coalesce(1).write.mode("append").parquet(f"{root}/in")
        start().awaitTermination()
    assert sorted(r.global_event_id for r in spark.read.parquet(f"{root}/sink").collect()) == [1, 5, 10, 11]


def test_profile_does_not_depend_on_how_days_are_cut(spark):
    root = scratch_path(spark, "profile-stream")
    args = (f"{root}/rows", f"{root}/profile", f"{root}/ckpt")
    rows = [(r[0], d, *r[1:]) for d, rs in DAYS.items() for r in rs]
    for piece in (rows[::2], rows[1::2], rows[:2]):
        spark.createDataFrame(piece, SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/in")
        S.file_day_profile_updates(S.event_stream(spark, f"{root}/in", _all_rows(spark).schema), *args).awaitTermination()
    columns = ["file_day", "rows", "distinct_ids", "repeated_rows", "bad_dates", "late_rows", "listed_rows"]
    assert sorted(tuple(r) for r in spark.read.parquet(args[1]).select(columns).collect()) == [
        (D(2020, 1, 1), 5, 2, 3, 0, 1, 5), (D(2020, 1, 2), 2, 2, 0, 1, 0, 2), (D(2020, 1, 3), 3, 2, 1, 0, 2, 2),
    ]
