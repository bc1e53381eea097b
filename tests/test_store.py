"""Day store, header-bound CSV reading and incremental ingest on small made-up rows."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from eventmix.operators.calendar import AnalysisSpec
from eventmix.session import scratch_path
from eventmix.sources import day_store
from eventmix.sources.event_files import MissingColumnsError, read_event_files, uneven_rows
from eventmix.sources.ingest import ingest_pending

D = dt.date
COLS = ["global_event_id", "date_added", "event_code", "source_url", "file_day"]


def _rows(spark):
    rows = [
        ("1", "20200101000000", "036", 'say "hi", then\nleave', D(2020, 1, 1)),
        ("2", "", " 036 ", "é ünïcode", D(2020, 1, 1)),
        ("3", None, None, "", D(2020, 1, 2)),
        ("3", None, None, "", D(2020, 1, 2)),
    ]
    return spark.createDataFrame(rows, "global_event_id string, date_added string, event_code string, source_url string, file_day date")


def _multiset(df):
    return sorted((tuple(r) for r in df.select(*COLS).collect()), key=repr)


def test_round_trip_keeps_values(spark):
    src = _rows(spark)
    path = scratch_path(spark, "store-test")
    day_store.write_days(src, path)
    back = day_store.read_days(spark, path, COLS)
    assert _multiset(back) == _multiset(src)


def test_rewrite_replaces_only_that_day(spark):
    src = _rows(spark)
    path = scratch_path(spark, "store-test")
    day_store.write_days(src, path)
    day_store.write_days(src.where(F.col("global_event_id") == "1"), path)
    back = day_store.read_days(spark, path, COLS)
    counts = {r.file_day: r["count"] for r in back.groupBy("file_day").count().collect()}
    assert counts == {D(2020, 1, 1): 1, D(2020, 1, 2): 2}


def _write_csv(folder, name, header, rows):
    with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
        f.write(",".join(header) + "\n")
        for r in rows:
            f.write(",".join(r) + "\n")


def test_header_binding_and_rejection(spark, tmp_path):
    folder = tmp_path / "files"
    folder.mkdir()
    _write_csv(folder, "news_events_20200101.csv", ["a", "b", "c"], [["1", "x", '"q,1"'], ["2", "", '""']])
    _write_csv(folder, "news_events_20200102.csv", ["c", "a", "b"], [["036", "3", " y "]])
    got = read_event_files(spark, str(folder), ["a", "b", "c"]).orderBy("a").collect()
    assert [(r.file_day, r.a, r.b, r.c) for r in got] == [
        (D(2020, 1, 1), "1", "x", "q,1"),
        (D(2020, 1, 1), "2", None, ""),
        (D(2020, 1, 2), "3", " y ", "036"),
    ]
    _write_csv(folder, "news_events_20200103.csv", ["a", "c"], [["4", "z"]])
    with pytest.raises(MissingColumnsError):
        read_event_files(spark, str(folder), ["a", "b", "c"])


def test_ingest_twice_writes_once(spark):
    spec = AnalysisSpec(anchor=D(2020, 1, 4), slice_days=2, slices_per_block=2, block_every_days=10, blocks=1)
    source = spark.createDataFrame(
        [(i, d, "20200101000000") for i, d in enumerate([D(2020, 1, 1), D(2020, 1, 2), D(2020, 1, 2), D(2020, 1, 9)])],
        "global_event_id long, file_day date, date_added string",
    )
    listing = spark.createDataFrame(
        [(D(2020, 1, 1), "f", dt.datetime(2020, 1, 2), "archive", "complete", 10),
         (D(2020, 1, 3), "f", dt.datetime(2020, 1, 4), "direct", "failed", None)],
        "file_day date, file_name string, stored_at timestamp, origin string, status string, size_bytes long",
    )
    root = scratch_path(spark, "ingest-test")
    kwargs = dict(source=source, listing=listing, spec=spec, store_path=f"{root}/store", listing_path=f"{root}/listing")
    first = {r.file_day: r.rows_written for r in ingest_pending(spark, **kwargs).collect()}
    assert first == {D(2020, 1, 2): 2, D(2020, 1, 3): 0, D(2020, 1, 4): 0}
    assert ingest_pending(spark, **kwargs).count() == 0
    stored = spark.read.csv(f"{root}/store", header=True)
    assert stored.count() == 2


def test_wider_files_and_missing_columns_are_named(spark, tmp_path):
    (tmp_path / "20200101.csv").write_text("a,b,c,d\n1,2,3,4\n")
    (tmp_path / "20200102.csv").write_text("d,a\n5,6\n")
    got = sorted(tuple(r)[1:] for r in read_event_files(spark, str(tmp_path), ["d", "a"]).collect())
    assert got == [("4", "1"), ("5", "6")]
    with pytest.raises(MissingColumnsError, match="'b'.*|20200102"):
        read_event_files(spark, str(tmp_path), ["b"])


def test_a_day_can_be_replaced_by_nothing(spark, tmp_path):
    path, day = f"{tmp_path}/store", dt.date(2020, 1, 2)
    rows = spark.createDataFrame([("1", "x", dt.date(2020, 1, 1)), ("2", "y", day)], "a string, b string, file_day date")
    day_store.write_days(rows, path)
    day_store.write_days(rows.where("a = '0'"), path, days=[day])
    assert [tuple(r) for r in day_store.read_days(spark, path, ["b", "a"]).collect()] == [("x", "1")]
    assert list((tmp_path / "store" / "file_day=2020-01-02").glob("part-*"))


def test_uneven_rows_stop_the_reader_or_are_set_aside(spark, tmp_path):
    (tmp_path / "20200101.csv").write_text('a,b\n1,2\n4,5,6\n3\n"7\n8",9\n')
    (tmp_path / "20200102.csv").write_text("b,row,a\n5,6,7\n5,6\n")
    with pytest.raises(Exception, match="MALFORMED|FAILED_READ_FILE"):
        read_event_files(spark, str(tmp_path), ["a"]).collect()
    got = read_event_files(spark, str(tmp_path), ["a", "b"], reject_uneven=False).collect()
    assert sorted(tuple(r)[1:] for r in got) == [("1", "2"), ("7", "5"), ("7\n8", "9")]
    aside = uneven_rows(spark, str(tmp_path)).collect()
    assert sorted((r.file_day.day, r.row) for r in aside) == [(1, "3"), (1, "4,5,6"), (2, "5,6")]


def test_empty_days_are_written_together(spark, tmp_path):
    """Many days without rows take one job, and their files have the header that other files have."""
    path, days = f"{tmp_path}/store", [dt.date(2020, 1, 1) + dt.timedelta(days=i) for i in range(40)]
    rows = spark.createDataFrame([("1", "x", days[0])], 'a string, "b,c" string, file_day date'.replace('"b,c"', "`b,c`"))
    day_store.write_days(rows, path, days=days)
    assert len(list((tmp_path / "store").glob("file_day=*"))) == 40
    assert [tuple(r) for r in day_store.read_days(spark, path, ["a", "`b,c`"]).collect()] == [("1", "x")]


def test_a_stopped_ingest_keeps_its_finished_days(spark, tmp_path):
    days = [D(2020, 1, d) for d in (1, 2, 3, 4)]
    source = spark.createDataFrame([(str(d), d) for d in days], "a string, file_day date")
    fails = source.withColumn("a", F.when(F.col("file_day") == days[2], F.raise_error(F.lit("stopped"))).otherwise(F.col("a")))
    listing = spark.createDataFrame([], "file_day date, file_name string, stored_at timestamp, origin string, status string, size_bytes long")
    spec = AnalysisSpec(anchor=days[3], slice_days=4, slices_per_block=1, blocks=1)
    kwargs = dict(listing=listing, spec=spec, store_path=f"{tmp_path}/store", listing_path=f"{tmp_path}/listing", days_at_a_time=1)
    with pytest.raises(Exception, match="stopped"):
        ingest_pending(spark, source=fails, **kwargs)
    kept = {f: f.stat().st_mtime_ns for f in (tmp_path / "store").glob("file_day=2020-01-0[12]/part-*")}
    assert len(kept) == 2
    report = ingest_pending(spark, source=source, **kwargs).collect()
    assert sorted(r.file_day for r in report) == days[2:]
    assert {f: f.stat().st_mtime_ns for f in kept} == kept
    assert day_store.read_days(spark, f"{tmp_path}/store", ["a"]).count() == 4
