import datetime as dt

from pyspark.sql import functions as F

from eventmix.functions.dates import event_day, utc_day
from eventmix.operators.events import flag_events, split_event_rows


def test_event_day_rules(spark):
    values = [
        ("20200526001500", dt.date(2020, 5, 26)),
        ("20200526", dt.date(2020, 5, 26)),
        ("2020052600150", dt.date(2020, 5, 26)),
        ("2020052", None),
        ("20201301000000", None),
        ("00000000000000", None),
        ("2020-05-26T00:15", None),
        ("NaN", None),
        ("", None),
        ("20200230120000", None),
        (" 20200526", None),
        (None, None),
    ]
    df = spark.createDataFrame([(v,) for v, _ in values], "d string")
    got = [r[0] for r in df.select(event_day("d")).collect()]
    assert got == [e for _, e in values]


def test_utc_day_ignores_session_zone(spark):
    df = spark.createDataFrame([("2020-05-30 23:30:00",)], "t string").select(
        F.to_timestamp("t").alias("ts")
    )
    assert df.select(utc_day("ts")).first()[0] == dt.date(2020, 5, 30)


def _events(spark, rows):
    return spark.createDataFrame(
        rows, "global_event_id long, file_day date, date_added string, actor1_country_code string, event_code string"
    )


def test_flags_match_exactly(spark):
    day = dt.date(2020, 1, 10)
    rows = [
        (1, day, "20200110000000", "NZL", "036"),
        (2, day, "20200110000000", "NZL", "36"),
        (3, day, "20200110000000", "NZL", " 036"),
        (4, day, "20200110000000", "NZL", "0361"),
        (5, day, "20200110000000", "NZL", None),
        (6, day, "20200110000000", "nzl", "036"),
        (7, day, "20200110000000", "NZL ", "036"),
        (8, day, "20200110000000", None, "036"),
        (9, day, None, "NZL", "036"),
        (10, day, "2020011", "NZL", "036"),
        (1, day, "20200110000000", "NZL", "036"),
    ]
    got = flag_events(_events(spark, rows), ["036"], ["NZL"]).orderBy("global_event_id", "hit").collect()
    assert [(r.global_event_id, r.hit) for r in got] == [(1, 1), (1, 1), (2, 0), (3, 0), (4, 0), (5, 0)]
    assert {r.day_text for r in got} == {"20200110"}


def test_split_rows_partition_the_input(spark):
    day = dt.date(2020, 1, 10)
    rows = [(1, day, None, "NZL", "036"), (2, day, "bad", "NZL", "036"), (3, day, "20200110", "NZL", "036")]
    valid, bad = split_event_rows(_events(spark, rows))
    assert [r.global_event_id for r in valid.collect()] == [3]
    assert sorted((r.global_event_id, r.reason) for r in bad.collect()) == [(1, "null_date"), (2, "bad_date")]
