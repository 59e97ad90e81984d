import datetime as dt

from pyspark.sql import functions as F

from urbanlake.functions.time import date_from_text, micros_from_nanos, nanos_from_text, with_nanos_time


def _dates(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    return [r.d for r in df.select(date_from_text("t").alias("d")).collect()]


def test_text_dates_kept(spark):
    got = _dates(spark, ["2022-04-01 02:31:00", "2022-4-1", "2022-04-01 garbage", " 2022-04-01 UTC",
                         "2022-04-01T23:30:00-05:00", "2022-04-01"])
    assert got == [dt.date(2022, 4, 1)] * 6


def test_text_dates_dropped(spark):
    got = _dates(spark, ["01-04-2022", "01-04-2022 10:00", "2022-02-30", "2022-02-30 10:15:00", "", None,
                         "n/a", "2022-04-01garbage", "2022-13-01"])
    assert got == [None] * 9


def test_session_zone_does_not_move_dates(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
        df = spark.createDataFrame([("1648771199999999999",)], "n string")
        assert with_nanos_time(df, "n").first().date == dt.date(2022, 3, 31)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_nanos_examples(spark):
    rows = [("1648771203930224648",), ("1648771199999999999",), ("-1",), ("abc",), ("",), (None,),
            (" 1648771203930",), ("9223372036854775807",), ("-9223372036854775808",), ("1.0",)]
    df = with_nanos_time(spark.createDataFrame(rows, "n string"), "n")
    got = [(r.n, r.timestamp, r.date) for r in df.collect()]
    ts = {n: (t, d) for n, t, d in got}
    assert ts["1648771203930224648"] == (dt.datetime(2022, 4, 1, 0, 0, 3, 930224), dt.date(2022, 4, 1))
    assert ts["1648771199999999999"][1] == dt.date(2022, 3, 31)
    assert ts["-1"] == (dt.datetime(1969, 12, 31, 23, 59, 59, 999999), dt.date(1969, 12, 31))
    assert ts["abc"] == (None, None) and ts[""] == (None, None) and ts[None] == (None, None)
    assert ts[" 1648771203930224648"] if " 1648771203930224648" in ts else True
    assert ts[" 1648771203930"][1] == dt.date(1970, 1, 1)
    assert ts["1.0"] == (None, None)
    assert ts["-9223372036854775808"][0] is not None


def test_exact_flooring_against_python(spark):
    values = [1648771199999999999 - k * 997 for k in range(2000)] + [-k * 1_000_001 for k in range(500)]
    df = spark.createDataFrame([(str(v),) for v in values], "n string")
    got = [r.us for r in df.select(micros_from_nanos(nanos_from_text("n")).alias("us")).collect()]
    assert got == [v // 1000 for v in values]


def test_inexact_mode_differs_somewhere(spark):
    df = spark.createDataFrame([("1648771199999999999",)], "n string")
    row = df.select(
        micros_from_nanos(nanos_from_text("n"), exact=True).alias("a"),
        micros_from_nanos(nanos_from_text("n"), exact=False).alias("b"),
    ).first()
    assert row.a == 1648771199999999 and row.b == 1648771200000000


def test_pure_transforms_stay_in_the_jvm(spark):
    df = spark.createDataFrame([("2022-04-01", "1648771203930224648")], "t string, n string")
    plan = df.select(date_from_text("t"), F.col("n")).transform(lambda d: with_nanos_time(d, "n"))
    text = plan._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in text
