from urbanlake.operators.manifest import (
    check_object_refs,
    drop_folder_markers,
    in_allowed_prefixes,
    in_day_range,
    under_prefix,
    with_day_folder,
)


def _m(spark, keys):
    return spark.createDataFrame([(k, 1) for k in keys], "key string, size bigint")


def test_prefix_rules(spark):
    m = _m(spark, ["p/grad/a.csv", "p/grad2/x.csv", "p/grad/", "q/grad/a.csv"])
    assert sorted(r.key for r in under_prefix(m, "p/grad").collect()) == ["p/grad/", "p/grad/a.csv", "p/grad2/x.csv"]
    assert sorted(r.key for r in drop_folder_markers(under_prefix(m, "p/grad", normalize=True)).collect()) == [
        "p/grad/a.csv"]
    assert under_prefix(m, "").count() == 4


def test_day_range_ignores_month_and_year(spark):
    m = _m(spark, ["21-03-2022/a.csv", "31-02-2022/a.csv", "25-notes.csv", "20-03-2022/a.csv",
                   "2022-03-21/a.csv", "misc/a.csv", "2_1-03-2022/a.csv", "+22-01-2022/a.csv"])
    got = sorted((r.date_folder, r.day) for r in in_day_range(with_day_folder(m, ""), 21, 31).collect())
    assert got == [("+22-01-2022", 22), ("21-03-2022", 21), ("25-notes.csv", 25), ("31-02-2022", 31)]


def test_allowed_prefixes_and_ref_checks(spark):
    refs = spark.createDataFrame(
        [("b", "bronze/weather/a.csv"), ("b", "Bronze/weather/a.csv"), ("", "bronze/sensor/x"), ("b", None)],
        "bucket string, key string")
    assert [r.key for r in in_allowed_prefixes(refs, ["bronze/weather/"]).collect()] == ["bronze/weather/a.csv"]
    errors = [r.error for r in check_object_refs(refs).collect()]
    assert errors == [None, None, "missing bucket or key", "missing bucket or key"]
