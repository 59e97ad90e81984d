"""Jobs on files that land, change and disappear: restarts, replays and breakdowns. All files are made up."""

import datetime as dt
import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from urbanlake.plans import compaction, landed_files, object_versions
from urbanlake.session import new_workspace
from urbanlake.sinks.keyed import write_batch
from urbanlake.sinks.parquet import write_by_date
from urbanlake.sources.objects import list_objects
from urbanlake.streaming import file_versions

HEADER = b"time_nano,sensor_id,metric,value\n"
VERSIONS = "version_id long, object_key string, written_at timestamp, content binary"


def at(minute):
    return dt.datetime(2022, 4, 1, 0, minute, tzinfo=dt.timezone.utc)


def lines(*values):
    return HEADER + b"".join(b"164877120000000000%d,s,noise,%s\n" % (i, str(v).encode()) for i, v in enumerate(values))


def test_rewrites_skip_deletions_and_compare_neighbours(spark):
    rows = [(1, "k", at(1), b"abc"), (2, "k", at(2), None), (3, "k", at(3), b"abc"), (5, "k", at(4), b"x"),
            (4, "k", at(4), b"abcd"), (6, "gone", at(1), b"a"), (7, "gone", at(2), None), (8, "once", at(1), b"a"),
            (9, "never", at(1), None), (10, "never", at(2), None)]
    got = {r.object_key: tuple(r)[1:5] + (r.current_bytes,) for r in object_versions.rewrites(spark.createDataFrame(rows, VERSIONS)).collect()}
    assert got == {"k": (4, 1, 2, 1, 1), "gone": (1, 1, 0, 0, None), "never": (0, 2, 0, 0, None)}


def test_archive_copies_only_what_changed_and_goes_on_after_a_failure(spark):
    rows = [(1, "bronze/same", at(1), b"1"), (2, "bronze/same", at(20), b"1"), (3, "bronze/new", at(20), b"22"),
            (4, "bronze/changed", at(1), b"1"), (5, "bronze/changed", at(20), b"333"), (6, "bronze/gone", at(1), b"1"),
            (7, "bronze/gone", at(20), None), (8, "bronze/late", at(40), b"1"), (9, "bronze/../out", at(20), b"1"), (10, "else", at(1), b"1")]
    versions, work = spark.createDataFrame(rows, VERSIONS), new_workspace(spark, "archive-test")
    first, second = "2022-04-01 00:10:00", "2022-04-01 00:30:00"
    object_versions.update_archive(versions, f"{work}/store", None, first, f"{work}/first")
    times = {p.name: p.stat().st_mtime_ns for p in Path(work, "store/archive").iterdir()}
    got = {r.object_key[7:]: (r.action, r.copied_bytes, r.ok) for r in
           object_versions.update_archive(versions, f"{work}/store", first, second, f"{work}/second").collect()}
    assert got == {"same": ("same", 0, True), "new": ("new", 2, True), "changed": ("changed", 3, True),
                   "gone": ("gone", 0, True), "../out": ("new", 1, False)}
    held = {p.name: (p.read_bytes(), p.stat().st_mtime_ns) for p in Path(work, "store/archive").iterdir() if p.name[0] != "."}
    assert {k: v[0] for k, v in held.items()} == {"same": b"1", "new": b"22", "changed": b"333", "gone": b"1"}
    assert all(held[k][1] == times[k] for k in ("same", "gone"))


def test_versions_in_any_order_with_replays_give_the_newest_readings(spark):
    rnd = random.Random(2)
    rows = []
    for i in range(60):
        content = rnd.choice([None, b"", b"no header\n", HEADER[:-1], lines(i), lines(i, "bad", i + 1) + b"cut off", HEADER + b"x,y\n" + lines(i)[len(HEADER):]])
        rows.append((i, f"bronze/sensor/{rnd.choice('abc')}.csv", at(rnd.randint(0, 20)), content))
    rows.append((99, "bronze/sensor/folder/", at(50), lines(1)))
    rnd.shuffle(rows)
    tables = file_versions.SyncTables(new_workspace(spark, "sync-test"))
    for batch_id, start in enumerate(range(0, len(rows), 13)):
        batch = spark.createDataFrame(rows[start : start + 13], VERSIONS)
        for _ in range(2 if batch_id % 2 else 1):  # every other batch is replayed
            file_versions.apply_versions(batch, tables, batch_id)
    want = set()
    for key in {r[1] for r in rows if not r[1].endswith("/")}:
        content = max((r for r in rows if r[1] == key), key=lambda r: (r[2], r[0]))[3] or b""
        if content.startswith(HEADER):
            for n, line in enumerate(content.decode().split("\n")[1:-1], 1):
                if line.count(",") == 3:
                    value = line.split(",")[3]
                    want.add((key, n, None if value == "bad" else float(value)))
    got = [(r.object_key, r.line_no, r.value) for r in file_versions.current_readings(spark, tables).collect()]
    assert len(got) == len(set(got)) and set(got) == want


@pytest.fixture
def landed(spark):
    objects = [("b", "bronze/sensor/1.csv", lines(1, 2)), ("b", "bronze/sensor/2.csv", HEADER.replace(b"value", b"v")),
               ("b", "bronze/sensor/3.csv", None), ("other", "bronze/sensor/1.csv", lines(7)),
               ("b", "bronze/weather/1.csv", b"time_date,city,temperature_c,humidity_pct\n2022-04-01 10:00,A,1.5,x\nn/a,A,1,1\n")]
    files = [(b, k, k.split("/")[1]) for b, k, _ in objects]
    return spark.createDataFrame(files, "bucket string, key string, feed string"), objects


def readings(spark, datasets):
    return sorted(tuple(r) for r in spark.read.parquet(datasets.feed("sensor")).select("source_file", "value").collect())


def test_files_load_once_even_after_a_breakdown(spark, landed, monkeypatch):
    files, objects = landed
    schema = "bucket string, key string, content binary"
    datasets = landed_files.Datasets(new_workspace(spark, "load-test"))
    # The first load breaks off after the lines were written, before the ledger was.
    written = landed_files.write_batch

    def broken(df, path, batch):
        if path == datasets.ledger:
            raise OSError("made-up breakdown")
        written(df, path, batch)

    monkeypatch.setattr(landed_files, "write_batch", broken)
    with pytest.raises(OSError):
        landed_files.load_files(files, spark.createDataFrame(objects, schema), datasets)
    monkeypatch.setattr(landed_files, "write_batch", written)
    for _ in range(2):
        outcomes = landed_files.load_files(files, spark.createDataFrame(objects, schema), datasets).collect()
        assert {(r.bucket, r.key[7:], r.status, r.lines, r.loaded) for r in outcomes} == {
            ("b", "sensor/1.csv", "loaded", 2, 2), ("b", "sensor/2.csv", "bad header", 0, 0), ("b", "sensor/3.csv", "missing", 0, 0),
            ("other", "sensor/1.csv", "loaded", 1, 1), ("b", "weather/1.csv", "loaded", 2, 1)}
        want = [("b/bronze/sensor/1.csv", 1.0), ("b/bronze/sensor/1.csv", 2.0), ("other/bronze/sensor/1.csv", 7.0)]
        assert readings(spark, datasets) == want
    # A missing file that arrives later is loaded then.
    objects[2] = (*objects[2][:2], lines(9))
    landed_files.load_files(files, spark.createDataFrame(objects, schema), datasets)
    assert readings(spark, datasets) == sorted([*want, ("b/bronze/sensor/3.csv", 9.0)])


def test_compaction_keeps_every_row_and_recovers(spark, monkeypatch):
    target = f"{new_workspace(spark, 'compaction-test')}/data"
    journal = compaction.Journal(new_workspace(spark, "journal-test"))
    rows = spark.range(90).select((F.col("id") % 7).alias("v"), F.expr("date_add(date'2022-04-01', int(id % 3))").alias("date"))
    for _ in range(4):
        write_by_date(rows.where("v < 6 or date > '2022-04-01'"), target)
    content = lambda: sorted(map(tuple, spark.read.parquet(target).select("v", "date").collect()))
    before = content()
    replace = compaction._replace_dates

    def broken(dates, where):
        replace(dates.limit(1), where)
        raise OSError("made-up breakdown")

    monkeypatch.setattr(compaction, "_replace_dates", broken)
    with pytest.raises(OSError):
        compaction.compact_dates(spark, target, journal)
    monkeypatch.setattr(compaction, "_replace_dates", replace)
    compaction.compact_dates(spark, target, journal)
    assert content() == before
    files = sorted(r.key for r in list_objects(spark, target).collect())
    again = compaction.compact_dates(spark, target, journal).collect()
    assert sorted(r.key for r in list_objects(spark, target).collect()) == files
    assert [(r.files_before, r.files_after) for r in again] == [(1, 1)] * 3 and sum(r.rows for r in again) == len(before)
    split = compaction.compact_dates(spark, target, journal, file_bytes=10)
    assert content() == before and all(r.files_after <= r.files_before for r in split.collect())
