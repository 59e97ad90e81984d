from urbanlake.sinks.keyed import compact, latest_by_key, read_current, read_log, write_batch

SCHEMA = "filename string, seq bigint, status int"
ARGS = (["filename"], ["seq"], ["status"])


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_compaction_keeps_current_rows(spark, tmp_path):
    log, snaps = str(tmp_path / "log"), str(tmp_path / "snapshots")
    write_batch(spark.createDataFrame([("a", 1, 0), ("b", 2, 0)], SCHEMA), log, 0)
    write_batch(spark.createDataFrame([("a", 3, 1)], SCHEMA), log, 1)
    assert compact(spark, log, snaps, *ARGS) == 1
    write_batch(spark.createDataFrame([("b", 4, 2), ("c", 5, 0)], SCHEMA), log, 2)
    expected = _rows(latest_by_key(spark.read.parquet(log), *ARGS))
    assert _rows(read_current(spark, log, snaps, *ARGS)) == expected
    assert compact(spark, log, snaps, *ARGS) == 2
    assert compact(spark, log, snaps, *ARGS) == 2
    assert _rows(read_current(spark, log, snaps, *ARGS)) == expected
    assert sorted(p.name for p in (tmp_path / "snapshots").iterdir() if p.name.startswith("upto=")) == [
        "upto=1", "upto=2"]


def test_unwritten_log_compacts_nothing(spark, tmp_path):
    assert compact(spark, str(tmp_path / "none"), str(tmp_path / "s"), *ARGS) is None


def test_half_written_snapshots_are_not_read(spark, tmp_path):
    log, snaps = str(tmp_path / "log"), str(tmp_path / "snapshots")
    write_batch(spark.createDataFrame([("a", 1, 0), ("b", 2, 0)], SCHEMA), log, 0)
    # What is left of a job that stopped while it wrote.
    spark.createDataFrame([("a", 1, 0)], SCHEMA).write.parquet(f"{snaps}/upto=0")
    assert _rows(read_current(spark, log, snaps, *ARGS)) == [("a", 1, 0), ("b", 2, 0)]
    assert compact(spark, log, snaps, *ARGS) == 0
    assert _rows(read_current(spark, log, snaps, *ARGS)) == [("a", 1, 0), ("b", 2, 0)]


def test_log_without_rows_has_no_current_rows(spark, tmp_path):
    log = str(tmp_path / "log")
    write_batch(spark.createDataFrame([], SCHEMA), log, 0)
    assert read_log(spark, log) is None
