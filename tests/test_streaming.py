import datetime as dt
import json

from urbanlake.plans import orders, registry
from urbanlake.plans.feeds import partition_sensor_feed, read_curated
from urbanlake.streaming import jobs

T = dt.datetime(2022, 4, 1)


def _land(spark, rows, schema, landing):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(landing)


def _run(query):
    query.awaitTermination()
    query.stop()


def test_order_stream_survives_restart_and_redelivery(spark, tmp_path):
    landing, chk = str(tmp_path / "in"), str(tmp_path / "chk")
    stored, outcomes = str(tmp_path / "orders"), str(tmp_path / "outcomes")
    first = [(1, "r1", T, '{"order_id": "a", "amount": 5}'), (2, "r2", T, '{"order_id": "b", "amount": 500}'),
             (3, "r3", T, "{bad")]
    again = [(2, "r2", T, '{"order_id": "b", "amount": 500}'), (4, "r4", T, '{"order_id": "a", "amount": 7}')]
    _land(spark, first, jobs.REQUEST_SCHEMA, landing)
    _run(jobs.stream_order_requests(spark, landing, stored, outcomes, chk))
    _land(spark, again, jobs.REQUEST_SCHEMA, landing)
    _run(jobs.stream_order_requests(spark, landing, stored, outcomes, chk))
    _run(jobs.stream_order_requests(spark, landing, stored, outcomes, chk))
    got = sorted((r.seq, r.status_code) for r in spark.read.parquet(outcomes).collect())
    assert got == [(1, 200), (2, 200), (3, 400), (4, 200)]
    batch = orders.validate_orders(orders.distinct_requests(
        spark.createDataFrame(first + again, jobs.REQUEST_SCHEMA)))
    assert sorted(tuple(r) for r in orders.order_outcomes(batch).collect()) == sorted(
        tuple(r) for r in spark.read.parquet(outcomes).select(*orders.OUTCOME_COLUMNS).collect())
    current = {r.order_id: (r.amount, r.last_seq)
               for r in orders.current_orders_from(spark.read.parquet(stored)).collect()}
    assert current == {"a": (7.0, 4), "b": (500.0, 2)}


def test_registry_stream_skips_redelivered_messages(spark, tmp_path):
    landing, chk = str(tmp_path / "in"), str(tmp_path / "chk")
    log, dead = str(tmp_path / "log"), str(tmp_path / "dead")

    def msg(seq, key):
        body = json.dumps({"Records": [{"s3": {"bucket": {"name": "b"}, "object": {"key": key}}}]})
        return (seq, f"m{seq}", T, body)

    _land(spark, [msg(1, "bronze/weather/a.csv"), (2, "m2", T, "{bad")], jobs.MESSAGE_SCHEMA, landing)
    _run(jobs.stream_file_registry(spark, landing, log, dead, chk))
    _land(spark, [msg(1, "bronze/weather/a.csv"), (2, "m2", T, "{bad"), msg(3, "bronze/sensor/b.csv")],
          jobs.MESSAGE_SCHEMA, landing)
    _run(jobs.stream_file_registry(spark, landing, log, dead, chk))
    assert sorted((r.seq, r.filename) for r in spark.read.parquet(log).collect()) == [
        (1, "bronze/weather/a.csv"), (3, "bronze/sensor/b.csv")]
    assert [(r.seq, r.error) for r in spark.read.parquet(dead).collect()] == [(2, registry.INVALID_BODY)]


def test_sensor_stream_equals_batch(spark, tmp_path):
    header = "time_nano,sensor_id,city,metric,value,battery_pct,firmware"
    files = {
        "v/01-04-2022/a.csv": [header, "1648771203930224648,s1,V,pm10,1.5,50,1.0", "abc,s1,V,pm10,1,1,x"],
        "v/02-04-2022/b.csv": [header, "1648857603000000000,s2,V,pm10,,,", "1648857603000000000,s2,V,pm10,,,"],
        "z/01-04-2022/c.csv": [header, "-1,s3,Z,noise_db,-999,0,"],
    }
    src = tmp_path / "src"
    for rel, lines in files.items():
        (src / rel).parent.mkdir(parents=True, exist_ok=True)
        (src / rel).write_text("\n".join(lines) + "\n")
    landing = tmp_path / "landing"
    target, chk = str(tmp_path / "curated"), str(tmp_path / "chk")
    for rel in sorted(files):
        (landing / rel).parent.mkdir(parents=True, exist_ok=True)
        (landing / rel).write_bytes((src / rel).read_bytes())
        _run(jobs.stream_sensor_feed(spark, str(landing), target, chk))
    batch_target = str(tmp_path / "batch")
    partition_sensor_feed(spark, str(src), batch_target)
    cols = ["time_nano", "sensor_id", "city", "metric", "value", "battery_pct", "firmware", "timestamp", "date"]
    streamed = sorted(tuple(r) for r in read_curated(spark, target).select(*cols).collect())
    batched = sorted(tuple(r) for r in read_curated(spark, batch_target).select(*cols).collect())
    assert streamed == batched and len(streamed) == 4


def test_hourly_counts_include_late_readings(spark, tmp_path):
    header = "time_nano,sensor_id,city,metric,value,battery_pct,firmware"
    landing, result, chk = tmp_path / "landing", str(tmp_path / "counts"), str(tmp_path / "chk")
    waves = [["1648771203930224648,s1,V,pm10,1,1,x", "1648771300000000000,s2,V,pm10,1,1,x"],
             ["1648000000000000000,s1,V,pm10,1,1,x", "1648771203930224648,s1,V,pm10,1,1,x"]]
    for i, lines in enumerate(waves):
        p = landing / f"v/0{i + 1}-04-2022/f.csv"
        p.parent.mkdir(parents=True, exist_ok=True)
        p.write_text("\n".join([header] + lines) + "\n")
        _run(jobs.sensor_hourly_counts_stream(spark, str(landing), result, chk))
    got = sorted((r.hour.isoformat(), r.readings) for r in jobs.hourly_counts(spark, result).collect())
    assert got == [("2022-03-23T01:00:00", 1), ("2022-04-01T00:00:00", 3)]
    snaps = str(tmp_path / "snapshots")
    assert jobs.compact_hourly_counts(spark, result, snaps) is not None
    again = sorted((r.hour.isoformat(), r.readings) for r in jobs.hourly_counts(spark, result, snaps).collect())
    assert again == got


def test_hourly_counts_keep_no_more_parts_of_state_than_tasks_run_at_once(spark, tmp_path):
    p = tmp_path / "landing/v/01-04-2022/f.csv"
    p.parent.mkdir(parents=True)
    p.write_text("time_nano,sensor_id,city,metric,value,battery_pct,firmware\n1648771203930224648,s1,V,pm10,1,1,x\n")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "50")
    try:
        q = jobs.sensor_hourly_counts_stream(spark, str(p.parents[2]), str(tmp_path / "counts"), str(tmp_path / "chk"))
        q.awaitTermination()
        assert spark.conf.get("spark.sql.shuffle.partitions") == "50"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    parts = [d for d in (tmp_path / "chk/state/0").iterdir() if d.name.isdigit()]
    assert len(parts) == min(50, spark.sparkContext.defaultParallelism)


def test_sensor_stream_rejects_reordered_headers(spark, tmp_path):
    import pytest

    landing = tmp_path / "landing" / "v" / "01-04-2022"
    landing.mkdir(parents=True)
    (landing / "a.csv").write_text("sensor_id,time_nano,city,metric,value,battery_pct,firmware\n"
                                   "s1,1648771203930224648,V,pm10,1,1,x\n")
    q = jobs.stream_sensor_feed(spark, str(tmp_path / "landing"), str(tmp_path / "out"), str(tmp_path / "chk"))
    with pytest.raises(Exception):
        q.awaitTermination()
    q.stop()


def test_failed_registry_batch_is_replayed_after_restart(spark, tmp_path):
    import pytest

    landing, chk = str(tmp_path / "in"), str(tmp_path / "chk")
    log, dead = tmp_path / "log", tmp_path / "dead"

    def msg(seq, key):
        body = json.dumps({"Records": [{"s3": {"bucket": {"name": "b"}, "object": {"key": key}}}]})
        return (seq, f"m{seq}", T, body)

    _land(spark, [msg(1, "bronze/weather/a.csv"), (2, "m2", T, "{bad")], jobs.MESSAGE_SCHEMA, landing)
    dead.write_text("a file where the dead-letter table should go")  # made up for the test: blocks the write
    q = jobs.stream_file_registry(spark, landing, str(log), str(dead), chk)
    with pytest.raises(Exception):
        q.awaitTermination()
    q.stop()
    dead.unlink()
    _run(jobs.stream_file_registry(spark, landing, str(log), str(dead), chk))
    assert [(r.seq, r.filename) for r in spark.read.parquet(str(log)).collect()] == [(1, "bronze/weather/a.csv")]
    assert [(r.seq, r.error) for r in spark.read.parquet(str(dead)).collect()] == [(2, registry.INVALID_BODY)]


def test_relay_stream_keeps_the_highest_seq_across_batches(spark, tmp_path):
    store = tmp_path / "store"
    for key, data in {"a/x.csv": b"from a", "b/x.csv": b"from b"}.items():
        (store / key).parent.mkdir(parents=True, exist_ok=True)
        (store / key).write_bytes(data)

    def event(key):
        return json.dumps({"Records": [{"s3": {"bucket": {"name": "b"}, "object": {"key": key}}}]})

    landing, chk, rows, out = str(tmp_path / "in"), str(tmp_path / "chk"), str(tmp_path / "rows"), tmp_path / "out"
    _land(spark, [(5, T, event("a/x.csv"))], jobs.RELAY_EVENT_SCHEMA, landing)
    _run(jobs.stream_file_relay(spark, landing, str(store), str(out), rows, chk))
    _land(spark, [(3, T, event("b/x.csv")), (7, T, "{}")], jobs.RELAY_EVENT_SCHEMA, landing)
    _run(jobs.stream_file_relay(spark, landing, str(store), str(out), rows, chk))
    assert (out / "processed" / "x.csv").read_bytes() == b"from a"
    got = {r.seq: (r.status, r.final) for r in jobs.relay_rows_table(spark, rows).collect()}
    assert got == {5: ("done", True), 3: ("done", False), 7: ("error", False)}
