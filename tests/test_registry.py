import datetime as dt
import json

import pytest

from pyspark.sql import functions as F

from urbanlake.plans import registry

SCHEMA = "seq bigint, message_id string, received_at timestamp, body string"


def _body(*records):
    return json.dumps({"Records": list(records)})


def _rec(key, bucket="city-landing", time="2022-04-01T10:00:00.123Z"):
    return {"eventName": "ObjectCreated:Put", "eventTime": time,
            "s3": {"bucket": {"name": bucket}, "object": {"key": key, "size": 10}}}


def _messages(spark):
    t = dt.datetime(2022, 4, 1, 12)
    rows = [
        (1, "m1", t, _body(_rec("bronze/weather/a.csv"), _rec("bronze/other/b.csv"), _rec("Bronze/weather/c.csv"))),
        (1, "m1", t, _body(_rec("bronze/weather/a.csv"), _rec("bronze/other/b.csv"), _rec("Bronze/weather/c.csv"))),
        (2, "m2", t, "{bad"),
        (3, "m3", t, _body({}, _rec("bronze/sensor/o%C4%8D+x.csv"), _rec("bronze/sensor/x.csv", bucket=""))),
        (4, "m4", t, '{"Event": "s3:TestEvent"}'),
        (5, "m5", t, '{"Records": []}'),
        (6, "m6", t, '{"Records": null}'),
        (7, "m7", t, None),
        (8, "m8", t, _body(_rec("bronze/weather/a.csv", time="yesterday"), _rec("bronze/pollution/"))),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_registrations_and_dead_letters(spark):
    recs = registry.notification_records(_messages(spark))
    regs = sorted((r.seq, r.pos, r.filename, r.status) for r in registry.registrations(recs).collect())
    assert regs == [(1, 0, "bronze/weather/a.csv", 0), (3, 1, "bronze/sensor/o%C4%8D+x.csv", 0),
                    (8, 0, "bronze/weather/a.csv", 0), (8, 1, "bronze/pollution/", 0)]
    dead = sorted((r.seq, r.pos, r.error) for r in registry.dead_letters(recs).collect())
    assert dead == [(2, None, "invalid body"), (3, 0, "missing bucket or key"), (3, 2, "missing bucket or key"),
                    (7, None, "invalid body")]
    times = {(r.seq, r.pos): r.event_time for r in recs.where("good").collect()}
    assert times[(1, 0)] == dt.datetime(2022, 4, 1, 10, 0, 0, 123000) and times[(8, 0)] is None


def test_last_write_wins_over_snapshot(spark):
    base = spark.createDataFrame([("bronze/weather/a.csv", 100, 2), ("bronze/weather/z.csv", 50, 1)],
                                 "filename string, timestamp bigint, status int")
    log = spark.createDataFrame([(1, 0, "bronze/weather/a.csv", 0, 1000), (2, 0, "bronze/weather/a.csv", 0, 2000)],
                                "seq bigint, pos int, filename string, status int, timestamp bigint")
    cur = {r.filename: r for r in registry.current_registry(base, log).collect()}
    assert (cur["bronze/weather/a.csv"].last_seq, cur["bronze/weather/a.csv"].timestamp) == (2, 2000)
    assert (cur["bronze/weather/z.csv"].last_seq, cur["bronze/weather/z.csv"].status) == (None, 1)


def test_register_files_replay_is_harmless(spark, tmp_path):
    msgs = _messages(spark)
    log, dead = str(tmp_path / "log"), str(tmp_path / "dead")
    assert registry.register_files(msgs, log, dead, batch_id=0) == 8
    registry.register_files(msgs, log, dead, batch_id=0)
    assert spark.read.parquet(log).count() == 4
    assert spark.read.parquet(dead).count() == 4
    assert spark.read.parquet(log).where(F.col("timestamp") > 1_600_000_000).count() == 4


def _python_records(tables):
    import os

    import pandas as pd

    prefixes = ("bronze/pollution/", "bronze/sensor/", "bronze/weather/")
    raw = pd.read_parquet(os.path.join(tables, "notification_messages.parquet")).drop_duplicates("seq")
    accepted = []
    for m in raw.itertuples():
        try:
            doc = json.loads(m.body, parse_constant=lambda x: (_ for _ in ()).throw(ValueError(x)))
        except (TypeError, ValueError):
            continue
        if not isinstance(doc, dict) or not isinstance(doc.get("Records"), list):
            continue
        for pos, rec in enumerate(doc["Records"]):
            s3 = rec.get("s3") if isinstance(rec, dict) else None
            bucket = ((s3 or {}).get("bucket") or {}).get("name") if isinstance(s3, dict) else None
            key = ((s3 or {}).get("object") or {}).get("key") if isinstance(s3, dict) else None
            if bucket and key and key.startswith(prefixes):
                accepted.append((m.seq, pos, key, m.received_at, rec.get("eventTime")))
    return accepted


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_current_registry_matches_brute_force(spark, data_dir, folder):
    import os

    import pandas as pd

    tables = os.path.join(data_dir, folder)
    base = pd.read_parquet(os.path.join(tables, "file_registry.parquet"))
    want = {r.filename: (r.status, r.timestamp, None) for r in base.itertuples()}
    for seq, pos, key, _, _ in sorted(_python_records(tables)):
        want[key] = (0, None, seq)
    got = {r.filename: r for r in registry.current_registry(
        registry.read_table(spark, tables, "file_registry"),
        registry.registrations(registry.notification_records(registry.read_table(spark, tables, "notification_messages"))),
    ).collect()}
    assert got.keys() == want.keys()
    for name, (status, ts, seq) in want.items():
        assert (got[name].status, got[name].last_seq) == (status, seq)
        if seq is None:
            assert got[name].timestamp == ts


def test_lag_quantiles_within_rank_tolerance(spark, data_dir):
    import os

    tables = os.path.join(data_dir, "sf0.01")
    lags = {}
    for _, _, key, received, event in _python_records(tables):
        try:
            t = dt.datetime.strptime(event, "%Y-%m-%dT%H:%M:%S.%fZ").replace(tzinfo=dt.timezone.utc)
        except (TypeError, ValueError):
            continue
        day = received.astimezone(dt.timezone.utc).date()
        lags.setdefault((key.split("/")[1], day), []).append((received - t).total_seconds())
    got = registry.notification_lag_quantiles(spark, tables).collect()
    assert len(got) == len(lags)
    for r in got:
        values = sorted(lags[(r.feed, r.day)])
        assert r.records == len(values)
        for p, v in ((0.5, r.p50_lag_s), (0.95, r.p95_lag_s)):
            below = sum(1 for x in values if x < v - 1e-6)
            upto = sum(1 for x in values if x <= v + 1e-6)
            assert below - 0.01 * len(values) <= p * len(values) <= upto + 0.01 * len(values)


def test_odd_records_leave_the_others_alone(spark):
    # Bodies made up for the test: a repeated field, records that are no objects, and text after the object.
    s3 = '"s3": {"bucket": {"name": "old", "name": "city-landing"}, "object": {"key": "bronze/weather/a.csv"}}'
    bodies = [
        f'{{"Records": [{{"eventName": "x", "eventName": "y", {s3}}}]}}',
        f'{{"Records": [7, null, {{"s3": "none"}}, {{{s3}}}]}}',
        '{"Records": "[{}]"}',
        '{"Records": {"s3": 1}}',
        '{"Records": []}] tail',
        '{"Records": []}}',
    ]
    messages = spark.createDataFrame([(i, f"m{i}", dt.datetime(2022, 4, 1), b) for i, b in enumerate(bodies)], SCHEMA)
    recs = registry.notification_records(messages)
    regs = sorted((r.seq, r.pos, r.filename) for r in registry.registrations(recs).collect())
    assert regs == [(0, 0, "bronze/weather/a.csv"), (1, 3, "bronze/weather/a.csv")]
    assert {(r.bucket, r.event_name) for r in recs.where("seq = 0").collect()} == {("city-landing", "y")}
    dead = sorted((r.seq, r.pos or 0, r.error) for r in registry.dead_letters(recs).collect())
    missing = "missing bucket or key"
    assert dead == [(1, 0, missing), (1, 1, missing), (1, 2, missing), (4, 0, "invalid body"), (5, 0, "invalid body")]
