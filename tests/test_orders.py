import json
import math
import os

import pandas as pd
import pytest

from urbanlake.plans import orders

SCHEMA = "seq bigint, received_at timestamp, body string"


def _run(spark, bodies, threshold=100.0):
    import datetime as dt

    rows = [(i, dt.datetime(2022, 4, 1, 12), b) for i, b in enumerate(bodies)]
    df = spark.createDataFrame(rows, SCHEMA)
    return [r.asDict() for r in orders.order_outcomes(orders.validate_orders(df, threshold)).orderBy("seq").collect()]


def test_handler_cases(spark):
    got = _run(spark, ['{"order_id": "123", "amount": 50}', '{"order_id": "999", "amount": 150}',
                       '{"amount": 10}', "{not-json"])
    assert (got[0]["status_code"], got[0]["order_id"], got[0]["amount"], got[0]["is_big"]) == (200, "123", 50.0, False)
    assert (got[1]["status_code"], got[1]["is_big"]) == (200, True)
    assert (got[2]["status_code"], got[2]["message"]) == (400, "order_id and amount required")
    assert (got[3]["status_code"], got[3]["message"]) == (400, "Invalid JSON")
    assert got[2]["order_id"] is None and got[3]["amount"] is None


@pytest.mark.parametrize("body", [None, "", '{"order_id": 0, "amount": 1}', '{"order_id": "", "amount": 1}',
                                  '{"order_id": false, "amount": 1}', '{"order_id": [], "amount": 1}',
                                  '{"order_id": {}, "amount": 1}', '{"order_id": "a", "amount": null}',
                                  '{"order_id": 0.0, "amount": 1}'])
def test_missing_fields(spark, body):
    assert _run(spark, [body])[0]["message"] == "order_id and amount required"


@pytest.mark.parametrize("body", ["{'order_id': 'x', 'amount': 1}", '{"order_id": "A1", "amount": 5} trailing',
                                  "   ", "[1]", "null", '{"order_id": "a", "amount": NaN}', "{not-json"])
def test_invalid_json(spark, body):
    assert _run(spark, [body])[0]["message"] == "Invalid JSON"


def test_zero_and_negative_amounts_pass(spark):
    got = _run(spark, ['{"order_id": "0", "amount": 0}', '{"order_id": "0", "amount": -5}'])
    assert [(g["status_code"], g["is_big"]) for g in got] == [(200, False), (200, False)]


@pytest.mark.parametrize("amount,big", [("100", True), ('" 1e2 "', True), ('"1_000"', True), ('"inf"', True),
                                        ("99.99", False), ("true", False), ('"nan"', False), ('"-Infinity"', False)])
def test_amount_conversion(spark, amount, big):
    got = _run(spark, ['{"order_id": "x", "amount": %s}' % amount])[0]
    assert got["status_code"] == 200 and got["is_big"] is big


@pytest.mark.parametrize("amount", ['"abc"', '""', '"1d"', '"0x1p3"', "[1]", '{"v": 3}', '"1__0"', '"_1"'])
def test_amount_not_a_number(spark, amount):
    assert _run(spark, ['{"order_id": "x", "amount": %s}' % amount])[0]["message"] == "amount must be a number"


def test_repeated_field_keeps_last_value(spark):
    got = _run(spark, ['{"order_id": "x", "amount": 1, "amount": 500}'])[0]
    assert got["amount"] == 500.0 and got["is_big"]


def _python_handler(body):
    b = body if body not in (None, "") else "{}"

    def no_constants(x):
        raise ValueError(x)

    try:
        o = json.loads(b, parse_constant=no_constants)
    except ValueError:
        return 400, "Invalid JSON", None, None
    if not isinstance(o, dict):
        return 400, "Invalid JSON", None, None
    oid, amt = o.get("order_id"), o.get("amount")
    if not oid or amt is None:
        return 400, "order_id and amount required", None, None
    if isinstance(amt, (bool, int, float)):
        a = float(amt)
    elif isinstance(amt, str):
        try:
            a = float(amt)
        except ValueError:
            return 400, "amount must be a number", None, None
    else:
        return 400, "amount must be a number", None, None
    return 200, None, oid if isinstance(oid, str) else json.dumps(oid), a


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_plain_python_handler(spark, data_dir, folder):
    tables = os.path.join(data_dir, folder)
    got = {r.seq: r for r in orders.order_outcomes(orders._validated(spark, tables)).collect()}
    raw = pd.read_parquet(os.path.join(tables, "order_requests.parquet")).drop_duplicates("seq")
    assert len(got) == len(raw)
    for r in raw.itertuples():
        status, message, oid, amount = _python_handler(r.body)
        g = got[r.seq]
        assert (g.status_code, g.message) == (status, message), r.body
        if status == 200:
            assert g.order_id == oid
            assert (math.isnan(amount) and math.isnan(g.amount)) or g.amount == amount


def test_failed_store_publishes_no_outcomes(spark, tmp_path):
    import datetime as dt

    df = spark.createDataFrame([(1, dt.datetime(2022, 4, 1), '{"order_id": "123", "amount": 50}')], SCHEMA)
    blocked = tmp_path / "orders"
    blocked.write_text("not a folder")
    outcomes = tmp_path / "outcomes"
    with pytest.raises(Exception):
        orders.ingest_orders(df, str(blocked) + "/table", str(outcomes))
    assert not outcomes.exists()


def test_ingest_writes_orders_then_outcomes(spark, tmp_path):
    import datetime as dt

    rows = [(1, dt.datetime(2022, 4, 1), '{"order_id": "a", "amount": 5}'),
            (1, dt.datetime(2022, 4, 1), '{"order_id": "a", "amount": 5}'),
            (2, dt.datetime(2022, 4, 2), '{"order_id": "a", "amount": 500}'),
            (3, dt.datetime(2022, 4, 2), "{bad")]
    df = spark.createDataFrame(rows, SCHEMA)
    orders.ingest_orders(df, str(tmp_path / "o"), str(tmp_path / "r"))
    stored = spark.read.parquet(str(tmp_path / "o"))
    assert sorted(stored.columns) == ["amount", "batch_id", "order_id", "seq"]
    current = orders.current_orders_from(stored).collect()
    assert [(c.order_id, c.amount, c.last_seq) for c in current] == [("a", 500.0, 2)]
    assert spark.read.parquet(str(tmp_path / "r")).count() == 3
    # a replay of the same batch rewrites it and adds nothing
    orders.ingest_orders(df, str(tmp_path / "o"), str(tmp_path / "r"))
    assert spark.read.parquet(str(tmp_path / "r")).count() == 3


def test_outcome_response_bodies(spark):
    import datetime as dt

    df = spark.createDataFrame([(1, dt.datetime(2022, 4, 1), '{"order_id": "9", "amount": 150}'),
                                (2, dt.datetime(2022, 4, 1), "{oops")], SCHEMA)
    got = {r.seq: (r.status_code, json.loads(r.response_body))
           for r in orders.outcome_responses(orders.validate_orders(df)).collect()}
    assert got[1] == (200, {"order_id": "9", "amount": 150.0, "is_big": True})
    assert got[2] == (400, {"message": "Invalid JSON"})


def test_read_messages_batch_and_stream(spark, tmp_path):
    from urbanlake.sources.messages import read_messages

    (tmp_path / "m.json").write_text('{"seq": 1, "received_at": "2022-04-01T00:00:00Z", "body": "{}"}\n')
    assert read_messages(spark, str(tmp_path)).first().seq == 1
    assert read_messages(spark, str(tmp_path), streaming=True).isStreaming


def _handled(tables):
    raw = pd.read_parquet(os.path.join(tables, "order_requests.parquet")).drop_duplicates("seq")
    out = raw.apply(lambda r: _python_handler(r.body), axis=1, result_type="expand")
    out.columns = ["status_code", "message", "order_id", "amount"]
    df = pd.concat([raw.reset_index(drop=True), out.reset_index(drop=True)], axis=1)
    df["day"] = pd.to_datetime(df.received_at, utc=True).dt.date
    df["is_big"] = (df.status_code == 200) & (df.amount >= 100.0)
    return df


def _same_float(a, b):
    if a is None or b is None or (isinstance(a, float) and math.isnan(a)):
        return (a is None and b is None) or (isinstance(b, float) and math.isnan(b)) or (a is None) == (b is None)
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) or a == b


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_order_reports_match_brute_force(spark, data_dir, folder):
    tables = os.path.join(data_dir, folder)
    df = _handled(tables)
    acc = df[df.status_code == 200].sort_values("seq")

    cur = {r.order_id: (r.amount, r.last_seq) for r in orders.current_orders(spark, tables).collect()}
    want = {oid: (g.amount.iloc[-1], g.seq.iloc[-1]) for oid, g in acc.groupby("order_id")}
    assert cur.keys() == want.keys()
    for k, (a, s) in want.items():
        assert cur[k][1] == s and _same_float(cur[k][0], a)

    summary = {(r.status_code, r.message): (r.requests, r.big)
               for r in orders.order_outcome_summary(spark, tables).collect()}
    want = {(int(s), None if s == 200 else m): (len(g), int(g.is_big.sum()))
            for (s, m), g in df.fillna({"message": ""}).groupby(["status_code", "message"])}
    assert summary == want

    daily = {r.day: (r.accepted, r.big, r.total_amount) for r in orders.big_orders_daily(spark, tables).collect()}
    for day, g in acc.groupby("day"):
        fin = g.amount[g.amount.apply(math.isfinite)]
        total = float(fin.sum()) if len(fin) else None
        assert daily[day][:2] == (len(g), int(g.is_big.sum()))
        assert (daily[day][2] is None) == (total is None) and (total is None or math.isclose(daily[day][2], total))
    assert len(daily) == acc.day.nunique()

    revs = {r.order_id: r for r in orders.order_amount_revisions(spark, tables).collect()}
    for oid, g in acc.groupby("order_id"):
        distinct = len({("nan" if math.isnan(a) else a) for a in g.amount})
        if distinct >= 2:
            r = revs.pop(oid)
            assert (r.submissions, r.distinct_amounts) == (len(g), distinct)
            assert _same_float(r.first_amount, g.amount.iloc[0]) and _same_float(r.last_amount, g.amount.iloc[-1])
    assert not revs

    quarantine = {r.seq: (r.body, r.message) for r in orders.order_request_quarantine(spark, tables).collect()}
    rejected = df[df.status_code == 400]
    assert quarantine == {r.seq: (r.body, r.message) for r in rejected.itertuples()}
