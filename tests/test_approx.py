"""Approximate reports checked against exact answers computed with pandas."""

import math
import os

import pandas as pd
from urbanlake.plans import orders, sensors


def _within_rank(values, got, p, tol):
    s = sorted(values)
    n = len(s)
    below = sum(1 for v in s if v < got)
    upto = sum(1 for v in s if v <= got)
    return below - tol * n <= p * n <= upto + tol * n


def test_distinct_sensors_within_five_percent(spark, sf001):
    got = sensors.approx_distinct_sensors_daily(spark, sf001).toPandas()
    rows = sensors.dated_sensor_rows(spark, sf001).select("city", "date", "sensor_id").toPandas()
    exact = rows.groupby(["city", "date"])["sensor_id"].nunique()
    counts = rows.groupby(["city", "date"]).size()
    assert len(got) == len(exact)
    for r in got.itertuples():
        assert r.readings == counts[(r.city, r.date)]
        assert abs(r.approx_sensors - exact[(r.city, r.date)]) <= 0.05 * exact[(r.city, r.date)]


def test_order_distinct_ids_and_quantiles(spark, sf001):
    acc = orders.order_outcomes(orders._validated(spark, sf001)).toPandas()
    acc = acc[acc.status_code == 200]
    raw = pd.read_parquet(os.path.join(sf001, "order_requests.parquet")).drop_duplicates("seq")[["seq", "received_at"]]
    acc = acc.merge(raw, on="seq")
    acc["day"] = pd.to_datetime(acc.received_at, utc=True).dt.date
    for r in orders.approx_distinct_orders_daily(spark, sf001).toPandas().itertuples():
        part = acc[acc.day == r.day]
        assert r.accepted == len(part)
        assert abs(r.approx_order_ids - part.order_id.nunique()) <= 0.05 * part.order_id.nunique()
    fin = acc[acc.amount.apply(math.isfinite)]
    for r in orders.order_amount_quantiles(spark, sf001).toPandas().itertuples():
        vals = list(fin[fin.day == r.day].amount)
        assert r.orders == len(vals)
        assert _within_rank(vals, r.p50_amount, 0.5, 0.01) and _within_rank(vals, r.p95_amount, 0.95, 0.01)
