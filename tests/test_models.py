import datetime as dt
import math
import random

from urbanlake.plans.models import cluster_stations, forecast_daily_trend


def test_trend_recovers_line_and_weekday_effect(spark):
    start = dt.date(2022, 3, 7)  # a Monday
    rows = []
    for i in range(28):
        d = start + dt.timedelta(days=i)
        weekend = 50.0 if d.weekday() >= 5 else -20.0
        rows.append(("a", d, 1000.0 + 3.0 * i + weekend))
        rows.append(("b", d, 500.0))
    obs = spark.createDataFrame(rows, "k string, day date, y double")
    got = {(r.k, r.day): r for r in forecast_daily_trend(obs, "k", 7).collect()}
    assert len(got) == 14
    for (k, day), r in got.items():
        assert r.training_days == 28
        if k == "b":
            assert math.isclose(r.predicted, 500.0) and r.trend_per_day == 0.0
    sat = got[("a", dt.date(2022, 4, 9))]
    mon = got[("a", dt.date(2022, 4, 4))]
    assert math.isclose(sat.trend_per_day, 3.0, rel_tol=1e-9)
    assert math.isclose(sat.predicted, 1000.0 + 3.0 * 33 + 50.0, rel_tol=1e-9)
    assert math.isclose(mon.predicted, 1000.0 + 3.0 * 28 - 20.0, rel_tol=1e-9)


def test_trend_with_single_points_falls_back_to_a_line(spark):
    rows = [("a", dt.date(2022, 3, 1) + dt.timedelta(days=i), 10.0 + 2.0 * i) for i in range(5)]
    got = forecast_daily_trend(spark.createDataFrame(rows, "k string, day date, y double"), "k", 3).collect()
    assert sorted(round(r.predicted, 6) for r in got) == [20.0, 22.0, 24.0]


def test_kmeans_assigns_each_profile_to_its_nearest_group(spark):
    rnd = random.Random(5)
    centres = [(10.0, 5.0), (80.0, 40.0), (40.0, 90.0)]
    rows = []
    for ci, (x, y) in enumerate(centres):
        for j in range(15):
            rows.append((f"s{ci}-{j}", ci, x + rnd.gauss(0, 1), y + rnd.gauss(0, 1)))
    rows.append(("gap", 0, None, 5.0))
    df = spark.createDataFrame(rows, "station string, truth int, a double, b double")
    out = cluster_stations(df, ["a", "b"], k=3, seed=1).collect()
    assert len(out) == len(rows)
    mapping = {}
    for r in out:
        if r.station != "gap":
            mapping.setdefault(r.truth, set()).add(r.cluster)
    assert all(len(v) == 1 for v in mapping.values())
    assert len({next(iter(v)) for v in mapping.values()}) == 3


def test_pm10_model_beats_persistence_on_held_out_days(spark, sf001):
    from urbanlake.plans.models import pm10_forecast_model

    rows = pm10_forecast_model(spark, sf001).collect()
    n = sum(r.test_rows for r in rows)
    assert n > 0
    model = sum(r.rmse ** 2 * r.test_rows for r in rows) / n
    baseline = sum(r.baseline_rmse ** 2 * r.test_rows for r in rows) / n
    assert model < baseline


def test_visitor_forecast_covers_each_city_for_a_week(spark, sf001):
    from urbanlake.plans.models import visitor_estimate_forecast

    per_city = {}
    for r in visitor_estimate_forecast(spark, sf001).collect():
        per_city.setdefault(r.city_key, []).append(r.for_date)
        assert r.predicted_estimate == r.predicted_estimate
    assert per_city and all(len(set(d)) == 7 for d in per_city.values())


def test_station_clusters_cover_every_station(spark, sf001):
    from urbanlake.plans.models import station_pollution_clusters

    rows = station_pollution_clusters(spark, sf001).collect()
    assert len({(r.city, r.station) for r in rows}) == len(rows)
    assert {r.cluster for r in rows} <= {0, 1, 2, 3}


def test_pm10_training_rows_do_not_parse_the_feeds_again(spark, sf001):
    """The model passes over these rows many times."""
    from urbanlake.plans.models import pm10_training_rows

    rows = pm10_training_rows(spark, sf001)
    assert not rows.inputFiles()
    assert not rows.isEmpty()
