import datetime as dt
import json
import os
import uuid

from urbanlake.functions.estimates import flatten_estimates
from urbanlake.plans.estimates import backfill_estimates, latest_estimates, load_estimates
from urbanlake.session import new_workspace
from urbanlake.sources.rest import date_range, fetch_daily, request_url

SCHEMA = "response_id bigint, request_date date, fetched_at timestamp, status_code int, body string"


def _responses(spark):
    d = dt.date(2022, 4, 1)
    body = {"for_date": "2022-04-01", "info": [
        {"name": "Velmora", "estimated_no_people": 100}, {"name": " VELMORA ", "estimated_no_people": " 120 "},
        {"name": "Zalina", "estimated_no_people": "123.0"}, {"name": "Tamsko", "estimated_no_people": "unknown"},
        {"name": "Perevo"}, {"estimated_no_people": 5}]}
    later = {"for_date": "2022-04-01", "info": [{"name": "zalina", "estimated_no_people": "77"}]}
    rows = [(1, d, dt.datetime(2022, 4, 2), 200, json.dumps(body)),
            (2, d, dt.datetime(2022, 4, 3), 200, json.dumps(later)),
            (3, d, dt.datetime(2022, 4, 4), 503, "Service Unavailable"),
            (4, d, dt.datetime(2022, 4, 5), 200, json.dumps({"for_date": "2022-04-01"})),
            (5, d, dt.datetime(2022, 4, 6), 200, None)]
    return spark.createDataFrame(rows, SCHEMA)


def test_flatten_rules(spark):
    got = [(r.response_id, r.pos, r.name, r.estimated_no_people)
           for r in flatten_estimates(_responses(spark)).orderBy("response_id", "pos").collect()]
    assert got == [(1, 0, "Velmora", 100), (1, 1, " VELMORA ", 120), (1, 2, "Zalina", None),
                   (1, 3, "Tamsko", None), (1, 4, "Perevo", None), (1, 5, None, 5), (2, 0, "zalina", 77)]


def test_latest_per_city(spark):
    got = {r.city_key: (r.estimated_no_people, r.response_id)
           for r in latest_estimates(flatten_estimates(_responses(spark))).collect()}
    assert got["zalina"] == (77, 2)
    assert got["velmora"] == (120, 1)


def test_request_url_forms():
    assert request_url("https://api.example/est", "2022-04-01") == "https://api.example/est?date=2022-04-01"
    assert request_url("https://api.example/est?x=1", "2022-04-01").endswith("&date=2022-04-01")
    assert request_url("file:///saved/{date}.json", "2022-04-01") == "file:///saved/2022-04-01.json"


def test_backfill_reports_failures_and_hides_token(spark, tmp_path):
    saved = tmp_path / "saved"
    saved.mkdir()
    (saved / "2022-04-01.json").write_text(json.dumps({"for_date": "2022-04-01",
                                                       "info": [{"name": "A", "estimated_no_people": 1}]}))
    # Made up for the test: the file source ignores the token.
    token = "made-up-secret-token"
    fetched = fetch_daily(date_range(spark, "2022-04-01", "2022-04-03"), f"file://{saved}/{{date}}.json", token)
    entries, failures = load_estimates(fetched, str(tmp_path / "fetches"))
    assert [(r.name, r.estimated_no_people) for r in entries.collect()] == [("A", 1)]
    assert sorted((r.request_date.isoformat(), r.status_code) for r in failures.collect()) == [
        ("2022-04-02", 404), ("2022-04-03", 404)]
    for row in spark.read.parquet(str(tmp_path / "fetches")).collect():
        assert token not in str(row)


def test_injected_fetcher_errors_become_rows(spark):
    def flaky(url):
        if url.endswith("02"):
            raise TimeoutError("slow")
        return 500, "oops"

    rows = fetch_daily(date_range(spark, "2022-04-01", "2022-04-02"), "https://x/{date}", "t", fetch=flaky).collect()
    assert sorted(((r.status_code or 0, r.error) for r in rows)) == [(0, "TimeoutError: slow"), (500, "status 500")]


def test_backfill_requests_each_date_once(spark, tmp_path):
    """The answers are made up; each request leaves a file behind."""
    log = str(tmp_path)

    def answer(url):
        day = url.rsplit("=", 1)[1]
        open(os.path.join(log, f"{day}_{uuid.uuid4().hex}"), "w").close()
        if day.endswith("02"):
            raise OSError("no connection")
        bodies = {"01": (200, '{"for_date": "x", "info": [{"name": "A", "estimated_no_people": "7"}, {}]}'),
                  "03": (200, '{"for_date": "y"}'), "04": (500, "{}"), "05": (200, "[1]")}
        return bodies[day[-2:]]

    path = f"{new_workspace(spark, 'backfill-test')}/answers"
    got = backfill_estimates(spark, "2022-04-01", "2022-04-05", "http://made.up/daily", "made-up-token", path, fetch=answer)
    rows = sorted((tuple(r)[1:] for r in got.collect()), key=str)
    assert got.count() == 6 and sorted(f[:10] for f in os.listdir(log)) == [f"2022-04-0{i}" for i in range(1, 6)]
    assert rows == sorted([(0, True, 200, "x", "A", 7), (1, True, 200, "x", None, None), (None, False, None, None, None, None),
                           (None, True, 200, "y", None, None), (None, False, 500, None, None, None), (None, False, 200, None, None, None)], key=str)
    assert "made-up-token" not in str(spark.read.parquet(path).collect())
