"""Daily fetches from an authenticated REST source, spread over executors.

The date range becomes a DataFrame of dates (``sequence`` + ``explode``) that is
repartitioned so that the number of partitions bounds the concurrent requests; each task
opens its own client and issues one bearer-authenticated GET per date.  The token travels
in the task closure only: it never appears in a row, a column or a log line.
"""

from __future__ import annotations

import datetime as dt
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FETCH_SCHEMA = "request_date date, status_code int, body string, error string, fetched_at timestamp"
DEFAULT_TIMEOUT = 30


def request_url(url: str, day: str) -> str:
    """``url`` with ``{date}`` replaced, or with ``date=YYYY-MM-DD`` added as a parameter."""
    if "{date}" in url:
        return url.replace("{date}", day)
    sep = "&" if urllib.parse.urlparse(url).query else "?"
    return f"{url}{sep}date={day}"


def http_get(url: str, token: str, timeout: float) -> tuple[int | None, str | None]:
    """GET with a bearer token: ``(status, body)``.  A ``file:`` URL stands in for a saved
    response: 200 when the file exists, 404 when it does not."""
    req = urllib.request.Request(url, headers={"Authorization": f"Bearer {token}", "Accept": "application/json"})
    try:
        with urllib.request.urlopen(req, timeout=timeout) as resp:
            status = getattr(resp, "status", None) or 200
            return status, resp.read().decode("utf-8", errors="replace")
    except urllib.error.HTTPError as e:
        return e.code, e.read().decode("utf-8", errors="replace") if e.fp else None
    except urllib.error.URLError as e:
        if url.startswith("file:") and isinstance(e.reason, FileNotFoundError):
            return 404, None
        raise


def _fetch_batches(batches, url: str, token: str, timeout: float, fetch: Callable | None):
    get = fetch or (lambda u: http_get(u, token, timeout))
    for batch in batches:
        days = batch.column("request_date").to_pylist()
        statuses, bodies, errors, times = [], [], [], []
        for d in days:
            day = d.isoformat()
            status, body, err = None, None, None
            try:
                status, body = get(request_url(url, day))
                if status != 200:
                    err = f"status {status}"
            except Exception as e:  # a failed request is a reported row
                err = f"{type(e).__name__}: {e}"
            statuses.append(status)
            bodies.append(body)
            errors.append(err)
            times.append(dt.datetime.now(dt.timezone.utc))
        yield pa.RecordBatch.from_pydict(
            {"request_date": days, "status_code": statuses, "body": bodies, "error": errors, "fetched_at": times},
            schema=pa.schema([("request_date", pa.date32()), ("status_code", pa.int32()), ("body", pa.string()),
                              ("error", pa.string()), ("fetched_at", pa.timestamp("us", tz="UTC"))]),
        )


def date_range(spark: SparkSession, start: dt.date | str, end: dt.date | str) -> DataFrame:
    """One row per date from ``start`` to ``end`` inclusive, built by Spark."""
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(str(start)).cast("date"), F.lit(str(end)).cast("date"))).alias("request_date")
    )


def fetch_daily(
    dates: DataFrame,
    url: str,
    token: str,
    timeout: float = DEFAULT_TIMEOUT,
    concurrency: int | None = None,
    fetch: Callable[[str], tuple[int | None, str | None]] | None = None,
) -> DataFrame:
    """One request per row of ``dates`` (column ``request_date``), run on executors.

    Returns ``(request_date, status_code, body, error, fetched_at)``; ``error`` is set for
    every non-200 answer or failed request, which are reported, never skipped.
    ``concurrency`` (default: the session's parallelism) caps simultaneous requests.
    ``fetch`` replaces the HTTP client, for example to replay saved responses.
    """
    n = concurrency or dates.sparkSession.sparkContext.defaultParallelism
    return dates.select("request_date").repartition(n).mapInArrow(
        lambda it: _fetch_batches(it, url, token, timeout, fetch), FETCH_SCHEMA
    )
