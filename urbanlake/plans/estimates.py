"""Daily visitor estimates: backfill, latest values, revisions and failures.

Responses are saved fetches ``(response_id, request_date, fetched_at, status_code, body)``.
Flattening is built-in JSON expressions; "latest per city and date" is a partially
aggregated ``max`` over ``(fetched_at, response_id)``, so repeated fetches of a busy
date never meet in one task whole.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanlake.functions.estimates import flatten_answers, flatten_estimates, keyed_estimates
from urbanlake.sinks.objects import run_once
from urbanlake.sources.rest import date_range, fetch_daily
from urbanlake.sources.tables import read_table

ENTRY_COLUMNS = ["response_id", "pos", "request_date", "for_date", "name", "estimated_no_people"]


def load_visitor_estimates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flat table of estimate entries from the saved responses."""
    return flatten_estimates(read_table(spark, tables_dir, "estimate_responses")).select(
        *ENTRY_COLUMNS
    )


def latest_estimates(entries: DataFrame) -> DataFrame:
    """Per for_date and city_key, the entry of the most recent response holding that city.

    Ties on ``fetched_at`` go to the higher ``response_id``; within one response a
    repeated city keeps its last entry.
    """
    k = keyed_estimates(entries)
    best = k.groupBy("for_date", "city_key").agg(
        F.max(F.struct("fetched_at", "response_id", "pos", "estimated_no_people")).alias("m")
    )
    return best.select(
        "for_date",
        "city_key",
        F.col("m.estimated_no_people").alias("estimated_no_people"),
        F.col("m.response_id").alias("response_id"),
    )


def latest_visitor_estimates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest_estimates(flatten_estimates(read_table(spark, tables_dir, "estimate_responses")))


def estimate_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How estimates of one city and date differ across fetches."""
    k = keyed_estimates(flatten_estimates(read_table(spark, tables_dir, "estimate_responses")))
    return (
        k.groupBy("for_date", "city_key")
        .agg(
            F.count(F.lit(1)).alias("fetches"),
            F.min("estimated_no_people").alias("min_estimate"),
            F.max("estimated_no_people").alias("max_estimate"),
        )
        .withColumn("changed", F.coalesce(F.col("min_estimate") != F.col("max_estimate"), F.lit(False)))
    )


def failed_estimate_fetches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requested dates with failed fetches and whether a later fetch succeeded."""
    r = read_table(spark, tables_dir, "estimate_responses")
    failed = F.col("status_code") != 200
    per_date = r.groupBy("request_date").agg(
        F.count_if(failed).alias("failures"),
        F.max(F.when(failed, F.col("fetched_at"))).alias("last_failed_at"),
        F.max(F.when(~failed, F.col("fetched_at"))).alias("_last_ok"),
    )
    return per_date.where(F.col("failures") > 0).select(
        "request_date",
        "failures",
        "last_failed_at",
        F.coalesce(F.col("_last_ok") > F.col("last_failed_at"), F.lit(False)).alias("recovered"),
    )


# ---------------------------------------------------------------------------------------
# DuckDB statements (views named like the tables).

ENTRIES_SQL = """
WITH ok AS (
    SELECT * FROM estimate_responses
    WHERE status_code = 200 AND COALESCE(json_valid(body) AND json_type(TRY_CAST(body AS JSON)) = 'OBJECT', false)
),
x AS (
    SELECT *, json_extract_string(TRY_CAST(body AS JSON), '$.for_date') AS for_date,
           CAST(json_extract(TRY_CAST(body AS JSON), '$.info') AS JSON[]) AS infos
    FROM ok WHERE json_type(json_extract(TRY_CAST(body AS JSON), '$.info')) = 'ARRAY'
),
e AS (
    SELECT response_id, request_date, fetched_at, for_date, CAST(pos AS INTEGER) AS pos, infos[pos + 1] AS entry
    FROM x, LATERAL (SELECT unnest(range(len(infos))) AS pos)
),
entries AS (
    SELECT response_id, pos, request_date, fetched_at, for_date,
           json_extract_string(entry, '$.name') AS name,
           CASE WHEN json_type(entry, '$.estimated_no_people') IN ('BIGINT', 'UBIGINT')
                THEN TRY_CAST(json_extract_string(entry, '$.estimated_no_people') AS BIGINT)
                WHEN json_type(entry, '$.estimated_no_people') = 'VARCHAR'
                     AND regexp_matches(regexp_replace(json_extract_string(entry, '$.estimated_no_people'), '^\\s+|\\s+$', '', 'g'), '^[+-]?[0-9]+$')
                THEN TRY_CAST(regexp_replace(json_extract_string(entry, '$.estimated_no_people'), '^\\s+|\\s+$', '', 'g') AS BIGINT)
           END AS estimated_no_people
    FROM e
),
keyed AS (
    SELECT *, CAST(try_strptime(for_date, '%Y-%m-%d') AS DATE) AS for_day,
           lower(regexp_replace(name, '^\\s+|\\s+$', '', 'g')) AS city_key
    FROM entries WHERE regexp_matches(for_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
)
"""

LOAD_VISITOR_ESTIMATES_SQL = ENTRIES_SQL + """
SELECT response_id, pos, request_date, for_date, name, estimated_no_people FROM entries
"""

LATEST_VISITOR_ESTIMATES_SQL = ENTRIES_SQL + """
SELECT for_day AS for_date, city_key, estimated_no_people, response_id FROM (
    SELECT *, row_number() OVER (PARTITION BY for_day, city_key
                                 ORDER BY fetched_at DESC, response_id DESC, pos DESC) AS r
    FROM keyed WHERE for_day IS NOT NULL
) WHERE r = 1
"""

ESTIMATE_REVISIONS_SQL = ENTRIES_SQL + """
SELECT for_day AS for_date, city_key, count(*) AS fetches,
       min(estimated_no_people) AS min_estimate, max(estimated_no_people) AS max_estimate,
       COALESCE(min(estimated_no_people) <> max(estimated_no_people), false) AS changed
FROM keyed WHERE for_day IS NOT NULL GROUP BY ALL
"""

FAILED_ESTIMATE_FETCHES_SQL = """
SELECT request_date, count(*) FILTER (WHERE status_code <> 200) AS failures,
       max(fetched_at) FILTER (WHERE status_code <> 200) AS last_failed_at,
       COALESCE(max(fetched_at) FILTER (WHERE status_code = 200) > max(fetched_at) FILTER (WHERE status_code <> 200), false) AS recovered
FROM estimate_responses GROUP BY request_date HAVING count(*) FILTER (WHERE status_code <> 200) > 0
"""


def backfill_estimates(
    spark: SparkSession, start: dt.date | str, end: dt.date | str, url: str, token: str, answers_path: str, **options
) -> DataFrame:
    """Request the estimates of every date from ``start`` to ``end`` once and flatten the answers per city.

    The answers are written to ``answers_path`` before anything reads them, so no later action sends a request again;
    an existing path is an error. Returns request_date, pos, ok, status_code, for_date, name and estimated_no_people.
    A date that failed, or has no entries, keeps one row; its error is in the answers. ``options`` go to
    :func:`urbanlake.sources.rest.fetch_daily`. The token appears in no row.
    """
    answers = run_once(fetch_daily(date_range(spark, start, end), url, token, **options), answers_path)
    return flatten_answers(answers).select(
        "request_date", "pos", "ok", "status_code", "for_date", "name", "estimated_no_people"
    )


def load_estimates(fetched: DataFrame, results_path: str) -> tuple[DataFrame, DataFrame]:
    """Write a backfill's fetch results once, then flatten the successful responses.

    Returns ``(entries, failures)``: the flat estimate rows and the dates whose fetch
    failed, so that failures are reported and never silently skipped.
    """
    results = run_once(fetched, results_path)
    numbered = results.withColumn("response_id", F.monotonically_increasing_id())
    entries = flatten_estimates(numbered).select(*ENTRY_COLUMNS)
    failures = results.where(F.col("error").isNotNull()).select("request_date", "status_code", "error")
    return entries, failures
