"""Cross-source daily views per city: estimates against pollution, and a city dashboard.

City names differ in case and padding between sources, so they meet on ``city_key``
(trimmed, lower-cased).  Every source is reduced to one row per (city_key, date) with
partial aggregates before anything is combined, and the combination is a union followed
by one aggregation rather than a chain of outer joins: one shuffle of small rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanlake.functions.estimates import flatten_estimates
from urbanlake.functions.sql_dialect import micros_date_sql, nanos_micros_sql, text_date_sql
from urbanlake.operators.feeds import city_key, measure, read_dated_feed
from urbanlake.plans.estimates import ENTRIES_SQL, latest_estimates
from urbanlake.sources.tables import read_table


def _latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest_estimates(flatten_estimates(read_table(spark, tables_dir, "estimate_responses")))


def estimates_vs_pollution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest non-null visitor estimate next to the day's mean PM10, per city and date."""
    est = _latest(spark, tables_dir).where(F.col("estimated_no_people").isNotNull()).select(
        "city_key", F.col("for_date").alias("date"), "estimated_no_people"
    )
    pm = (
        read_dated_feed(spark, tables_dir, "pollution")
        .select(city_key("city").alias("city_key"), "date", measure("pm10").alias("v"))
        .where(F.col("v").isNotNull())
        .groupBy("city_key", "date")
        .agg(F.avg("v").alias("avg_pm10"), F.count(F.lit(1)).alias("pm10_readings"))
    )
    return est.join(pm, ["city_key", "date"]).select(
        "city_key", "date", "estimated_no_people", "avg_pm10", "pm10_readings"
    )


def city_daily_dashboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per city_key and date seen in any source: mean temperature, mean PM10,
    dated sensor readings (0 if none) and the latest visitor estimate."""
    none_d = F.lit(None).cast("double")
    none_l = F.lit(None).cast("long")
    w = read_dated_feed(spark, tables_dir, "weather").select(
        city_key("city").alias("city_key"), "date", measure("temperature_c").alias("t"),
        none_d.alias("p"), F.lit(0).alias("s"), none_l.alias("e"),
    )
    p = read_dated_feed(spark, tables_dir, "pollution").select(
        city_key("city").alias("city_key"), "date", none_d.alias("t"),
        measure("pm10").alias("p"), F.lit(0).alias("s"), none_l.alias("e"),
    )
    s = read_dated_feed(spark, tables_dir, "sensor").select(
        city_key("city").alias("city_key"), "date", none_d.alias("t"), none_d.alias("p"),
        F.lit(1).alias("s"), none_l.alias("e"),
    )
    e = _latest(spark, tables_dir).select(
        "city_key", F.col("for_date").alias("date"), none_d.alias("t"), none_d.alias("p"),
        F.lit(0).alias("s"), F.col("estimated_no_people").alias("e"),
    )
    return (
        w.unionByName(p).unionByName(s).unionByName(e)
        .groupBy("city_key", "date")
        .agg(
            F.avg("t").alias("avg_temp_c"),
            F.avg("p").alias("avg_pm10"),
            F.sum("s").cast("long").alias("sensor_readings"),
            F.max("e").alias("estimated_no_people"),
        )
    )


_KEY = r"lower(regexp_replace(city, '^\s+|\s+$', '', 'g'))"
_LATEST = """
latest AS (
    SELECT for_day AS date, city_key, estimated_no_people FROM (
        SELECT *, row_number() OVER (PARTITION BY for_day, city_key
                                     ORDER BY fetched_at DESC, response_id DESC, pos DESC) AS r
        FROM keyed WHERE for_day IS NOT NULL
    ) WHERE r = 1
)"""

ESTIMATES_VS_POLLUTION_SQL = ENTRIES_SQL + f""", {_LATEST},
pm AS (
    SELECT {_KEY} AS city_key, {text_date_sql('time_date')} AS date, avg(pm10) AS avg_pm10, count(*) AS pm10_readings
    FROM pollution_readings WHERE pm10 IS NOT NULL AND pm10 <> -999 GROUP BY ALL
)
SELECT city_key, date, estimated_no_people, avg_pm10, pm10_readings
FROM latest JOIN pm USING (city_key, date)
WHERE estimated_no_people IS NOT NULL AND date IS NOT NULL
"""

_SENSOR_DATE = micros_date_sql(nanos_micros_sql("time_nano"))

CITY_DAILY_DASHBOARD_SQL = ENTRIES_SQL + f""", {_LATEST},
u AS (
    SELECT {_KEY} AS city_key, {text_date_sql('time_date')} AS date,
           CASE WHEN temperature_c <> -999 THEN temperature_c END AS t, NULL::DOUBLE AS p, 0 AS s, NULL::BIGINT AS e
    FROM weather_readings
    UNION ALL
    SELECT {_KEY}, {text_date_sql('time_date')}, NULL, CASE WHEN pm10 <> -999 THEN pm10 END, 0, NULL FROM pollution_readings
    UNION ALL
    SELECT {_KEY}, {_SENSOR_DATE}, NULL, NULL, 1, NULL FROM sensor_readings
    UNION ALL
    SELECT city_key, date, NULL, NULL, 0, estimated_no_people FROM latest
)
SELECT city_key, date, avg(t) AS avg_temp_c, avg(p) AS avg_pm10, CAST(sum(s) AS BIGINT) AS sensor_readings,
       max(e) AS estimated_no_people
FROM u WHERE date IS NOT NULL GROUP BY ALL
"""
