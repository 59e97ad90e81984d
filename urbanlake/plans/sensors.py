"""Reports over the sensor feed: activity, gaps, sessions, latest values and outliers.

The feed is skewed (one sensor holds about a tenth of all rows, and any key may hold a
third), so every report aggregates with map-side partial aggregates, and the ones that
need ordered timelines use :mod:`urbanlake.operators.sequences`, never a window over a
whole sensor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from urbanlake.functions.sql_dialect import (
    micros_date_sql,
    micros_timestamp_sql,
    nanos_micros_sql,
)
from urbanlake.functions.time import MICROS_PER_HOUR, utc_hour
from urbanlake.operators.feeds import FEED_TABLES, measure, metric_key, read_dated_feed
from urbanlake.operators.sequences import consecutive_pairs, timeline
from urbanlake.session import reliable_checkpoint
from urbanlake.sources.tables import read_table

GAP_SECONDS = 6 * 3600
SESSION_GAP_SECONDS = 30 * 60
OUTLIER_SIGMAS = 4.0
OUTLIER_MIN_VALUES = 30
HEAVY_HITTER_SHARE = 0.01
TOP_SENSORS = 5
LOW_BATTERY_PCT = 20
# Readings that one task holds in memory where a report compares them one by one.
TASK_ROWS = 1_000_000
# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01


def dated_sensor_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sensor rows with a usable ``timestamp`` (and its ``date``)."""
    return read_dated_feed(spark, tables_dir, "sensor")


def sensor_hourly_metric_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings and mean value per city, folded metric and UTC hour."""
    s = dated_sensor_rows(spark, tables_dir)
    return (
        s.select("city", metric_key().alias("metric_key"), utc_hour("timestamp").alias("hour"),
                 measure("value").alias("v"))
        .groupBy("city", "metric_key", "hour")
        .agg(F.count(F.lit(1)).alias("readings"), F.avg("v").alias("avg_value"))
    )


def top_sensors_per_day(spark: SparkSession, tables_dir: str, k: int = TOP_SENSORS) -> DataFrame:
    """The ``k`` sensors with most readings per date (ties: lower sensor_id first).

    Counts are aggregated first (one row per date and sensor); the rank window then runs
    over that small table, and Spark's group-limit pushes a partial top-k below the
    window's shuffle.
    """
    counts = (
        dated_sensor_rows(spark, tables_dir)
        .groupBy("date", "sensor_id")
        .agg(F.count(F.lit(1)).alias("readings"))
    )
    w = Window.partitionBy("date").orderBy(F.desc("readings"), F.asc("sensor_id"))
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("date", "rank", "sensor_id", "readings")
    )


def low_battery_sensors(
    spark: SparkSession, tables_dir: str, threshold: int = LOW_BATTERY_PCT
) -> DataFrame:
    """Sensors whose latest battery report (ties: the lowest) is below ``threshold``."""
    s = dated_sensor_rows(spark, tables_dir).where(F.col("battery_pct").isNotNull())
    latest = s.groupBy("sensor_id").agg(
        F.max(F.struct(F.col("timestamp"), (-F.col("battery_pct")).alias("neg"))).alias("m")
    )
    return latest.select(
        "sensor_id",
        F.col("m.timestamp").alias("last_seen"),
        (-F.col("m.neg")).cast("int").alias("battery_pct"),
    ).where(F.col("battery_pct") < threshold)


def sensor_latest_reading(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest non-missing value per sensor and folded metric (ties: highest value)."""
    s = dated_sensor_rows(spark, tables_dir).select(
        "sensor_id", metric_key().alias("metric_key"), "timestamp", measure("value").alias("v")
    )
    latest = (
        s.where(F.col("v").isNotNull())
        .groupBy("sensor_id", "metric_key")
        .agg(F.max(F.struct("timestamp", "v")).alias("m"))
    )
    return latest.select(
        "sensor_id", "metric_key", F.col("m.timestamp").alias("ts"), F.col("m.v").alias("value")
    )


def _tasks(spark: SparkSession, tables_dir: str) -> int:
    """How many tasks share the sensor feed, so that their memory does not grow with it."""
    rows = read_table(spark, tables_dir, FEED_TABLES["sensor"]).count()
    return max(spark.sparkContext.defaultParallelism, -(-rows // TASK_ROWS))


def _sensor_micros(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dated_sensor_rows(spark, tables_dir).select(
        "sensor_id", F.unix_micros("timestamp").alias("us")
    )


def sensor_reading_gaps(
    spark: SparkSession,
    tables_dir: str,
    min_gap_seconds: int = GAP_SECONDS,
    bucket_micros: int = MICROS_PER_HOUR,
) -> DataFrame:
    """Silences longer than ``min_gap_seconds`` between consecutive readings of a sensor.

    ``bucket_micros`` is the timeline slice one task handles per sensor; narrow it when a
    single sensor reports so often that an hour of its readings is too much for a task.
    """
    times = _sensor_micros(spark, tables_dir)
    pairs = consecutive_pairs(times, "sensor_id", "us", bucket_micros, _tasks(spark, tables_dir))
    return pairs.where((F.col("us") - F.col("prev_us")) > F.lit(min_gap_seconds * 1_000_000)).select(
        "sensor_id",
        F.timestamp_micros("prev_us").alias("gap_start"),
        F.timestamp_micros("us").alias("gap_end"),
        ((F.col("us") - F.col("prev_us")) / F.lit(1e6)).alias("gap_seconds"),
    )


def sensor_sessions(
    spark: SparkSession,
    tables_dir: str,
    split_seconds: int = SESSION_GAP_SECONDS,
    bucket_micros: int = MICROS_PER_HOUR,
) -> DataFrame:
    """Activity sessions per sensor, split where readings pause for over ``split_seconds``.

    A sensor's sessions are one more than its long pauses, and the summed session spans
    equal its whole span minus the long pauses, so both come from aggregates over the
    consecutive pairs without materialising the sessions.
    """
    line = timeline(_sensor_micros(spark, tables_dir), "sensor_id", "us", bucket_micros, _tasks(spark, tables_dir))
    limit = F.lit(split_seconds * 1_000_000)
    pauses = (
        line.pairs.withColumn("gap", F.col("us") - F.col("prev_us"))
        .where(F.col("gap") > limit)
        .groupBy("sensor_id")
        .agg(F.count(F.lit(1)).alias("pauses"), F.sum("gap").alias("paused_us"))
    )
    return line.spans("sensor_id").join(pauses, "sensor_id", "left").select(
        "sensor_id",
        (F.coalesce("pauses", F.lit(0)) + 1).cast("long").alias("sessions"),
        ((F.col("hi") - F.col("lo") - F.coalesce("paused_us", F.lit(0))) / F.lit(1e6)).alias(
            "active_seconds"
        ),
        F.timestamp_micros("lo").alias("first_seen"),
        F.timestamp_micros("hi").alias("last_seen"),
    )


SENSOR_COLUMNS = ["time_nano", "sensor_id", "city", "metric", "value", "battery_pct", "firmware"]


def deduplicated_sensor_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dated sensor rows without ``source_file``, each distinct row once."""
    return (
        dated_sensor_rows(spark, tables_dir)
        .select(*SENSOR_COLUMNS, "timestamp", "date")
        # Equal rows meet before any are compared, else each scan task would hold nearly all that it reads.
        .repartition(_tasks(spark, tables_dir), "time_nano", "sensor_id", "city", "metric", "battery_pct", "firmware")
        .distinct()
    )


def sensor_value_outliers(
    spark: SparkSession,
    tables_dir: str,
    sigmas: float = OUTLIER_SIGMAS,
    min_values: int = OUTLIER_MIN_VALUES,
) -> DataFrame:
    """Values more than ``sigmas`` population standard deviations from their group mean.

    Groups are (sensor, folded metric) with at least ``min_values`` values.  The per-group
    statistics are a small table joined back to the readings (adaptive execution
    broadcasts it when its measured size allows and splits a hot sensor's partitions
    otherwise), and one aggregation carries the statistics through with the outlier
    count, so they are computed once.
    """
    v = dated_sensor_rows(spark, tables_dir).select(
        "sensor_id", metric_key().alias("metric_key"), measure("value").alias("v")
    ).where(F.col("v").isNotNull())
    stats = (
        v.groupBy("sensor_id", "metric_key")
        .agg(
            F.count(F.lit(1)).alias("values"),
            F.avg("v").alias("mean_value"),
            F.stddev_pop("v").alias("stddev_value"),
        )
        .where(F.col("values") >= min_values)
    )
    far = (F.col("stddev_value") > 0) & (
        F.abs(F.col("v") - F.col("mean_value")) > F.lit(sigmas) * F.col("stddev_value")
    )
    return (
        v.join(stats, ["sensor_id", "metric_key"])
        .groupBy("sensor_id", "metric_key")
        .agg(
            F.first("values").alias("values"),
            F.first("mean_value").alias("mean_value"),
            F.first("stddev_value").alias("stddev_value"),
            F.count_if(far).alias("outliers"),
        )
    )


def heavy_hitter_sensors(
    spark: SparkSession, tables_dir: str, share: float = HEAVY_HITTER_SHARE
) -> DataFrame:
    """Sensors producing at least ``share`` of all dated readings, with their counts.

    Per-sensor counts are exact: a partially aggregated count is as cheap as a sketch
    here because the number of sensors is small next to the number of readings.  The
    small count table is checkpointed to the shared folder, so the total (a scalar
    subquery) and the filter both read it instead of scanning the readings twice.
    """
    counts = reliable_checkpoint(
        dated_sensor_rows(spark, tables_dir)
        .groupBy("sensor_id")
        .agg(F.count(F.lit(1)).alias("approx_readings"))
    )
    total = counts.agg(F.sum("approx_readings")).scalar()
    return counts.where(F.col("approx_readings") >= F.lit(share) * total).select(
        "sensor_id", "approx_readings", (F.col("approx_readings") / total).alias("share")
    )


def approx_distinct_sensors_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dated readings and an approximate distinct-sensor count per city and date."""
    return (
        dated_sensor_rows(spark, tables_dir)
        .groupBy("city", "date")
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.approx_count_distinct("sensor_id", DISTINCT_RSD).alias("approx_sensors"),
        )
    )


# ---------------------------------------------------------------------------------------
# DuckDB statements of the exact reports (views named like the tables).

_US = nanos_micros_sql("time_nano")
_DATED = f"""
    SELECT *, {_US} AS us, {micros_timestamp_sql(_US)} AS timestamp, {micros_date_sql(_US)} AS date,
           lower(trim(metric)) AS metric_key,
           CASE WHEN value <> -999 THEN value END AS v
    FROM sensor_readings
    WHERE {_US} IS NOT NULL"""

SENSOR_HOURLY_METRIC_STATS_SQL = f"""
SELECT city, metric_key, make_timestamp(us - (((us % 3600000000) + 3600000000) % 3600000000)) AS hour,
       count(*) AS readings, avg(v) AS avg_value
FROM ({_DATED}) s
GROUP BY ALL
"""

TOP_SENSORS_PER_DAY_SQL = f"""
SELECT date, CAST(rank AS INTEGER) AS rank, sensor_id, readings FROM (
    SELECT date, sensor_id, readings,
           row_number() OVER (PARTITION BY date ORDER BY readings DESC, sensor_id ASC) AS rank
    FROM (SELECT date, sensor_id, count(*) AS readings FROM ({_DATED}) s GROUP BY ALL) c
) r WHERE rank <= 5
"""

LOW_BATTERY_SENSORS_SQL = f"""
SELECT sensor_id, last_seen, battery_pct FROM (
    SELECT sensor_id, timestamp AS last_seen, battery_pct,
           row_number() OVER (PARTITION BY sensor_id ORDER BY timestamp DESC, battery_pct ASC) AS r
    FROM ({_DATED}) s WHERE battery_pct IS NOT NULL
) x WHERE r = 1 AND battery_pct < 20
"""

SENSOR_LATEST_READING_SQL = f"""
SELECT sensor_id, metric_key, ts, value FROM (
    SELECT sensor_id, metric_key, timestamp AS ts, v AS value,
           row_number() OVER (PARTITION BY sensor_id, metric_key ORDER BY timestamp DESC, v DESC) AS r
    FROM ({_DATED}) s WHERE v IS NOT NULL
) x WHERE r = 1
"""

_PAIRS = f"""
    SELECT sensor_id, lag(us) OVER (PARTITION BY sensor_id ORDER BY us) AS prev_us, us
    FROM (SELECT DISTINCT sensor_id, us FROM ({_DATED}) s) d"""

SENSOR_READING_GAPS_SQL = f"""
SELECT sensor_id, make_timestamp(prev_us) AS gap_start, make_timestamp(us) AS gap_end,
       (us - prev_us) / 1e6 AS gap_seconds
FROM ({_PAIRS}) p
WHERE prev_us IS NOT NULL AND us - prev_us > 21600000000
"""

SENSOR_SESSIONS_SQL = f"""
WITH p AS ({_PAIRS}),
s AS (
    SELECT sensor_id, us, sum(CASE WHEN prev_us IS NULL OR us - prev_us > 1800000000 THEN 1 ELSE 0 END)
           OVER (PARTITION BY sensor_id ORDER BY us) AS session
    FROM p
),
g AS (SELECT sensor_id, session, min(us) AS lo, max(us) AS hi FROM s GROUP BY ALL)
SELECT sensor_id, count(*) AS sessions, sum(hi - lo) / 1e6 AS active_seconds,
       make_timestamp(min(lo)) AS first_seen, make_timestamp(max(hi)) AS last_seen
FROM g GROUP BY sensor_id
"""

DEDUPLICATED_SENSOR_READINGS_SQL = f"""
SELECT DISTINCT time_nano, sensor_id, city, metric, value, battery_pct, firmware, timestamp, date
FROM ({_DATED}) s
"""

SENSOR_VALUE_OUTLIERS_SQL = f"""
WITH v AS (SELECT sensor_id, metric_key, v FROM ({_DATED}) s WHERE v IS NOT NULL),
st AS (
    SELECT sensor_id, metric_key, count(*) AS "values", avg(v) AS mean_value, stddev_pop(v) AS stddev_value
    FROM v GROUP BY ALL HAVING count(*) >= 30
)
SELECT st.sensor_id, st.metric_key, st."values", st.mean_value, st.stddev_value,
       count(*) FILTER (WHERE st.stddev_value > 0 AND abs(v.v - st.mean_value) > 4 * st.stddev_value) AS outliers
FROM st JOIN v USING (sensor_id, metric_key)
GROUP BY ALL
"""

HEAVY_HITTER_SENSORS_SQL = f"""
WITH c AS (SELECT sensor_id, count(*) AS approx_readings FROM ({_DATED}) s GROUP BY sensor_id),
n AS (SELECT sum(approx_readings) AS total FROM c)
SELECT sensor_id, approx_readings, approx_readings / total AS share
FROM c, n WHERE approx_readings >= 0.01 * total
"""


def sensor_battery_drain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Battery lost per day for each sensor, from its first and last battery reports.

    First and last are by timestamp (ties: the lower percentage first, the higher last);
    ``drain_pct_per_day`` is null when both reports fall at the same instant.  Useful to
    plan battery replacements before sensors fall silent.
    """
    s = dated_sensor_rows(spark, tables_dir).where(F.col("battery_pct").isNotNull())
    ends = s.groupBy("sensor_id").agg(
        F.count(F.lit(1)).alias("reports"),
        F.min(F.struct("timestamp", "battery_pct")).alias("a"),
        F.max(F.struct("timestamp", "battery_pct")).alias("b"),
    )
    span_days = (F.unix_micros("b.timestamp") - F.unix_micros("a.timestamp")) / F.lit(86_400_000_000.0)
    return ends.select(
        "sensor_id",
        "reports",
        F.col("a.timestamp").alias("first_seen"),
        F.col("a.battery_pct").alias("first_pct"),
        F.col("b.timestamp").alias("last_seen"),
        F.col("b.battery_pct").alias("last_pct"),
        F.when(span_days > 0, (F.col("a.battery_pct") - F.col("b.battery_pct")) / span_days).alias(
            "drain_pct_per_day"
        ),
    )


SENSOR_BATTERY_DRAIN_SQL = f"""
SELECT sensor_id, count(*) AS reports,
       arg_min(timestamp, (us, battery_pct)) AS first_seen, arg_min(battery_pct, (us, battery_pct)) AS first_pct,
       arg_max(timestamp, (us, battery_pct)) AS last_seen, arg_max(battery_pct, (us, battery_pct)) AS last_pct,
       CASE WHEN max(us) > min(us)
            THEN (arg_min(battery_pct, (us, battery_pct)) - arg_max(battery_pct, (us, battery_pct)))
                 / ((max(us) - min(us)) / 86400000000.0) END AS drain_pct_per_day
FROM ({_DATED}) s WHERE battery_pct IS NOT NULL GROUP BY sensor_id
"""


STALE_AFTER_HOURS = 24


def stale_sensors(spark: SparkSession, tables_dir: str, hours: int = STALE_AFTER_HOURS) -> DataFrame:
    """Sensors whose latest dated reading is more than ``hours`` before the feed's latest.

    Per sensor the latest reading (ties: the greater city, then the greater value, a null
    value counting lowest) gives ``last_seen``,
    its city and value.  The per-sensor table is small and checkpointed, so the feed-wide
    latest time (a scalar subquery) and the filter read it instead of the readings.
    """
    latest = reliable_checkpoint(
        dated_sensor_rows(spark, tables_dir)
        .groupBy("sensor_id")
        .agg(F.max(F.struct("timestamp", "city", "value")).alias("m"))
        .select("sensor_id", F.col("m.timestamp").alias("last_seen"), F.col("m.city").alias("city"),
                F.col("m.value").alias("last_value"))
    )
    feed_last = latest.agg(F.max(F.unix_micros("last_seen"))).scalar()
    silent = (feed_last - F.unix_micros("last_seen")) / F.lit(3_600_000_000.0)
    return latest.withColumn("hours_silent", silent).where(F.col("hours_silent") > hours).select(
        "sensor_id", "city", "last_seen", "last_value", "hours_silent"
    )


STALE_SENSORS_SQL = f"""
WITH l AS (
    SELECT sensor_id, city, timestamp AS last_seen, value AS last_value, us FROM (
        SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY us DESC, city DESC, value DESC NULLS LAST) AS r
        FROM ({_DATED}) s
    ) WHERE r = 1
)
SELECT sensor_id, city, last_seen, last_value, (max(us) OVER () - us) / 3600000000.0 AS hours_silent
FROM l QUALIFY (max(us) OVER () - us) / 3600000000.0 > 24
"""
