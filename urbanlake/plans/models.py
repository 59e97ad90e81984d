"""Models over the feeds and estimates: station clusters, PM10 forecasts, visitor trends.

Training data is first reduced with Spark aggregations (per station, per city and hour,
per city and day), so the learners see compact tables whatever the raw volume; fitting
uses Spark ML or closed-form aggregates, and scoring stays distributed.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Imputer, OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanlake.functions.estimates import flatten_estimates
from urbanlake.functions.time import MICROS_PER_DAY, MICROS_PER_HOUR, hour_from_text, utc_date
from urbanlake.operators.feeds import FEED_MEASURES, city_key, measure, read_dated_feed
from urbanlake.plans.estimates import latest_estimates
from urbanlake.session import reliable_checkpoint
from urbanlake.sources.tables import read_table

CLUSTERS = 4
SEED = 7
HOLDOUT_DAYS = 7
HORIZON_DAYS = 7


def station_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean of each pollutant per monitoring station (city and station id)."""
    p = read_dated_feed(spark, tables_dir, "pollution")
    cols = FEED_MEASURES["pollution"]
    return p.groupBy("city", "station").agg(
        F.count(F.lit(1)).alias("readings"), *[F.avg(measure(c)).alias(f"avg_{c}") for c in cols]
    )


def cluster_stations(profiles: DataFrame, feature_cols: list[str], k: int = CLUSTERS, seed: int = SEED) -> DataFrame:
    """Add ``cluster`` to each profile row: k-means (Lloyd iterations, distributed) on the
    standardised features, missing means imputed with the column mean."""
    filled = [f"{c}_f" for c in feature_cols]
    pipeline = Pipeline(
        stages=[
            Imputer(inputCols=feature_cols, outputCols=filled, strategy="mean"),
            VectorAssembler(inputCols=filled, outputCol="raw", handleInvalid="keep"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
            KMeans(k=k, seed=seed, maxIter=50, featuresCol="features", predictionCol="cluster"),
        ]
    )
    model = pipeline.fit(profiles)
    return model.transform(profiles).withColumn("cluster", F.col("cluster").cast("int")).drop(
        *filled, "raw", "features"
    )


def station_pollution_clusters(spark: SparkSession, tables_dir: str, k: int = CLUSTERS, seed: int = SEED) -> DataFrame:
    """Group monitoring stations by their mean pollutant profile into ``k`` clusters."""
    cols = [f"avg_{c}" for c in FEED_MEASURES["pollution"]]
    clustered = cluster_stations(station_profiles(spark, tables_dir), cols, k, seed)
    return clustered.select("city", "station", "cluster", "readings", *cols)


def _hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per city key and hour: mean PM10, PM2.5 and NO2, mean temperature, humidity, wind."""
    none = F.lit(None).cast("double")
    p = read_table(spark, tables_dir, "pollution_readings").select(
        city_key("city").alias("city_key"), hour_from_text("time_date").alias("hour"),
        measure("pm10").alias("pm10"), measure("pm25").alias("pm25"), measure("no2").alias("no2"),
        none.alias("temp"), none.alias("humidity"), none.alias("wind"),
    )
    w = read_table(spark, tables_dir, "weather_readings").select(
        city_key("city").alias("city_key"), hour_from_text("time_date").alias("hour"),
        none.alias("pm10"), none.alias("pm25"), none.alias("no2"),
        measure("temperature_c").alias("temp"), measure("humidity_pct").alias("humidity"),
        measure("wind_speed_ms").alias("wind"),
    )
    cols = ["pm10", "pm25", "no2", "temp", "humidity", "wind"]
    return (
        p.unionByName(w)
        .where(F.col("hour").isNotNull())
        .groupBy("city_key", "hour")
        .agg(*[F.avg(c).alias(c) for c in cols])
    )


def pm10_training_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature rows: the hour's readings and the previous hour's PM10; label is next hour's PM10.

    Shifted copies are equi-joins on (city_key, hour ± 1h), so no window spans a city.  The
    hourly means are saved first: the joins read them three times, the feeds are parsed once.
    """
    h = reliable_checkpoint(_hourly(spark, tables_dir))

    def shift(df: DataFrame, hours: int, name: str) -> DataFrame:
        return df.select(
            "city_key",
            F.timestamp_micros(F.unix_micros("hour") - F.lit(hours * MICROS_PER_HOUR)).alias("hour"),
            F.col("pm10").alias(name),
        )

    rows = (
        h.join(shift(h, 1, "label"), ["city_key", "hour"])
        .join(shift(h, -1, "pm10_prev"), ["city_key", "hour"], "left")
        .where(F.col("label").isNotNull() & F.col("pm10").isNotNull())
    )
    micros = F.unix_micros("hour")
    hod = (F.pmod(micros, F.lit(MICROS_PER_DAY)) / F.lit(MICROS_PER_HOUR)) * F.lit(2 * 3.141592653589793 / 24)
    return rows.withColumn("hod_sin", F.sin(hod)).withColumn("hod_cos", F.cos(hod)).withColumn(
        "day", utc_date("hour")
    )


def pm10_forecast_model(spark: SparkSession, tables_dir: str, holdout_days: int = HOLDOUT_DAYS) -> DataFrame:
    """Fit next-hour PM10 on all but the last ``holdout_days`` and score those days.

    Returns per city key the held-out rows, RMSE and MAE of the model and the RMSE of the
    persistence baseline (next hour equals this hour).  Every stage of the model passes over
    the training rows, so they are saved as well.
    """
    rows = reliable_checkpoint(pm10_training_rows(spark, tables_dir))
    last = rows.agg(F.max("day")).scalar()
    cutoff = F.date_sub(last, holdout_days - 1)
    train, test = rows.where(F.col("day") < cutoff), rows.where(F.col("day") >= cutoff)
    feats = ["pm10", "pm25", "no2", "temp", "humidity", "wind", "pm10_prev"]
    filled = [f"{c}_f" for c in feats]
    pipeline = Pipeline(
        stages=[
            Imputer(inputCols=feats, outputCols=filled, strategy="mean"),
            StringIndexer(inputCol="city_key", outputCol="city_ix", handleInvalid="keep"),
            OneHotEncoder(inputCol="city_ix", outputCol="city_vec", handleInvalid="keep"),
            VectorAssembler(inputCols=filled + ["hod_sin", "hod_cos", "city_vec"], outputCol="features"),
            LinearRegression(featuresCol="features", labelCol="label", regParam=0.01, elasticNetParam=0.0),
        ]
    )
    model = pipeline.fit(train)
    scored = model.transform(test)
    err = F.col("prediction") - F.col("label")
    base = F.col("pm10") - F.col("label")
    return scored.groupBy("city_key").agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(F.abs(err)).alias("mae"),
        F.sqrt(F.avg(base * base)).alias("baseline_rmse"),
    )


def forecast_daily_trend(obs: DataFrame, key: str, horizon: int = HORIZON_DAYS) -> DataFrame:
    """Per key: least-squares trend over day number with a level per weekday, forecasting
    ``horizon`` days after the key's last date.

    ``obs`` holds ``(key, day date, y double)``.  The joint fit of one slope and seven
    weekday levels is exact and closed form: the slope comes from day numbers and values
    demeaned within each (key, weekday) group, and each weekday's level from its means.
    When no weekday repeats, the slope falls back to the plain line through all points,
    and a weekday never seen uses the plain line's level.  Everything is grouped
    aggregation and joins of small per-key tables, so no key's history is collected
    into one place.
    """
    pts = obs.select(
        key, "day", F.dayofweek("day").alias("dow"),
        F.unix_date("day").cast("double").alias("t"), F.col("y").cast("double").alias("y"),
    )
    per_dow = pts.groupBy(key, "dow").agg(F.avg("t").alias("mt_d"), F.avg("y").alias("my_d"))
    within = pts.join(per_dow, [key, "dow"]).select(
        key, "t", "y", (F.col("t") - F.col("mt_d")).alias("td"), (F.col("y") - F.col("my_d")).alias("yd")
    )
    fit = within.groupBy(key).agg(
        F.count(F.lit(1)).alias("training_days"),
        F.sum(F.col("td") * F.col("yd")).alias("sxy"),
        F.sum(F.col("td") * F.col("td")).alias("sxx"),
        F.avg("t").alias("mt"),
        F.avg("y").alias("my"),
        F.covar_pop("t", "y").alias("cty"),
        F.var_pop("t").alias("vt"),
        F.max(F.date_from_unix_date(F.col("t").cast("int"))).alias("last_date"),
    )
    slope = (
        F.when(F.col("sxx") > 1e-9, F.col("sxy") / F.col("sxx"))
        .when(F.col("vt") > 0, F.col("cty") / F.col("vt"))
        .otherwise(F.lit(0.0))
    )
    fit = fit.withColumn("slope", slope).withColumn("intercept", F.col("my") - F.col("slope") * F.col("mt"))
    levels = per_dow.join(fit.select(key, "slope"), key).select(
        key, "dow", (F.col("my_d") - F.col("slope") * F.col("mt_d")).alias("level")
    )
    future = fit.select(
        key, "slope", "intercept", "training_days",
        F.explode(F.sequence(F.date_add("last_date", 1), F.date_add("last_date", horizon))).alias("day"),
    ).withColumn("dow", F.dayofweek("day"))
    return future.join(levels, [key, "dow"], "left").select(
        key,
        "day",
        (F.coalesce("level", F.col("intercept")) + F.col("slope") * F.unix_date("day").cast("double")).alias(
            "predicted"
        ),
        F.col("slope").alias("trend_per_day"),
        "training_days",
    )


def visitor_estimate_forecast(spark: SparkSession, tables_dir: str, horizon: int = HORIZON_DAYS) -> DataFrame:
    """Per city: trend plus weekday effect fitted on the latest known daily estimates,
    forecasting ``horizon`` days past the city's last estimate."""
    est = latest_estimates(flatten_estimates(read_table(spark, tables_dir, "estimate_responses")))
    obs = est.where(F.col("estimated_no_people").isNotNull()).select(
        "city_key", F.col("for_date").alias("day"), F.col("estimated_no_people").alias("y")
    )
    return forecast_daily_trend(obs, "city_key", horizon).select(
        "city_key",
        F.col("day").alias("for_date"),
        F.col("predicted").alias("predicted_estimate"),
        "trend_per_day",
        "training_days",
    )
