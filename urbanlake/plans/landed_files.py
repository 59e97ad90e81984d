"""Load announced feed files into dated datasets, each file exactly once.

A load first writes its plan: which files it takes and what becomes of each. Then it writes their lines, and the
plan's rows enter the ledger last. A load that broke off is taken up again from its plan, with the same files, and
overwrites what it had written; only then do new files get their turn. Files in the ledger as loaded are left out.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanlake.functions.csv_lines import after_header, has_header, number_from_text, whole_lines
from urbanlake.functions.notifications import has_bucket_and_key, parse_records, starts_with_any
from urbanlake.functions.sql_dialect import nanos_sql, text_date_sql
from urbanlake.functions.time import date_from_micros, date_from_text, micros_from_nanos, nanos_from_text
from urbanlake.session import new_workspace
from urbanlake.sinks.keyed import last_batch, latest_by_key, read_log, write_batch
from urbanlake.sources.tables import read_table

# The header line of each feed's files. All but these text columns hold numbers.
HEADERS = {
    "weather": "time_date,city,temperature_c,humidity_pct",
    "pollution": "time_date,city,pm10,pm25,no2",
    "sensor": "time_nano,sensor_id,metric,value",
}
TEXT_COLUMNS = {"time_date", "time_nano", "city", "sensor_id", "metric"}
OUTCOME = ["feed", "status", "lines", "loaded"]


@dataclass(frozen=True)
class Datasets:
    """Where loads keep their tables, below one folder."""

    root: str

    def feed(self, feed: str) -> str:
        return f"{self.root}/{feed}"

    @property
    def plans(self) -> str:
        return f"{self.root}/load_plans"

    @property
    def ledger(self) -> str:
        return f"{self.root}/load_ledger"


def announced_files(events: DataFrame, feeds: list[str] = [*HEADERS], root: str = "bronze/") -> DataFrame:
    """Distinct (bucket, key, feed) of all records of the events (column ``event``) that name a feed's file."""
    records = parse_records(events.select("event"), body="event").where(F.col("good") & has_bucket_and_key())
    is_file = starts_with_any(F.col("key"), [f"{root}{feed}/" for feed in feeds]) & ~F.col("key").endswith("/")
    return records.where(is_file).select("bucket", "key", F.split("key", "/")[1].alias("feed")).distinct()


def line_date(feed: Column, line: Column) -> Column:
    """The date of a line from its first field, by the rules of its feed."""
    first = F.substring_index(line, ",", 1)
    nanos = date_from_micros(micros_from_nanos(nanos_from_text(first)))
    return F.when(feed == "sensor", nanos).otherwise(date_from_text(first))


def _plan(files: DataFrame, objects: DataFrame) -> DataFrame:
    """Outcome of each file: missing, bad header or loaded, with its lines and those that have a date."""
    header = F.create_map(*(F.lit(x) for item in HEADERS.items() for x in item))[F.col("feed")]
    found = files.join(objects.select("bucket", "key", "content"), ["bucket", "key"], "left")
    lines = found.select("bucket", "key", "feed", F.col("content").isNull().alias("missing"), whole_lines(F.col("content")).alias("text"))
    status = F.when(F.col("missing"), "missing").when(~has_header(F.col("text"), header), "bad header").otherwise("loaded")
    dated = F.size(F.filter(after_header(F.col("text")), lambda line: line_date(F.col("feed"), line).isNotNull()))
    counted = lambda n: F.when(F.col("status") == "loaded", n).otherwise(0).cast("long")
    return lines.withColumn("status", status).select(
        "bucket", "key", "feed", "status", counted(F.size("text") - 1).alias("lines"), counted(dated).alias("loaded")
    )


def _write_lines(taken: DataFrame, objects: DataFrame, feed: str, target: str, load: int) -> None:
    contents = taken.where(F.col("feed") == feed).join(objects.select("bucket", "key", "content"), ["bucket", "key"])
    lines = contents.select("bucket", "key", F.explode(after_header(whole_lines(F.col("content")))).alias("line"))
    fields = F.split("line", ",")
    value = lambda i, name: F.get(fields, i) if name in TEXT_COLUMNS else number_from_text(F.get(fields, i))
    rows = lines.select(
        *(value(i, name).alias(name) for i, name in enumerate(HEADERS[feed].split(","))),
        F.concat_ws("/", "bucket", "key").alias("source_file"),
        line_date(F.lit(feed), F.col("line")).alias("date"),
        F.lit(load).cast("long").alias("load"),
    ).where("date is not null")
    writer = rows.hint("rebalance", "date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("date", "load").parquet(target)


def load_files(files: DataFrame, objects: DataFrame, datasets: Datasets) -> DataFrame:
    """Load the ``files`` (bucket, key, feed) that no earlier load has loaded; return the ledger's state.

    ``objects`` (bucket, key, content) is the store; null content means that the object is gone. Missing files and
    those with another header are set aside in the ledger with that status, and tried again by the next load. The
    dated lines go to one dataset per feed with the header's columns, ``source_file``, and the partitions ``date``
    and ``load``.
    """
    spark = files.sparkSession
    ledger = read_log(spark, datasets.ledger)
    load = last_batch(ledger) + 1
    if last_batch(read_log(spark, datasets.plans)) < load:  # else a load has broken off: its plan stands
        if ledger is not None:
            files = files.join(ledger.where("status = 'loaded'"), ["bucket", "key"], "left_anti")
        write_batch(_plan(files, objects), datasets.plans, load)
    plans = read_log(spark, datasets.plans)
    if last_batch(plans) == load:  # else there was nothing to take
        plan = plans.where(F.col("batch_id") == load).drop("batch_id")
        for feed in HEADERS:
            _write_lines(plan.where("status = 'loaded'"), objects, feed, datasets.feed(feed), load)
        write_batch(plan, datasets.ledger, load)
    return load_outcomes(spark, datasets)


def load_outcomes(spark: SparkSession, datasets: Datasets) -> DataFrame:
    """The last outcome of every file that a load has met."""
    ledger = read_log(spark, datasets.ledger)
    if ledger is None:
        return spark.createDataFrame([], "bucket string, key string, feed string, status string, lines long, loaded long")
    return latest_by_key(ledger, ["bucket", "key"], ["batch_id"], OUTCOME).drop("batch_id")


def load_landed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load all files that the relay events announce from the bucket's table into fresh datasets."""
    objects = read_table(spark, tables_dir, "store_objects").withColumnRenamed("object_key", "key")
    files = announced_files(read_table(spark, tables_dir, "relay_events"))
    return load_files(files, objects, Datasets(new_workspace(spark, "landed-files")))


# ---------------------------------------------------------------------------------------
# DuckDB statement (views named like the tables).

_HEADER_CASES = " ".join(f"WHEN '{feed}' THEN '{header}'" for feed, header in HEADERS.items())

LOAD_LANDED_FILES_SQL = f"""
WITH r AS (
    SELECT DISTINCT json_extract_string(rec, '$.s3.bucket.name') AS bucket, json_extract_string(rec, '$.s3.object.key') AS key
    FROM (SELECT unnest(CAST(json_extract(TRY_CAST(event AS JSON), '$.Records') AS JSON[])) AS rec FROM relay_events
          WHERE json_valid(event) AND json_type(TRY_CAST(event AS JSON)) = 'OBJECT'
            AND json_type(TRY_CAST(event AS JSON), '$.Records') = 'ARRAY')
),
f AS (
    SELECT bucket, key, split_part(key, '/', 2) AS feed FROM r
    WHERE bucket <> '' AND NOT ends_with(key, '/') AND regexp_matches(key, '^bronze/(weather|pollution|sensor)/')
),
t AS (
    SELECT f.*, o.content IS NULL AS missing,
           COALESCE(string_split(TRY(decode(o.content)), chr(10)), ['']) AS text
    FROM f LEFT JOIN store_objects o ON o.bucket = f.bucket AND o.object_key = f.key
),
s AS (
    SELECT *, CASE WHEN missing THEN 'missing'
                   WHEN len(text) < 2 OR text[1] <> CASE feed {_HEADER_CASES} END THEN 'bad header' ELSE 'loaded' END AS status
    FROM t
),
l AS (
    SELECT bucket, key, count(*) AS lines, count(CASE WHEN feed = 'sensor' THEN {nanos_sql("field")} IS NOT NULL
                                                      ELSE {text_date_sql("field")} IS NOT NULL END OR NULL) AS loaded
    FROM (SELECT bucket, key, feed, split_part(unnest(text[2:-2]), ',', 1) AS field FROM s WHERE status = 'loaded')
    GROUP BY ALL
)
SELECT bucket, key, feed, status, COALESCE(lines, 0) AS lines, COALESCE(loaded, 0) AS loaded
FROM s LEFT JOIN l USING (bucket, key)
"""
