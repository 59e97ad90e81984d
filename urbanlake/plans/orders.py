"""Order requests: validate, store, classify and report.

A request is a row ``(seq, received_at, body)``; rows sharing a ``seq`` are the same
request delivered again.  Validation mirrors a JSON HTTP handler:

1. a null or empty body counts as ``{}``; a body that is not exactly one strict JSON
   object fails with ``Invalid JSON`` (a repeated field keeps its last value);
2. ``order_id`` missing or falsy (null, ``""``, ``0``, ``false``, ``[]``, ``{}``; the
   string ``"0"`` passes) or ``amount`` missing or null fails with
   ``order_id and amount required``;
3. ``amount`` must convert like Python's ``float()`` (numbers, booleans, numeric text with
   underscores, ``inf``/``nan`` words), else ``amount must be a number``.

Accepted requests get status 200, the order id as text (a number's JSON text when it is
not a string), the float amount and ``is_big = amount >= threshold`` (false for NaN).
Everything is built-in expressions: no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanlake.functions.json_text import (
    is_json_object,
    parse_object,
    variant_is_missing,
    variant_is_number,
    variant_type,
)
from urbanlake.functions.numbers import float_from_variant
from urbanlake.functions.time import utc_date
from urbanlake.session import new_workspace
from urbanlake.sinks.keyed import latest_by_key, write_batch
from urbanlake.sources.tables import read_table

BIG_ORDER_THRESHOLD = 100.0
QUANTILE_ACCURACY = 10_000
DISTINCT_RSD = 0.01

INVALID_JSON = "Invalid JSON"
MISSING_FIELDS = "order_id and amount required"
NOT_A_NUMBER = "amount must be a number"

OUTCOME_COLUMNS = ["seq", "status_code", "message", "order_id", "amount", "is_big"]


def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row per ``seq``.  Redelivered copies are identical rows, so a hash-based
    ``distinct`` removes them without the sort that keeping a first row would need."""
    return requests.distinct()


def parse_orders(requests: DataFrame) -> DataFrame:
    """Add ``_text`` (the body, a missing or empty one read as ``{}``) and ``_j``, the
    strict parse of both fields as JSON values (``variant``) plus a corrupt-record text."""
    body = F.when(F.col("body").isNull() | (F.col("body") == ""), F.lit("{}")).otherwise(F.col("body"))
    return requests.withColumn("_text", body).withColumn(
        "_j", parse_object(F.col("_text"), "order_id variant, amount variant")
    )


def validate_orders(requests: DataFrame, threshold: float = BIG_ORDER_THRESHOLD) -> DataFrame:
    """Add ``status_code``, ``message``, ``order_id``, ``amount`` and ``is_big`` to requests.

    Input columns are kept, so the result can feed both the outcome table and a
    quarantine of rejected bodies.
    """
    df = parse_orders(requests)
    oid, amt = F.col("_j.order_id"), F.col("_j.amount")
    oid_type = variant_type(oid)
    oid_json = F.to_json(oid)
    oid_falsy = (
        variant_is_missing(oid)
        | ((oid_type == "STRING") & (F.try_variant_get(oid, "$", "string") == ""))
        | (variant_is_number(oid) & (F.try_variant_get(oid, "$", "double") == 0.0))
        | ((oid_type == "BOOLEAN") & (oid_json == "false"))
        | oid_json.isin("[]", "{}")
    )
    amount = float_from_variant(amt)
    status = (
        F.when(~is_json_object(F.col("_text"), F.col("_j")), F.lit(INVALID_JSON))
        .when(oid_falsy | variant_is_missing(amt), F.lit(MISSING_FIELDS))
        .when(amount.isNull(), F.lit(NOT_A_NUMBER))
    )
    ok = F.col("message").isNull()
    order_id = F.when(oid_type == "STRING", F.try_variant_get(oid, "$", "string")).otherwise(oid_json)
    return (
        df.withColumn("message", status)
        .withColumn("status_code", F.when(ok, 200).otherwise(400).cast("int"))
        .withColumn("order_id", F.when(ok, order_id))
        .withColumn("amount", F.when(ok, amount))
        .transform(lambda d: flag_big_orders(d, threshold))
        .drop("_text", "_j")
    )


def flag_big_orders(df: DataFrame, threshold: float = BIG_ORDER_THRESHOLD) -> DataFrame:
    """``is_big = amount >= threshold``, false for NaN, null without an amount."""
    amount = F.col("amount")
    return df.withColumn("is_big", F.when(amount.isNotNull(), ~F.isnan(amount) & (amount >= F.lit(float(threshold)))))


def order_outcomes(validated: DataFrame) -> DataFrame:
    return validated.select(*OUTCOME_COLUMNS)


def outcome_responses(validated: DataFrame) -> DataFrame:
    """Per request the status code and JSON response body an HTTP handler would return:
    the stored order with ``is_big``, or ``{"message": ...}``."""
    ok = F.col("status_code") == 200
    body = F.when(ok, F.to_json(F.struct("order_id", "amount", "is_big"))).otherwise(
        F.to_json(F.struct(F.col("message")))
    )
    return validated.select("seq", "status_code", body.alias("response_body"))


def accepted_orders(validated: DataFrame) -> DataFrame:
    """Stored order rows ``(order_id, amount, seq)`` of accepted requests; no ``is_big``."""
    return validated.where(F.col("status_code") == 200).select("order_id", "amount", "seq")


def current_orders_from(stored: DataFrame) -> DataFrame:
    """One row per order id: the stored row with the highest ``seq``."""
    return latest_by_key(stored, ["order_id"], ["seq"], ["amount"]).select(
        "order_id", "amount", F.col("seq").alias("last_seq")
    )


def _ddl(df: DataFrame) -> str:
    return ", ".join(f"`{name}` {kind}" for name, kind in df.dtypes)


def ingest_orders(
    requests: DataFrame,
    orders_path: str,
    outcomes_path: str,
    batch_id: int = 0,
    threshold: float = BIG_ORDER_THRESHOLD,
) -> None:
    """Validate requests, store accepted orders, then publish the outcomes.

    Requests are parsed once into a staged outcome table next to the outcome table
    (``<outcomes_path>_staging``); the stored orders and then the published outcomes are
    both written from it.  If the orders write fails the exception propagates and no
    outcome is published for the batch.  All tables are keyed by batch, so a replayed
    batch overwrites its own earlier attempt.
    """
    spark = requests.sparkSession
    validated = validate_orders(distinct_requests(requests), threshold)
    staging = f"{outcomes_path.rstrip('/')}_staging"
    outcomes = order_outcomes(validated)
    write_batch(outcomes, staging, batch_id)
    staged = spark.read.schema(f"{_ddl(outcomes)}, batch_id long").parquet(staging)
    staged = staged.where(F.col("batch_id") == int(batch_id)).select(*OUTCOME_COLUMNS)
    write_batch(accepted_orders(staged), orders_path, batch_id)
    write_batch(staged, outcomes_path, batch_id)


def _validated(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validate_orders(distinct_requests(read_table(spark, tables_dir, "order_requests")))


def ingest_order_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the order ingestion into a fresh workspace and read the outcome table back."""
    work = new_workspace(spark, "orders")
    requests = read_table(spark, tables_dir, "order_requests")
    ingest_orders(requests, f"{work}/orders", f"{work}/outcomes")
    outcomes = order_outcomes(_validated(spark, tables_dir))
    return spark.read.schema(_ddl(outcomes)).parquet(f"{work}/outcomes").select(*OUTCOME_COLUMNS)


def current_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored orders table as of all requests: latest accepted request per order id."""
    return current_orders_from(accepted_orders(_validated(spark, tables_dir)))


def order_outcome_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests and big orders per status code and message."""
    return (
        _validated(spark, tables_dir)
        .groupBy("status_code", "message")
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.count_if(F.coalesce(F.col("is_big"), F.lit(False))).alias("big"),
        )
    )


def _accepted_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return (
        _validated(spark, tables_dir)
        .where(F.col("status_code") == 200)
        .withColumn("day", utc_date("received_at"))
    )


def _finite(c: str):
    return ~F.isnan(c) & (F.abs(F.col(c)) != F.lit(float("inf")))


def big_orders_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted and big orders per UTC day of receipt, with the total finite amount."""
    return (
        _accepted_by_day(spark, tables_dir)
        .groupBy("day")
        .agg(
            F.count(F.lit(1)).alias("accepted"),
            F.count_if("is_big").alias("big"),
            F.sum(F.when(_finite("amount"), F.col("amount"))).alias("total_amount"),
        )
    )


def order_amount_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders accepted with two or more distinct amounts, with first and last amounts."""
    acc = _validated(spark, tables_dir).where(F.col("status_code") == 200)
    return (
        acc.groupBy("order_id")
        .agg(
            F.count(F.lit(1)).alias("submissions"),
            F.count_distinct("amount").alias("distinct_amounts"),
            F.min(F.struct("seq", "amount")).alias("_first"),
            F.max(F.struct("seq", "amount")).alias("_last"),
        )
        .where(F.col("distinct_amounts") >= 2)
        .select(
            "order_id",
            "submissions",
            "distinct_amounts",
            F.col("_first.amount").alias("first_amount"),
            F.col("_last.amount").alias("last_amount"),
        )
    )


def order_amount_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate daily median and 95th percentile of finite accepted amounts."""
    q = F.percentile_approx("amount", [0.5, 0.95], QUANTILE_ACCURACY)
    return (
        _accepted_by_day(spark, tables_dir)
        .where(_finite("amount"))
        .groupBy("day")
        .agg(F.count(F.lit(1)).alias("orders"), q.alias("q"))
        .select("day", "orders", F.col("q")[0].alias("p50_amount"), F.col("q")[1].alias("p95_amount"))
    )


def approx_distinct_orders_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted requests and an approximate distinct order-id count per UTC day."""
    return (
        _accepted_by_day(spark, tables_dir)
        .groupBy("day")
        .agg(
            F.count(F.lit(1)).alias("accepted"),
            F.approx_count_distinct("order_id", DISTINCT_RSD).alias("approx_order_ids"),
        )
    )


def order_request_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected requests with their body as received and the reason."""
    return (
        _validated(spark, tables_dir)
        .where(F.col("status_code") == 400)
        .select("seq", "received_at", "body", "message")
    )
