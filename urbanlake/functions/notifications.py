"""Object-created notification bodies: ``{"Records": [{eventName, eventTime, s3: ...}]}``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from urbanlake.functions.json_text import is_json_object, parse_object

# Event times are ISO-8601 UTC instants with milliseconds, e.g. 2022-03-09T18:43:16.476Z.
EVENT_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z$"
EVENT_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSX"
RECORD_SCHEMA = (
    "eventName string, eventTime string, "
    "s3 struct<bucket: struct<name: string>, object: struct<key: string, size: string>>"
)


def is_message(body: Column) -> Column:
    """True when a body is exactly one JSON object."""
    return is_json_object(body, parse_object(body, "Records string"))


def message_records(body: Column) -> Column:
    """The ``Records`` of a body as an array of RECORD_SCHEMA; null if missing or no array.

    Records are read one by one, so an odd one leaves the others as they are.  A field repeated
    inside a record keeps its last value.
    """
    texts = F.from_json(body, "Records array<string>")["Records"]
    return F.transform(texts, lambda record: F.from_json(record, RECORD_SCHEMA))


def event_time(text: Column) -> Column:
    """Timestamp of an event-time text, null when absent or unreadable."""
    return F.when(text.rlike(EVENT_TIME_PATTERN), F.try_to_timestamp(text, F.lit(EVENT_TIME_FORMAT)))


def parse_records(messages: DataFrame, body: str = "body") -> DataFrame:
    """Split messages into good and bad bodies and explode the records of good ones.

    Adds ``good`` (the body is one JSON object) and, for good messages, one row per record
    of a ``Records`` array with ``pos`` (0-based), ``bucket``, ``key``, ``event_name``,
    ``event_time`` and ``size``.  A missing, null or non-array ``Records`` gives no record
    rows.  Bad messages keep a single row with ``pos`` null so that they can be set aside;
    good messages without records disappear here.  One scan serves both: bad messages
    explode a one-element placeholder array instead of taking a separate branch.
    """
    df = messages.withColumn("good", is_message(F.col(body)))
    placeholder = F.array(F.lit(None).cast(f"struct<{RECORD_SCHEMA}>"))
    arr = F.when(F.col("good"), message_records(F.col(body))).otherwise(placeholder)
    return df.select("*", F.posexplode(arr).alias("_pos", "_r")).select(
        *df.columns,
        F.when(F.col("good"), F.col("_pos")).cast("int").alias("pos"),
        F.col("_r.s3.bucket.name").alias("bucket"),
        F.col("_r.s3.object.key").alias("key"),
        F.col("_r.eventName").alias("event_name"),
        event_time(F.col("_r.eventTime")).alias("event_time"),
        F.col("_r.s3.object.size").try_cast("bigint").alias("size"),
    )


def has_bucket_and_key() -> Column:
    return (
        F.col("bucket").isNotNull()
        & (F.col("bucket") != "")
        & F.col("key").isNotNull()
        & (F.col("key") != "")
    )


def starts_with_any(c: Column, prefixes: list[str]) -> Column:
    """Case-sensitive test against a short constant list of prefixes."""
    test = F.lit(False)
    for p in prefixes:
        test = test | c.startswith(p)
    return test
