"""Visitor-estimate response bodies: ``{"for_date": "yyyy-MM-dd", "info": [{name, estimated_no_people}]}``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from urbanlake.functions.json_text import is_json_object, parse_object, variant_type
from urbanlake.functions.numbers import whole_from_variant
from urbanlake.operators.feeds import city_key

_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _parsed(responses: DataFrame, body: str) -> DataFrame:
    """Add ``ok`` (status 200 and the body is one JSON object), ``for_date`` and ``_entries`` of ``info``."""
    j = F.col("_j")
    info = j["info"]
    entries = F.when(variant_type(info).startswith("ARRAY"), F.try_variant_get(info, "$", "array<variant>"))
    ok = (F.col("status_code") == 200) & is_json_object(F.col(body), j)
    return (
        responses.withColumn("_j", parse_object(F.col(body), "for_date variant, info variant"))
        .withColumn("ok", F.coalesce(ok, F.lit(False)))
        .withColumn("for_date", F.when(F.col("ok"), F.try_variant_get(j["for_date"], "$", "string")))
        .withColumn("_entries", F.when(F.col("ok"), entries))
        .drop("_j")
    )


def _entry_fields() -> list[Column]:
    count = whole_from_variant(F.try_variant_get("_e", "$.estimated_no_people", "variant"))
    return [F.try_variant_get("_e", "$.name", "string").alias("name"), count.alias("estimated_no_people")]


def flatten_estimates(responses: DataFrame, body: str = "body") -> DataFrame:
    """One row per entry of ``info`` in each successful response.

    Only status-200 responses whose body is one JSON object count.  Adds ``pos`` (0-based
    place in ``info``), ``for_date`` (the body's text, not the requested date), ``name``
    as written and ``estimated_no_people`` (a JSON integer or a signed digit string,
    else null).  Entries are kept when the name or count is missing.
    """
    parsed = _parsed(responses, body)
    entries = parsed.select(*responses.columns, "for_date", F.posexplode("_entries").alias("pos", "_e"))
    return entries.select(*responses.columns, "pos", "for_date", *_entry_fields())


def flatten_answers(answers: DataFrame, body: str = "body") -> DataFrame:
    """Like :func:`flatten_estimates`, but every answer appears.

    ``ok`` tells whether it succeeded; one that failed or has no entries gives a single row without ``pos``, ``name``
    and ``estimated_no_people``.
    """
    parsed = _parsed(answers, body)
    entries = parsed.select(*answers.columns, "ok", "for_date", F.posexplode_outer("_entries").alias("pos", "_e"))
    return entries.select(*answers.columns, "ok", "pos", "for_date", *_entry_fields())


def keyed_estimates(entries: DataFrame) -> DataFrame:
    """Entries with ``city_key`` (trimmed, lower-cased name) and ``for_date`` as a date.

    Entries whose ``for_date`` is not a ``yyyy-MM-dd`` date are left out.
    """
    d = F.when(F.col("for_date").rlike(_ISO_DATE), F.try_to_date("for_date", "yyyy-MM-dd"))
    return (
        entries.withColumn("for_date", d)
        .where(F.col("for_date").isNotNull())
        .withColumn("city_key", city_key("name"))
    )
