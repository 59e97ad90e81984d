import pytest
from pyspark.sql import functions as F

from urbanlake.functions.json_text import is_json_object, parse_object
from urbanlake.plans import registry

# Bodies made up for the test, most of them corrupt on purpose.
BODIES = {
    '{"a":1}': True, ' {"a":{"b":[1]}} ': True, "{}": True, '{"a":1}]': False, '{"a":1}] tail': False,
    '{"a":1}}': False, '{"a":1} tail': False, '{"a":1},{"a":2}': False, '[{"a":1}]': False, "null": False, "": False,
}


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_only_whole_objects_are_json_objects(spark, ansi):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        df = spark.createDataFrame([(b,) for b in BODIES], "body string")
        parsed = df.select("body", is_json_object(F.col("body"), parse_object(F.col("body"), "a string")).alias("ok"))
        assert {r.body: r.ok for r in parsed.collect()} == BODIES
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)


def test_no_accepted_file_gives_an_empty_registry_log(spark, tmp_path):
    columns = "seq long, message_id string, received_at timestamp, body string"
    rows = [(1, "m", None, '{"Records":[]}]')]
    spark.createDataFrame(rows, columns).write.parquet(str(tmp_path / "notification_messages.parquet"))
    assert registry.register_arriving_files(spark, str(tmp_path)).count() == 0
