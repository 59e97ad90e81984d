import random

from urbanlake.operators.ranking import global_row_number


def test_matches_sorted_positions(spark):
    rnd = random.Random(11)
    values = sorted({"".join(rnd.choice("ab-_09Zž") for _ in range(rnd.randint(1, 6))) for _ in range(500)})
    shuffled = values[:]
    rnd.shuffle(shuffled)
    df = spark.createDataFrame([(v,) for v in shuffled], "v string")
    got = {r.v: r.rank for r in global_row_number(df, "v", partitions=7).collect()}
    assert got == {v: i + 1 for i, v in enumerate(sorted(values, key=lambda s: s.encode("utf-8")))}


def test_single_and_empty_inputs(spark):
    one = spark.createDataFrame([("x",)], "v string")
    assert [(r.v, r.rank) for r in global_row_number(one, "v").collect()] == [("x", 1)]
    empty = spark.createDataFrame([], "v string")
    assert global_row_number(empty, "v").count() == 0
