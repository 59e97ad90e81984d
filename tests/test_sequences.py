import random

from hypothesis import given, settings
from hypothesis import strategies as st

from urbanlake.operators.sequences import consecutive_pairs


def _brute(rows):
    out = set()
    by_key = {}
    for k, us in rows:
        if us is not None:
            by_key.setdefault(k, set()).add(us)
    for k, times in by_key.items():
        s = sorted(times)
        out.update((k, a, b) for a, b in zip(s, s[1:]))
    return out


def _pairs(spark, rows, bucket):
    df = spark.createDataFrame(rows, "k string, us bigint")
    return {(r.k, r.prev_us, r.us) for r in consecutive_pairs(df, "k", "us", bucket).collect()}


def test_hot_key_with_many_buckets(spark):
    rnd = random.Random(3)
    rows = [("hot", rnd.randrange(-10_000, 10_000)) for _ in range(3000)]
    rows += [("cold", rnd.randrange(0, 50)) for _ in range(20)] + [("cold", None), ("lone", 5)]
    assert _pairs(spark, rows, 97) == _brute(rows)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["a", "b"]), st.integers(-500, 500)), max_size=60),
       st.integers(1, 200))
def test_matches_brute_force(spark, rows, bucket):
    assert _pairs(spark, rows, bucket) == _brute(rows)


def test_gap_and_session_reports_do_not_depend_on_bucket_width(spark, sf001):
    from urbanlake.plans import sensors

    def rows(df):
        return sorted(tuple(r) for r in df.collect())

    assert rows(sensors.sensor_reading_gaps(spark, sf001)) == rows(
        sensors.sensor_reading_gaps(spark, sf001, bucket_micros=600_000_000))
    assert rows(sensors.sensor_sessions(spark, sf001)) == rows(
        sensors.sensor_sessions(spark, sf001, bucket_micros=86_400_000_000))
