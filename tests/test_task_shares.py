"""Reports over the sensor feed deal its rows to more tasks as it grows."""

import pytest

from urbanlake.plans import sensors


@pytest.mark.parametrize(
    "report", [sensors.sensor_reading_gaps, sensors.sensor_sessions, sensors.deduplicated_sensor_readings]
)
def test_tasks_grow_with_the_rows(spark, tmp_path, monkeypatch, report):
    monkeypatch.setattr(sensors, "TASK_ROWS", 10)
    hours = "cast(1648771203930224648 + id div 2 * 25200000000000 as string) as time_nano"
    rows = spark.range(997).selectExpr(
        hours, "'s1' as sensor_id", "'V' as city", "'pm10' as metric", "1.5D as value", "50 as battery_pct",
        "'1.0' as firmware", "'v/01-04-2022/a.csv' as source_file",
    )
    rows.write.parquet(str(tmp_path / "sensor_readings.parquet"))
    found = report(spark, str(tmp_path))
    assert ", 100), REPARTITION_BY_NUM" in found._jdf.queryExecution().executedPlan().toString()
    # 499 times, seven hours apart, most of them twice
    expected = {sensors.sensor_reading_gaps: 498, sensors.sensor_sessions: 1, sensors.deduplicated_sensor_readings: 499}
    assert found.count() == expected[report]
