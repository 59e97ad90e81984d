"""Streams that load a backlog of many small CSV files. All readings are made up for the test."""

import pytest

from urbanlake.plans.feeds import read_curated
from urbanlake.streaming import jobs

HEADER = "time_nano,sensor_id,city,metric,value,battery_pct,firmware\n"


def _land(folder, names):
    for name in names:
        path = folder / f"v/01-04-2022/{name}.csv"
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(HEADER + f"1648771203930224648,{name},V,pm10,1.5,50,\nabc,{name},V,pm10,1,1,x\n")


def _sensors(rows):
    return sorted(r.sensor_id for r in rows.collect())


def test_a_backlog_of_small_files_is_one_batch_and_a_restart_adds_only_new_files(spark, tmp_path):
    landing, target, chk = tmp_path / "landing", str(tmp_path / "out"), tmp_path / "chk"
    for names in (["a", "b", "c", "d", "e", "f", "g", "h", "i"], ["j"], []):
        _land(landing, names)
        query = jobs.stream_sensor_feed(
            spark, str(landing), target, str(chk), max_files_per_trigger=8, gathered=str(tmp_path / "gathered")
        )
        query.awaitTermination()
    assert _sensors(read_curated(spark, target)) == list("abcdefghij")
    assert len([f for f in (chk / "commits").iterdir() if f.name.isdigit()]) == 2


def test_files_that_go_on_arriving_are_not_gathered(spark, tmp_path):
    with pytest.raises(ValueError, match="available_now"):
        jobs.stream_sensor_feed(
            spark, str(tmp_path), str(tmp_path / "out"), str(tmp_path / "chk"), available_now=False, gathered="x"
        )
