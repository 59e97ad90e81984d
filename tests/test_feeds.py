import datetime as dt

import pytest

from urbanlake.plans.feeds import partition_sensor_feed, partition_text_feed, read_curated

HEADER = "time_date,city,station,temperature_c,humidity_pct,wind_speed_ms,pressure_hpa,conditions"


def _tree(tmp_path, files):
    root = tmp_path / "feed"
    for rel, lines in files.items():
        p = root / rel
        p.parent.mkdir(parents=True, exist_ok=True)
        p.write_text("\n".join(lines) + "\n", encoding="utf-8")
    return str(root)


WEATHER = {
    "velmora/01-04-2022/a.csv": [
        HEADER,
        "2022-04-01 02:31:00,Velmora,st-1,10.5,50,3,1000,clear",
        "2022-4-1,Velmora,st-1,-999,,3,1000,\"rain, light\"",
        "2022-04-01T23:30:00-05:00,Velmora,st-2,1,2,3,4,",
        "01-04-2022 10:00,Velmora,st-1,1,2,3,4,x",
        "n/a,Velmora,st-1,1,2,3,4,x",
        ",Velmora,st-1,1,2,3,4,x",
    ],
    "velmora/02-04-2022/b.csv": [HEADER, "2022-04-02 00:00:01,Velmora,st-1,1,2,3,4,x",
                                 "2022-02-30 10:15:00,Velmora,st-1,1,2,3,4,x"],
}


def test_sensor_partition_examples(spark, tmp_path):
    header = "time_nano,sensor_id,city,metric,value,battery_pct,firmware"
    src = _tree(tmp_path, {"v/01-04-2022/s.csv": [
        header,
        "1648771203930224648,snr-1,V,noise_db,1.5,50,1.0",
        "1648771199999999999,snr-1,V,noise_db,,,",
        "-1,snr-2,V,pm10,-999,0,",
        "abc,snr-2,V,pm10,1,1,x",
        ",snr-2,V,pm10,1,1,x",
        " 1648771203930,snr-3,V,pm10,1,1,x",
    ]})
    target = str(tmp_path / "s")
    run = partition_sensor_feed(spark, src, target)
    assert (run.rows_in, run.rows_dated) == (6, 4)
    got = {r.time_nano: (r.timestamp, r.date) for r in read_curated(spark, target).collect()}
    assert got["1648771203930224648"] == (dt.datetime(2022, 4, 1, 0, 0, 3, 930224), dt.date(2022, 4, 1))
    assert got["1648771199999999999"][1] == dt.date(2022, 3, 31)
    assert got["-1"] == (dt.datetime(1969, 12, 31, 23, 59, 59, 999999), dt.date(1969, 12, 31))
    assert got[" 1648771203930"][1] == dt.date(1970, 1, 1)


def test_inferred_schema_path(spark, tmp_path):
    src = _tree(tmp_path, WEATHER)
    target = str(tmp_path / "inferred")
    run = partition_text_feed(spark, src, target)
    assert (run.rows_in, run.rows_dated) == (8, 4)
    assert dict(read_curated(spark, target).dtypes)["temperature_c"] == "double"


def test_cli_trims_paths_and_reports(spark, tmp_path, capsys):
    from urbanlake.cli import main

    src = _tree(tmp_path, WEATHER)
    report = main(["weather", "--source", f"  {src}  ", "--target", f" {tmp_path / 'cli'} ", "--mode", "dynamic"])
    assert report == {"feed": "weather", "rows_in": 8, "rows_dated": 4, "rows_dropped": 4}
    assert read_curated(spark, str(tmp_path / "cli")).count() == 4


def test_cli_streams_sensor_files(spark, tmp_path):
    from urbanlake.cli import main

    header = "time_nano,sensor_id,city,metric,value,battery_pct,firmware"
    p = tmp_path / "landing" / "v" / "01-04-2022" / "a.csv"
    p.parent.mkdir(parents=True)
    p.write_text(header + "\n1648771203930224648,s1,V,pm10,1.5,50,1.0\nabc,s1,V,pm10,1,1,x\n")
    args = ["stream-sensor", "--landing", str(tmp_path / "landing"), "--target", str(tmp_path / "out"),
            "--checkpoint", str(tmp_path / "chk")]
    report = main(args)
    assert report["rows"] == 2
    assert read_curated(spark, str(tmp_path / "out")).count() == 1
    assert main(args)["rows"] == 0


def test_unknown_write_mode_is_rejected(spark, tmp_path):
    from urbanlake.sinks.parquet import write_by_date

    df = spark.createDataFrame([(dt.date(2022, 4, 1), 1)], "date date, x int")
    with pytest.raises(ValueError):
        write_by_date(df, str(tmp_path / "t"), mode="merge")
