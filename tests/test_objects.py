import json

from pyspark.sql import functions as F

from urbanlake.plans import archive, relay
from urbanlake.sources.objects import inventory_manifest, list_objects, read_objects

FILES = {
    "p/grad/01-03-2022/a.csv": b"time_date,x\n2022-03-01,1\n",
    "p/grad/01-03-2022/empty.csv": b"",
    "p/grad/01-03-2022/_h.csv": b"hidden",
    "p/grad/01-03-2022/a b.csv": "čšž".encode("utf-8"),
    "p/grad/02-03-2022/junk.csv": bytes([0xFF, 0xFE, 0x00, 0x81]),
    "p/grad2/01-03-2022/b.csv": b"other city",
    "s/velmora/21-03-2022/a.csv": b"21",
    "s/velmora/31-02-2022/a.csv": b"31",
    "s/velmora/25-notes.csv": b"notes",
    "s/velmora/20-03-2022/a.csv": b"20",
    "s/velmora/2022-03-21/a.csv": b"iso",
    "s/velmora/misc/a.csv": b"misc",
    "s/velmora/2_1-03-2022/a.csv": b"odd",
}


def _store(tmp_path):
    root = tmp_path / "store"
    for key, data in FILES.items():
        path = root / key
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(data)
    return str(root)


def test_listing_keeps_every_file_and_plain_prefixes(spark, tmp_path):
    root = _store(tmp_path)
    keys = {r.key: r.size for r in list_objects(spark, root, "p/grad").collect()}
    assert set(keys) == {k for k in FILES if k.startswith("p/grad")}
    assert keys["p/grad/01-03-2022/empty.csv"] == 0


def test_prefix_archive_copies_bytes_and_reports_failures(spark, tmp_path):
    root = _store(tmp_path)
    manifest = list_objects(spark, root, "p/grad").unionByName(
        spark.createDataFrame([("p/grad/gone.csv", 5), ("p/grad/01-03-2022/", 0)], "key string, size bigint")
    )
    dst = str(tmp_path / "dst")
    run = archive.archive_prefix(manifest, root, dst, "p/grad", "arch/grad", str(tmp_path / "res"))
    rows = {r.key: r for r in run.results.collect()}
    assert "p/grad/01-03-2022/" not in rows
    assert rows["p/grad/gone.csv"].ok is False and rows["p/grad/gone.csv"].error
    for key, data in FILES.items():
        if key.startswith("p/grad"):
            assert rows[key].ok and rows[key].error is None
            assert (tmp_path / "dst" / rows[key].dest_key).read_bytes() == data
    assert rows["p/grad2/01-03-2022/b.csv"].dest_key == "arch/grad2/01-03-2022/b.csv"
    summary = archive.archive_summary([run]).first()
    assert (summary.copied, summary.failed) == (6, 1)


def test_day_range_selection_and_folders(spark, tmp_path):
    root = _store(tmp_path)
    manifest = list_objects(spark, root, "s/").unionByName(
        spark.createDataFrame([("s/velmora/22-03-2022/", 0)], "key string, size bigint")
    )
    run = archive.archive_day_range(manifest, root, str(tmp_path / "d"), "s/velmora", "arch/", str(tmp_path / "r"))
    copied = {r.key: (r.day, r.ok) for r in run.results.collect()}
    assert copied == {"s/velmora/21-03-2022/a.csv": (21, True), "s/velmora/31-02-2022/a.csv": (31, True),
                      "s/velmora/25-notes.csv": (25, True)}
    folders = [r.date_folder for r in archive.folders_seen(manifest, "s/velmora").orderBy("rank").collect()]
    assert folders == sorted(["21-03-2022", "31-02-2022", "25-notes.csv", "20-03-2022", "2022-03-21", "misc",
                              "2_1-03-2022"])


def test_archive_refuses_destination_inside_source(spark, tmp_path):
    root = _store(tmp_path)
    manifest = list_objects(spark, root, "p/")
    try:
        archive.archive_prefix(manifest, root, root, "p/", "p/archive/", str(tmp_path / "r"))
        raise AssertionError("expected a refusal")
    except ValueError:
        pass


def _event(*keys):
    return json.dumps({"Records": [{"s3": {"bucket": {"name": "b"}, "object": {"key": k}}} for k in keys]})


def test_relay_collisions_and_errors(spark, tmp_path):
    root = tmp_path / "store"
    for key, data in {"a/x.csv": b"first", "b/x.csv": b"second", "c/y.csv": b"y"}.items():
        (root / key).parent.mkdir(parents=True, exist_ok=True)
        (root / key).write_bytes(data)
    events = spark.createDataFrame(
        [(1, _event("a/x.csv")), (2, _event("b/x.csv")), (3, _event("c/y.csv", "a/x.csv")),
         (4, "{}"), (5, _event("a/")), (6, _event("missing.csv")), (7, '{"Records": []}'), (8, "not json")],
        "seq bigint, event string",
    )
    out = tmp_path / "out"
    rows = {r.seq: r for r in relay.relay_files(events, str(root), str(out), str(tmp_path / "w")).collect()}
    assert (rows[1].status, rows[1].final, rows[2].final) == ("done", False, True)
    assert rows[3].dest_key == "processed/y.csv" and rows[3].final
    assert all(rows[s].status == "error" and rows[s].dest_key is None for s in (4, 5, 6, 7, 8))
    assert (out / "processed" / "x.csv").read_bytes() == b"second"
    assert sorted(p.name for p in (out / "processed").iterdir()) == ["x.csv", "y.csv"]


def test_relay_survives_objects_that_cannot_be_read(spark, tmp_path):
    root = tmp_path / "store"
    for key in ("a/x.csv", "b/x.csv"):
        (root / key).parent.mkdir(parents=True, exist_ok=True)
    (root / "a/x.csv").write_bytes(b"good")
    (root / "b/x.csv").symlink_to("/proc/self/mem")  # exists, but its first byte cannot be read
    events = spark.createDataFrame([(1, _event("a/x.csv")), (2, _event("b/x.csv"))], "seq bigint, event string")
    rows = relay.relay_files(events, str(root), str(tmp_path / "out"), str(tmp_path / "w")).collect()
    assert {(r.seq, r.status, r.final) for r in rows} == {(1, "done", True), (2, "error", False)}
    assert (tmp_path / "out/processed/x.csv").read_bytes() == b"good"


def test_relay_falls_back_when_a_copy_fails(spark, tmp_path):
    root = tmp_path / "store"
    (root / "a").mkdir(parents=True)
    (root / "a/x.csv").write_bytes(b"good")
    # Both objects could be opened, but the later one is gone when it is copied.
    seen = [(1, "a/x.csv", "processed/x.csv", "done"), (2, "b/x.csv", "processed/x.csv", "done")]
    rows = spark.createDataFrame(seen, "seq bigint, src_key string, dest_key string, status string")
    copied = relay.copy_winners(rows, str(root), str(tmp_path / "out"), str(tmp_path / "copies"))
    assert {(r.seq, r.dest_key, r.status) for r in copied.collect()} == {(1, "processed/x.csv", "done"), (2, None, "error")}
    assert (tmp_path / "out/processed/x.csv").read_bytes() == b"good"


def test_read_objects_whole_and_missing(spark, tmp_path):
    root = _store(tmp_path)
    refs = spark.createDataFrame([("p/grad/02-03-2022/junk.csv",), ("nope.csv",), ("../etc/passwd",)], "key string")
    got = {r.key: r for r in read_objects(refs, root).collect()}
    assert got["p/grad/02-03-2022/junk.csv"].content == FILES["p/grad/02-03-2022/junk.csv"]
    assert got["p/grad/02-03-2022/junk.csv"].size == 4
    assert got["nope.csv"].found is False and got["nope.csv"].content is None
    assert got["../etc/passwd"].found is False


def test_inventory_manifest_keeps_keys_as_stored(spark):
    inv = spark.createDataFrame(
        [("bronze/a%20b.csv", 3), ("bronze/", 0), ("Bronze/x.csv", 1), ("other/x", 2)], "object_key string, size bigint"
    )
    assert sorted(r.key for r in inventory_manifest(inv, "bronze/").collect()) == ["bronze/", "bronze/a%20b.csv"]
    assert inventory_manifest(inv).where(F.col("key") == "other/x").count() == 1


def test_compressed_suffixes_are_copied_as_bytes(spark, tmp_path):
    import gzip

    root = tmp_path / "store"
    root.mkdir()
    data = gzip.compress(b"time_date\n2022-04-01\n")
    (root / "a.csv.gz").write_bytes(data)
    (root / "b.csv.zst").write_bytes(b"not really zstd")
    plan = spark.createDataFrame([("a.csv.gz", "x/a.csv.gz"), ("b.csv.zst", "x/b.csv.zst")], "key string, dest_key string")
    from urbanlake.sinks.objects import copy_objects

    assert all(r.ok for r in copy_objects(plan, str(root), str(tmp_path / "d")).collect())
    assert (tmp_path / "d" / "x" / "a.csv.gz").read_bytes() == data
    assert (tmp_path / "d" / "x" / "b.csv.zst").read_bytes() == b"not really zstd"
    got = read_objects(spark.createDataFrame([("a.csv.gz",)], "key string"), str(root)).first()
    assert got.content == data


def test_listing_keeps_hidden_and_deep_files(spark, tmp_path):
    root = tmp_path / "store"
    files = ["f/a/.hidden.csv", "f/a/_meta.csv", "f/b/c/d/e/deep.csv", "f/top.csv", "g/other.csv"]
    for k in files:
        (root / k).parent.mkdir(parents=True, exist_ok=True)
        (root / k).write_bytes(b"x")
    got = sorted(r.key for r in list_objects(spark, str(root), "f/", parallelism=3).collect())
    assert got == sorted(k for k in files if k.startswith("f/"))
    everything = sorted(r.key for r in list_objects(spark, str(root)).collect())
    assert everything == sorted(files)


def test_result_tables_never_replace_an_existing_path(spark, tmp_path):
    import pytest

    from urbanlake.sinks.objects import run_once

    keep = tmp_path / "existing"
    keep.mkdir()
    (keep / "precious.txt").write_text("kept")
    df = spark.createDataFrame([(1,)], "x int")
    with pytest.raises(Exception):
        run_once(df, str(keep))
    assert (keep / "precious.txt").read_text() == "kept"
    assert run_once(df, str(tmp_path / "fresh")).count() == 1


def test_copies_refuse_keys_that_escape_the_root(spark, tmp_path):
    from urbanlake.sinks.objects import copy_objects

    root = tmp_path / "store"
    root.mkdir()
    (root / "a.csv").write_bytes(b"a")
    plan = spark.createDataFrame(
        [("a.csv", "../outside.csv"), ("a.csv", "/abs.csv"), ("a.csv", "ok/a.csv"), ("a.csv", "dir/")],
        "key string, dest_key string")
    got = {r.dest_key: (r.ok, r.error) for r in copy_objects(plan, str(root), str(tmp_path / "dst")).collect()}
    assert got["ok/a.csv"] == (True, None)
    assert all(not ok and err for k, (ok, err) in got.items() if k != "ok/a.csv")
    assert not (tmp_path / "outside.csv").exists()
