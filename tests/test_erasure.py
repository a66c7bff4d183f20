"""Erasing users rewrites only the partitions that hold them."""

from __future__ import annotations

import os

import pytest
from conftest import DATA_ROOT, as_multiset, duck

from clickfunnel.plans import erasure_jobs as jobs
from clickfunnel.sources import storage, tables


def files(root):
    found = {}
    for folder, _, names in os.walk(root):
        for name in names:
            if name.endswith(".parquet"):
                path = os.path.join(folder, name)
                found[path] = os.stat(path).st_mtime_ns
    return found


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_purge_matches_reference_sql_and_is_idempotent(spark, tmp_path, scale):
    folder = os.path.join(DATA_ROOT, scale)
    if not os.path.isdir(folder):
        pytest.skip("no such table copy")
    root = str(tmp_path / "stores")
    df = jobs.purge_users(spark, folder, root=root)
    rel = duck(folder).sql(jobs.PURGED_PARTITIONS_SQL)
    assert df.columns == rel.columns
    assert as_multiset(df.collect()) == as_multiset(rel.fetchall())
    again = jobs.erase_users(spark, root, spark.createDataFrame([(jobs.MONITORING_USER,)], "user_id string"))
    assert again.collect() == []
    kept = storage.read_table(spark, f"{root}/click_events").select("event", "session_id", "user_id", "event_ts")
    want = tables.click_events(spark, folder).where(f"user_id <> '{jobs.MONITORING_USER}'").select(*kept.columns)
    assert as_multiset(kept.collect()) == as_multiset(want.collect())


def test_other_partitions_keep_their_files(spark, tmp_path):
    rows = [("a", "2024-03-01"), ("b", "2024-03-01"), ("a", "2024-03-02"), ("b", "2024-03-03"), ("b", "2024-03-03"), ("a", None), (None, "2024-03-01")]
    path = str(tmp_path / "table")
    storage.write_partitioned(spark.createDataFrame(rows, "user_id string, event_dt string").selectExpr("user_id", "cast(event_dt as date) event_dt"), path)
    before = files(path)
    got = storage.remove_rows(spark, path, spark.createDataFrame([("a",), ("a",), (None,)], "user_id string"), "user_id")
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(
        ["(datetime.date(2024, 3, 1), 1, 2)", "(datetime.date(2024, 3, 2), 1, 0)", "(None, 1, 0)"])
    after = files(path)
    untouched = {k for k in before if "event_dt=2024-03-03" in k}
    assert untouched and untouched == {k for k in before if after.get(k) == before[k]}
    left = [tuple(x) for x in storage.read_table(spark, path).select("user_id", "event_dt").collect()]
    assert sorted(str(x[0]) for x in left) == ["None", "b", "b", "b"]


def test_runs_are_stored_in_one_pass_and_never_replaced(spark, tmp_path, tiny):
    root = str(tmp_path / "runs")
    runs = tables.session_paths(spark, tiny)
    ids = storage.write_runs(runs, root)
    assert ids == sorted(r.run_id for r in runs.select("run_id").distinct().collect())
    before = files(root)
    for run_id in ids:
        assert storage.read_run(spark, root, run_id).count() == runs.where(f"run_id = {run_id}").count()
    with pytest.raises(FileExistsError):
        storage.write_runs(runs, root)
    assert files(root) == before and storage.list_dirs(spark, str(tmp_path)) == ["runs"]
