"""Every file of a written timed run is sorted by start, then path text, then user and session."""

from __future__ import annotations

import glob
import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from clickfunnel.functions.paths import encode_timed_path
from clickfunnel.operators import sessions
from clickfunnel.plans.common import good_log_events
from clickfunnel.sources import storage, tables


def test_each_date_file_is_sorted(spark, small, tmp_path):
    timed = sessions.rollup_timed_sessions(good_log_events(spark, small))
    root = str(tmp_path / "runs")
    run_id = storage.write_run(sessions.sort_for_write(timed, num_partitions=5), root, keep_layout=True)
    files = glob.glob(os.path.join(root, str(run_id), "event_dt=*", "*.parquet"))
    assert len(files) > 20
    back = storage.read_run(spark, root, run_id)
    texts = {
        (r.user_id, r.session_id): r.t
        for r in back.select("user_id", "session_id", encode_timed_path(F.col("events")).alias("t")).collect()
    }
    for path in files:
        t = pq.read_table(path, columns=["user_id", "session_id", "session_min_ts"]).to_pylist()
        keys = [(r["session_min_ts"], texts[(r["user_id"], r["session_id"])], r["user_id"], r["session_id"]) for r in t]
        assert keys == sorted(keys), path


def test_stored_text_sessions_written_in_position_order(spark, small, tmp_path):
    rows = tables.timed_paths(spark, small, 1713236400000).dropDuplicates(["user_id", "session_id"])
    root = str(tmp_path / "sorted")
    run_id = storage.write_run(sessions.sort_for_write(rows.select(*sessions.SESSION_COLUMNS), num_partitions=4), root, keep_layout=True)
    for path in glob.glob(os.path.join(root, str(run_id), "event_dt=*", "*.parquet")):
        t = pq.read_table(path, columns=["session_min_ts", "events", "user_id", "session_id"]).to_pylist()
        keys = [(r["session_min_ts"], r["events"], r["user_id"], r["session_id"]) for r in t]
        assert keys == sorted(keys), path
