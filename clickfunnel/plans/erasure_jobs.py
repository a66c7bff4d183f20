"""Erasing users from everything that is stored about them."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickfunnel.plans.common import out_dir, sql_text
from clickfunnel.sources import storage, tables

MONITORING_USER = "f0c1a5e2d9b84e7a"


def erase_users(spark: SparkSession, root: str, users: DataFrame) -> DataFrame:
    """Erase the users of ``users`` (``user_id``) from the stores under ``root``: ``click_events``, and every run of the two rollups.

    Returns ``store``, ``event_dt``, ``removed`` and ``kept`` for each partition that held one of them. All other partitions keep their files.
    """
    stores = ["click_events"]
    stores += [f"{kind}/{run}" for kind in ("session_paths", "timed_paths") for run in storage.list_dirs(spark, f"{root}/{kind}")]
    parts = [
        storage.remove_rows(spark, f"{root}/{store}", users, "user_id").select(F.lit(store).alias("store"), F.col("event_dt").cast("date"), "removed", "kept")
        for store in stores
    ]
    return reduce(DataFrame.union, parts)


def purge_users(spark: SparkSession, folder: str, users: Sequence[str] = (MONITORING_USER,), root: str | None = None) -> DataFrame:
    """Store the event table and all rollup runs, then erase ``users`` from them and report what was removed."""
    base = out_dir(spark, "stores", root)
    storage.write_partitioned(tables.click_events(spark, folder), f"{base}/click_events")
    storage.write_runs(tables.session_paths(spark, folder), f"{base}/session_paths")
    storage.write_runs(tables.timed_paths(spark, folder), f"{base}/timed_paths")
    return erase_users(spark, base, spark.createDataFrame([(x,) for x in users], "user_id string"))


PURGED_PARTITIONS_SQL = f"""
WITH stored AS (
  SELECT 'click_events' AS store, event_dt, user_id FROM click_events
  UNION ALL SELECT 'session_paths/' || run_id, event_dt, user_id FROM session_paths
  UNION ALL SELECT 'timed_paths/' || run_id, event_dt, user_id FROM timed_paths)
SELECT store, event_dt, count(*) FILTER (user_id = {sql_text(MONITORING_USER)}) AS removed,
  count(*) FILTER (user_id IS DISTINCT FROM {sql_text(MONITORING_USER)}) AS kept
FROM stored GROUP BY store, event_dt HAVING removed > 0
"""
