"""Jobs that start from log files or stored runs and hand on nothing but run ids."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from clickfunnel.functions.steps import DEFAULT_MAX_GAP_MINUTES
from clickfunnel.operators import funnel, ingest, sessions
from clickfunnel.sources import logs, storage


def roll_up_files(spark: SparkSession, logs_root: str, pattern: str, runs_root: str, timed: bool = False) -> int:
    """Sessions of the log files matching ``pattern``, stored as a new run; returns its id.

    A ``timed`` run keeps every event's time and is sorted by session start.
    """
    events = ingest.good_events(logs.read_logs(spark, logs_root, pattern, line_numbers=False))
    if timed:
        return storage.write_run(sessions.sort_for_write(sessions.rollup_timed_sessions(events)), runs_root, keep_layout=True)
    return storage.write_run(sessions.rollup_sessions(events), runs_root)


def funnel_of_run(
    spark: SparkSession,
    runs_root: str,
    run_id: int,
    steps: Sequence[str],
    start: str,
    end: str,
    report_root: str,
    timed: bool = False,
    max_gap_minutes: int = DEFAULT_MAX_GAP_MINUTES,
) -> DataFrame:
    """Funnel over one stored run, written as a headerless CSV line under ``report_root`` and read back."""
    stored = storage.read_run(spark, runs_root, run_id)
    if timed:
        result = funnel.timed_funnel(stored, steps, start, end, max_gap_minutes)
    else:
        result = funnel.ordered_funnel(stored, steps, start, end)
    path = storage.run_path(report_root, storage.new_run_id(spark, report_root))
    storage.write_csv_report(result, path)
    return spark.read.schema(result.schema).csv(path)
