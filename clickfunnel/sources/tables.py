"""Readers for the stored clickstream tables of one dataset folder.

A dataset folder holds one Parquet file or folder per table: ``log_lines``,
``click_events``, ``session_paths``, ``timed_paths`` and ``funnel_requests``.
Readers return lazy DataFrames, so filters and column choices of the callers
reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def log_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw log lines: ``file_name``, ``line_no``, ``value``."""
    return table(spark, folder, "log_lines")


def click_events(spark: SparkSession, folder: str) -> DataFrame:
    """Event table from earlier ingests."""
    return table(spark, folder, "click_events")


def session_paths(spark: SparkSession, folder: str, run_id: int | None = None) -> DataFrame:
    """Stored plain session rollups of every run, or of one run."""
    df = table(spark, folder, "session_paths")
    return df if run_id is None else df.where(F.col("run_id") == F.lit(int(run_id)))


def timed_paths(spark: SparkSession, folder: str, run_id: int | None = None) -> DataFrame:
    """Stored timed session rollups of every run, or of one run."""
    df = table(spark, folder, "timed_paths")
    return df if run_id is None else df.where(F.col("run_id") == F.lit(int(run_id)))


def funnel_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Submitted funnel job requests."""
    return table(spark, folder, "funnel_requests")
