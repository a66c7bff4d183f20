"""Streaming source of raw log lines from files landing in a folder.

Spark's file stream source records every file path it has processed in the
query checkpoint, so a file name is read once even when it is delivered
again, and a restarted query resumes from the first unprocessed file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickfunnel.sources.logs import _root_path, _root_uri, list_in_few_tasks, relative_file_name

# Files are remembered for this long, so late re-deliveries are still recognized.
MAX_FILE_AGE = "36500d"


def log_line_stream(
    spark: SparkSession, root: str, pattern: str = "raw/*/*/*", max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream of ``file_name`` (relative to ``root``) and ``value``, one row per line."""
    base = _root_uri(spark, root)
    list_in_few_tasks(spark)
    reader = spark.readStream.format("text").option("lineSep", "\n").option("maxFileAge", MAX_FILE_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    lines = reader.load(base + pattern)
    return lines.select(
        relative_file_name(F.col("_metadata.file_path"), _root_path(spark, root)).alias("file_name"), F.col("value")
    )
