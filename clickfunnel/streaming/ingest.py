"""Continuous and incremental ingest of log files into the event table.

The stream parses each micro-batch of new files with the batch ingest's
expressions, counts the lines it skips as an observed metric of every batch,
and appends the good rows to a Parquet table partitioned by ``event_dt``. The
file sink commits each batch in its metadata log, and readers of the table see
only committed batches, so a restart neither loses nor repeats rows. Run with
``available_now=True`` the same query is an incremental batch job: it loads the
files that arrived since the last run and stops.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickfunnel.operators import ingest

QUALITY_METRICS = "ingest_quality"


def parsed_events_with_quality(lines: DataFrame) -> DataFrame:
    """Good event rows of a line stream, observing per-batch line and bad-line counts."""
    parsed = ingest.parse_lines(lines).observe(
        QUALITY_METRICS,
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("reason").isNotNull(), F.lit(1))).alias("bad_lines"),
    )
    return parsed.where(F.col("reason").isNull()).select(*ingest.EVENT_COLUMNS)


def start_event_ingest(
    lines: DataFrame,
    table_path: str,
    checkpoint: str,
    available_now: bool = False,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start appending the good events of a line stream to ``table_path``."""
    writer = (
        parsed_events_with_quality(lines)
        .writeStream.format("parquet")
        .partitionBy("event_dt")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start(table_path)


def batch_quality(query: StreamingQuery) -> list[dict]:
    """Line and bad-line counts of the batches the query has reported so far."""
    out = []
    for p in query.recentProgress:
        m = (p.get("observedMetrics") or {}).get(QUALITY_METRICS)
        if m is not None:
            out.append({"batch_id": p["batchId"], "lines": m["lines"], "bad_lines": m["bad_lines"]})
    return out


def read_event_table(spark: SparkSession, table_path: str) -> DataFrame:
    """Committed rows of a stream-written event table."""
    return spark.read.parquet(table_path).select(
        F.col("event_dt").cast("date").alias("event_dt"), "session_id", "user_id", "event_ts", "event"
    )
