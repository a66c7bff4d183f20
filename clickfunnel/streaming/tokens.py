"""Token counts per event hour from a line stream, closed by an event-time watermark.

Each hour's counts are emitted once, when the watermark (the latest event time
seen minus the allowed lateness) passes the end of the hour; lines arriving
for an hour already closed are dropped by Spark's late-data handling. State is
kept only for the hours still open, so it stays bounded however long the
stream runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickfunnel.functions.times import as_instant, truncate_to_hour
from clickfunnel.streaming.ingest import parsed_events_with_quality

# App lines arrive up to three days after their events.
DEFAULT_LATENESS = "3 days"


def hourly_token_counts(lines: DataFrame, lateness: str = DEFAULT_LATENESS) -> DataFrame:
    """Streaming counts of (event hour, token), finalized by the watermark."""
    events = parsed_events_with_quality(lines).select(
        as_instant(F.col("event_ts")).alias("event_time"), truncate_to_hour(F.col("event_ts")).alias("hour_start"), "event"
    )
    return (
        events.withWatermark("event_time", lateness)
        .groupBy(F.window("event_time", "1 hour").alias("hour"), "hour_start", "event")
        .agg(F.count(F.lit(1)).alias("n"))
        .select("hour_start", "event", "n")
    )


def start_token_counts(
    lines: DataFrame, sink: str, checkpoint: str, lateness: str = DEFAULT_LATENESS, available_now: bool = False
) -> StreamingQuery:
    """Start appending closed hours' token counts to a Parquet folder."""
    writer = (
        hourly_token_counts(lines, lateness)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start(sink)


def late_rows_dropped(query: StreamingQuery) -> int:
    """Rows the query's watermark has dropped as too late, over the batches it reported."""
    total = 0
    for p in query.recentProgress:
        for op in p.get("stateOperators") or []:
            total += int(op.get("numRowsDroppedByWatermark", 0) or 0)
    return total
