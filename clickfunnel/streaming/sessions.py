"""Session rollups and per-day funnels kept current while log lines stream in.

Sessions are never closed by time: a late line revises its session whenever
it arrives. The rollup is Spark's stateful streaming aggregation keyed on
(user_id, session_id) in update mode, so each micro-batch reads and writes only
the state of the sessions it touches. Changed sessions are upserted into a
log-structured sink: every batch writes the new versions of its sessions into
its own ``batch_id=<n>`` folder (rewritten whole if the batch is replayed), and
the current table is each session's row from its highest batch. Every few
batches a snapshot of the current rows is written, so readers combine the
latest snapshot with the batches after it.

The per-day funnel needs each changed session's previous version as well, so the
same kind of aggregation keeps every event together with the time of its
micro-batch and gives the new and the previous path; the funnel depth of both is
computed with the batch expressions, and the differences are folded into a small
per-day counts table, one version per batch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickfunnel.functions import paths as pt
from clickfunnel.functions import steps as st
from clickfunnel.operators import sessions
from clickfunnel.operators.sessions import KEY, SESSION_COLUMNS
from clickfunnel.sources import storage
from clickfunnel.streaming.ingest import parsed_events_with_quality

BATCH_COLUMN = "batch_id"

def session_updates(lines: DataFrame) -> DataFrame:
    """Streaming aggregation: the full current row of every session a batch touches."""
    events = parsed_events_with_quality(lines)
    agg = events.groupBy(*KEY).agg(
        F.min("event_ts").alias("session_min_ts"),
        F.max("event_ts").alias("session_max_ts"),
        F.collect_list(pt.timed_event(F.col("event_ts"), F.col("event"))).alias("_timed"),
    )
    return agg.select(
        *KEY,
        F.to_date("session_min_ts").alias("event_dt"),
        "session_min_ts",
        "session_max_ts",
        pt.path_text(pt.sorted_events(F.col("_timed"))).alias("events"),
    )


BASE_FOLDER = "_base"
DEFAULT_COMPACT_EVERY = 20


def _batch_ids(spark: SparkSession, sink: str) -> list[int]:
    return sorted(int(n.split("=", 1)[1]) for n in storage.list_dirs(spark, sink) if n.startswith(f"{BATCH_COLUMN}="))


def _latest_base(spark: SparkSession, sink: str) -> int | None:
    base = f"{sink.rstrip('/')}/{BASE_FOLDER}"
    done = [
        int(n.split("=", 1)[1])
        for n in storage.list_dirs(spark, base)
        if n.startswith("upto=") and storage.path_exists(spark, f"{base}/{n}/_SUCCESS")
    ]
    return max(done) if done else None


def _versions(spark: SparkSession, sink: str, upto: int | None = None) -> DataFrame | None:
    """Session rows of the latest snapshot and of every batch after it (up to ``upto``)."""
    sink = sink.rstrip("/")
    base_id = _latest_base(spark, sink)
    parts = []
    if base_id is not None:
        parts.append(spark.read.parquet(f"{sink}/{BASE_FOLDER}/upto={base_id}").withColumn(BATCH_COLUMN, F.lit(base_id)))
    later = [b for b in _batch_ids(spark, sink) if (base_id is None or b > base_id) and (upto is None or b <= upto)]
    if later:
        batches = spark.read.parquet(sink).where(F.col(BATCH_COLUMN).isin(later))
        parts.append(batches.select(*SESSION_COLUMNS, F.col(BATCH_COLUMN).cast("int")))
    if not parts:
        return None
    out = parts[0].select(*SESSION_COLUMNS, F.col(BATCH_COLUMN).cast("int"))
    for p in parts[1:]:
        out = out.unionByName(p.select(*SESSION_COLUMNS, F.col(BATCH_COLUMN).cast("int")))
    return out


def compact_sessions(spark: SparkSession, sink: str, upto: int) -> None:
    """Write each session's latest row as of batch ``upto`` as a snapshot readers start from."""
    rows = _versions(spark, sink, upto)
    if rows is None:
        return
    current = sessions.latest_version(rows, BATCH_COLUMN).select(*SESSION_COLUMNS)
    current.write.mode("overwrite").parquet(f"{sink.rstrip('/')}/{BASE_FOLDER}/upto={int(upto)}")


def _write_batch(rows: DataFrame, sink: str, batch_id: int, compact_every: int) -> None:
    rows.write.mode("overwrite").parquet(f"{sink.rstrip('/')}/{BATCH_COLUMN}={int(batch_id)}")
    if compact_every and (batch_id + 1) % compact_every == 0:
        compact_sessions(rows.sparkSession, sink, batch_id)


def start_session_rollup(
    lines: DataFrame,
    sink: str,
    checkpoint: str,
    available_now: bool = False,
    compact_every: int = DEFAULT_COMPACT_EVERY,
) -> StreamingQuery:
    """Start maintaining session rows from a line stream, upserting into ``sink``.

    Every ``compact_every`` batches the current rows are written as a snapshot,
    so reading the sink never needs more than that many batch folders.
    """
    writer = (
        session_updates(lines)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda df, batch_id: _write_batch(df, sink, batch_id, compact_every))
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_current_sessions(spark: SparkSession, sink: str) -> DataFrame:
    """Each session's latest row from an upsert sink."""
    rows = _versions(spark, sink)
    if rows is None:
        raise FileNotFoundError(f"no session rows under {sink}")
    return sessions.latest_version(rows, BATCH_COLUMN).select(*SESSION_COLUMNS)


def session_changes(lines: DataFrame) -> DataFrame:
    """Streaming: per touched session, its new and previous (date, path).

    Each event is kept with the time of the micro-batch that brought it, so the previous version is made of the
    events of other batches. A replayed batch has the same time again, from the checkpoint.
    """
    batch_time = F.unix_micros(F.current_timestamp())
    events = parsed_events_with_quality(lines).withColumn("arrived", batch_time)
    kept = events.groupBy(*KEY).agg(F.collect_list(F.struct("event_ts", "event", "arrived")).alias("_kept"))
    kept = kept.withColumn("_old", F.filter("_kept", lambda x: x["arrived"] != batch_time))

    def version(name: str) -> tuple[Column, Column]:
        timed = F.transform(name, lambda x: pt.timed_event(x["event_ts"], x["event"]))
        day = F.to_date(F.array_min(F.transform(name, lambda x: x["event_ts"])))
        return day, F.when(F.size(name) > 0, pt.path_text(pt.sorted_events(timed)))

    (day, path), (prev_day, prev_path) = version("_kept"), version("_old")
    return kept.select(
        *KEY, day.alias("event_dt"), path.alias("events"), prev_day.alias("prev_event_dt"), prev_path.alias("prev_events")
    )


def _counts_columns(n_steps: int) -> list[str]:
    return ["total_events"] + [f"funnel_step{k}" for k in range(1, n_steps + 1)]


def funnel_deltas(changes: DataFrame, steps: Sequence[str]) -> DataFrame:
    """Per day, the change in session and step counts caused by a batch of session changes."""
    # Both versions come from one pass: reading the changes twice would update every session's state twice.
    new = F.struct(F.lit(1).alias("sign"), "event_dt", "events")
    old = F.struct(F.lit(-1).alias("sign"), F.col("prev_event_dt").alias("event_dt"), F.col("prev_events").alias("events"))
    versions = changes.select(F.inline(F.array(new, old))).where(F.col("events").isNotNull())
    versions = versions.select("event_dt", "sign", st.ordered_depth(F.col("events"), steps).alias("depth"))
    reached = [F.sum(F.when(F.col("depth") >= k, F.col("sign")).otherwise(0)) for k in range(len(steps) + 1)]
    names = _counts_columns(len(steps))
    return versions.groupBy("event_dt").agg(*[n.cast("bigint").alias(c) for n, c in zip(reached, names, strict=True)])


def _committed_versions(spark: SparkSession, sink: str) -> list[int]:
    out = []
    for name in storage.list_dirs(spark, sink):
        if name.startswith("v=") and storage.path_exists(spark, f"{sink}/{name}/_SUCCESS"):
            out.append(int(name[2:]))
    return sorted(out)


def _fold_counts(deltas: DataFrame, sink: str, batch_id: int, n_steps: int) -> None:
    spark = deltas.sparkSession
    cols = _counts_columns(n_steps)
    older = [v for v in _committed_versions(spark, sink) if v < batch_id]
    merged = deltas
    if older:
        merged = spark.read.parquet(f"{sink}/v={older[-1]}").unionByName(deltas)
    totals = merged.groupBy("event_dt").agg(*[F.sum(c).cast("bigint").alias(c) for c in cols])
    totals.coalesce(1).write.mode("overwrite").parquet(f"{sink}/v={int(batch_id)}")


def start_funnel_by_day(
    lines: DataFrame, steps: Sequence[str], sink: str, checkpoint: str, available_now: bool = False
) -> StreamingQuery:
    """Start keeping ordered-funnel counts per session start date in ``sink``."""
    steps = st.check_steps(steps)

    def per_batch(changes: DataFrame, batch_id: int) -> None:
        _fold_counts(funnel_deltas(changes, steps), sink, batch_id, len(steps))

    writer = (
        session_changes(lines)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(per_batch)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_funnel_by_day(spark: SparkSession, sink: str) -> DataFrame:
    """The latest committed per-day funnel counts; days without sessions are left out."""
    versions = _committed_versions(spark, sink)
    if not versions:
        raise FileNotFoundError(f"no committed funnel counts under {sink}")
    return spark.read.parquet(f"{sink}/v={versions[-1]}").where(F.col("total_events") > 0)
