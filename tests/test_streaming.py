"""Streams over files written by the test: restarts neither lose nor repeat rows."""

from __future__ import annotations

import gzip
import time

from builders import FUNNEL, GOLDEN, golden_lines, log_line
from clickfunnel.operators import funnel, ingest, sessions
from clickfunnel.sources import logs
from clickfunnel.streaming import ingest as stream_ingest
from clickfunnel.streaming import sessions as stream_sessions
from clickfunnel.streaming import tokens as stream_tokens
from clickfunnel.streaming.sources import log_line_stream


def write_golden_files(root, with_bad: bool = True) -> list[str]:
    """One made-up log file per golden session, plus a file of bad lines."""
    names = []
    for i, (session, user, events, _, _) in enumerate(GOLDEN):
        name = root / "raw" / "2016-11-19" / "web" / f"f{i:02d}.log.gz"
        name.parent.mkdir(parents=True, exist_ok=True)
        lines = [log_line(user, t if len(t) > 8 else f"2016-11-19 {t}", tok, session) for tok, t in events]
        with gzip.open(name, "wb") as fh:
            fh.write("".join(line + "\n" for line in lines).encode())
        names.append(str(name))
    if with_bad:
        with gzip.open(root / "raw" / "2016-11-19" / "web" / "bad.log.gz", "wb") as fh:
            fh.write(b"#collector header\n\nshort|line\n")
    return names


def wait_batches(q, n, timeout=60):
    deadline = time.time() + timeout
    while q.isActive and time.time() < deadline:
        if len([p for p in q.recentProgress if p.get("numInputRows", 0) > 0]) >= n:
            return
        time.sleep(0.2)


def test_ingest_stream_restarts_exactly_once(spark, tmp_path):
    write_golden_files(tmp_path / "landing")
    table, ckpt = str(tmp_path / "events"), str(tmp_path / "ckpt")
    q = stream_ingest.start_event_ingest(log_line_stream(spark, str(tmp_path / "landing"), max_files_per_trigger=3), table, ckpt)
    wait_batches(q, 2)
    q.stop()
    seen = stream_ingest.batch_quality(q)
    assert seen and all(b["lines"] > 0 for b in seen)
    # A re-delivered file adds nothing.
    write_golden_files(tmp_path / "landing", with_bad=False)
    q = stream_ingest.start_event_ingest(log_line_stream(spark, str(tmp_path / "landing")), table, ckpt, available_now=True)
    q.awaitTermination()
    quality = stream_ingest.batch_quality(q)
    got = stream_ingest.read_event_table(spark, table)
    assert got.count() == sum(len(e) for _, _, e, _, _ in GOLDEN)
    assert all(b["bad_lines"] <= b["lines"] for b in quality)


def test_session_and_funnel_streams_match_batch(spark, tmp_path):
    write_golden_files(tmp_path / "landing")
    landing = str(tmp_path / "landing")
    sink, ckpt = str(tmp_path / "sessions"), str(tmp_path / "ckpt")
    q = stream_sessions.start_session_rollup(
        log_line_stream(spark, landing, max_files_per_trigger=2), sink, ckpt, available_now=True, compact_every=3
    )
    q.awaitTermination()
    assert (tmp_path / "sessions" / "_base").exists()
    current = stream_sessions.read_current_sessions(spark, sink)
    batch = sessions.rollup_sessions(ingest.good_events(golden_lines(spark)))
    assert sorted(map(tuple, current.collect())) == sorted(map(tuple, batch.select(*current.columns).collect()))

    fsink, fckpt = str(tmp_path / "funnel"), str(tmp_path / "fckpt")
    q = stream_sessions.start_funnel_by_day(log_line_stream(spark, landing, max_files_per_trigger=2), FUNNEL, fsink, fckpt)
    wait_batches(q, 2)
    q.stop()
    q = stream_sessions.start_funnel_by_day(log_line_stream(spark, landing, max_files_per_trigger=2), FUNNEL, fsink, fckpt, available_now=True)
    q.awaitTermination()
    by_day = {str(r.event_dt): tuple(r)[1:] for r in stream_sessions.read_funnel_by_day(spark, fsink).collect()}
    rows = funnel.with_ordered_depth(batch.select("event_dt", "events"), FUNNEL)
    want = {str(r.event_dt): tuple(r)[1:] for r in funnel.funnel_by_day(rows, len(FUNNEL)).collect()}
    assert by_day == want


def test_token_counts_close_hours_and_count_late_rows(spark, tmp_path):
    # Made-up lines: the second file arrives after the watermark has passed its hour.
    root = tmp_path / "landing" / "raw" / "d" / "h"
    root.mkdir(parents=True)
    early = [log_line("u1", f"2016-11-19 {h:02d}:10:00", "shop:view:product", "s1") for h in range(0, 12)]
    with gzip.open(root / "a.log.gz", "wb") as fh:
        fh.write("".join(line + "\n" for line in early).encode())
    q = stream_tokens.start_token_counts(
        log_line_stream(spark, str(tmp_path / "landing")), str(tmp_path / "out"), str(tmp_path / "ckpt"), lateness="1 hour"
    )
    q.processAllAvailable()
    late = [log_line("u2", "2016-11-19 01:20:00", "shop:view:product", "s2")]
    with gzip.open(root / "b.log.gz", "wb") as fh:
        fh.write("".join(line + "\n" for line in late).encode())
    q.processAllAvailable()
    q.stop()
    rows = {(str(r.hour_start), r.n) for r in spark.read.parquet(str(tmp_path / "out")).collect()}
    assert ("2016-11-19 01:00:00", 1) in rows
    assert all(n == 1 for _, n in rows)
    assert stream_tokens.late_rows_dropped(q) == 1


def test_funnel_stream_updates_each_session_once(spark, tmp_path):
    write_golden_files(tmp_path / "landing", with_bad=False)
    lines = log_line_stream(spark, str(tmp_path / "landing"))
    q = stream_sessions.start_funnel_by_day(lines, FUNNEL, str(tmp_path / "funnel"), str(tmp_path / "ckpt"), available_now=True)
    q.awaitTermination()
    updated = sum(op["numRowsUpdated"] for p in q.recentProgress for op in p["stateOperators"])
    assert updated == len({(session, user) for session, user, _, _, _ in GOLDEN})


def test_many_files_are_listed_in_few_tasks(spark, tmp_path):
    write_golden_files(tmp_path / "landing")
    setting = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    for read in (log_line_stream, logs.read_logs):
        spark.conf.unset(setting)
        read(spark, str(tmp_path / "landing"), "raw/*/*/*")
        assert int(spark.conf.get(setting)) <= 4 * spark.sparkContext.defaultParallelism
