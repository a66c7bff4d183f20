"""Batch request runs, frequent sequences, transitions and approximate reports against brute force."""

from __future__ import annotations

import bisect
import math

from pyspark.sql import functions as F

from clickfunnel.operators import reports, sessions
from clickfunnel.plans import rollup_jobs
from clickfunnel.plans.common import ORDERED_RUN, run_sessions
from clickfunnel.sources import tables


def brute_force_sequences(paths: list[str], share: float):
    """Support of every 1-3 token sequence, by leftmost matching over each session's token positions."""
    n = len(paths)
    need = max(1, math.ceil(share * n))
    support = {}
    for p in paths:
        toks = p.split(",")
        pos = {}
        for i, t in enumerate(toks):
            pos.setdefault(t, []).append(i)

        def after(t, i):
            j = bisect.bisect_right(pos[t], i)
            return pos[t][j] if j < len(pos[t]) else None

        distinct = list(pos)
        for a in distinct:
            support[(a,)] = support.get((a,), 0) + 1
            for b in distinct:
                pb = after(b, pos[a][0])
                if pb is None:
                    continue
                support[(a, b)] = support.get((a, b), 0) + 1
                for c in distinct:
                    if after(c, pb) is not None:
                        support[(a, b, c)] = support.get((a, b, c), 0) + 1
    return {s: c for s, c in support.items() if c >= need}


def test_frequent_sequences_match_brute_force(spark, tiny):
    rows = run_sessions(spark, tiny, ORDERED_RUN)
    got = {tuple(r.steps): r.sessions for r in reports.frequent_sequences(rows, 0.05).collect()}
    want = brute_force_sequences([r.events for r in rows.collect()], 0.05)
    assert got == want


def test_frequent_sequences_repeated_tokens(spark):
    # Made-up paths: a repeated token must occur that often to count.
    paths = ["a,b,a", "a,b", "b,a,a", "a"]
    df = spark.createDataFrame([(f"u{i}", "s", p) for i, p in enumerate(paths)], "user_id string, session_id string, events string")
    got = {tuple(r.steps): r.sessions for r in reports.frequent_sequences(df, 0.25).collect()}
    assert got == brute_force_sequences(paths, 0.25)


def test_transitions_cross_slice_borders(spark, small):
    events = sessions.facts_as_events(tables.click_events(spark, small))
    fine = {(r.from_token, r.to_token): r.n for r in reports.token_transitions(events, slice_seconds=1).collect()}
    coarse = {(r.from_token, r.to_token): r.n for r in reports.token_transitions(events, slice_seconds=10**9).collect()}
    assert fine == coarse
    total = sum(fine.values())
    per_session = events.groupBy("user_id", "session_id").count().agg(F.sum(F.col("count") - 1)).first()[0]
    assert total == per_session


def test_upserting_runs_in_order_equals_latest_version(spark, small):
    folded = rollup_jobs.latest_run_sessions(spark, small)
    one_pass = sessions.latest_version(tables.session_paths(spark, small))
    assert sorted(map(tuple, folded.collect())) == sorted(map(tuple, one_pass.select(*folded.columns).collect()))


def test_merged_sessions_hold_every_run_piece(spark, small):
    merged = rollup_jobs.merge_split_sessions(spark, small)
    assert merged.where(F.size("events") == 0).count() == 0
    assert merged.select("user_id", "session_id").distinct().count() == merged.count()
