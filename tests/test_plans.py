"""Physical plan shape: pruned scans, shuffles only where the job needs them, no Python evaluation."""

from __future__ import annotations

import contextlib
import io

from clickfunnel.operators import funnel, ingest, sessions
from clickfunnel.plans import funnel_jobs
from clickfunnel.plans.common import SHOP_FUNNEL
from clickfunnel.sources import storage, tables


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="simple")
    return buf.getvalue()


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas")


def test_ordered_funnel_is_one_pruned_scan_and_one_global_aggregate(spark, small):
    rows = funnel_jobs._stored_run(spark, small, "session_paths", 1713146400000)
    plan = plan_text(funnel.ordered_funnel(rows, SHOP_FUNNEL, "2024-04-01", "2024-04-14"))
    assert "PushedFilters" in plan and "run_id" in plan and "event_dt" in plan
    assert plan.count("Exchange SinglePartition") == 1
    assert "Exchange hashpartitioning" not in plan
    assert not any(n in plan for n in PYTHON_NODES)
    assert "ReadSchema: struct<run_id:bigint,event_dt:date,events:string>" in plan


def test_timed_funnel_has_no_python(spark, small):
    rows = funnel_jobs._stored_run(spark, small, "timed_paths", 1713236400000)
    plan = plan_text(funnel.timed_funnel(rows, SHOP_FUNNEL, "2024-04-01", "2024-04-14"))
    assert plan.count("Exchange") == 1 and not any(n in plan for n in PYTHON_NODES)


def test_ingest_parse_has_no_shuffle(spark, small):
    plan = plan_text(ingest.good_events(tables.log_lines(spark, small)))
    assert "Exchange" not in plan and not any(n in plan for n in PYTHON_NODES)


def test_rollup_shuffles_once_on_the_session_key(spark, small):
    plan = plan_text(sessions.rollup_sessions(ingest.good_events(tables.log_lines(spark, small))))
    assert plan.count("Exchange hashpartitioning(user_id") == 1
    assert plan.count("Exchange") == 1
    assert "ObjectHashAggregate" in plan or "SortAggregate" in plan


def test_bounds_are_combinable(spark, small):
    plan = plan_text(sessions.session_bounds(ingest.good_events(tables.log_lines(spark, small))))
    assert plan.count("HashAggregate") >= 2 and plan.count("Exchange") == 1


def test_funnel_over_a_written_run_prunes_date_partitions(spark, small, tmp_path):
    rows = sessions.rollup_sessions(ingest.good_events(tables.log_lines(spark, small)))
    run_id = storage.write_run(rows, str(tmp_path / "runs"))
    stored = storage.read_run(spark, str(tmp_path / "runs"), run_id)
    plan = plan_text(funnel.ordered_funnel(stored, SHOP_FUNNEL, "2024-04-08", "2024-04-14"))
    assert "PartitionFilters: [isnotnull(event_dt" in plan and "event_dt#" in plan
    assert "ReadSchema: struct<events:string>" in plan


def test_step_queries_shuffle_no_paths(spark, small):
    jobs = [funnel_jobs.match_ordered_steps, funnel_jobs.match_timed_steps, funnel_jobs.step_last_seen, funnel_jobs.step_gap_minutes,
            funnel_jobs.funnel_current_sessions, funnel_jobs.funnel_merged_timed]
    for job in jobs:
        df = job(spark, small)
        buf = io.StringIO()
        with contextlib.redirect_stdout(buf):
            df.explain(mode="formatted")
        inputs = [x.split("Input")[1].split("\n")[0] for x in buf.getvalue().split(") Exchange\n")[1:]]
        assert inputs and not any("events#" in x for x in inputs), job.__name__


def test_sorted_writes_range_on_short_keys(spark, small):
    plan = plan_text(sessions.sort_for_write(tables.timed_paths(spark, small).select(*sessions.SESSION_COLUMNS)))
    keys = plan.split("rangepartitioning(")[1].split("Exchange")[0].split("REPARTITION")[0]
    assert "event_dt" in keys and "user_id" not in keys and "events#" not in keys
