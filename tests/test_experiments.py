"""Experiment results against reference SQL and a plain bootstrap."""

from __future__ import annotations

import numpy as np
import pytest
from conftest import duck

from clickfunnel.operators import experiments
from clickfunnel.plans import experiment_jobs as jobs


def test_effect_matches_drawing_users_one_by_one(spark, small):
    users = duck(small).sql(jobs.USER_OUTCOMES_SQL).df()
    got = {r.variant: r for r in jobs.experiment_effect(spark, small).collect()}
    assert set(got) == set(users.variant) and "" in got
    rng, drawn = np.random.default_rng(1), {}
    for variant, rows in users.groupby("variant"):
        n, done = rows.sessions.to_numpy(), rows.converted.to_numpy()
        row = got[variant]
        assert (row.users, row.sessions, row.converted) == (len(rows), n.sum(), done.sum())
        assert row.rate == pytest.approx(done.sum() / n.sum())
        picks = rng.integers(0, len(rows), (4000, len(rows)))
        drawn[variant] = done[picks].sum(axis=1) / n[picks].sum(axis=1)
    for variant, row in got.items():
        if variant == "":
            assert (row["diff"], row.diff_low, row.diff_high) == (None, None, None)
            continue
        assert row["diff"] == pytest.approx(row.rate - got[""].rate)
        if min(row.users, got[""].users) >= 30:
            low, high = np.quantile(drawn[variant] - drawn[""], [0.025, 0.975])
            assert row.diff_low == pytest.approx(low, abs=0.15 * (high - low))
            assert row.diff_high == pytest.approx(high, abs=0.15 * (high - low))


def test_without_control_or_rows(spark):
    schema = "user_id string, variant string, sessions long, converted long"
    rows = experiments.conversion_effect(spark.createDataFrame([("u", "b", 2, 1)], schema)).collect()
    assert [tuple(x) for x in rows] == [("b", 1, 2, 1, 0.5, None, None, None)]
    assert experiments.conversion_effect(spark.createDataFrame([], schema)).collect() == []
