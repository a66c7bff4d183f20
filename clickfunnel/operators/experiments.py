"""Whether an experiment's variants change how often sessions complete a funnel."""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickfunnel.operators import funnel, sessions


def user_outcomes(events: DataFrame, steps: Sequence[str]) -> DataFrame:
    """Per user the variant of their earliest event, their sessions, and how many of those complete the ordered funnel.

    ``events`` carries ``variant`` per event. Within the earliest second the smallest variant counts.
    """
    variants = events.groupBy("user_id").agg(F.min(F.struct("event_ts", "variant"))["variant"].alias("variant"))
    done = funnel.with_ordered_depth(sessions.rollup_sessions(events), steps).select("user_id", (F.col("depth") == len(steps)).alias("done"))
    counts = done.groupBy("user_id").agg(F.count(F.lit(1)).alias("sessions"), F.count_if("done").alias("converted"))
    return variants.join(counts, "user_id")


def conversion_effect(users: DataFrame, control: str = "", draws: int = 2000) -> DataFrame:
    """Conversion rate of every variant and its difference from the control's, with a 95% interval.

    The interval comes from drawing users anew, each with all their sessions, since sessions of one user resemble each
    other. Users with equal numbers of sessions and conversions are drawn together: how often ``n`` of them
    appear in a draw is a Poisson number with mean ``n``. The work therefore depends on
    how many different outcomes there are, not on the number of users. Reruns give the same interval. Differences are null for
    the control, and everywhere without one.
    """
    outcomes = users.groupBy("variant", "sessions", "converted").agg(F.count(F.lit(1)).alias("users"))

    def drawn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for variant, rows in batch.groupby("variant"):
                total = np.zeros((2, draws))
                for n, done, count in rows[["sessions", "converted", "users"]].itertuples(index=False):
                    times = np.random.default_rng([zlib.crc32(variant.encode()), n, done]).poisson(count, draws)
                    total += np.outer([n, done], times)
                yield pd.DataFrame({"variant": variant, "draw": np.arange(draws), "sessions": total[0], "converted": total[1]})

    rate = F.try_divide(F.sum("converted"), F.sum("sessions")).alias("rate")
    rates = outcomes.mapInPandas(drawn, "variant string, draw int, sessions double, converted double").groupBy("variant", "draw").agg(rate)
    base = rates.where(F.col("variant") == control).select("draw", F.col("rate").alias("base"))
    ends = F.percentile(F.col("rate") - F.col("base"), F.array(F.lit(0.025), F.lit(0.975))).alias("ends")
    spread = rates.where(F.col("variant") != control).join(base, "draw").groupBy("variant").agg(ends)

    totals = outcomes.groupBy("variant").agg(
        F.sum("users").alias("users"), F.sum(F.col("sessions") * F.col("users")).alias("sessions"), F.sum(F.col("converted") * F.col("users")).alias("converted")
    )
    totals = totals.withColumn("rate", F.col("converted") / F.col("sessions"))
    # One row for each variant, so one task can hold them all.
    control_rate = F.max(F.when(F.col("variant") == control, F.col("rate"))).over(Window.partitionBy(F.lit(1)))
    diff = F.when(F.col("variant") != control, F.col("rate") - control_rate)
    return (
        totals.withColumn("diff", diff)
        .join(spread, "variant", "left")
        .select("variant", "users", "sessions", "converted", "rate", "diff", F.col("ends")[0].alias("diff_low"), F.col("ends")[1].alias("diff_high"))
    )
