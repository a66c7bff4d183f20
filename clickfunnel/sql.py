"""SQL surface: stored sessions as views, funnels as parameterized statements.

Values (run id, dates, steps) are always bound parameters, never spliced into
statement text; the text depends only on the number of steps.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickfunnel.functions.steps import DEFAULT_MAX_GAP_MINUTES, check_steps

TIMED_FUNNEL_FUNCTION = "timed_funnel_passed"
ORDERED_DEPTH_FUNCTION = "ordered_funnel_depth"


def _micros_sql(ts: str) -> str:
    """Zone-free microseconds since 1970-01-01 of a TIMESTAMP_NTZ expression."""
    return (
        f"unix_micros(make_timestamp(year({ts}), month({ts}), day({ts}), hour({ts}), minute({ts}), "
        f"date_part('SECOND', {ts}), 'UTC'))"
    )


def _minutes_sql(earlier: str, later: str) -> str:
    """Whole minutes between two TIMESTAMP_NTZ expressions, truncated toward zero."""
    return f"(({_micros_sql(later)} - {_micros_sql(earlier)}) div 60000000)"

_FRAGMENT_REGEX_SQL = r"""concat('(?s)', replace(regexp_replace(f, r'([^\p{Alnum}_\s])', r'\\$1'), '_', '.'))"""

# Body of the SQL function: 1 when a timed path text passes every listed step
# (last time of each exact token, gap in whole minutes within the limit), else 0.
TIMED_FUNNEL_FUNCTION_SQL = f"""
CREATE OR REPLACE TEMPORARY FUNCTION {TIMED_FUNNEL_FUNCTION}(path STRING, steps STRING)
RETURNS INT
RETURN CASE WHEN path IS NULL OR steps IS NULL THEN NULL ELSE
  transform(
    array(transform(
      split(regexp_replace(regexp_replace(path, '\\\\A\\\\[', ''), '\\\\]\\\\z', ''), '\\\\],\\\\[', -1),
      p -> named_struct(
        'event_ts', CASE
          WHEN substring_index(p, ',', 1) RLIKE '^\\\\d{{4}}-\\\\d{{2}}-\\\\d{{2}} \\\\d{{2}}:\\\\d{{2}}:\\\\d{{2}}(\\\\.\\\\d+)?\\\\z'
          THEN try_cast(substring(substring_index(p, ',', 1), 1, 19) AS TIMESTAMP_NTZ) END,
        'event', CASE WHEN instr(p, ',') > 0 THEN substr(p, instr(p, ',') + 1) ELSE '' END))),
    d -> CASE WHEN aggregate(
        transform(split(steps, ',', -1), s -> array_max(transform(filter(d, e -> e.event = s), e -> e.event_ts))),
        named_struct('depth', 0, 'alive', true, 'prev', CAST(NULL AS TIMESTAMP_NTZ)),
        (acc, cur) -> CASE
          WHEN acc.alive AND cur IS NOT NULL
               AND (acc.depth = 0 OR {_minutes_sql("acc.prev", "cur")} BETWEEN 0 AND {DEFAULT_MAX_GAP_MINUTES})
          THEN named_struct('depth', acc.depth + 1, 'alive', true, 'prev', cur)
          ELSE named_struct('depth', acc.depth, 'alive', false, 'prev', acc.prev) END
      ).depth = size(split(steps, ',', -1)) THEN 1 ELSE 0 END
  )[0]
END
"""


# Body of the SQL function that tells how many leading steps a path holds in order. Each
# fragment is searched after the end of the one before; position 0 means not found. A fragment
# with "_" is searched by regex, and the text it matches is then located like a literal one.
ORDERED_DEPTH_FUNCTION_SQL = f"""
CREATE OR REPLACE TEMPORARY FUNCTION {ORDERED_DEPTH_FUNCTION}(path STRING, steps ARRAY<STRING>)
RETURNS INT
RETURN CASE WHEN path IS NOT NULL THEN aggregate(
  transform(steps, s -> filter(split(s, '%', -1), f -> f <> '')),
  named_struct('pos', 1, 'depth', 0),
  (acc, fragments) -> transform(
    array(aggregate(fragments, acc.pos, (p, f) -> CASE WHEN p > 0 THEN transform(
      array(coalesce(position(
        CASE WHEN contains(f, '_') THEN regexp_substr(substr(path, p), {_FRAGMENT_REGEX_SQL}) ELSE f END, path, p), 0)),
      x -> CASE WHEN x > 0 THEN x + length(f) ELSE 0 END)[0] ELSE 0 END)),
    p -> named_struct('pos', p, 'depth', acc.depth + CASE WHEN p > 0 THEN 1 ELSE 0 END))[0]
  ).depth END
"""


def register_functions(spark: SparkSession) -> list[str]:
    """Register the SQL functions of this package for the session; returns their names."""
    spark.sql(TIMED_FUNNEL_FUNCTION_SQL)
    spark.sql(ORDERED_DEPTH_FUNCTION_SQL)
    return [TIMED_FUNNEL_FUNCTION, ORDERED_DEPTH_FUNCTION]


def ordered_funnel_statement(n_steps: int, view: str) -> str:
    """SQL text of the ordered funnel over ``view`` with ``n_steps`` steps, bound as one array."""
    if not view.replace("_", "").isalnum():
        raise ValueError(f"not a plain view name: {view!r}")
    steps = ",\n  ".join(f"sum(CASE WHEN depth >= {k} THEN 1 ELSE 0 END) AS funnel_step{k}" for k in range(1, n_steps + 1))
    return (
        f"SELECT count(1) AS total_events,\n  {steps}\nFROM (SELECT {ORDERED_DEPTH_FUNCTION}(events, :steps) AS depth FROM {view}\n"
        "WHERE run_id = :run_id AND event_dt BETWEEN :start_date AND :end_date)"
    )


def ordered_funnel_sql(
    spark: SparkSession, view: str, run_id: int, start: str | None, end: str | None, steps: Sequence[str]
) -> DataFrame:
    """The ordered funnel of one stored run as a parameterized SQL statement.

    Missing dates and empty steps are rejected before the statement runs.
    """
    if not start or not end:
        raise ValueError("start and end dates are required")
    steps = check_steps(steps)
    args = {
        "run_id": int(run_id),
        "start_date": dt.date.fromisoformat(str(start)),
        "end_date": dt.date.fromisoformat(str(end)),
    }
    args["steps"] = F.array(*[F.lit(s) for s in steps])
    register_functions(spark)
    return spark.sql(ordered_funnel_statement(len(steps), view), args=args)
