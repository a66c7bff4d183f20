"""Jobs on experiments run in the shop."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickfunnel.operators import experiments, ingest
from clickfunnel.plans.common import LOG_LINES_CTE, SHOP_FUNNEL, like_prefix_sql, log_lines

VARIANT_FIELD = 16


def experiment_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Conversion of the shop funnel by experiment variant, compared with users outside any experiment."""
    lines = ingest.with_line_fields(log_lines(spark, folder), {"variant": VARIANT_FIELD})
    events = ingest.good_events(lines, keep=["variant"])
    return experiments.conversion_effect(experiments.user_outcomes(events, SHOP_FUNNEL))


# Reference SQL (DuckDB): every user's variant, sessions and conversions.
USER_OUTCOMES_SQL = f"""
WITH {LOG_LINES_CTE},
variants AS (
  SELECT g.user_id, arg_min(s.f[{VARIANT_FIELD + 1}], (g.event_ts, s.f[{VARIANT_FIELD + 1}])) AS variant
  FROM good_lines g JOIN (SELECT DISTINCT file_name, line_no, f FROM split_lines) s USING (file_name, line_no) GROUP BY g.user_id),
paths AS (SELECT user_id, session_id, string_agg(event, ',' ORDER BY event_ts, event) AS events FROM good_lines GROUP BY user_id, session_id)
SELECT user_id, any_value(variant) AS variant, count(*) AS sessions,
  count(*) FILTER (events LIKE {like_prefix_sql(SHOP_FUNNEL, len(SHOP_FUNNEL))}) AS converted
FROM paths JOIN variants USING (user_id) GROUP BY user_id
"""
