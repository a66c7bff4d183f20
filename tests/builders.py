"""Small inputs built inside the tests. All ids, hosts and times are made up for the tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickfunnel.sources.logs import LINES_SCHEMA


def log_line(user: str, ts: str, token: str, session: str, n_fields: int = 28) -> str:
    category, action, name = token.split(":", 2)
    fields = [""] * n_fields
    fields[0], fields[1], fields[2] = user, "web-test.example", ts
    fields[3], fields[4], fields[5] = name, category, action
    fields[27] = session
    return "|".join(fields)


def lines_df(spark: SparkSession, values: list[str], file_name: str = "raw/2016-11-19/web/web.log.gz") -> DataFrame:
    rows = [(file_name, i + 1, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, LINES_SCHEMA)


A = "shop:view:product"
B = "shop:click:cart"
C = "shop:submit:order"
L = "shop:view:product_list"
X = "site:view:help"
FUNNEL = [A, B, C]

# (session, user, [(token, time)], ordered depth, timed depth); times on 2016-11-19 unless a date is given.
GOLDEN = [
    ("s01", "u1", [(A, "10:00:00"), (B, "10:10:00"), (C, "10:20:00")], 3, 3),
    ("s01", "u2", [(A, "10:00:00")], 1, 1),
    ("s02", "u1", [(A, "10:00:00"), (B, "10:30:59")], 2, 2),
    ("s03", "u1", [(A, "10:00:00"), (B, "10:31:00")], 2, 1),
    ("s04", "u1", [(B, "10:00:00"), (A, "10:00:59")], 1, 2),
    ("s05", "u1", [(B, "10:00:00"), (A, "10:01:00")], 1, 1),
    ("s06", "u1", [(A, "10:00:00"), (B, "10:05:00"), (A, "10:50:00")], 2, 1),
    ("s07", "u1", [(A, "10:00:00"), (X, "10:01:00"), (B, "10:25:00"), (C, "10:50:00")], 3, 3),
    ("s08", "u1", [(A, "10:00:00"), (C, "10:05:00")], 1, 1),
    ("s09", "u1", [(A, "23:50:00"), (B, "2016-11-20 00:10:00")], 2, 2),
    ("s10", "u1", [(L, "10:00:00"), (B, "10:05:00")], 2, 0),
    ("s11", "u1", [(B, "10:00:00")], 0, 0),
    ("s12", "u1", [(B, "10:10:00"), (A, "10:00:00")], 2, 2),
    ("s13", "u1", [(A, "2016-11-20 10:00:00"), (B, "2016-11-20 10:05:00")], 2, 2),
]


def golden_lines(spark: SparkSession) -> DataFrame:
    values = []
    for session, user, events, _, _ in GOLDEN:
        for token, t in events:
            ts = t if len(t) > 8 else f"2016-11-19 {t}"
            values.append(log_line(user, ts, token, session))
    return lines_df(spark, values)
