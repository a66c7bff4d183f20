"""Odd raw log lines: field counts, tokens, times and rejection reasons."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from builders import lines_df, log_line
from clickfunnel.functions.fields import split_fields
from clickfunnel.operators import ingest
from clickfunnel.sources import storage


def parse(spark, values):
    return {r.line_no: r for r in ingest.parse_lines(lines_df(spark, values)).collect()}


def test_field_counts_and_reasons(spark):
    full = log_line("u1", "2016-11-19 10:00:00", "shop:view:product", "s01")
    trailing_empty_session = "|".join(full.split("|")[:27] + [""])
    empty_27_filled_28 = "|".join(full.split("|")[:27] + ["", "extra"])
    values = [
        full,
        "",
        "a|b|c",
        trailing_empty_session,
        empty_27_filled_28,
        full.replace("|", "\t", 2),
        "#collector fields=user|host|ts|event|category|action|...|session",
    ]
    p = parse(spark, values)
    assert (p[1].n_fields, p[1].ok, p[1].reason) == (28, True, None)
    assert (p[2].n_fields, p[2].reason) == (0, "short")
    assert p[3].reason == "short"
    assert p[4].reason == "short" and p[4].n_fields == 6
    assert p[5].reason is None and p[5].session_id == "" and p[5].n_fields == 29
    assert p[6].reason == "short"
    assert p[7].reason == "short"


def test_times(spark):
    def at(ts):
        return log_line("u1", ts, "shop:view:product", "s01")

    values = [at(t) for t in ["2016-11-19 10:11:12.987", "2016-11-19", "2016-11-31 10:11:12", "-", "2016-11-19 24:00:00", "2016-13-02 10:00:00", "2016-11-19 10:11"]]
    p = parse(spark, values)
    assert p[1].event_ts == dt.datetime(2016, 11, 19, 10, 11, 12)
    assert p[2].event_ts == dt.datetime(2016, 11, 19) and p[2].event_dt == dt.date(2016, 11, 19)
    for i in range(3, 8):
        assert p[i].event_ts is None and p[i].reason == "bad_time", i


def test_tokens_verbatim(spark):
    # Made-up names holding wildcards, quotes, spaces, non-ASCII text and an empty action.
    tokens = ["shop::product", 'shop:view:"quoted"', "Shop:view:product ", "shop:view:Produktansicht_ä", "browse:click:50%_off"]
    p = parse(spark, [log_line("u1", "2016-11-19 10:00:00", t, "s") for t in tokens])
    assert [p[i + 1].event for i in range(len(tokens))] == tokens


def test_strict_ingest_fails_without_leaving_a_table(spark, tmp_path):
    bad = lines_df(spark, [log_line("u1", "2016-11-19 10:00:00", "shop:view:product", "s"), "short|line"])
    target = str(tmp_path / "events")
    try:
        storage.write_partitioned(ingest.events_or_fail(bad), target, atomic=True)
        raised = False
    except Exception:
        raised = True
    assert raised
    assert not (tmp_path / "events").exists()
    assert [p.name for p in tmp_path.iterdir()] == []


def test_only_lines_ending_with_a_separator_are_trimmed(spark):
    fields = spark.createDataFrame([("a|b",), ("a||b||",), ("||",), ("",), (None,)], "value string").select(split_fields(F.col("value")).alias("f"))
    assert [r.f for r in fields.collect()] == [["a", "b"], ["a", "", "b"], [], [], None]
    stored = spark.range(1).select(F.col("id").cast("string").alias("value")).select(split_fields(F.col("value")))
    assert "endswith" in stored._jdf.queryExecution().analyzed().toString().lower()


def test_the_time_of_a_line_is_parsed_once(spark, tmp_path):
    spark.range(1).select(F.col("id").cast("string").alias("value")).write.text(str(tmp_path / "lines"))
    events = ingest.parse_lines(spark.read.text(str(tmp_path / "lines")))
    assert events._jdf.queryExecution().optimizedPlan().toString().count("try_cast(") == 1
