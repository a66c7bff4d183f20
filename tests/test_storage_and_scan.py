"""Partitioned sinks, run-versioned datasets, CSV reports and raw log scans."""

from __future__ import annotations

import gzip
import re

import pytest
from pyspark.sql import functions as F

from builders import lines_df, log_line
from clickfunnel.operators import funnel, ingest
from clickfunnel.sources import logs, storage


def events(spark, n=6, day="2016-11-19"):
    values = [log_line(f"u{i}", f"{day} 10:0{i}:00", "shop:view:product", f"s{i % 2}") for i in range(n)]
    return ingest.good_events(lines_df(spark, values))


def test_partitioned_sink_modes(spark, tmp_path):
    path = str(tmp_path / "events")
    storage.write_partitioned(events(spark), path)
    assert {p.name for p in (tmp_path / "events").iterdir() if p.is_dir()} == {"event_dt=2016-11-19"}
    with pytest.raises(FileExistsError):
        storage.write_partitioned(events(spark, 2), path)
    assert spark.read.parquet(path).count() == 6
    storage.write_partitioned(events(spark, 2, "2016-11-20"), path, mode="overwrite")
    back = spark.read.parquet(path)
    assert back.count() == 2 and [str(r.event_dt) for r in back.select("event_dt").distinct().collect()] == ["2016-11-20"]


def test_dynamic_partition_overwrite_keeps_other_dates(spark, tmp_path):
    path = str(tmp_path / "events")
    storage.write_partitioned(events(spark, 4).unionByName(events(spark, 3, "2016-11-20")), path)
    storage.write_partitioned(events(spark, 1, "2016-11-20"), path, mode="overwrite", dynamic_overwrite=True)
    counts = {str(r.event_dt): r["count"] for r in spark.read.parquet(path).groupBy("event_dt").count().collect()}
    assert counts == {"2016-11-19": 4, "2016-11-20": 1}


def test_runs_are_separate_and_one_is_read(spark, tmp_path):
    root = str(tmp_path / "runs")
    first = storage.write_run(events(spark, 3), root, run_id=1)
    second = storage.write_run(events(spark, 5, "2016-11-20"), root, run_id=2)
    assert (first, second) == (1, 2)
    assert storage.read_run(spark, root, 1).count() == 3
    one_day = storage.read_run(spark, root, 2, event_date="2016-11-20")
    assert one_day.count() == 5 and "event_dt" in one_day.columns
    with pytest.raises(FileExistsError):
        storage.write_run(events(spark, 1), root, run_id=1)


def test_empty_funnel_csv_line(spark, tmp_path):
    sessions = spark.createDataFrame([], "event_dt date, events string")
    row = funnel.ordered_funnel(sessions, ["a", "b"], "2016-11-21", "2016-11-22")
    storage.write_csv_report(row, str(tmp_path / "csv"))
    assert [r.line for r in storage.read_text_lines(spark, str(tmp_path / "csv")).collect()] == ["0,,"]


def test_merged_schema_read(spark, tmp_path):
    path = str(tmp_path / "t")
    events(spark, 2).write.partitionBy("event_dt").parquet(path)
    events(spark, 3, "2016-11-20").withColumn("origin", F.lit("v2")).write.mode("append").partitionBy("event_dt").parquet(path)
    back = storage.read_table(spark, path)
    got = {(str(r.event_dt), r.origin) for r in back.select("event_dt", "origin").distinct().collect()}
    assert got == {("2016-11-19", None), ("2016-11-20", "v2")}


def test_read_logs_gzip_plain_and_split_files(spark, tmp_path):
    # Made-up log text: blank lines, quotes, tabs, backslashes and non-ASCII survive.
    lines = ["a|b", "", 'q"uote\tx\\y', "ünïcode", "last"]
    (tmp_path / "raw" / "d1" / "h").mkdir(parents=True)
    with gzip.open(tmp_path / "raw" / "d1" / "h" / "f1.log.gz", "wb") as fh:
        fh.write("".join(line + "\n" for line in lines).encode())
    big = [f"line-{i:05d}|" + "x" * 50 for i in range(3000)]
    (tmp_path / "raw" / "d1" / "h" / "f2.log").write_text("".join(line + "\n" for line in big))
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        got = logs.read_logs(spark, str(tmp_path), "raw/*/*/*").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    by_file = {}
    for r in got:
        by_file.setdefault(r.file_name, {})[r.line_no] = r.value
    assert by_file["raw/d1/h/f1.log.gz"] == {i + 1: v for i, v in enumerate(lines)}
    assert by_file["raw/d1/h/f2.log"] == {i + 1: v for i, v in enumerate(big)}


def test_glob_to_regex():
    rx = logs.glob_to_regex("raw/2024-04-1[0-4]/*/*.log.gz")
    assert re.match(rx, "raw/2024-04-12/web-000/web-000.2024-04-12-01.log.gz")
    assert not re.match(rx, "raw/2024-04-15/web-000/web-000.2024-04-15-01.log.gz")
    assert not re.match(rx, "raw/2024-04-12/a/b/c.log.gz")
    assert re.match(logs.glob_to_regex("x/{a,b}?.txt"), "x/b1.txt")


def test_read_logs_single_pass_keeps_every_line(spark, tmp_path):
    (tmp_path / "raw" / "d" / "h").mkdir(parents=True)
    with gzip.open(tmp_path / "raw" / "d" / "h" / "a.log.gz", "wb") as fh:
        fh.write(b"x|1\n\ny|2\n")
    rows = logs.read_logs(spark, str(tmp_path), "raw/*/*/*", line_numbers=False).collect()
    assert sorted(r.value for r in rows) == ["", "x|1", "y|2"]
    assert {r.file_name for r in rows} == {"raw/d/h/a.log.gz"} and all(r.line_no is None for r in rows)


def test_line_numbers_do_not_depend_on_how_files_are_split_later(spark, tmp_path):
    (tmp_path / "raw" / "d" / "h").mkdir(parents=True)
    big = [f"row-{i:05d}|" + "y" * 40 for i in range(2000)]
    (tmp_path / "raw" / "d" / "h" / "p.log").write_text("".join(line + "\n" for line in big))
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8k")
    try:
        lines = logs.read_logs(spark, str(tmp_path), "raw/*/*/*")
        spark.conf.set("spark.sql.files.maxPartitionBytes", "3k")
        got = {r.line_no: r.value for r in lines.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert got == {i + 1: v for i, v in enumerate(big)}


def test_number_of_files_follows_the_data(spark, tmp_path):
    rows = spark.range(3000).repartition(12).select(
        F.col("id").alias("n"), F.date_add(F.lit("2016-11-01").cast("date"), (F.col("id") % 10).cast("int")).alias("event_dt")
    )
    storage.write_partitioned(rows, str(tmp_path / "t"))
    assert len(list((tmp_path / "t").glob("event_dt=*/*.parquet"))) == 10


def test_numbering_lines_leaves_them_where_they_are(spark, tmp_path):
    spark.range(5000).select(F.sha2(F.col("id").cast("string"), 256)).coalesce(1).write.text(str(tmp_path / "logs"))
    setting = "spark.sql.autoBroadcastJoinThreshold"
    old = spark.conf.get(setting)
    spark.conf.set(setting, "50000")
    try:
        lines = logs.read_logs(spark, str(tmp_path / "logs"), "*.txt")
        plan = lines._jdf.queryExecution().executedPlan().toString()
        assert sorted(r.line_no for r in lines.collect()) == list(range(1, 5001))
    finally:
        spark.conf.set(setting, old)
    assert "Exchange hashpartitioning" not in plan
