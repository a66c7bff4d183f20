"""Raw collector log scans.

Log files are UTF-8 text, plain or gzip, one event per ``\\n``-terminated line.
:func:`read_logs` returns the same shape as a stored ``log_lines`` table:
``file_name`` (path relative to the scanned root), ``line_no`` (1-based) and
``value``.

Line numbers are exact without a per-file sort: a file split is read in order
by one task, so ``monotonically_increasing_id`` is contiguous inside a split. The
lines are written once with these ids, since a second scan could split the files
in another way. A small summary of that copy, one row per file split, gives each
split its offset in its file through a running sum, and is joined back. The summary
is stored too, so that its size is known when the join is planned and a small one
does not make the lines move.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickfunnel.sources.storage import new_scratch_dir

LINES_SCHEMA = "file_name string, line_no bigint, value string"


def _root_uri(spark: SparkSession, root: str) -> str:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(root)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return str(fs.makeQualified(p).toUri().toString()).rstrip("/") + "/"


def _root_path(spark: SparkSession, root: str) -> str:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(root)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return str(fs.makeQualified(p).toUri().getPath()).rstrip("/") + "/"


def relative_file_name(file_path: Column, root_path: str) -> Column:
    """Path of a scanned file relative to the scanned root, from ``_metadata.file_path``."""
    no_scheme = F.regexp_replace(file_path, r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "")
    return F.substr(no_scheme, F.lit(len(root_path) + 1))


def list_in_few_tasks(spark: SparkSession) -> None:
    """Let the session list many files in four tasks per core.

    A pattern can match thousands of log files, and by default Spark lists each in a task of its own.
    """
    setting = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    spark.conf.set(setting, str(min(int(spark.conf.get(setting)), 4 * spark.sparkContext.defaultParallelism)))


def read_logs(spark: SparkSession, root: str, pattern: str = "**", line_numbers: bool = True) -> DataFrame:
    """Read log files under ``root`` matching the Hadoop glob ``pattern``.

    ``pattern`` is relative to ``root`` (for example ``raw/*/*/*.log.gz``); plain and
    gzip files may be mixed. Blank lines are kept as empty values. Numbering the
    lines writes a copy of them to the session's scratch folder; ingest, which needs
    only the lines, reads once with ``line_numbers=False`` (``line_no`` is then null).
    """
    base = _root_uri(spark, root)
    list_in_few_tasks(spark)
    if not line_numbers:
        plain = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true" if pattern == "**" else "false")
        lines = plain.text(base + (pattern if pattern != "**" else "*"))
        return lines.select(
            relative_file_name(F.col("_metadata.file_path"), _root_path(spark, root)).alias("file_name"),
            F.lit(None).cast("bigint").alias("line_no"),
            F.col("value"),
        )
    glob = pattern if pattern != "**" else "*"
    raw = (
        spark.read.option("lineSep", "\n")
        .option("recursiveFileLookup", "true" if pattern == "**" else "false")
        .text(base + glob)
        .select(
            F.col("value"),
            F.col("_metadata.file_path").alias("_path"),
            F.col("_metadata.file_block_start").alias("_split"),
            F.monotonically_increasing_id().alias("_id"),
        )
    )
    copy = new_scratch_dir(spark, "log-lines")
    raw.write.parquet(f"{copy}/lines")
    raw = spark.read.schema(raw.schema).parquet(f"{copy}/lines")
    splits = raw.groupBy("_path", "_split").agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_n"))
    by_file = Window.partitionBy("_path").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("_offset", F.coalesce(F.sum("_n").over(by_file), F.lit(0))).select(
        "_path", "_split", "_first", "_offset", relative_file_name(F.col("_path"), _root_path(spark, root)).alias("file_name")
    )
    splits.write.parquet(f"{copy}/splits")
    splits = spark.read.schema(splits.schema).parquet(f"{copy}/splits")
    return raw.join(splits, ["_path", "_split"]).select(
        "file_name",
        (F.col("_offset") + F.col("_id") - F.col("_first") + 1).alias("line_no"),
        F.col("value"),
    )


def glob_to_regex(pattern: str) -> str:
    """Java regex equivalent of a Hadoop file glob over relative paths.

    ``*`` and ``?`` never cross ``/``; ``[...]`` is a character class and
    ``{a,b}`` an alternation.
    """
    out = []
    i = 0
    depth = 0
    while i < len(pattern):
        c = pattern[i]
        if c == "*":
            out.append("[^/]*")
        elif c == "?":
            out.append("[^/]")
        elif c == "[":
            j = pattern.index("]", i + 1)
            body = pattern[i + 1 : j]
            if body.startswith("!") or body.startswith("^"):
                body = "^" + body[1:]
            out.append("[" + body.replace("\\", "\\\\") + "]")
            i = j
        elif c == "{":
            depth += 1
            out.append("(?:")
        elif c == "}" and depth:
            depth -= 1
            out.append(")")
        elif c == "," and depth:
            out.append("|")
        else:
            out.append(re.escape(c))
        i += 1
    return "^" + "".join(out) + "$"


def select_files(lines: DataFrame, pattern: str) -> DataFrame:
    """Keep the lines of files whose relative ``file_name`` matches a glob.

    The pattern's fixed beginning is a condition of its own, which Parquet scans use to skip row groups.
    """
    fixed = re.match(r"[^*?\[{]*", pattern).group()
    return lines.where(F.col("file_name").startswith(fixed) & F.col("file_name").rlike(glob_to_regex(pattern)))

