"""Parquet and CSV storage: partitioned tables, run-versioned datasets, reports.

Datasets live on a Hadoop-compatible file system. Each rollup run gets its own
directory ``<root>/<run_id>`` (epoch milliseconds of its start) so stored runs
are never rewritten; a reader always opens exactly one run, because Spark's
partition discovery rejects a root holding several run directories.
"""

from __future__ import annotations

import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PARTITION_COLUMN = "event_dt"


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-directories of ``path`` (empty when it does not exist)."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(p) if st.isDirectory())


def _rename(spark: SparkSession, src: str, dst: str) -> None:
    fs, s = _fs_path(spark, src)
    _, d = _fs_path(spark, dst)
    parent = d.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    if not fs.rename(s, d):
        raise OSError(f"could not move {src} to {dst}")


def _delete_own(spark: SparkSession, path: str) -> None:
    """Remove a staging directory this module created in the same call."""
    fs, p = _fs_path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def scratch_root(spark: SparkSession) -> str:
    """Shared folder for job outputs and lineage cuts.

    Uses the session's ``spark.checkpoint.dir`` or its SparkContext checkpoint
    directory. Only a local-mode session without either gets a fresh temporary
    folder; on a cluster the folder must be configured, since a machine-local
    path would not be visible to the executors.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = sc.getCheckpointDir()
    if not root:
        master = sc.master or ""
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs")
        root = tempfile.mkdtemp(prefix="clickfunnel-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_scratch_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under :func:`scratch_root` for one job run."""
    return f"{scratch_root(spark)}/clickfunnel/{name}-{uuid.uuid4().hex[:12]}"


def write_partitioned(
    df: DataFrame,
    path: str,
    mode: str = "errorifexists",
    partition_by: str = PARTITION_COLUMN,
    dynamic_overwrite: bool = False,
    atomic: bool = False,
    keep_layout: bool = False,
) -> str:
    """Write ``df`` as Parquet partitioned by ``partition_by``.

    In the default mode an existing ``path`` is an error and nothing changes.
    Spark's committer publishes data files only when the whole job succeeds. With
    ``atomic=True`` a new table is written to a sibling staging folder and moved
    into place on success, so a failed job (for instance on a bad input line)
    leaves no folder at all; on object stores that move is a copy, so it is
    opt-in. ``mode="overwrite"`` with ``dynamic_overwrite`` replaces only the
    partitions present in ``df``. Rows are first brought together by partition, small ones in
    one file and large ones in several, so the number of files follows the data and not
    tasks times partitions; ``keep_layout=True`` writes rows as they lie, for data sorted beforehand.
    """
    spark = df.sparkSession
    exists = path_exists(spark, path)
    if mode in ("error", "errorifexists") and exists:
        raise FileExistsError(f"path already exists: {path}")
    if mode == "ignore" and exists:
        return path
    if not keep_layout:
        df = df.hint("rebalance", F.col(partition_by))
    writer = df.write.partitionBy(partition_by)
    if exists and mode in ("append", "overwrite"):
        if dynamic_overwrite:
            writer = writer.option("partitionOverwriteMode", "dynamic")
        writer.mode(mode).parquet(path)
        return path
    if not atomic:
        writer.mode("errorifexists" if mode in ("error", "errorifexists") else mode).parquet(path)
        return path
    staging = f"{path.rstrip('/')}.__staging-{uuid.uuid4().hex[:12]}"
    try:
        writer.mode("errorifexists").parquet(staging)
        if path_exists(spark, path):
            raise FileExistsError(f"path was created by another writer meanwhile: {path}")
        _rename(spark, staging, path)
    finally:
        _delete_own(spark, staging)
    return path


def new_run_id(spark: SparkSession, root: str) -> int:
    """Epoch milliseconds of now, bumped past any run already under ``root``."""
    run_id = int(time.time() * 1000)
    while path_exists(spark, f"{root.rstrip('/')}/{run_id}"):
        run_id += 1
    return run_id


def run_path(root: str, run_id: int) -> str:
    return f"{root.rstrip('/')}/{int(run_id)}"


def write_run(
    df: DataFrame, root: str, run_id: int | None = None, partition_by: str = PARTITION_COLUMN, keep_layout: bool = False
) -> int:
    """Store ``df`` as a new run ``<root>/<run_id>``, partitioned by date; returns the run id."""
    spark = df.sparkSession
    rid = new_run_id(spark, root) if run_id is None else int(run_id)
    write_partitioned(df, run_path(root, rid), mode="errorifexists", partition_by=partition_by, keep_layout=keep_layout)
    return rid


def write_runs(df: DataFrame, root: str, run_column: str = "run_id") -> list[int]:
    """Store each run of ``df`` in its own new directory ``<root>/<run id>``, partitioned by date; returns the run ids.

    All runs are written in one pass to a staging folder, and their directories are then moved into place. If one of
    them exists already, none is added.
    """
    spark, root = df.sparkSession, root.rstrip("/")
    staging = f"{root}.__staging-{uuid.uuid4().hex[:12]}"
    try:
        df.hint("rebalance", F.col(run_column), F.col(PARTITION_COLUMN)).write.partitionBy(run_column, PARTITION_COLUMN).parquet(staging)
        runs = {int(name.split("=")[1]): name for name in list_dirs(spark, staging) if "=" in name}
        taken = [run_id for run_id in runs if path_exists(spark, run_path(root, run_id))]
        if taken:
            raise FileExistsError(f"runs already exist under {root}: {taken}")
        for run_id, name in runs.items():
            _rename(spark, f"{staging}/{name}", run_path(root, run_id))
    finally:
        _delete_own(spark, staging)
    return sorted(runs)


def read_table(spark: SparkSession, path: str, merge_schema: bool = True, base_path: str | None = None) -> DataFrame:
    """Read a partitioned Parquet table, merging the schemas of its files."""
    reader = spark.read.option("mergeSchema", str(bool(merge_schema)).lower())
    if base_path:
        reader = reader.option("basePath", base_path)
    return reader.parquet(path)


def read_run(
    spark: SparkSession, root: str, run_id: int, event_date: str | None = None, merge_schema: bool = True
) -> DataFrame:
    """Read exactly one stored run, or one date partition of it (keeping ``event_dt``)."""
    base = run_path(root, run_id)
    if event_date is None:
        return read_table(spark, base, merge_schema)
    return read_table(spark, f"{base}/{PARTITION_COLUMN}={event_date}", merge_schema, base_path=base)


def remove_rows(spark: SparkSession, path: str, unwanted: DataFrame, column: str, partition_by: str = PARTITION_COLUMN) -> DataFrame:
    """Erase all rows of a partitioned table whose ``column`` has a value of ``unwanted``; rewrites only partitions that hold one.

    Returns one row per rewritten partition: ``partition_by``, ``removed`` and ``kept``. The rows to keep are first written to the scratch folder, so
    if the job stops half way, running it again completes it. A partition that keeps no row stays as an empty one. At the end the rewritten
    partitions are read again, and a row that should be gone is an error.
    """
    values = unwanted.select(F.col(column)).where(F.col(column).isNotNull()).distinct().withColumn("_unwanted", F.lit(True))

    def counted(rows: DataFrame) -> DataFrame:
        marked = rows.select(column, partition_by).join(values, column, "left")
        sizes = marked.groupBy(partition_by).agg(F.count("_unwanted").alias("removed"), F.count_if(F.col("_unwanted").isNull()).alias("kept"))
        return sizes.where("removed > 0")

    report_path = new_scratch_dir(spark, "removed-rows")
    counted(read_table(spark, path)).write.parquet(report_path)
    report = spark.read.parquet(report_path)
    if report.isEmpty():
        return report
    table = read_table(spark, path)
    touched = report.select(F.col(partition_by).alias("_touched"))
    rows = table.join(touched, F.col(partition_by).eqNullSafe(F.col("_touched")), "left_semi").join(values, column, "left_anti").select(table.columns)
    kept_path = new_scratch_dir(spark, "kept-rows")
    rows.write.parquet(kept_path)
    kept = spark.read.schema(table.schema).parquet(kept_path)
    write_partitioned(kept, path, mode="overwrite", partition_by=partition_by, dynamic_overwrite=True)
    for row in report.where("kept = 0").collect():
        value = "__HIVE_DEFAULT_PARTITION__" if row[partition_by] is None else row[partition_by]
        kept.drop(partition_by).limit(0).write.mode("overwrite").parquet(f"{path.rstrip('/')}/{partition_by}={value}")
    if not counted(read_table(spark, path)).isEmpty():
        raise RuntimeError(f"unwanted rows are left in {path}")
    return report


def csv_line(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Render rows as headerless CSV text: plain decimals, empty field for null."""
    cols = columns or df.columns
    return df.select(
        F.concat_ws(",", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in cols]).alias("value")
    )


def write_csv_report(df: DataFrame, path: str, mode: str = "errorifexists") -> str:
    """Write result rows as headerless CSV, one line per row, in a single file."""
    csv_line(df).coalesce(1).write.mode(mode).text(path)
    return path


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Non-empty lines of every text file under ``path``."""
    return spark.read.text(path).where(F.col("value") != "").select(F.col("value").alias("line"))
