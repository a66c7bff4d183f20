"""Reading corpus tables and cutting lineage between the stages of one job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickfunnel.sources import storage, tables

TEXT_BATCH_ROWS = 1000


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents to prepare: ``doc_id``, ``text``, ``lang``, ``source``, ``n_chars``."""
    return tables.table(spark, folder, "documents")


def texts(docs: DataFrame, *columns: str) -> DataFrame:
    """The given columns of documents (all by default), to be read by Python functions.

    Texts are long, so the session hands them over in batches of TEXT_BATCH_ROWS rows; with Spark's default
    of 10,000 rows a few batches would fill an executor.
    """
    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(TEXT_BATCH_ROWS))
    return docs.select(*columns) if columns else docs


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new shared folder and read back.

    The written table replaces the plan behind it, so later stages neither repeat
    the work nor lose it with an executor.
    """
    path = storage.new_scratch_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
