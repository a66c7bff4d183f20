"""Prepare a table of documents for training, from raw texts to packed sequences.

The stages drop texts without a recognisable language, keep one document of every group of near copies,
mask personal data, mix the sources to their target weights and pack the result into sequences.
Each stage works on all that the stage before has kept. All but the last return the columns of their input.
A ``doc_id`` may be null or stand for several texts: documents are told apart by id and text together.
Columns beyond those of documents are handed on unchanged, whatever their names.
"""

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickfunnel.llm import language_id, mixing, near_duplicates, packing, personal_data
from clickfunnel.llm.tables import documents, stored


OWN_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keeps_columns(stage: Stage) -> Stage:
    """Hide all further columns from ``stage`` in a single one, so that they can't clash with columns of its own."""

    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
        own = [c for c in docs.columns if c in OWN_COLUMNS]
        others = [F.col(f"`{c}`") for c in docs.columns if c not in OWN_COLUMNS]
        if not others:
            return stage(spark, docs, folder)
        out = stage(spark, docs.select(*own, F.struct(*others).alias("further_columns")), folder)
        return out.select(*[F.col(c) if c in own else F.col("further_columns").getField(c).alias(c) for c in docs.columns])

    return run_stage


def _with_key(docs: DataFrame) -> DataFrame:
    """``docs`` with ``_key``, a hash of id and text that is never null."""
    return docs.withColumn("_key", F.xxhash64("doc_id", "text"))


@keeps_columns
def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose language is recognised; a missing ``lang`` is filled in.

    Texts without letters go, and texts that no language explains better than all others together.
    If no document has a ``lang`` to learn from, all stay.
    """
    model = language_id.fit_languages(docs)
    if not model.languages:
        return docs
    found = language_id.identify_languages(docs, model)
    kept = found.where((F.col("lang_pred") != language_id.UNDETERMINED) & (F.col("score") >= 0.5))
    return kept.withColumn("lang", F.coalesce("lang", "lang_pred")).select(*docs.columns)


@keeps_columns
def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group linked by four fifths of their five-word shingles; repeated rows go too.

    The one with the smallest id stays.
    """
    keyed = _with_key(docs)
    ids = stored(keyed.select("_key", F.col("doc_id").alias("id")).distinct(), "document-keys")
    classes = near_duplicates.near_duplicate_classes(keyed.select(F.col("_key").alias("doc_id"), "text"))
    classes = classes.select(F.col("doc_id").alias("_key"), "component_id").join(ids, "_key")
    first = F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "_key")).alias("first")
    kept = classes.groupBy("component_id").agg(first).select("first._key")
    return keyed.join(kept, "_key", "left_semi").dropDuplicates(["_key"]).select(*docs.columns)


@keeps_columns
def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with personal data replaced by its kind; ``n_chars`` follows the new text."""
    masked = personal_data.masked(docs, personal_data.find_personal_data(docs))
    changed = F.char_length("text").cast(docs.schema["n_chars"].dataType)
    return masked.withColumn("n_chars", F.coalesce(changed, "n_chars"))


@keeps_columns
def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each document as often as the mix takes it, from not at all to three times."""
    keyed = _with_key(docs)
    mix = mixing.mix_sources(mixing.sized(keyed.withColumn("doc_id", F.col("_key"))), mixing.rotating_weights(docs))
    copies = mix.groupBy(F.col("doc_id").alias("_key")).agg(F.max("copies").alias("_copies")).where("_copies > 0")
    taken = keyed.join(copies, "_key").withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies")))
    return taken.select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Training sequences of the permitted lengths that hold all words of all documents."""
    return packing.pack_documents(docs)


STAGES = [
    ("language ID", keep_known_languages),
    ("near duplicates", keep_one_of_near_copies),
    ("personal data", mask_personal_data),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the stored documents of ``folder``, writing each result before the next stage reads it."""
    docs = documents(spark, folder)
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
