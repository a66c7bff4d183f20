"""Mixing sources to target weights by pivotal dependent rounding.

A source's documents should be taken ``target / source size`` times each, which is rarely a
whole number. The whole part is taken outright. The fractions are rounded in pairs: words
move at random from one document to the other until one of the two is taken fully
or not at all, and the other goes on to the next pair. Every move keeps the sum of a
source's words, where rounding each document alone would let the errors add up.

Pairs are formed inside blocks of documents; what each block leaves over meets in blocks of
blocks, up a tree, so a source of any size is rounded in parallel. The single document
left at the top is often a long one, so a few documents of each source wait for it: they are
settled last, the longest first, each with the probability that the words still missing ask for.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickfunnel.llm.tables import documents, stored

WORD = r"[^\x20\x09-\x0D]+"
BLOCK = 64
LATE_PART = 4


def source_targets(sources: DataFrame, max_repeats: int) -> DataFrame:
    """Add ``target`` to one row per source with ``source_size`` and ``weight``.

    Targets share out the total size by weight. None exceeds ``max_repeats`` times its
    source; what is cut there goes to the others by weight. Sorted by the level at which
    each source fills up, the common level is the highest that any number of full
    sources leaves to the rest.
    """
    cap = max_repeats * F.col("source_size")
    order = Window.orderBy(cap / F.col("weight"), F.asc_nulls_last("source"))
    full = F.coalesce(F.sum(cap).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    rest = F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    everywhere = Window.partitionBy()
    level = (F.sum("source_size").over(everywhere) - full) / rest
    levels = sources.withColumn("level", level).withColumn("level", F.max("level").over(everywhere))
    return levels.withColumn("target", F.least(cap.cast("double"), F.col("level") * F.col("weight"))).drop("level")


def _uniform(*parts: Column | str) -> Column:
    """A number from 0 to 1 that depends on the given values only."""
    return F.shiftrightunsigned(F.xxhash64(*parts), 11) / F.lit(float(1 << 53))


def _paired(acc: Column, item: Column, seed: int) -> Column:
    """Let the document left over from earlier pairs meet the next one; one of both is settled."""
    left = acc["left"]
    a, b, p, q = left["size"], item["size"], left["share"], item["share"]
    to_left, to_item = F.least((1 - p) * a, q * b), F.least(p * a, (1 - q) * b)
    up = _uniform(left["order"], item["order"], F.lit(seed)) * (to_left + to_item) < to_item

    def settled(done: Column, extra: int, other: Column, share: Column) -> Column:
        finished = done.withField("copies", done["copies"] + extra).withField("share", F.lit(0.0))
        rest = other.withField("share", F.least(F.greatest(share, F.lit(0.0)), F.lit(1.0)))
        return F.struct(rest.alias("left"), F.concat(acc["done"], F.array(finished)).alias("done"))

    return (
        F.when(left.isNull(), F.struct(item.alias("left"), acc["done"].alias("done")))
        .when(up & ((1 - p) * a <= q * b), settled(left, 1, item, q - (1 - p) * a / b))
        .when(up, settled(item, 0, left, p + q * b / a))
        .when(p * a <= (1 - q) * b, settled(left, 0, item, q + p * a / b))
        .otherwise(settled(item, 1, left, p - (1 - q) * b / a))
    )


def _settled(acc: Column, item: Column, seed: int) -> Column:
    """Take an item with the probability that the missing words are to those still open."""
    take = (_uniform(item["order"], F.lit(seed)) * acc["open"] < acc["missing"]).cast("int")
    return F.struct(
        (acc["missing"] - take * item["size"]).alias("missing"),
        (acc["open"] - item["size"]).alias("open"),
        F.concat(acc["done"], F.array(item.withField("copies", item["copies"] + take))).alias("done"),
    )


def mix_sources(docs: DataFrame, weights: DataFrame, max_repeats: int = 3, seed: int = 1) -> DataFrame:
    """How often to take each document so that sources approach their target sizes.

    ``docs`` needs ``doc_id``, ``source`` and ``size`` (a count, such as words); ``weights``
    has a positive ``weight`` for each ``source``, null being a source too. Documents of
    sources without a weight are left out. Returns ``doc_id``, ``source``, ``size``, ``source_size``,
    ``target`` and ``copies`` (0 to ``max_repeats``), one row per input row. Documents of
    size 0 add nothing to any target and get one copy. The same rows give the same mix,
    however they are partitioned. An empty table gives an empty result.
    """
    docs = docs.select("doc_id", "source", F.coalesce("size", F.lit(0)).cast("long").alias("size"))
    docs = stored(docs, "sizes")
    sources = docs.groupBy("source").agg(F.sum("size").alias("source_size"), F.count_if(F.col("size") > 0).alias("n"))
    weights = weights.select(F.col("source").alias("name"), "weight")
    sources = sources.join(weights, F.col("source").eqNullSafe(F.col("name"))).drop("name")
    sources = stored(source_targets(sources, max_repeats), "source-targets")
    largest = sources.agg(F.max("n")).first()[0] or 0

    share = F.when(F.col("size") > 0, F.col("target") / F.col("source_size")).otherwise(1.0)
    known = sources.withColumnRenamed("source", "name")
    items = docs.join(known, docs["source"].eqNullSafe(known["name"])).withColumn("share", share)
    whole = F.floor("share")
    item = F.struct(
        F.xxhash64("doc_id", "size", F.lit(seed)).alias("order"),
        "doc_id",
        F.col("size").cast("double").alias("size"),
        (F.col("share") - whole).alias("share"),
        whole.cast("int").alias("copies"),
    )
    columns = ["source", "source_size", "target"]
    items = items.select(*columns, item.alias("item"), F.ceil(F.col("n") / BLOCK).alias("blocks"))
    exact = items.where("item.share = 0").select(*columns, "item")
    block = F.pmod(F.col("item.order"), F.greatest("blocks", F.lit(1))).alias("block")
    late = (F.col("block") == 0) & (F.shiftrightunsigned("item.order", 32) % LATE_PART == 0)
    open_items = items.where("item.share > 0").select(*columns, "item", block)
    waiting = open_items.where(late).select(*columns, "item")
    open_items = open_items.where(~late)

    kind = open_items.schema["item"].dataType.simpleString()
    start = F.struct(F.lit(None).cast(kind).alias("left"), F.array().cast(f"array<{kind}>").alias("done"))
    finished, blocks = [exact], max(1, -(-largest // BLOCK))
    while True:
        level = open_items.groupBy(*columns, "block").agg(F.array_sort(F.collect_list("item")).alias("items"))
        folded = F.aggregate("items", start, lambda acc, x: _paired(acc, x, seed))
        level = stored(level.select(*columns, "block", folded.alias("state")), "rounded")
        finished.append(level.select(*columns, F.explode("state.done").alias("item")))
        open_items = level.select(*columns, F.col("state.left").alias("item"), F.floor(F.col("block") / BLOCK).alias("block"))
        if blocks == 1:
            break
        blocks = -(-blocks // BLOCK)
    longest_first = F.array_sort(F.collect_list(F.struct((-F.col("item.size")).alias("rank"), "item")))["item"]
    last = waiting.union(open_items.select(*columns, "item")).groupBy(*columns).agg(longest_first.alias("items"))
    missing = F.aggregate("items", F.lit(0.0), lambda acc, x: acc + x["size"] * x["share"])
    size = F.aggregate("items", F.lit(0.0), lambda acc, x: acc + x["size"])
    start = F.struct(missing.alias("missing"), size.alias("open"), F.array().cast(f"array<{kind}>").alias("done"))
    settled = F.aggregate("items", start, lambda acc, x: _settled(acc, x, seed))
    finished.append(last.select(*columns, F.explode(settled["done"]).alias("item")))
    out = finished[0]
    for more in finished[1:]:
        out = out.union(more)
    return out.select("item.doc_id", "source", F.col("item.size").cast("long").alias("size"), "source_size", "target", "item.copies")


def rotating_weights(docs: DataFrame) -> DataFrame:
    """Weights 1, 2, 3, 1, ... for the sources in code point order, null last."""
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source")))
    return docs.select("source").distinct().select("source", ((place - 1) % 3 + 1).alias("weight"))


def sized(docs: DataFrame) -> DataFrame:
    """Documents with their number of words as ``size``; a null text has none."""
    return docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).alias("size"))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of the stored documents takes from each, with rotating source weights."""
    docs = documents(spark, folder)
    mix = mix_sources(sized(docs), rotating_weights(docs))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies")
