"""Near-duplicate documents by MinHash, signature banding and verified links.

Two documents are linked when the Jaccard similarity of their word-shingle sets
reaches a threshold; documents connected through links form one class. The work
runs in these steps:

1. Every document gets the minima of many universal hashes over its shingles,
   and one key per band of consecutive minima. Documents with equal sets collapse
   to the one with the smallest id.
2. In each bucket (documents sharing a band key) every member is paired with the
   bucket's most central member, the one that shares most buckets with others.
   Pairs whose signatures promise enough similarity are confirmed on full sets.
3. Buckets that still hold several components are finished exactly: every member
   outside the bucket's largest component is compared with that component and with the
   other members outside. That happens in blocks, first on signatures, then on full sets, and only
   links leave a block, so neither all pairs nor a cap on bucket sizes is needed.

With 40 bands of 6 minima a pair at similarity 0.8 shares no bucket with
probability 5e-6, and less above it.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickfunnel.llm import textarrays as ta
from clickfunnel.llm.components import components
from clickfunnel.llm.tables import documents, stored, texts

BANDS, ROWS = 40, 6
BLOCK_ROWS = 250
_random = np.random.default_rng(20240402)
_SLOPES = _random.integers(0, 1 << 31, BANDS * ROWS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = _random.integers(0, 1 << 32, BANDS * ROWS, dtype=np.uint32)
# Four standard deviations below the threshold, plus the chance matches of 8-bit minima.
_SLACK = 0.13


def shingle_sets(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of all documents, and each document's first position in them.

    A document of fewer than ``size`` words has its whole word sequence as only shingle.
    """
    found = ta.words(column, lower=True)
    starts, docs = ta.windows(found, size)
    short = np.flatnonzero((found.counts > 0) & (found.counts < size))
    starts = np.concatenate([starts, found.first[:-1][short]])
    ends = np.minimum(starts + size, np.concatenate([starts[: len(docs)] + size, found.first[1:][short]]))
    docs = np.concatenate([docs, short])
    hashes = ta.run_hashes(found.hashes, starts, ends, ta.WINDOW_BASES[0])
    # One sort serves all documents: the document's number goes above 52 bits of hash.
    keys = np.unique(docs.astype(np.uint64) << np.uint64(52) | hashes >> np.uint64(12))
    first = np.searchsorted(keys >> np.uint64(52), np.arange(len(column) + 1, dtype=np.uint64))
    return keys & np.uint64((1 << 52) - 1), first


def _minima(values: np.ndarray) -> np.ndarray:
    least = np.full(len(_SLOPES), 0xFFFFFFFF, np.uint32)
    for at in range(0, len(values), 2048):
        part = values[None, at : at + 2048] * _SLOPES[:, None]
        part += _SHIFTS[:, None]
        np.minimum(least, part.min(axis=1), out=least)
    return least


def _signature_batches(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for piece in ta.pieces(batches, "text"):
        keys, first = shingle_sets(piece.column("text"), size)
        scrambled = ta.mix(keys)
        again = ta.mix(scrambled ^ np.uint64(ta.WINDOW_BASES[1]))
        sums = [np.concatenate([np.zeros(1, np.uint64), np.cumsum(x)]) for x in (scrambled, again)]
        set_keys = np.stack([x[first[1:]] - x[first[:-1]] for x in sums], axis=1).view(np.int64)
        small = (scrambled >> np.uint64(32)).astype(np.uint32)
        minima = np.stack([_minima(small[a:b]) for a, b in zip(first[:-1], first[1:], strict=True)])
        spread = ta.mix(minima.astype(np.uint64) + np.uint64(1))
        bands = spread.reshape(-1, BANDS, ROWS) * ta.powers(ta.WINDOW_BASES[0], ROWS)
        bands = ta.mix(bands.sum(axis=2, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64))
        yield pa.record_batch(
            {
                "doc_id": piece.column("doc_id"),
                "n_shingles": np.diff(first).astype(np.int64),
                "set_a": set_keys[:, 0],
                "set_b": set_keys[:, 1],
                "signature": pa.array([x.tobytes() for x in (spread & np.uint64(255)).astype(np.uint8)], pa.binary()),
                "bands": pa.ListArray.from_arrays(
                    pa.array(np.arange(0, bands.size + 1, BANDS, dtype=np.int32)), pa.array(bands.view(np.int64).ravel())
                ),
            }
        )


def signatures(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Set size, 128-bit set key, 8-bit minima and band keys of every document."""
    return texts(docs, "doc_id", "text").mapInArrow(
        lambda batches: _signature_batches(batches, shingle_words),
        f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_shingles long, set_a long, set_b long, signature binary, bands array<long>",
    )


def _promising(pairs: DataFrame, signs: DataFrame, threshold: float) -> DataFrame:
    """Pairs ``a``, ``b`` whose signatures agree about as often as the threshold asks."""

    @F.pandas_udf("double")
    def agreement(a: pd.Series, b: pd.Series) -> pd.Series:
        left, right = (np.frombuffer(b"".join(x), np.uint8).reshape(len(x), -1) for x in (a, b))
        return pd.Series((left == right).mean(axis=1))

    left = signs.select(F.col("doc_id").alias("a"), F.col("signature").alias("sign_a"))
    right = signs.select(F.col("doc_id").alias("b"), F.col("signature").alias("sign_b"))
    scored = pairs.join(left, "a").join(right, "b").select("a", "b", agreement("sign_a", "sign_b").alias("likeness"))
    return scored.where(F.col("likeness") >= threshold - _SLACK)


def _confirmed(pairs: DataFrame, full: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Pairs whose full shingle sets share at least ``percent`` of their union."""

    def enough(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in ta.pieces(batches, "text_a", "text_b"):
            (keys_a, at_a), (keys_b, at_b) = (shingle_sets(piece.column(c), shingle_words) for c in ("text_a", "text_b"))
            good = []
            for i in range(piece.num_rows):
                a, b = keys_a[at_a[i] : at_a[i + 1]], keys_b[at_b[i] : at_b[i + 1]]
                shared = len(np.intersect1d(a, b, assume_unique=True))
                good.append(100 * shared >= percent * (len(a) + len(b) - shared))
            yield piece.select(["a", "b"]).filter(pa.array(good, pa.bool_()))

    left = full.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a"))
    right = full.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b"))
    kind = full.schema["doc_id"].dataType.simpleString()
    both = pairs.select("a", "b").join(left, "a").join(right, "b")
    return both.select("a", "b", "text_a", "text_b").mapInArrow(enough, f"a {kind}, b {kind}")


def _in_blocks(outside: DataFrame, members: DataFrame, values: DataFrame, match: Callable) -> DataFrame:
    """Compare documents outside a component with its members and with each other, in blocks of bounded size.

    ``outside`` has ``doc_id``, its own ``component`` and the ``target`` component; ``values`` has what ``match``
    compares. Returns one match ``a``, ``b`` for each document, block and component that it meets there.
    """
    targets = outside.select("target").distinct()
    inside = members.join(targets, F.col("component") == F.col("target")).select("doc_id", "component", "target")
    sides = stored(
        outside.withColumn("asks", F.lit(True)).union(inside.union(outside.select(*inside.columns)).withColumn("asks", F.lit(False))), "block-rows"
    )
    counts = sides.groupBy("target").agg(F.count_if("asks").alias("n_a"), F.count_if(~F.col("asks")).alias("n_b"))
    blocks = [F.ceil(F.col(x) / BLOCK_ROWS) for x in ("n_a", "n_b")]
    own, other = F.when(F.col("asks"), blocks[0]).otherwise(blocks[1]), F.when(F.col("asks"), blocks[1]).otherwise(blocks[0])
    rows = sides.join(counts, "target").join(values, "doc_id")
    rows = rows.select("doc_id", "component", "target", "asks", "value", F.pmod(F.xxhash64("doc_id"), own).alias("own"), F.explode(F.sequence(F.lit(0).cast("long"), other - 1)).alias("other"))
    cell = F.when(F.col("asks"), F.struct("own", F.col("other").alias("b"))).otherwise(F.struct(F.col("other").alias("own"), F.col("own").alias("b")))
    groups = sides.count() // (4 * BLOCK_ROWS) + 1
    rows = rows.select("doc_id", "component", "target", "asks", "value", F.xxhash64("target", cell).alias("cell"))
    kind = members.schema["doc_id"].dataType.simpleString()

    def compared(rows: pa.Table) -> pa.Table:
        cells, asks = rows.column("cell").to_numpy(), rows.column("asks").to_numpy()
        ids, parts = rows.column("doc_id").to_pylist(), rows.column("component").to_pylist()
        order, found = np.argsort(cells, kind="stable"), {}
        for same in np.split(order, np.flatnonzero(np.diff(cells[order])) + 1):
            left, right = same[asks[same]], same[~asks[same]]
            if len(left) and len(right):
                target = rows.column("target")[int(left[0])].as_py()
                values = [rows.column("value").take(pa.array(x)) for x in (left, right)]
                for i, hits in zip(left, match(*values), strict=True):
                    for j in right[hits]:
                        if parts[i] != parts[j]:
                            found[ids[i], target, parts[j]] = ids[j]
        a, target = [x[0] for x in found], [x[1] for x in found]
        return pa.table({"a": a, "b": list(found.values()), "target": target}, schema=pa.schema([(x, rows.schema.field("doc_id").type) for x in ("a", "b", "target")]))

    return rows.groupBy(F.pmod("cell", F.lit(groups))).applyInArrow(compared, f"a {kind}, b {kind}, target {kind}")


def _alike(least: float) -> Callable:
    """Match signatures that agree in at least a share ``least`` of their minima."""

    def match(left: pa.ChunkedArray, right: pa.ChunkedArray) -> Iterator[np.ndarray]:
        a, b = (np.frombuffer(b"".join(x.to_pylist()), np.uint8).reshape(len(x), -1) for x in (left, right))
        return ((b == x).mean(axis=1) >= least for x in a)

    return match


def _linked(shingle_words: int, percent: int) -> Callable:
    """Match texts whose full shingle sets share at least ``percent`` of their union."""

    def match(left: pa.ChunkedArray, right: pa.ChunkedArray) -> Iterator[np.ndarray]:
        (keys_a, at_a), (keys_b, at_b) = (shingle_sets(pa.concat_arrays(x.chunks), shingle_words) for x in (left, right))
        owner, sizes = np.repeat(np.arange(len(right)), np.diff(at_b)), np.diff(at_b)
        order = np.argsort(keys_b, kind="stable")
        keys_b, owner = keys_b[order], owner[order]
        for i in range(len(left)):
            keys = keys_a[at_a[i] : at_a[i + 1]]
            low, high = np.searchsorted(keys_b, keys, "left"), np.searchsorted(keys_b, keys, "right")
            n = high - low
            hits = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(low, n)
            shared = np.bincount(owner[hits], minlength=len(right))
            yield 100 * shared >= percent * (len(keys) + sizes - shared)

    return match


def near_duplicate_classes(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Class of every document: ``doc_id``, ``n_shingles``, ``component_id``, ``kept``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Words are
    compared with A-Z in lower case. ``component_id`` is the smallest id reachable
    over links of at least ``percent`` percent Jaccard similarity, and ``kept``
    marks the document carrying it. Null, empty and blank texts have no shingles
    and stay alone. Repeated rows are all returned, with one class; an id given to
    different texts is compared by one of them. An empty table gives an empty result.
    """
    signs = stored(signatures(docs, shingle_words), "signatures")
    kind = signs.schema["doc_id"].dataType
    sets = ["set_a", "set_b"]
    filled = signs.where("n_shingles > 0")
    firsts = filled.groupBy(*sets).agg(F.min("doc_id").alias("first_id"))
    same = stored(signs.select("doc_id", "n_shingles", *sets).join(firsts, sets, "left"), "equal-sets")
    heads = same.where("doc_id = first_id").select("doc_id").distinct()
    heads = filled.join(heads, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select("doc_id", "signature", "bands")
    entries = heads.select("doc_id", F.explode("bands").alias("band"))
    shared = entries.groupBy("band").agg(F.count("*").alias("members")).where("members > 1")
    entries = stored(entries.join(shared, "band"), "buckets")

    weight = entries.groupBy("doc_id").agg(F.sum("members").alias("weight"))
    central = (
        entries.join(weight, "doc_id")
        .groupBy("band")
        .agg(F.max_by("doc_id", F.struct("weight", "doc_id")).alias("b"))
    )
    clustered = stored(heads.select("doc_id", "signature").join(weight.select("doc_id"), "doc_id", "left_semi"), "clustered")
    # Without the hint small inputs would be joined in another way, and say little about large ones.
    full = docs.select("doc_id", "text").hint("merge").join(clustered.select("doc_id"), "doc_id", "left_semi")
    full = stored(full.dropDuplicates(["doc_id"]), "clustered-texts")

    pairs = entries.join(central, "band").where("doc_id != b").select(F.col("doc_id").alias("a"), "b").distinct()
    likely = stored(_promising(pairs, clustered, percent / 100), "likely-pairs")
    best = likely.groupBy("a").agg(F.max_by("b", F.struct("likeness", "b")).alias("b"))
    links = stored(_confirmed(best, full, shingle_words, percent), "links")
    found = components(links)

    members = clustered.select("doc_id").join(found, F.col("doc_id") == F.col("node"), "left")
    members = stored(members.select("doc_id", F.coalesce("component", "doc_id").alias("component")), "first-components")
    entries = entries.select("band", "doc_id").join(members, "doc_id")
    sizes = entries.groupBy("band", "component").agg(F.count("*").alias("n"))
    largest = sizes.groupBy("band").agg(F.count("*").alias("parts"), F.max_by("component", F.struct("n", "component")).alias("target"))
    outside = entries.join(largest.where("parts > 1"), "band").where("component != target")
    outside = stored(outside.select("doc_id", "component", "target").distinct(), "outside")
    near = _in_blocks(outside, members, clustered.withColumnRenamed("signature", "value"), _alike(percent / 100 - _SLACK))
    outside = stored(outside.join(near.select(F.col("a").alias("doc_id"), "target").distinct(), ["doc_id", "target"]), "near-outside")
    more = _in_blocks(outside, members, full.withColumnRenamed("text", "value"), _linked(shingle_words, percent)).select("a", "b")
    found = components(links.union(more))
    named = same.withColumn("head", F.coalesce("first_id", "doc_id"))
    joined = named.join(found, named["head"] == found["node"], "left")
    component = F.coalesce("component", "head").cast(kind)
    return joined.select("doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept"))


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate classes of the stored documents on two-word shingles at 80 percent."""
    return near_duplicate_classes(documents(spark, folder), shingle_words=2)
