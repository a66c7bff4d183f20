"""Personal data in texts: fixed formats, and identifiers found through their contexts.

Four formats are matched as such: e-mail addresses, IP addresses, payment card numbers and
international phone numbers. They also serve as seeds. The two words before a seed form a lexical
pattern, and other identifier-like strings behind the same pattern are candidates.
Patterns and strings form a graph that is scored in turns: a pattern is as good as the share of
its occurrences in the corpus that lead to known identifiers, and a string is as good as the patterns that
lead to it. Strings that reach a high score count as identifiers of the seeds' kind.
"""

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickfunnel.llm import textarrays as ta
from clickfunnel.llm.tables import documents, stored, texts

KINDS = ("email", "ip", "card", "phone")
CONTEXT_WORDS = 2
_CELL_BITS = 24
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_NUMBER = re.compile(r"[0-9][0-9().\x20/-]*[0-9]")
_WORD_EDGE = re.compile(r"[\x20\x09-\x0D]")
_NOT_DIGIT = re.compile(r"[^0-9]+")


def _passes_luhn(digits: str) -> bool:
    doubled = [int(x) * 2 for x in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(x - 9 * (x > 9) for x in doubled)) % 10 == 0


def formatted_spans(text: str) -> list[tuple[int, int, str]]:
    """Start, end and kind of everything in one of the fixed formats, by start and then kind.

    Every pattern is matched in linear time: an address is found by its ``@`` and read backwards.
    """
    found, last = [], 0
    for match in _DOMAIN.finditer(text):
        start = match.start()
        while start > last and text[start - 1] in _LOCAL:
            start -= 1
        if start < match.start():
            found.append((start, match.end(), "email"))
            last = match.end()
    for match in _IP.finditer(text):
        if all(len(x.lstrip("0")) < 4 and int(x) < 256 for x in match[0].split(".")):
            found.append((*match.span(), "ip"))
    for match in _CARD.finditer(text):
        digits = _NOT_DIGIT.sub("", match[0])
        if 14 <= len(digits) <= 19 and _passes_luhn(digits):
            found.append((*match.span(), "card"))
    for match in _PHONE.finditer(text):
        if 10 <= len(_NOT_DIGIT.sub("", match[0])) <= 15:
            found.append((*match.span(), "phone"))
    return sorted(found, key=lambda x: (x[0], KINDS.index(x[2])))


def _candidates(text: str, known: list[tuple[int, int, str]]) -> list[tuple[int, int, None]]:
    """Other strings that could be identifiers: numbers of seven digits or more, and words with an ``@``."""
    found = [m.span() for m in _NUMBER.finditer(text) if len(_NOT_DIGIT.sub("", m[0])) >= 7]
    at = text.find("@")
    while at >= 0:
        end = _WORD_EDGE.search(text, at)
        end = end.start() if end else len(text)
        start = at
        while start and text[start - 1] in _LOCAL:
            start -= 1
        found.append((start, end))
        at = text.find("@", end)
    taken = sorted((a, b) for a, b, _ in known)
    starts, reach = [a for a, _ in taken], [0, *accumulate((b for _, b in taken), max)]
    # A span is free if those that begin before its end have all ended by its start.
    return [(a, b, None) for a, b in found if b - a > 3 and reach[bisect_left(starts, b)] <= a]


def _mentions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Formatted spans of every text, and all possible identifiers with the hash of the words before them."""
    span = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())])
    mention = pa.struct([*span, ("string", pa.string()), ("context", pa.int64())])
    for piece in ta.pieces(batches, "text"):
        found = ta.words(piece.column("text"), lower=True)
        spans, mentions = [], []
        for i, text in enumerate(piece.column("text").to_pylist()):
            known = formatted_spans(text or "")
            spans.append([{"start": a, "end": b, "kind": kind} for a, b, kind in known])
            mentions.append([])
            size, upto = int(found.offsets[i]), 0
            for a, b, kind in sorted([*known, *_candidates(text or "", known)], key=lambda x: x[:2]):
                size, upto = size + len(text[upto:a].encode()), a
                word = int(np.searchsorted(found.starts, size, "right")) - 1
                if word - CONTEXT_WORDS >= found.first[i]:
                    context = ta.run_hashes(
                        found.hashes[word - CONTEXT_WORDS : word], np.array([0]), np.array([CONTEXT_WORDS]), ta.WINDOW_BASES[0]
                    )
                    mentions[-1].append(
                        {"start": a, "end": b, "kind": kind, "string": text[a:b].lower(), "context": int(context.view(np.int64)[0])}
                    )
        yield pa.record_batch(
            {
                "doc_id": piece.column("doc_id"),
                "text_key": piece.column("text_key"),
                "known": pa.array(spans, pa.list_(span)),
                "mentions": pa.array(mentions, pa.list_(mention)),
            }
        )


def _context_counts(docs: DataFrame, contexts: DataFrame) -> DataFrame:
    """How often each of ``contexts`` stands before any word of the corpus.

    A bit map of fixed size (2 MB) tells the scan which contexts matter. It may let others
    pass, which the join then drops.
    """
    cell = F.shiftrightunsigned("context", 64 - _CELL_BITS)
    bits = contexts.select(F.shiftright(cell, 5).alias("block"), F.call_function("shiftleft", F.lit(1).cast("long"), (cell % 32).cast("int")).alias("bit"))
    bits = bits.groupBy("block").agg(F.bit_or("bit").alias("bits")).toArrow()
    cells = np.zeros(1 << (_CELL_BITS - 5), np.int64)
    cells[bits.column("block").to_numpy()] = bits.column("bits").to_numpy()
    shared = docs.sparkSession.sparkContext.broadcast(cells.astype(np.uint32))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in ta.pieces(batches, "text"):
            found = ta.words(piece.column("text"), lower=True)
            starts, _ = ta.windows(found, CONTEXT_WORDS + 1)
            hashes = ta.run_hashes(found.hashes, starts, starts + CONTEXT_WORDS, ta.WINDOW_BASES[0])
            cell = hashes >> np.uint64(64 - _CELL_BITS)
            hit = (shared.value[cell >> np.uint64(5)] >> (cell & np.uint64(31)).astype(np.uint32)) & np.uint32(1) == 1
            context, n = np.unique(hashes[hit].view(np.int64), return_counts=True)
            yield pa.record_batch({"context": context, "n": n.astype(np.int64)})

    counts = docs.select("text").mapInArrow(counted, "context long, n long").groupBy("context").agg(F.sum("n").alias("n"))
    return counts.join(contexts, "context", "left_semi")


def find_personal_data(
    docs: DataFrame, rounds: int = 3, least_seeds: int = 3, least_confidence: float = 0.6
) -> DataFrame:
    """Personal data of every row: ``doc_id``, ``text_key``, ``known`` and ``discovered``.

    Both are lists of spans (``start``, ``end`` exclusive, in code points, and ``kind``), by start. ``known`` has
    the fixed formats, ``discovered`` what their contexts led to: a pattern needs ``least_seeds`` different
    identifiers, and a string a confidence of ``least_confidence``. ``text_key`` is a
    hash of the text, which tells rows with the same id apart. Null and empty texts have no
    spans; an empty table gives an empty result; other columns are ignored.
    """
    docs = texts(docs).select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    kind = docs.schema["doc_id"].dataType.simpleString()
    span = "start: bigint, end: bigint, kind: string"
    scanned = docs.mapInArrow(
        _mentions,
        f"doc_id {kind}, text_key long, known array<struct<{span}>>, mentions array<struct<{span}, string: string, context: bigint>>",
    )
    scanned = stored(scanned, "mentions")
    mentions = scanned.select("doc_id", "text_key", F.explode("mentions").alias("m")).select("doc_id", "text_key", "m.*")
    edges = mentions.groupBy("context", "string").agg(F.max("kind").alias("seed"), F.count("*").alias("times"))
    # Only a context that leads to enough different strings can become a pattern.
    contexts = edges.groupBy("context").agg(F.count("*").alias("strings")).where(F.col("strings") >= least_seeds)
    counts = _context_counts(docs, stored(contexts.select("context"), "contexts"))
    edges = stored(edges.join(counts, "context"), "pattern-graph")

    seeds = edges.where("seed is not null").select("string", F.col("seed").alias("kind"), F.lit(1.0).alias("confidence"), F.lit(True).alias("is_seed"))
    strings = seeds.distinct()
    for _ in range(rounds):
        patterns = (
            edges.join(strings, "string")
            .groupBy("context", "kind")
            .agg((F.sum(F.col("times") * F.col("confidence")) / F.max("n")).alias("share"), F.count("*").alias("seeds"))
            .where(F.col("seeds") >= least_seeds)
        )
        led_to = edges.where("seed is null").join(patterns, "context").groupBy("string", "kind")
        scored = led_to.agg((1 - F.exp(F.sum(F.log1p(-F.least("share", F.lit(0.999)))))).alias("confidence"))
        scored = scored.where(F.col("confidence") >= least_confidence).withColumn("is_seed", F.lit(False))
        strings = stored(seeds.distinct().union(scored), "identifiers")

    new = strings.where("not is_seed").groupBy("string").agg(F.max_by("kind", F.struct("confidence", "kind")).alias("kind"))
    spans = mentions.where("kind is null").drop("kind").join(new, "string")
    spans = spans.groupBy("doc_id", "text_key").agg(F.array_sort(F.collect_set(F.struct("start", "end", "kind"))).alias("discovered"))
    spans = spans.select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"), "discovered")
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_key") == F.col("_key"))
    joined = scanned.drop("mentions").join(spans, same, "left").drop("_id", "_key")
    return joined.withColumn("discovered", F.coalesce("discovered", F.array().cast(f"array<struct<{span}>>")))


def masked(docs: DataFrame, found: DataFrame) -> DataFrame:
    """``docs`` with every span that ``find_personal_data`` returned replaced by its kind in angle brackets.

    Overlapping spans become one, named after the first. Texts without spans stay as they are.
    """

    names = docs.columns

    def replaced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for text, spans in zip(batch.column("text").to_pylist(), batch.column("_spans").to_pylist(), strict=True):
                parts, at = [], 0
                for span in sorted(spans or [], key=lambda x: (x["start"], -x["end"])):
                    if span["start"] >= at:
                        parts += [text[at : span["start"]], f"<{span['kind']}>"]
                    at = max(at, span["end"])
                texts.append("".join([*parts, text[at:]]) if parts else text)
            columns = {c: batch.column(c) for c in names} | {"text": pa.array(texts, pa.string())}
            yield pa.record_batch(columns)

    spans = found.select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"), F.concat("known", "discovered").alias("_spans"))
    spans = spans.where(F.size("_spans") > 0).dropDuplicates(["_id", "_key"])
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_key"))
    return texts(docs).join(spans, same, "left").select(*names, "_spans").mapInArrow(replaced, docs.schema)


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal data in the stored documents."""
    found = find_personal_data(documents(spark, folder))
    order = F.array(*[F.lit(x) for x in KINDS])

    def written(spans: str) -> F.Column:
        keyed = F.transform(spans, lambda x: F.struct(x["start"], F.array_position(order, x["kind"]), x["end"], x["kind"].alias("kind")))
        return F.array_join(F.transform(F.array_sort(keyed), lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    kinds = F.transform("known", lambda x: x["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select(
        "doc_id", *counts, F.sha2(written("known"), 256).alias("base_sha256"), written(F.concat("known", "discovered")).alias("spans")
    )
