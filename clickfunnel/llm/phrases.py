"""Phrases whose words occur together more often than chance would have it, per language.

A phrase has two to five words and lies within a clause. It is scored by how much more frequent it is than its two parts would
make it, at the cut where that is least. Phrases that occur only inside a longer one are left out.

Counting all runs of words would shuffle more than the texts. A phrase is no more frequent than any part of it, so lengths are counted
one after the other, and only phrases whose parts are frequent reach the next count. Frequent ones are
passed to the tasks as a bit map of fixed size. Should it fill up, more phrases are counted, and none is lost.

Every task cuts its texts into shards and builds an FM-index over the word ids of each: the order of its suffixes up to the longest
phrase, and the word before every suffix. All occurrences of a phrase lie next to each other in that order. Going to the suffixes one word on and back
extends the intervals of all phrases by one word to the left, and tells each interval the two phrases that it extends: the one without its
last word and the one without its first. The counts of all shards are then added up.
"""

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickfunnel.llm import textarrays as ta
from clickfunnel.llm.tables import documents, stored, texts

LONGEST = 5
UNKNOWN_LANGUAGE = "und"
SHARD_WORDS = 1 << 19
TEXT_BYTES = 1 << 19
MAP_BITS = 1 << 26
_BASE = ta.WINDOW_BASES[0]

_BYTES = np.arange(256, dtype=np.uint8)
_BYTES[65:91] += 32
_BYTES[list(b".,;:!?\n\v\f\r")] = 10


def _language_keys(column: pa.Array) -> np.ndarray:
    """A number for the language of every row."""
    column = pc.fill_null(column, UNKNOWN_LANGUAGE).dictionary_encode()
    keys = [int.from_bytes(blake2b(x.encode(), digest_size=8).digest(), "little") for x in column.dictionary.to_pylist()]
    return np.array(keys, np.uint64)[column.indices.to_numpy()]


def _words(batch: pa.RecordBatch) -> tuple[ta.Words, np.ndarray, np.ndarray]:
    """Words of texts, their ids, and whether the next word follows in the same clause. Ids differ between languages."""
    data, offsets = ta.text_bytes(batch.column("text"))
    column = pa.LargeStringArray.from_buffers(batch.num_rows, pa.py_buffer(offsets), pa.py_buffer(_BYTES[data]))
    found = ta.words(column)
    ids = ta.mix(found.hashes + np.repeat(_language_keys(batch.column("lang")), found.counts))
    breaks = np.concatenate([[0], np.cumsum(found.data == 10)])
    joined = np.append(breaks[found.ends[:-1]] == breaks[found.starts[1:]], False)[: len(ids)]
    joined[found.first[1:][found.counts > 0] - 1] = False
    return found, ids, joined


def _counted_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct words of a task's texts, with their languages and counts."""

    def combined(parts: list[pa.Table]) -> pa.Table:
        rows = pa.concat_tables(parts)
        ids, first, group = np.unique(rows["word"].to_numpy(), return_index=True, return_inverse=True)
        counts = np.bincount(group, rows["n"].to_numpy()).astype(np.int64)
        return rows.take(pa.array(first)).set_column(3, "n", pa.array(counts, pa.int64()))

    parts, waiting = [], 0
    for batch in ta.pieces(batches, "text", size=TEXT_BYTES):
        found, ids, _ = _words(batch)
        ids, first, counts = np.unique(ids, return_index=True, return_counts=True)
        # Odd elements hold the words, even ones what lies between them.
        starts, ends = found.starts[first], found.ends[first]
        order = np.argsort(starts)
        edges = np.concatenate([np.stack([starts[order], ends[order]], axis=1).ravel(), [len(found.data)]])
        text = pa.LargeStringArray.from_buffers(2 * len(ids), pa.py_buffer(edges), pa.py_buffer(found.data)).take(pa.array(np.arange(len(ids)) * 2))
        docs = np.searchsorted(found.first, first[order], "right") - 1
        lang = pc.fill_null(batch.column("lang"), UNKNOWN_LANGUAGE).take(pa.array(docs)).cast(pa.string())
        parts.append(pa.table({"word": ids[order].view(np.int64), "lang": lang, "text": text.cast(pa.string()), "n": counts[order]}))
        waiting += len(ids)
        if waiting > SHARD_WORDS:
            parts = [combined(parts)]
            waiting = 0
            if parts[0].num_rows > SHARD_WORDS // 2:
                yield from parts.pop().to_batches()
    if parts:
        yield from combined(parts).to_batches()


class PhraseIndex:
    """FM-index of word runs: suffixes in the order of their first ``depth`` words, and the word before each."""

    def __init__(self, words: np.ndarray, joined: np.ndarray, depth: int):
        """``joined`` tells which words the next one continues; no phrase crosses the other places."""
        self.alphabet, ids = np.unique(words, return_inverse=True)
        # A zero ends every run.
        place = np.arange(len(words)) + np.concatenate([[0], np.cumsum(~joined[:-1])]) if len(words) else np.zeros(0, int)
        self.text = np.zeros(len(words) + int((~joined).sum()) + depth, np.int64)
        self.text[place] = ids + 1
        rank, known = self.text, 1
        while known < depth:
            step = min(known, depth - known)
            pair = rank * (int(rank.max()) + 1) + np.roll(rank, -step)
            rank, known = np.unique(pair, return_inverse=True)[1], known + step
        self.rows = np.argsort(rank, kind="stable")
        self.first = self.text[self.rows]
        before = self.text[self.rows - 1]
        # Row i begins with the word before row onward[i], and goes on like that row.
        self.onward = np.argsort(before, kind="stable")

    def phrases(self, keep: list, shortest: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Length, first places in ``text`` and counts of all phrases with at least ``shortest`` words, length by length.

        ``keep`` has a function for each length. It takes the phrases' first places and tells which of them may be part of
        a longer phrase. The last length has none.
        """
        opens = np.append(True, self.first[1:] != self.first[:-1])
        single, useful = opens, self.first > 0
        for length in range(1, len(keep) + 2):
            if length > 1:
                label = np.cumsum(opens)[self.onward]
                opens = single | np.append(True, label[1:] != label[:-1])
                useful = useful & useful[self.onward]
            starts = np.flatnonzero(opens)
            good = useful[starts]
            if length >= shortest:
                yield length, self.rows[starts[good]], np.diff(np.append(starts, len(opens)))[good]
            if length <= len(keep):
                good[good] = keep[length - 1](self.rows[starts[good]])
                useful = np.repeat(good, np.diff(np.append(starts, len(opens))))


def phrase_ids(words: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Hashes of the phrases of ``length`` words that begin at ``starts``."""
    out = np.zeros(len(starts), np.uint64)
    for i in range(length):
        out = ta.mix(out * np.uint64(_BASE) + words[starts + i])
    return out


def _counted_phrases(batches: Iterator[pa.RecordBatch], maps: list[np.ndarray], longest: int) -> Iterator[pa.RecordBatch]:
    """Phrases of each shard with more words than ``maps`` has bit maps, up to ``longest``: their beginning, last word and count."""

    def shard(parts: list) -> Iterator[pa.RecordBatch]:
        words, joined = (np.concatenate(x) for x in zip(*parts, strict=True))
        index = PhraseIndex(words, joined, longest)
        spelled = np.concatenate([np.zeros(1, np.uint64), index.alphabet])[index.text]

        def frequent(length: int):
            return lambda starts: _marked(maps[length - 1], phrase_ids(spelled, starts, length)) if length <= len(maps) else np.ones(len(starts), bool)

        for length, starts, counts in index.phrases([frequent(i) for i in range(1, longest)], len(maps) + 1):
            begin, last = phrase_ids(spelled, starts, length - 1), spelled[starts + length - 1]
            columns = [np.full(len(starts), length, np.int8), begin.view(np.int64), last.view(np.int64), counts.astype(np.int64)]
            yield from pa.table(columns, ["length", "begin", "last", "n"]).to_batches(1 << 16)

    parts, waiting = [], 0
    for batch in ta.pieces(batches, "text", size=TEXT_BYTES):
        _, words, joined = _words(batch)
        used = _marked(maps[0], phrase_ids(words, np.arange(len(words)), 1))
        joined[:-1] &= used[1:]
        joined &= used
        # Words without neighbours are in no phrase.
        used = joined | np.append(False, joined[:-1])[: len(joined)]
        parts.append((words[used], joined[used]))
        waiting += len(parts[-1][0])
        if waiting > SHARD_WORDS:
            yield from shard(parts)
            parts, waiting = [], 0
    if waiting:
        yield from shard(parts)


def _marked(bits: np.ndarray, ids: np.ndarray) -> np.ndarray:
    at = ids & np.uint64(MAP_BITS - 1)
    return (bits[(at >> np.uint64(3)).astype(np.int64)] >> (at & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def _bit_map(phrases: DataFrame) -> np.ndarray:
    """Bit map of the phrases' ids, of MAP_BITS bits whatever their number."""
    at = F.col("id").bitwiseAND(MAP_BITS - 1)
    # Bucket numbers count from 1 for positions above 0.
    blocks = phrases.groupBy(F.floor(at / 32768).cast("int").alias("block")).agg(F.bitmap_construct_agg(F.pmod(at, F.lit(32768))).alias("bits"))
    bits = np.zeros(MAP_BITS // 8, np.uint8)
    for row in blocks.collect():
        bits[row.block * 4096 : (row.block + 1) * 4096] = np.frombuffer(row.bits, np.uint8)
    return bits


def _with_parts(phrases: DataFrame) -> DataFrame:
    """Phrases with their ``id`` and the ids of their two parts at every cut."""

    def named(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("words")
            words, starts = lists.values.to_numpy().view(np.uint64), lists.offsets.to_numpy()
            sizes, starts = np.diff(starts), starts[:-1]
            ids, cuts = np.zeros(len(starts), np.uint64), np.zeros((len(starts), 2, LONGEST), np.uint64)
            for size in np.unique(sizes):
                rows = np.flatnonzero(sizes == size)
                ids[rows] = phrase_ids(words, starts[rows], size)
                for k in range(1, size):
                    cuts[rows, 0, k - 1] = phrase_ids(words, starts[rows], k)
                    cuts[rows, 1, k - 1] = phrase_ids(words, starts[rows] + k, size - k)
            sides = [pa.array(list(cuts[:, i].view(np.int64)), pa.list_(pa.int64())) for i in (0, 1)]
            out = {"words": lists, "n": batch.column("n"), "id": ids.view(np.int64), "firsts": sides[0], "rests": sides[1]}
            yield pa.RecordBatch.from_pydict(out)

    return phrases.select("words", "n").mapInArrow(named, "words array<long>, n long, id long, firsts array<long>, rests array<long>")


def frequent_phrases(docs: DataFrame, least_count: int, longest: int = LONGEST) -> tuple[DataFrame, DataFrame]:
    """All words, and all phrases of up to ``longest`` words that occur at least ``least_count`` times in their language."""
    read = texts(docs, "text", F.col("lang").cast("string").alias("lang"))
    words = read.mapInArrow(_counted_words, "word long, lang string, text string, n long")
    words = stored(words.groupBy("word", "lang", "text").agg(F.sum("n").alias("n")), "phrase-words")
    found = words.where(F.col("n") >= least_count).select(F.array("word").alias("words"), "n")
    levels, maps = [stored(_with_parts(found), "phrases-1")], []
    while len(levels) < longest:
        maps.append(_bit_map(levels[-1]))
        # From four words on so few are left that all lengths fit one count.
        until = len(maps) + 1 if len(maps) < 3 else longest
        shared = docs.sparkSession.sparkContext.broadcast(maps)
        counts = read.mapInArrow(lambda x: _counted_phrases(x, shared.value, until), "length byte, begin long, last long, n long")
        counts = counts.groupBy("length", "begin", "last").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)
        counts = stored(counts, "phrase-counts")
        for length in range(len(maps) + 1, until + 1):
            begun = levels[-1].select(F.col("id").alias("begin"), "words")
            longer = counts.where(F.col("length") == length).join(begun, "begin")
            longer = longer.select(F.concat("words", F.array("last")).alias("words"), "n")
            levels.append(stored(_with_parts(longer), f"phrases-{length}"))
    phrases = levels[0]
    for level in levels[1:]:
        phrases = phrases.union(level)
    return words, phrases


def collocations(docs: DataFrame, least_count: int = 100, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``.

    ``docs`` needs ``text`` and ``lang``; other columns are ignored. A null ``lang`` counts as ``und``, a null text as empty. Words are what spaces and tabs part
    within a clause, with A to Z in lower case; clauses end at line breaks and any of ``.,;:!?``. A phrase occurs ``a`` times, at least
    ``least_count``, and ``n`` is the number of all words of the language. A cut gives two parts that occur ``l`` and ``r`` times, and the score
    ``1000 * a * n / (l * r)``, rounded down. The cut with the lowest score counts, the first among equals. Phrases that always occur
    inside a longer one of up to five words are left out. Equal scores rank by ``a``, then by the phrase.
    """
    words, phrases = frequent_phrases(docs, least_count)
    totals = words.groupBy("lang").agg(F.sum("n").alias("total"))
    several = phrases.where(F.size("words") > 1)
    longer = several.where(F.size("words") > 2)
    # Any longer phrase holds one that is a single word longer and at least as frequent.
    held = longer.select(F.explode(F.array(F.element_at("firsts", F.size("words") - 1), F.element_at("rests", 1))).alias("id"), F.col("n").alias("held"))
    whole = several.join(held.groupBy("id").agg(F.max("held").alias("held")), "id", "left").where("held IS NULL OR held < n")
    languages = words.where(F.col("n") >= least_count).select(F.col("word").alias("head"), "lang").join(totals, "lang")
    whole = whole.withColumn("head", F.col("words")[0]).join(languages, "head")
    counts = phrases.select("id", "n")
    cuts = whole.select("id", "words", "lang", "total", F.col("n").alias("a"), F.posexplode(F.slice(F.arrays_zip("firsts", "rests"), F.lit(1), F.size("words") - 1)).alias("cut", "part"))
    cuts = cuts.join(counts.select(F.col("id").alias("left"), F.col("n").alias("l")), F.col("part.firsts") == F.col("left"))
    cuts = cuts.join(counts.select(F.col("id").alias("right"), F.col("n").alias("r")), F.col("part.rests") == F.col("right"))
    exact = "cast(1000 * a as decimal(19, 0)) * cast(total as decimal(19, 0)) div (cast(l as decimal(19, 0)) * cast(r as decimal(19, 0)))"
    lowest = F.min(F.struct(F.expr(exact).alias("score"), "cut", "l", "r")).alias("least")
    scored = cuts.groupBy("id", "words", "lang", "total", "a").agg(lowest).select("id", "words", "lang", "total", "a", "least.score", "least.l", "least.r")
    order = [F.desc("score"), F.desc("a")]
    best = scored.withColumn("place", F.rank().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("place") <= top)
    spelled = best.select("*", F.posexplode("words").alias("at", "word")).join(words.select("word", "text"), "word")
    phrase = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", "text"))), lambda x: x["text"]), " ")
    named = spelled.groupBy("id", "lang", "total", "a", "l", "r", "score").agg(phrase.alias("phrase"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(*order, "phrase")).cast("long")
    named = named.withColumn("rank", rank).where(F.col("rank") <= top)
    return named.select("lang", "rank", "phrase", "a", "l", "r", F.col("total").alias("n"), "score")


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The top phrases of the stored documents."""
    return collocations(documents(spark, folder))
