"""Removal of passages that occur more than once in a corpus.

A window is a fixed number of consecutive words of one document. A word goes when
some window covering it has a word sequence that starts anywhere else too.

Grouping every window of a corpus would shuffle many times its size, so a count-min sketch
comes first. Each window is represented by its *anchor*, the short gram with the
smallest hash inside it: equal windows have equal anchors, and neighbouring windows
mostly share one, which leaves about one anchor per fourteen words. Every partition
counts its anchors, the counts are merged, and a window
whose anchor is estimated to occur once is unique. Estimates are never too low, so no
repeat is lost. Only the other windows are shuffled and grouped exactly, by anchor
and a 64-bit hash of the whole window.

The sketch grows with the corpus and is never gathered: it is cut into shards of a fixed size,
each for a share of all anchors, and groups of documents ask the shards about their own
anchors. The estimates also tell which anchors are very frequent; the windows of those are dealt to
several tasks by their hashes.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickfunnel.llm import textarrays as ta
from clickfunnel.llm.tables import documents, texts

GRAM_WORDS = 8
GROUP_BYTES = 2 << 20
# A shard has two rows of 2**20 cells, eight for each anchor that it is meant for.
SHARD_ANCHORS = 1 << 17
_CELL_BITS = 20
_WORD_BYTES = 6
# Level 0: an anchor that occurs once. From level 2 on, its windows are dealt to 2, 4, 8 ... tasks.
_LEVELS = np.concatenate([[2], 1 << np.arange(15, 50)])
_SKETCH = -1


def _one_array(column: pa.ChunkedArray) -> pa.Array:
    return pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], column.type)


def _anchored(found: ta.Words, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word and anchor of every window, and the anchors once for each place they stand at."""
    gram = min(GRAM_WORDS, size)
    starts, docs = ta.windows(found, gram)
    grams = ta.run_hashes(found.hashes, starts, starts + gram, ta.WINDOW_BASES[0])
    reach = size - gram + 1
    least = ta.sliding_min(grams, reach)
    begins = np.flatnonzero(starts + size <= found.first[1:][docs])
    anchors = least[begins]
    # A gram stands as an anchor if it is the minimum of at least one window that holds it.
    highest = np.zeros(len(grams) + reach - 1, np.uint64)
    highest[begins + reach - 1] = anchors
    highest = ~ta.sliding_min(~highest, reach)
    return starts[begins], anchors, grams[grams == highest]


def _by_shard(places: np.ndarray, shards: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct anchors in the order of their shards, those shards, and how often each anchor stands."""
    anchors, counts = np.unique(places, return_counts=True)
    shard = (ta.mix(anchors) % np.uint64(shards)).astype(np.int64)
    order = np.argsort(shard, kind="stable")
    return anchors[order], shard[order], counts[order]


def _messages(group: int, anchors: np.ndarray, shard: np.ndarray, counts: np.ndarray) -> pa.Table:
    """One row for each shard: the cells of its anchors in both rows of the sketch, and their counts."""
    cells = ta.mix(~anchors) & np.uint64((1 << 2 * _CELL_BITS) - 1)
    cells |= np.minimum(counts, (1 << 24) - 1).astype(np.uint64) << np.uint64(2 * _CELL_BITS)
    shards, at = np.unique(shard, return_index=True)
    parts = [cells[a:b].tobytes() for a, b in zip(at, np.append(at, len(cells))[1:], strict=True)]
    return pa.table({"shard": pa.array(shards, pa.int64()), "group": np.full(len(shards), group, np.int64), "cells": pa.array(parts, pa.binary())})


def _rows_of(cells: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of packed cells in a shard whose two rows lie one after the other."""
    low = np.uint64((1 << _CELL_BITS) - 1)
    return (cells & low).astype(np.int64), (cells >> np.uint64(_CELL_BITS) & low).astype(np.int64) + (1 << _CELL_BITS)


def _partition_sketches(batches: Iterator[pa.RecordBatch], size: int, shards: int) -> Iterator[pa.RecordBatch]:
    """Anchor counts of one partition, for each shard."""
    places = [_anchored(ta.words(x.column("text")), size)[2] for x in ta.pieces(batches, "text")]
    places = np.concatenate([np.zeros(0, np.uint64), *places])
    yield from _messages(_SKETCH, *_by_shard(places, shards)).to_batches()


def _merged_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the counts of each shard, which arrive sorted by shard, and keep the levels of cells hit more than once."""
    now, hits = None, None

    def done() -> pa.RecordBatch:
        level = np.searchsorted(_LEVELS, hits, "right")
        at = np.flatnonzero(level)
        packed = (at << 8 | level[at]).astype(np.uint32).tobytes()
        return pa.record_batch({"shard": pa.array([now], pa.int64()), "group": pa.array([_SKETCH], pa.int64()), "cells": pa.array([packed], pa.binary())})

    for batch in batches:
        for shard, cells in zip(batch.column("shard").to_pylist(), batch.column("cells").to_pylist(), strict=True):
            if shard != now:
                if now is not None:
                    yield done()
                now, hits = shard, np.zeros(2 << _CELL_BITS, np.int64)
            cells = np.frombuffer(cells, np.uint64)
            counts = (cells >> np.uint64(2 * _CELL_BITS)).astype(np.int64)
            for at in _rows_of(cells):
                np.add.at(hits, at, counts)
    if now is not None:
        yield done()


def _answers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Levels of the anchors that groups ask about; each shard's merged sketch arrives before its questions."""
    levels = np.zeros(2 << _CELL_BITS, np.uint8)
    known = np.zeros(0, np.int64)
    for batch in batches:
        shards, groups, found = [], [], []
        for shard, group, cells in zip(*(batch.column(c).to_pylist() for c in ("shard", "group", "cells")), strict=True):
            if group == _SKETCH:
                levels[known] = 0
                packed = np.frombuffer(cells, np.uint32)
                known = (packed >> np.uint32(8)).astype(np.int64)
                levels[known] = packed & np.uint32(255)
                continue
            first, second = _rows_of(np.frombuffer(cells, np.uint64))
            shards.append(shard)
            groups.append(group)
            found.append(np.minimum(levels[first], levels[second]).tobytes())
        yield pa.record_batch({"shard": pa.array(shards, pa.int64()), "group": pa.array(groups, pa.int64()), "levels": pa.array(found, pa.binary())})


def _lists_by(keys: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """Distinct keys, and the hashes of each as a list."""
    order = np.argsort(keys, kind="stable")
    distinct, at = np.unique(keys[order], return_index=True)
    offsets = pa.array(np.append(at, len(order)).astype(np.int32))
    return distinct, pa.ListArray.from_arrays(offsets, pa.array(hashes[order].view(np.int64)))


def _suspects(found: ta.Words, size: int, shards: int, levels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct windows that the sketch can't rule out: the key by which they are dealt, and their hashes."""
    starts, anchors, places = _anchored(found, size)
    asked = _by_shard(places, shards)[0]
    order = np.argsort(asked)
    level = levels[order][np.searchsorted(asked[order], anchors)] if len(asked) else np.zeros(0, np.uint8)
    maybe = level > 0
    starts, anchors, level = starts[maybe], anchors[maybe], level[maybe].astype(np.uint64)
    hashes, at = np.unique(ta.run_hashes(found.hashes, starts, starts + size, ta.WINDOW_BASES[1]), return_index=True)
    slots = hashes & ((np.uint64(1) << (level[at] - np.uint64(1))) - np.uint64(1))
    return ta.mix(anchors[at] + slots), hashes


def _repeats_across_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Windows that several groups hold, for each of those groups, from rows sorted by key.

    Of a key that goes on in the next batch, one row for each different window is carried over.
    """
    keys, groups, hashes = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    for batch in batches:
        if not batch.num_rows:
            continue
        lists = batch.column("hashes")
        lengths = np.diff(lists.offsets.to_numpy())
        keys = np.append(keys, np.repeat(batch.column("key").to_numpy(), lengths))
        groups = np.append(groups, np.repeat(batch.column("group").to_numpy(), lengths))
        hashes = np.append(hashes, lists.flatten().to_numpy())
        order = np.argsort(hashes, kind="stable")
        same = hashes[order[1:]] == hashes[order[:-1]]
        hit = order[np.append(same, False) | np.append(False, same)]
        found, repeated = _lists_by(groups[hit], hashes[hit])
        yield pa.record_batch({"group": pa.array(found, pa.int64()), "repeated": repeated})
        last = np.flatnonzero(keys == keys[-1])
        last = last[np.unique(hashes[last], return_index=True)[1]]
        keys, groups, hashes = keys[last], groups[last], hashes[last]


def without_repeated_passages(docs: DataFrame, window_words: int = 35, shard_anchors: int = SHARD_ANCHORS) -> DataFrame:
    """Documents without the words of repeated windows: ``doc_id``, ``n_words``, ``n_removed``, ``kept_text``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Words are
    compared as they are. All occurrences of a repeated passage go, the first
    too, and windows are judged on the input, not on what is left. ``kept_text`` joins the
    other words by single spaces. Null, empty and blank texts have no words; shorter texts than a
    window stay whole. Each input row is a document of its own, so repeated rows
    remove each other's windows. An empty table gives an empty result. ``shard_anchors`` is the number
    of anchors that each shard of the sketch is meant for; fuller shards send more windows to the exact step.
    """
    docs = texts(docs, "doc_id", "text")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    reach = max(window_words - GRAM_WORDS + 1, 1)
    shards = 2 * size // (_WORD_BYTES * (reach + 1) * shard_anchors) + 1
    grouped = docs.withColumn("group", F.pmod(F.xxhash64("doc_id", "text"), F.lit(size // GROUP_BYTES + 1)))

    def questions(rows: pa.Table) -> pa.Table:
        places = _anchored(ta.words(_one_array(rows.column("text"))), window_words)[2]
        return _messages(rows.column("group")[0].as_py(), *_by_shard(places, shards))

    def suspects(rows: pa.Table, answers: pa.Table) -> pa.Table:
        levels = b"".join(answers.sort_by("shard").column("levels").to_pylist())
        found = ta.words(_one_array(rows.column("text")))
        keys, lists = _lists_by(*_suspects(found, window_words, shards, np.frombuffer(levels, np.uint8)))
        group = rows.column("group")[0].as_py() if rows.num_rows else 0
        return pa.table({"key": keys.view(np.int64), "group": np.full(len(keys), group, np.int64), "hashes": lists})

    def cut(rows: pa.Table, repeats: pa.Table) -> pa.Table:
        found = ta.words(_one_array(rows.column("text")))
        starts, _ = ta.windows(found, window_words)
        hashes = ta.run_hashes(found.hashes, starts, starts + window_words, ta.WINDOW_BASES[1])
        hashes, number, counts = np.unique(hashes, return_inverse=True, return_counts=True)
        repeated = counts > 1
        for lists in repeats.column("repeated").chunks:
            repeated[np.searchsorted(hashes, lists.flatten().to_numpy().view(np.uint64))] = True
        starts = starts[repeated[number]]
        covered = np.zeros(len(found.starts) + 1, np.int64)
        covered[starts] += 1
        covered[starts + window_words] -= 1
        kept = np.cumsum(covered[:-1]) == 0
        removed = np.concatenate([[0], np.cumsum(~kept)])
        return pa.table(
            {
                "doc_id": rows.column("doc_id"),
                "n_words": found.counts.astype(np.int64),
                "n_removed": removed[found.first[1:]] - removed[found.first[:-1]],
                "kept_text": ta.joined(found, kept).cast(pa.string()),
            }
        )

    message = "shard long, group long, cells binary"
    counted = docs.select("text").mapInArrow(lambda batches: _partition_sketches(batches, window_words, shards), message)
    sketch = counted.repartition("shard").sortWithinPartitions("shard").mapInArrow(_merged_shards, message)
    asked = sketch.union(grouped.groupBy("group").applyInArrow(questions, message))
    answers = asked.repartition("shard").sortWithinPartitions("shard", "group").mapInArrow(_answers, "shard long, group long, levels binary")
    windows = grouped.groupBy("group").cogroup(answers.groupBy("group")).applyInArrow(suspects, "key long, group long, hashes array<long>")
    repeats = windows.repartition("key").sortWithinPartitions("key").mapInArrow(_repeats_across_groups, "group long, repeated array<long>")
    kind = docs.schema["doc_id"].dataType.simpleString()
    return (
        grouped.groupBy("group")
        .cogroup(repeats.groupBy("group"))
        .applyInArrow(cut, f"doc_id {kind}, n_words long, n_removed long, kept_text string")
    )


def document_remainders(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts and digest of what stays of every stored document without repeated passages."""
    kept = without_repeated_passages(documents(spark, folder))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
