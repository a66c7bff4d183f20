"""Packing documents into training sequences of several permitted lengths.

Best-fit decreasing: the longest piece comes first and goes where it leaves the least
space. If it fits nowhere, a new sequence is opened at the permitted length that costs least for each
word it will hold, given what is still to be packed. At the end every sequence shrinks to the shortest
permitted length that holds its contents.

Documents are dealt at random into groups of bounded size that are packed independently. Each
group wastes at most its last few sequences, a small part of the thousand or more it fills.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickfunnel.llm import textarrays as ta
from clickfunnel.llm.tables import documents, texts

LENGTHS = (512, 1024, 2048, 4096)
GROUP_BYTES = 8 << 20
_SCHEMA = "sequence_id string, sequence_length int, position int, doc_id {kind}, first_word long, n_words int, text string"


def best_fit(sizes: np.ndarray, lengths: tuple[int, ...], overhead: float = 16.0) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pack pieces, none longer than the longest length: each one's bin and place in it, and the bins' final lengths.

    ``overhead`` is the cost of one more sequence, in words. Equal sizes are taken in input order.
    """
    order = np.argsort(-sizes, kind="stable")
    ordered = sizes[order].tolist()
    least, left = (ordered[-1] if ordered else 0), int(sizes.sum())
    bins, places = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    filled: list[int] = []
    free: dict[int, list[tuple[int, int]]] = {}
    levels = 0  # bit s is set while some bin has s words of free space
    for piece, size in zip(order.tolist(), ordered, strict=True):
        fitting = levels >> size
        if fitting:
            space = size + (fitting & -fitting).bit_length() - 1
            number, length = free[space].pop()
            if not free[space]:
                levels ^= 1 << space
        else:
            costs = []
            for length in (x for x in lengths if x >= size):
                gap = length - size
                waste = max(gap - (left - size), 0) if gap >= least else gap
                costs.append(((length + overhead) / (length - waste), -length))
            length = -min(costs)[1]
            number, space = len(filled), length
            filled.append(0)
        bins[piece], places[piece] = number, filled[number]
        filled[number] += size
        left -= size
        if space > size:
            free.setdefault(space - size, []).append((number, length))
            levels |= 1 << (space - size)
    return bins, places, np.array(sorted(lengths))[np.searchsorted(sorted(lengths), filled)]


def _pieces(rows: pa.Table, most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.ChunkedArray]:
    """Cut texts into pieces of at most ``most`` words: each one's row, first word, number of words and text.

    Words are looked for in a few texts at a time, since their places take several times the memory of the texts.
    """
    docs, firsts, sizes, cuts, done = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [], 0
    for some in ta.pieces(rows.to_batches(), "text"):
        data, offsets = ta.text_bytes(some.column("text"))
        starts, ends = ta.word_bounds(data, offsets)
        before = np.searchsorted(starts, offsets)
        counts = np.diff(before)
        pieces = -(-counts // most)
        doc = np.repeat(np.arange(len(pieces)), pieces)
        first = (np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * most
        n = np.minimum(counts[doc] - first, most)
        at = before[doc] + first
        texts = [data[a:b].tobytes() for a, b in zip(starts[at], ends[at + n - 1], strict=True)]
        cuts.append(pa.array(texts, pa.binary()).cast(pa.string()))
        docs.append(doc + done)
        firsts.append(first)
        sizes.append(n)
        done += some.num_rows
    return np.concatenate(docs), np.concatenate(firsts), np.concatenate(sizes), pa.chunked_array(cuts, pa.string())


def pack_documents(docs: DataFrame, lengths: tuple[int, ...] = LENGTHS) -> DataFrame:
    """Place all words of ``docs`` (``doc_id``, ``text``) in sequences of the permitted lengths.

    Returns one row per piece: ``sequence_id``, ``sequence_length``, ``position`` (words before it in the sequence),
    ``doc_id``, ``first_word`` (its place in the document), ``n_words`` and ``text``. Every piece is
    followed by one place for a separator. A document too long for the longest sequence is
    cut into pieces that fill whole sequences, and a rest. Null, empty and blank texts take no place and
    give no row. Each input row is packed, repeated rows too; other columns are ignored. An empty table
    gives an empty result.
    """
    docs = texts(docs, "doc_id", "text")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    group = F.pmod(F.xxhash64("doc_id", "text"), F.lit(size // GROUP_BYTES + 1))
    most = max(lengths) - 1

    def packed(rows: pa.Table) -> pa.Table:
        rows = rows.combine_chunks().sort_by([("doc_id", "ascending"), ("text", "ascending")])
        doc, first, n, cut = _pieces(rows, most)
        bins, places, held = best_fit(n + 1, lengths)
        name = rows.column("group")[0].as_py()
        return pa.table(
            {
                "sequence_id": pa.array([f"{name}-{x}" for x in bins], pa.string()),
                "sequence_length": held[bins].astype(np.int32) if len(bins) else np.zeros(0, np.int32),
                "position": places.astype(np.int32),
                "doc_id": rows.column("doc_id").take(pa.array(doc)),
                "first_word": first.astype(np.int64),
                "n_words": n.astype(np.int32),
                "text": cut,
            }
        )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.withColumn("group", group).groupBy("group").applyInArrow(packed, _SCHEMA.format(kind=kind))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Training sequences of 512 to 4096 words made of all stored documents."""
    return pack_documents(documents(spark, folder))
