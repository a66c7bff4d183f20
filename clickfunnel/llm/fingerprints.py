"""Document fingerprints from closed syncmers.

A run of ``K`` characters is a closed syncmer when the smallest of the hashed
``S``-character runs inside it stands at its first or last position. Whether a run
qualifies depends on its own characters only, so text copied into another document brings
its syncmers along, wherever it lands and whatever surrounds it. That makes them
anchors for matching documents position by position.

The fingerprint keeps the ``SKETCH`` syncmers with the smallest hashes, in the order in
which they stand in the text. Two fingerprints are compared on the smallest hashes of
their union: the likeness is the share of them that both have, in the same order.
"""

import hashlib
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickfunnel.llm import textarrays as ta
from clickfunnel.llm.tables import documents, texts
from clickfunnel.operators.sessions import with_global_position

K, S, SKETCH = 24, 8, 64
PART_CHARS, MAX_PARTS = 2_000_000, 100_000
_PIECE_CHARS = 1 << 19
_COLUMNS = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]


def syncmers(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the closed syncmers of an array of code points.

    A text shorter than ``K`` is one anchor as a whole; an empty one has none.
    """
    if len(text) < K:
        whole = ta.run_hashes(text.astype(np.uint64) + np.uint64(1), np.zeros(1, int), np.full(1, len(text)), ta.WINDOW_BASES[0])
        return np.zeros(min(len(text), 1), int), whole[: len(text)]
    run, width = text.astype(np.uint64) + np.uint64(1), 1
    while width < S:
        run = ta.mix(run[:-width] * np.uint64(ta.WINDOW_BASES[0]) + run[width:])
        width *= 2
    least = ta.sliding_min(run, K - S + 1)
    at = np.flatnonzero((run[: len(least)] == least) | (run[K - S :] == least))
    hashes = sum(run[at + i * S] * np.uint64(pow(ta.WINDOW_BASES[1], i, 1 << 64)) for i in range(K // S))
    return at, ta.mix(hashes)


def _all_syncmers(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Syncmers of a text of any length, taken in overlapping pieces."""
    starts = range(0, max(1, len(text) - K + 1), _PIECE_CHARS)
    found = [syncmers(text[x : x + _PIECE_CHARS + K - 1]) for x in starts]
    return np.concatenate([at + x for x, (at, _) in zip(starts, found, strict=True)]), np.concatenate([x for _, x in found])


def _written(at: np.ndarray, hashes: np.ndarray) -> str:
    """The smallest distinct hashes in the order of their first positions, 16 hexadecimal digits each."""
    if len(hashes) > 8 * SKETCH:
        # Leaves more candidates than needed, unless the text repeats itself.
        near = hashes <= np.partition(hashes, 4 * SKETCH)[4 * SKETCH]
        if len(np.unique(hashes[near])) >= SKETCH:
            at, hashes = at[near], hashes[near]
    hashes, first = np.unique(hashes, return_index=True)
    order = np.argsort(at[first[:SKETCH]], kind="stable")
    return hashes[order].astype(">u8").tobytes().hex()


def likeness(a: str, b: str) -> float:
    """Share of the smallest anchors of both texts that stand in both in the same order, 0 to 1.

    Equal fingerprints give 1, two empty ones too.
    """
    if a == b:
        return 1.0
    left, right = ({x[i : i + 16]: i for i in range(0, len(x), 16)} for x in (a, b))
    smallest = sorted(left.keys() | right.keys())[:SKETCH]
    shared = sorted((left[x], right[x]) for x in smallest if x in left and x in right)
    chain: list[int] = []
    for _, at in shared:
        i = bisect_left(chain, at)
        chain[i : i + 1] = [at]
    return len(chain) / len(smallest)


def _points(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode("utf-32-le", "surrogatepass"), np.uint32)


def fingerprint(text: Column) -> Column:
    """Fingerprint of a text column; null counts as empty and gives an empty fingerprint."""

    @F.pandas_udf("string")
    def written(texts: pd.Series) -> pd.Series:
        return texts.map(lambda x: _written(*_all_syncmers(_points(x))))

    return written(text)


class _Document:
    """A text with its syncmers, which an edited copy can take over."""

    def __init__(self, doc_id: int, text: str | None) -> None:
        self.doc_id, self.points = doc_id, _points(text)
        self.at, self.hashes = _all_syncmers(self.points)
        self.fingerprint = _written(self.at, self.hashes)

    def edited(self, following: np.ndarray) -> tuple[np.ndarray, str]:
        """The text with its last quarter replaced by the start of another, and its fingerprint."""
        cut = len(self.points) - len(self.points) // 4
        points = np.concatenate([self.points[:cut], following[: len(self.points) // 4]])
        if cut < K:
            return points, _written(*_all_syncmers(points))
        # Syncmers don't depend on what surrounds them, so only those that reach past the cut are new.
        old = self.at + K <= cut
        at, hashes = _all_syncmers(points[cut - K + 1 :]) if len(points) > cut else (self.at[:0], self.hashes[:0])
        return points, _written(np.append(self.at[old], at + cut - K + 1), np.append(self.hashes[old], hashes))


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare each document with its edited text and its successor, the next row of the same part."""
    last, part = None, None
    for piece in ta.pieces(batches, "text"):
        rows = []
        for now, own, doc_id, text in zip(*(piece.column(c).to_pylist() for c in ("part", "own", "doc_id", "text")), strict=True):
            document = _Document(doc_id, text)
            if last is not None and part == now:
                points, edited = last.edited(document.points)
                rows.append(
                    (
                        last.doc_id,
                        len(last.points),
                        hashlib.sha256(points.tobytes().decode("utf-32-le", "surrogatepass").encode("utf-8", "replace")).hexdigest(),
                        last.fingerprint,
                        edited,
                        likeness(last.fingerprint, edited),
                        likeness(last.fingerprint, document.fingerprint),
                    )
                )
            last, part = document if own else None, now
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows, strict=True)], names=_COLUMNS)


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints of all documents, and how far they survive an edit.

    For the edit, the last quarter of a text's characters (rounded down) gives way to as
    many from the start of the next document by ascending ``doc_id``; the first document
    follows the last. Returns ``doc_id``, ``n_chars``, ``edited_sha256`` (of the UTF-8
    text), ``fingerprint``, ``edited_fingerprint``, ``near_edited`` and ``near_next`` (likeness to
    the edited text and to the next document). Null texts count as empty, repeated ids follow each
    other in the order of their texts, and an empty table gives an empty result. Other columns are ignored.

    Documents are dealt into ranges of ids and sorted there, so the next document
    is the next row; the first document of each range also goes to the range before.
    The first ids of the ranges, at most ``MAX_PARTS``, are all that is collected.
    """
    docs = texts(docs, "doc_id", "text")
    size, rows = docs.agg(F.sum(F.char_length("text")), F.count("*")).first()
    parts = min((size or 0) // PART_CHARS + 1, MAX_PARTS)
    ids = with_global_position(docs.select("doc_id").distinct(), ["doc_id"])
    firsts = ids.where((F.col("pos") - 1) % (rows // parts + 1) == 0).select("doc_id").collect()
    firsts = np.array(sorted(x.doc_id for x in firsts), np.int64)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_ids = batch.column("doc_id").to_numpy()
            part = np.searchsorted(firsts, doc_ids, "right") - 1
            lead = firsts[part] == doc_ids
            for rows, into, own in ((batch, part, True), (batch.filter(pa.array(lead)), (part[lead] - 1) % len(firsts), False)):
                yield pa.record_batch({"part": into, "own": np.full(len(into), own), "doc_id": rows.column("doc_id"), "text": rows.column("text")})

    kind = docs.schema["doc_id"].dataType.simpleString()
    dealt = docs.mapInArrow(deal, f"part long, own boolean, doc_id {kind}, text string")
    dealt = dealt.repartition("part").sortWithinPartitions("part", F.desc("own"), "doc_id", "text")
    return dealt.mapInArrow(
        _compared,
        f"doc_id {kind}, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double",
    )


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of the stored documents, compared with an edited text and the next document."""
    return compare_with_edits(documents(spark, folder))
