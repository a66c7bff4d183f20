"""Byte-level BPE: texts to token ids and back, by recursive SQL queries inside each partition.

A tokenizer is a file of ranks: one line per token, its bytes in base64 and its rank, which is also its id. A split pattern
cuts a text into words, and each word is encoded on its own. It starts as one token per byte. As long as two adjacent tokens join
to a known one, the pair with the smallest rank is contracted, the leftmost first.

Texts stay in their partition. Each task collects the distinct words of its texts and keeps the tokens of those it has met. New
words become rows of a DuckDB table, one per token, that point at the next token of their word. A recursive query joins them
with the table of merges and contracts every word once per step, until no word holds a known pair. To decode, each text's tokens are joined
with the vocabulary and their bytes aggregated in order.
"""

import base64
import os
from collections.abc import Callable, Iterator
from functools import lru_cache

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickfunnel.llm import textarrays as ta
from clickfunnel.llm.tables import documents, texts

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
TEXT_BYTES = 1 << 22
KNOWN_WORDS = 1_000_000
QUERY_BYTES = 1 << 18
QUERY_STEPS = 40
LONG_WORD = 256


def _contraction(chosen: str) -> str:
    """Query that contracts pairs of ``letters`` until no word has any, or for QUERY_STEPS steps; ``chosen`` picks the pairs of a step."""
    return f"""
WITH RECURSIVE parts AS (
  SELECT word, place, following, token, 0 AS step FROM letters
  UNION ALL
  (WITH pairs AS (
    SELECT a.word, a.place, b.place AS gone, b.following, merged, alone
    FROM parts a JOIN parts b ON a.following = b.place JOIN merges ON pair = a.token << 32 | b.token
    WHERE a.step < {QUERY_STEPS}), {chosen}))
SELECT word, place, following, token, step = {QUERY_STEPS} AS open
FROM parts JOIN (SELECT word, max(step) AS step FROM parts GROUP BY word) USING (word, step) ORDER BY place
"""


_LEFTMOST = _contraction("""
  chosen AS (
    SELECT word, min(merged) AS merged, arg_min((place, gone, following), merged << 32 | place) AS pair FROM pairs GROUP BY word)
  SELECT p.word, place, if(place = pair[1], pair[3], following), if(place = pair[1], merged, token), step + 1
  FROM parts p JOIN chosen c ON p.word = c.word WHERE place <> pair[2]""")

# A long word would take too many steps. Its pairs of the smallest rank are contracted together; of overlapping ones every
# other, from the left. Only where that may create a pair of smaller rank ("alone") is the leftmost contracted by itself.
_TOGETHER = _contraction("""
  least AS (SELECT word, min(merged) AS merged, min(merged << 32 | place) & 4294967295 AS first FROM pairs GROUP BY word),
  found AS (SELECT pairs.* FROM pairs JOIN least USING (word, merged) WHERE NOT alone OR place = first),
  runs AS (SELECT *, place <> lag(gone, 1, -1) OVER (ORDER BY place) AS opens FROM found),
  numbered AS (SELECT *, row_number() OVER w AS nth, max(if(opens, place, -1)) OVER w AS run FROM runs WINDOW w AS (ORDER BY place)),
  chosen AS (SELECT * FROM numbered QUALIFY (nth - min(nth) OVER (PARTITION BY run)) % 2 = 0)
  SELECT p.word, p.place, if(c.place IS NULL, p.following, c.following), coalesce(c.merged, p.token), p.step + 1
  FROM parts p SEMI JOIN least l ON p.word = l.word LEFT JOIN chosen c ON p.place = c.place ANTI JOIN chosen g ON p.place = g.gone""")

_DECODE = """
SELECT doc, unhex(array_to_string(list_select(spelled, places), '')) AS decoded
FROM (SELECT doc, list(token + 1 ORDER BY place) AS places FROM tokens WHERE token >= 0 GROUP BY doc), vocabulary
"""


def _lists(values: pa.Array, first: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(first, pa.int32()), values)


class Tokenizer:
    """Encodes texts and decodes tokens by queries of its own in-memory database; remembers up to KNOWN_WORDS words."""

    def __init__(self, ranks: dict[bytes, int], pattern: str):
        self.split = regex.compile(pattern).findall
        self.words, self.tokens = pa.array([], pa.large_string()), pa.array([], pa.list_(pa.int32()))
        self.whole, self.ranks = pa.array(list(ranks), pa.large_binary()), pa.array(list(ranks.values()), pa.int32())
        self.bytes = np.array([ranks[bytes([x])] for x in range(256)], np.int64)
        halves = ((ranks.get(t[:i]), ranks.get(t[i:]), rank) for t, rank in ranks.items() for i in range(1, len(t)))
        pairs = np.array([x for x in halves if None not in x] or np.zeros((0, 3)), np.int64)
        early = np.union1d(pairs[pairs[:, 0] > pairs[:, 2], 0], pairs[pairs[:, 1] > pairs[:, 2], 1])
        merges = {"pair": pairs[:, 0] << 32 | pairs[:, 1], "merged": pairs[:, 2], "alone": np.isin(pairs[:, 2], early)}
        spelled = [""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            spelled[rank] = token.hex()
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "500MB"})
        for name, rows in {"merges": merges, "vocabulary": {"spelled": [spelled]}}.items():
            self.db.register("given", pa.table(rows))
            self.db.execute(f"CREATE TABLE {name} AS SELECT * FROM given")

    def _query(self, sql: str, name: str, rows: pa.Table) -> pa.Table:
        self.db.register(name, rows)
        found = self.db.sql(sql).to_arrow_table()
        self.db.unregister(name)
        return found

    def _contracted(self, words: pa.Array) -> pa.ListArray:
        """Tokens of words; those that need more steps than one query makes go on in the next."""
        data, first = ta.text_bytes(words)
        place = np.arange(len(data))
        following = place + 1
        following[first[1:] - 1] = -1
        word = np.searchsorted(first[1:], place, "right")
        rows = pa.table({"word": word, "place": place, "following": following, "token": self.bytes[data]})
        sql = _TOGETHER if np.diff(first).max() > LONG_WORD else _LEFTMOST
        done = []
        while rows.num_rows:
            rows = self._query(sql, "letters", rows)
            done.append(rows.filter(pc.invert(rows["open"])))
            rows = rows.filter(rows["open"]).drop_columns("open")
        done = pa.concat_tables(done)
        done = done.sort_by("place") if len(done["word"].chunks) > 1 else done
        return _lists(done["token"].combine_chunks().cast(pa.int32()), np.searchsorted(done["word"].to_numpy(), np.arange(len(words) + 1)))

    def _encoded(self, words: pa.Array) -> pa.ListArray:
        """Tokens of distinct words of the split pattern."""
        rank = self.ranks.take(pc.index_in(words.cast(pa.large_binary()), value_set=self.whole))
        size = np.where(rank.is_valid(), 0, pc.binary_length(words).to_numpy())
        # Words of similar length take similarly many steps.
        order = np.argsort(size, kind="stable")
        total, at = np.concatenate([[0], np.cumsum(size[order])]), int((size == 0).sum())
        found = [_lists(rank.take(pa.array(order[:at])), np.arange(at + 1))]
        while at < len(words):
            to = max(at + 1, int(np.searchsorted(total, total[at] + QUERY_BYTES, "right")) - 1)
            found.append(self._contracted(words.take(pa.array(order[at:to]))))
            at = to
        return pa.concat_arrays(found).take(pa.array(np.argsort(order)))

    def _looked_up(self, texts: pa.Array, encoded: Callable[[pa.Array], pa.ListArray]) -> pa.ListArray:
        """Tokens of distinct texts: those remembered, and for all others what ``encoded`` returns."""
        known = pc.index_in(texts, value_set=self.words)
        new = known.is_null()
        found = pa.concat_arrays([self.tokens.take(known.drop_null()), encoded(texts.filter(new))])
        return found.take(pa.array(np.argsort(np.argsort(new, kind="stable"))))

    def _split(self, texts: pa.Array) -> pa.ListArray:
        """Tokens of distinct texts that may hold several words; they are remembered."""
        split = [self.split(x) for x in texts.to_pylist()]
        words = pa.array([word for found in split for word in found], pa.large_string()).dictionary_encode()
        tokens = self._looked_up(words.dictionary, self._encoded).take(words.indices)
        first = np.concatenate([[0], np.cumsum([len(x) for x in split], dtype=np.int64)])
        tokens = _lists(tokens.values, tokens.offsets.to_numpy()[first])
        if len(self.words) + len(texts) > KNOWN_WORDS:
            self.words, self.tokens = self.words[:0], self.tokens[:0]
        self.words, self.tokens = pa.concat_arrays([self.words, texts]), pa.concat_arrays([self.tokens, tokens])
        return tokens

    def encode(self, column: pa.Array) -> pa.ListArray:
        """Token ids of every text."""
        chunks, first = _chunks(column)
        chunks = chunks.dictionary_encode()
        tokens = self._looked_up(chunks.dictionary, self._split).take(chunks.indices)
        return _lists(tokens.values, tokens.offsets.to_numpy()[first])

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Bytes of every list of token ids; those of an empty list or null are empty."""
        doc = pc.list_parent_indices(ids)
        found = self._query(_DECODE, "tokens", pa.table({"doc": doc, "place": np.arange(len(doc)), "token": ids.flatten()}))
        where = pc.index_in(pa.array(np.arange(len(ids))), value_set=found["doc"].combine_chunks())
        return pc.fill_null(found["decoded"].combine_chunks().take(where), b"").cast(pa.binary())


def _chunks(column: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Cut texts before every space that a visible character follows; also the first chunk of each text.

    Such a space always begins a word, so a chunk's words don't depend on what surrounds it. After a space, bytes that may begin
    white space beyond ASCII don't count as visible.
    """
    data, offsets = ta.text_bytes(column)
    visible = np.append((data > 32) & ~np.isin(data, [127, 0xC2, 0xE1, 0xE2, 0xE3]), False)
    visible[offsets] = False
    edge = np.zeros(len(data) + 1, bool)
    edge[:-1] = (data == 32) & visible[1:]
    edge[offsets] = True
    starts = np.flatnonzero(edge)
    chunks = pa.LargeStringArray.from_buffers(len(starts) - 1, pa.py_buffer(starts.astype(np.int64)), pa.py_buffer(data))
    return chunks, np.searchsorted(starts, offsets)


@lru_cache(maxsize=1)
def _tokenizer(ranks: bytes, pattern: str) -> Tokenizer:
    """The tokenizer of a Python worker, which keeps it from task to task."""
    lines = (x.split() for x in ranks.splitlines())
    return Tokenizer({base64.b64decode(token): int(rank) for token, rank in lines}, pattern)


def _mapped(rows: DataFrame, rank_file: str, pattern: str, encode: bool, decode: bool) -> DataFrame:
    with open(rank_file, "rb") as file:
        ranks = file.read()

    def changed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(ranks, pattern)
        for batch in ta.pieces(batches, "text", size=TEXT_BYTES) if encode else batches:
            ids = tokenizer.encode(batch.column("text")) if encode else batch.column("token_ids")
            out = {"doc_id": batch.column("doc_id"), "token_ids": ids}
            if decode:
                out["decoded"] = tokenizer.decode(ids)
            yield pa.RecordBatch.from_pydict(out)

    id_type = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(changed, f"doc_id {id_type}, token_ids array<int>" + ", decoded binary" * decode)


def encode_texts(docs: DataFrame, rank_file: str, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Token ids of every text: ``doc_id``, ``token_ids``.

    ``docs`` needs ``doc_id``, of any type and possibly null or repeated, and ``text``; other columns are ignored. Each row gives one row. A null or
    empty text has no tokens. ``rank_file`` must rank every single byte. In ``pattern``, a space before a visible character must
    always begin a match, and matches must cover the whole text. There are no special tokens: their spellings are ordinary text.
    """
    return _mapped(texts(docs, "doc_id", "text"), rank_file, pattern, True, False)


def decode_tokens(tokens: DataFrame, rank_file: str) -> DataFrame:
    """Bytes that the ids spell: ``doc_id``, ``token_ids``, ``decoded``.

    ``tokens`` needs ``doc_id`` and ``token_ids``; a null or empty list gives no bytes, as do ids that the file lacks. The bytes are those of the
    encoded text, and only part of a character where the list begins or ends inside one.
    """
    return _mapped(texts(tokens, "doc_id", "token_ids"), rank_file, SPLIT_PATTERN, False, True)


def encode_and_decode(docs: DataFrame, rank_file: str, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """As :func:`encode_texts`, with the bytes that :func:`decode_tokens` makes of the ids, in one pass over the texts."""
    return _mapped(texts(docs, "doc_id", "text"), rank_file, pattern, True, True)


def document_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Number and digests of every stored document's tokens, and of the bytes decoded from them.

    ``tokenizers`` is the folder of the rank file, by default the one that the environment variable TOKENIZER_DIR names.
    """
    rank_file = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], RANK_FILE)
    found = encode_and_decode(documents(spark, folder), rank_file)
    return found.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("token_ids", ","), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )
