"""Language identification by known words first, then shorter and shorter character n-grams.

The model is learned from labelled documents: how often each language uses each word and each
character n-gram of a word. A text is scored word by word. A word that the model knows
counts with its own log frequency in every language; any other word backs off to its longest
n-grams that the model knows. Words are runs of letters, in lower case.
"""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickfunnel.llm import textarrays as ta
from clickfunnel.llm.tables import documents, texts

UNDETERMINED = "und"
LONGEST_GRAM = 4
_CACHED_TOKENS = 400_000
_TEXT_BYTES = 1 << 22
_RUN = re.compile(r"[^\W\d_]+")


def letter_words(text: str | None) -> Counter:
    """Counts of the words of a text."""
    found = Counter(_RUN.findall((text or "").lower()))
    for odd in [x for x in found if not x.isalpha()]:
        n = found.pop(odd)
        for word in "".join(c if c.isalpha() else " " for c in odd).split():
            found[word] += n
    return found


@dataclass
class LanguageModel:
    """Log frequencies in each language: words as they are, n-grams after a ``#``."""

    languages: list[str]
    rows: dict[str, int]
    table: np.ndarray


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for piece in ta.pieces(batches, "text"):
        found: Counter = Counter()
        for text, lang in zip(piece.column("text").to_pylist(), piece.column("lang").to_pylist(), strict=True):
            for word, n in letter_words(text).items():
                found[lang, word] += n
        langs, words = zip(*found, strict=True) if found else ((), ())
        yield pa.record_batch(
            {"lang": pa.array(langs, pa.string()), "word": pa.array(words, pa.string()), "n": pa.array(list(found.values()), pa.int64())}
        )


def fit_languages(labelled: DataFrame, sample_rows: int = 20_000, least_count: int = 3) -> LanguageModel:
    """Learn from about ``sample_rows`` rows of ``text`` and ``lang``, chosen by a hash of the text.

    Rows without a language are skipped. Words and n-grams seen fewer than
    ``least_count`` times in the sample are left to the shorter n-grams. The sample bounds the
    model's size, whatever the size of the corpus.
    """
    labelled = texts(labelled).select("text", F.col("lang").cast("string").alias("lang")).where("lang is not null")
    share = sample_rows / max(labelled.count(), sample_rows)
    sample = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < share * (1 << 20))
    words = sample.mapInArrow(_word_counts, "lang string, word string, n long").groupBy("lang", "word").agg(F.sum("n").alias("n"))
    padded = F.concat(F.lit("_"), "word", F.lit("_"))
    sizes = F.sequence(F.lit(1), F.least(F.lit(LONGEST_GRAM), F.length(padded)))
    grams = F.flatten(
        F.transform(sizes, lambda k: F.transform(F.sequence(F.lit(1), F.length(padded) - k + 1), lambda i: F.concat(F.lit("#"), F.substring(padded, i, k))))
    )
    seen = words.select("lang", "n", F.explode(F.concat(F.array("word"), grams)).alias("item"))
    seen = seen.groupBy("item", "lang").agg(F.sum("n").alias("n"))
    counts = seen.groupBy("item").agg(F.collect_list(F.struct("lang", "n")).alias("by_lang"), F.sum("n").alias("n"))
    counts = counts.where(F.col("n") >= least_count).select("item", "by_lang").toArrow()

    by_lang = counts.column("by_lang").combine_chunks()
    by_lang = pa.concat_arrays(by_lang.chunks) if isinstance(by_lang, pa.ChunkedArray) else by_lang
    items, flat = counts.column("item").to_pylist(), by_lang.flatten()
    languages = sorted(set(flat.field("lang").to_pylist()))
    table = np.zeros((len(items), len(languages)))
    at = np.repeat(np.arange(len(items)), np.diff(by_lang.offsets.to_numpy()))
    table[at, [languages.index(x) for x in flat.field("lang").to_pylist()]] = flat.field("n").to_numpy()
    kind = np.array([len(x) - 1 if x[0] == "#" else 0 for x in items], int)
    for k in range(LONGEST_GRAM + 1):
        same = kind == k
        table[same] = np.log((table[same] + 0.5) / (table[same].sum(axis=0) + 0.5 * max(1, same.sum())))
    return LanguageModel(languages, {x: i for i, x in enumerate(items)}, table)


class _Scorer(dict):
    """Row of each token in a table of scores: the sum over its words for each language, then the number of its words.

    Tokens are what white space parts, so texts can be cut without looking at each letter. Each is scored once and remembered.
    """

    def __init__(self, model: LanguageModel) -> None:
        super().__init__()
        self.model = model
        self.table = np.zeros((_CACHED_TOKENS, len(model.languages) + 1))

    def _model_rows(self, word: str) -> list[int]:
        """The word's row in the model, or those of its longest n-grams that the model knows."""
        rows = self.model.rows
        if word in rows:
            return [rows[word]]
        padded = f"_{word}_"
        for size in range(min(LONGEST_GRAM, len(padded)), 0, -1):
            known = [rows[x] for x in [f"#{padded[i : i + size]}" for i in range(len(padded) - size + 1)] if x in rows]
            if known:
                return known
        return []

    def _add(self, tokens: list[str]) -> None:
        rows, weights, ends, words = [], [], [0], []
        for token in tokens:
            lower = token.lower()
            found = [lower] if lower.isalpha() else list(letter_words(token).elements())
            for word in found:
                known = self._model_rows(word)
                rows += known
                weights += [1 / len(known)] * len(known) if known else []
            ends.append(len(rows))
            words.append(len(found))
        new = self.table[len(self) : len(self) + len(tokens)]
        new[:, :-1] = _sums(self.model.table[rows] * np.array(weights)[:, None], np.array(ends)) if rows else 0
        new[:, -1] = words
        self.update(zip(tokens, range(len(self), len(self) + len(tokens)), strict=True))

    def scores(self, tokens: list[str]) -> np.ndarray:
        """Rows of the table for different tokens."""
        new = [x for x in tokens if x not in self]
        if len(self) + len(new) > len(self.table):
            self.clear()
            new = tokens
            if len(new) > len(self.table):
                self.table = np.zeros((len(new), self.table.shape[1]))
        self._add(new)
        return self.table[[self[x] for x in tokens]]

    def totals(self, column: pa.Array) -> np.ndarray:
        """Sums of the scores of all tokens of each text."""
        tokens = pc.utf8_split_whitespace(pc.fill_null(column, ""))
        found, ends = tokens.flatten().dictionary_encode(), tokens.offsets.to_numpy()
        scores, at = self.scores(found.dictionary.to_pylist()), found.indices.to_numpy()
        return np.stack([_sums(x[at], ends - ends[0]) for x in scores.T], axis=1)


def _sums(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sum of ``values`` between each two consecutive ``ends``."""
    out = np.zeros((len(ends) - 1, *values.shape[1:]))
    filled = np.diff(ends) > 0
    if filled.any():
        out[filled] = np.add.reduceat(values, ends[:-1][filled])
    return out


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Most likely language of every row: the columns of ``docs``, ``lang_pred`` and ``score``.

    ``score`` is the language's probability among those the model knows. A text that is null or
    has no letter is ``und`` with score 0, and so is every text if the model knows no
    language. Columns of ``docs`` with the two new names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        scorer = _Scorer(model)
        names = np.array([*model.languages, UNDETERMINED], object)
        for piece in ta.pieces(batches, "text", size=_TEXT_BYTES):
            best, score = np.full(piece.num_rows, -1), np.zeros(piece.num_rows)
            if model.languages:
                totals = scorer.totals(piece.column("text"))
                spoken, totals = totals[:, -1] > 0, totals[:, :-1]
                likely = np.exp(totals - totals.max(axis=1, keepdims=True))
                likely /= likely.sum(axis=1, keepdims=True)
                best[spoken], score[spoken] = likely.argmax(axis=1)[spoken], likely.max(axis=1)[spoken]
            yield pa.RecordBatch.from_arrays(
                [*piece.columns, pa.array(names[best], pa.string()), pa.array(score)], [*piece.schema.names, "lang_pred", "score"]
            )

    docs = texts(docs).drop("lang_pred", "score")
    added = [T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())]
    return docs.mapInArrow(scored, T.StructType([*docs.schema.fields, *added]))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of the stored documents, learned from three quarters of them."""
    docs = documents(spark, folder)
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = fit_languages(docs.where(~held_out))
    found = identify_languages(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
