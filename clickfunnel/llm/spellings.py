"""Spelling variants: words one edit away from a much more frequent word.

Comparing all words with each other is out of the question, so near words meet through the parts that an edit leaves whole. The
shorter word of a pair (or either, if equally long) is cut into two chunks, and one edit leaves one of them intact. The chunk with the edit is cut
again in the same way, so three quarters of the word stay. The other word offers the parts at the same positions, shifted by
one character behind an insertion. Words with equal parts are joined, and the remaining quarter shows whether exactly one edit parts them.

A word's form is its most frequent near word, if that is frequent enough to make a misspelling likely. Following forms from
word to word leads to the root, under which variants group.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickfunnel.llm.tables import stored

WORD = r"[A-Za-zÀ-ÿ]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def word_occurrences(docs: DataFrame, least_length: int = 7) -> DataFrame:
    """Every occurrence of every word with at least ``least_length`` characters: ``doc_id``, ``word``.

    A word is a maximal run of Latin letters, with A to Z in lower case. Null and empty texts have none.
    """
    found = docs.select("doc_id", F.explode(F.regexp_extract_all("text", F.lit(WORD), F.lit(0))).alias("word"))
    return found.where(F.char_length("word") >= least_length).select("doc_id", F.translate("word", _UPPER, _LOWER).alias("word"))


def _quarters(length: Column) -> list[tuple[Column, Column]]:
    """Start and end of the quarters that halving a word twice gives."""
    middle = F.floor(length / 2)
    cuts = [F.lit(0), F.floor(middle / 2), middle, middle + F.floor((length - middle) / 2), length]
    return list(zip(cuts, cuts[1:]))


def _parts(words: DataFrame, inserted: int) -> DataFrame:
    """What is left of each word without one of its quarters, as ``key``; ``changed`` is that quarter.

    With ``inserted`` = 1 the cuts are those of a word that is one character shorter, and the quarter holds the character more.
    """
    length = F.char_length("word") - inserted
    parts = [
        F.struct(
            F.xxhash64(length, F.lit(i), F.substr("word", F.lit(1), start.cast("int")), F.substr("word", (end + inserted + 1).cast("int"))).alias("key"),
            F.lit(i).alias("quarter"),
            F.substr("word", (start + 1).cast("int"), (end - start + inserted).cast("int")).alias("changed"),
        )
        for i, (start, end) in enumerate(_quarters(length))
    ]
    return words.select("word", "n", F.inline(F.array(*parts)))


def near_words(words: DataFrame) -> DataFrame:
    """Pairs of words that one inserted, deleted or replaced character parts: ``a``, ``a_n``, ``b``, ``b_n``.

    ``words`` holds distinct ``word`` of at least four characters, and their count ``n``. Each pair comes once.
    """
    chunks = _parts(words, 0).alias("a")
    replaced = chunks.join(_parts(words, 0).alias("b"), "key").where("a.word < b.word")
    # An insertion between two quarters would be found in both; it counts for the left one.
    first = (F.col("a.quarter") == 0) | (F.col("a.changed") != F.substr("b.changed", F.lit(2)))
    inserted = chunks.join(_parts(words, 1).alias("b"), "key").where(first)
    pair = [F.col("a.word").alias("a"), F.col("a.n").alias("a_n"), F.col("b.word").alias("b"), F.col("b.n").alias("b_n")]
    both = [x.where(F.levenshtein("a.changed", "b.changed") == 1).select(*pair) for x in (replaced, inserted)]
    return both[0].union(both[1]).where(F.levenshtein("a", "b", 1) == 1)


def _roots(forms: DataFrame) -> DataFrame:
    """The last word that forms lead to from every ``word`` with a ``form``: ``word``, ``root``."""
    now = stored(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        further = now.select(F.col("word").alias("root"), F.col("root").alias("next"))
        # Each pass doubles the distance that all words have gone.
        moved = now.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved"))
        moved = stored(moved, "spelling-roots")
        if moved.where("moved").isEmpty():
            return moved.select("word", "root")
        now = moved.select("word", "root")


def spelling_variants(occurrences: DataFrame, least_length: int = 7, least_count: int = 2, ratio: int = 10) -> DataFrame:
    """Variants and their roots: ``word``, ``form``, ``root``, ``n``, ``n_near``, ``form_n``.

    ``occurrences`` has one row per occurrence of a ``word``; nulls and other columns are ignored. Words with fewer than ``least_length``
    characters (at least 4) or ``least_count`` occurrences are left out. ``n`` counts occurrences and ``n_near`` the words one edit away.
    ``form`` is the most frequent of these, the first in code-point order among equals, if it occurs at least ``ratio`` (more than 1) times as
    often as the word; else it is null, as is ``form_n``, its count. ``root`` is the word that following forms ends at, or the word itself.
    """
    if least_length < 4 or ratio <= 1:
        raise ValueError("words need at least 4 characters, and forms must be more frequent than their variants")
    counted = occurrences.where(F.char_length("word") >= least_length).groupBy("word").agg(F.count("*").alias("n"))
    words = stored(counted.where(F.col("n") >= least_count), "spelling-words")
    near = near_words(words)
    near = near.select(F.explode(F.array(
        F.struct(F.col("a").alias("word"), F.col("b").alias("other"), F.col("b_n").alias("other_n")),
        F.struct(F.col("b").alias("word"), F.col("a").alias("other"), F.col("a_n").alias("other_n")),
    )).alias("near")).select("near.*")
    best = near.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("rank"), "other")).alias("best"))
    likely = -F.col("best.rank") >= F.col("n") * ratio
    found = words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(likely, F.col("best.other")).alias("form"), F.when(likely, -F.col("best.rank")).alias("form_n"),
    )
    found = stored(found, "spelling-forms")
    roots = _roots(found.where("form IS NOT NULL"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
