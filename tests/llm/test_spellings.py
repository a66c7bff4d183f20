import random
import re
from collections import Counter

import pytest
from documents import frame, odd_texts
from pyspark.sql import functions as F

from clickfunnel.llm.spellings import near_words, spelling_variants, word_occurrences


def one_edit(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected(words, length=7, least=2, ratio=10):
    counts = {w: n for w, n in Counter(words).items() if len(w) >= length and n >= least}
    out = {}
    for word, n in counts.items():
        near = sorted((-m, v) for v, m in counts.items() if one_edit(word, v))
        form = near[0] if near and -near[0][0] >= ratio * n else (None, None)
        out[word] = [form[1], word, n, len(near), form[0] and -form[0]]
    for word, row in out.items():
        while out[row[1]][0]:
            row[1] = out[row[1]][0]
    return {(word, *row) for word, row in out.items()}


def test_agrees_with_comparing_all_words(spark):
    pick = random.Random(3)
    words = []
    for n in (300, 300, 25, 25, 2, 2, 2):
        for _ in range(6):
            words += ["".join(pick.choice("abé") for _ in range(pick.choice([7, 7, 8, 11])))] * n
    # Variants of variants, with edits at every place, and runs of one letter.
    for base, n in (("separately", 900), ("seperately", 80), ("aaaaaaaaa", 50)):
        words += [base] * n
        for i in range(len(base) + 1):
            words += [base[:i] + base[i + 1 :]] * 3 + [base[:i] + "x" + base[i:]] * 2 + [base[:i] + "y" + base[i + 1 :]] * (i % 4)
    words += ["seperatelyy"] * 4 + ["only once"] + ["short"] * 9
    got = spelling_variants(spark.createDataFrame([(w, 0) for w in words] + [(None, 0)], "word string, n int"))
    rows = [tuple(x) for x in got.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == expected(words)
    assert {x[0]: x[2] for x in rows}["seperatelyy"] == "separately"


def test_each_near_pair_comes_once(spark):
    words = sorted({"".join(random.Random(i).choices("ab", k=7 + i % 3)) for i in range(400)})
    pairs = near_words(spark.createDataFrame([(w, 1) for w in words], "word string, n long")).select("a", "b").collect()
    assert sorted(tuple(sorted(x)) for x in pairs) == [(a, b) for a in words for b in words if a < b and one_edit(a, b)]


def test_words_of_documents(spark):
    texts = [*odd_texts(), "Überprüfung ÄNDERUNGEN don't_ABCDEFG×÷1abcdefgh", "ABCDEFG"]
    got = [tuple(x) for x in word_occurrences(frame(spark, texts)).collect()]
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    want = [(i, w.translate(lower)) for i, x in enumerate(texts) for w in re.findall("[A-Za-zÀ-ÿ]{7,}", x or "")]
    assert sorted(got) == sorted(want)


def test_empty_table_and_bad_limits(spark):
    nothing = word_occurrences(frame(spark, []))
    assert spelling_variants(nothing).collect() == []
    with pytest.raises(ValueError):
        spelling_variants(nothing.withColumn("n", F.lit(1)), least_length=3)
