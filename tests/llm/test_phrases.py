import random
import re
from collections import Counter

import numpy as np
import pytest
from documents import frame, odd_texts, words

from clickfunnel.llm.phrases import PhraseIndex, collocations

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def expected(texts, langs, least, top):
    counts, totals = {}, Counter()
    for text, lang in zip(texts, langs, strict=True):
        found = counts.setdefault(lang or "und", Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            piece = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(piece)
            found.update(tuple(piece[i : i + k]) for k in range(1, 6) for i in range(len(piece) - k + 1))
    out = []
    for lang, f in counts.items():
        known = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = Counter()
        for p, a in known.items():
            for i in range(len(p)):
                for j in range(i + 1, len(p) + 1):
                    if j - i < len(p):
                        inside[p[i:j]] = max(inside[p[i:j]], a)
        rows = []
        for p, a in known.items():
            if inside[p] < a:
                score, k = min((1000 * a * totals[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i, p.decode(), -a, left, r, totals[lang], -s) for i, (s, a, p, left, r) in enumerate(sorted(rows)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("top", [2000, 7])
def test_agrees_with_counting_all_phrases(spark, top):
    pick, texts, langs = random.Random(1), [], []
    common = [*words(12, 4), "né", "\U0001f600", "zz"]
    for i in range(300):
        text = [pick.choice(common) for _ in range(40)]
        text[5:5] = ["New", "York", "city", "of", "lights"] if i % 3 else ["new", "york"]
        text[20:20] = ["a", "a", "a", "a"] * (i % 2)
        texts.append("".join(x + pick.choice([" ", " ", " ", "  ", "\t", ", ", "\n", "!", "-"]) for x in text))
        langs.append(["en", "de", None][i % 3])
    texts += odd_texts()
    langs += ["en"] * len(odd_texts())
    got = collocations(frame(spark, texts, langs), least_count=10, top=top).collect()
    assert sorted(map(tuple, got)) == expected(texts, langs, 10, top)


def test_empty_table(spark):
    assert collocations(frame(spark, [])).collect() == []


def test_index_counts_phrases_of_runs():
    pick = np.random.default_rng(2)
    ids, joined = pick.integers(0, 4, 500).astype(np.uint64), pick.random(500) < 0.8
    joined[-1] = False
    want = Counter(tuple(ids[i : i + k].tolist()) for k in range(1, 6) for i in range(501 - k) if joined[i : i + k - 1].all())
    index = PhraseIndex(ids, joined, 5)
    got = {}
    for length, starts, counts in index.phrases([lambda x: np.ones(len(x), bool)] * 4, 1):
        for start, n in zip(starts, counts, strict=True):
            got[tuple(index.alphabet[index.text[start : start + length] - 1].tolist())] = n
    assert got == want
