import itertools
import re

from documents import frame, odd_texts, words

from clickfunnel.llm.components import components
from clickfunnel.llm.near_duplicates import near_duplicate_classes


def expected(texts, size):
    """Set size and smallest linked document of every text, from all pairs."""
    sets = []
    for text in texts:
        found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda x: x[0].lower(), text or ""))
        sets.append({tuple(found[i : i + size]) for i in range(max(1, len(found) - size + 1))} if found else set())
    parent = list(range(len(texts)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, j in itertools.combinations(range(len(texts)), 2):
        shared = len(sets[i] & sets[j])
        if shared and 100 * shared >= 80 * len(sets[i] | sets[j]):
            a, b = sorted((root(i), root(j)))
            parent[b] = a
    return [(len(sets[i]), root(i)) for i in range(len(texts))]


def edited(base, seed, changes):
    text = list(base)
    for place, word in enumerate(words(changes, seed)):
        text[(seed * 31 + place * 37) % len(text)] = word
    return " ".join(text)


def check(spark, texts, size):
    got = near_duplicate_classes(frame(spark, texts), shingle_words=size).orderBy("doc_id").collect()
    assert [(x.n_shingles, x.component_id) for x in got] == expected(texts, size)
    assert all(x.kept == (x.doc_id == x.component_id) for x in got)


def test_copies_around_one_original_meet_through_it(spark):
    # The copies resemble the original but not each other, and some miss it narrowly.
    base = words(150, 1)
    texts = [edited(base, i, 7 + i % 6) for i in range(60)] + [" ".join(base)] + [" ".join(words(150, 100 + i)) for i in range(30)]
    check(spark, texts, 2)


def test_odd_texts(spark):
    check(spark, odd_texts(), 5)


def test_empty_table(spark):
    assert near_duplicate_classes(frame(spark, [])).collect() == []


def test_components_of_a_long_chain_and_a_star(spark):
    edges = [(i + 1, i) for i in range(40)] + [(1000, 1000 + i) for i in range(50)] + [(7, 7), (5, None)]
    got = {x.node: x.component for x in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(1, 41)} | {1000 + i: 1000 for i in range(1, 50)}
