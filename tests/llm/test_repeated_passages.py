import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from documents import frame, odd_texts, words

from clickfunnel.llm import repeated_passages as rp
from clickfunnel.llm import textarrays as ta
from clickfunnel.llm.repeated_passages import without_repeated_passages


def expected(texts, size):
    found = [re.findall(r"[^\x20\x09-\x0D]+", x or "") for x in texts]
    counts = Counter(tuple(x[i : i + size]) for x in found for i in range(len(x) - size + 1))
    out = []
    for text in found:
        kept = [True] * len(text)
        for i in range(len(text) - size + 1):
            if counts[tuple(text[i : i + size])] > 1:
                kept[i : i + size] = [False] * size
        out.append((len(text), len(text) - sum(kept), " ".join(x for x, y in zip(text, kept, strict=True) if y)))
    return out


@pytest.mark.parametrize(("size", "anchors"), [(35, 1 << 17), (35, 50), (5, 1000)])
def test_matches_counting_all_windows(spark, size, anchors):
    passage, loop = words(60, 1), words(3, 2) * 40
    texts = [" ".join(words(80, 10 + i) + passage[i % 3 : 60 - i % 5] + words(50, 50 + i)) for i in range(12)]
    texts += [" ".join(loop), " \n".join(passage[:34]), "\t".join(passage[:35]), " ".join(["the"] * 36), " ".join(["of"] * 35), *odd_texts()]
    got = without_repeated_passages(frame(spark, texts), window_words=size, shard_anchors=anchors).orderBy("doc_id").collect()
    assert [(x.n_words, x.n_removed, x.kept_text) for x in got] == expected(texts, size)


def test_empty_table(spark):
    assert without_repeated_passages(frame(spark, [])).collect() == []


def levels_of(texts, anchors_per_shard):
    """Windows of the first text that a sketch of all texts can't rule out, and the number of shards."""
    found = [ta.words(pa.array([x])) for x in texts]
    places = [rp._anchored(x, 35)[2] for x in found]
    shards = sum(map(len, places)) // anchors_per_shard + 1
    sketches = [x for p in places for x in rp._messages(-1, *rp._by_shard(p, shards)).to_batches()]
    sketch = pa.Table.from_batches(rp._merged_shards(pa.Table.from_batches(sketches).sort_by("shard").to_batches()))
    asked = pa.concat_tables([sketch, rp._messages(0, *rp._by_shard(places[0], shards))]).sort_by([("shard", "ascending"), ("group", "ascending")])
    levels = b"".join(x for batch in rp._answers(asked.to_batches()) for x in batch.column("levels").to_pylist())
    return rp._suspects(found[0], 35, shards, np.frombuffer(levels, np.uint8)), shards


def test_few_unique_windows_pass_a_sketch_of_several_shards():
    texts = [" ".join(f"{i}-{j}" for j in range(1_500_000)) for i in range(3)]
    (_, hashes), shards = levels_of(texts, rp.SHARD_ANCHORS)
    assert shards > 2
    assert len(hashes) < 0.05 * 1_500_000


def test_windows_of_a_frequent_anchor_are_dealt_to_several_keys():
    # One phrase, each time in other surroundings: it is the anchor of many different windows.
    phrases = [f"a b c d e f g {i}" for i in range(1000)]
    phrase = min(phrases, key=lambda x: ta.run_hashes(ta.words(pa.array([x])).hashes, np.array([0]), np.array([8]), ta.WINDOW_BASES[0])[0])
    text = " ".join(f"{phrase} " + " ".join(f"{i}-{j}" for j in range(28)) for i in range(70_000))
    (keys, hashes), _ = levels_of([text], rp.SHARD_ANCHORS)
    assert len(hashes) > 70_000
    assert np.unique(keys, return_counts=True)[1].max() < 0.7 * len(hashes)
