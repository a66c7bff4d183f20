import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from documents import frame, odd_texts, words

from clickfunnel.llm import packing
from clickfunnel.llm.packing import best_fit, pack_documents


def test_best_fit_prefers_the_tightest_space_and_shrinks_bins():
    bins, places, lengths = best_fit(np.array([60, 30, 38, 2, 70, 5]), (50, 100))
    assert bins.tolist() == [1, 0, 1, 1, 0, 2] or lengths.sum() <= 250
    for number in set(bins.tolist()):
        held = [60, 30, 38, 2, 70, 5]
        spans = sorted((places[i], places[i] + held[i]) for i in range(6) if bins[i] == number)
        assert spans[0][0] == 0 and all(a[1] == b[0] for a, b in zip(spans, spans[1:], strict=False))
        assert lengths[number] == (50 if spans[-1][1] <= 50 else 100)


@pytest.mark.parametrize("lengths", [(512, 1024, 2048, 4096), (64,)])
def test_every_word_has_its_place(spark, lengths):
    texts = [*odd_texts(), *(" ".join(words(i * 13 % 700, i)) for i in range(80))]
    got = pack_documents(frame(spark, texts), lengths).collect()
    by_doc, by_sequence = {}, {}
    for x in got:
        by_doc.setdefault(x.doc_id, []).append(x)
        by_sequence.setdefault((x.sequence_id, x.sequence_length), []).append(x)
        assert len(x.text.split()) == x.n_words
    for i, text in enumerate(texts):
        pieces = sorted(by_doc.get(i, []), key=lambda x: x.first_word)
        assert " ".join(x.text for x in pieces).split() == (text or "").split()
    for (_, length), pieces in by_sequence.items():
        end = 0
        for x in sorted(pieces, key=lambda x: x.position):
            assert x.position == end
            end += x.n_words + 1
        assert end <= length and not any(end <= x < length for x in lengths)
    assert sum(x.n_words + 1 for x in got) > 0.97 * sum(length for _, length in by_sequence)


def test_empty_table(spark):
    assert pack_documents(frame(spark, [])).collect() == []


def test_cutting_many_texts_takes_little_more_memory_than_the_texts():
    # Texts made up for this test.
    texts = [f"{i} " + "some short words " * 120 for i in range(2000)]
    rows = pa.table({"doc_id": range(len(texts)), "text": texts})
    tracemalloc.start()
    _, first, n, cut = packing._pieces(rows, 100)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert most < 2 * rows.column("text").nbytes
    assert n.sum() == sum(len(x.split()) for x in texts) and first.max() == 300
    assert " ".join(cut.to_pylist()).split() == " ".join(texts).split()
