import hashlib

import numpy as np
from documents import frame, odd_texts, words

from clickfunnel.llm import fingerprints as fp


def points(text):
    return np.array([ord(x) for x in text], np.uint32)


def test_syncmers_move_with_their_text():
    passage = " ".join(words(100, 1))
    at, hashes = fp.syncmers(points(passage))
    moved, moved_hashes = fp.syncmers(points("unrelated start " + passage + " and an end"))
    assert len(at) > 50
    assert set(zip((at + 16).tolist(), hashes.tolist(), strict=True)) <= set(zip(moved.tolist(), moved_hashes.tolist(), strict=True))


def test_a_syncmer_has_its_smallest_part_at_an_edge():
    text = points(" ".join(words(60, 2)))
    found = set(fp.syncmers(text)[0].tolist())
    parts = text.astype(np.uint64) + np.uint64(1)
    for width in (1, 2, 4):
        parts = fp.ta.mix(parts[:-width] * np.uint64(fp.ta.WINDOW_BASES[0]) + parts[width:])
    inside = fp.K - fp.S + 1
    assert found == {i for i in range(len(text) - fp.K + 1) if parts[i : i + inside].min() in (parts[i], parts[i + inside - 1])}


def test_every_document_is_compared_with_its_edit_and_successor(spark, monkeypatch):
    monkeypatch.setattr(fp, "PART_CHARS", 30_000)
    texts = [*odd_texts(), *(" ".join(words(200, i)) for i in range(20)), None]
    got = fp.compare_with_edits(frame(spark, texts).repartition(3)).orderBy("doc_id").collect()
    plain = [x or "" for x in texts]
    assert [x.doc_id for x in got] == list(range(len(texts)))
    for row, text, following in zip(got, plain, plain[1:] + plain[:1], strict=True):
        edit = text[: len(text) - len(text) // 4] + following[: len(text) // 4]
        written = [fp._written(*fp._all_syncmers(points(x))) for x in (text, edit, following)]
        assert (row.n_chars, row.edited_sha256) == (len(text), hashlib.sha256(edit.encode()).hexdigest())
        assert (row.fingerprint, row.edited_fingerprint) == tuple(written[:2])
        assert (row.near_edited, row.near_next) == (fp.likeness(*written[:2]), fp.likeness(written[0], written[2]))
    assert all(x.near_edited > 0.3 and x.near_next < 0.1 for x in got[12:-2])


def test_likeness_and_fingerprint_column(spark):
    text = " ".join(words(300, 3))
    rows = frame(spark, [text, text, "", None]).select(fp.fingerprint("text").alias("f")).collect()
    assert rows[0] == rows[1] and len(rows[0].f) == 16 * fp.SKETCH
    assert rows[2].f == rows[3].f == ""
    assert fp.likeness(rows[0].f, rows[1].f) == fp.likeness("", "") == 1
    assert fp.likeness(rows[0].f, "") == 0


def test_empty_and_single_row_tables(spark):
    assert fp.compare_with_edits(frame(spark, [])).collect() == []
    assert fp.compare_with_edits(frame(spark, ["only one"])).first().near_next == 1
