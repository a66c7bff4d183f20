import base64
import os

import pytest
import tiktoken
from documents import frame, odd_texts
from hypothesis import example, given, settings
from hypothesis import strategies as st

from clickfunnel.llm import byte_pairs

FOLDER = os.environ.get("TOKENIZER_DIR")
pytestmark = pytest.mark.skipif(not FOLDER, reason="needs the folder of tokenizer files")


def ranks(name):
    with open(os.path.join(FOLDER, name), "rb") as lines:
        return {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}


@pytest.fixture(scope="module", params=["byte_bpe_multi_50k.tiktoken", "byte_bpe_50k.tiktoken"])
def both(request):
    known = ranks(request.param)
    reference = tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=known, special_tokens={})
    return byte_pairs.Tokenizer(known, byte_pairs.SPLIT_PATTERN), reference


TEXT = st.text(st.one_of(st.sampled_from(" \n\t 　'stelv.a1Zé\U0001f600"), st.characters(exclude_categories=["Cs"])), max_size=40)


@settings(max_examples=150, deadline=None)
@given(rows=st.lists(st.one_of(st.none(), TEXT), max_size=8))
@example(rows=["x  ", "y", "  b", "x   b", "a   b", "we'll 'story' ''s", "", None, "<|endoftext|>"])
def test_agrees_with_a_reference_tokenizer(both, rows):
    tokenizer, reference = both
    ids = tokenizer.encode(byte_pairs.pa.array(rows, "string"))
    assert ids.to_pylist() == [reference.encode_ordinary(x or "") for x in rows]
    assert tokenizer.decode(ids).to_pylist() == [(x or "").encode() for x in rows]


def test_long_words_and_overlapping_pairs(both):
    tokenizer, reference = both
    rows = ["z" * 50_000, "a" * 7, "ab" * 501, "".join(chr(97 + i * i % 23) for i in range(3000)), "=" * 1001, "中文" * 200]
    assert tokenizer.encode(byte_pairs.pa.array(rows)).to_pylist() == [reference.encode_ordinary(x) for x in rows]


def test_contracts_in_rank_order_where_a_new_pair_ranks_lower():
    # Joining "ab" (rank 258) makes "abc" (rank 257) possible, which must come before the next "ab".
    known = {bytes([i]): i for i in range(256)} | {b"cab": 256, b"abc": 257, b"ab": 258}
    reference = tiktoken.Encoding("own", pat_str=r"\S+|\s+", mergeable_ranks=known, special_tokens={})
    rows = ["ababcab", "abcabcab", "cabab", "aababab"]
    ids = byte_pairs.Tokenizer(known, r"\S+|\s+").encode(byte_pairs.pa.array(rows))
    assert ids.to_pylist() == [reference.encode_ordinary(x) for x in rows]


def test_documents(spark):
    name = os.path.join(FOLDER, byte_pairs.RANK_FILE)
    reference = tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=ranks(name), special_tokens={})
    texts = odd_texts()
    docs = frame(spark, texts)
    found = byte_pairs.encode_and_decode(docs, name).orderBy("doc_id").collect()
    assert [x.token_ids for x in found] == [reference.encode_ordinary(x or "") for x in texts]
    assert [bytes(x.decoded) for x in found] == [(x or "").encode() for x in texts]
    again = byte_pairs.decode_tokens(byte_pairs.encode_texts(docs, name), name).orderBy("doc_id").collect()
    assert again == found
    assert byte_pairs.encode_texts(frame(spark, []), name).collect() == []


def test_missing_ids_and_lists(spark):
    name = os.path.join(FOLDER, byte_pairs.RANK_FILE)
    rows = spark.createDataFrame([(None, None), ("x", []), ("x", [-5])], "doc_id string, token_ids array<int>")
    assert [bytes(x.decoded) for x in byte_pairs.decode_tokens(rows, name).collect()] == [b"", b"", b""]
