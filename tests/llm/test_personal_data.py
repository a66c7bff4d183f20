import random
import re

from documents import frame, odd_texts, words

from clickfunnel.llm.personal_data import _candidates, find_personal_data, formatted_spans, masked

# The addresses and numbers in this file are made up for the tests.


def luhn(digits):
    return sum(sum(divmod(int(x) * (1 + i % 2), 10)) for i, x in enumerate(reversed(digits))) % 10 == 0


def expected(text):
    """The formats as plain regular expressions, kind after kind."""
    found = []
    for rank, (kind, pattern, good) in enumerate(
        [
            ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda x: True),
            ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda x: all(int(y) < 256 for y in x.split("."))),
            ("card", r"[0-9]([\x20-]?[0-9])+", lambda x: 14 <= len(re.sub(r"\D", "", x)) <= 19 and luhn(re.sub(r"\D", "", x))),
            ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda x: 10 <= len(re.sub(r"\D", "", x)) <= 15),
        ]
    ):
        found += [(m.start(), rank, m.end(), kind) for m in re.finditer(pattern, text) if good(m[0])]
    return [(a, b, kind) for a, _, b, kind in sorted(found)]


def test_formats_match_their_patterns():
    pick = random.Random(1)
    texts = ["".join(pick.choice("a@@..--12345678900 +()é_%") for _ in range(pick.randint(0, 70))) for _ in range(20_000)]
    texts += ["4111 1111 1111 1111", "4111-1111-1111-1112", "a@b.c@d.e x@y@z.com", "1.2.3.4.5.6.7.8", "0001.002.3.256", "+1 (555) 010-9999."]
    for text in texts:
        assert formatted_spans(text) == expected(text)


def test_long_runs_take_linear_time():
    for run in ("a" * 300_000, "1" * 300_000, "a@" * 100_000, "+1" * 100_000, "1." * 100_000):
        formatted_spans(run)


def test_many_addresses_in_one_text():
    # Comparing every candidate with every known span would take hours. The addresses are made up for the test.
    text = " ".join(f"10.{i >> 16}.{i >> 8 & 255}.{i & 255} id {10_000_000 + i};" for i in range(200_000))
    known = formatted_spans(text)
    found = _candidates(text, known)
    assert len(known) == len(found) == 200_000 and text[slice(*found[-1][:2])] == "10199999"


def test_contexts_of_known_numbers_lead_to_unknown_ones(spark):
    texts = [f"{' '.join(words(9, i))} reach me +1 555 010 {1000 + i} {' '.join(words(5, 90 + i))}" for i in range(8)]
    texts += ["you can reach me 555-010-7777 today", "serial number 555-010-8888 is out", *odd_texts(), "mail a.b@example.com"]
    docs = frame(spark, texts)
    found = find_personal_data(docs)
    got = {x.doc_id: x for x in found.collect()}
    assert len(got) == len(texts)
    assert [tuple(x) for x in got[8].discovered] == [(17, 29, "phone")]
    assert all(not x.discovered for i, x in got.items() if i != 8)
    assert all([tuple(y) for y in got[i].known] == expected(text or "") for i, text in enumerate(texts))
    clean = {x.doc_id: x.text for x in masked(docs, found).collect()}
    assert clean[8] == "you can reach me <phone> today" and clean[len(texts) - 1] == "mail <email>"
    assert [clean[i] for i in range(9, len(texts) - 1)] == texts[9:-1]


def test_strings_behind_many_patterns_are_found(spark):
    contexts = [" ".join(words(2, 500 + i)) for i in range(20)]
    texts = [f"so {context} +1 555 {100 + i} {1000 + j} ok" for i, context in enumerate(contexts) for j in range(6)]
    texts += [f"so {context} 555-010-7777 ok" for context in contexts]
    found = {x.doc_id: x.discovered for x in find_personal_data(frame(spark, texts)).collect()}
    assert [[x.kind for x in found[i]] for i in range(len(texts))] == [[]] * 120 + [["phone"]] * 20


def test_empty_table(spark):
    docs = frame(spark, [])
    assert find_personal_data(docs).collect() == masked(docs, find_personal_data(docs)).collect() == []
