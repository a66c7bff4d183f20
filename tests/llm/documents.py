"""Small made-up documents for the tests of the corpus tools."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, component string"


def words(n: int, seed: int) -> list[str]:
    pick = random.Random(seed)
    return ["".join(pick.choice("abdeilmnorstu") for _ in range(pick.randint(2, 8))) for _ in range(n)]


def frame(spark, texts, langs=None, sources=None):
    """Documents numbered from 0, with two extra columns whose names the tools use themselves."""
    rows = [
        (i, text, langs[i] if langs else None, sources[i] if sources else None, None if text is None else len(text), "x", "y")
        for i, text in enumerate(texts)
    ]
    return spark.createDataFrame(rows, SCHEMA)


def odd_texts() -> list:
    """Null, empty, blank and one-word texts, repeats, other scripts and a very long text."""
    long = " ".join(words(30_000, 5))
    return [None, "", " \t\n", "one", "one", "Ünï cödé \U0001f600 words", "Ünï cödé \U0001f600 words", "a b", long, long + " end", "z" * 50_000]
