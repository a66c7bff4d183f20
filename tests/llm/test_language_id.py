import tracemalloc

import numpy as np
import pytest
from documents import frame, odd_texts

from clickfunnel.llm import language_id
from clickfunnel.llm.language_id import fit_languages, identify_languages, letter_words

SENTENCES = {
    "en": "the house stands by the river and the children play with their dog in the garden after school every day",
    "de": "das haus steht am fluss und die kinder spielen nach der schule jeden tag mit ihrem hund im garten",
    "es": "la casa está junto al río y los niños juegan con su perro en el jardín después de la escuela todos los días",
}


def labelled(spark):
    return frame(spark, [x for x in SENTENCES.values() for _ in range(5)], [x for x in SENTENCES for _ in range(5)])


def predicted(spark, texts, model):
    return [(x.lang_pred, x.score) for x in identify_languages(frame(spark, texts), model).orderBy("doc_id").collect()]


def test_known_words_and_unseen_words(spark):
    model = fit_languages(labelled(spark))
    seen = predicted(spark, ["the children play", "DIE KINDER spielen!", "los niños juegan"], model)
    # None of these words is in the training texts: only their parts tell.
    unseen = predicted(spark, ["thest playen wither", "schuleit spielund", "escuelas jardines"], model)
    assert [x for x, _ in seen] == [x for x, _ in unseen] == ["en", "de", "es"]
    assert all(0 < x <= 1 for _, x in seen + unseen)


def test_texts_without_letters_are_undetermined(spark):
    model = fit_languages(labelled(spark))
    got = predicted(spark, [*odd_texts(), "12 ½ ² + __ !"], model)
    assert [x == ("und", 0.0) for x in got] == [True] * 3 + [False] * 8 + [True]


def test_nothing_to_learn_from(spark):
    assert predicted(spark, ["some text"], fit_languages(frame(spark, ["no label"]))) == [("und", 0.0)]
    assert predicted(spark, [], fit_languages(labelled(spark))) == []


@pytest.mark.parametrize("cached", [2, 400_000])
def test_scores_are_sums_over_all_words(spark, monkeypatch, cached):
    monkeypatch.setattr(language_id, "_CACHED_TOKENS", cached)
    model = fit_languages(labelled(spark))
    texts = ["The dog, the dog-house; los-perros", "İstanbul ΑΣ. x½y kinder\u00a0garten", "", "12 !", "qqq", "el perro spielt"]

    def rows(word):
        padded = f"_{word}_"
        for size in (4, 3, 2, 1):
            known = [model.rows[x] for x in (f"#{padded[i : i + size]}" for i in range(len(padded) - size + 1)) if x in model.rows]
            if known:
                return known
        return []

    totals = language_id._Scorer(model).totals(frame(spark, texts).toArrow()["text"].combine_chunks())
    for text, total in zip(texts, totals, strict=True):
        words = letter_words(text)
        want = np.zeros(len(model.languages))
        for word, n in words.items():
            known = [model.rows[word]] if word in model.rows else rows(word)
            want += n * model.table[known].mean(axis=0) if known else 0
        assert total == pytest.approx([*want, words.total()])


def test_scoring_keeps_no_copy_of_the_model():
    rows = {f"#{i}": i for i in range(100_000)}
    model = language_id.LanguageModel(["en"], rows, np.zeros((len(rows), 1)))
    tracemalloc.start()
    scorer = language_id._Scorer(model)
    used = tracemalloc.get_traced_memory()[0]
    tracemalloc.stop()
    assert used - scorer.table.nbytes < 1_000_000
