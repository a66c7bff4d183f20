from documents import frame, odd_texts, words
from pyspark.sql import functions as F

from clickfunnel.llm.toxicity import fit_chain, predict_chain

VOCABULARY = words(150, 1)
CATEGORIES = ["rude", "toxic"]


def rows(spark, numbers):
    """Made-up texts: words of blame make them rude, and rude texts with a threat toxic."""
    texts = []
    for i in numbers:
        text = [VOCABULARY[(i * 7 + j * j) % 150] for j in range(40)]
        text[5:5] = ["fool"] * (i % 2) + ["beware"] * (i % 3 == 0)
        texts.append(" ".join(text))
    docs = frame(spark, texts).withColumn("rude", (F.col("text").contains("fool")).cast("int"))
    return docs.withColumn("toxic", F.when(F.col("text").contains("beware"), F.col("rude")).otherwise(0))


def test_held_out_texts_are_told_apart(spark):
    docs = rows(spark, range(400))
    chain = fit_chain(docs.select("doc_id", "text"), docs.drop("text"), CATEGORIES)
    test = rows(spark, range(400, 520))
    got = predict_chain(test, chain, CATEGORIES).join(test.select("doc_id", *CATEGORIES), "doc_id").collect()
    assert len(got) == 120
    for name in CATEGORIES:
        assert sum((x[f"{name}_probability"] >= 0.5) == bool(x[name]) for x in got) >= 114
    odd = predict_chain(frame(spark, odd_texts()), chain, CATEGORIES).collect()
    assert len(odd) == len(odd_texts()) and all(0 <= x.toxic_probability <= 1 for x in odd)


def test_labels_of_one_class_give_no_chain(spark):
    docs = rows(spark, [0, 2, 4])
    assert fit_chain(docs.select("doc_id", "text"), docs.drop("text"), CATEGORIES) is None
    assert [x.toxic_probability for x in predict_chain(docs, None, CATEGORIES).collect()] == [None] * 3
    assert predict_chain(frame(spark, []), None, CATEGORIES).collect() == []
