import corpus_pipeline
from documents import frame, odd_texts, words
from pyspark.sql import functions as F

from clickfunnel.llm.tables import stored


def test_stages_hand_on_documents_and_keep_clean_ones(spark):
    texts = [" ".join(words(60 + i, i)) for i in range(40)] + [" ".join(words(60, 0)), "write to a.b@example.com " + " ".join(words(50, 77)), *odd_texts()]
    docs = frame(spark, texts, ["en"] * len(texts), [f"s{i % 2}" for i in range(len(texts))])
    docs = docs.union(docs.where("doc_id = 3"))
    columns, seen = docs.columns, []
    for name, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, ""), "stage")
        seen.append(docs)
        assert docs.columns == columns or name == "packing"
    language, single, private, mixed, packed = ({x.doc_id: x for x in df.collect()} for df in seen)
    assert set(language) == set(range(len(texts))) - {42, 43, 44}
    assert set(range(40)) <= set(single) and 40 not in single and seen[1].count() == len(single)
    assert private.keys() == single.keys() and private[41].text.startswith("write to <email> ")
    assert all(len(x.text) == x.n_chars for x in private.values())
    assert mixed.keys() <= private.keys() and packed.keys() == mixed.keys()


def test_missing_and_shared_ids_lose_no_text(spark):
    # The address is made up for the test.
    texts = [" ".join([*words(60, i), "a.b@example.com"]) for i in range(12)]
    docs = frame(spark, [*texts, texts[0], texts[5]], ["en"] * 14, ["s"] * 14)
    docs = docs.withColumn("doc_id", F.expr("case when doc_id % 12 < 4 then null when doc_id % 12 < 8 then 7 else doc_id end"))
    for name, stage in corpus_pipeline.STAGES[1:4]:
        docs = stored(stage(spark, docs, ""), "stage")
        wanted = texts if name == "near duplicates" else [x.replace("a.b@example.com", "<email>") for x in texts]
        assert sorted(x.text for x in docs.collect()) == sorted(wanted)
    packed = corpus_pipeline.pack_sequences(spark, docs, "").collect()
    assert sum(x.n_words for x in packed) == 12 * 61


def test_further_columns_stay_as_they_are(spark):
    names = ["score", "lang_pred", "_id", "_key", "_spans", "_copies", "_copy", "further_columns", "a.b"]
    texts = [" ".join(words(60, i)) for i in range(8)]
    docs = frame(spark, texts, ["en"] * 8, ["s"] * 8)
    docs = docs.select("*", *[F.concat(F.lit(x), F.col("doc_id")).alias(x) for x in names])
    for _, stage in corpus_pipeline.STAGES[:4]:
        columns = docs.columns
        docs = stored(stage(spark, docs, ""), "stage")
        assert docs.columns == columns
        rows = docs.collect()
        assert rows and all(row[x] == f"{x}{row.doc_id}" for row in rows for x in names)


def test_no_documents(spark):
    docs = frame(spark, [])
    for _, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, ""), "stage")
        assert docs.count() == 0
