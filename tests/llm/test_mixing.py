from documents import frame, words
from pyspark.sql import functions as F

from clickfunnel.llm.mixing import mix_sources, rotating_weights, sized


def filled(sizes, weights):
    """Targets by raising all sources together until the total is spent."""
    full, total = set(), sum(sizes.values())
    while True:
        rest = total - sum(3 * sizes[x] for x in full)
        open_weight = sum(w for x, w in weights.items() if x not in full)
        targets = {x: 3 * sizes[x] if x in full else rest * weights[x] / open_weight for x in sizes}
        over = {x for x in sizes if targets[x] > 3 * sizes[x] * (1 + 1e-12)}
        if not over:
            return targets
        full |= over


def test_targets_are_met_and_documents_taken_three_times_at_most(spark):
    sources = ["hot"] * 700 + ["b"] * 40 + ["c"] * 150 + [None] * 5 + ["é"] * 100
    texts = [" ".join(["w"] * (1 + i * 7919 % 90)) for i in range(len(sources))]
    docs = frame(spark, texts, sources=sources)
    got = mix_sources(sized(docs), rotating_weights(docs)).collect()
    sizes = {x: sum(r.size for r in got if r.source == x) for x in set(sources)}
    order = sorted((x for x in sizes if x is not None)) + [None]
    targets = filled(sizes, {x: i % 3 + 1 for i, x in enumerate(order)})
    assert len(got) == len(texts)
    for source, target in targets.items():
        rows = [x for x in got if x.source == source]
        assert {x.source_size for x in rows} == {sizes[source]}
        assert all(abs(x.target - target) < 1e-6 * target and 0 <= x.copies <= 3 for x in rows)
        assert abs(sum(x.size * x.copies for x in rows) - target) <= 45
        assert len({x.copies for x in rows}) <= 2


def test_same_rows_give_the_same_mix_in_any_partitioning(spark):
    docs = frame(spark, [" ".join(words(i % 50, i)) for i in range(300)], sources=[f"s{i % 4}" for i in range(300)])
    got = [sorted(map(tuple, mix_sources(sized(x), rotating_weights(x)).collect())) for x in (docs, docs.repartition(7).orderBy(F.desc("doc_id")))]
    assert got[0] == got[1]


def test_empty_texts_and_empty_tables(spark):
    docs = frame(spark, [None, "", "a b", "a b"], sources=["x", "x", "y", "y"])
    assert sorted((x.doc_id, x.size, x.copies) for x in mix_sources(sized(docs), rotating_weights(docs)).collect()) == [(0, 0, 1), (1, 0, 1), (2, 2, 1), (3, 2, 1)]
    none = frame(spark, [])
    assert mix_sources(sized(none), rotating_weights(none)).collect() == []
