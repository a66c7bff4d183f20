import math

import numpy as np
import pytest

from clickfunnel.llm import vector_duplicates as vd

SCHEMA = "vec_id long, embedding array<float>, label int, cluster string"


def expected(rows, least):
    """Number of links and smallest linked id of every vector, from all pairs."""
    def usable(vector, label):
        return label is not None and vector and all(x is not None and math.isfinite(x) for x in vector) and any(vector)

    links, parent = dict.fromkeys((x[0] for x in rows), 0), {x[0]: x[0] for x in rows}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    good = [x for x in rows if usable(x[1], x[2])]
    units = [np.array(x[1], np.float32).astype(float) / np.linalg.norm(np.array(x[1], np.float32).astype(float)) for x in good]
    for i, a in enumerate(good):
        for j, b in enumerate(good[:i]):
            if a[2] == b[2] and len(a[1]) == len(b[1]) and units[i] @ units[j] >= least:
                links[a[0]] += 1
                links[b[0]] += 1
                low, high = sorted((root(a[0]), root(b[0])))
                parent[high] = low
    return {i: (links[i], root(i)) for i in links}


@pytest.mark.parametrize("limit", [2000, 60])
def test_links_match_all_pairs(spark, monkeypatch, limit):
    monkeypatch.setattr(vd, "CLUSTER_ROWS", limit)
    random, rows = np.random.default_rng(1), []
    for group in range(60):
        centre = random.normal(size=16)
        rows += [(len(rows) + i, (centre + random.normal(size=16) * 0.07).tolist(), group % 3, "x") for i in range(group % 9 + 1)]
    rows += [(1000 + i, rows[5][1], rows[5][2], "x") for i in range(40)] + [(2000, [2 * x for x in rows[5][1]], rows[5][2], "x")]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [float("inf")] + [1.0] * 15, [None] + [1.0] * 15, [1.0] * 8, [1.0] * 8]
    rows += [(3000 + i, x, 1, "x") for i, x in enumerate(odd)] + [(4000, rows[0][1], None, "x")]
    got = vd.near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA)).collect()
    want = expected(rows, 0.98)
    assert len(got) == len(rows) and all(x.kept == (x.vec_id == x.component_id) for x in got)
    found, links = sum(x.n_links for x in got), sum(x for x, _ in want.values())
    assert 0.97 * links <= found <= links
    assert sum((x.n_links, x.component_id) == want[x.vec_id] for x in got) >= 0.97 * len(rows)


def test_all_links_of_a_group_too_dense_for_one_cluster(spark, monkeypatch):
    monkeypatch.setattr(vd, "CLUSTER_ROWS", 60)
    random = np.random.default_rng(2)
    centre = random.normal(size=32)
    rows = [(i, (centre + random.normal(size=32) * 0.1).tolist(), 1, "x") for i in range(700)]
    rows += [(1000 + i, random.normal(size=32).tolist(), 1, "x") for i in range(300)]
    got = {x.vec_id: (x.n_links, x.component_id) for x in vd.near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == expected(rows, 0.98)


def test_samples_see_a_small_group_among_many_vectors(spark, monkeypatch):
    monkeypatch.setattr(vd, "_AUDITED", 20)
    random = np.random.default_rng(3)
    centre = random.normal(size=16)
    vectors = [(centre + random.normal(size=16) * 0.02).tolist() for _ in range(12)] + random.normal(size=(3000, 16)).tolist()
    rows = [(i, 1, x, str(label)) for label in (1, 2, 3) for i, x in enumerate(vectors[12 * (label == 3) :], 10_000 * label)]
    points = spark.createDataFrame(rows, "head long, copies long, embedding array<float>, cluster string")
    # The first label's links are complete, the second's lack most, and the third has none to be seen.
    links = [(10_000 + i, 11, 10_000) for i in range(12)] + [(20_000 + i, 1, 20_000 + i // 2 * 2) for i in range(12)]
    links = spark.createDataFrame(links, "head long, n_links long, linked long")
    left = vd._unsettled(points, points, links, 0.98, 0.98)
    assert {x.cluster for x in left.select("cluster").distinct().collect()} == {"2", "3"}


def test_equal_vectors_share_clusters_whatever_the_order_of_rows(spark, monkeypatch):
    monkeypatch.setattr(vd, "CLUSTER_ROWS", 50)
    vectors = np.random.default_rng(6).normal(size=(400, 16)).tolist()
    rows = [(2 * i + twin, 1, x, "c") for i, x in enumerate(vectors) for twin in (0, 1)]
    points = spark.createDataFrame(rows, "head long, copies long, embedding array<float>, cluster string").repartition(40, "head")
    clusters = {}
    for x in vd._clustered(points, 2).select("head", "cluster").collect():
        clusters.setdefault(x.head, set()).add(x.cluster)
    assert all(clusters[2 * i] & clusters[2 * i + 1] for i in range(400))


def test_a_label_without_links_is_not_compared_in_full(spark, monkeypatch):
    compared, all_pairs = [], vd._all_pairs
    monkeypatch.setattr(vd, "CLUSTER_ROWS", 500)
    monkeypatch.setattr(vd, "_all_pairs", lambda points, least: compared.append(points.count()) or all_pairs(points, least))
    vectors = np.random.default_rng(4).normal(size=(2500, 64))
    rows = spark.createDataFrame([(i, x.tolist(), 1, "x") for i, x in enumerate(vectors)], SCHEMA)
    got = vd.near_duplicate_vectors(rows).collect()
    assert len(got) == 2500 and all(x.n_links == 0 and x.kept for x in got)
    assert max(compared) == 0


@pytest.mark.parametrize("limit", [2000, 30])
def test_all_pairs_connect_chains_across_blocks(spark, monkeypatch, limit):
    monkeypatch.setattr(vd, "CLUSTER_ROWS", limit)
    rows = [(i, [math.cos(i / 40), math.sin(i / 40)], 1, "x") for i in range(100)] + [(200, [1.0, -1.0], 1, "x")]
    points = spark.createDataFrame([(i, 1, x, "c") for i, x, *_ in rows], "head long, copies long, embedding array<float>, cluster string")
    links = vd._all_pairs(points, 0.9995).persist()
    counts = {x["head"]: x["n"] for x in links.groupBy("head").agg({"n_links": "sum"}).withColumnRenamed("sum(n_links)", "n").collect()}
    assert counts == {i: n for i, (n, _) in expected(rows, 0.9995).items() if n}
    assert {(x.node, x.component) for x in vd.components(links.select("head", "linked")).collect()} == {(i, 0) for i in range(1, 100)}


def test_empty_table(spark):
    assert vd.near_duplicate_vectors(spark.createDataFrame([], SCHEMA)).collect() == []
