"""Near-duplicate embeddings, found by range searches on a robust-pruned graph.

Vectors are compared within their label. Equal vectors collapse first. The others are dealt into
clusters of bounded size, each vector into the two nearest, so that close pairs share a cluster even at a
border. In every cluster each vector is joined to near ones and a few far ones; robust pruning then
drops a neighbour that a closer neighbour already leads to. The adjacency lists that a vector has from its
clusters are united.

To find the links of a vector, a greedy search starts at the best of the cluster's medoids, and
from there on expands every vector that lies within the range or just outside it. A group too dense for one
cluster is parted, and many of its links with it, but the links that remain still connect it. So the members of every
connected group are compared with each other, in double precision and in blocks of bounded size, to count all links.
Samples of vectors are then compared with all others of their label: some with links, and some without from
sparse and from dense places. Where no sampled vector has a link, probes tell how much the search finds: slightly changed copies of vectors,
which are dealt into clusters and searched like any other, but link with nothing. Labels where too many links or probes
are missed are searched again with more clusters for each vector and a wider search. If that does not
suffice either, all vectors of the label are compared.
"""

from collections.abc import Iterator
from functools import reduce
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickfunnel.llm.components import components
from clickfunnel.llm.tables import stored
from clickfunnel.sources import tables

CLUSTER_ROWS = 2000
DEGREE, NEAR, FAR, MEDOIDS = 16, 48, 16, 16
_DETOUR = 1.2
_MARGIN = 0.03
_AUDITED = 200


def _units(column: pa.ChunkedArray) -> np.ndarray:
    """Vectors of equal length as rows of norm 1, in double precision."""
    lists = pa.concat_arrays(column.chunks)
    rows = lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(lists), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _clustered(points: DataFrame, copies: int) -> DataFrame:
    """Deal points into clusters of at most about CLUSTER_ROWS, each into the ``copies`` nearest at every split."""

    def nearest(rows: pa.Table, pivots: pa.Table) -> pa.Table:
        if not rows.num_rows or not pivots.num_rows:
            return rows.select(names)
        # Chunks of a cluster are dealt apart and may get its pivots in different orders.
        pivots = pivots.sort_by("head")
        scores = _units(rows.column("embedding")) @ _units(pivots.column("embedding")).T
        # Equally near pivots take turns, so that a dense cluster can be split too.
        scores += np.random.default_rng(rows.num_rows).random(scores.shape) * 1e-9
        taken = min(copies, scores.shape[1])
        best = np.argpartition(-scores, taken - 1, axis=1)[:, :taken].ravel()
        out = rows.select(names).take(pa.array(np.repeat(np.arange(rows.num_rows), taken)))
        cluster = [f"{a}/{b}" for a, b in zip(out.column("cluster").to_pylist(), best, strict=True)]
        return out.set_column(names.index("cluster"), "cluster", pa.array(cluster, pa.string()))

    names, depth = points.columns, 0
    while True:
        sizes = stored(points.groupBy("cluster").agg(F.count("*").alias("n")).where(F.col("n") > CLUSTER_ROWS), "large-clusters")
        if sizes.isEmpty():
            return points
        depth += 1
        chance = F.least(8 + F.col("n") / (CLUSTER_ROWS / 4), F.lit(64)) / F.col("n")
        chunks = F.ceil(F.col("n") / CLUSTER_ROWS)
        large = points.join(sizes, "cluster")
        pivots = large.where(F.pmod(F.xxhash64("head", F.lit(depth)), F.lit(1 << 30)) < chance * (1 << 30))
        pivots = pivots.where("copies > 0").select("head", "cluster", F.explode(F.sequence(F.lit(0).cast("long"), chunks - 1)).alias("chunk"), "embedding")
        pivots = stored(pivots, "pivots")
        large = large.select(*names, F.pmod(F.xxhash64("head"), chunks).alias("chunk"))
        split = large.groupBy("cluster", "chunk").cogroup(pivots.groupBy("cluster", "chunk")).applyInArrow(nearest, points.schema)
        points = stored(points.join(sizes, "cluster", "left_anti").select(*names).union(split), "clusters")


def _probes(points: DataFrame, least: float) -> DataFrame:
    """Changed copies, at a cosine of ``least`` or more, of about _AUDITED points of every larger cluster. They have ``copies`` = 0."""

    def changed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            if rows.num_rows:
                lists = rows.column("embedding").combine_chunks()
                # Only vectors of equal length can be handled together.
                for size in np.unique(np.diff(lists.offsets.to_numpy())):
                    same = rows.filter(pc.equal(pc.list_value_length(lists), int(size)))
                    units, random = _units(same.column("embedding")), np.random.default_rng(int(same.column("head")[0].as_py()) & 0xFFFFFFFF)
                    aside = random.normal(size=units.shape)
                    aside -= (aside * units).sum(axis=1, keepdims=True) * units
                    aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-300)
                    near = random.uniform(least, 1, (len(units), 1))
                    moved = list((near * units + np.sqrt(1 - near**2) * aside).astype(np.float64))
                    column = pa.array(moved, pa.list_(pa.float64())).cast(batch.schema.field("embedding").type)
                    yield from same.set_column(same.schema.get_field_index("embedding"), "embedding", column).to_batches()

    sizes = points.groupBy("cluster").agg(F.count("*").alias("n")).where(F.col("n") > _AUDITED)
    chosen = F.pmod(F.xxhash64("head", F.lit("probe")), F.lit(1 << 30)) * F.col("n") < _AUDITED * (1 << 30)
    chosen = points.join(sizes, "cluster").where(chosen)
    return chosen.select("head", F.lit(0).cast("long").alias("copies"), "embedding", "cluster").mapInArrow(changed, points.schema)


def _pruned(rows: pa.Table) -> pa.Table:
    """Robust-pruned neighbours of every vector of a cluster, listed on both sides."""
    heads, units = rows.column("head").to_numpy(), _units(rows.column("embedding"))
    n, random = len(heads), np.random.default_rng(len(heads))
    near = min(NEAR, n - 1)
    links: list[set[int]] = [set() for _ in range(n)]
    for at in range(0, n, 256):
        scores = units[at : at + 256] @ units.T
        for i, row in enumerate(scores, at):
            row[i] = -2
            found = np.argpartition(-row, near - 1)[:near] if near else np.zeros(0, int)
            found = np.union1d(found, random.integers(0, n, FAR))
            found = found[found != i]
            found = found[np.argsort(-row[found])]
            apart, among = 1 - row[found], 1 - units[found] @ units[found].T
            open_ = np.ones(len(found), bool)
            for _ in range(DEGREE):
                j = int(open_.argmax()) if open_.any() else -1
                if j < 0:
                    break
                links[i].add(int(found[j]))
                links[int(found[j])].add(i)
                open_ &= among[j] * _DETOUR > apart
                open_[j] = False
    return pa.table({"head": rows.column("head"), "neighbours": pa.array([heads[list(x)].tolist() for x in links], pa.list_(pa.int64()))})


def _in_range(query: np.ndarray, units: np.ndarray, links: list[np.ndarray], starts: np.ndarray, least: float, beam: int) -> list[int]:
    """Vectors with at least ``least`` cosine to the query that the search meets."""
    scores = units[starts] @ query
    start = int(starts[scores.argmax()])
    seen, waiting, best, found = {start}, [(-float(scores.max()), start)], [float(scores.max())], []
    while waiting:
        score, i = heappop(waiting)
        if -score < least - _MARGIN and len(best) >= beam and -score < best[0]:
            break
        if -score >= least:
            found.append(i)
        new = [x for x in links[i].tolist() if x not in seen]
        if new:
            seen.update(new)
            for x, s in zip(new, (units[new] @ query).tolist(), strict=True):
                if s >= least - _MARGIN or len(best) < beam or s > best[0]:
                    heappush(waiting, (-s, x))
                    heappush(best, s)
                    if len(best) > beam:
                        heappop(best)
    return found


def _searched(rows: pa.Table, least: float, beam: int) -> pa.Table:
    """The smallest id that the links inside one cluster connect every vector with, and the originals that probes find."""
    probes = rows.filter(pc.equal(rows.column("copies"), 0))
    rows = rows.filter(pc.greater(rows.column("copies"), 0))
    if not rows.num_rows:
        return pa.table({"head": pa.array([], pa.int64()), "linked": pa.array([], pa.int64()), "probe": pa.array([], pa.bool_())})
    heads, units = rows.column("head").to_numpy(), _units(rows.column("embedding"))
    place = {x: i for i, x in enumerate(heads.tolist())}
    links = [np.array([place[x] for x in found if x in place], int) for found in rows.column("neighbours").to_pylist()]
    random = np.random.default_rng(len(heads)).choice(len(heads), min(MEDOIDS, len(heads)), replace=False)
    group = (units @ units[random].T).argmax(axis=1)
    starts = np.array([x[(units[x] @ units[x].sum(axis=0)).argmax()] for x in (np.flatnonzero(group == g) for g in range(len(random))) if len(x)])
    smallest = list(range(len(heads)))

    def root(i: int) -> int:
        while smallest[i] != i:
            smallest[i] = i = smallest[smallest[i]]
        return i

    for i in range(len(heads)):
        for j in _in_range(units[i], units, links, starts, least, beam):
            a, b = root(i), root(j)
            if a != b:
                a, b = (a, b) if heads[a] < heads[b] else (b, a)
                smallest[b] = a
    met = []
    for head, query in zip(probes.column("head").to_pylist(), _units(probes.column("embedding")) if probes.num_rows else [], strict=True):
        if head in place and place[head] in _in_range(query, units, links, starts, least, beam):
            met.append(head)
    linked = np.concatenate([heads[[root(i) for i in range(len(heads))]], np.array(met, np.int64)])
    return pa.table({"head": np.concatenate([heads, np.array(met, np.int64)]), "linked": linked, "probe": np.arange(len(linked)) >= len(heads)})


def _searched_clusters(members: DataFrame, least: float, beam: int) -> DataFrame:
    return members.groupBy("cluster").applyInArrow(lambda rows: _searched(rows, least, beam), "head long, linked long, probe boolean")


def _connected(hit: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows and columns of every connected part of a matrix of links."""
    waiting = hit.any(axis=1)
    while waiting.any():
        rows, columns = np.zeros(hit.shape[0], bool), np.zeros(hit.shape[1], bool)
        new = np.arange(len(rows)) == waiting.argmax()
        while new.any():
            rows |= new
            waiting &= ~new
            reached = hit[new].any(axis=0) & ~columns
            columns |= reached
            new = hit[:, reached].any(axis=1) & waiting
        yield rows, columns


def _all_pairs(points: DataFrame, least: float) -> DataFrame:
    """Links among all points of each cluster, however large: ``head``, ``n_links``, ``linked``.

    A cluster is dealt into chunks, and each pair of chunks is a block of its own. A block returns the number
    of links of each vector that has any, and one vector it is connected with.
    """
    sizes = points.groupBy("cluster").agg(F.ceil(F.count("*") / CLUSTER_ROWS).alias("chunks"), F.count("*").alias("n"))
    sizes = stored(sizes, "compared-clusters")
    groups = (sizes.agg(F.sum(F.col("n") * F.col("chunks"))).first()[0] or 0) // (4 * CLUSTER_ROWS) + 1
    rows = points.join(sizes, "cluster").withColumn("own", F.pmod(F.xxhash64("head"), "chunks"))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("chunks") - 1)))
    block = F.xxhash64("cluster", F.least("own", "other"), F.greatest("own", "other"))
    rows = rows.select("head", "copies", "embedding", F.signum(F.col("own") - F.col("other")).cast("int").alias("side"), block.alias("block"))

    def compared(rows: pa.Table) -> pa.Table:
        blocks, sides = rows.column("block").to_numpy(), rows.column("side").to_numpy()
        heads, copies = rows.column("head").to_numpy(), rows.column("copies").to_numpy()
        order, found = np.argsort(blocks, kind="stable"), []
        for same in np.split(order, np.flatnonzero(np.diff(blocks[order])) + 1):
            left, right = np.flatnonzero(sides[same] <= 0), np.flatnonzero(sides[same] >= 0)
            if not len(left) or not len(right):
                continue
            units, ids, times = _units(rows.column("embedding").take(pa.array(same))), heads[same], copies[same]
            hit = (units[left] @ units[right].T >= least) & (ids[left][:, None] != ids[right])
            counts, linked = np.zeros(len(same), np.int64), ids.copy()
            counts[left], counts[right] = hit @ times[right], times[left] @ hit
            for part, columns in _connected(hit):
                linked[left[part]] = linked[right[columns]] = ids[left[part.argmax()]]
            found.append(np.stack([ids, counts, linked])[:, counts > 0])
        return pa.table(dict(zip(("head", "n_links", "linked"), np.concatenate([np.zeros((3, 0), np.int64), *found], axis=1), strict=True)))

    return rows.groupBy(F.pmod("block", F.lit(groups))).applyInArrow(compared, "head long, n_links long, linked long")


def _completed(points: DataFrame, links: DataFrame, least: float) -> DataFrame:
    """All links between points that ``links`` connect, directly or through others."""
    found = components(links)
    members = found.union(found.select("component", "component").distinct())
    inside = points.drop("cluster").join(members, F.col("head") == F.col("node"))
    return _all_pairs(inside.select("head", "copies", "embedding", F.col("component").alias("cluster")), least)


def _unsettled(points: DataFrame, clustered: DataFrame, links: DataFrame, least: float, least_recall: float, probes: DataFrame | None = None) -> DataFrame:
    """The points of all clusters where neither a sample nor ``probes`` show that ``links`` has enough of the links.

    Vectors with links, and those without by how often their cluster in ``clustered`` was split, are sampled apart, _AUDITED
    of each, and compared with the whole cluster. A sample without links shows nothing, unless it holds all vectors; the share of probes that
    were ``met`` decides then.
    """
    found = links.groupBy("head").agg(F.sum("n_links").alias("found"))
    splits = clustered.groupBy("head").agg(F.max(F.size(F.split("cluster", "/"))).alias("splits"))
    known = points.join(splits, "head").join(found, "head", "left").withColumn("found", F.coalesce("found", F.lit(0)))
    known = known.withColumn("part", F.when(F.col("found") > 0, 0).otherwise(F.col("splits")))
    known = stored(known.select("head", "copies", "embedding", "cluster", "found", "part"), "audited-vectors")
    parts = known.groupBy("cluster", "part").agg(F.greatest(F.count("*") / _AUDITED, F.lit(1.0)).alias("weight"))
    chosen = F.pmod(F.xxhash64("head", F.lit("audit")), F.lit(1 << 30)) * F.col("weight") < 1 << 30
    sizes = known.groupBy("cluster").agg(F.ceil(F.count("*") / CLUSTER_ROWS).alias("chunks"))
    sample = stored(known.join(parts, ["cluster", "part"]).where(chosen).join(sizes, "cluster"), "audit-sample")

    def compared(asked: pa.Table, rows: pa.Table) -> pa.Table:
        if not asked.num_rows or not rows.num_rows:
            return pa.table({"head": pa.array([], pa.int64()), "n": pa.array([], pa.int64())})
        hit = _units(asked.column("embedding")) @ _units(rows.column("embedding")).T >= least
        hit &= asked.column("head").to_numpy()[:, None] != rows.column("head").to_numpy()
        return pa.table({"head": asked.column("head"), "n": hit @ rows.column("copies").to_numpy()})

    chunk = F.explode(F.sequence(F.lit(0).cast("long"), F.col("chunks") - 1))
    asked = sample.select("head", "embedding", "cluster", chunk.alias("chunk")).groupBy("cluster", "chunk")
    rows = known.join(sizes, "cluster").select("head", "copies", "embedding", "cluster", F.pmod(F.xxhash64("head"), "chunks").alias("chunk"))
    exact = asked.cogroup(rows.groupBy("cluster", "chunk")).applyInArrow(compared, "head long, n long")
    both = sample.select("head", "cluster", "weight", "found").join(exact.groupBy("head").agg(F.sum("n").alias("n")), "head")
    totals = both.groupBy("cluster").agg(
        F.sum(F.col("n") * F.col("weight")).alias("wanted"), F.sum(F.col("found") * F.col("weight")).alias("got"), F.max("weight").alias("weight")
    )
    shown = (F.col("wanted") > 0) | (F.col("weight") == 1)
    if probes is not None:
        met = probes.groupBy("cluster").agg(F.avg(F.col("met").cast("int")).alias("met"))
        totals, shown = totals.join(met, "cluster", "left"), shown | (F.col("met") >= least_recall)
    settled = totals.where((F.col("got") >= least_recall * F.col("wanted")) & F.coalesce(shown, F.lit(False)))
    return points.join(settled, "cluster", "left_anti").select(*points.columns)


def near_duplicate_vectors(vectors: DataFrame, least_cosine: float = 0.98, least_recall: float = 0.98) -> DataFrame:
    """Links and classes of all vectors: ``vec_id``, ``n_links``, ``component_id``, ``kept``.

    ``vectors`` needs an integer ``vec_id``, ``embedding`` and ``label``; other columns are ignored. Two vectors are linked if their labels and
    lengths are equal and their cosine is at least ``least_cosine``. ``n_links`` counts the other vectors linked directly,
    ``component_id`` is the smallest id that links reach, and ``kept`` marks the vector carrying it. A null
    label, and a vector that is null, empty, zero or holds a null or non-finite number, links with nothing. Repeated
    rows count as vectors of their own. An empty table gives an empty result.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    usable = F.coalesce(F.col("label").isNotNull() & finite & F.exists("embedding", lambda x: x != 0), F.lit(False))
    keys = ["label", "key_a", "key_b"]
    rows = vectors.select(
        F.col("vec_id").cast("long").alias("vec_id"), "label", "embedding", usable.alias("usable"),
        F.xxhash64("embedding").alias("key_a"), F.xxhash64(F.lit(1), "embedding").alias("key_b"),
    )
    equal = rows.where("usable").groupBy(*keys).agg(F.min("vec_id").alias("head"), F.count("*").alias("copies"))
    heads = stored(rows.where("usable").join(equal, keys).select("vec_id", "head", "copies", "label", "embedding"), "equal-vectors")
    cluster = F.concat_ws(":", "label", F.size("embedding"))
    points = heads.where("vec_id = head").dropDuplicates(["head"]).select("head", "copies", "embedding", cluster.alias("cluster"))
    points = stored(points, "distinct-vectors")

    left, settled = points, []
    for effort in (1, 2, 4):
        probes = stored(_probes(left, least_cosine), "probes")
        dealt = _clustered(left.union(probes), 1 + effort)
        clustered = dealt.where("copies > 0")
        lists = clustered.groupBy("cluster").applyInArrow(_pruned, "head long, neighbours array<long>")
        graph = lists.groupBy("head").agg(F.array_distinct(F.flatten(F.collect_list("neighbours"))).alias("neighbours"))
        near = stored(_searched_clusters(dealt.join(graph, "head"), least_cosine, 16 * effort), "near-vectors")
        links = stored(_completed(left, near.where("NOT probe").drop("probe"), least_cosine), "vector-links")
        met = near.where("probe").select("head", F.lit(True).alias("met")).distinct()
        probes = probes.select("head", "cluster").join(met, "head", "left").withColumn("met", F.coalesce("met", F.lit(False)))
        left = stored(_unsettled(left, clustered, links, least_cosine, least_recall, probes), "unsettled-vectors")
        settled.append(links.join(left, "head", "left_anti"))
        if left.isEmpty():
            break
    else:
        settled.append(_all_pairs(left, least_cosine))
    links = stored(reduce(DataFrame.union, settled), "all-links")

    classes = components(links.select("head", "linked"))
    counts = links.groupBy("head").agg(F.sum("n_links").alias("n_links")).join(classes, F.col("head") == F.col("node"), "left")
    named = heads.select("vec_id", "head", "copies").join(counts.select("head", "n_links", "component"), "head", "left")
    component = F.coalesce("component", "head")
    linked = named.select("vec_id", (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), component.alias("component_id"))
    alone = rows.where("not usable").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.union(alone).withColumn("kept", F.col("vec_id") == F.col("component_id"))


def embedding_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate classes of the stored embeddings."""
    return near_duplicate_vectors(tables.table(spark, folder, "embeddings"))
