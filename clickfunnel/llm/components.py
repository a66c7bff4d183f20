"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickfunnel.llm.tables import stored


def _hooked(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Connect each node's neighbours to the smallest node it knows.

    With ``larger_only`` (large-star) a node moves its larger neighbours, else
    (small-star) it moves itself and its smaller ones. Only the minimum per node
    is gathered, so a node with very many neighbours is no burden.
    """
    if larger_only:
        both = edges.select("u", "v").union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    else:
        both = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
    joined = both.join(least, "u")
    if larger_only:
        moved = joined.where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    else:
        moved = joined.select(F.col("v").alias("u"), F.col("m").alias("v")).union(least.select("u", F.col("m").alias("v")))
    return moved.where("u != v").distinct()


def components(edges: DataFrame) -> DataFrame:
    """Smallest reachable node of every node that has an edge: ``node``, ``component``.

    ``edges`` has two columns of comparable ids, in any direction; repeated edges,
    loops and nulls are harmless. Large-star and small-star alternate until the
    edges stop changing, when each node points at its component's smallest node;
    the number of passes grows with the logarithm of the longest path. An empty
    input gives an empty result.
    """
    a, b = edges.columns[:2]
    now = edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
    now = stored(now.where("u != v").distinct(), "components")
    seen = None
    while True:
        state = now.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            break
        seen = state
        now = stored(_hooked(_hooked(now, True), False), "components")
    return now.select(F.col("u").alias("node"), F.col("v").alias("component"))
