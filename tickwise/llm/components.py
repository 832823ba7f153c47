"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.llm.storage import store


def _to_smallest(pairs: DataFrame) -> DataFrame:
    """Pairs (a, b) with the smallest of ``a`` and all its partners added as ``root``.

    The roots are stored first: Spark splits a hub's many pairs over tasks only
    if no aggregate stands between the shuffle and the join.
    """
    roots = store(pairs.groupBy("a").agg(F.min("b").alias("root")).select(
        F.col("a").alias("hub"), F.least("a", "root").alias("root")), "roots")
    return pairs.join(roots, pairs["a"] == roots["hub"]).drop("hub")


def connected_components(links: DataFrame) -> DataFrame:
    """Return (node, component) for every node of ``links`` (columns a, b).

    The component is the smallest node reachable, the node itself included.
    Each round first hangs every larger neighbour of a node on the smallest
    one, then does the same for its smaller neighbours; after a number of
    rounds logarithmic in the longest chain, every node hangs on its root.
    Minima combine before each shuffle and the joins may be split, so one
    node may have any number of links.  Self links and nulls are ignored.
    """
    edges = store(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                  .distinct(), "links")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        outer = _to_smallest(both).where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()
        inner = _to_smallest(outer)
        edges = store(inner.select(F.col("b").alias("a"), F.col("root").alias("b"))
                      .unionByName(inner.select("a", F.col("root").alias("b"))).where("a != b").distinct(), "links")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
