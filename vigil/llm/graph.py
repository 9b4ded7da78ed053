"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.llm.tables import stored


def _linked_to_least(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Replace each node's links by links to the least node among itself and its neighbours.

    ``larger_only`` moves only the larger neighbours (edges both ways are given);
    otherwise every edge (a, b) has a > b and all of a's neighbours move.
    """
    least = edges.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
    moved = edges.join(least, "a")
    if larger_only:
        return moved.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
    own = least.select("a", F.col("m").alias("b"))
    return moved.select(F.col("b").alias("a"), F.col("m").alias("b")).union(own).where("a > b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Rows (node, root) for every node that has an edge; the root is the least node reachable.

    ``edges`` has two long columns a and b; order, repeats and self-links don't
    matter, and an empty table gives no rows.  Alternates "large star" and
    "small star" steps: no step gathers a node's neighbours in one place, and a
    few steps suffice for graphs of any size.  Each step is stored.
    """
    edges = stored(
        edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges"
    )
    state = None
    while True:
        new = edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))"), F.sum(F.expr("xxhash64(b, a) % 1000003"))).first()
        if new == state or not new[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
            )
        state = new
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        edges = stored(_linked_to_least(_linked_to_least(both, True), False), "edges")
