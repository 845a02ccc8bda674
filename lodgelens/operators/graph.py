"""Connected components of an undirected graph held as an edge DataFrame.

Alternating stars: every round rewires each vertex to the smallest vertex
among its neighbours, first for the larger neighbours of each vertex, then
for the smaller ones.  Paths fold roughly in half each round, so the number
of rounds grows with the logarithm of the longest chain, in any order of
ids; the loop ends only when a round changes no edge.  Minima are partially
aggregated before the shuffle, and the join that hands a vertex's minimum
to its edges is a plain equi-join that adaptive execution splits when one
vertex has very many edges.  Each round's edges are written with
``checkpoint()`` into the shared folder, so a lost executor costs one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgelens.session import checkpoint_root


def _rewired(neighbours: DataFrame) -> DataFrame:
    """``(u, v, m)``: each directed edge with the smallest vertex next to ``u``, ``u`` included."""
    smallest = neighbours.groupBy("u").agg(F.min("v").alias("m"))
    return neighbours.join(smallest, "u").select("u", "v", F.least("u", "m").alias("m"))


def _fingerprint(edges: DataFrame) -> tuple:
    """Order-free identity of an edge set: its size and two hash sums."""
    row = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)")),
                    F.sum(F.hash("u", "v").cast("long"))).first()
    return tuple(row)


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``(vertex, component)`` where component is the smallest vertex id in its component.

    Edges with a NULL end are ignored; a vertex linked only to itself is its own component.
    """
    checkpoint_root(edges.sparkSession)
    pairs = (edges.select(F.col(src).alias("u"), F.col(dst).alias("v"))
             .filter(F.col("u").isNotNull() & F.col("v").isNotNull()))
    loops = pairs.filter(F.col("u") == F.col("v")).select(F.col("u").alias("vertex")).distinct()
    current = (pairs.filter(F.col("u") != F.col("v"))
               .select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
               .distinct().checkpoint())
    before = _fingerprint(current)
    while before[0]:
        both = current.unionByName(current.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _rewired(both).filter(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("m").alias("v"))
        # Every edge now points from a vertex to a smaller one.
        small = _rewired(large.distinct())
        current = (small.select(F.col("v").alias("u"), F.col("m").alias("v"))
                   .unionByName(small.select("u", F.col("m").alias("v")))
                   .filter(F.col("u") != F.col("v")).distinct().checkpoint())
        after = _fingerprint(current)
        if after == before:
            break
        before = after
    linked = current.select(F.col("u").alias("vertex"), F.col("v").alias("component"))
    roots = current.select(F.col("v").alias("vertex")).distinct().withColumn("component", F.col("vertex"))
    found = linked.unionByName(roots)
    alone = loops.join(found, "vertex", "left_anti").withColumn("component", F.col("vertex"))
    return found.unionByName(alone)


def component_sizes(components: DataFrame) -> DataFrame:
    """Add ``size``, the number of vertices in each component."""
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return components.join(sizes, "component")
