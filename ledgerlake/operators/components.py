"""Connected components of a graph given as an edge DataFrame.

Used to group records linked through shared attribute values. Members of a
value group are linked to the group's smallest member only (a star), never to
each other pairwise, so a value shared by a third of all records adds one
edge per record, not a quadratic number.

Components are found by alternating two rewritings of the edges until they no
longer change (Kiveris et al., "Connected Components in MapReduce and
Beyond"):

* *large star*: every node links its larger neighbours to its smallest one;
* *small star*: every node links its smaller neighbours and itself to its
  smallest one.

Both keep the components, never add edges, and end with one star per
component around its smallest node. Chains halve each round, so the number of
rounds grows with the logarithm of the component size and needs no cap. Every
round is checkpointed to the shared checkpoint folder, which cuts the lineage
(so an executor loss recomputes one round, not all) and keeps plans small.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir


def star_edges(df: DataFrame, node: str, attribute: str) -> DataFrame:
    """Edges (src, dst) from every node to the smallest node sharing its ``attribute`` value.

    NULL values link nothing; callers filter other non-linking values first.
    """
    valued = df.filter(F.col(attribute).isNotNull()).select(node, attribute)
    hubs = valued.groupBy(attribute).agg(F.min(node).alias("_hub"))
    return (valued.join(hubs, attribute)
            .filter(F.col(node) != F.col("_hub"))
            .select(F.col(node).alias("src"), F.col("_hub").alias("dst")))


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    smallest = both.groupBy("src").agg(F.least(F.min("dst"), F.col("src")).alias("_m"))
    return (both.join(smallest, "src").filter(F.col("dst") > F.col("src"))
            .select(F.col("dst").alias("src"), F.col("_m").alias("dst")))


def _small_star(edges: DataFrame) -> DataFrame:
    smallest = edges.groupBy("src").agg(F.min("dst").alias("_m"))
    moved = (edges.join(smallest, "src").filter(F.col("dst") != F.col("_m"))
             .select(F.col("dst").alias("src"), F.col("_m").alias("dst")))
    return moved.unionByName(smallest.select("src", F.col("_m").alias("dst"))).distinct()


def connected_components(nodes: DataFrame, node: str, edges: Sequence[DataFrame]) -> DataFrame:
    """Label every node with the smallest node of its component: (node, component)."""
    ensure_checkpoint_dir(nodes.sparkSession)
    ids = nodes.select(F.col(node)).distinct()
    if not edges:
        return ids.withColumn("component", F.col(node))
    linked = reduce(DataFrame.unionByName, [e.select("src", "dst") for e in edges])
    stars = (linked.filter(F.col("src") != F.col("dst"))
             .select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
             .distinct().checkpoint())
    digest = F.struct(F.count(F.lit(1)), F.bit_xor(F.xxhash64("src", "dst")))
    before = stars.agg(digest).first()[0]
    while before[0]:
        stars = _small_star(_large_star(stars)).checkpoint()
        after = stars.agg(digest).first()[0]
        if after == before:
            break
        before = after
    return (ids.join(stars.select(F.col("src").alias(node), "dst"), node, "left")
            .select(node, F.coalesce("dst", node).alias("component")))
