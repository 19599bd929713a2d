"""Customer identity clusters: customers linked through shared contact values.

Two customers are linked when they share an email address or a phone number
(exact text; NULL and the empty string link nothing). Links are transitive,
so clusters are the connected components of the link graph. Each cluster is
named by its smallest customer_id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.components import connected_components, star_edges


def identity_clusters(customers: DataFrame) -> DataFrame:
    """customer_id, cluster_id (smallest id of its cluster) and cluster_size."""
    linkable = customers.select("customer_id", "email", "phone")
    edges = [star_edges(linkable.filter(F.col(c) != F.lit("")), "customer_id", c) for c in ("email", "phone")]
    labels = connected_components(linkable, "customer_id", edges)
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return (labels.join(sizes, "component")
            .select("customer_id", F.col("component").alias("cluster_id"), "cluster_size"))
