"""Connected components of graphs that are too large for one machine.

Labels start as node ids and only ever fall.  Each round every node hears the
least label among its neighbours, all nodes that carry one label adopt the
least label any of them heard, and then every node takes the label of its
label's owner.  Rounds repeat until nothing changes, so the result is exact
whatever the graph's diameter, and long chains shrink geometrically.

Every aggregated side is written to the shared folder before it is joined.  A
join of two files can be split by adaptive execution, so one node with very
many links, or one giant component, is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prefpairs.tables import discard, materialize


def edge_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``(node, component)`` for every node of ``edges``; component is the least node id reachable.

    Rows whose two ends are equal, or that hold a NULL, link nothing.
    """
    spark = edges.sparkSession
    one_way = edges.select(F.col(a).alias("n"), F.col(b).alias("m")).where("n <> m")
    links, links_path = materialize(one_way.union(one_way.select("m", "n")).distinct(), "components", "links")
    labels, labels_path = materialize(
        links.groupBy("n").agg(F.min("m").alias("m")).select("n", F.least("n", "m").alias("c")),
        "components", "labels")
    while True:
        heard, heard_path = materialize(
            links.join(labels.withColumnRenamed("n", "m"), "m").groupBy("n").agg(F.min("c").alias("h")),
            "components", "heard")
        step = labels.join(heard, "n").select("n", "c", F.least("c", "h").alias("h"))
        low, low_path = materialize(step.groupBy("c").agg(F.min("h").alias("low")), "components", "low")
        if low.where("low < c").limit(1).count() == 0:
            for path in (links_path, heard_path, low_path):
                discard(spark, path)
            return labels.select(F.col("n").alias("node"), F.col("c").alias("component"))
        lowered = labels.join(low, "c").select("n", F.col("low").alias("c"))
        owners = lowered.select(F.col("n").alias("c"), F.col("c").alias("owner_c"))
        jumped, jumped_path = materialize(
            lowered.join(owners, "c", "left").select("n", F.least("c", "owner_c").alias("c")),
            "components", "labels")
        for path in (labels_path, heard_path, low_path):
            discard(spark, path)
        labels, labels_path = jumped, jumped_path


def connected_components(edges: DataFrame, node: str = "uid", link: str = "ip") -> DataFrame:
    """``(node, component)`` where component is the least node id reachable through shared links.

    ``edges`` holds one row per (node, link) connection; NULLs must be removed
    beforehand.  Each link value ties its nodes to the least of them, which
    keeps the number of edges at one per connection.
    """
    uses, _ = materialize(edges.select(F.col(node).alias("n"), F.col(link).alias("l")).distinct(),
                          "components", "uses")
    first, _ = materialize(uses.groupBy("l").agg(F.min("n").alias("first")), "components", "first")
    joined = edge_components(uses.join(first, "l").select("n", "first"), "n", "first")
    return uses.select("n").distinct().join(joined.withColumnRenamed("node", "n"), "n", "left").select(
        F.col("n").alias(node), F.coalesce("component", "n").alias("component"))


def component_sizes(components: DataFrame, node: str = "uid") -> DataFrame:
    """Adds ``size``, the number of nodes in each node's component."""
    components, _ = materialize(components, "components", "placed")
    sizes, _ = materialize(components.groupBy("component").agg(F.count(F.lit(1)).alias("size")), "components", "sizes")
    return components.join(sizes, "component").select(node, "component", "size")
