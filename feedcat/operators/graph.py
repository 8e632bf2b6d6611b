"""Connected components of a large undirected graph, as Spark joins.

Two steps alternate until nothing changes. The first links every larger
neighbour of a node to the smallest node around it; the second links a node
and its smaller neighbours to the smallest of them. Both keep components as
they are, and paths shrink so fast that even long chains settle in a few
rounds: about the square of the logarithm of their length at most. There is no
limit on rounds. Each round's edges are written under the shared checkpoint
folder, which cuts the lineage, so a lost executor costs one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedcat.session import scratch_path


def star_edges(memberships: DataFrame, group: str, node: str) -> DataFrame:
    """Edges linking every node of a group to the group's smallest node.

    A group of k nodes gives k-1 edges, never all k*(k-1)/2 pairs, and the
    components are the same as with all pairs.
    """
    pairs = memberships.select(group, node).filter(F.col(group).isNotNull() & F.col(node).isNotNull()).distinct()
    hubs = pairs.groupBy(group).agg(F.min(node).alias("_hub"))
    return (
        pairs.join(hubs, group)
        .filter(F.col(node) != F.col("_hub"))
        .select(F.col(node).alias("src"), F.col("_hub").alias("dst"))
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node on an edge (``src``, ``dst``).

    The component is named by its smallest node. A node linked only to itself
    is its own component; edges with a null end are ignored.
    """
    spark = edges.sparkSession
    root = scratch_path(spark, "components")
    both_ends = edges.select("src", "dst").where("src is not null and dst is not null")
    both_ends.write.parquet(f"{root}/edges")
    given = spark.read.parquet(f"{root}/edges")
    links, before, round_no = _downward(given), None, 0
    while True:
        path = f"{root}/round-{round_no}"
        _link_smaller(_link_larger(links)).write.parquet(path)
        links = spark.read.parquet(path)
        state = links.agg(F.count("*"), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before, round_no = state, round_no + 1
    nodes = given.select(F.explode(F.array("src", "dst")).alias("node")).distinct()
    labels = links.select(F.col("src").alias("node"), F.col("dst").alias("_least"))
    return nodes.join(labels, "node", "left").select("node", F.coalesce("_least", "node").alias("component"))


def _downward(edges: DataFrame) -> DataFrame:
    """Every link once, from its larger to its smaller node."""
    return edges.where("src != dst").select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))


def _link_larger(links: DataFrame) -> DataFrame:
    around = links.unionByName(links.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    least = around.groupBy("src").agg(F.min("dst").alias("_near"))
    return (
        around.where("dst > src")
        .join(least, "src")
        .select(F.col("dst").alias("src"), F.least("src", "_near").alias("dst"))
        .distinct()
    )


def _link_smaller(links: DataFrame) -> DataFrame:
    least = links.groupBy("src").agg(F.min("dst").alias("_near"))
    passed_on = links.join(least, "src").where("dst != _near").select(F.col("dst").alias("src"), "_near")
    return passed_on.unionByName(least).select("src", F.col("_near").alias("dst")).distinct()
