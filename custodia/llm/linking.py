"""From bucketed candidates to connected components, without writing out all pairs of a bucket.

Only DataFrame operations are used, so every step spills and is run again like any other Spark stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custodia.sources.tables import broadcast_if_small, stored


def crowded(members: DataFrame) -> DataFrame:
    """Of the members (bucket, node), those whose bucket has another node, with its smallest as `centre`."""
    centres = members.groupBy("bucket").agg(F.min("node").alias("centre"), F.max("node").alias("last"))
    return members.join(centres.where("centre < last").drop("last"), "bucket")


def _other(members: DataFrame) -> DataFrame:
    """`members` as the other side of a join within buckets: every column but `bucket` ends in `_c`."""
    return members.select("bucket", *(F.col(c).alias(f"{c}_c") for c in members.columns if c != "bucket"))


def star_pairs(members: DataFrame, alike: Column | None = None) -> DataFrame:
    """Pair every crowded member with the smallest node of its bucket: (a, b) with a < b.

    The pairs grow with the members, not with the square of a bucket. `alike` may compare further columns of a member
    with those of the smallest node, which end in `_c`; pairs that fail are left out.
    """
    others = members.where("centre < node")
    if alike is not None:
        others = others.join(_other(members.where("centre = node").drop("centre")), "bucket").where(alike)
    return others.select(F.col("centre").alias("a"), F.col("node").alias("b")).distinct()


def remaining_pairs(members: DataFrame, labels: DataFrame, alike: Column) -> DataFrame:
    """Pairs of crowded members of one bucket that are still in different components: (a, b) with a < b.

    With `labels` (node, component) from the star pairs, a bucket of near copies is one component and
    gives nothing here. In a mixed bucket only the nodes outside its largest component are paired with
    the rest, if they are `alike` (see `star_pairs`), so no possible link between components is left out.
    """
    known = members.drop("centre").join(labels, "node", "left").withColumn("component", F.coalesce("component", "node"))
    parts = known.groupBy("bucket", "component").agg(F.count("*").alias("n"))
    mixed = (
        parts.groupBy("bucket")
        .agg(F.max(F.struct("n", "component"))["component"].alias("main"), F.count("*").alias("parts"))
        .where("parts > 1")
        .drop("parts")
    )
    known = known.join(mixed, "bucket")
    return (
        known.join(_other(known.where("component != main")), "bucket")
        .where("component_c != component and (component = main or node_c < node)")
        .where(alike)
        .select(F.least("node", "node_c").alias("a"), F.greatest("node", "node_c").alias("b"))
        .distinct()
    )


def components(links: DataFrame) -> DataFrame:
    """Connected components of the links (a, b): (node, component), named by the smallest node.

    Distributed union-find: every round hangs each node's larger neighbours, then its smaller ones,
    on the smallest node that it knows, until only stars are left. The number of rounds grows with
    the logarithm of the longest chain. Nodes without a link are not returned.
    """
    edges = links.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    edges, state = stored(edges, "links"), None
    while True:
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
        larger = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = larger.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = stored(smaller.union(least).distinct(), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(
                F.explode(F.array(F.struct("u", "v"), F.struct(F.col("v").alias("u"), "v"))).alias("e")
            ).select(F.col("e.u").alias("node"), F.col("e.v").alias("component")).distinct()
        state = now
