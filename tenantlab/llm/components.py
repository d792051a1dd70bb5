"""Connected components of a large graph by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenantlab.session import new_work_dir


def _stored(edges: DataFrame) -> DataFrame:
    """Write the edges to shared storage, so that later rounds don't repeat earlier ones."""
    spark = edges.sparkSession
    path = new_work_dir(spark, "components")
    edges.write.parquet(path)
    return spark.read.schema(edges.schema).parquet(path)


def _star(pairs: DataFrame, keep) -> DataFrame:
    """Hang the neighbours of every node on the smallest node next to it.

    The smallest neighbour is a grouped minimum, which Spark combines before the
    shuffle, and the join back splits a node with very many neighbours.
    """
    least = pairs.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))
    return pairs.join(least, "a").where(keep).select(F.col("b").alias("a"), F.col("root").alias("b"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Map every node of ``edges`` (a, b) to the smallest node it is linked with.

    Returns (node, root), one row per node, roots included. Loops and repeated
    edges don't matter, rows with a null end are ignored, and no edges give no
    rows. The number of rounds grows with the logarithm of the longest chain.
    """
    a, b = F.col("a"), F.col("b")
    edges = _stored(
        edges.where(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct()
    )
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
        both = edges.union(edges.select(b.alias("a"), a.alias("b")))
        large = _star(both, F.col("b") > F.col("a")).where(a != b).distinct()
        small = _star(large, F.lit(True)).union(large.groupBy("a").agg(F.min("b").alias("b")))
        edges = _stored(small.where(a != b).distinct())
    nodes = edges.select(a.alias("node"), b.alias("root"))
    return nodes.union(edges.select(b, b).distinct())
