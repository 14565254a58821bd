"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from woeflow.session import work_path


def connected_components(edges: DataFrame) -> DataFrame:
    """Rows (node, root) for every node of ``edges`` (columns a and b, long):
    root is the smallest node that can be reached.

    Every round, each node takes the smallest root among its neighbours', and
    then that root's own; rounds are written to shared storage, and their number
    grows with the logarithm of a component's width in star-like graphs.
    """
    spark = edges.sparkSession
    path = work_path(spark, "components")
    pairs = edges.select("a", "b").union(edges.select("b", "a")).where("a != b").distinct()
    pairs.write.parquet(f"{path}/edges")
    pairs = spark.read.parquet(f"{path}/edges")
    roots = pairs.groupBy("a").agg(F.min("b").alias("near")).select(
        F.col("a").alias("node"), F.least("a", "near").alias("root"))
    for turn in range(64):
        # The root's own root shortens long ways; a root is always a node.
        above = roots.select(F.col("node").alias("root"), F.col("root").alias("higher"))
        roots = roots.join(above, "root").select("node", F.col("higher").alias("root"))
        roots.write.parquet(f"{path}/{turn}a")
        roots = spark.read.parquet(f"{path}/{turn}a")
        near = (pairs.join(roots.select(F.col("node").alias("b"), "root"), "b")
                .groupBy(F.col("a").alias("node")).agg(F.min("root").alias("near")))
        moved = roots.join(near, "node").select("node", F.least("root", "near").alias("root"),
                                                (F.col("near") < F.col("root")).alias("moved"))
        moved.write.parquet(f"{path}/{turn}b")
        moved = spark.read.parquet(f"{path}/{turn}b")
        if moved.where("moved").limit(1).count() == 0:
            return moved.select("node", "root")
        # A moved node takes its old root along.
        hooks = moved.join(roots.withColumnRenamed("root", "old"), "node").where("moved").groupBy(
            F.col("old").alias("node")).agg(F.min("root").alias("hook"))
        roots = moved.join(hooks, "node", "left").select("node", F.least("root", "hook").alias("root"))
    raise RuntimeError("components did not settle")
