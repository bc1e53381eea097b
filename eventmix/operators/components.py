"""Groups of nodes that are joined by chains of links, however large or long."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventmix.session import scratch_path


def _written(df: DataFrame) -> DataFrame:
    path = scratch_path(df.sparkSession, "links")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _jumped(points: DataFrame) -> DataFrame:
    """Let every node point to where the node that it points to does."""
    there = points.select(F.col("node").alias("to"), F.col("to").alias("further"))
    return _written(points.join(there, "to").select("node", F.col("further").alias("to")))


def linked_groups(links: DataFrame) -> DataFrame:
    """Group of every linked node: ``node, group_id`` (the smallest node of the group).

    ``links`` has ``src, dst`` (long). Each node points to a smaller one of its
    group or to itself. A pass looks where the two ends of every link point to,
    and hangs the larger of these nodes below the smaller; links whose ends point
    to the same node are done. At last all nodes follow the pointers to the end,
    which doubles the way they go each time. All steps are joins and partial
    aggregates; a node with very many links never gathers them.
    """
    links = _written(links.where("src != dst").select("src", "dst").distinct())
    points = _written(links.select(F.explode(F.array("src", "dst")).alias("node")).distinct().withColumn("to", F.col("node")))
    while True:
        end = lambda name: points.select(F.col("node").alias(name), F.col("to").alias(f"{name}_to"))
        ends = links.join(end("src"), "src").join(end("dst"), "dst").where("src_to != dst_to")
        links = _written(ends.select(F.greatest("src_to", "dst_to").alias("src"), F.least("src_to", "dst_to").alias("dst")).distinct())
        if links.isEmpty():
            break
        lower = links.groupBy(F.col("src").alias("to")).agg(F.min("dst").alias("lower"))
        points = _jumped(points.join(lower, "to", "left").select("node", F.coalesce("lower", "to").alias("to")))
    while True:
        further = _jumped(points)
        if further.join(points, ["node", "to"], "left_anti").isEmpty():
            return points.select("node", F.col("to").alias("group_id"))
        points = further
