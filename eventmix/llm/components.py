"""Connected components of links between rows, for groups of any size."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventmix.llm.common import stored


def join_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Join the groups of each pair ``a[i], b[i]``.

    ``labels[i]`` is the lowest member of the group of ``i``; the same holds for
    the array returned. Lets a task reduce its links to one per member.
    """
    while True:
        x, y = labels[a], labels[b]
        apart = x != y
        if not apart.any():
            return labels
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(labels, np.maximum(x, y), np.minimum(x, y))
        while not np.array_equal(labels, nearer := labels[labels]):
            labels = nearer


def connected_components(links: DataFrame) -> DataFrame:
    """Component of every linked node: ``node, component`` (its smallest node).

    ``links`` has ``src, dst`` (long). Each pass first ties every node's larger
    neighbours to its smallest one, then its smaller neighbours likewise, which
    halves distances until only stars remain: a handful of passes even for long
    chains. A node with very many links is only ever reduced to its least
    neighbour by a partial aggregate and joined back, never gathered in a group.
    """
    edges = stored(
        links.where("src != dst").select(F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v")).distinct(),
        "links",
    )
    before = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v")), F.sum(F.col("v") % 1000003)).first()
        if state == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
                edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
            )
        before = state
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
        larger = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = larger.join(least, "u").select(
            F.explode(F.array(F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e")
        )
        edges = stored(smaller.select("e.*").where("u != v").distinct(), "links")
