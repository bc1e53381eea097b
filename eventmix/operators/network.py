"""Centrality in a network of weighted links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmix.session import scratch_path

# Share of a member's score that it passes on along its links.
PASSED_ON = 0.85
# Each round doubles the number of steps that scores have taken; 0.85 to the
# power of 2 ** 8 is below the precision of a double.
ROUNDS = 8


def centrality(spark: SparkSession, links: DataFrame) -> DataFrame:
    """Score of every member of each network: ``network, member, score``.

    ``links`` has ``network, a, b, weight``, a row per pair of linked members. A
    member's score is an equal part of what isn't passed on, plus what it gets
    from the members linked to it, each of which passes on its score in
    proportion to the weights of its links. The scores of a network sum to 1.

    They are the sum of what arrives after any number of steps. Rather than
    going step by step, each round applies all steps so far to what has arrived
    and doubles them. The table of steps grows to the square of the number of
    members, so this is for networks like that of all countries.
    """

    def kept(df: DataFrame, name: str) -> DataFrame:
        path = scratch_path(spark, name)
        df.write.parquet(path)
        return spark.read.parquet(path)

    both = links.select("network", F.col("a").alias("source"), F.col("b").alias("target"), "weight").unionByName(
        links.select("network", F.col("b").alias("source"), F.col("a").alias("target"), "weight")
    )
    total = both.groupBy("network", "source").agg(F.sum("weight").alias("total"))
    members = both.groupBy("network").agg(F.count_distinct("source").alias("members"))
    passed = F.col("weight") / F.col("total") * PASSED_ON
    steps = kept(both.join(total, ["network", "source"]).select("network", "source", "target", passed.alias("part")), "steps")
    scores = total.join(members, "network").select("network", F.col("source").alias("member"), ((1 - PASSED_ON) / F.col("members")).alias("score"))
    for round_number in range(ROUNDS):
        arrived = steps.join(scores.withColumnRenamed("member", "source"), ["network", "source"]).select(
            "network", F.col("target").alias("member"), (F.col("part") * F.col("score")).alias("score")
        )
        scores = kept(scores.unionByName(arrived).groupBy("network", "member").agg(F.sum("score").alias("score")), "scores")
        if round_number < ROUNDS - 1:
            onward = steps.select("network", F.col("source").alias("between"), F.col("target").alias("last"), F.col("part").alias("rest"))
            double = steps.withColumnRenamed("target", "between").join(onward, ["network", "between"])
            steps = kept(
                double.groupBy("network", "source", F.col("last").alias("target")).agg(F.sum(F.col("part") * F.col("rest")).alias("part")), "steps"
            )
    return scores
