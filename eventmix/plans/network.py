"""Jobs on the network of countries that meet."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmix.operators.network import centrality
from eventmix.plans.common import write_table
from eventmix.plans.trends import country_pair_meetings


def meeting_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """How central each country is to the network of meetings, in the latest block and a year earlier.

    Countries are linked by their number of meetings. A country is a member of a
    block's network if it has a meeting in it.
    """
    pairs = write_table(spark, country_pair_meetings(spark, data_dir), "country-pairs")
    blocks = ("recent", "prior")
    links = reduce(
        DataFrame.unionByName,
        (
            pairs.where(F.col(f"{block}_meetings") > 0).select(
                F.lit(block).alias("network"), F.col("country_a").alias("a"), F.col("country_b").alias("b"), F.col(f"{block}_meetings").alias("weight")
            )
            for block in blocks
        ),
    )
    partners = links.select("network", F.explode(F.array("a", "b")).alias("member")).groupBy("network", "member").agg(F.count(F.lit(1)).alias("partners"))
    members = centrality(spark, links).join(partners, ["network", "member"])
    of = lambda block, column: F.max(F.when(F.col("network") == block, F.col(column)))
    return members.groupBy(F.col("member").alias("country_code")).agg(
        *(of(block, "score").alias(f"{block}_score") for block in blocks),
        *(F.coalesce(of(block, "partners"), F.lit(0).cast("long")).alias(f"{block}_partners") for block in blocks),
    )
