"""Daily counts and prevalence: the only data-sized aggregation of the analysis.

Counts are summed with Spark's partial (map-side) aggregation, so even a group
holding a third of all rows reaches the shuffle as one partial row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def safe_ratio(hits: Column | str, total: Column | str) -> Column:
    """``hits / total``, or 0.0 when the total is not positive."""
    h = F.col(hits) if isinstance(hits, str) else hits
    t = F.col(total) if isinstance(total, str) else total
    return F.when(t > 0, h / t).otherwise(F.lit(0.0))


def count_hits(flags: DataFrame, keys: Sequence[str], hit: str = "hit") -> DataFrame:
    """Per key: ``hits`` (sum of the 0/1 flag) and ``total`` (all rows, repeats included)."""
    return flags.groupBy(*keys).agg(
        F.sum(hit).cast("bigint").alias("hits"), F.count(F.lit(1)).alias("total")
    )


def with_prevalence(counts: DataFrame) -> DataFrame:
    """Add ``prevalence = hits / total`` to a counts table."""
    return counts.withColumn("prevalence", safe_ratio("hits", "total"))


def daily_vectors(prevalence: DataFrame, keys: Sequence[str] = ("day",)) -> DataFrame:
    """One sparse ``map<grp, prevalence>`` per day, holding only groups seen that day.

    The map is built from a bounded set per day (one entry per group), sorted by
    group so the result does not depend on partitioning.
    """
    return prevalence.groupBy(*keys).agg(
        F.map_from_entries(
            F.sort_array(F.collect_list(F.struct("grp", "prevalence")))
        ).alias("vector")
    )
