"""How sure a similarity is: intervals from redrawing the days behind each slice.

A slice rests on few days, so every way to redraw them can be listed with its
probability and no random numbers are needed. All tables are calendar-sized.
"""

from __future__ import annotations

from itertools import combinations_with_replacement
from math import factorial, prod

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventmix.functions.vectors import cosine


def redraws(spark: SparkSession, most_days: int) -> DataFrame:
    """Every way to draw ``n`` of ``n`` days with replacement, for each ``n`` up to ``most_days``.

    Returns ``n_days, draw, day_idx, times, ways``: how often a draw holds each
    of its days (from 0), and how many of the ``n ** n`` equally likely
    sequences give that draw. There are 126 draws of 5 days, 1716 of 7.
    """
    rows = []
    for n in range(1, most_days + 1):
        for draw, days in enumerate(combinations_with_replacement(range(n), n)):
            times = {day: days.count(day) for day in days}
            ways = factorial(n) // prod(map(factorial, times.values()))
            rows += [(n, draw, day, count, ways) for day, count in times.items()]
    return spark.createDataFrame(rows, "n_days int, draw int, day_idx int, times int, ways long")


def redrawn_vectors(daily: DataFrame, cal_days: DataFrame, slice_days: int) -> DataFrame:
    """Each slice's vector of group means under every redraw of its days: ``spec_id, slice_start, ways, vector``.

    All groups of a day are drawn together. Draws that leave a group without a
    value are left out, where groups are those with a value in any slice.
    """
    values = daily.join(cal_days, ["spec_id", "day"]).select("spec_id", "slice_start", "day", "grp", "prevalence")
    days = values.groupBy("spec_id", "slice_start").agg(F.sort_array(F.collect_set("day")).alias("days"))
    dims = values.groupBy("spec_id").agg(F.count_distinct("grp").alias("n_groups"))
    placed = values.join(days, ["spec_id", "slice_start"]).select(
        "spec_id",
        "slice_start",
        "grp",
        "prevalence",
        F.size("days").alias("n_days"),
        (F.array_position("days", F.col("day")) - 1).cast("int").alias("day_idx"),
    )
    means = (
        placed.join(F.broadcast(redraws(daily.sparkSession, slice_days)), ["n_days", "day_idx"])
        .groupBy("spec_id", "slice_start", "draw", "ways", "grp")
        .agg((F.sum(F.col("prevalence") * F.col("times")) / F.sum("times")).alias("mean"))
    )
    vectors = means.groupBy("spec_id", "slice_start", "draw", "ways").agg(
        F.sort_array(F.collect_list(F.struct("grp", "mean"))).alias("values")
    )
    return (
        vectors.join(dims, "spec_id")
        .where(F.size("values") == F.col("n_groups"))
        .select("spec_id", "slice_start", "ways", F.col("values.mean").alias("vector"))
    )


def similarity_intervals(pairs: DataFrame, vectors: DataFrame, *, confidence: float = 0.95) -> DataFrame:
    """``pairs`` with the ``low`` and ``high`` end of each similarity over all redraws of both slices.

    ``pairs`` has ``spec_id, kind, pair_idx, from_slice, to_slice``, ``vectors``
    comes from ``redrawn_vectors``. The ends are the outer quantiles of the
    similarity, weighted by probability; both are null if no redraw has one.
    """
    keys = ["spec_id", "kind", "pair_idx"]
    x, y = (
        vectors.select("spec_id", F.col("slice_start").alias(side), F.col("ways").alias(f"{side}_ways"), F.col("vector").alias(f"{side}_vector"))
        for side in ("from_slice", "to_slice")
    )
    redrawn = (
        pairs.select(*keys, "from_slice", "to_slice")
        .join(x, ["spec_id", "from_slice"])
        .join(y, ["spec_id", "to_slice"])
        .select(
            *keys,
            cosine("from_slice_vector", "to_slice_vector").alias("redrawn"),
            (F.col("from_slice_ways") * F.col("to_slice_ways")).cast("double").alias("ways"),
        )
        .where("redrawn is not null")
    )
    # Shares of each slice's sequences differ by slice length only, so within a pair ways are comparable.
    ranked = redrawn.select(
        *keys,
        "redrawn",
        F.sum("ways").over(Window.partitionBy(*keys).orderBy("redrawn")).alias("up_to"),
        F.sum("ways").over(Window.partitionBy(*keys)).alias("all_ways"),
    )
    tail = (1 - confidence) / 2
    ends = ranked.groupBy(*keys).agg(
        *(
            F.min(F.when(F.col("up_to") >= F.col("all_ways") * share, F.col("redrawn"))).alias(name)
            for name, share in (("low", tail), ("high", 1 - tail))
        )
    )
    return pairs.join(ends, keys, "left")
