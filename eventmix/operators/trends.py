"""Change over time: two blocks compared with their uncertainty, and the best split of a series.

Both work on calendar-sized tables, never on events.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventmix.operators.calendar import AnalysisSpec

# Differences and errors below this size are rounding noise.
ROUNDING = 1e-12
# Splits whose misfits differ by less count as equally good.
EQUAL_MISFIT = 1e-9


def in_block(day: Column | str, spec: AnalysisSpec, block: int) -> Column:
    """Whether a day lies in the given block of the calendar."""
    c = F.col(day) if isinstance(day, str) else day
    last = spec.block_anchor(block)
    return c.between(F.date_sub(F.lit(last), spec.slices_per_block * spec.slice_days - 1), F.lit(last))


def denoised(value: Column) -> Column:
    """The value, or 0 if it is no more than rounding noise."""
    return F.when(F.abs(value) < ROUNDING, F.lit(0.0)).otherwise(value)


def block_change(daily: DataFrame, spec: AnalysisSpec) -> DataFrame:
    """Daily prevalence of each group in the latest block against the block before it.

    Input ``day, grp, prevalence``. The standard error is that of a difference of
    two means with unequal variances; it needs two days in each block.
    """
    recent, prior = (F.when(in_block("day", spec, b), F.col("prevalence")) for b in (0, 1))
    stats = daily.groupBy("grp").agg(
        F.count(recent).cast("int").alias("recent_days"),
        F.count(prior).cast("int").alias("prior_days"),
        F.avg(recent).alias("recent_mean"),
        F.avg(prior).alias("prior_mean"),
        F.var_samp(recent).alias("_recent_var"),
        F.var_samp(prior).alias("_prior_var"),
    ).where("recent_days + prior_days > 0")
    error = F.sqrt(
        F.try_divide("_recent_var", "recent_days") + F.try_divide("_prior_var", "prior_days")
    )
    return (
        stats.withColumn("change", denoised(F.col("recent_mean") - F.col("prior_mean")))
        .withColumn("std_error", denoised(error))
        .withColumn("t_value", F.try_divide("change", "std_error"))
        .drop("_recent_var", "_prior_var")
    )


def best_split(means: DataFrame) -> DataFrame:
    """Where each group's series of slice means splits best into an earlier and a later level.

    The best split has the least sum of squared distances to the means of its
    two parts, the earliest one if several are equally good. Groups with one
    slice give no row. Output: ``grp, break_slice, before_mean, after_mean, explained``.
    """
    series = Window.partitionBy("grp")
    earlier = series.orderBy("slice_start").rowsBetween(Window.unboundedPreceding, -1)
    # Distances from the overall mean keep the sums of squares exact for flat series.
    centred = means.withColumn("level", F.avg("mean_prevalence").over(series)).withColumn(
        "x", F.col("mean_prevalence") - F.col("level")
    )
    sums = centred.select(
        "grp",
        "slice_start",
        "level",
        F.count("x").over(earlier).alias("n_before"),
        F.sum("x").over(earlier).alias("sum_before"),
        (F.count("x").over(series) - F.count("x").over(earlier)).alias("n_after"),
        (F.sum("x").over(series) - F.sum("x").over(earlier)).alias("sum_after"),
        F.sum(F.col("x") * F.col("x")).over(series).alias("spread"),
    ).where("n_before > 0")
    before, after = F.col("sum_before") / F.col("n_before"), F.col("sum_after") / F.col("n_after")
    misfit = F.col("spread") - before * F.col("sum_before") - after * F.col("sum_after")
    splits = sums.select(
        "grp",
        F.col("slice_start").alias("break_slice"),
        (F.col("level") + before).alias("before_mean"),
        (F.col("level") + after).alias("after_mean"),
        F.when(F.col("spread") >= EQUAL_MISFIT, 1 - misfit / F.col("spread")).alias("explained"),
        (misfit - F.min(misfit).over(series)).alias("excess"),
    ).where(F.col("excess") <= EQUAL_MISFIT)
    first = F.min_by(F.struct("break_slice", "before_mean", "after_mean", "explained"), "break_slice")
    return splits.groupBy("grp").agg(first.alias("split")).select("grp", "split.*")
