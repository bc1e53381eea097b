"""Slice-level aggregation: daily values averaged over the days of each slice.

The day-to-slice interval join is an equi-join on ``day`` through the calendar
days table, which is bounded by the calendar size and therefore small. Every
operator keeps ``spec_id`` as a key so that many parameter sets share one job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def slice_means(daily: DataFrame, cal_days: DataFrame) -> DataFrame:
    """``spec_id, slice_start, grp, mean_prevalence, n_days``.

    The mean is the unweighted mean of the daily prevalences that exist on the
    slice's days: days without rows are skipped, not counted as zero, and
    counts are not pooled across days.
    """
    return (
        daily.join(cal_days, ["spec_id", "day"])
        .groupBy("spec_id", "slice_start", "grp")
        .agg(
            F.avg("prevalence").alias("mean_prevalence"),
            F.count(F.lit(1)).cast("int").alias("n_days"),
        )
    )


def slice_samples(daily: DataFrame, cal_days: DataFrame) -> DataFrame:
    """``spec_id, slice_start, grp, samples``: the (day, prevalence) values, by day.

    A list holds at most ``slice_days`` entries, so collecting it is bounded.
    """
    return (
        daily.join(cal_days, ["spec_id", "day"])
        .groupBy("spec_id", "slice_start", "grp")
        .agg(F.sort_array(F.collect_list(F.struct("day", "prevalence"))).alias("samples"))
    )


def slice_coverage(counts: DataFrame, cal_days: DataFrame, groups: DataFrame) -> DataFrame:
    """Data behind each slice mean, for every slice key and listed group.

    ``groups`` holds ``spec_id, grp``. Output: ``spec_id, slice_start, grp,
    days_with_data, hits, total``, zero where a slice has no rows of a group.
    """
    pooled = (
        counts.join(cal_days, ["spec_id", "day"])
        .groupBy("spec_id", "slice_start", "grp")
        .agg(
            F.count(F.lit(1)).cast("int").alias("days_with_data"),
            F.sum("hits").cast("bigint").alias("hits"),
            F.sum("total").cast("bigint").alias("total"),
        )
    )
    keys = cal_days.select("spec_id", "slice_start").distinct().join(groups, "spec_id")
    return keys.join(pooled, ["spec_id", "slice_start", "grp"], "left").select(
        "spec_id",
        "slice_start",
        "grp",
        F.coalesce("days_with_data", F.lit(0)).alias("days_with_data"),
        F.coalesce("hits", F.lit(0).cast("bigint")).alias("hits"),
        F.coalesce("total", F.lit(0).cast("bigint")).alias("total"),
    )


def present_keys(means: DataFrame) -> DataFrame:
    """Distinct ``spec_id, slice_start`` that have at least one mean."""
    return means.select("spec_id", "slice_start").distinct()


def missing_slices(cal_days: DataFrame, means: DataFrame) -> DataFrame:
    """Calendar slice keys with no mean at all: ``spec_id, slice_start``."""
    keys = cal_days.select("spec_id", "slice_start").distinct()
    return keys.join(present_keys(means), ["spec_id", "slice_start"], "left_anti")


def prevalence_matrix(means: DataFrame, groups: list[str]) -> DataFrame:
    """Slices by groups: one nullable double column per group that has any mean.

    ``groups`` fixes the column order; groups never seen in any slice get no
    column. The pivot values are given so the plan stays lazy.
    """
    return (
        means.groupBy("spec_id", "slice_start")
        .pivot("grp", list(groups))
        .agg(F.first("mean_prevalence"))
    )
