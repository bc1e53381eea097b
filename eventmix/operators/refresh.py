"""Slice means brought up to date from the file days that changed.

A run keeps what the next one needs in its own folder: a digest of every file
day, the daily counts that each file day added, and the means.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmix.operators import calendar as cal
from eventmix.operators.analysis import within_days
from eventmix.operators.events import flag_events
from eventmix.operators.rates import count_hits, with_prevalence
from eventmix.operators.slices import slice_means


def day_digests(events: DataFrame) -> DataFrame:
    """``file_day, n_rows, digest``: equal exactly if a day holds the same rows, in any order, repeats included."""
    columns = [F.col(f"`{c}`") for c in sorted(events.columns)]
    # Hashing skips nulls, so where they stand is hashed too.
    row = F.xxhash64(*columns, *(c.isNull() for c in columns))
    return events.groupBy("file_day").agg(F.count(F.lit(1)).alias("n_rows"), F.sum(row.cast("decimal(20,0)")).alias("digest"))


def refresh_slice_means(
    spark: SparkSession, events: DataFrame, spec: cal.AnalysisSpec, out: str, previous: str | None = None
) -> DataFrame:
    """Slice means of ``spec``, counting only file days that changed since the run kept in ``previous``.

    Returns ``slice_start, grp, mean_prevalence, n_days``. The new folder ``out``
    gets the tables ``digests``, ``changed_days`` (added, altered or removed
    ones), ``counts`` and ``means``; pass it as ``previous`` next time. The
    calendar may move between runs; codes and groups must stay the same.
    """

    def kept(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{out}/{name}")
        return spark.read.parquet(f"{out}/{name}")

    choice = spec.to_frame(spark).select("codes", "groups")
    if previous and spark.read.parquet(f"{previous}/choice").first() != choice.first():
        raise ValueError(f"{previous} was made with other codes or groups")
    kept(choice, "choice")

    rows = events.where(spec.day_predicate("file_day"))
    digests = kept(day_digests(rows), "digests")
    before = spark.read.parquet(f"{previous}/digests") if previous else digests.limit(0)
    same = digests.join(before, ["file_day", "n_rows", "digest"]).select("file_day")
    either = digests.select("file_day").union(before.select("file_day")).distinct()
    changed = kept(either.join(same, "file_day", "left_anti"), "changed_days")

    counts = count_hits(flag_events(rows.where(within_days(changed)), spec.codes, spec.groups), ["file_day", "day", "grp"])
    if previous:
        counts = counts.unionByName(spark.read.parquet(f"{previous}/counts").join(changed, "file_day", "left_anti"))
    counts = kept(counts, "counts")
    daily = counts.groupBy("day", "grp").agg(F.sum("hits").alias("hits"), F.sum("total").alias("total"))
    means = slice_means(with_prevalence(daily).withColumn("spec_id", F.lit(0).cast("long")), cal.spec_calendar_days(spark, spec))
    return kept(means.drop("spec_id"), "means")
