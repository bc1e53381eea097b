"""The period-over-period analysis assembled from the operators.

``analyse`` runs one parameter set; ``analyse_specs`` runs a whole table of
parameter sets in the same job. Both produce an ``Analysis`` whose DataFrames
are lazy and share one slice-mean result; the only data-sized shuffle is the
partial aggregation of events by day and group.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventmix.functions.dates import event_day
from eventmix.operators import calendar as cal
from eventmix.operators.compare import adjacent_pairs, block_pairs, pair_similarity
from eventmix.operators.events import flag_events
from eventmix.operators.rates import count_hits, with_prevalence
from eventmix.operators.slices import missing_slices, slice_means


@dataclass
class Analysis:
    """Lazy results of an analysis; every table carries ``spec_id``."""

    specs: DataFrame
    anchors: DataFrame
    cal_days: DataFrame
    daily: DataFrame
    means: DataFrame

    def materialized(self, spark: SparkSession, path: str, *, one_partition: bool = False) -> "Analysis":
        """The same analysis with the slice means written once to ``path`` and read back.

        The means are a calendar-sized table used by every comparison; writing
        them once keeps later outputs from recomputing the scan and aggregation
        and cuts the lineage at a durable table in the shared folder. With
        ``one_partition`` the compared tables are kept in one partition each,
        where joins and windows need no exchange; this suits a single parameter
        set, whose calendar bounds them.
        """
        self.means.write.parquet(path)
        tables = self.anchors, self.cal_days, spark.read.schema(self.means.schema).parquet(path)
        anchors, cal_days, means = (t.coalesce(1) for t in tables) if one_partition else tables
        return Analysis(self.specs, anchors, cal_days, self.daily, means)

    def missing(self) -> DataFrame:
        return missing_slices(self.cal_days, self.means)

    def adjacent(self) -> DataFrame:
        pairs = adjacent_pairs(self.means)
        return pair_similarity(pairs, self.means)

    def blocks(self) -> DataFrame:
        pairs = block_pairs(self.means, self.anchors)
        return pair_similarity(pairs, self.means)

    def report(self) -> DataFrame:
        """Adjacent pairs then block pairs: ``spec_id, kind, pair_idx, from_slice, to_slice, similarity``."""
        cols = ["spec_id", "kind", "pair_idx", "from_slice", "to_slice", "similarity"]
        adjacent = self.adjacent().withColumn("kind", F.lit("adjacent")).select(*cols)
        blocks = (
            self.blocks()
            .withColumn("kind", F.lit("block"))
            .withColumn("pair_idx", F.col("block_idx").cast("int"))
            .select(*cols)
        )
        return adjacent.unionByName(blocks)


def spec_daily_counts(
    events: DataFrame, spec: cal.AnalysisSpec, spec_id: int = 0, *, calendar_files_only: bool = True
) -> DataFrame:
    """Daily hits and totals of one parameter set.

    By default only rows of the calendar's file days are read. The file-day
    ranges and the group allow-list are plain predicates, so they reach the
    Parquet scan (and prune partitions of a day-partitioned store). With
    ``calendar_files_only=False`` every file counts, so rows filed outside the
    calendar still reach their event day.
    """
    rows = events.where(spec.day_predicate("file_day")) if calendar_files_only else events
    flags = flag_events(rows, spec.codes, spec.groups)
    return count_hits(flags, ["day", "grp"]).select(F.lit(spec_id).cast("bigint").alias("spec_id"), "*")


def analyse(
    spark: SparkSession,
    events: DataFrame,
    spec: cal.AnalysisSpec,
    spec_id: int = 0,
    *,
    calendar_files_only: bool = True,
) -> Analysis:
    """The analysis of one parameter set."""
    specs = spec.to_frame(spark, spec_id)
    anchors = cal.block_anchors(specs)
    cal_days = cal.spec_calendar_days(spark, spec, spec_id)
    daily = with_prevalence(
        spec_daily_counts(events, spec, spec_id, calendar_files_only=calendar_files_only)
    )
    means = slice_means(daily, cal_days)
    return Analysis(specs, anchors, cal_days, daily, means)


def within_days(days: DataFrame, column: str = "file_day") -> Column:
    """A predicate for the given days as literal ranges, which reach the scan.

    Neighbouring days make one range, so a calendar gives about one per block.
    """
    distinct = days.select(F.col(column).alias("day")).distinct()
    run = F.date_sub("day", F.row_number().over(Window.orderBy("day")))
    ranges = distinct.withColumn("run", run).groupBy("run").agg(F.min("day"), F.max("day")).collect()
    return reduce(or_, (F.col(column).between(F.lit(low), F.lit(high)) for _, low, high in ranges), F.lit(False))


def specs_daily_counts(events: DataFrame, specs: DataFrame, cal_days: DataFrame) -> DataFrame:
    """Daily hits and totals for every spec of a validated spec table.

    Events of the union of the calendars' file days are first reduced to counts
    per (file day, event day, group, code); each spec then picks its own file
    days, groups and codes from that compact table, so the event table is
    scanned and shuffled once however many specs there are.
    """
    file_days = cal_days.select("spec_id", F.col("day").alias("file_day")).distinct()
    compact = (
        events.where(within_days(file_days))
        .select(
            "file_day",
            event_day("date_added").alias("day"),
            F.col("actor1_country_code").alias("grp"),
            F.col("event_code").alias("code"),
        )
        .where(F.col("day").isNotNull() & F.col("grp").isNotNull())
        .groupBy("file_day", "day", "grp", "code")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    rules = specs.select("spec_id", "codes", "groups")
    per_spec = (
        compact.join(file_days, "file_day")
        .join(rules, "spec_id")
        .where(F.col("groups").isNull() | F.array_contains("groups", F.col("grp")))
        .withColumn("_hit", F.coalesce(F.array_contains("codes", F.col("code")), F.lit(False)))
    )
    return per_spec.groupBy("spec_id", "day", "grp").agg(
        F.sum(F.when(F.col("_hit"), F.col("n")).otherwise(F.lit(0))).cast("bigint").alias("hits"),
        F.sum("n").cast("bigint").alias("total"),
    )


def analyse_specs(events: DataFrame, raw_specs: DataFrame) -> Analysis:
    """The analysis of every valid parameter set of a spec table, in one job."""
    specs = cal.valid_specs(raw_specs)
    anchors = cal.block_anchors(specs)
    cal_days = cal.calendar_days(cal.slice_calendar(specs))
    daily = with_prevalence(specs_daily_counts(events, specs, cal_days))
    means = slice_means(daily, cal_days)
    return Analysis(specs, anchors, cal_days, daily, means)


def analyse_spec_list(
    spark: SparkSession, events: DataFrame, specs: list[cal.AnalysisSpec], spec_ids: list[int]
) -> Analysis:
    """The analysis of several parameter objects in one job."""
    frame = cal.specs_frame(spark, specs, spec_ids)
    anchors = cal.block_anchors(frame)
    cal_days = F.broadcast(cal.calendar_days(cal.slice_calendar(frame))) if sum(
        s.calendar_rows for s in specs
    ) <= cal.BROADCAST_CALENDAR_ROWS else cal.calendar_days(cal.slice_calendar(frame))
    daily = with_prevalence(specs_daily_counts(events, frame, cal_days))
    means = slice_means(daily, cal_days)
    return Analysis(frame, anchors, cal_days, daily, means)
