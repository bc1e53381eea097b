"""Analysis calendars: parameter sets, block anchors, slices and their days.

A spec fixes an anchor (the *latest* day), ``blocks`` block anchors counted back
``block_every_days`` at a time (365 days, not a calendar year), and per block
``slices_per_block`` back-to-back slices of ``slice_days`` days walking
backwards from the block anchor, the anchor day included. A slice is keyed by
its earliest day, whether or not it has data. Slices are not epoch-aligned
windows, which is why the calendar is built here instead of with ``window()``.

Calendars are small tables (one row per slice or slice day), computed by Spark
from a table of specs so that many parameter sets run in one job.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventmix import params
from eventmix.functions.dates import utc_day

# Schema of a validated spec, the input of every calendar operator.
SPEC_SCHEMA = T.StructType(
    [
        T.StructField("spec_id", T.LongType(), False),
        T.StructField("anchor_day", T.DateType(), False),
        T.StructField("slice_days", T.IntegerType(), False),
        T.StructField("slices_per_block", T.IntegerType(), False),
        T.StructField("block_every_days", T.IntegerType(), False),
        T.StructField("blocks", T.IntegerType(), False),
        T.StructField("codes", T.ArrayType(T.StringType()), False),
        T.StructField("groups", T.ArrayType(T.StringType()), True),
    ]
)

# Calendars larger than this many slice days are not broadcast by hint; the
# adaptive planner then decides from measured sizes.
BROADCAST_CALENDAR_ROWS = 1_000_000


@dataclass(frozen=True)
class AnalysisSpec:
    """One parameter set of the period-over-period analysis."""

    anchor: dt.date = params.DEFAULT_ANCHOR
    slice_days: int = params.SLICE_DAYS
    slices_per_block: int = params.SLICES_PER_BLOCK
    block_every_days: int = params.BLOCK_EVERY_DAYS
    blocks: int = params.BLOCKS
    codes: tuple[str, ...] = params.MEETING_CODES
    groups: tuple[str, ...] | None = params.ANALYSIS_GROUPS

    def __post_init__(self) -> None:
        for name in ("slice_days", "slices_per_block", "block_every_days", "blocks"):
            value = getattr(self, name)
            if not isinstance(value, int) or value < 1:
                raise ValueError(f"{name} must be a positive integer, got {value!r}")
        if not self.codes:
            raise ValueError("codes must not be empty")
        if isinstance(self.anchor, dt.datetime):
            raise ValueError("anchor must be a date; take the UTC day of a timestamp first")

    @classmethod
    def ending_today(cls, **parameters) -> "AnalysisSpec":
        """The parameter set that counts back from the current UTC day."""
        return cls(anchor=dt.datetime.now(dt.timezone.utc).date(), **parameters)

    @property
    def calendar_rows(self) -> int:
        """Upper bound on the number of (slice, day) rows of the calendar."""
        return self.blocks * self.slices_per_block * self.slice_days

    def block_anchor(self, block: int) -> dt.date:
        return self.anchor - dt.timedelta(days=block * self.block_every_days)

    def day_ranges(self) -> list[tuple[dt.date, dt.date]]:
        """Inclusive day ranges covered by the blocks, overlapping ones merged."""
        span = self.slices_per_block * self.slice_days
        ranges = sorted(
            (self.block_anchor(b) - dt.timedelta(days=span - 1), self.block_anchor(b))
            for b in range(self.blocks)
        )
        merged: list[tuple[dt.date, dt.date]] = []
        for lo, hi in ranges:
            if merged and lo <= merged[-1][1] + dt.timedelta(days=1):
                merged[-1] = (merged[-1][0], max(hi, merged[-1][1]))
            else:
                merged.append((lo, hi))
        return merged

    def day_predicate(self, col: Column | str = "file_day") -> Column:
        """Predicate selecting the calendar's days; pushes into the scan as ranges."""
        c = F.col(col) if isinstance(col, str) else col
        pred = None
        for lo, hi in self.day_ranges():
            term = c.between(F.lit(lo), F.lit(hi))
            pred = term if pred is None else pred | term
        return pred

    def to_frame(self, spark: SparkSession, spec_id: int = 0) -> DataFrame:
        return specs_frame(spark, [self], [spec_id])


def specs_frame(
    spark: SparkSession, specs: Sequence[AnalysisSpec], spec_ids: Sequence[int]
) -> DataFrame:
    """A validated-spec table from parameter objects, made of literals so that its size is known."""
    rows = [
        (
            int(i),
            s.anchor,
            s.slice_days,
            s.slices_per_block,
            s.block_every_days,
            s.blocks,
            list(s.codes),
            None if s.groups is None else list(s.groups),
        )
        for s, i in zip(specs, spec_ids)
    ]
    structs = [
        F.struct(*(F.lit(v).cast(f.dataType).alias(f.name) for v, f in zip(row, SPEC_SCHEMA))) for row in rows
    ]
    return spark.range(0, 1, 1, 1).select(F.inline(F.array(*structs)))


def validate_specs(specs: DataFrame) -> DataFrame:
    """``spec_id, valid, reason``: the first broken rule of each parameter set.

    Rules in order: ``no_anchor`` (null anchor), ``bad_count`` (a count or the
    block spacing null or below 1), ``no_codes`` (null or empty code list).
    Codes and groups are taken as written; null groups means every group.
    """
    counts = ["slice_days", "slices_per_block", "block_every_days", "blocks"]
    bad_count = None
    for c in counts:
        term = F.col(c).isNull() | (F.col(c) < 1)
        bad_count = term if bad_count is None else bad_count | term
    reason = (
        F.when(F.col("anchor").isNull(), F.lit("no_anchor"))
        .when(bad_count, F.lit("bad_count"))
        .when(F.col("codes").isNull() | (F.size("codes") == 0), F.lit("no_codes"))
    )
    return specs.select("spec_id", reason.isNull().alias("valid"), reason.alias("reason"))


def valid_specs(specs: DataFrame) -> DataFrame:
    """Valid rows of a raw spec table in ``SPEC_SCHEMA`` form (anchor reduced to its UTC day)."""
    checked = specs.join(validate_specs(specs).where("valid"), "spec_id", "left_semi")
    return checked.select(
        F.col("spec_id").cast("bigint").alias("spec_id"),
        utc_day("anchor").alias("anchor_day"),
        "slice_days",
        "slices_per_block",
        "block_every_days",
        "blocks",
        "codes",
        "groups",
    )


def _blocks(specs: DataFrame) -> DataFrame:
    """Each valid spec once per block, with ``block_idx`` and ``block_anchor``."""
    blocks = specs.select("*", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block_idx"))
    back = F.col("block_idx") * F.col("block_every_days")
    return blocks.withColumn("block_anchor", F.date_sub("anchor_day", back))


def block_anchors(specs: DataFrame) -> DataFrame:
    """``spec_id, block_idx, block_anchor`` for blocks 0 .. blocks-1 of each valid spec."""
    return _blocks(specs).select("spec_id", "block_idx", "block_anchor")


def slice_calendar(specs: DataFrame) -> DataFrame:
    """``spec_id, block_idx, slice_idx, slice_start, slice_end`` (both ends inclusive)."""
    sliced = _blocks(specs).select(
        "*", F.explode(F.sequence(F.lit(0), F.col("slices_per_block") - 1)).alias("slice_idx")
    )
    end = F.date_sub("block_anchor", F.col("slice_idx") * F.col("slice_days"))
    return sliced.select(
        "spec_id",
        "block_idx",
        "slice_idx",
        F.date_sub(end, F.col("slice_days") - 1).alias("slice_start"),
        end.alias("slice_end"),
    )


def calendar_days(calendar: DataFrame) -> DataFrame:
    """Distinct ``spec_id, slice_start, day`` rows: the days behind each slice key.

    Coinciding slices of two blocks give one set of rows; a day inside two
    different slices gives one row for each.
    """
    return (
        calendar.select(
            "spec_id",
            "slice_start",
            F.explode(F.sequence("slice_start", "slice_end")).alias("day"),
        )
        .distinct()
    )


def spec_calendar_days(spark: SparkSession, spec: AnalysisSpec, spec_id: int = 0) -> DataFrame:
    """Calendar days of one parameter set, broadcast when its proven size allows."""
    days = calendar_days(slice_calendar(spec.to_frame(spark, spec_id)))
    if spec.calendar_rows <= BROADCAST_CALENDAR_ROWS:
        return F.broadcast(days)
    return days
