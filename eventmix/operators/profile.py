"""Quality profile of daily event files, built from groups of equal rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventmix import params
from eventmix.functions.dates import event_day

# Columns the profile needs beside the digest of the whole row.
PROFILE_COLUMNS = ("file_day", "global_event_id", "date_added", "actor1_country_code")


def whole_row_groups(events: DataFrame, columns: Sequence[str] = PROFILE_COLUMNS) -> DataFrame:
    """The given columns of each distinct whole row (nulls equal) with its number of copies ``n``.

    A digest stands for the other columns, so long addresses are not shuffled.
    """
    whole = F.to_json(F.struct(*events.columns), {"ignoreNullFields": "false"})
    return events.groupBy(*columns, F.sha2(whole, 256).alias("row_digest")).agg(F.count(F.lit(1)).alias("n"))


def day_profile(groups: DataFrame) -> DataFrame:
    """One row per file day: volume, distinct ids, exact repeats, bad dates, late and listed rows."""
    day = event_day("date_added")
    n = F.col("n")
    listed = F.col("actor1_country_code").isin(list(params.ANALYSIS_GROUPS))
    return groups.groupBy("file_day").agg(
        F.sum(n).cast("bigint").alias("rows"),
        F.countDistinct("global_event_id").alias("distinct_ids"),
        (F.sum(n) - F.count(F.lit(1))).cast("bigint").alias("repeated_rows"),
        F.sum(F.when(day.isNull(), n).otherwise(0)).cast("bigint").alias("bad_dates"),
        F.sum(F.when(day < F.col("file_day"), n).otherwise(0)).cast("bigint").alias("late_rows"),
        F.sum(F.when(listed, n).otherwise(0)).cast("bigint").alias("listed_rows"),
    )
