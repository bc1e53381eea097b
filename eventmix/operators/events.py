"""Row-level operators on the raw event table.

The raw table keeps every value as written: country codes and event codes are
compared exactly, so ``'usa'``, ``'USA '`` and ``'36'`` never match ``'USA'`` or
``'036'``. The event day comes from ``date_added``, never from the unreliable
``sql_date`` and never from the day of the file the row arrived in.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventmix.functions.dates import day_text, event_day


def code_hit(code: Column | str, codes: Sequence[str]) -> Column:
    """1 when the code equals one of ``codes`` exactly, else 0 (a null code gives 0)."""
    c = F.col(code) if isinstance(code, str) else code
    return F.when(c.isin(list(codes)), F.lit(1)).otherwise(F.lit(0))


def group_filter(group: Column | str, groups: Sequence[str] | None) -> Column:
    """Exact allow-list on the group column; ``None`` keeps every non-null group."""
    c = F.col(group) if isinstance(group, str) else group
    if groups is None:
        return c.isNotNull()
    return c.isin(list(groups))


def flag_events(
    events: DataFrame,
    codes: Sequence[str],
    groups: Sequence[str] | None,
    *,
    group_col: str = "actor1_country_code",
    code_col: str = "event_code",
) -> DataFrame:
    """Keep rows of listed groups with a valid event day and flag meeting codes.

    Output: ``global_event_id, file_day, day, day_text, grp, hit``. Repeated rows
    are kept; each counts on its own later.
    """
    flagged = (
        events.where(group_filter(group_col, groups))
        .select(
            "global_event_id",
            "file_day",
            event_day("date_added").alias("day"),
            F.col(group_col).alias("grp"),
            code_hit(code_col, codes).alias("hit"),
        )
        .where(F.col("day").isNotNull())
    )
    return flagged.select(
        "global_event_id", "file_day", "day", day_text("day").alias("day_text"), "grp", "hit"
    )


def date_problem(date_added: Column | str) -> Column:
    """``'null_date'``, ``'bad_date'`` or null for a usable added date."""
    c = F.col(date_added) if isinstance(date_added, str) else date_added
    return (
        F.when(c.isNull(), F.lit("null_date"))
        .when(event_day(c).isNull(), F.lit("bad_date"))
    )


def split_event_rows(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rows into (valid rows unchanged, quarantined rows with ``reason``).

    A row is quarantined when its ``date_added`` gives no event day. The two
    outputs together are exactly the input.
    """
    reason = date_problem("date_added")
    valid = events.where(reason.isNull())
    bad = events.where(reason.isNotNull()).withColumn("reason", reason)
    return valid, bad
