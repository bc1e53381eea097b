"""The listing of stored daily event files (``store_index``) and what it says is stored."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COMPLETE = "complete"


def complete_days(listing: DataFrame) -> DataFrame:
    """Distinct ``file_day`` with at least one entry of status exactly ``'complete'``.

    Entries with other statuses never count, however many there are.
    """
    return listing.where(F.col("status") == F.lit(COMPLETE)).select("file_day").distinct()


def latest_entries(listing: DataFrame) -> DataFrame:
    """Per ``file_day`` the entry with the latest ``stored_at``.

    ``max_by`` runs as a partial aggregate, so a day listed many times never
    gathers its entries into one task.
    """
    cols = ["status", "origin", "file_name", "stored_at", "size_bytes"]
    latest = listing.groupBy("file_day").agg(
        F.max_by(F.struct(*cols), F.col("stored_at")).alias("_e")
    )
    return latest.select("file_day", *[F.col(f"_e.{c}").alias(c) for c in cols])
