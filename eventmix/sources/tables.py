"""Reading the analysis tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Columns of the raw event table, in their stored order.
NEWS_EVENT_COLUMNS = (
    "global_event_id",
    "sql_date",
    "date_added",
    "actor1_code",
    "actor1_name",
    "actor1_country_code",
    "actor2_code",
    "actor2_country_code",
    "is_root_event",
    "event_code",
    "event_base_code",
    "event_root_code",
    "quad_class",
    "goldstein_scale",
    "num_mentions",
    "num_sources",
    "num_articles",
    "avg_tone",
    "action_geo_country_code",
    "action_geo_lat",
    "action_geo_long",
    "source_url",
    "file_day",
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def news_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "news_events")
