"""Finding one event behind several reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmix.functions.dates import event_day
from eventmix.operators.components import linked_groups
from eventmix.operators.places import near_links
from eventmix.plans.sql_parts import EVENT_DAY_SQL
from eventmix.sources.tables import news_events


def same_event_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events reported under several ids: same day, kind and an actor country, at most 50 km apart.

    Ids that a chain of such links joins form a group, named by its smallest id.
    """
    latitude, longitude = F.col("action_geo_lat"), F.col("action_geo_long")
    rows = (
        news_events(spark, data_dir)
        .where(latitude.between(-90, 90) & longitude.between(-180, 180) & F.col("event_root_code").isNotNull())
        .select(
            F.col("global_event_id").alias("node"),
            event_day("date_added").alias("day"),
            "event_root_code",
            F.explode(F.array_distinct(F.array("actor1_country_code", "actor2_country_code"))).alias("country"),
            latitude.alias("latitude"),
            longitude.alias("longitude"),
        )
        .where("day is not null and country is not null")
    )
    groups = linked_groups(near_links(rows, ["day", "event_root_code", "country"]))
    sizes = groups.groupBy("group_id").agg(F.count(F.lit(1)).alias("reports"))
    return groups.join(sizes, "group_id").select(F.col("node").alias("global_event_id"), "group_id", "reports")


# Links are found by comparing all rows of a day, kind and country; the groups follow them until nothing changes.
SAME_EVENT_REPORTS_SQL = f"""
WITH RECURSIVE e AS (
  SELECT DISTINCT global_event_id AS id, day, event_root_code AS kind, country, radians(action_geo_lat) AS lat, radians(action_geo_long) AS lon
  FROM (SELECT *, {EVENT_DAY_SQL} AS day, unnest([actor1_country_code, actor2_country_code]) AS country FROM news_events)
  WHERE day IS NOT NULL AND event_root_code IS NOT NULL AND country IS NOT NULL
    AND action_geo_lat BETWEEN -90 AND 90 AND action_geo_long BETWEEN -180 AND 180),
links AS (SELECT DISTINCT a.id AS a, b.id AS b FROM e a JOIN e b ON a.day = b.day AND a.kind = b.kind AND a.country = b.country AND a.id != b.id
          WHERE 2 * 6371 * asin(least(1, sqrt(power(sin((a.lat - b.lat) / 2), 2) + cos(a.lat) * cos(b.lat) * power(sin((a.lon - b.lon) / 2), 2)))) <= 50),
reach AS (SELECT a AS id, a AS other FROM links UNION SELECT r.id, l.b FROM reach r JOIN links l ON l.a = r.other)
SELECT id AS global_event_id, MIN(other) AS group_id, COUNT(*) AS reports FROM reach GROUP BY 1
"""
