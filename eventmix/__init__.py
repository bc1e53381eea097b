"""eventmix: period-over-period analysis of large news-event tables on Spark.

The library measures how prevalent a chosen set of event codes is per day and
actor country, averages those daily rates over slices of days that repeat in
blocks (for example a year apart), reports slices without data, and compares
slices by the cosine similarity of their country mix. It also ingests daily
event files into a day-partitioned store and extracts sectioned ranking tables
from fetched web pages.

Every operator is a ``DataFrame -> DataFrame`` transformation built from
Spark's own functions, so Catalyst can prune columns, push filters into the
scan and plan partial aggregation.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
