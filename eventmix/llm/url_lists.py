"""Filtering web captures by dated block lists.

A list changes over time: an entry is added one day and removed another. Each
capture is judged by the entries that were active when it was fetched.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def validity_intervals(changes: DataFrame) -> DataFrame:
    """Turn dated list changes into intervals: ``list_name, pattern, valid_from, valid_to``.

    ``changes`` has ``list_name, pattern, action`` (``add`` or ``remove``) and
    ``changed_at``. An entry is active from an addition until the next removal,
    that moment excluded; ``valid_to`` is null while it still stands. Repeated
    additions change nothing; of an addition and a removal at the same moment
    the removal counts last. Changes with a null in any of the columns or
    another action are ignored.
    """
    by_entry = Window.partitionBy("list_name", "pattern").orderBy("changed_at", "action")
    known = changes.where(F.col("action").isin("add", "remove")).select(
        "list_name", F.lower(F.trim("pattern")).alias("pattern"), "action", "changed_at"
    )
    turns = (
        known.dropna()
        .withColumn("_before", F.lag("action").over(by_entry))
        .where(F.col("action") != F.coalesce("_before", F.lit("remove")))
    )
    return (
        turns.withColumn("valid_to", F.lead("changed_at").over(by_entry))
        .where((F.col("action") == "add") & (F.col("valid_to").isNull() | (F.col("valid_to") > F.col("changed_at"))))
        .select("list_name", "pattern", F.col("changed_at").alias("valid_from"), "valid_to")
    )


def url_patterns(url: Column) -> Column:
    """Every list pattern that covers an address.

    These are its host, each parent domain, and the host with each leading part
    of the path: ``http://a.b.org/x/y`` is covered by ``a.b.org``, ``b.org``,
    ``org``, ``a.b.org/x`` and ``a.b.org/x/y``. Case, user names, ports,
    queries and closing slashes make no difference. Null for a null address.
    """
    plain = F.regexp_replace(F.lower(F.trim(url)), r"^[a-z][a-z0-9+.-]*://|[?#].*$", "")
    host = F.regexp_replace(F.substring_index(plain, "/", 1), r"^.*@|:\d*$|\.+$", "")
    labels = F.split(host, r"\.")
    steps = F.filter(F.split(F.regexp_replace(plain, r"^[^/]*", ""), "/"), lambda step: step != "")
    domains = F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), ".")
    )
    paths = F.when(
        F.size(steps) > 0,
        F.transform(
            F.sequence(F.lit(1), F.size(steps)),
            lambda i: F.concat(host, F.lit("/"), F.array_join(F.slice(steps, F.lit(1), i), "/")),
        ),
    ).otherwise(F.array().cast("array<string>"))
    return F.array_distinct(F.concat(domains, paths))


def judge_captures(captures: DataFrame, changes: DataFrame) -> DataFrame:
    """Judge every capture by the list entries active at its fetch time.

    ``captures`` has ``page_id, url, fetched_at``. Returns one row per capture
    with ``page_id, url, fetched_at, blocked, n_entries`` (active entries that
    cover the address) and ``entries`` (their ``list_name, pattern,
    valid_from``, sorted). A capture without address or fetch time is not
    blocked. Repeated captures are judged once and each returned.

    The captures' addresses are reduced to distinct ones before their patterns
    meet the list, so a host with many captures costs no more than its distinct
    addresses and times.
    """
    rows = captures.select("page_id", "url", "fetched_at")
    asked = (
        rows.select("url", "fetched_at")
        .dropna()
        .distinct()
        .withColumn("pattern", F.explode(url_patterns(F.col("url"))))
    )
    active = (F.col("fetched_at") >= F.col("valid_from")) & (
        F.col("valid_to").isNull() | (F.col("fetched_at") < F.col("valid_to"))
    )
    found = (
        asked.join(validity_intervals(changes), "pattern")
        .where(active)
        .groupBy("url", "fetched_at")
        .agg(F.sort_array(F.collect_list(F.struct("list_name", "pattern", "valid_from"))).alias("entries"))
    )
    return rows.join(found, ["url", "fetched_at"], "left").select(
        "page_id",
        "url",
        "fetched_at",
        F.col("entries").isNotNull().alias("blocked"),
        F.coalesce(F.size("entries"), F.lit(0)).cast("long").alias("n_entries"),
        "entries",
    )
