"""Countries for actors that are named but not coded, from coded actors with a similar name."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Names of fewer characters match only themselves; longer ones may differ in
# one character per EDIT_EVERY. A name cut into one piece more than it may have
# edits keeps a piece unchanged, and each piece has at least GRAM characters.
EDIT_EVERY, GRAM = 10, 5
# Grams meet only if their places in the two names are about equal.
PLACE_WIDTH = 8


def plain_name(name: Column | str) -> Column:
    """A name in upper case with single blanks, or null if nothing is left."""
    plain = F.trim(F.regexp_replace(F.upper(name), r"\s+", " "))
    return F.when(plain != "", plain)


def similar_names(names: DataFrame, known: DataFrame) -> DataFrame:
    """Pairs ``name, known_name`` at most a tenth of the length of ``name`` apart in edits.

    ``names`` has distinct values in ``name``, ``known`` in ``known_name``. Only
    names that share a gram at about the same place are compared, which misses
    no pair.
    """
    edits = F.floor(F.length("name") / EDIT_EVERY).cast("int")
    long_names = names.select("name", edits.alias("edits")).where("edits > 0")
    piece = F.floor(F.length("name") / (F.col("edits") + 1)).cast("int")
    asked = (
        long_names.withColumn("start", F.explode(F.transform(F.sequence(F.lit(0), F.col("edits")), lambda i: i * piece)))
        .withColumn("gram", F.substring("name", F.col("start") + 1, F.lit(GRAM)))
        .withColumn(
            "place",
            F.explode(
                F.sequence(
                    F.floor((F.col("start") - F.col("edits")) / PLACE_WIDTH), F.floor((F.col("start") + F.col("edits")) / PLACE_WIDTH)
                )
            ),
        )
    )
    offered = (
        known.where(F.length("known_name") >= GRAM)
        .select("known_name", F.explode(F.sequence(F.lit(0), F.length("known_name") - GRAM)).alias("at"))
        .select("known_name", "at", F.substring("known_name", F.col("at") + 1, F.lit(GRAM)).alias("gram"), F.floor(F.col("at") / PLACE_WIDTH).alias("place"))
    )
    met = (
        asked.join(offered, ["gram", "place"])
        .where(F.abs(F.col("at") - F.col("start")) <= F.col("edits"))
        .where(F.abs(F.length("name") - F.length("known_name")) <= F.col("edits"))
        .select("name", "known_name", "edits")
        .distinct()
    )
    near = met.where(F.levenshtein("name", "known_name") <= F.col("edits")).select("name", "known_name")
    same = names.where(edits == 0).join(known, F.col("name") == F.col("known_name")).select("name", "known_name")
    return near.unionByName(same)


def country_suggestions(events: DataFrame, countries: DataFrame) -> DataFrame:
    """Suggest a country for every actor name that has rows without a country code.

    Returns ``name, uncoded_rows, coded_rows, country_code, share``: the coded
    rows with this or a similar name, their most frequent country (the first by
    code if tied) and its share of them. Codes are compared without case and
    padding. Events are reduced to counts per name and code before any names
    are compared.
    """
    counts = (
        events.select(plain_name("actor1_name").alias("name"), F.upper(F.trim("actor1_country_code")).alias("country_code"))
        .where("name is not null")
        .groupBy("name", "country_code")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    uncoded = counts.where("country_code is null").select("name", F.col("n").alias("uncoded_rows"))
    coded = counts.join(countries.select("country_code").distinct(), "country_code", "left_semi").withColumnRenamed("name", "known_name")
    pairs = similar_names(uncoded.select("name"), coded.select("known_name").distinct())
    votes = pairs.join(coded, "known_name").groupBy("name", "country_code").agg(F.sum("n").alias("n"))
    first = F.min(F.struct((-F.col("n")).alias("less"), "country_code"))
    chosen = votes.groupBy("name").agg(F.sum("n").alias("coded_rows"), first.alias("first"))
    return uncoded.join(chosen, "name", "left").select(
        "name",
        "uncoded_rows",
        F.coalesce("coded_rows", F.lit(0).cast("long")).alias("coded_rows"),
        F.col("first.country_code").alias("country_code"),
        (-F.col("first.less") / F.col("coded_rows")).alias("share"),
    )
