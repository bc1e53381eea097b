"""Comparing slices: nearest keys, consecutive and block pairs, cosine similarity.

Key tables here are bounded by the calendar (a few hundred slice keys per
spec), so windows ordered within a spec and the all-pairs self join of keys
stay small whatever the size of the event table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventmix.functions.vectors import cosine
from eventmix.session import checkpoint_root
from eventmix.operators.slices import present_keys


def nearest_keys(
    targets: DataFrame,
    keys: DataFrame,
    *,
    target: str = "target",
    key: str = "slice_start",
    by: Sequence[str] = ("spec_id",),
) -> DataFrame:
    """As-of join in both directions: for each target date the nearest key date.

    Distance is the absolute number of days without limit; a tie goes to the
    later key. Implemented as a union of targets and keys ordered by date with
    the previous and next key carried by window functions, so no cross join is
    needed. Targets without any key in their ``by`` group give no row.
    Output: ``by..., target, nearest_key``.
    """
    by = list(by)
    t = targets.select(
        *by,
        F.col(target).alias("_d"),
        F.lit(1).alias("_is_target"),
        F.lit(None).cast("date").alias("_k"),
    ).distinct()
    k = keys.select(*by, F.col(key).alias("_d"), F.lit(0).alias("_is_target"), F.col(key).alias("_k"))
    w = Window.partitionBy(*by).orderBy("_d", "_is_target")
    prev_key = F.last("_k", ignorenulls=True).over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    next_key = F.first("_k", ignorenulls=True).over(
        w.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    )
    marked = t.unionByName(k).select(
        *by, "_d", "_is_target", prev_key.alias("_prev"), next_key.alias("_next")
    )
    d_prev = F.datediff("_d", "_prev")
    d_next = F.datediff("_next", "_d")
    nearest = (
        F.when(F.col("_prev").isNull(), F.col("_next"))
        .when(F.col("_next").isNull(), F.col("_prev"))
        .when(d_next <= d_prev, F.col("_next"))
        .otherwise(F.col("_prev"))
    )
    return marked.where(F.col("_is_target") == 1).select(
        *by, F.col("_d").alias(target), nearest.alias("nearest_key")
    ).where(F.col("nearest_key").isNotNull())


def adjacent_pairs(means: DataFrame) -> DataFrame:
    """Consecutive present keys per spec: ``spec_id, pair_idx, from_slice, to_slice, gap_days``.

    Pairs jump over missing slices and over the gap between blocks.
    """
    w = Window.partitionBy("spec_id").orderBy("slice_start")
    return (
        present_keys(means)
        .select(
            "spec_id",
            F.col("slice_start").alias("from_slice"),
            F.lead("slice_start").over(w).alias("to_slice"),
            F.row_number().over(w).cast("int").alias("pair_idx"),
        )
        .where(F.col("to_slice").isNotNull())
        .select(
            "spec_id",
            "pair_idx",
            "from_slice",
            "to_slice",
            F.datediff("to_slice", "from_slice").cast("int").alias("gap_days"),
        )
    )


def block_pairs(means: DataFrame, anchors: DataFrame) -> DataFrame:
    """The key nearest the anchor paired with the key nearest each block anchor.

    ``anchors`` holds ``spec_id, block_idx, block_anchor`` (block 0 is the anchor
    day). Output: ``spec_id, block_idx, block_anchor, from_slice, to_slice``;
    block 0 pairs a key with itself. Specs without present keys give no rows.
    """
    near = nearest_keys(
        anchors.select("spec_id", F.col("block_anchor").alias("target")),
        present_keys(means),
    )
    to_side = anchors.join(
        near.withColumnRenamed("target", "block_anchor"), ["spec_id", "block_anchor"]
    ).select("spec_id", "block_idx", "block_anchor", F.col("nearest_key").alias("to_slice"))
    from_side = to_side.where(F.col("block_idx") == 0).select(
        "spec_id", F.col("to_slice").alias("from_slice")
    )
    return to_side.join(from_side, "spec_id").select(
        "spec_id", "block_idx", "block_anchor", "from_slice", "to_slice"
    )


def slice_vectors(means: DataFrame) -> DataFrame:
    """``spec_id, slice_start, vector``: each slice's means ordered by group.

    The vector is null when the slice lacks a group that has a mean in another
    slice of the spec, so all vectors of a spec have the same dimensions.
    """
    dims = means.groupBy("spec_id").agg(F.size(F.collect_set("grp")).alias("_n_dims"))
    values = means.groupBy("spec_id", "slice_start").agg(
        F.sort_array(F.collect_list(F.struct("grp", "mean_prevalence"))).alias("_values")
    )
    complete = F.size("_values") == F.col("_n_dims")
    return values.join(dims, "spec_id").select(
        "spec_id", "slice_start", F.when(complete, F.col("_values.mean_prevalence")).alias("vector")
    )


def pair_similarity(pairs: DataFrame, means: DataFrame) -> DataFrame:
    """``pairs`` with the cosine ``similarity`` of their two slices' mean vectors.

    Dimensions are the groups with a mean in any present slice of the spec. The
    similarity is null when either slice lacks one of them or either vector is
    all zero.
    """
    vectors = slice_vectors(means)
    x = vectors.select("spec_id", F.col("slice_start").alias("from_slice"), F.col("vector").alias("_x"))
    y = vectors.select("spec_id", F.col("slice_start").alias("to_slice"), F.col("vector").alias("_y"))
    joined = pairs.join(x, ["spec_id", "from_slice"], "left").join(y, ["spec_id", "to_slice"], "left")
    return joined.select(*pairs.columns, cosine("_x", "_y").alias("similarity"))


def all_key_pairs(means: DataFrame) -> DataFrame:
    """Every unordered pair of distinct present keys of a spec: ``spec_id, from_slice, to_slice``.

    The number of pairs is the square of the number of slice keys, which the
    calendar bounds; it never depends on the number of events.
    """
    k = present_keys(means)
    a = k.select("spec_id", F.col("slice_start").alias("from_slice"))
    b = k.select("spec_id", F.col("slice_start").alias("to_slice"))
    return a.join(b, "spec_id").where(F.col("from_slice") < F.col("to_slice"))


def connected_components(spark: SparkSession, nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Connected components by iterative minimum-label propagation.

    ``nodes``: ``spec_id, node``; ``edges``: ``spec_id, src, dst`` (undirected).
    Each node ends with ``component`` = the least node of its component. Every
    iteration is one distributed join and aggregate; the label table is
    checkpointed to the shared checkpoint folder so lineage stays short, and
    the loop ends when no label changes (at most the component diameter).
    """
    checkpoint_root(spark)
    both = edges.select("spec_id", "src", "dst").unionByName(
        edges.select("spec_id", F.col("dst").alias("src"), F.col("src").alias("dst"))
    )
    labels = nodes.select("spec_id", "node", F.col("node").alias("component")).checkpoint()
    while True:
        offers = (
            both.join(labels.withColumnRenamed("node", "src"), ["spec_id", "src"])
            .groupBy("spec_id", F.col("dst").alias("node"))
            .agg(F.min("component").alias("_offer"))
        )
        updated = (
            labels.join(offers, ["spec_id", "node"], "left")
            .select(
                "spec_id",
                "node",
                F.least("component", F.coalesce("_offer", "component")).alias("component"),
            )
            .checkpoint()
        )
        changed = (
            updated.join(labels.withColumnRenamed("component", "_old"), ["spec_id", "node"])
            .where(F.col("component") != F.col("_old"))
            .limit(1)
            .count()
        )
        labels = updated
        if changed == 0:
            return labels
