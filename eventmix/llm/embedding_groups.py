"""Near-duplicate embeddings: spherical k-means cells and blocked cosine products."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmix.llm.common import corpus_table, stored
from eventmix.llm.components import connected_components, join_labels

# Rows of a cell that one task compares with as many others, and rows it
# multiplies at a time.
BLOCK_ROWS, SLICE_ROWS = 8192, 1024
MOST_CELLS = 1024


def unit_rows(lists: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """The vectors of a non-empty list column as rows of length one, in double precision."""
    flat = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    rows = flat.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(lists), -1)
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def cell_centres(vectors: DataFrame) -> np.ndarray:
    """Centres of spherical k-means over all vectors, at most ``MOST_CELLS``."""
    count = vectors.count()
    cells = max(1, min(MOST_CELLS, math.ceil(math.sqrt(count) / 16)))
    size = vectors.select(F.size("vector")).first()[0] if count else 0
    if cells == 1:
        return np.zeros((1, size))
    model = KMeans(k=cells, distanceMeasure="cosine", maxIter=5, seed=1).fit(
        vectors.select(array_to_vector(F.col("vector").cast("array<double>")).alias("features"))
    )
    centres = np.array(model.clusterCenters())
    return centres / np.linalg.norm(centres, axis=1, keepdims=True)


def dealt_to_cells(vectors: DataFrame, centres: np.ndarray, threshold: float) -> DataFrame:
    """Send each vector to its own cell and to those that may hold a partner of it.

    A partner lies within ``reach`` of the vector. It can belong to another
    cell only if the plane halfway between the two centres is that near, so no
    pair is lost. ``home`` marks the vector's own cell.
    """
    reach = math.sqrt(max(0.0, 2 - 2 * threshold)) + 1e-6
    apart = np.linalg.norm(centres[:, None] - centres[None], axis=2)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            near = unit_rows(batch["vector"]) @ centres.T
            own = near.argmax(axis=1)
            best = near[np.arange(len(own)), own]
            row, cell = np.nonzero(best[:, None] - near <= reach * apart[own])
            sent = batch.take(pa.array(row))
            yield sent.append_column("cell", pa.array(cell, pa.int32())).append_column("home", pa.array(cell == own[row]))

    return vectors.mapInArrow(run, "id long, grp long, vector array<float>, copies long, cell int, home boolean")


def compared(cells: DataFrame, threshold: float) -> DataFrame:
    """Compare all vectors of each cell: ``id, n_links, other``.

    ``n_links`` counts the partners of vectors at home in the cell, with their
    copies. ``other`` ties a vector to the first one of its group within the
    task, so a large group gives one link per member and not one per pair.
    Large cells are cut into blocks, and each pair of blocks is a task.
    """
    cells = stored(cells, "cells")
    sizes = cells.groupBy("grp", "cell").agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).cast("int").alias("blocks"))
    every = F.transform(
        F.sequence(F.lit(0), F.col("blocks") - 1),
        lambda j: F.struct(F.least("block", j).alias("one"), F.greatest("block", j).alias("two")),
    )
    dealt = (
        cells.join(sizes, ["grp", "cell"])
        .withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
        .withColumn("pair", F.explode(every))
        .select("grp", "cell", "pair.*", "block", "id", "vector", "copies", "home")
    )

    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        block, one = table["block"].to_numpy(), table["one"][0].as_py()
        same = one == table["two"][0].as_py()
        ids, copies, home = (table[name].to_numpy() for name in ("id", "copies", "home"))
        units = unit_rows(table["vector"])
        left = np.flatnonzero(block == one)
        right = left if same else np.flatnonzero(block != one)
        counts, labels = np.zeros(len(ids), dtype=np.int64), np.arange(len(ids))
        for start in range(0, len(left), SLICE_ROWS):
            rows = left[start : start + SLICE_ROWS]
            a, b = np.nonzero(units[rows] @ units[right].T >= threshold)
            a, b = rows[a], right[b]
            a, b = a[a != b], b[a != b]
            counts += np.bincount(a, weights=copies[b], minlength=len(ids)).astype(np.int64)
            if not same:
                counts += np.bincount(b, weights=copies[a], minlength=len(ids)).astype(np.int64)
            labels = join_labels(labels, a, b)
        found = np.flatnonzero((counts > 0) | (labels != np.arange(len(ids))))
        return pa.table(
            {"id": ids[found], "n_links": np.where(home, counts, 0)[found], "other": ids[labels[found]]}
        )

    return dealt.groupBy("grp", "cell", "one", "two").applyInArrow(compare, "id long, n_links long, other long")


def near_duplicate_vectors(
    df: DataFrame,
    *,
    threshold: float = 0.98,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    group_col: str = "label",
) -> DataFrame:
    """Link vectors of equal ``group_col`` with a cosine of at least ``threshold``.

    Returns a row per input row: ``<id_col>, n_links`` (other vectors linked
    directly), ``component_id`` (smallest id reachable by links) and ``kept``
    (the one vector to keep of each component). A vector without id or group,
    and one that is null, empty, zero or has null or non-finite parts, links
    with nothing and is kept. Ids are meant to be unique: a repeated row counts
    once, and an id repeated with other vectors shares its links. Vectors of
    different lengths are never linked.

    Equal vectors are compared once, and every pair within the threshold is found.
    """
    good = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(
        vector_col, lambda x: x != 0
    )
    usable = F.col(id_col).isNotNull() & F.col(group_col).isNotNull() & F.coalesce(good, F.lit(False))
    vector = F.when(usable, F.col(vector_col).cast("array<float>"))
    rows = stored(
        df.select(
            F.col(id_col).cast("long").alias("id"),
            F.when(usable, F.xxhash64(group_col)).alias("grp"),
            vector.alias("vector"),
            F.when(usable, F.xxhash64(group_col, vector_col)).alias("h1"),
            F.when(usable, F.xxhash64(F.lit(1), vector_col, group_col)).alias("h2"),
        ),
        "vectors",
    )
    single = rows.where("h1 is not null").groupBy("h1", "h2", "id").agg(F.first("grp").alias("grp"), F.first("vector").alias("vector"))
    distinct = stored(
        single.groupBy("h1", "h2").agg(
            F.min("id").alias("id"), F.first("grp").alias("grp"), F.first("vector").alias("vector"), F.count(F.lit(1)).alias("copies")
        ),
        "distinct-vectors",
    )
    found = []
    for (size,) in distinct.select(F.size("vector")).distinct().collect():
        alike = distinct.where(F.size("vector") == size).select("id", "grp", "vector", "copies")
        found.append(stored(compared(dealt_to_cells(alike, cell_centres(alike), threshold), threshold), "links"))
    if not found:
        return rows.select(F.col("id").alias(id_col), F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"), F.lit(True).alias("kept"))
    links = found[0]
    for more in found[1:]:
        links = links.unionByName(more)
    groups = connected_components(links.select(F.col("id").alias("src"), F.col("other").alias("dst")))
    counts = links.groupBy("id").agg(F.sum("n_links").alias("n_links"))
    known = (
        distinct.select("h1", "h2", "id", "copies")
        .join(counts, "id", "left")
        .join(groups.withColumnRenamed("node", "id"), "id", "left")
        .select("h1", "h2", (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    )
    component = F.coalesce("component_id", "id")
    return rows.select("id", "h1", "h2").join(known, ["h1", "h2"], "left").select(
        F.col("id").alias(id_col),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component.alias("component_id"),
        F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"),
    )


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate links and groups of all embeddings."""
    return near_duplicate_vectors(corpus_table(spark, data_dir, "embeddings"))
