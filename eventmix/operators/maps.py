"""Keyed maps: building per-group maps and merging two of them additively."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def merge_count_maps(a: Column, b: Column) -> Column:
    """Full outer merge of two ``map<k, number>``: a shared key gets ``a + b``.

    A key found in only one map keeps its own value; a null map counts as empty.
    ``map_concat`` would fail on shared keys, hence ``map_zip_with``.
    """
    empty = F.create_map().cast("map<string,bigint>")
    return F.map_zip_with(
        F.coalesce(a, empty), F.coalesce(b, empty), lambda _k, x, y: F.coalesce(x + y, x, y)
    )


def merge_list_maps(a: Column, b: Column) -> Column:
    """Full outer merge of two ``map<k, array>``: a shared key gets ``a`` followed by ``b``."""
    empty = F.create_map().cast("map<string,array<double>>")
    return F.map_zip_with(
        F.coalesce(a, empty),
        F.coalesce(b, empty),
        lambda _k, x, y: F.when(x.isNull(), y).when(y.isNull(), x).otherwise(F.concat(x, y)),
    )
