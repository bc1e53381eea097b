"""Cosine similarity of arrays and from aggregated sums."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def cosine_from_sums(dot: Column, xx: Column, yy: Column) -> Column:
    """``dot / (|x| * |y|)``; null when either vector has zero length.

    ``try_divide`` keeps the 0/0 case null instead of raising under ANSI mode.
    """
    return F.try_divide(dot, F.sqrt(xx) * F.sqrt(yy))


def dot(x: Column | str, y: Column | str) -> Column:
    """The dot product of two arrays of equal length; null when either is null."""
    return F.aggregate(F.zip_with(x, y, lambda a, b: a * b), F.lit(0.0), lambda total, term: total + term)


def cosine(x: Column | str, y: Column | str) -> Column:
    """The cosine of two arrays of equal length; null when either is null or all zero."""
    return cosine_from_sums(dot(x, y), dot(x, x), dot(y, y))
