"""The day-partitioned event store: headered UTF-8 CSV, every column as text.

One folder per ``file_day``; rewriting a day replaces that folder only
(dynamic partition overwrite), so a rerun or a repair never doubles a day.
Values round-trip exactly: null is an unquoted empty field, the empty string
is a quoted empty field, white space and leading zeros are kept, and quotes,
commas and newlines inside values are quoted RFC 4180 style.
"""

from __future__ import annotations

import csv
import datetime as dt
import io
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

DAY_COLUMN = "file_day"

# Marker for null while reading: an unquoted empty field becomes this value,
# which Spark then reads as null, while a quoted empty field stays "".
_NULL_MARK = "\u0000"

WRITE_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

READ_OPTIONS = {
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "nullValue": _NULL_MARK,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
}


def as_text(df: DataFrame, keep: Sequence[str] = (DAY_COLUMN,)) -> DataFrame:
    """Every column cast to string, except the ``keep`` columns."""
    return df.select(
        *[F.col(c) if c in keep else F.col(c).cast("string").alias(c) for c in df.columns]
    )


def text_schema(columns: Sequence[str], day_column: str | None = DAY_COLUMN) -> T.StructType:
    fields = [T.StructField(c, T.StringType(), True) for c in columns if c != day_column]
    if day_column:
        fields.append(T.StructField(day_column, T.DateType(), True))
    return T.StructType(fields)


def write_days(
    df: DataFrame, path: str, *, files_per_day: int | None = None, days: Sequence[dt.date] = ()
) -> None:
    """Write rows into the store, replacing exactly the day folders present in ``df`` or listed in ``days``.

    A listed day without rows is replaced by a file that holds only the header.

    Without ``files_per_day`` the write is narrow: each task writes its own rows
    per day, which suits input that arrives clustered by day. With it, rows are
    spread over that many files per day by a deterministic hash of the row, so
    a hot day is written by many tasks and a retried task rewrites the same rows.
    """
    text = as_text(df)
    if files_per_day:
        salt = F.pmod(F.xxhash64(*[F.col(c) for c in text.columns]), F.lit(files_per_day))
        text = text.repartition(F.col(DAY_COLUMN), salt)
    (
        text.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .options(**WRITE_OPTIONS)
        .partitionBy(DAY_COLUMN)
        .csv(path)
    )
    if days:
        found = {r[0] for r in df.where(F.col(DAY_COLUMN).isin(list(days))).select(DAY_COLUMN).distinct().collect()}
        write_empty_days(df.sparkSession, sorted(set(days) - found), [c for c in df.columns if c != DAY_COLUMN], path)


def write_empty_days(spark: SparkSession, days: Sequence[dt.date], columns: Sequence[str], path: str) -> None:
    """Replace day folders by ones whose file holds only the header, all of them in one job."""
    if not days:
        return
    header = io.StringIO()
    csv.writer(header, lineterminator="").writerow(columns)
    lines = spark.createDataFrame([(day, header.getvalue()) for day in days], f"{DAY_COLUMN} date, value string")
    (
        lines.repartition(min(len(days), 32))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(DAY_COLUMN)
        .text(path)
    )


def append_days(df: DataFrame, path: str) -> None:
    """Append rows to the store without touching existing files."""
    as_text(df).write.mode("append").options(**WRITE_OPTIONS).partitionBy(DAY_COLUMN).csv(path)


def read_days(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """The given columns of the store, all as text (no inference); ``file_day`` comes from the folder.

    Columns are bound by the names in the files' headers. A file whose header
    differs from that of the others is an error.
    """
    files = spark.read.options(**READ_OPTIONS).option("header", "true")
    schema = text_schema(files.csv(path).columns)
    return files.schema(schema).option("enforceSchema", "false").csv(path).select(*columns)
