"""Reading daily headered CSV event files, binding columns by header name.

Files may list their columns in any order. The header of each file is looked up
first, then all files with the same header are read together. Nothing is
type-inferred, so codes keep leading zeros and values keep their white space.
A row must have as many fields as its file's header.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventmix.sources.day_store import READ_OPTIONS

# Headers are read by so many small jobs at a time.
HEADER_JOBS = 16


class MissingColumnsError(ValueError):
    """A file's header lacks a column the reader was asked for."""


def file_day_from_path(path: F.Column) -> F.Column:
    """Day of a daily file: a ``file_day=yyyy-MM-dd`` folder or ``yyyyMMdd`` in the file name."""
    folder = F.regexp_extract(path, r"file_day=(\d{4}-\d{2}-\d{2})", 1)
    named = F.regexp_extract(path, r"(\d{8})[^/]*$", 1)
    return F.coalesce(
        F.try_to_date(F.nullif(folder, F.lit("")), "yyyy-MM-dd"),
        F.try_to_date(F.nullif(named, F.lit("")), "yyyyMMdd"),
    )


def file_headers(spark: SparkSession, paths: str | Sequence[str]) -> dict[tuple[str, ...], list[str]]:
    """The files of each header. Of every file only the start is read, however long it is."""
    files = [unquote(f) for f in spark.read.text(paths if isinstance(paths, str) else list(paths)).inputFiles()]
    start = spark.read.options(**READ_OPTIONS).option("header", "true")
    with ThreadPoolExecutor(HEADER_JOBS) as jobs:
        headers = list(jobs.map(lambda file: tuple(start.csv(file).columns), files))
    grouped: dict[tuple[str, ...], list[str]] = {}
    for file, header in zip(files, headers):
        grouped.setdefault(header, []).append(file)
    return grouped


def _read_alike(spark: SparkSession, names: Sequence[str], files: list[str], extra: Sequence[str], **options: str) -> DataFrame:
    """Files of one header as text; every field is parsed, so that none is overlooked."""
    schema = T.StructType([T.StructField(name, T.StringType()) for name in (*names, *extra)])
    return spark.read.schema(schema).options(**READ_OPTIONS | {"header": "true", "columnPruning": "false"} | options).csv(files)


def read_event_files(
    spark: SparkSession,
    paths: str | Sequence[str],
    columns: Sequence[str],
    *,
    reject_missing: bool = True,
    reject_uneven: bool = True,
) -> DataFrame:
    """Rows of headered CSV files as text, columns picked by header name.

    Output: ``file_day`` (from the path) and the requested columns exactly as
    written, null distinct from the empty string; other columns of the files are
    ignored, however many there are. Files are read in groups of equal headers.
    With ``reject_missing`` files whose header lacks a requested column raise
    ``MissingColumnsError``, which names columns and files; else it is null.
    With ``reject_uneven`` a row with more or fewer fields than its header makes
    the job fail; else such rows are left out, and ``uneven_rows`` lists them.
    """
    files = file_headers(spark, paths)
    missing = {path: sorted(set(columns) - set(names)) for names, own in files.items() for path in own}
    if reject_missing and any(missing.values()):
        raise MissingColumnsError(f"headers lack expected columns: { {p: m for p, m in missing.items() if m} }")
    text = T.StructType([T.StructField(name, T.StringType()) for name in columns])
    result = spark.createDataFrame([], text).select(F.lit(None).cast("date").alias("file_day"), *columns)
    for names, own in files.items():
        rows = _read_alike(spark, names, own, [], mode="FAILFAST" if reject_uneven else "DROPMALFORMED")
        picked = [F.col(f"`{c}`") if c in names else F.lit(None).cast("string").alias(c) for c in columns]
        result = result.unionByName(rows.select(file_day_from_path(F.col("_metadata.file_path")).alias("file_day"), *picked))
    return result


def uneven_rows(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Rows with more or fewer fields than their file's header: ``file_day, file_path, row, fields``.

    ``row`` is the row as written, ``fields`` are its first values, one for each column of the header.
    """
    result = spark.createDataFrame([], "file_day date, file_path string, row string, fields array<string>")
    for names, own in file_headers(spark, paths).items():
        mark = next(name for name in ("row", *(f"row_{i}" for i in range(len(names) + 1))) if name not in names)
        rows = _read_alike(spark, names, own, [mark], mode="PERMISSIVE", columnNameOfCorruptRecord=mark)
        path = F.col("_metadata.file_path")
        fields = F.array(*(F.col(f"`{name}`") for name in names))
        found = rows.select(file_day_from_path(path).alias("file_day"), path.alias("file_path"), F.col(f"`{mark}`").alias("row"), fields.alias("fields"))
        result = result.unionByName(found.where("row is not null"))
    return result
