"""Shared pieces of the corpus operators: tables, Arrow batches, vocabulary files."""

from __future__ import annotations

import os
import shutil
import tempfile
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmix.session import scratch_path
from eventmix.sources.tables import read_table

# Entries a worker remembers between texts; the store is emptied when full, so
# its memory stays bounded whatever the size of the vocabulary of a corpus.
REMEMBERED_WORDS = 1 << 19


_shared: set[str] = set()  # applications whose executors have the package


def share_package(spark: SparkSession) -> None:
    """Send this package to the executors, whose Python processes run parts of it."""
    package, application = Path(__file__).parents[1], spark.sparkContext.applicationId
    if application not in _shared and package.is_dir():
        place = Path(tempfile.mkdtemp(prefix="package-"), package.name)
        spark.sparkContext.addPyFile(shutil.make_archive(str(place), "zip", package.parent, package.name))
    _shared.add(application)


def corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table of the corpus, ready for operators that run Python on the executors."""
    share_package(spark)
    return read_table(spark, data_dir, name)


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return corpus_table(spark, data_dir, "documents")


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """Content of a vocabulary file in ``folder`` (default: the folder TOKENIZER_DIR names).

    Jobs read it once where they are planned and send the content, a few
    megabytes at most, along with the tasks.
    """
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes()


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder below the shared checkpoint folder and read it back.

    Later stages then start from files that every executor can read, so a lost
    executor never sends the job back beyond this point.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_version(text: Column) -> Column:
    """A hash that tells apart rows which repeat an id with another text."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


def map_columns(
    df: DataFrame, work: Callable[[], Callable[[dict[str, list]], dict[str, list]]], schema: str
) -> DataFrame:
    """Apply a function of column lists to every Arrow batch of ``df``.

    ``work`` is called once per task and returns that function, so vocabularies
    and remembered words are set up once and not for every batch.
    """
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import _parse_datatype_string

    out = to_arrow_schema(_parse_datatype_string(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        each = work()
        for batch in batches:
            yield pa.RecordBatch.from_pydict(each(batch.to_pydict()), schema=out)

    return df.mapInArrow(run, schema)
