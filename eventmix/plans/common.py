"""Shared pieces of the jobs: default parameters and writing results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventmix.operators.calendar import AnalysisSpec
from eventmix.session import scratch_path

# The default analysis: meeting codes, five countries, 5-day slices, 36 per
# block, two blocks 365 days apart, ending 2020-05-30.
DEFAULT_SPEC = AnalysisSpec()


def write_table(spark: SparkSession, df: DataFrame, name: str, path: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet (a new folder under the checkpoint root unless given) and read it back.

    A folder that already exists is an error; nothing is replaced.
    Reading back returns a DataFrame whose lineage starts at the written files.
    """
    target = path or scratch_path(spark, name)
    df.write.parquet(target)
    return spark.read.parquet(target)
