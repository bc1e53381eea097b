"""Streaming versions of the ingest and the analysis.

Sources are folders into which daily event files land. Sinks are either
Spark's file sink (exactly-once through its commit log) or ``foreachBatch``
writers that are idempotent per batch id, so a batch replayed after a restart
overwrites its own output instead of adding to it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from eventmix.functions.dates import event_day
from eventmix.operators import calendar as cal
from eventmix.operators.events import flag_events
from eventmix.operators.profile import day_profile, whole_row_groups
from eventmix.operators.rates import count_hits, with_prevalence
from eventmix.operators.slices import slice_means
from eventmix.sources.day_store import READ_OPTIONS, text_schema
from eventmix.sources.event_files import file_day_from_path


def event_stream(
    spark: SparkSession, folder: str, schema: T.StructType, *, files_per_batch: int = 1
) -> DataFrame:
    """Parquet event files landing in ``folder``, oldest file first."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )


def csv_file_stream(
    spark: SparkSession, folder: str, columns: Sequence[str], *, files_per_batch: int = 1
) -> DataFrame:
    """Headered CSV day files landing in ``folder`` with a fixed all-text schema.

    Headers are checked against the schema (a file with other column names
    fails instead of being misread); ``file_day`` comes from the file name.
    """
    return (
        spark.readStream.schema(text_schema(columns, day_column=None))
        .options(**READ_OPTIONS)
        .option("header", "true")
        .option("enforceSchema", "false")
        .option("maxFilesPerTrigger", files_per_batch)
        .csv(folder)
        .withColumn("file_day", file_day_from_path(F.col("_metadata.file_path")))
    )


def ingest_files(
    files: DataFrame, store_path: str, checkpoint: str, *, available_now: bool = True
) -> StreamingQuery:
    """Append every landed file's rows to a day-partitioned Parquet store, exactly once.

    Values stay the text read from the files; the file sink's commit log makes
    every landed file appear in the store once, whatever stops happened.
    """
    writer = (
        files.writeStream.format("parquet")
        .partitionBy("file_day")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start(store_path)


def _add_changes(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    return write


def current_rows(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame:
    """Each key's row from the latest batch that changed it."""
    rows = spark.read.parquet(path)
    values = [c for c in rows.columns if c not in (*keys, "batch_id")]
    return rows.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("_row")).select(*keys, "_row.*")


def daily_prevalence_updates(
    events: DataFrame,
    results_path: str,
    checkpoint: str,
    *,
    codes: Sequence[str],
    groups: Sequence[str] | None,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep daily prevalence per (day, group) current while rows stream in.

    No watermark: a row for an old day still updates that day. The state holds
    one count pair per (day, group). Each batch adds the rows it changed in a
    folder named by its batch id, replaced on replay; read them with
    ``current_rows(spark, results_path, ["day", "grp"])``.
    """
    counts = with_prevalence(count_hits(flag_events(events, codes, groups), ["day", "grp"]))
    writer = (
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_add_changes(results_path))
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def slice_mean_updates(
    spark: SparkSession,
    events: DataFrame,
    spec: cal.AnalysisSpec,
    results_path: str,
    checkpoint: str,
    *,
    available_now: bool = True,
) -> StreamingQuery:
    """Maintain the slice means of ``spec`` while daily files stream in.

    The streaming state is the daily counts of the calendar's file days; each
    batch recomputes the (calendar-sized) slice means from it and adds them in a
    folder named by its batch id, replaced on replay; read them with
    ``current_rows(spark, results_path, ["slice_start", "grp"])``.
    """
    rows = events.where(spec.day_predicate("file_day"))
    counts = count_hits(flag_events(rows, spec.codes, spec.groups), ["day", "grp"])
    cal_days = cal.spec_calendar_days(spark, spec)

    add = _add_changes(results_path)

    def write(batch: DataFrame, batch_id: int) -> None:
        daily = with_prevalence(batch).withColumn("spec_id", F.lit(0).cast("bigint"))
        add(slice_means(daily, cal_days).drop("spec_id"), batch_id)

    writer = (
        counts.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def late_row_split(
    events: DataFrame,
    main_path: str,
    quarantine_path: str,
    checkpoint: str,
    *,
    allowed_lateness_days: int = 3,
    available_now: bool = True,
) -> StreamingQuery:
    """Pass every row to the main output and copy late rows to a quarantine output.

    A row is late when its event day lies more than ``allowed_lateness_days``
    before its file day; rows without a valid event day are not late. Each
    batch writes into folders named by its batch id, replaced on replay.
    """
    lag = F.datediff("file_day", event_day("date_added"))
    marked = events.withColumn("lag_days", lag.cast("int"))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        batch.write.mode("overwrite").parquet(f"{main_path}/batch_id={batch_id}")
        late = batch.where(F.col("lag_days") > allowed_lateness_days).select(
            "global_event_id", "file_day", "date_added", "lag_days"
        )
        late.write.mode("overwrite").parquet(f"{quarantine_path}/batch_id={batch_id}")
        batch.unpersist()

    writer = marked.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def drop_repeated_rows(
    events: DataFrame, sink_path: str, checkpoint: str, *, available_now: bool = True
) -> StreamingQuery:
    """Emit each distinct whole row once, dropping exact repeats (nulls equal).

    Equal rows share their ``file_day``, so a batch is compared with what earlier
    batches stored for its days only. Nothing is forgotten: a file that lands
    long after its day is treated like any other. Each batch writes into a
    folder named by its batch id, replaced on replay, with a folder per
    ``file_day`` inside, so other days are not read.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        days = [r[0] for r in batch.select("file_day").distinct().collect()]
        new = batch.distinct()
        if batch_id > 0:
            same_days = F.col("file_day").isin([d for d in days if d is not None])
            if None in days:
                same_days = same_days | F.col("file_day").isNull()
            stored = batch.sparkSession.read.schema(T.StructType([*batch.schema, T.StructField("batch_id", T.LongType())])).parquet(sink_path)
            new = new.subtract(stored.where((F.col("batch_id") < batch_id) & same_days).select(*batch.columns))
        new.write.mode("overwrite").partitionBy("file_day").parquet(f"{sink_path}/batch_id={batch_id}")
        batch.unpersist()

    writer = events.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def file_day_profile_updates(
    events: DataFrame, rows_path: str, results_path: str, checkpoint: str, *, available_now: bool = True
) -> StreamingQuery:
    """Keep the quality profile of each daily file current, however its rows are cut into batches.

    Each batch stores a digest of its distinct rows under its batch id, replaced
    on replay, and rewrites the profiles (one folder per ``file_day``) of the days it touches from all
    digests of those days. Other days are neither read nor written.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        groups = whole_row_groups(batch)
        schema = T.StructType([*groups.schema, T.StructField("batch_id", T.LongType())])
        stored = f"{rows_path}/batch_id={batch_id}"
        groups.write.mode("overwrite").partitionBy("file_day").parquet(stored)
        spark = batch.sparkSession
        days = [r[0] for r in batch.select("file_day").distinct().collect()]
        seen = spark.read.schema(schema).parquet(rows_path).where(
            F.col("file_day").isin(days) & (F.col("batch_id") <= batch_id)
        )
        keys = [c for c in groups.columns if c != "n"]
        profile = day_profile(seen.groupBy(*keys).agg(F.sum("n").alias("n")))
        profile.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("file_day").parquet(
            results_path
        )

    writer = events.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
