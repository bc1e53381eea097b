"""Alerts when a group's daily prevalence drifts away from its usual level."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, fields

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventmix.operators.events import code_hit, group_filter
from eventmix.operators.rates import safe_ratio

# Values a group learns its usual level from, the drift (in standard deviations)
# that each value may have for free, and the summed drift that gives an alert.
LEARNING_VALUES, FREE_DRIFT, ALERT_DRIFT = 28, 0.5, 5.0


@dataclass
class Drift:
    """What is known of a group: its usual level while learning, then the summed drift from it."""

    n: int = 0
    mean: float = 0.0
    squares: float = 0.0  # sum of squared distances from the mean
    low: float = 0.0
    high: float = 0.0
    rise: float = 0.0
    fall: float = 0.0

    def add(self, x: float) -> str | None:
        """Take in the next value; return ``rise`` or ``fall`` if it gives an alert."""
        if self.n < LEARNING_VALUES or self.low == self.high:
            self.low, self.high = (min(x, self.low), max(x, self.high)) if self.n else (x, x)
            self.n += 1
            step = x - self.mean
            self.mean += step / self.n
            self.squares += step * (x - self.mean)
            return None
        z = (x - self.mean) / (self.squares / (self.n - 1)) ** 0.5
        self.rise = max(0.0, self.rise + z - FREE_DRIFT)
        self.fall = max(0.0, self.fall - z - FREE_DRIFT)
        return "rise" if self.rise > ALERT_DRIFT else "fall" if self.fall > ALERT_DRIFT else None


FIELDS = [f.name for f in fields(Drift)]
JUDGED = (
    "grp string, n long, mean double, squares double, low double, high double, rise double, fall double, "
    "alerts array<struct<file_day: date, direction: string, prevalence: double, usual: double>>"
)


def judge_days(key: tuple, days: pd.DataFrame, before: pd.DataFrame) -> pd.DataFrame:
    """Carry a group's state over its next days; the alerts they give stand beside the new state."""
    drift = Drift(*before[FIELDS].iloc[0].tolist()) if len(before) else Drift()
    alerts = []
    for day in days.sort_values("file_day").itertuples():
        direction = drift.add(day.prevalence)
        if direction:
            alerts.append({"file_day": day.file_day, "direction": direction, "prevalence": day.prevalence, "usual": drift.mean})
            drift = Drift()
    return pd.DataFrame({"grp": [key[0]], **{name: [getattr(drift, name)] for name in FIELDS}, "alerts": [alerts]})


def read_alerts(spark: SparkSession, path: str) -> DataFrame:
    """All alerts that ``prevalence_alerts`` has written: ``grp, file_day, direction, prevalence, usual``."""
    return spark.read.schema(JUDGED).parquet(path).select("grp", F.inline("alerts"))


def prevalence_alerts(
    events: DataFrame,
    path: str,
    checkpoint: str,
    *,
    codes: Sequence[str],
    groups: Sequence[str] | None,
    available_now: bool = True,
) -> StreamingQuery:
    """Raise an alert whenever a group's prevalence has drifted from its usual level; see ``read_alerts``.

    File days must arrive in order, each in any number of pieces. A day is judged
    once a row of a later day has arrived, so the latest day waits; rows that
    come after that are too late and ignored. Spark counts rows per day and
    group; only complete days reach the judgement, a few numbers per group.
    Each batch writes its alerts and the state after it into a folder named by
    its batch id, replaced on replay, so a restart repeats no alert.
    """
    # Rows of other groups stay as rows without a group: they too tell that a day has begun.
    grp = F.when(group_filter("actor1_country_code", groups), F.col("actor1_country_code"))
    days = (
        events.select(F.col("file_day").cast("timestamp").alias("file_time"), grp.alias("grp"), code_hit("event_code", codes).alias("hit"))
        .withWatermark("file_time", "1 second")
        .groupBy("file_time", "grp")
        .agg(F.sum("hit").alias("hits"), F.count(F.lit(1)).alias("total"))
        .select("grp", F.to_date("file_time").alias("file_day"), safe_ratio("hits", "total").alias("prevalence"))
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        before = spark.read.schema(JUDGED).parquet(f"{path}/batch_id={batch_id - 1}") if batch_id else spark.createDataFrame([], JUDGED)
        complete = batch.where("grp is not null").groupBy("grp")
        judged = complete.cogroup(before.drop("alerts").groupBy("grp")).applyInPandas(judge_days, JUDGED)
        judged.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    writer = days.writeStream.option("checkpointLocation", checkpoint).outputMode("append").foreachBatch(write)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
