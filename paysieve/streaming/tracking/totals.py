"""Streaming aggregations by event time."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.functions.amounts import money_sum, to_cents
from paysieve.functions.times import (
    DAY,
    MICROS,
    MILLIS,
    MINUTE,
    ceil_div,
    is_plausible_timestamp,
    period_number,
    period_start,
)
from paysieve.operators.rules import Rule, is_suspicious
from paysieve.schemas import LONG, MONEY_TOTAL, STRING, TIMESTAMP, schema
from paysieve.session import cached, new_scratch_path
from paysieve.settings import DEFAULT_POLICY, DEFAULT_THRESHOLD, AlertPolicy
from paysieve.sources.datasets import RECORDS
from paysieve.streaming.first_arrivals import deduplicate_by_first_arrival
from paysieve.streaming.job import ForeachBatchJob
from paysieve.streaming.replay import DEFAULT_BATCHES, replay

MINUTE_TOTAL = schema(
    minute_start=TIMESTAMP,
    currency=STRING,
    record_count=LONG,
    suspicious_count=LONG,
    total_amount=MONEY_TOTAL,
)
WINDOW_COUNT = schema(
    window_start=TIMESTAMP, window_end=TIMESTAMP, suspicious_count=LONG, over_cap=LONG
)

_MINUTE_KEY = ["day", "minute_start", "currency"]


class MinuteTotals(ForeachBatchJob):
    """Maintains ``totals`` per event-time minute and currency.

    A record is counted if its event time is at most ``late_seconds`` before and ``early_seconds``
    after its own ``received_at``. Nothing else is dropped: each batch is merged into the stored
    totals of the affected minutes, so records may arrive out of order and no state has to expire.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        late_seconds: int = 10 * MINUTE,
        early_seconds: int = MINUTE,
        threshold: float = DEFAULT_THRESHOLD,
        extra_rules: Sequence[Rule] = (),
    ) -> None:
        super().__init__(spark, folder)
        self.totals = self.table(
            "totals", schema(MINUTE_TOTAL, day=LONG), key=_MINUTE_KEY, cluster_by="day"
        )
        self._late = late_seconds
        self._early = early_seconds
        self._suspicious = is_suspicious(threshold, extra_rules)

    def findings(self) -> DataFrame:
        """Return the current totals."""
        return self.totals.read().drop("day")

    def prepare(self, stream: DataFrame) -> DataFrame:
        earliest_ms = (
            ceil_div(F.unix_micros("received_at"), MICROS // MILLIS)
            - self._late * MILLIS
        )
        latest_ms = F.unix_millis("received_at") + self._early * MILLIS
        event_time = F.timestamp_millis("timestamp")
        return stream.filter(F.col("timestamp").between(earliest_ms, latest_ms)).select(
            period_number(event_time, DAY).alias("day"),
            period_start(event_time, MINUTE).alias("minute_start"),
            "currency",
            F.lit(1).alias("record_count"),
            self._suspicious.cast("int").alias("suspicious_count"),
            to_cents(F.col("amount")).alias("total_amount"),
        )

    def write(self, batch: DataFrame, label: str) -> None:
        with cached(_aggregate_by_minute(batch)) as batch_totals:
            stored_totals = self.totals.lookup(
                batch_totals.select("day", "minute_start"), before=label
            )
            self.totals.append(
                _aggregate_by_minute(batch_totals.unionByName(stored_totals)), label
            )


def _aggregate_by_minute(df: DataFrame) -> DataFrame:
    counts = [F.sum(name).alias(name) for name in ("record_count", "suspicious_count")]
    return df.groupBy(*_MINUTE_KEY).agg(
        *counts, money_sum("total_amount").alias("total_amount")
    )


def stream_minute_totals(
    spark: SparkSession, data_dir: str, batches: int = DEFAULT_BATCHES
) -> DataFrame:
    """Return per-minute totals of records at most ten minutes late or one minute early."""
    job = MinuteTotals(spark, new_scratch_path(spark, "minute_totals"))
    replay(job, RECORDS.read(spark, data_dir), "arrival_no", batches=batches)
    return job.findings()


class SuspiciousWindowCounts(ForeachBatchJob):
    """Counts suspicious payments in sliding ``windows`` matching the alert lookback and interval.

    ``over_cap`` is the number of payments above the per-check alert limit. Late payments are
    also counted.
    """

    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        policy: AlertPolicy = DEFAULT_POLICY,
        extra_rules: Sequence[Rule] = (),
    ) -> None:
        super().__init__(spark, folder)
        self.windows = self.table(
            "windows",
            schema(WINDOW_COUNT, day=LONG),
            key=["day", "window_start"],
            cluster_by="day",
        )
        self._policy = policy
        self._suspicious = is_suspicious(policy.threshold, extra_rules)

    def findings(self) -> DataFrame:
        """Return the current window counts."""
        return self.windows.read().drop("day")

    def prepare(self, stream: DataFrame) -> DataFrame:
        condition = self._suspicious & is_plausible_timestamp(F.col("timestamp"))
        return deduplicate_by_first_arrival(
            stream, "arrival_no", ["timestamp"], condition
        )

    def write(self, batch: DataFrame, label: str) -> None:
        duration = self._policy.lookback_seconds
        slide = self._policy.interval_seconds
        window = F.window(
            F.timestamp_millis("timestamp"), f"{duration} seconds", f"{slide} seconds"
        )
        increments = batch.select(window).select(
            period_number(F.col("window.start"), DAY).alias("day"),
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            F.lit(1).alias("suspicious_count"),
        )
        stored_counts = self.windows.lookup(
            increments.select("day", "window_start"), before=label
        )
        count = F.sum("suspicious_count")
        over_cap = F.greatest(count - self._policy.limit, F.lit(0))
        updated_counts = (
            increments.unionByName(stored_counts.drop("over_cap"))
            .groupBy("day", "window_start", "window_end")
            .agg(count.alias("suspicious_count"), over_cap.alias("over_cap"))
        )
        self.windows.append(updated_counts, label)


def stream_suspicious_sliding_counts(
    spark: SparkSession, data_dir: str, batches: int = DEFAULT_BATCHES
) -> DataFrame:
    """Count suspicious payments per one-minute sliding window, and any over the 20-alert cap."""
    job = SuspiciousWindowCounts(spark, new_scratch_path(spark, "suspicious_windows"))
    replay(job, RECORDS.read(spark, data_dir), "arrival_no", batches=batches)
    return job.findings()
