"""Sessionization of each user's rapid payments into bursts, so that an incident is one case."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paysieve.functions.times import epoch_day, floor_div, is_plausible_timestamp
from paysieve.operators.rules import Rule, is_suspicious
from paysieve.schemas import INT, LONG, schema
from paysieve.session import new_scratch_path
from paysieve.settings import DEFAULT_THRESHOLD
from paysieve.sources.datasets import RECORDS
from paysieve.streaming.first_arrivals import deduplicate_by_first_arrival
from paysieve.streaming.job import ForeachBatchJob
from paysieve.streaming.replay import DEFAULT_BATCHES, replay

BURST = schema(
    user_id=INT, first_ms=LONG, last_ms=LONG, payment_count=LONG, suspicious_count=LONG
)

# Bursts are partitioned by day; those that span midnight use this sentinel value.
_CROSS_DAY_PARTITION = -1
_BURST_KEY = ["user_id", "day", "first_ms"]


class BurstSessionizer(ForeachBatchJob):
    """Maintains bursts: sessions of a user's payments at most ``gap_ms`` apart in event time.

    A late payment can merge two bursts at any time, which rules out Spark's session windows: they
    either finalize sessions or emit all of them in every batch. Instead, each batch looks up the
    stored bursts for its users and days and upserts the merged result. A burst that is merged into
    another remains as a tombstone with a count of 0.
    """

    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        gap_ms: int = 60_000,
        threshold: float = DEFAULT_THRESHOLD,
        extra_rules: Sequence[Rule] = (),
    ) -> None:
        super().__init__(spark, folder)
        self._bursts = self.table(
            "bursts", schema(BURST, day=LONG), key=_BURST_KEY, cluster_by="day"
        )
        self._gap_ms = gap_ms
        self._suspicious = is_suspicious(threshold, extra_rules)

    def findings(self, min_payments: int = 3) -> DataFrame:
        """Return the current bursts with at least ``min_payments`` payments."""
        has_min_payments = F.col("payment_count") >= max(min_payments, 1)
        return self._bursts.read().filter(has_min_payments).select(*BURST.names)

    def prepare(self, stream: DataFrame) -> DataFrame:
        is_valid = F.col("user_id").isNotNull() & is_plausible_timestamp(
            F.col("timestamp")
        )
        return deduplicate_by_first_arrival(
            stream, "arrival_no", ["user_id", "amount", "timestamp"], is_valid
        )

    def write(self, batch: DataFrame, label: str) -> None:
        event_ms = F.col("timestamp")
        gap_ms = self._gap_ms
        # Payments in the same gap-sized bucket always belong to one burst. Pre-aggregating leaves
        # even the busiest user with one row per bucket (a minute by default) to sort.
        buckets_df = batch.groupBy("user_id", floor_div(event_ms, gap_ms + 1)).agg(
            F.min(event_ms).alias("first_ms"),
            F.max(event_ms).alias("last_ms"),
            F.count("*").alias("payment_count"),
            F.count_if(self._suspicious).alias("suspicious_count"),
        )
        days = F.sequence(epoch_day(event_ms - gap_ms), epoch_day(event_ms + gap_ms))
        partition_day = F.explode(
            F.array_append(days, F.lit(_CROSS_DAY_PARTITION).cast(LONG))
        )
        stored_df = self._bursts.lookup(
            batch.select("user_id", partition_day.alias("day")), label
        )
        intervals_df = buckets_df.select(*BURST.names).unionByName(
            stored_df, allowMissingColumns=True
        )
        self._bursts.append(self._changes(intervals_df), label)

    def _changes(self, intervals_df: DataFrame) -> DataFrame:
        """Return the rows to upsert, given new intervals (null ``day``) and nearby stored bursts."""
        is_stored = F.col("day").isNotNull()
        user_window = Window.partitionBy("user_id").orderBy("first_ms", "day")
        prev_max_end = F.max("last_ms").over(
            user_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_burst_start = F.coalesce(
            F.col("first_ms") - prev_max_end > self._gap_ms, F.lit(True)
        )
        burst_window = Window.partitionBy("user_id", "start")
        affected_df = (
            intervals_df.withColumn("start", F.when(is_burst_start, F.col("first_ms")))
            .withColumn("start", F.max("start").over(user_window))
            .withColumn("end", F.max("last_ms").over(burst_window))
            .withColumn("grows", F.bool_or(~is_stored).over(burst_window))
            .filter("grows")
        )
        # Each interval adds its counts to its merged burst. A stored interval also adds 0 to its
        # old key, which leaves a tombstone if the key changed.
        first_day = epoch_day(F.col("start"))
        last_day = epoch_day(F.col("end"))
        day = F.when(first_day == last_day, first_day).otherwise(_CROSS_DAY_PARTITION)
        new_key = F.struct(day.alias("day"), F.col("start").alias("first_ms"))
        old_key = F.when(is_stored, F.struct("day", "first_ms"))
        keys = F.posexplode(F.array_compact(F.array(new_key, old_key))).alias(
            "is_old", "key"
        )
        weight = 1 - F.col("is_old")
        return (
            affected_df.select("*", keys)
            .groupBy("user_id", "key.day", "key.first_ms")
            .agg(
                F.max("end").alias("last_ms"),
                F.sum(weight * F.col("payment_count")).alias("payment_count"),
                F.sum(weight * F.col("suspicious_count")).alias("suspicious_count"),
            )
        )


def stream_user_bursts(
    spark: SparkSession, data_dir: str, batches: int = DEFAULT_BATCHES
) -> DataFrame:
    """Return bursts of three or more payments by one user, each within a minute of the previous."""
    job = BurstSessionizer(spark, new_scratch_path(spark, "bursts"))
    replay(job, RECORDS.read(spark, data_dir), "arrival_no", batches=batches)
    return job.findings()
