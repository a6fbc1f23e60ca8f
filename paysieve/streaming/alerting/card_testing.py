"""Card testing detection: small probe payments shortly before a large payment."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.functions.amounts import home_currency_amount
from paysieve.functions.times import epoch_day, floor_div, is_plausible_timestamp
from paysieve.operators.trailing import with_trailing_aggregates
from paysieve.schemas import DOUBLE, INT, LONG, STRING, schema
from paysieve.session import new_scratch_path
from paysieve.settings import DEFAULT_THRESHOLD
from paysieve.sources.datasets import RECORDS
from paysieve.streaming.first_arrivals import deduplicate_by_first_arrival
from paysieve.streaming.job import ForeachBatchJob
from paysieve.streaming.replay import DEFAULT_BATCHES, replay

_EVENT_KEY = schema(user_id=INT, day=LONG, period=LONG, timestamp=LONG)
_PROBES = schema(_EVENT_KEY, probes=LONG)
_LARGE_PAYMENT = schema(_EVENT_KEY, transaction_id=STRING, amount=DOUBLE)
MATCH = schema(
    transaction_id=STRING,
    user_id=INT,
    amount=DOUBLE,
    probe_count=LONG,
    last_probe_ms=LONG,
)


class CardTestingDetector(ForeachBatchJob):
    """Maintains ``matches``: large payments with probes by the same user in the preceding window.

    Either side can arrive first and arbitrarily late, so both are stored. Each batch looks up only
    its own and adjacent periods, and counts probes with running sums to avoid a pairwise join.
    """

    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        window_ms: int = 300_000,
        max_probe_amount: float = 100.0,
        threshold: float = DEFAULT_THRESHOLD,
    ) -> None:
        super().__init__(spark, folder)
        self.matches = self.table("matches", MATCH, key=["transaction_id"])
        self._probes = self.table("probes", _PROBES, cluster_by="day")
        self._large = self.table("large", _LARGE_PAYMENT, cluster_by="day")
        self._span_ms = window_ms
        self._largest_probe = max_probe_amount
        self._threshold = threshold

    def findings(self) -> DataFrame:
        """Return the large payments matched to at least one probe so far."""
        return self.matches.read()

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        amount = home_currency_amount()
        is_large_or_probe = (amount > self._threshold) | (
            (amount > 0) & (amount <= self._largest_probe)
        )
        is_eligible = (
            is_large_or_probe
            & F.col("user_id").isNotNull()
            & is_plausible_timestamp(F.col("timestamp"))
        )
        return deduplicate_by_first_arrival(
            stream_df, "arrival_no", ["user_id", "amount", "timestamp"], is_eligible
        )

    def write(self, batch_df: DataFrame, label: str) -> None:
        lookup_keys = ["user_id", "day", "period"]
        is_large = F.col("amount") > self._threshold
        new_large_df = self._in_periods(batch_df.filter(is_large), 0)
        small_df = batch_df.filter(~is_large)
        grouped_probes = self._in_periods(small_df, 0).groupBy(*_EVENT_KEY.names)
        new_probes_df = grouped_probes.agg(F.count("*").alias("probes"))
        stored_large_df = self._large.lookup(
            self._in_periods(small_df, 0, 1).select(*lookup_keys), label
        )
        stored_probes_df = self._probes.lookup(
            self._in_periods(batch_df, -1, 0, 1).select(*lookup_keys), label
        )
        matches_df = self._match(
            new_large_df.unionByName(stored_large_df),
            new_probes_df.unionByName(stored_probes_df),
        )
        updates = {
            self.matches: matches_df,
            self._probes: new_probes_df,
            self._large: new_large_df,
        }
        self.append_all(updates, label)

    def _in_periods(self, payments_df: DataFrame, *offsets: int) -> DataFrame:
        """Explode each payment into one row per offset, with the shifted ``period`` and its ``day``."""
        period = floor_div(F.col("timestamp"), self._span_ms)
        shifted_df = payments_df.withColumn(
            "period", F.explode(F.array(*[period + offset for offset in offsets]))
        )
        return shifted_df.withColumn("day", epoch_day(F.col("period") * self._span_ms))

    def _match(self, large_df: DataFrame, probes_df: DataFrame) -> DataFrame:
        # Shift probes by 1 ms so they count only toward strictly later payments.
        shifted_probes_df = probes_df.select(
            "user_id", F.col("timestamp") + 1, "probes"
        )
        timeline_df = (
            large_df.select("user_id", "timestamp", F.lit(0).alias("probes"))
            .union(shifted_probes_df)
            .groupBy("user_id", "timestamp")
            .agg(F.sum("probes").alias("probes"))
        )
        counts_df = with_trailing_aggregates(
            timeline_df,
            ["user_id"],
            "timestamp",
            self._span_ms - 1,
            sums={"probe_count": "probes"},
            last_times={"last_counted": F.col("probes") > 0},
        )
        matches_df = large_df.join(
            counts_df.filter(F.col("probe_count") > 0), ["user_id", "timestamp"]
        )
        return matches_df.withColumn("last_probe_ms", F.col("last_counted") - 1)


def stream_probe_then_large(
    spark: SparkSession, data_dir: str, batches: int = DEFAULT_BATCHES
) -> DataFrame:
    """Return large payments made within five minutes after a probe by the same user."""
    job = CardTestingDetector(spark, new_scratch_path(spark, "card_testing"))
    replay(job, RECORDS.read(spark, data_dir), "arrival_no", batches=batches)
    return job.findings()
