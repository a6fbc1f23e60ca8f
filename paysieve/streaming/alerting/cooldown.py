"""Alert throttling: send one alert per user, then suppress further alerts during a cooldown."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.functions.times import MICROS
from paysieve.operators.keys import last_per_key
from paysieve.operators.rules import Rule, is_suspicious
from paysieve.operators.throttle import throttle
from paysieve.schemas import BOOLEAN, INT, LONG, STRING, TIMESTAMP, schema
from paysieve.session import new_scratch_path
from paysieve.settings import DEFAULT_THRESHOLD
from paysieve.sources.datasets import RECORDS
from paysieve.streaming.first_arrivals import deduplicate_by_first_arrival
from paysieve.streaming.job import ForeachBatchJob
from paysieve.streaming.replay import DEFAULT_BATCHES, replay

_ALERT = schema(
    transaction_id=STRING, user_id=INT, arrival_no=LONG, received_at=TIMESTAMP
)


class AlertCooldown(ForeachBatchJob):
    """Logs each suspicious record as sent, or as suppressed and ``covered_by`` an earlier alert.

    An alert is sent if it was received at least ``cooldown_seconds`` after the user's last sent
    alert. Suppressed alerts do not extend the cooldown, and alerts without a user are always sent.

    An alert more than one cooldown older than a batch cannot suppress anything in it. The log is
    clustered by time, so each batch reads only the last few minutes, regardless of the log's size.
    """

    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        cooldown_seconds: int = 600,
        threshold: float = DEFAULT_THRESHOLD,
        extra_rules: Sequence[Rule] = (),
    ) -> None:
        super().__init__(spark, folder)
        log_schema = schema(_ALERT, micros=LONG, sent=BOOLEAN, covered_by=STRING)
        self.log = self.table("log", log_schema, cluster_by="micros")
        self._pause = cooldown_seconds * MICROS
        self._suspicious = is_suspicious(threshold, extra_rules)

    def findings(self) -> DataFrame:
        """Return all alerts, both sent and suppressed."""
        return self.log.read().drop("arrival_no", "micros")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        alerts_df = deduplicate_by_first_arrival(
            stream_df, "arrival_no", _ALERT.names[1:], self._suspicious
        )
        return alerts_df.withColumn("micros", F.unix_micros("received_at"))

    def write(self, batch_df: DataFrame, label: str) -> None:
        cutoff_micros = batch_df.agg(F.min("micros")).first()[0] - self._pause
        recent_df = self.log.read(before=label).filter(
            F.col("sent") & (F.col("micros") > cutoff_micros)
        )
        # Seed the throttle with each user's last sent alert, which sorts first and passes again.
        last_sent_df = last_per_key(
            recent_df.select(*batch_df.columns), ["user_id"], "micros"
        )
        timeline_df = batch_df.unionByName(
            last_sent_df.withColumn("arrival_no", F.lit(None).cast(LONG))
        )
        throttle_args = "user_id", "arrival_no", "micros", self._pause, "transaction_id"
        throttled_df = (
            throttle(timeline_df.dropna(subset="user_id"), *throttle_args)
            .dropna(subset="arrival_no")
            .withColumnsRenamed({"passed": "sent", "held_by": "covered_by"})
        )
        anonymous_df = batch_df.filter(F.col("user_id").isNull()).withColumn(
            "sent", F.lit(True)
        )
        self.log.append(
            throttled_df.unionByName(anonymous_df, allowMissingColumns=True), label
        )


def stream_alert_cooldown(
    spark: SparkSession, data_dir: str, batches: int = DEFAULT_BATCHES
) -> DataFrame:
    """Return each suspicious record, marked sent or suppressed by a ten-minute per-user cooldown."""
    job = AlertCooldown(spark, new_scratch_path(spark, "cooldown"))
    replay(job, RECORDS.read(spark, data_dir), "arrival_no", batches=batches)
    return job.findings()
