"""Daily spend alerts, raised once when a user's total for a day first exceeds a limit."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.functions.amounts import (
    to_exact_decimal,
    home_currency_amount,
    is_storable,
    to_cents,
)
from paysieve.functions.times import event_time, is_plausible_timestamp, utc_date
from paysieve.operators.ordered import with_window_measures, window_sum
from paysieve.schemas import DATE, INT, LONG, MONEY_TOTAL, STRING, schema
from paysieve.session import cached, new_scratch_path
from paysieve.sources.datasets import RECORDS
from paysieve.streaming.first_arrivals import deduplicate_by_first_arrival
from paysieve.streaming.job import ForeachBatchJob
from paysieve.streaming.replay import DEFAULT_BATCHES, replay

DEFAULT_DAILY_LIMIT = 100_000

_USER_DAY = schema(user_id=INT, event_date=DATE)
_SPENDING = schema(_USER_DAY, spent=MONEY_TOTAL, payments=LONG)
SPEND_ALERT = schema(
    _USER_DAY,
    transaction_id=STRING,
    arrival_no=LONG,
    running_total=MONEY_TOTAL,
    payment_count=LONG,
)


class DailySpendAlerts(ForeachBatchJob):
    """Keeps a running total of home-currency payments per user and UTC day, in arrival order.

    Alerts on the record that pushes a total above ``limit``. Late records count toward their
    event date.
    """

    output_mode = "update"

    def __init__(
        self, spark: SparkSession, folder: str, limit: float = DEFAULT_DAILY_LIMIT
    ):
        super().__init__(spark, folder)
        self.alerts = self.table("alerts", SPEND_ALERT)
        self._days = self.table(
            "days", _SPENDING, key=_USER_DAY.names, cluster_by="event_date"
        )
        self._limit = to_exact_decimal(limit)

    def findings(self) -> DataFrame:
        """Return one alert for each user and day that exceeded the limit."""
        return self.alerts.read()

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        amount = F.col("amount")
        timestamp = F.col("timestamp")
        is_valid = (
            (home_currency_amount() > 0)
            & is_storable(amount)
            & is_plausible_timestamp(timestamp)
        )
        spending_df = stream_df.withColumns(
            {"event_date": utc_date(event_time(timestamp)), "spent": to_cents(amount)}
        )
        columns = [*_USER_DAY.names, "arrival_no", "spent"]
        is_eligible = is_valid & F.col("user_id").isNotNull()
        return deduplicate_by_first_arrival(
            spending_df, "arrival_no", columns, is_eligible
        )

    def write(self, batch_df: DataFrame, label: str) -> None:
        group_keys = _USER_DAY.names
        # Stored totals have a null arrival number, so they sort first and seed the running total.
        stored_totals_df = self._days.lookup(batch_df.select(*group_keys), before=label)
        combined_df = batch_df.withColumn("payments", F.lit(1)).unionByName(
            stored_totals_df, allowMissingColumns=True
        )
        with cached(combined_df) as spending_df:
            running_df = with_window_measures(
                spending_df,
                group_keys,
                ["arrival_no"],
                running_total=window_sum("spent"),
                payment_count=window_sum("payments"),
            )
            running_total = F.col("running_total")
            crosses_limit = (running_total > self._limit) & (
                running_total - F.col("spent") <= self._limit
            )
            alerts_df = running_df.filter(
                crosses_limit & F.col("arrival_no").isNotNull()
            )
            aggregates = [F.sum(name).alias(name) for name in ("spent", "payments")]
            daily_totals_df = spending_df.groupBy(*group_keys).agg(*aggregates)
            self.append_all(
                {self.alerts: alerts_df, self._days: daily_totals_df}, label
            )


def stream_daily_spend_alerts(
    spark: SparkSession,
    data_dir: str,
    batches: int = DEFAULT_BATCHES,
    limit: float = DEFAULT_DAILY_LIMIT,
) -> DataFrame:
    """Return the record that first pushed each user's daily total above the limit."""
    job = DailySpendAlerts(spark, new_scratch_path(spark, "daily_spend"), limit)
    replay(job, RECORDS.read(spark, data_dir), "arrival_no", batches=batches)
    return job.findings()
