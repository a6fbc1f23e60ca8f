"""Enrichment of live alerts with how each payment differs from the user's history."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.operators.joins import join_lookup
from paysieve.operators.rules import Rule, is_suspicious
from paysieve.schemas import BOOLEAN, INT, LONG, MONEY, STRING, schema
from paysieve.session import cached, new_scratch_path, get_shuffle_partitions
from paysieve.settings import DEFAULT_THRESHOLD
from paysieve.sources.datasets import HISTORY, RECORDS
from paysieve.streaming.first_arrivals import deduplicate_by_first_arrival
from paysieve.streaming.job import ForeachBatchJob
from paysieve.streaming.replay import DEFAULT_BATCHES, replay

_USER_FACET = schema(user_id=INT, facet=STRING, value=STRING)
ALERT_CONTEXT = schema(
    transaction_id=STRING,
    user_id=INT,
    known_payments=LONG,
    new_merchant=BOOLEAN,
    new_location=BOOLEAN,
    above_own_max=BOOLEAN,
)


def _explode_facets(payments_df: DataFrame) -> DataFrame:
    """Explode each payment into an ``any`` row plus its non-null merchant, location and currency."""
    facet_values = {
        "any": F.lit(""),
        "merchant": F.col("merchant_id").cast(STRING),
        "location": F.col("location"),
        "currency": F.col("currency"),
    }
    facet_structs = [
        F.struct(F.lit(facet).alias("facet"), value.alias("value"))
        for facet, value in facet_values.items()
    ]
    exploded_df = payments_df.select(
        "transaction_id", "user_id", "amount", F.inline(F.array(*facet_structs))
    )
    return exploded_df.dropna(subset="value")


class HistoryEnricher(ForeachBatchJob):
    """Flags whether each suspicious record has a new user, merchant, location or maximum amount.

    Batches join against the user profiles stored by ``learn_habits``, never the raw history. The
    profiles are read once and cached, partitioned and sorted by join key, so only the batch is
    shuffled.
    """

    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        threshold: float = DEFAULT_THRESHOLD,
        extra_rules: Sequence[Rule] = (),
    ) -> None:
        super().__init__(spark, folder)
        self.alerts = self.table("alerts", ALERT_CONTEXT)
        self._habits = self.table(
            "habits", schema(_USER_FACET, payments=LONG, largest=MONEY)
        )
        self._known: DataFrame | None = None
        self._suspicious = is_suspicious(threshold, extra_rules)

    def learn_habits(self, history_df: DataFrame) -> None:
        """Build user profiles from ``history_df``. Call before the first start, and to refresh."""
        aggregates = [F.count("*").alias("payments"), F.max("amount").alias("largest")]
        self._habits.replace(
            _explode_facets(history_df).groupBy(*_USER_FACET.names).agg(*aggregates)
        )
        self.release_habits()

    def release_habits(self) -> None:
        """Unpersist the cached profiles. The next batch reloads them."""
        if self._known is not None:
            self._known.unpersist()
        self._known = None

    def findings(self) -> DataFrame:
        """Return the enriched alerts."""
        return self.alerts.read()

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        if not self._habits.exists():
            raise RuntimeError("call learn_habits before the first start")
        columns = ["user_id", "amount", "currency", "location", "merchant_id"]
        is_eligible = self._suspicious & F.col("user_id").isNotNull()
        return deduplicate_by_first_arrival(
            stream_df, "arrival_no", columns, is_eligible
        )

    def write(self, batch_df: DataFrame, label: str) -> None:
        join_keys = _USER_FACET.names
        facets_df = _explode_facets(batch_df)
        if self._known is None:
            partitioned_df = self._habits.read().repartition(
                get_shuffle_partitions(self.spark), *join_keys
            )
            self._known = partitioned_df.sortWithinPartitions(*join_keys).persist()
        with cached(
            facets_df.select(*join_keys).distinct().join(self._known, join_keys)
        ) as profiles_df:
            self.alerts.append(
                _aggregate_context(
                    join_lookup(facets_df, profiles_df, join_keys, "left")
                ),
                label,
            )


def _aggregate_context(facets_df: DataFrame) -> DataFrame:
    """Aggregate facet rows, already joined to user profiles, into one row per payment."""

    def max_for_facet(facet: str, value: Column) -> Column:
        return F.max(F.when(F.col("facet") == facet, value))

    is_new = F.col("payments").isNull()
    exceeds_max = F.col("amount") > F.col("largest").cast("double")
    return facets_df.groupBy("transaction_id", "user_id").agg(
        max_for_facet("any", F.zeroifnull("payments")).alias("known_payments"),
        max_for_facet("merchant", is_new).alias("new_merchant"),
        max_for_facet("location", is_new).alias("new_location"),
        max_for_facet("currency", exceeds_max).alias("above_own_max"),
    )


def stream_check_against_history(
    spark: SparkSession, data_dir: str, batches: int = DEFAULT_BATCHES
) -> DataFrame:
    """Compare each suspicious record that has a user with that user's payment history."""
    job = HistoryEnricher(spark, new_scratch_path(spark, "alert_context"))
    job.learn_habits(HISTORY.read(spark, data_dir))
    replay(job, RECORDS.read(spark, data_dir), "arrival_no", batches=batches)
    job.release_habits()
    return job.findings()
