"""Track merchants with a large share of suspicious payments (heavy hitters) in bounded state.

The state is a Misra-Gries summary, merged with each batch as in Agarwal et al., "Mergeable
summaries" (PODS 2012). With k counters, counts are never overestimated and are underestimated
by at most n / (k + 1).
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from paysieve.operators.rules import Rule, is_suspicious
from paysieve.schemas import INT, LONG, schema
from paysieve.session import new_scratch_path
from paysieve.settings import DEFAULT_THRESHOLD
from paysieve.sources.datasets import RECORDS
from paysieve.streaming.job import ForeachBatchJob
from paysieve.streaming.replay import DEFAULT_BATCHES, replay

_COUNTER = schema(estimated_count=LONG, merchant_id=INT)
_SUMMARY = schema(suspicious_total=LONG, counters=ArrayType(_COUNTER))


class MerchantHeavyHitters(ForeachBatchJob):
    """Finds all merchants with at least ``min_share`` of the suspicious records.

    Merchants with less than half of ``min_share`` are never reported.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        min_share: float = 0.01,
        threshold: float = DEFAULT_THRESHOLD,
        extra_rules: Sequence[Rule] = (),
    ) -> None:
        super().__init__(spark, folder)
        self.summary = self.table("summary", _SUMMARY)
        self._share = min_share
        self._counters = math.ceil(4 / min_share)
        self._suspicious = is_suspicious(threshold, extra_rules)

    def findings(self) -> DataFrame:
        """Return the current heavy hitters with their estimated counts and the exact total."""
        return (
            self.summary.read()
            .select(F.inline("counters"), "suspicious_total")
            .filter(
                F.col("estimated_count") > F.col("suspicious_total") * self._share / 2
            )
            .select("merchant_id", "estimated_count", "suspicious_total")
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.filter(self._suspicious).select("merchant_id").dropna()

    def write(self, batch: DataFrame, label: str) -> None:
        previous_summary = self.summary.read(before=label)
        top_merchants = (
            batch.withColumn("estimated_count", F.lit(1))
            .unionByName(previous_summary.select(F.inline("counters")))
            .groupBy("merchant_id")
            .agg(F.sum("estimated_count").alias("estimated_count"))
            .orderBy(F.desc("estimated_count"), "merchant_id")
            .limit(self._counters + 1)
            .agg(
                F.sort_array(
                    F.collect_list(F.struct(*_COUNTER.names)), asc=False
                ).alias("top")
            )
        )
        decrement = F.zeroifnull(F.get("top", self._counters)["estimated_count"])
        retained_counters = F.filter(
            "top", lambda counter: counter["estimated_count"] > decrement
        )
        counters = F.transform(
            retained_counters,
            lambda counter: counter.withField(
                "estimated_count", counter["estimated_count"] - decrement
            ),
        )
        total = (
            F.zeroifnull(previous_summary.agg(F.sum("suspicious_total")).scalar())
            + batch.count()
        )
        summary = top_merchants.select(
            total.alias("suspicious_total"), counters.alias("counters")
        )
        self.summary.replace(summary, label)


def approx_heavy_merchants(
    spark: SparkSession, data_dir: str, batches: int = DEFAULT_BATCHES
) -> DataFrame:
    """Estimate which merchants account for at least one percent of the suspicious records."""
    job = MerchantHeavyHitters(spark, new_scratch_path(spark, "heavy_merchants"))
    replay(job, RECORDS.read(spark, data_dir), "arrival_no", batches=batches)
    return job.findings()
