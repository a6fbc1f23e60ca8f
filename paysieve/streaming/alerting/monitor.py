"""Streaming job that runs the alert monitor on a schedule."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.operators.alerts import alert_payloads, is_active_alert, with_extra_rule
from paysieve.operators.rules import Rule
from paysieve.plans.alerts.delivery import AlertChannel
from paysieve.plans.alerts.monitor import PollLog
from paysieve.schemas import INDEX, LONG, STRING, TIMESTAMP, empty_dataframe, schema
from paysieve.session import materialize
from paysieve.settings import AlertPolicy
from paysieve.sources.stores import IndexStore
from paysieve.streaming.job import ForeachBatchJob

_log = logging.getLogger(__name__)


def clock_stream(spark: SparkSession) -> DataFrame:
    """Return a stream with one row per micro-batch, holding the batch timestamp as ``now``."""
    reader = spark.readStream.format("rate-micro-batch").options(
        rowsPerBatch=1, numPartitions=1
    )
    return reader.load().select(F.current_timestamp().alias("now"))


class AlertMonitor(ForeachBatchJob):
    """Runs the alert checks that are due on each ``clock_stream`` tick and sends their alerts.

    Checks missed while the monitor was stopped or busy are backfilled. A failed index search is
    recorded in ``failures`` without stopping the monitor, and its checks are backfilled too. The
    first tick runs a single check or, with ``from_beginning``, every check the index has data for.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        index: IndexStore,
        policy: AlertPolicy,
        channel: AlertChannel,
        extra_rules: Sequence[Rule] = (),
        from_beginning: bool = False,
    ) -> None:
        super().__init__(spark, folder)
        self.interval_seconds = policy.interval_seconds
        self.log = PollLog(spark, folder, policy)
        self.failures = self.table(
            "failures", schema(checked_at=TIMESTAMP, error=STRING)
        )
        self._checked = self.table("checked", schema(until_second=LONG))
        self._index = index
        self._channel = channel
        self._extra_rules = extra_rules
        self._from_the_start = from_beginning

    def write(self, batch: DataFrame, label: str) -> None:
        now = batch.agg(F.max(F.unix_seconds("now"))).first()[0]
        if not self._checked.exists():
            self._note(
                None if self._from_the_start else now - self.log.policy.interval_seconds
            )
        last_checked = self._checked.read(before=label).first().until_second
        check_until = now if last_checked is None else max(now, last_checked)
        start = (
            None if last_checked is None else F.timestamp_seconds(F.lit(last_checked))
        )
        end = F.timestamp_seconds(F.lit(check_until))
        try:
            documents_df = self._search(start, label)
        except Exception as error:
            _log.exception(
                "%s: the search failed; the next tick makes up for it", self.folder
            )
            error_col = F.lit(f"{type(error).__name__}: {error}").alias("error")
            self.failures.append(
                self.spark.range(1).select(end.alias("checked_at"), error_col), label
            )
            return

        threshold = self.log.policy.threshold
        alerts_df = self.log.run_checks(documents_df, label, end, start)
        with_rule_df = with_extra_rule(alerts_df, threshold, self._extra_rules)
        self._channel.send(alert_payloads(with_rule_df, threshold), label)
        self._note(check_until, label)

    def _search(self, start: Column | None, label: str) -> DataFrame:
        """Eagerly fetch the documents that checks from ``start`` onward can match."""
        if self.log.alerts.has(label):
            # This retry's alerts are already stored, and it must finish even if the index is down.
            return empty_dataframe(self.spark, INDEX)
        predicate = (
            F.col("is_suspicious_rule")
            if start is None
            else is_active_alert(start, self.log.policy)
        )
        return materialize(self._index.search(predicate))

    def _note(self, checked_until: int | None, label: str | None = None) -> None:
        until_col = F.lit(checked_until).alias("until_second")
        self._checked.replace(
            self.spark.range(0, 1, numPartitions=1).select(until_col), label
        )
