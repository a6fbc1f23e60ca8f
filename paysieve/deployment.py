"""Operations API for a single deployment. The CLI is a thin wrapper around this module."""

from collections.abc import Sequence
from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.operators.alerts import alert_response, is_active_alert
from paysieve.operators.keys import last_per_key
from paysieve.operators.rules import Rule
from paysieve.operators.screening import messages_to_records, encode_messages
from paysieve.plans.alerts.delivery import AlertChannel, resend
from paysieve.plans.risk.model import FraudModel
from paysieve.plans.stores import maintenance, repairs
from paysieve.plans.stores.loading import REJECTED_LINE, backfill_history
from paysieve.schemas import REJECTED_MESSAGE, conform_to_schema
from paysieve.settings import Settings
from paysieve.sources import datasets
from paysieve.sources.stores import open_history, open_index, open_topic
from paysieve.sources.tables import Table
from paysieve.sources.webhooks import http_receiver
from paysieve.streaming.alerting.feed import AlertFeed
from paysieve.streaming.alerting.monitor import AlertMonitor, clock_stream
from paysieve.streaming.screening.main import (
    ScreeningPipeline,
    open_progress_log,
    screening_folder,
)
from paysieve.streaming.screening.status import get_output_status
from paysieve.streaming.watches import open_watch, run_watches

# Jobs that send alerts. Each logs its webhook calls in its own directory.
_MONITOR, _FEED, _RESEND = _SENDERS = ("monitor", "alert_feed", "resend")


class Deployment:
    """The topic, stores and jobs configured by ``settings``.

    Streams run until stopped or, with ``catch_up``, until all available data is processed.
    File-based stores support only one writer at a time, so stop screening before modifying one.
    """

    def __init__(self, spark: SparkSession, settings: Settings) -> None:
        self.spark = spark
        self.settings = settings
        self.topic = open_topic(spark, settings)
        self.history = open_history(spark, settings)
        self.index = open_index(spark, settings)

    def set_up(self, reset_index: bool = False) -> None:
        """Create any missing stores. Optionally truncate the index; history is never truncated."""
        maintenance.set_up_stores(self.history, self.index, reset_index)

    def publish(self, records: DataFrame) -> None:
        """Publish typed records to the topic."""
        self.topic.publish(encode_messages(records))

    def screen(self, extra_rules: Sequence[Rule] = (), catch_up: bool = False) -> None:
        """Screen payments from the topic and write them to the index and history."""
        ScreeningPipeline(self.spark, self.settings, extra_rules).run(catch_up)

    def status(self) -> DataFrame:
        """Return the position and current backlog of each screening output, running or not."""
        return get_output_status(self.spark, self.settings, self.settings.outputs)

    def last_batches(self) -> DataFrame:
        """Return the latest batch of each screening output, with its timing and throughput."""
        batches_df = open_progress_log(self.spark, self.settings).batches.read()
        return last_per_key(batches_df, ["output"], "started_at").drop("backlog_rows")

    def monitor(self, extra_rules: Sequence[Rule] = (), catch_up: bool = False) -> None:
        """Poll the index and send alerts for the latest suspicious payments."""
        policy = self.settings.alert_policy
        channel = self._channel(_MONITOR)
        job_dir = self._folder(_MONITOR)
        job = AlertMonitor(
            self.spark, job_dir, self.index, policy, channel, extra_rules
        )
        job.start(clock_stream(self.spark), catch_up).awaitTermination()

    def feed_alerts(
        self, extra_rules: Sequence[Rule] = (), catch_up: bool = False
    ) -> None:
        """Send one alert per suspicious payment, reading directly from the topic."""
        job_dir = self._folder(_FEED)
        channel = self._channel(_FEED)
        job = AlertFeed(
            self.spark, job_dir, self.settings.threshold, channel, extra_rules
        )
        job.start(
            self.topic.stream(self.settings.start_at, job_dir), catch_up
        ).awaitTermination()

    def recent_alerts(self, now: datetime | None = None) -> str:
        """Return the alerts active at ``now`` as JSON, without sending any."""
        check_time = F.lit(now or datetime.now(UTC))
        policy = self.settings.alert_policy
        documents_df = self.index.search(is_active_alert(check_time, policy))
        return alert_response(documents_df, check_time, policy).first().body

    def deliveries(self) -> DataFrame:
        """Return the combined webhook delivery logs of all senders."""
        delivery_logs = [self._channel(sender).deliveries.read() for sender in _SENDERS]
        return reduce(DataFrame.union, delivery_logs)

    def resend(self) -> None:
        """Retry undelivered alerts."""
        channel = self._channel(_RESEND)
        resend(channel, self.deliveries(), self.index.read(), self.settings.threshold)

    def watch(
        self,
        names: Sequence[str],
        extra_rules: Sequence[Rule] = (),
        catch_up: bool = False,
    ) -> None:
        """Run additional streaming queries on the topic, each with its own checkpoint."""
        run_watches(self.spark, self.settings, names, extra_rules, catch_up)

    def findings(self, name: str) -> DataFrame:
        """Return a watch's findings so far."""
        return open_watch(self.spark, self.settings, name).findings()

    def train(self, reviews: DataFrame) -> FraudModel:
        """Train a model on history and the review labels so far, and save it for live scoring."""
        if not (model_dir := self.settings.model_folder):
            raise ValueError("training needs the model_folder setting")
        return FraudModel.train(
            self.history.read(), reviews, datetime.now(UTC), model_dir
        )

    def backfill(self, archive_dir: str, extra_rules: Sequence[Rule] = ()) -> None:
        """Backfill history from a directory of archived JSON Lines files."""
        quarantine = Table(
            self.spark, self._folder("backfill/quarantine"), REJECTED_LINE
        )
        backfill_history(
            archive_dir, self.history, quarantine, self.settings.threshold, extra_rules
        )

    def replay_quarantine(self, extra_rules: Sequence[Rule] = ()) -> DataFrame:
        """Repair mistyped numbers in quarantined messages and load them into history.

        Returns the outcome of every message replayed so far.
        """
        history_job_dir = f"{screening_folder(self.settings)}/history"
        quarantine = Table(
            self.spark, f"{history_job_dir}/quarantine", REJECTED_MESSAGE
        )
        outcomes = Table(
            self.spark, f"{history_job_dir}/replayed", repairs.REPLAY_OUTCOME
        )
        threshold = self.settings.threshold
        repairs.replay_quarantine(
            quarantine, self.history, outcomes, threshold, extra_rules
        )
        return outcomes.read()

    def restore_history(self) -> DataFrame:
        """Restore payments missing from history using the index. Returns the outcome of each."""
        unrestored = Table(
            self.spark, self._folder("restore/unrestored"), repairs.UNRESTORED
        )
        documents_df = self.index.read()
        threshold = self.settings.threshold
        return repairs.restore_history(
            documents_df, self.history, unrestored, threshold
        )

    def reflag(
        self, extra_rules: Sequence[Rule] = (), old_threshold: float | None = None
    ) -> int:
        """Recompute history's flags from the threshold and rules. Returns how many changed."""
        threshold = self.settings.threshold
        if extra_rules or isinstance(self.history, Table):
            return maintenance.reflag(
                self.history, threshold, extra_rules, old_threshold
            ).count()
        return self.history.reflag(threshold)

    def rebuild_index(self) -> None:
        """Replace the index with one rebuilt from history."""
        maintenance.rebuild_index(
            self.history.read(), self.index, self.settings.threshold
        )

    def expire_index(self, retention_days: int = maintenance.RETENTION_DAYS) -> None:
        """Delete expired documents from a file-based index if their payments are in history."""
        if not isinstance(self.index, Table):
            raise ValueError(
                "a search cluster expires documents by its own lifecycle rules"
            )
        maintenance.expire_documents(
            self.index, self.history.read(), F.lit(datetime.now(UTC)), retention_days
        )

    def compact(self) -> list[str]:
        """Compact the file-based stores. Returns the superseded subdirectories."""
        tables = [
            store for store in (self.history, self.index) if isinstance(store, Table)
        ]
        for table in tables:
            table.compact()
        return [path for table in tables for path in table.superseded()]

    def export(self, data_dir: str) -> None:
        """Export the topic, both stores and the delivery logs to a new directory as job input."""
        messages_df = self.topic.read()
        tables = {
            datasets.MESSAGES: messages_df,
            datasets.RECORDS: messages_to_records(messages_df),
            datasets.HISTORY: self.history.read(),
            datasets.INDEX: self.index.read(),
            datasets.DELIVERIES: self.deliveries(),
        }
        for dataset, df in tables.items():
            conform_to_schema(df, dataset.schema).write.parquet(dataset.path(data_dir))

    def _folder(self, name: str) -> str:
        return f"{self.settings.home}/{name}"

    def _channel(self, sender: str) -> AlertChannel:
        url = self.settings.webhook_url
        connections = self.settings.webhook_connections
        receiver = http_receiver(url) if url else None
        return AlertChannel(self.spark, self._folder(sender), receiver, connections)
