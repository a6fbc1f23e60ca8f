"""The main job: screen the topic's messages and write to the index, history and a debug log."""

from collections.abc import Sequence
from contextlib import AbstractContextManager
from functools import partial

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from paysieve.operators.rules import Rule
from paysieve.operators.screening import screen_messages
from paysieve.settings import Settings
from paysieve.sources.stores import open_history, open_index, open_topic
from paysieve.streaming.job import StreamJob, await_all, running
from paysieve.streaming.screening.outputs import (
    ConsoleLog,
    DatabaseLoad,
    DebugLog,
    HistoryLoad,
    IndexLoad,
)
from paysieve.streaming.screening.progress import ProgressLog, observe_metrics

_PROGRESS_INTERVAL_SECONDS = 15


def screening_folder(settings: Settings) -> str:
    """Return the deployment's screening folder, which has one subfolder per output."""
    return f"{settings.home}/screening"


def open_progress_log(spark: SparkSession, settings: Settings) -> ProgressLog:
    """Open the log of per-batch metrics for the deployment's screening pipeline."""
    return ProgressLog(
        spark, f"{screening_folder(settings)}/batches", open_topic(spark, settings)
    )


class ScreeningPipeline:
    """Screens a deployment's payments, flagging those over the threshold or matching an extra rule.

    Each output runs as a separate query, so slow writes to history never delay the index, which
    the alerts depend on. Missing stores are created.
    """

    def __init__(
        self, spark: SparkSession, settings: Settings, extra_rules: Sequence[Rule] = ()
    ) -> None:
        self._settings = settings
        self._extra_rules = extra_rules
        self._folder = folder = screening_folder(settings)
        self.topic = open_topic(spark, settings)
        self.history = open_history(spark, settings)
        self.index = open_index(spark, settings)
        self.progress = open_progress_log(spark, settings)
        create_history_job = (
            DatabaseLoad
            if settings.database_url
            else partial(HistoryLoad, lasting=True)
        )
        available_outputs = {
            "index": IndexLoad(spark, f"{folder}/index", self.index),
            "history": create_history_job(
                spark, f"{folder}/history", self.history, settings.history_interval
            ),
            "debug": DebugLog(spark, f"{folder}/debug"),
            "console": ConsoleLog(spark, f"{folder}/console", settings.console_rows),
        }
        self.outputs: dict[str, StreamJob] = {
            name: available_outputs[name] for name in settings.outputs
        }

    def started(
        self, catch_up: bool = False, only: Sequence[str] = ()
    ) -> AbstractContextManager[list[StreamingQuery]]:
        """Return a context manager running all outputs, or those in ``only``, in the background."""
        messages_df = self.topic.stream(self._settings.start_at, self._folder)
        screened_df = screen_messages(
            messages_df, self._settings.threshold, self._extra_rules
        )
        jobs = [self.outputs[name] for name in only or self.outputs]
        return running(jobs, observe_metrics(screened_df), catch_up)

    def run(self, catch_up: bool = False, only: Sequence[str] = ()) -> None:
        """Run until stopped or, with ``catch_up``, until all available messages are processed.

        If one output fails, the others are stopped and its error is raised.
        """
        queries = []
        try:
            with self.started(catch_up, only) as queries:
                await_all(
                    queries,
                    lambda: self.progress.record(queries, _PROGRESS_INTERVAL_SECONDS),
                )
        finally:
            self.progress.record(queries)
