"""Fault-injection drill to verify, on a cluster's own storage, that the history load recovers."""

from collections.abc import Mapping

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.operators.salting import salted_join
from paysieve.operators.screening import screen_messages
from paysieve.session import new_scratch_path
from paysieve.sources.datasets import HISTORY, MESSAGES
from paysieve.sources.stores import history_table
from paysieve.sources.tables import Table
from paysieve.sources.topics import FolderTopic
from paysieve.streaming.replay import (
    catch_up,
    publish_in_batches,
    sized_state_partitions,
)
from paysieve.streaming.screening.outputs import HistoryLoad

_INJECTED_FAULT_MESSAGE = "write broken off by the recovery drill"


class _FaultInjectingLoad(HistoryLoad):
    """Simulates the worst case: fails after writing history and quarantine, but before outcomes."""

    def append_all(self, dfs_by_table: Mapping[Table, DataFrame], label: str) -> None:
        for table in dfs_by_table.keys() & {self.history, self.quarantine}:
            table.append(dfs_by_table[table], label)
        raise OSError(_INJECTED_FAULT_MESSAGE)


def restart_after_failed_batch(
    spark: SparkSession, data_dir: str, batches: int = 3
) -> DataFrame:
    """Load the messages into history, fail the second batch mid-write, and restart.

    Returns each message's recorded outcome and the final number of history rows for its id.
    """
    folder = new_scratch_path(spark, "recovery_drill")
    history = history_table(spark, f"{folder}/history").adopt(HISTORY.path(data_dir))
    topic = FolderTopic(spark, f"{folder}/topic")
    stream = screen_messages(topic.stream())
    job = HistoryLoad(spark, folder, history, keep_outcomes=True, lasting=True)
    messages_df = MESSAGES.read(spark, data_dir)
    with sized_state_partitions(messages_df):
        for batch_number in publish_in_batches(
            topic, messages_df, "msg_offset", batches
        ):
            if batch_number == 2:
                _run_until_injected_fault(
                    _FaultInjectingLoad(spark, folder, history), stream
                )
            catch_up(job, stream)

    history_counts_df = (
        history.read().groupBy("transaction_id").agg(F.count("*").alias("history_rows"))
    )
    return (
        salted_join(job.outcomes.read(), history_counts_df, ["transaction_id"], "left")
        .fillna(0, "history_rows")
        .select("msg_offset", "transaction_id", "outcome", "history_rows")
    )


def _run_until_injected_fault(job: HistoryLoad, stream: DataFrame) -> None:
    try:
        catch_up(job, stream)
    except StreamingQueryException as error:
        if _INJECTED_FAULT_MESSAGE not in str(error):
            raise
