"""Factories for the topic, history store and search index configured in the deployment settings."""

import json

from pyspark.sql import SparkSession

from paysieve import schemas
from paysieve.settings import Settings
from paysieve.sources.database import HistoryDatabase
from paysieve.sources.search import SearchIndex
from paysieve.sources.tables import Table
from paysieve.sources.topics import FolderTopic, KafkaTopic, Topic

HistoryStore = Table | HistoryDatabase
IndexStore = Table | SearchIndex


def history_table(spark: SparkSession, path: str) -> Table:
    """Return a file-backed history table. Loads only add new IDs, so reads skip deduplication."""
    return Table(spark, path, schemas.HISTORY, cluster_by="datetime")


def index_table(spark: SparkSession, path: str) -> Table:
    """Return a file-backed search index. Appended documents are upserted by transaction ID."""
    return Table(
        spark, path, schemas.INDEX, key=["transaction_id"], cluster_by="at_timestamp"
    )


def open_topic(spark: SparkSession, settings: Settings) -> Topic:
    if settings.kafka_servers:
        return KafkaTopic(
            spark,
            settings.kafka_servers,
            settings.topic,
            settings.topic_partitions,
            settings.batch_messages,
            json.loads(settings.kafka_options),
        )
    return FolderTopic(spark, f"{settings.home}/{settings.topic}")


def open_history(spark: SparkSession, settings: Settings) -> HistoryStore:
    if settings.database_url:
        return HistoryDatabase(
            spark,
            settings.database_url,
            settings.history_table,
            settings.database_user,
            settings.database_password,
            settings.database_connections,
        )
    return history_table(spark, f"{settings.home}/{settings.history_table}")


def open_index(spark: SparkSession, settings: Settings) -> IndexStore:
    if settings.search_nodes:
        options = json.loads(settings.search_options)
        return SearchIndex(spark, settings.search_nodes, settings.index_name, options)
    return index_table(spark, f"{settings.home}/{settings.index_name}")
