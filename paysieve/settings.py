"""Deployment settings and their defaults."""

import os
from collections.abc import Mapping
from dataclasses import dataclass, field, fields
from typing import Any, Self

DEFAULT_THRESHOLD = 30000.0
HOME_CURRENCY = "VND"
HISTORY_INTERVAL_SECONDS = 5
DATABASE_CONNECTIONS = 16
ENVIRONMENT_PREFIX = "PAYSIEVE_"


@dataclass(frozen=True)
class AlertPolicy:
    """Polling interval, lookback window and per-check limit for alerts.

    Checks use the flag stored in the index; ``threshold`` only affects the alert text.
    """

    threshold: float = DEFAULT_THRESHOLD
    interval_seconds: int = 10
    lookback_seconds: int = 60
    limit: int = 20

    def __post_init__(self) -> None:
        if self.interval_seconds < 1 or self.limit < 1 or self.lookback_seconds < 0:
            raise ValueError(f"not a usable alert policy: {self}")


DEFAULT_POLICY = AlertPolicy()


def _setting_field(default: Any, description: str, secret: bool = False) -> Any:
    return field(
        default=default,
        repr=not secret,
        metadata={"meaning": description, "secret": secret},
    )


@dataclass(frozen=True)
class Settings:
    """Deployment settings. By default, the topic and both stores are directories under ``home``."""

    home: str = _setting_field("", "shared folder for tables and streaming progress")
    threshold: float = _setting_field(
        DEFAULT_THRESHOLD, "amounts above this are suspicious"
    )

    topic: str = _setting_field("transactions", "name of the message topic")
    kafka_servers: str = _setting_field(
        "", "Kafka brokers; without them the topic is a folder"
    )
    kafka_options: str = _setting_field(
        "{}", "further Kafka options as JSON, for logins", secret=True
    )
    topic_partitions: int = _setting_field(
        1, "most partitions that the Kafka topic will ever have"
    )
    batch_messages: int = _setting_field(
        0, "most Kafka messages in one micro-batch; 0 for no limit"
    )
    start_at: str = _setting_field(
        "earliest", "earliest or latest; applies to the first start only"
    )

    history_table: str = _setting_field(
        "transactions_history", "name of the history table"
    )
    history_interval: float = _setting_field(
        HISTORY_INTERVAL_SECONDS, "seconds between history writes"
    )
    database_url: str = _setting_field(
        "", "JDBC address; without it history is a folder"
    )
    database_user: str = _setting_field("", "database account")
    database_password: str = _setting_field(
        "", "password of the database account", secret=True
    )
    database_connections: int = _setting_field(
        DATABASE_CONNECTIONS, "most connections at a time"
    )

    index_name: str = _setting_field("transactions_index", "name of the search index")
    search_nodes: str = _setting_field(
        "", "Elasticsearch hosts; without them the index is a folder"
    )
    search_options: str = _setting_field(
        "{}", "further search connector options as JSON", secret=True
    )

    debug: bool = _setting_field(False, "keep every screened message in a debug table")
    console_rows: int = _setting_field(0, "screened messages of each batch to print")

    alert_interval: int = _setting_field(
        DEFAULT_POLICY.interval_seconds, "seconds between alert checks"
    )
    alert_lookback: int = _setting_field(
        DEFAULT_POLICY.lookback_seconds, "seconds a check looks back"
    )
    alert_limit: int = _setting_field(DEFAULT_POLICY.limit, "most alerts of one check")
    webhook_url: str = _setting_field(
        "", "where alerts are posted; else only logged", secret=True
    )
    webhook_connections: int = _setting_field(
        0, "most webhook calls at a time; 0 for eight per core"
    )

    model_folder: str = _setting_field(
        "", "where the fraud model for live scores is saved"
    )

    def __post_init__(self) -> None:
        if not self.home:
            raise ValueError(f"the home folder is not set ({ENVIRONMENT_PREFIX}HOME)")
        if self.start_at not in ("earliest", "latest"):
            raise ValueError(
                f"start_at must be 'earliest' or 'latest', not {self.start_at!r}"
            )

    @classmethod
    def from_environment(
        cls, environment: Mapping[str, str] = os.environ, **overrides: Any
    ) -> Self:
        """Load settings from ``PAYSIEVE_<NAME>`` variables; ``overrides`` take precedence."""
        env_values = {
            setting.name: _parse_value(environment[env_var], setting.type)
            for setting in fields(cls)
            if (env_var := ENVIRONMENT_PREFIX + setting.name.upper()) in environment
        }
        return cls(**env_values | overrides)

    @property
    def outputs(self) -> list[str]:
        """The names of the enabled screening sinks."""
        optional_sinks = {"debug": self.debug, "console": self.console_rows}
        return ["index", "history", *filter(optional_sinks.get, optional_sinks)]

    @property
    def alert_policy(self) -> AlertPolicy:
        return AlertPolicy(
            self.threshold, self.alert_interval, self.alert_lookback, self.alert_limit
        )


def _parse_value(text: str, target_type: type) -> Any:
    return (
        text.lower() in ("1", "true", "yes")
        if target_type is bool
        else target_type(text)
    )
