"""Tests for the Kafka, Elasticsearch and webhook adapters, with the external systems mocked.

The host names are placeholders; no connection is opened.
"""

import json
import urllib.error
from contextlib import nullcontext
from dataclasses import replace
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameReader, DataFrameWriter
from pyspark.sql.streaming import DataStreamReader

from paysieve.operators.screening import encode_messages
from paysieve.settings import Settings
from paysieve.sources.checkpoints import CheckpointReader
from paysieve.sources.folders import HadoopFolder
from paysieve.sources.stores import open_index, open_topic
from paysieve.sources.webhooks import http_receiver
from tests.awkward import MIDNIGHT
from tests.builders import payment, records, collect_sorted

SETTINGS = Settings(
    home="unused",
    kafka_servers="broker.invalid:9092",
    topic_partitions=4,
    batch_messages=1000,
    search_nodes="http://search.invalid:9200",
)
KAFKA_RECORD_SCHEMA = "partition int, offset long, timestamp timestamp, value binary"


@pytest.fixture
def connector(monkeypatch):
    """Mock a Spark connector: capture options and written rows, and return ``rows`` on load."""
    mock = SimpleNamespace(options={}, rows=None)

    def capture_options(self, **kwargs):
        mock.options |= kwargs
        return self

    for api in (DataFrameReader, DataStreamReader, DataFrameWriter):
        monkeypatch.setattr(api, "options", capture_options)
        monkeypatch.setattr(
            api,
            "option",
            lambda self, key, value: capture_options(self, **{key: value}),
        )
    for api in (DataFrameReader, DataStreamReader):
        monkeypatch.setattr(api, "load", lambda self: mock.rows)
    monkeypatch.setattr(
        DataFrameWriter, "save", lambda self: setattr(mock, "rows", self._df)
    )
    return mock


@pytest.fixture
def web(monkeypatch):
    """Mock HTTP: capture requests and respond with the code in ``statuses`` for each method."""
    mock = SimpleNamespace(requests=[], statuses={})

    def fake_urlopen(request, timeout):
        mock.requests.append(request)
        status = mock.statuses.get(request.method, 200)
        if status >= 400:
            raise urllib.error.HTTPError(request.full_url, status, "refused", {}, None)
        body = b'{"transactions_index-old": {}}' if request.method == "GET" else b""
        return nullcontext(SimpleNamespace(status=status, read=lambda: body))

    monkeypatch.setattr("urllib.request.urlopen", fake_urlopen)
    return mock


def test_kafka_message_offsets_are_unique_and_increase_within_partition(
    spark, connector
):
    partition_offsets = [(0, 0), (3, 0), (0, 1), (3, 1)]
    connector.rows = spark.createDataFrame(
        [(*pair, MIDNIGHT, b"{}") for pair in partition_offsets], KAFKA_RECORD_SCHEMA
    )
    assert collect_sorted(
        open_topic(spark, SETTINGS).stream("latest"), "msg_offset"
    ) == [0, 3, 4, 7]
    assert connector.options == {
        "kafka.bootstrap.servers": "broker.invalid:9092",
        "subscribe": "transactions",
        "startingOffsets": "latest",
        "maxOffsetsPerTrigger": 1000,
        "maxRecordsPerPartition": 500_000,
    }


def test_extra_kafka_options_are_passed_to_connector(spark, connector):
    ssl_settings = replace(SETTINGS, kafka_options='{"kafka.security.protocol": "SSL"}')
    open_topic(spark, ssl_settings).publish(
        encode_messages(records(spark, payment("a")))
    )
    assert connector.options["kafka.security.protocol"] == "SSL"


def test_kafka_read_fails_with_more_partitions_than_configured(spark, connector):
    connector.rows = spark.createDataFrame(
        [(4, 0, MIDNIGHT, b"{}")], KAFKA_RECORD_SCHEMA
    )
    with pytest.raises(PySparkException, match="more than 4 partitions"):
        open_topic(spark, SETTINGS).read().collect()


def test_kafka_publish_preserves_order_per_key(spark, connector):
    records_df = records(
        spark, *[payment("a", user_id=user_id) for user_id in range(30)]
    ).repartition(5)
    open_topic(spark, SETTINGS).publish(encode_messages(records_df))
    rows = connector.rows.collect()
    assert [(row.key, json.loads(row.value)["user_id"]) for row in rows] == [
        ("a", user_id) for user_id in range(30)
    ]


def test_kafka_backlog_sums_lag_across_partitions(spark):
    progress = SimpleNamespace(
        latestOffset='{"transactions":{"0":10,"1":4}}',
        endOffset='{"transactions":{"0":7}}',
    )
    assert open_topic(spark, SETTINGS).backlog(progress, None, 0) == 7


def test_pending_kafka_messages_are_read_from_checkpointed_offsets(
    spark, connector, tmp_path
):
    offsets = '{"transactions":{"0":7}}'
    (tmp_path / "offsets").mkdir()
    (tmp_path / "offsets" / "3").write_text(f"v1\n{{}}\n{offsets}\n-")
    connector.rows = spark.createDataFrame(
        [(0, 7, MIDNIGHT, b"{}")], KAFKA_RECORD_SCHEMA
    )
    topic = open_topic(spark, SETTINGS)
    checkpoint = CheckpointReader(HadoopFolder(spark, tmp_path))
    assert topic.between(topic.position(checkpoint, 3), None, "unused").count() == 1
    assert connector.options["startingOffsets"] == offsets
    assert connector.options["endingOffsets"] == "latest"


def test_search_index_is_created_only_if_missing(spark, web):
    index = open_index(spark, SETTINGS)
    index.create()
    web.statuses = {"HEAD": 404}
    index.create()
    assert [request.method for request in web.requests] == ["HEAD", "HEAD", "PUT"]
    fields = json.loads(web.requests[-1].data)["mappings"]["properties"]
    field_types = [
        fields[name]["type"] for name in ("@timestamp", "amount", "location", "user_id")
    ]
    assert field_types == ["date", "float", "keyword", "long"]


def test_clearing_missing_index_creates_it(spark, web):
    web.statuses = {"GET": 404}
    open_index(spark, SETTINGS).clear()
    assert [
        list(action) for action in json.loads(web.requests[-1].data)["actions"]
    ] == [["add"]]


@pytest.mark.parametrize("status", [204, 503])
def test_http_receiver_returns_success_and_error_status_codes(web, status):
    web.statuses = {"POST": status}
    post = http_receiver("https://hooks.invalid/alerts")
    assert post(b"{}", {"Content-Type": "application/json"}) == status
    assert web.requests[0].data == b"{}"
    assert web.requests[0].get_header("Content-type") == "application/json"
