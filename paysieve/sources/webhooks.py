"""Posting alerts to a webhook, from the executors."""

import math
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from paysieve.schemas import DELIVERY, INT, LONG, STRING, schema

Receiver = Callable[[bytes, Mapping[str, str]], int]
"""Takes a request's body and headers and returns an HTTP status, or raises if no answer comes.

It is called from several threads at once.
"""

REQUEST = schema(transaction_id=STRING, body=STRING)
DELIVERY_LOG = schema(DELIVERY, body=STRING)

_REQUEST_RESULT = schema(REQUEST, sent_micros=LONG, status_code=INT, error_text=STRING)
_CALLS_PER_TASK = 8


def http_receiver(url: str, timeout_seconds: float = 10) -> Receiver:
    """A receiver that posts to ``url``."""

    def post(body: bytes, headers: Mapping[str, str]) -> int:
        request = urllib.request.Request(url, body, dict(headers), method="POST")
        try:
            with urllib.request.urlopen(request, timeout=timeout_seconds) as response:
                return response.status
        except urllib.error.HTTPError as refusal:
            return refusal.code

    return post


def post_requests(
    requests: DataFrame, receiver: Receiver, connections: int = 0
) -> DataFrame:
    """Hand each (``transaction_id``, ``body``) to the receiver; the result is the delivery log.

    The calls are made when the result is computed, so write it once. Each task has several in
    flight, so one that fails or hangs holds up no other. A task that is run again repeats its
    calls. The ``Idempotency-Key`` header, a digest of the payment's id and event time, lets the
    receiver recognise any repeat. At most ``connections`` calls are open at a time; with 0 that
    number grows with the cluster.
    """
    outcomes = to_arrow_schema(_REQUEST_RESULT)
    cores = requests.sparkSession.sparkContext.defaultParallelism
    connections = connections or cores * _CALLS_PER_TASK
    tasks = math.ceil(connections / _CALLS_PER_TASK)

    def call(request: dict) -> dict:
        headers = {
            "Content-Type": "application/json",
            "Idempotency-Key": request["digest"],
        }
        request["sent_micros"] = time.time_ns() // 1000
        try:
            request["status_code"] = receiver(request["body"].encode(), headers)
        except Exception as error:
            request["error_text"] = f"{type(error).__name__}: {error}"
        return request

    def call_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with ThreadPoolExecutor(connections // tasks) as callers:
            for batch in batches:
                answered = callers.map(call, batch.to_pylist())
                yield pa.RecordBatch.from_pylist(list(answered), outcomes)

    payment = F.concat_ws(
        "@", "transaction_id", F.get_json_object("body", "$.timestamp")
    )
    return (
        requests.select("transaction_id", "body", F.sha2(payment, 256).alias("digest"))
        .repartition(tasks, "transaction_id")
        .mapInArrow(call_all, _REQUEST_RESULT)
        .withColumns(
            {
                "attempt_id": F.xxhash64("transaction_id", "sent_micros"),
                "sent_at": F.timestamp_micros("sent_micros"),
            }
        )
        .select(*DELIVERY_LOG.names)
    )
