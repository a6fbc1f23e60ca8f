"""Elasticsearch-backed search index. Requires the ``elasticsearch-spark`` package."""

import json
import urllib.error
import urllib.request
import uuid
from collections.abc import Mapping
from http import HTTPStatus

from pyspark.sql import Column, DataFrame, SparkSession

from paysieve import schemas

_FORMAT = "org.elasticsearch.spark.sql"
_FIELD_NAMES = {"at_timestamp": "@timestamp"}
# Field mapping for each Spark type: strings are exact-match keywords, dates accept two formats.
_FIELD_TYPES = {
    schemas.STRING: {"type": "keyword"},
    schemas.LONG: {"type": "long"},
    schemas.FLOAT: {"type": "float", "ignore_malformed": True},
    schemas.BOOLEAN: {"type": "boolean"},
    schemas.TIMESTAMP: {"type": "date", "format": "epoch_millis||yyyy-MM-dd HH:mm:ss"},
}


def index_mapping() -> dict:
    """Return the index mapping. A NaN amount is stored in its document but is not searchable."""
    properties = {
        _FIELD_NAMES.get(field.name, field.name): _FIELD_TYPES[field.dataType]
        for field in schemas.INDEX
    }
    return {"mappings": {"properties": properties}}


class SearchIndex:
    """An index with one document per transaction ID, used like a keyed ``Table``.

    ``nodes`` is a comma-separated list of URLs such as ``http://search:9200``.
    """

    def __init__(
        self,
        spark: SparkSession,
        nodes: str,
        name: str,
        options: Mapping[str, str] | None = None,
    ) -> None:
        self._spark = spark
        self._cluster = nodes.split(",")[0].rstrip("/")
        self._name = name
        self._options = {"es.nodes": nodes, "es.resource": name, **(options or {})}

    def create(self) -> None:
        """Create the index with its mapping if it does not exist."""
        if self._request("HEAD", self._name) is None:
            self._request("PUT", self._name, index_mapping())

    def clear(self) -> None:
        """Drop the index with all its documents and recreate it."""
        self._switch_to(self._new_index())

    def replace(self, documents_df: DataFrame) -> None:
        """Write the documents to a new index and swap it in only after the write succeeds."""
        new_index = self._new_index()
        try:
            self._write(documents_df, new_index)
        except Exception:
            self._request("DELETE", new_index)
            raise
        self._switch_to(new_index)

    def append(self, documents_df: DataFrame, label: str | None = None) -> None:
        """Upsert documents by ID. The write is idempotent, so the batch ``label`` is ignored."""
        self._write(documents_df, self._name)

    def read(self) -> DataFrame:
        raw_df = self._spark.read.format(_FORMAT).options(**self._options).load()
        field_to_column = {field: column for column, field in _FIELD_NAMES.items()}
        return schemas.conform_to_schema(
            raw_df.withColumnsRenamed(field_to_column), schemas.INDEX
        )

    def search(self, condition: Column) -> DataFrame:
        """Return documents matching ``condition``, which the connector pushes down to the cluster."""
        return self.read().filter(condition)

    def _write(self, documents_df: DataFrame, index_name: str) -> None:
        conformed_df = schemas.conform_to_schema(documents_df, schemas.INDEX)
        writer = (
            conformed_df.withColumnsRenamed(_FIELD_NAMES)
            .write.format(_FORMAT)
            .mode("append")
        )
        write_options = {"es.resource": index_name, "es.mapping.id": "transaction_id"}
        writer.options(**self._options | write_options).save()

    def _new_index(self) -> str:
        name = f"{self._name}-{uuid.uuid4().hex}"
        self._request("PUT", name, index_mapping())
        return name

    def _switch_to(self, new_index: str) -> None:
        """Atomically drop the indices this name resolves to and alias it to ``new_index``."""
        current_indices = self._request("GET", self._name) or {}
        actions = [{"remove_index": {"index": index}} for index in current_indices]
        actions.append({"add": {"index": new_index, "alias": self._name}})
        self._request("POST", "_aliases", {"actions": actions})

    def _request(self, method: str, path: str, body: dict | None = None) -> dict | None:
        """Send a request and return the JSON response, or None if a bodyless request gets a 404."""
        data = None if body is None else json.dumps(body).encode()
        headers = {"Content-Type": "application/json"}
        request = urllib.request.Request(
            f"{self._cluster}/{path}", data, headers, method=method
        )
        try:
            with urllib.request.urlopen(request, timeout=60) as response:
                return json.loads(response.read() or "{}")
        except urllib.error.HTTPError as error:
            if error.code != HTTPStatus.NOT_FOUND or body is not None:
                raise
            return None
