"""Python processing of Arrow text batches, with memory usage independent of the batch size."""

import ctypes
import sys
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from paysieve.llm.corpus import (
    DOCUMENT_KEY,
    with_version,
    unwrap_documents,
    wrap_documents,
)

# Intermediate arrays use about 30 times as much memory as the input text.
SLICE_BYTES = 2**20

BatchFunction = Callable[[pa.RecordBatch], Sequence]


def map_text_batches(
    df: DataFrame,
    batch_fn: BatchFunction,
    schema: str | StructType,
    column: str = "text",
) -> DataFrame:
    """Map ``batch_fn`` over batch slices holding about ``SLICE_BYTES`` of ``column`` each."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
            slice_ids = np.cumsum(sizes, dtype=np.int64) // SLICE_BYTES
            starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
            for start, end in pairwise([*starts, len(batch)]):
                yield pa.record_batch(
                    list(batch_fn(batch[start:end])), schema=arrow_schema
                )
            release_memory()

    return df.mapInArrow(process_partition, schema)


def release_memory() -> None:
    """Release freed memory to the OS, since Python workers are reused by later stages.

    Arrow has its own memory pool. NumPy and the tokenizers allocate on the C heap, which glibc
    only trims from the top by default.
    """
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)


def annotate_documents(
    docs: DataFrame,
    batch_fn: BatchFunction,
    result_ddl: str,
    lookup_df: DataFrame | None = None,
) -> DataFrame:
    """Add the output of ``batch_fn`` to ``docs``. Its schema, ``result_ddl``, must have ``text``.

    ``batch_fn`` also receives the columns of ``lookup_df``, which is left-joined and must have at
    most one row per ``DOCUMENT_KEY``.
    """
    df = wrap_documents(docs)
    if lookup_df is not None:
        df = with_version(df).join(lookup_df, DOCUMENT_KEY, "left")
    schema = StructType([df.schema["rest"], *StructType.fromDDL(result_ddl)])
    return unwrap_documents(
        map_text_batches(df, lambda batch: [batch["rest"], *batch_fn(batch)], schema),
        docs,
    )


def cache_per_worker(
    spark: SparkSession, factory: Callable[[bytes], Any], source: bytes
) -> Callable[[], Any]:
    """Return a getter for ``factory(source)``, built once per Python worker for all its tasks."""
    broadcast_state = spark.sparkContext.broadcast({"source": source})

    def get_or_build() -> Any:
        state = broadcast_state.value
        if "built" not in state:
            state["built"] = factory(state["source"])
        return state["built"]

    return get_or_build


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments of these sizes, plus the end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def parent_and_local_indices(
    sizes: Sequence[int] | np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Given segment sizes, return each element's segment index and its index in that segment."""
    parent_indices = np.repeat(np.arange(len(sizes)), sizes)
    return (
        parent_indices,
        np.arange(len(parent_indices)) - sizes_to_offsets(sizes)[parent_indices],
    )


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build a zero-copy binary array from the bytes of ``values``, split at element ``offsets``."""
    offsets_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    buffers = [None, offsets_buffer, pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
