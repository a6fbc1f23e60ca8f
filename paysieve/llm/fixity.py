"""Audit a replica of a WARC archive using Merkle trees.

Leaves are SHA-256 digests of the records' byte ranges. Each parent hashes consecutive children, so
higher levels cover larger offset ranges, then a file, then groups of files, up to a single root.
Matching roots prove that two replicas are byte-identical. If the roots differ, only the children of
mismatched nodes are compared, down to the corrupted records.

A node id holds the file number in its high bits and the range ordinal in its low bits. Dropping the
lowest bits gives the parent id, so fan-out is bounded regardless of file size.
"""

import hashlib
import io
import math
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.llm.corpus import BROADCAST_BYTES, stored
from paysieve.llm.warc import index_archive, list_files, open_file
from paysieve.operators.joins import semi_join
from paysieve.session import materialize

FANOUT_BITS = 5

_READ_BYTES = 2**20


class TreeLayout(NamedTuple):
    """Tree structure shared by all replicas: byte ranges with node ids, height and fan-out."""

    ranges: DataFrame
    height: int
    fanout_bits: int

    def parent(self) -> Column:
        return F.shiftright("node", self.fanout_bits).alias("parent")


class MerkleTree(NamedTuple):
    """One materialized DataFrame of ``node`` and ``digest`` per level, from leaves to root."""

    layout: TreeLayout
    levels: list[DataFrame]

    def root(self) -> str | None:
        """Return the hex digest of the whole archive, or None if it has no files."""
        root_row = self.levels[-1].first()
        return root_row and root_row["digest"].hex()


def audit_replica(
    spark: SparkSession,
    original_dir: str,
    replica_dir: str,
    fanout_bits: int = FANOUT_BITS,
) -> DataFrame:
    """Return the byte ranges where ``replica_dir`` differs from ``original_dir``, if any.

    ``fault`` is "altered", "truncated" or "missing", or "extra" for bytes or files found only in
    the replica. Ranges are compared at their original offsets, since readers seek to those, so
    deleted or inserted bytes also corrupt the subsequent records in that file.
    """
    file_names = sorted(
        {*list_files(spark, original_dir), *list_files(spark, replica_dir)}
    )
    layout = build_layout(index_archive(spark, original_dir, file_names), fanout_bits)
    mismatches = find_mismatched_leaves(
        build_tree(layout, original_dir), build_tree(layout, replica_dir)
    )

    expected_length = F.col("length")
    actual_length = F.col("found.bytes")
    fault = (
        F.when(expected_length.isNull(), "extra")
        .when(actual_length == 0, "missing")
        .when(actual_length < expected_length, "truncated")
        .otherwise("altered")
    )
    return layout.ranges.join(mismatches, "node").select(
        "file",
        "offset",
        F.coalesce(expected_length, actual_length).alias("length"),
        "record_id",
        "url",
        fault.alias("fault"),
        F.lower(F.hex("expected.digest")).alias("expected_sha256"),
        F.lower(F.hex("found.digest")).alias("found_sha256"),
    )


def build_layout(index: DataFrame, fanout_bits: int = FANOUT_BITS) -> TreeLayout:
    """Assign node ids to the ranges from ``index_archive``, giving each file its own subtree."""
    index = stored(index)
    max_values = index.agg(F.max("ordinal"), F.max("file_no")).first()
    range_levels, file_levels = (
        math.ceil((value or 0).bit_length() / fanout_bits) for value in max_values
    )
    node = F.shiftleft("file_no", range_levels * fanout_bits) + F.col("ordinal")
    return TreeLayout(
        index.withColumn("node", node), range_levels + file_levels, fanout_bits
    )


def build_tree(layout: TreeLayout, archive_dir: str) -> MerkleTree:
    """Build the Merkle tree for one replica, reading each byte once."""

    def hash_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaves = []
            for file_name, file_ranges in groupby(
                batch.to_pylist(), itemgetter("file")
            ):
                with open_file(archive_dir, file_name) as file:
                    file_size = file.seek(0, io.SEEK_END)
                    leaves += [
                        _hash_leaf(file, file_size, entry) for entry in file_ranges
                    ]
            yield pa.RecordBatch.from_pylist(leaves)

    ranges = layout.ranges.select("file", "node", "offset", "length")
    levels = [
        materialize(
            ranges.mapInArrow(hash_ranges, "node long, digest binary, bytes long")
        )
    ]
    child_digests = F.sort_array(F.collect_list(F.struct("node", "digest")))["digest"]
    hash_input = F.aggregate(
        child_digests, F.lit(b"\x01"), lambda acc, digest: F.concat(acc, digest)
    )
    for _ in range(layout.height):
        parents = (
            levels[-1].groupBy(layout.parent()).agg(F.unhex(F.sha2(hash_input, 256)))
        )
        levels.append(materialize(parents.toDF("node", "digest")))
    return MerkleTree(layout, levels)


def find_mismatched_leaves(expected: MerkleTree, actual: MerkleTree) -> DataFrame:
    """Return both versions of each mismatched leaf ``node``. The trees must share a layout."""
    parent = expected.layout.parent()
    mismatches = None
    for level_pair in zip(
        reversed(expected.levels), reversed(actual.levels), strict=True
    ):
        join_sides = []
        for level, alias in zip(level_pair, ("expected", "found"), strict=True):
            nodes = level.select("node", F.struct("*").alias(alias), parent)
            if mismatches is not None:
                mismatched_parents = mismatches.select(F.col("node").alias("parent"))
                nodes = semi_join(
                    nodes, mismatched_parents, broadcast_bytes=BROADCAST_BYTES
                )
            join_sides.append(nodes.drop("parent"))
        level_mismatches = (
            join_sides[0]
            .join(join_sides[1], "node")
            .filter("expected.digest != found.digest")
        )
        mismatches = stored(level_mismatches)
    return mismatches


def _hash_leaf(file: BinaryIO, file_size: int, entry: dict) -> dict:
    start = min(entry["offset"], file_size)
    end = (
        file_size
        if entry["length"] is None
        else min(entry["offset"] + entry["length"], file_size)
    )
    hasher = hashlib.sha256()
    file.seek(start)
    for offset in range(start, end, _READ_BYTES):
        hasher.update(file.read(min(_READ_BYTES, end - offset)))
    return {"node": entry["node"], "digest": hasher.digest(), "bytes": end - start}
