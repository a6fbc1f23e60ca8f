"""Cluster near-duplicate documents using MinHash LSH buckets and star graphs of candidate edges.

Documents with identical shingle sets are reduced to one representative, and the representatives
are hashed into LSH buckets. Each member is compared only with the bucket's lowest-id document, its
centre, so a bucket of n members costs n - 1 full-set comparisons.

A single star would miss two members that are similar to each other but not to the centre. Buckets
that still span several components therefore get additional stars, centred outside the largest
component, until every pair is connected or ruled out. Two exact bounds prune nearly all of those
pairs without a full comparison. The first uses the shingles a document shares with any other
component, which eliminates buckets caused by a common passage. The second uses parity bits of
those shingles.

Both sides of every join on a bucket, centre, shingle or component are materialized first, which
adaptive query execution (AQE) requires to split skewed join keys.
"""

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.llm.batches import sizes_to_offsets, list_array, map_text_batches
from paysieve.llm.corpus import (
    BROADCAST_BYTES,
    DOCUMENT_KEY,
    read_table,
    stored,
    select_texts,
    unwrap_documents,
    wrap_documents,
)
from paysieve.llm.minhash import MinHash
from paysieve.operators.components import connected_components
from paysieve.operators.joins import prefilter_by_keys
from paysieve.session import materialize

MIN_SIMILARITY_PERCENT = 75

# Growth factor for the number of centres sampled on each pass over the unresolved buckets.
_STAR_GROWTH = 64
_PARITY_WORDS = 16


def group_near_duplicates(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    min_percent: int = MIN_SIMILARITY_PERCENT,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    Documents are linked if their shingle sets have a Jaccard similarity of at least ``min_percent``.
    ``component_id`` is the lowest id in the connected component, and that document is kept. Null
    texts and texts with no words are never linked. Rows without an id are also unlinked, and are
    kept with a null component. Different texts that share an id are clustered independently.
    """
    return _cluster_documents(docs, minhash, min_percent).drop("version")


def drop_near_duplicates(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    min_percent: int = MIN_SIMILARITY_PERCENT,
) -> DataFrame:
    """Drop near duplicates and deduplicate by id and text, leaving the retained rows unchanged."""
    duplicate_keys = stored(
        _cluster_documents(docs, minhash, min_percent)
        .filter("NOT kept")
        .select(*DOCUMENT_KEY)
    )
    deduplicated = (
        _with_version_digest(wrap_documents(docs))
        .dropDuplicates(DOCUMENT_KEY)
        .join(duplicate_keys, DOCUMENT_KEY, "left_anti")
    )
    return unwrap_documents(deduplicated.select("rest", "text"), docs)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether the document is kept."""
    return group_near_duplicates(read_table(spark, data_dir))


def _cluster_documents(
    docs: DataFrame, minhash: MinHash, min_percent: int
) -> DataFrame:
    signatures = stored(
        _compute_signatures(_with_version_digest(select_texts(docs)), minhash)
    )
    eligible = signatures.filter("doc_id IS NOT NULL AND n_shingles > 0")
    representatives = materialize(
        eligible.groupBy("digest").agg(_representative_node().alias("centre"))
    )
    duplicate_edges = (
        eligible.join(representatives, "digest")
        .select("centre", "node")
        .filter("centre != node")
    )

    distinct_signatures = eligible.join(
        representatives.select(F.col("centre").alias("node")), "node", "left_semi"
    )
    members = _find_candidate_buckets(distinct_signatures)
    candidates = materialize(
        signatures.join(members, "node", "left_semi").select(*DOCUMENT_KEY, "node")
    )
    shingle_sets = _shingle_sets(docs, candidates, minhash)
    components = _build_components(members, duplicate_edges, shingle_sets, min_percent)

    labelled = materialize(
        _with_component(signatures.drop("digest", "buckets"), components)
    )
    component_ids = materialize(
        labelled.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    )
    is_kept = F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")
    return labelled.join(component_ids, "component").select(
        *DOCUMENT_KEY, "n_shingles", "component_id", is_kept
    )


def _with_version_digest(texts: DataFrame) -> DataFrame:
    """Add ``version`` for ``DOCUMENT_KEY``, using 128 bits because rows are dropped by this key."""
    digest = F.sha2(F.coalesce("text", F.lit("")), 256)
    return texts.withColumn("version", F.unhex(F.substring(digest, 1, 32)))


def _representative_node() -> Column:
    return F.min_by("node", "doc_id")


def _compute_signatures(texts: DataFrame, minhash: MinHash) -> DataFrame:
    """Compute each row's ``node`` id, shingle set size and ``digest``, and LSH ``buckets``."""

    def hash_batch(batch: pa.RecordBatch) -> list:
        shingle_sets = minhash.shingle_sets(batch["text"])
        offsets = np.arange(len(shingle_sets) + 1) * minhash.bands
        buckets = list_array(minhash.buckets(shingle_sets).ravel(), offsets)
        digests = list(map(xxhash.xxh3_128_digest, shingle_sets))
        return [
            *batch.select(DOCUMENT_KEY).columns,
            list(map(len, shingle_sets)),
            digests,
            buckets,
        ]

    schema = "doc_id long, version binary, n_shingles long, digest binary, buckets array<long>"
    return map_text_batches(texts, hash_batch, schema).withColumn(
        "node", F.monotonically_increasing_id()
    )


def _find_candidate_buckets(signatures: DataFrame) -> DataFrame:
    """Return each ``node`` of each multi-member ``bucket``; ``centre`` has its lowest ``doc_id``."""
    entries = signatures.select("node", "doc_id", F.explode("buckets").alias("bucket"))
    bucket_stats = entries.groupBy("bucket").agg(
        _representative_node().alias("centre"), F.count("*").alias("size")
    )
    centres = materialize(bucket_stats.filter("size > 1").drop("size"))
    return stored(entries.drop("doc_id").join(centres, "bucket"))


def _shingle_sets(
    docs: DataFrame, candidates: DataFrame, minhash: MinHash
) -> DataFrame:
    """Compute ``shingles`` for candidate nodes only, as all sets would be larger than the texts."""

    def shingle_batch(batch: pa.RecordBatch) -> list:
        shingle_sets = minhash.shingle_sets(batch["text"])
        offsets = sizes_to_offsets(list(map(len, shingle_sets)))
        return [
            batch["node"],
            list_array(np.concatenate(shingle_sets).view(np.int64), offsets),
        ]

    prefiltered = prefilter_by_keys(
        _with_version_digest(select_texts(docs)),
        candidates.select(*DOCUMENT_KEY),
        BROADCAST_BYTES,
    )
    texts = (
        prefiltered.dropDuplicates(DOCUMENT_KEY)
        .join(candidates, DOCUMENT_KEY)
        .select("node", "text")
    )
    return stored(
        map_text_batches(texts, shingle_batch, "node long, shingles array<long>")
    )


def _build_components(
    members: DataFrame,
    duplicate_edges: DataFrame,
    shingle_sets: DataFrame,
    min_percent: int,
) -> DataFrame:
    """Return the connected ``component`` of every linked ``node``."""
    edges = _verify_pairs(members.filter("centre != node"), shingle_sets, min_percent)
    components = connected_components(edges.union(duplicate_edges))

    unresolved = _unresolved_bucket_members(members.drop("centre"), components)
    profiles = stored(_profiles(unresolved, shingle_sets, min_percent))
    remaining = unresolved.join(profiles, "node", "left_semi")
    target_centres = 1
    while not (
        unresolved := _unresolved_bucket_members(remaining, components)
    ).isEmpty():
        target_centres *= _STAR_GROWTH
        sample_score = F.pmod(F.xxhash64("node"), 2**32) / 2**32
        is_outside_largest = F.col("component") != F.col("largest")
        is_centre = is_outside_largest & (
            sample_score * F.col("outsiders") < target_centres
        )
        pairs = stored(
            _star_edges(
                unresolved.withColumn("is_centre", is_centre), profiles, min_percent
            )
        )
        endpoints = pairs.select(F.explode(F.array("centre", "node")).alias("node"))
        edges = _verify_pairs(
            pairs,
            prefilter_by_keys(shingle_sets, endpoints, BROADCAST_BYTES),
            min_percent,
        )
        components = connected_components(components.union(edges))
        remaining = unresolved.filter(~is_centre)
        if remaining.filter(is_outside_largest).isEmpty():
            break
    return components


def _verify_pairs(
    pairs: DataFrame, shingle_sets: DataFrame, min_percent: int
) -> DataFrame:
    """Return distinct (``centre``, ``node``) pairs with exact similarity of ``min_percent`` or more."""
    paired_sets = (
        pairs.select("centre", "node")
        .distinct()
        .join(shingle_sets.toDF("centre", "own"), "centre")
        .join(shingle_sets, "node")
    )
    overlap = F.size(F.array_intersect("own", "shingles")).cast("long")
    total_size = F.size("own").cast("long") + F.size("shingles")
    return paired_sets.filter(
        (100 + min_percent) * overlap >= min_percent * total_size
    ).select("centre", "node")


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = df.join(components, "node", "left")
    return joined.withColumn("component", F.coalesce("component", "node"))


def _unresolved_bucket_members(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return the members of buckets that span multiple components.

    ``largest`` is the bucket's largest component, and ``outsiders`` counts the members outside it.
    """
    labelled = materialize(
        _with_component(members.select("bucket", "node"), components)
    )
    unresolved_buckets = (
        labelled.groupBy("bucket", "component")
        .count()
        .groupBy("bucket")
        .agg(
            F.max_by("component", "count").alias("largest"),
            (F.sum("count") - F.max("count")).alias("outsiders"),
        )
        .filter("outsiders > 0")
    )
    return stored(labelled.join(materialize(unresolved_buckets), "bucket"))


def _profiles(
    unresolved: DataFrame, shingle_sets: DataFrame, min_percent: int
) -> DataFrame:
    """Profile the nodes that share enough shingles with other components to be linked to one.

    A profile holds the set ``size``, the count of ``shared`` shingles, and their ``parity`` bitmap:
    one bit for each of 1024 hash bins, set if the bin holds an odd number of shared shingles.
    """
    nodes = unresolved.select("node", "component").distinct().join(shingle_sets, "node")
    shingles = nodes.select(
        "node",
        "component",
        F.size("shingles").alias("size"),
        F.explode("shingles").alias("shingle"),
    )
    spans_components = (F.min("component") != F.max("component")).alias("spread")
    shared_shingles = materialize(
        shingles.groupBy("shingle")
        .agg(spans_components)
        .filter("spread")
        .drop("spread")
    )

    word_index = F.pmod(F.shiftright("shingle", 6), _PARITY_WORDS)
    bit_mask = F.expr("shiftleft(1L, int(shingle & 63))")
    parity = [
        F.bit_xor(F.when(word_index == i, bit_mask).otherwise(0))
        for i in range(_PARITY_WORDS)
    ]
    return (
        shingles.join(shared_shingles, "shingle", "left_semi")
        .groupBy("node", F.col("size").cast("long").alias("size"))
        .agg(F.count("*").alias("shared"), F.array(*parity).alias("parity"))
        .filter(100 * F.col("shared") >= min_percent * F.col("size"))
    )


def _star_edges(members: DataFrame, profiles: DataFrame, min_percent: int) -> DataFrame:
    """Return candidate edges from each centre to members of other components, pruned by profile.

    Shingles confined to one component cannot be in both sets. Among the shared shingles, each
    mismatched parity bit implies at least one difference (Sandes et al., "Bitmap filter", 2020).
    """
    profiled_members = materialize(members.join(profiles, "node"))
    centres = profiled_members.filter("is_centre").select(
        "bucket", F.struct("*").alias("centre")
    )

    hamming_distance = sum(
        F.bit_count(F.col("parity")[i].bitwiseXOR(F.col("centre.parity")[i]))
        for i in range(_PARITY_WORDS)
    )
    min_symmetric_diff = F.greatest(
        hamming_distance, F.abs(F.col("shared") - F.col("centre.shared"))
    )
    twice_max_overlap = F.col("shared") + F.col("centre.shared") - min_symmetric_diff
    total_size = F.col("size") + F.col("centre.size")
    return (
        profiled_members.join(centres, "bucket")
        .filter(
            "component != centre.component AND (NOT is_centre OR centre.node < node)"
        )
        .filter((100 + min_percent) * twice_max_overlap >= 2 * min_percent * total_size)
        .select(F.col("centre.node").alias("centre"), "node")
    )
