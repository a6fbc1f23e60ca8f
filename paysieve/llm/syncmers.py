"""Document fingerprinting with closed syncmers (Edgar, 2021), using built-in Spark functions.

A k-mer is k consecutive words. It is a closed syncmer if its s-mer (s consecutive words) with the
minimum hash is the first or the last one. Selection depends only on the k-mer, so unlike with
minimizers, a passage yields the same anchors in any context. About 2 in k - s + 1 k-mers are
selected, and any 2k - s - 1 consecutive words contain at least one.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paysieve.llm.arrays import let, window_hash, window_starts
from paysieve.llm.corpus import (
    DOCUMENT_KEY,
    select_comparable_texts,
    stored,
    unwrap_documents,
    wrap_documents,
)

# Thai, Lao, kana and ideographs are written without spaces, so each character counts as a word.
_UNSPACED = r"\x{0E00}-\x{0EFF}\x{2E80}-\x{9FFF}"
WORD = rf"[^\s{_UNSPACED}]+|[{_UNSPACED}]"


@dataclass(frozen=True)
class Syncmers:
    """Anchor selection parameters. Anchors and fingerprints are comparable only if these match."""

    k: int = 6
    s: int = 2

    def __post_init__(self) -> None:
        if not 0 < self.s < self.k:
            raise ValueError(
                "the inner runs must be shorter than the k-mers, and not empty"
            )

    def anchors(self, text: Column) -> Column:
        """Return the ``position`` (word offset) and ``hash`` of each closed syncmer, in order."""

        def build_anchors(word_hashes: Column) -> Column:
            def build_anchor(start: Column) -> Column:
                kmer_hash = window_hash(word_hashes, start, self.k)
                return F.struct(start.alias("position"), kmer_hash.alias("hash"))

            return F.transform(self._starts(word_hashes), build_anchor)

        return let(_word_hashes(text), build_anchors)

    def fingerprint(self, text: Column) -> Column:
        """Return the upper 32 bits of the anchor hashes, sorted and deduplicated.

        A text that is null or too short for an anchor falls back to one hash of all its words.
        """

        def compute_hashes(word_hashes: Column) -> Column:
            def hash_anchors(starts: Column) -> Column:
                anchor_hashes = F.transform(
                    starts,
                    lambda start: _upper_32_bits(
                        window_hash(word_hashes, start, self.k)
                    ),
                )
                fallback = F.array(_upper_32_bits(F.xxhash64(word_hashes)))
                return F.when(F.size(starts) > 0, anchor_hashes).otherwise(fallback)

            return let(self._starts(word_hashes), hash_anchors)

        return F.sort_array(F.array_distinct(let(_word_hashes(text), compute_hashes)))

    def _starts(self, word_hashes: Column) -> Column:
        last_offset = self.k - self.s

        def find_syncmer_starts(smer_hashes: Column) -> Column:
            def is_closed_syncmer(start: Column) -> Column:
                edge_min = F.least(smer_hashes[start], smer_hashes[start + last_offset])
                interior = [
                    smer_hashes[start + offset] for offset in range(1, last_offset)
                ]
                return (
                    edge_min <= F.least(*interior, F.lit(2**63 - 1))
                    if interior
                    else F.lit(True)
                )

            return F.filter(window_starts(word_hashes, self.k), is_closed_syncmer)

        smer_starts = window_starts(word_hashes, self.s)
        return let(
            F.transform(
                smer_starts, lambda start: window_hash(word_hashes, start, self.s)
            ),
            find_syncmer_starts,
        )


def with_fingerprints(docs: DataFrame, syncmers: Syncmers = Syncmers()) -> DataFrame:
    """Add a ``fingerprint`` column, which is equal for texts that differ only in whitespace.

    Null and empty texts get the same fingerprint. Requires no shuffle and does not depend on ids.
    """
    fingerprint = syncmers.fingerprint(F.col("text")).alias("fingerprint")
    return unwrap_documents(
        wrap_documents(docs).select("rest", "text", fingerprint), docs
    )


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints, from 0 to 1."""
    total_size = F.size(left) + F.size(right)
    return let(
        F.size(F.array_intersect(left, right)),
        lambda overlap: overlap / (total_size - overlap),
    )


def serialize_fingerprint(fingerprint: Column) -> Column:
    """Serialize a fingerprint as comma-separated numbers, for stores without an array type."""
    return F.array_join(fingerprint.cast("array<string>"), ",")


def trace_passages(docs: DataFrame, syncmers: Syncmers = Syncmers()) -> DataFrame:
    """Find the first occurrence of each shared passage by matching anchor positions.

    Words ``start`` up to ``end`` of ``doc_id`` equal those from ``source_start`` of the earlier
    ``source_id``. Each anchor is joined only to its first occurrence in the corpus, so a passage in
    n documents costs n matches. Adjacent or overlapping matches with the same offset between the
    two texts are merged into one passage, which may extend up to k - s words beyond its anchors on
    either side.
    """
    anchors = stored(
        select_comparable_texts(docs).select(
            *DOCUMENT_KEY, F.inline(syncmers.anchors(F.col("text")))
        )
    )
    first_occurrence = F.min(F.struct(*DOCUMENT_KEY, "position")).alias("source")
    occurrences = anchors.groupBy("hash").agg(
        first_occurrence, F.max("doc_id").alias("last_id")
    )
    # Materialize so that AQE can split join partitions skewed by a frequent anchor.
    sources = stored(occurrences.filter("source.doc_id < last_id").drop("last_id"))
    matches = (
        anchors.join(sources, "hash")
        .filter("source.doc_id < doc_id")
        .select(
            *DOCUMENT_KEY,
            F.col("source.doc_id").alias("source_id"),
            F.col("source.version").alias("source_version"),
            (F.col("source.position") - F.col("position")).alias("shift"),
            "position",
        )
    )

    alignment_keys = [*DOCUMENT_KEY, "source_id", "source_version", "shift"]
    window = Window.partitionBy(*alignment_keys).orderBy("position")
    has_gap = F.col("position") - F.lag("position").over(window) > syncmers.k
    return (
        matches.withColumn("gap", has_gap)
        .withColumn("passage", F.count_if("gap").over(window))
        .groupBy(*alignment_keys, "passage")
        .agg(
            F.min("position").alias("start"),
            (F.max("position") + syncmers.k).alias("end"),
        )
        .select(
            "doc_id",
            "start",
            "end",
            "source_id",
            F.expr("start + shift AS source_start"),
        )
    )


def _word_hashes(text: Column) -> Column:
    words = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), 0)
    return F.transform(words, lambda word: F.xxhash64(word))


def _upper_32_bits(digest: Column) -> Column:
    return F.shiftright(digest, 32).cast("int")
