"""Passage deduplication using sliding windows of sentences, as in C4 (Raffel et al., 2020).

Spans are hashed and grouped by hash across the corpus, and the sentences of all but the first
occurrence are removed. Only first occurrences are regrouped by document; any other span is inferred
to be a duplicate. Even a passage found in a third of all documents is therefore reduced to one row
per task by partial aggregation before the shuffle, and no join key is skewed.
"""

from bisect import bisect_left, bisect_right
from dataclasses import dataclass
from itertools import accumulate, chain, compress

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.llm.batches import (
    annotate_documents,
    map_text_batches,
    parent_and_local_indices,
)
from paysieve.llm.corpus import DOCUMENT_KEY, select_comparable_texts, read_table
from paysieve.llm.words import as_strings, split_sentences


@dataclass(frozen=True)
class PassageCriteria:
    """Length thresholds for treating consecutive sentences as a passage.

    A passage needs at least ``sentences`` sentences and ``min_chars`` characters, which excludes
    short common phrases, or at least ``sure_chars`` characters regardless of sentence count.
    Consecutive whitespace counts as one space.
    """

    sentences: int = 3
    min_chars: int = 100
    sure_chars: int = 130

    def __post_init__(self) -> None:
        if min(self.sentences, self.min_chars, self.sure_chars) < 1:
            raise ValueError("a passage cannot be empty")

    def spans(self, sentence_lengths: list[int]) -> list[tuple[int, int]]:
        """Return the shortest passage starting at each sentence and the shortest ending at each.

        Together these cover every longer passage, independently of its surrounding text.
        """
        offsets = [0, *accumulate(sentence_lengths)]
        spans = set()
        for i, offset in enumerate(offsets):
            end = max(i + self.sentences, bisect_left(offsets, offset + self.min_chars))
            end = min(end, bisect_left(offsets, offset + self.sure_chars))
            if end < len(offsets):
                spans.add((i, end))
            start = min(
                i - self.sentences, bisect_right(offsets, offset - self.min_chars) - 1
            )
            start = max(start, bisect_right(offsets, offset - self.sure_chars) - 1)
            if start >= 0:
                spans.add((start, i))
        return sorted(spans)


def remove_repeated_passages(
    docs: DataFrame, passage: PassageCriteria = PassageCriteria()
) -> DataFrame:
    """Deduplicate passages within and across documents, keeping the first occurrence.

    Adds ``n_removed_sentences`` and ``n_removed_chars``. No rows are dropped; a fully duplicated
    text becomes empty. Null texts, texts shorter than a passage and rows with no id are unchanged.
    """

    def hash_spans(batch: pa.RecordBatch) -> list:
        hashes = [_span_hashes(text, passage) for text in as_strings(batch["text"])]
        counts = np.array(list(map(len, hashes)))
        rows, span_indices = parent_and_local_indices(counts)
        hash_halves = np.frombuffer(
            b"".join(chain.from_iterable(hashes)), np.int64
        ).reshape(-1, 2)
        return [
            *hash_halves.T,
            *[batch[name].take(rows) for name in DOCUMENT_KEY],
            span_indices,
            counts[rows],
        ]

    def deduplicate_batch(batch: pa.RecordBatch) -> list:
        columns = [batch[name].to_pylist() for name in ("doc_id", "repeats")]
        rows = zip(as_strings(batch["text"]), *columns, strict=True)
        results = [
            (
                (text, 0, 0)
                if not text or doc_id is None or duplicates == []
                else _remove_spans(text, duplicates, passage)
            )
            for text, doc_id, duplicates in rows
        ]
        return list(map(list, zip(*results, strict=True)))

    hash_schema = "high long, low long, doc_id long, version int, span int, n_spans int"
    duplicates = F.array_except(
        F.sequence(F.lit(0), F.max("n_spans") - 1), F.collect_list("span")
    )
    duplicates_by_doc = (
        map_text_batches(select_comparable_texts(docs), hash_spans, hash_schema)
        .groupBy("high", "low")
        .agg(F.min(F.struct(*DOCUMENT_KEY, "span", "n_spans")).alias("first"))
        .select("first.*")
        .groupBy(*DOCUMENT_KEY)
        .agg(duplicates.alias("repeats"))
    )
    output_schema = "text string, n_removed_sentences long, n_removed_chars long"
    return annotate_documents(docs, deduplicate_batch, output_schema, duplicates_by_doc)


def passage_deduplication(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's deduplicated text and counts of removed sentences and characters."""
    return remove_repeated_passages(
        read_table(spark, data_dir).select("doc_id", "text")
    )


def _normalize_sentences(sentences: list[str]) -> list[str]:
    return [" ".join(sentence.split()) for sentence in sentences]


def _span_hashes(text: str, passage: PassageCriteria) -> list[bytes]:
    """Return a 128-bit hash per span. 64-bit hashes would collide at web-crawl scale."""
    sentences = _normalize_sentences(split_sentences(text.lstrip()))
    return [
        xxhash.xxh3_128_digest("\n".join(sentences[start:end]).encode())
        for start, end in passage.spans(list(map(len, sentences)))
    ]


def _remove_spans(
    text: str, span_indices: list[int] | None, passage: PassageCriteria
) -> tuple[str, int, int]:
    """Remove the spans at ``span_indices`` (all if None) without merging the surrounding lines."""
    body = text.lstrip()
    sentences = split_sentences(body)
    spans = passage.spans(list(map(len, _normalize_sentences(sentences))))
    removed = [False] * len(sentences)
    for start, end in (
        spans if span_indices is None else map(spans.__getitem__, span_indices)
    ):
        removed[start:end] = [True] * (end - start)

    retained = []
    for sentence, is_removed in zip(sentences, removed, strict=True):
        if not is_removed:
            retained.append(sentence)
        elif retained and "\n" in sentence and "\n" not in retained[-1]:
            retained[-1] = retained[-1].rstrip() + sentence[len(sentence.rstrip()) :]
    indent = text[: len(text) - len(body)]
    return (
        indent + "".join(retained),
        sum(removed),
        sum(map(len, compress(sentences, removed))),
    )
