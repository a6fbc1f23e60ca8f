"""Deduplicate runs of lines using a suffix array over sequences of line ids.

Removing every duplicate line would also strip each "}" and "Yes." from original texts. Such
boilerplate is removed only within a longer repeated run. All other repeats are removed regardless
of length.

A unique line cannot be part of a repeat, so only the segments between unique lines are indexed,
each distinct segment once. Duplicates and boilerplate therefore do not grow the suffix array.
"""

import re
from itertools import accumulate, chain

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.llm.batches import (
    annotate_documents,
    map_text_batches,
    parent_and_local_indices,
)
from paysieve.llm.corpus import (
    DOCUMENT_KEY,
    select_comparable_texts,
    read_table,
    stored,
)
from paysieve.llm.suffix_array import longest_earlier_matches, suffix_array
from paysieve.llm.words import as_strings
from paysieve.session import materialize

MIN_LINES = 1
MIN_CHARS = 1
BOILERPLATE_CHARS = 10

_LINE_KEY = [*DOCUMENT_KEY, "line"]
# Chinese and Japanese have no spaces between words, so each character counts as one word.
_WORD = re.compile(r"[\u3040-\u30ff\u3400-\u9fff]|\w+")


def remove_repeated_lines(
    docs: DataFrame, min_lines: int = MIN_LINES, min_chars: int = MIN_CHARS
) -> DataFrame:
    """Remove runs of lines that also start at an earlier position, in any document in ``docs``.

    A run must have at least ``min_lines`` lines and ``min_chars`` characters, and must not be short
    boilerplate (at most one word and ``BOILERPLATE_CHARS`` characters). Lines are compared and
    measured with surrounding whitespace stripped. Blank lines neither count towards nor interrupt
    a run, and are kept or removed with the preceding line. Adds ``n_removed_lines`` and
    ``n_removed_runs``, which counts maximal runs.

    No rows are dropped; a fully duplicated text becomes empty. Null texts and rows without an id
    are unchanged.
    """

    def deduplicate_batch(batch: pa.RecordBatch) -> list:
        results = [
            _remove_runs(text, runs, min_lines, min_chars) if runs else (text, 0, 0)
            for text, runs in zip(
                as_strings(batch["text"]), batch["runs"].to_pylist(), strict=True
            )
        ]
        return list(map(list, zip(*results, strict=True)))

    sorted_runs = F.sort_array(F.collect_list(F.array("line", "length"))).alias("runs")
    runs_by_doc = find_repeated_runs(docs).groupBy(*DOCUMENT_KEY).agg(sorted_runs)
    return annotate_documents(
        docs,
        deduplicate_batch,
        "text string, n_removed_lines long, n_removed_runs long",
        runs_by_doc,
    )


def find_repeated_runs(docs: DataFrame) -> DataFrame:
    """Return runs (start ``line``, ``length``) that also start earlier, including all maximal ones."""
    segments = stored(_find_duplicate_segments(docs))
    distinct_segments = stored(
        segments.groupBy("symbols")
        .agg(F.min(F.struct(*_LINE_KEY)).alias("first"))
        .select(F.monotonically_increasing_id().alias("sequence"), "symbols", "first.*")
    )
    duplicates = segments.select(*_LINE_KEY, F.size("symbols").alias("length"))
    duplicates = duplicates.join(distinct_segments, _LINE_KEY, "left_anti")

    origin = F.struct(*DOCUMENT_KEY, (F.col("line") + F.col("start")).alias("line"))
    matches = longest_earlier_matches(
        suffix_array(distinct_segments).withColumn("origin", origin)
    )
    return duplicates.unionByName(matches.select("origin.*", "length"))


def line_deduplication(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with repeated line runs removed, plus the removal counts."""
    return remove_repeated_lines(read_table(spark, data_dir).select("doc_id", "text"))


def _find_duplicate_segments(docs: DataFrame) -> DataFrame:
    """Return the position and line ids of each maximal segment of non-unique lines."""

    def hash_lines(batch: pa.RecordBatch) -> list:
        texts = as_strings(batch["text"])
        lines = [list(filter(None, map(str.strip, text.split("\n")))) for text in texts]
        row_indices, line_numbers = parent_and_local_indices(list(map(len, lines)))
        digests = [
            xxhash.xxh3_128_digest(line.encode()) for line in chain.from_iterable(lines)
        ]
        return [
            *[batch[name].take(row_indices) for name in DOCUMENT_KEY],
            line_numbers,
            digests,
        ]

    schema = "doc_id long, version int, line int, digest binary"
    hashed_lines = stored(
        map_text_batches(select_comparable_texts(docs), hash_lines, schema)
    )
    duplicate_digests = hashed_lines.groupBy("digest").count().filter("count > 1")
    # Materialize to keep the ids stable. This also lets AQE split a join skewed by a frequent line.
    line_ids = materialize(
        duplicate_digests.select("digest", F.monotonically_increasing_id().alias("id"))
    )

    sorted_lines = F.sort_array(F.collect_set(F.struct("line", "id")))
    return (
        hashed_lines.join(line_ids, "digest")
        .groupBy(*DOCUMENT_KEY)
        .agg(sorted_lines.alias("lines"))
        .select(*DOCUMENT_KEY, F.posexplode("lines").alias("number", "shared"))
        .select(
            *DOCUMENT_KEY,
            "shared.*",
            (F.col("shared.line") - F.col("number")).alias("lines_skipped")
        )
        .groupBy(*DOCUMENT_KEY, "lines_skipped")
        .agg(F.min("line").alias("line"), sorted_lines["id"].alias("symbols"))
        .drop("lines_skipped")
    )


def _remove_runs(
    text: str, runs: list[list[int]], min_lines: int, min_chars: int
) -> tuple[str, int, int]:
    lines = text.split("\n")
    line_lengths = [len(line.strip()) for line in lines]
    nonblank_indices = [
        *(index for index, size in enumerate(line_lengths) if size),
        len(lines),
    ]
    char_offsets = [0, *accumulate(filter(None, line_lengths))]

    output_lines = lines[: nonblank_indices[0]]
    prev_end = 0
    n_lines = 0
    n_runs = 0
    for start, length in runs:
        end = start + length
        n_chars = char_offsets[end] - char_offsets[start]
        is_boilerplate = (
            n_chars <= BOILERPLATE_CHARS
            and _count_words(lines[nonblank_indices[start] : nonblank_indices[end]])
            <= 1
        )
        if (
            length >= min_lines
            and n_chars >= min_chars
            and not is_boilerplate
            and end > prev_end
        ):
            output_lines += lines[nonblank_indices[prev_end] : nonblank_indices[start]]
            n_lines = n_lines + end - max(start, prev_end)
            n_runs = n_runs + 1
            prev_end = end
    return (
        "\n".join(output_lines + lines[nonblank_indices[prev_end] :]),
        n_lines,
        n_runs,
    )


def _count_words(lines: list[str]) -> int:
    return sum(len(_WORD.findall(line)) for line in lines)
