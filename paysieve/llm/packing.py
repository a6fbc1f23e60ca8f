"""Pack documents into training sequences using first-fit decreasing bin packing.

A document is split only if it exceeds the sequence length, into full-length pieces and a shorter
remainder (Ding et al., "Fewer truncations improve language modeling", 2024). Pieces are
hash-partitioned into groups of a few thousand, so every group reflects the corpus's length
distribution and fits in a task regardless of input order or skew. Groups are packed independently,
with a single shuffle overall.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial
from pathlib import Path
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from paysieve.llm.batches import (
    binary_array,
    sizes_to_offsets,
    map_text_batches,
    parent_and_local_indices,
    cache_per_worker,
    release_memory,
)
from paysieve.llm.corpus import read_table, select_texts, tokenizer_file
from paysieve.llm.words import TOKEN_ID, WordEncoder, to_bytes_and_offsets, split_words
from paysieve.session import get_shuffle_partitions

TOKENIZER_FILE = "word_bpe_49k.json"
SEQUENCE_TOKENS = 2048
END_ID = 1
GROUP_PIECES = 4096

_PROBE_TEXT = "Two  words\tand 3 more,\non a line. It's said. "


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = SEQUENCE_TOKENS,
    eos_id: int = END_ID,
    group_pieces: int = GROUP_PIECES,
    seed: int = 0,
    payload: Callable[[Column], Column] = lambda ids: ids,
) -> DataFrame:
    """Return one row per document piece, with its position in a sequence of ``capacity`` tokens.

    A document has ``doc_tokens`` tokens, ending with ``eos_id``. Each piece covers ``length`` of
    them from ``start`` and is placed at ``offset`` in ``sequence_id``. ``ids`` holds the token ids
    as little-endian unsigned 32-bit integers, optionally transformed by ``payload`` before the
    shuffle.

    A null or empty text encodes to just ``eos_id``. Duplicate rows and rows without an id are
    packed like any other. Pieces of equal length are placed in document id order.
    """
    texts = select_texts(docs)
    # Estimate the piece count at four bytes per token; it is never below a quarter of the true count.
    pieces_per_doc = F.floor(F.octet_length("text") / (4 * capacity)) + 1
    estimated_pieces = texts.agg(F.sum(pieces_per_doc)).first()[0] or 1
    pieces = tokenize_and_split(texts, tokenizer_path, capacity, eos_id)
    pieces = pieces.withColumn("ids", payload(F.col("ids")))
    n_partitions = min(
        math.ceil(estimated_pieces / group_pieces),
        get_shuffle_partitions(docs.sparkSession),
    )
    return assign_pieces_to_sequences(
        pieces,
        capacity,
        n_partitions * math.ceil(estimated_pieces / group_pieces / n_partitions),
        seed,
    )


def tokenize_and_split(
    texts: DataFrame, tokenizer_path: str, capacity: int, eos_id: int
) -> DataFrame:
    """Tokenize texts and split them into pieces of at most ``capacity`` tokens.

    The tokenizer must drop whitespace so that words can be encoded independently.
    """
    source = Path(tokenizer_path).read_bytes()
    build_encoder = partial(_TextEncoder, shortcuts=_allows_shortcuts(source))
    get_encoder = cache_per_worker(texts.sparkSession, build_encoder, source)
    eos = np.array([eos_id], TOKEN_ID)

    def tokenize_batch(batch: pa.RecordBatch) -> list:
        encoded = get_encoder().encode(batch["text"])
        ids = np.concatenate([part for text_ids in encoded for part in (text_ids, eos)])
        doc_tokens = np.array(list(map(len, encoded))) + 1
        row_indices, piece_indices = parent_and_local_indices(
            -(-doc_tokens // capacity)
        )
        starts = piece_indices * capacity
        lengths = np.minimum(doc_tokens[row_indices] - starts, capacity)
        serialized_ids = binary_array(ids, sizes_to_offsets(lengths))
        return [
            batch["doc_id"].take(row_indices),
            starts,
            lengths,
            serialized_ids,
            doc_tokens[row_indices],
        ]

    schema = "doc_id long, start long, length long, ids binary, doc_tokens long"
    return map_text_batches(texts, tokenize_batch, schema)


def assign_pieces_to_sequences(
    pieces: DataFrame, capacity: int, n_groups: int, seed: int = 0
) -> DataFrame:
    """Add ``sequence_id`` and ``offset``. Groups are assigned by hash to be stable across retries.

    Duplicate rows all hash to the same group, which is then packed one Arrow batch at a time.
    """
    sort_keys = [
        ("length", "descending"),
        *[(name, "ascending") for name in pieces.columns],
    ]

    def pack_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins_used = 0
        for batch in batches:
            batch = batch.sort_by(sort_keys)
            bins, offsets = map(
                np.array, first_fit(batch["length"].to_pylist(), capacity)
            )
            sequence_ids = (bins_used + bins) * n_groups + batch["group"][0].as_py()
            bins_used += bins.max() + 1
            packed_batch = batch.drop_columns("group").append_column(
                "sequence_id", sequence_ids
            )
            yield packed_batch.append_column("offset", offsets)
        release_memory()

    group_id = F.pmod(F.xxhash64(F.lit(seed), *pieces.columns), n_groups)
    schema = StructType(
        [*pieces.schema, *StructType.fromDDL("sequence_id long, offset long")]
    )
    # Distribute groups round-robin; hashing would give some partitions several and others none.
    n_partitions = min(n_groups, get_shuffle_partitions(pieces.sparkSession))
    partitioned = pieces.withColumn("group", group_id.cast("int")).repartitionById(
        n_partitions, "group"
    )
    return partitioned.groupBy("group").applyInArrow(pack_group, schema)


def first_fit(lengths: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """Assign each item in order to the first bin it fits in, and return the bins and offsets.

    A tournament tree finds each bin in logarithmic time: leaves hold each bin's free space, and
    each parent holds the maximum of its children.
    """
    n_leaves = 1 << len(lengths).bit_length()
    free_space = [capacity] * (2 * n_leaves)
    bins, offsets = [], []
    for length in lengths:
        node = 1
        while node < n_leaves:
            node = 2 * node + (free_space[2 * node] < length)
        bins.append(node - n_leaves)
        offsets.append(capacity - free_space[node])
        free_space[node] -= length
        while node := node // 2:
            free_space[node] = max(free_space[2 * node], free_space[2 * node + 1])
    return bins, offsets


def assemble_sequences(
    packed_pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, pad_id: int = 0
) -> DataFrame:
    """Return each sequence's ``ids``, padded to ``capacity``, and ``offsets`` for attention masks."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, token_ids: F.concat(acc, token_ids)
    )
    padding = F.lit(np.array(pad_id, TOKEN_ID).tobytes())
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(pieces, F.sum("length").alias("n_tokens"))
        .select(
            "sequence_id",
            "n_tokens",
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
            F.rpad(ids, capacity * TOKEN_ID.itemsize, padding).alias("ids"),
        )
    )


def packing_layout(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's sequence and offset, with a checksum instead of its token ids."""
    tokenizer_path = tokenizer_file(TOKENIZER_FILE, tokenizer_dir)
    packed_pieces = pack_documents(
        read_table(spark, data_dir), tokenizer_path, payload=F.crc32
    )
    return packed_pieces.withColumnRenamed("ids", "ids_crc32")


def _allows_shortcuts(source: bytes) -> bool:
    """Return whether ``_TextEncoder`` matches the tokenizer on a probe text with shortcuts enabled.

    Raises ValueError if it matches neither with nor without them.
    """
    tokenizer = Tokenizer.from_buffer(source)
    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    probe = " ".join([_PROBE_TEXT, *added_tokens, *map(str.capitalize, added_tokens)])
    expected_ids = tokenizer.encode(probe, add_special_tokens=False).ids
    for shortcuts in (True, False):
        if (
            _TextEncoder(source, shortcuts).encode(pa.array([probe]))[0].tolist()
            == expected_ids
        ):
            return shortcuts
    raise ValueError("the tokenizer encodes white space; use one that drops it")


class _TextEncoder:
    """Encode texts, tokenizing each distinct word only once since that dominates the cost.

    With ``shortcuts``, capitalisation and trailing punctuation variants map to the same word, and
    lowercase ASCII words bypass the tokenizer's normaliser.
    """

    def __init__(self, source: bytes, shortcuts: bool) -> None:
        tokenizer = Tokenizer.from_buffer(source)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        # Disable the model's word cache: ours makes it redundant, and it outlives the tokenizer.
        if hasattr(tokenizer.model, "_resize_cache"):
            tokenizer.model._resize_cache(0)
        self._split = _split_normalized_words if shortcuts else split_words
        self._words = WordEncoder(partial(_encode_words, tokenizer, shortcuts))

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        return self._words.encode(*self._split(texts))


def _encode_words(
    tokenizer: Tokenizer, shortcuts: bool, words: list[bytes]
) -> tuple[list[int], np.ndarray]:
    tokenize_word = tokenizer.model.tokenize
    ids = []
    end_offsets = []
    for word in words:
        if shortcuts and word.isalpha() and word.islower():
            ids += [token.id for token in tokenize_word(word.decode())]
        else:
            ids += tokenizer.encode(
                word.decode(errors="replace"), add_special_tokens=False
            ).ids
        end_offsets.append(len(ids))
    return ids, np.diff(end_offsets, prepend=0)


def _split_normalized_words(texts: pa.Array) -> tuple[pa.BinaryArray, np.ndarray]:
    """Split like ``split_words``, but turn "Word," into "word" and "," (ASCII letters only)."""
    words, text_offsets = split_words(texts)
    data, word_offsets = to_bytes_and_offsets(words)
    has_multiple_bytes = np.diff(word_offsets) > 1
    first_pos = word_offsets[:-1][has_multiple_bytes]
    last_pos = word_offsets[1:][has_multiple_bytes] - 1

    def is_in(characters: str, positions: np.ndarray) -> np.ndarray:
        return np.isin(np.arange(256), list(characters.encode())).take(
            data.take(positions)
        )

    normalized = data.copy()
    normalized[
        first_pos[
            is_in(ascii_uppercase, first_pos) & is_in(ascii_lowercase, first_pos + 1)
        ]
    ] |= 0x20
    punctuation_pos = last_pos[
        is_in(".,", last_pos) & is_in(ascii_lowercase, last_pos - 1)
    ]
    split_offsets = np.insert(
        word_offsets, np.searchsorted(word_offsets, punctuation_pos), punctuation_pos
    )
    return binary_array(normalized, split_offsets), np.searchsorted(
        split_offsets, word_offsets[text_offsets]
    )
