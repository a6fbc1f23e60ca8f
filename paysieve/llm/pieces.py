"""SentencePiece encoding and decoding, with offset mapping from pieces to the original text.

Offsets allow text-level labels, such as PII spans or a loss mask, to be aligned with tokens. This
module normalises each text and records the source offset of every byte. The sentencepiece library
only merges the normalised words into pieces, whose boundaries are then mapped to source offsets.

Token ids are packed into one binary value per text as little-endian unsigned 32-bit integers, the
format that training data loaders memory-map. Neither encoding nor decoding requires a shuffle.
"""

from collections.abc import Iterable
from functools import partial
from io import BytesIO
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from paysieve.llm.batches import (
    binary_array,
    sizes_to_offsets,
    list_array,
    map_text_batches,
    cache_per_worker,
)
from paysieve.llm.corpus import read_table, select_texts, tokenizer_file
from paysieve.llm.normalizer import SPACE_SYMBOL, Normalizer
from paysieve.llm.words import TOKEN_ID, WordEncoder, as_bytes, to_bytes_and_offsets

MODEL_FILE = "piece_bpe_32k.model"

# Protobuf field numbers in the model file: the trainer and normalizer specs, then their fields.
_TRAINER, _NORMALIZER = 2, 3
_SPACE_AS_SUFFIX = 24
_USER_SYMBOLS = 31
_BYTE_FALLBACK = 35
_CHARACTER_MAP = 2
_ADD_PREFIX = 3
_SQUEEZE_SPACES = 4
_ESCAPE_SPACES = 5
# Appending this to a model clears _CHARACTER_MAP and disables _ADD_PREFIX and _SQUEEZE_SPACES.
_WITHOUT_NORMALIZATION = b"\x1a\x06\x12\x00\x18\x00\x20\x00"


def encode_pieces(
    docs: DataFrame, model_path: str, with_decoded: bool = False
) -> DataFrame:
    """Return each row's ``doc_id``, token ``ids`` (including BOS and EOS) and their byte spans.

    Piece i covers bytes ``starts[i]`` up to ``ends[i]`` of the text. Pieces with no source bytes
    have empty spans: BOS, EOS, an added space, and all but the last piece of a split character. A
    null or empty text yields only BOS and EOS. Invalid UTF-8 is first replaced with U+FFFD.
    ``with_decoded`` adds a ``decoded`` column for auditing round-trip loss in the same pass.
    """
    model_proto = Path(model_path).read_bytes()
    _validate_model(model_proto)
    get_model = cache_per_worker(docs.sparkSession, PieceModel, model_proto)

    def encode_batch(batch: pa.RecordBatch) -> list:
        ids, starts, ends = zip(*get_model().encode(as_bytes(batch["text"])))
        offsets = sizes_to_offsets(list(map(len, ids)))
        columns = [batch["doc_id"], binary_array(np.concatenate(ids), offsets)]
        columns += [
            list_array(np.concatenate(positions), offsets)
            for positions in (starts, ends)
        ]
        return (
            [*columns, list(map(get_model().decode, ids))] if with_decoded else columns
        )

    schema = "doc_id long, ids binary, starts array<int>, ends array<int>"
    texts = select_texts(docs).withColumn("text", F.make_valid_utf8("text"))
    return map_text_batches(
        texts, encode_batch, f"{schema}, decoded string" if with_decoded else schema
    )


def decode_pieces(encoded: DataFrame, model_path: str) -> DataFrame:
    """Return each row's ``doc_id`` and decoded ``text``. Null ``ids`` decode to an empty string."""
    get_model = cache_per_worker(
        encoded.sparkSession, PieceModel, Path(model_path).read_bytes()
    )

    def decode_batch(batch: pa.RecordBatch) -> list:
        packed = batch["ids"].fill_null(b"").to_pylist()
        return [
            batch["doc_id"],
            [get_model().decode(np.frombuffer(ids, TOKEN_ID)) for ids in packed],
        ]

    return map_text_batches(
        encoded.select("doc_id", "ids"), decode_batch, "doc_id long, text string", "ids"
    )


def piece_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, returning digests for comparing runs or tools."""
    model_path = tokenizer_file(MODEL_FILE, tokenizer_dir)
    return encode_pieces(
        read_table(spark, data_dir), model_path, with_decoded=True
    ).select(
        "doc_id",
        F.size("starts").cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        (F.element_at("ends", -2) - F.col("starts")[1])
        .cast("long")
        .alias("aligned_bytes"),
        F.xxhash64("starts", "ends").alias("spans_hash"),
    )


class PieceModel:
    """Worker-side wrapper around a SentencePiece model."""

    def __init__(self, source: bytes) -> None:
        normalizer_spec = _parse_protobuf_fields(
            _parse_protobuf_fields(source).get(_NORMALIZER, b"")
        )
        self._normalizer = Normalizer(
            normalizer_spec.get(_CHARACTER_MAP, b""),
            add_prefix=normalizer_spec.get(_ADD_PREFIX, True),
            squeeze_spaces=normalizer_spec.get(_SQUEEZE_SPACES, True),
        )
        self._library = SentencePieceProcessor(model_proto=source)
        merger = SentencePieceProcessor(model_proto=source + _WITHOUT_NORMALIZATION)
        self._words = WordEncoder(partial(_merge_words, merger))
        self._marks = np.array([merger.bos_id(), merger.eos_id()], TOKEN_ID)

        vocab_ids = list(range(merger.vocab_size()))
        pieces = [
            piece.replace(SPACE_SYMBOL, " ") for piece in merger.id_to_piece(vocab_ids)
        ]
        self._widths = np.where(
            merger.is_byte(vocab_ids), 1, [len(p.encode()) for p in pieces]
        )
        self._pieces_span_words = any(" " in piece.lstrip(" ") for piece in pieces)

    def encode(
        self, texts: list[bytes]
    ) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Return the token ids, start offsets and end offsets for each text."""
        normalized, source_offsets = zip(*map(self._normalizer.normalize, texts))
        ids = self._words.encode(*self._split(pa.array(normalized, pa.binary())))
        return list(map(self._projected, ids, source_offsets, map(len, texts)))

    def decode(self, ids: np.ndarray) -> str:
        return self._library.decode(ids.tolist()) if len(ids) else ""

    def _split(self, normalized: pa.BinaryArray) -> tuple[pa.BinaryArray, np.ndarray]:
        """Split before each run of spaces, unless a vocabulary piece crosses a word boundary."""
        data, text_offsets = to_bytes_and_offsets(normalized)
        is_boundary = np.zeros(len(data) + 1, bool)
        if not self._pieces_span_words:
            is_space = data == ord(" ")
            is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        return binary_array(data, word_offsets), np.searchsorted(
            word_offsets, text_offsets
        )

    def _projected(
        self, ids: np.ndarray, source_offsets: np.ndarray, text_length: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        piece_offsets = source_offsets[sizes_to_offsets(self._widths.take(ids))]
        return (
            np.concatenate([self._marks[:1], ids, self._marks[1:]]),
            np.concatenate([[0], piece_offsets[:-1], [text_length]], dtype=np.int32),
            np.concatenate([[0], piece_offsets[1:], [text_length]], dtype=np.int32),
        )


def _merge_words(
    merger: SentencePieceProcessor, words: list[bytes]
) -> tuple[Iterable[int], list[int]]:
    encoded = merger.encode(words, num_threads=1)
    return chain.from_iterable(encoded), list(map(len, encoded))


def _validate_model(source: bytes) -> None:
    fields = _parse_protobuf_fields(source)
    trainer_spec, normalizer_spec = (
        _parse_protobuf_fields(fields.get(number, b""))
        for number in (_TRAINER, _NORMALIZER)
    )
    if not trainer_spec.get(_BYTE_FALLBACK):
        raise ValueError(
            "the model needs byte fallback, as an unknown piece has no known width"
        )
    if trainer_spec.get(_SPACE_AS_SUFFIX) or not normalizer_spec.get(
        _ESCAPE_SPACES, True
    ):
        raise ValueError(
            f"the model must mark spaces with {SPACE_SYMBOL} ahead of words"
        )
    if trainer_spec.get(_USER_SYMBOLS) and normalizer_spec.get(_CHARACTER_MAP):
        raise ValueError(
            "the model must not exempt user symbols from its character map"
        )


def _parse_protobuf_fields(message: bytes) -> dict[int, int | bytes]:
    """Parse a protobuf message, keeping the last value for each field number."""
    stream = BytesIO(message)

    def read_varint() -> int:
        byte = stream.read(1)[0]
        return byte if byte < 0x80 else byte - 0x80 + (read_varint() << 7)

    fields = {}
    while stream.tell() < len(message):
        field, wire_type = divmod(read_varint(), 8)
        fixed_size = {1: 8, 5: 4}.get(wire_type)
        fields[field] = (
            read_varint()
            if wire_type == 0
            else stream.read(fixed_size or read_varint())
        )
    return fields
