import hashlib
import random
import struct
from pathlib import Path

import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F

from paysieve.llm.corpus import tokenizer_file
from paysieve.llm.pieces import (
    MODEL_FILE,
    PieceModel,
    decode_pieces,
    encode_pieces,
    piece_digests,
)
from paysieve.llm.words import WordEncoder, split_words
from tests.llm.corpora import (
    assert_same_unordered,
    documents,
    edge_case_rows,
    read_rows,
    collect_rows,
)

# Plain characters mixed with ones that normalisation expands, composes, deletes or maps to spaces.
ALPHABET = [*"aAbe1.    \t\n", *"ﬁ①㍿ｶﾞ´é▁😀漢"]
ALPHABET += [*"\u0301\u0323\u00a0\u200b\u3000\x01\x00\u1100\u1161", "the"]


@pytest.fixture(scope="module")
def model_path():
    return tokenizer_file(MODEL_FILE)


def encode_protobuf_field(field_number: int, payload: bytes) -> bytes:
    size, varint_prefix = len(payload), b""
    while size >= 0x80:
        size, varint_prefix = size >> 7, varint_prefix + bytes([size & 0x7F | 0x80])
    return bytes([field_number << 3 | 2]) + varint_prefix + bytes([size]) + payload


def build_model_with_normalizer(
    model_path: str, rule_name: str, add_prefix: bool, remove_extra_whitespace: bool
) -> bytes:
    """Return the serialized model with a built-in SentencePiece normalizer and the given flags."""
    spec = sentencepiece.SentencePieceNormalizer(
        rule_name=rule_name
    ).serialized_normalizer_spec()
    flags = bytes([3 << 3, add_prefix, 4 << 3, remove_extra_whitespace, 5 << 3, True])
    return Path(model_path).read_bytes() + encode_protobuf_field(3, spec + flags)


@pytest.mark.parametrize("rules", ["identity", "nmt_nfkc", "nfkc_cf"])
@pytest.mark.parametrize("add_prefix", [False, True])
@pytest.mark.parametrize("squeeze", [False, True])
def test_ids_and_spans_match_sentencepiece(model_path, rules, add_prefix, squeeze):
    model_proto = build_model_with_normalizer(model_path, rules, add_prefix, squeeze)
    processor = sentencepiece.SentencePieceProcessor(model_proto=model_proto)
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(ALPHABET, k=rng.randrange(12))).encode()
        for _ in range(1500)
    ]
    for text, (ids, starts, ends) in zip(
        texts, PieceModel(model_proto).encode(texts), strict=True
    ):
        expected = processor.encode_as_offset_mapping(text)
        assert ids.tolist() == [1, *expected["ids"], 2], text
        assert list(zip(starts, ends, strict=True))[1:-1] == expected["offsets"], text


def test_spans_of_expanded_character_map_to_source_bytes(model_path):
    model = PieceModel(build_model_with_normalizer(model_path, "nmt_nfkc", True, True))
    text = "  a  ﬁne ½".encode()
    [(_, starts, ends)] = model.encode([text])
    substrings = [
        text[start:end].decode() for start, end in zip(starts, ends, strict=True)
    ]
    assert list(filter(None, substrings)) == ["a", "  ﬁne", " ", "½"]


def test_edge_case_encoding_and_decoding_match_sentencepiece(spark, model_path):
    processor = sentencepiece.SentencePieceProcessor(model_file=model_path)
    expected = [
        (doc_id, [1, *processor.encode(text or ""), 2])
        for doc_id, text in edge_case_rows()
    ]
    encoded_df = encode_pieces(documents(spark, edge_case_rows()), model_path)
    expected_packed = [
        (doc_id, struct.pack(f"<{len(ids)}I", *ids)) for doc_id, ids in expected
    ]
    assert_same_unordered(collect_rows(encoded_df, "doc_id", "ids"), expected_packed)
    expected_decoded = [(doc_id, processor.decode(ids)) for doc_id, ids in expected]
    assert_same_unordered(
        collect_rows(decode_pieces(encoded_df, model_path)), expected_decoded
    )


def test_sample_corpus_digests_match_sentencepiece(spark, sample_export, model_path):
    processor = sentencepiece.SentencePieceProcessor(model_file=model_path)

    def compute_digests(doc_id: int, text: str) -> tuple:
        ids = processor.encode(text, add_bos=True, add_eos=True)
        payloads = struct.pack(f"<{len(ids)}I", *ids), processor.decode(ids).encode()
        hashes = [hashlib.sha256(payload).hexdigest() for payload in payloads]
        return doc_id, len(ids), *hashes, len(text.encode())

    result = piece_digests(spark, sample_export).drop("spans_hash")
    assert_same_unordered(
        collect_rows(result),
        [compute_digests(*row) for row in read_rows(sample_export)],
    )


def test_handles_invalid_utf8_null_ids_and_empty_input(spark, model_path):
    # Synthetic input that is deliberately invalid UTF-8.
    invalid_df = spark.range(1).select(
        F.col("id").alias("doc_id"), F.lit(b"a\xffb").alias("text")
    )
    assert (
        encode_pieces(invalid_df, model_path, with_decoded=True).first().decoded
        == "a\ufffdb"
    )
    null_ids_df = invalid_df.withColumn("ids", F.lit(None).cast("binary"))
    assert decode_pieces(null_ids_df, model_path).first().text == ""
    assert encode_pieces(documents(spark, []), model_path).isEmpty()


def test_rejects_model_without_byte_fallback(spark, model_path, tmp_path):
    modified_path = tmp_path / "changed.model"
    modified_path.write_bytes(
        Path(model_path).read_bytes() + encode_protobuf_field(2, b"\x98\x02\x00")
    )
    with pytest.raises(ValueError, match="byte fallback"):
        encode_pieces(documents(spark, []), str(modified_path))


def test_full_word_encoder_cache_evicts_only_newer_words():
    cache_misses = []

    def encode_as_bytes(new_words):
        cache_misses.extend(new_words)
        return b"".join(new_words), list(map(len, new_words))

    encoder = WordEncoder(encode_as_bytes, capacity=4)
    for texts in (["a b a", ""], ["c d e b"], ["e d c", "b a"]):
        encoded = encoder.encode(*split_words(pa.array(texts)))
        assert [" ".join(map(chr, ids)) for ids in encoded] == texts
    assert b"".join(sorted(cache_misses)) == b"abccddee"
