import math
import random
import struct
import zlib
from itertools import groupby

import pytest
from tokenizers import Tokenizer

from paysieve.llm.corpus import tokenizer_file
from paysieve.llm.packing import (
    TOKENIZER_FILE,
    assemble_sequences,
    first_fit,
    pack_documents,
    packing_layout,
)
from paysieve.session import configured
from tests.llm.corpora import (
    assert_same_unordered,
    documents,
    edge_case_rows,
    read_rows,
    collect_rows,
)


@pytest.fixture(scope="module")
def tokenizer_path():
    return tokenizer_file(TOKENIZER_FILE)


def expected_pieces(rows, tokenizer_path, capacity):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for start in range(0, len(ids), capacity):
            piece = ids[start : start + capacity]
            yield doc_id, start, len(piece), struct.pack(
                f"<{len(piece)}I", *piece
            ), len(ids)


def checked_sequence_lengths(packed_df, capacity):
    """Return each sequence's token count, asserting that its pieces are contiguous from offset 0."""
    sequence_lengths = []
    placements = sorted(collect_rows(packed_df, "sequence_id", "offset", "length"))
    for _, pieces in groupby(placements, lambda placement: placement[0]):
        end = 0
        for _, offset, length in pieces:
            assert offset == end
            end += length
        sequence_lengths.append(end)
    assert max(sequence_lengths) <= capacity
    return sequence_lengths


@pytest.mark.parametrize("count", [0, 1, 2, 64, 500])
def test_first_fit_tree_matches_linear_scan(count):
    lengths = sorted(random.Random(count).choices(range(1, 101), k=count), reverse=True)
    bin_loads, expected = [0] * count, []
    for length in lengths:
        bin_idx = next(i for i, load in enumerate(bin_loads) if load + length <= 100)
        expected.append((bin_idx, bin_loads[bin_idx]))
        bin_loads[bin_idx] += length
    assert list(zip(*first_fit(lengths, 100), strict=True)) == expected


def test_edge_case_tokens_are_packed_exactly_once_regardless_of_partitioning(
    spark, tokenizer_path
):
    rows = [
        *edge_case_rows(),
        *[(doc_id, "a tie " * 7) for doc_id in range(200)],
        (900, "a " * 63),
    ]
    packed_df, repartitioned_df = (
        pack_documents(
            documents(spark, rows, num_partitions), tokenizer_path, 64, group_pieces=100
        )
        for num_partitions in (1, 5)
    )
    pieces = collect_rows(packed_df, "doc_id", "start", "length", "ids", "doc_tokens")
    assert_same_unordered(pieces, expected_pieces(rows, tokenizer_path, 64))
    assert checked_sequence_lengths(packed_df, 64)
    assert_same_unordered(collect_rows(packed_df), collect_rows(repartitioned_df))


def test_duplicate_rows_are_packed_per_arrow_batch(spark, tokenizer_path):
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "10"}):
        packed_df = pack_documents(
            documents(spark, [(None, None)] * 30), tokenizer_path, 8
        )
        assert checked_sequence_lengths(packed_df, 8) == [8, 2] * 3


def test_per_word_encoding_matches_full_text_encoding(spark, tokenizer_path):
    rng = random.Random(1)
    fragments = [
        *"aJjsSΣ1é.,'   \n\u030c\u00a0\x1f\x85",
        "<|endoftext|>",
        "<|Endoftext|>",
        "'re",
    ]
    rows = [(n, "".join(rng.choices(fragments, k=n % 20))) for n in range(4000)]
    packed_df = pack_documents(documents(spark, rows), tokenizer_path)
    pieces = collect_rows(packed_df, "doc_id", "start", "length", "ids", "doc_tokens")
    assert_same_unordered(pieces, expected_pieces(rows, tokenizer_path, 2048))


def test_sample_corpus_sequence_count_is_near_optimal(
    spark, sample_export, tokenizer_path
):
    layout_df = packing_layout(spark, sample_export)
    pieces = expected_pieces(read_rows(sample_export), tokenizer_path, 2048)
    assert_same_unordered(
        collect_rows(layout_df, "doc_id", "start", "length", "ids_crc32", "doc_tokens"),
        [(*fields, zlib.crc32(ids), doc_tokens) for *fields, ids, doc_tokens in pieces],
    )
    sequence_lengths = checked_sequence_lengths(layout_df, 2048)
    assert len(sequence_lengths) <= 1.01 * math.ceil(sum(sequence_lengths) / 2048)


def test_sequences_are_assembled_longest_piece_first_and_padded(spark, tokenizer_path):
    packed_df = pack_documents(
        documents(spark, [(1, None), (2, "a a")]), tokenizer_path, 6
    )
    [row] = assemble_sequences(packed_df, 6, pad_id=9).collect()
    token_id = Tokenizer.from_file(tokenizer_path).token_to_id("a</w>")
    assert struct.unpack("<6I", row.ids) == (token_id, token_id, 1, 1, 9, 9)
    assert (row.n_tokens, row.doc_ids, row.offsets) == (4, [2, 1], [0, 3])


def test_accepts_empty_input_and_rejects_tokenizer_that_encodes_whitespace(
    spark, tokenizer_path
):
    assert pack_documents(documents(spark, []), tokenizer_path).isEmpty()
    with pytest.raises(ValueError, match="white space"):
        pack_documents(documents(spark, []), tokenizer_file("byte_bpe_50k.json"))
