import gzip
import hashlib
import random
import re
import shutil
from datetime import UTC, datetime
from itertools import batched

import pytest

from paysieve.llm.fixity import (
    audit_replica,
    build_tree,
    find_mismatched_leaves,
    build_layout,
)
from paysieve.llm.warc import index_archive, list_files, write_archive
from tests.llm.corpora import assert_same_unordered, random_paragraph, collect_rows

CAPTURED_AT = datetime(2025, 1, 2, tzinfo=UTC)
PAGE_SCHEMA = "page_id long, url string, html string, file string"


@pytest.fixture(scope="module")
def pages():
    rng = random.Random(16)
    regular_pages = [
        (n, f"https://example.org/{n}", random_paragraph(rng, 5)) for n in range(120)
    ]
    edge_cases = [
        (None, None, None),
        (1, "https://example.org/é\r\nX: y", ""),
        (2, "x", random_paragraph(rng, 9000)),
    ]
    return [
        *regular_pages,
        *edge_cases,
        regular_pages[0],
        (3, "x", "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n"),
    ]


@pytest.fixture(scope="module")
def original(spark, pages, tmp_path_factory):
    folder = tmp_path_factory.mktemp("archive") / "original"
    pages_df = spark.createDataFrame(
        [(*page, "own") for page in pages], PAGE_SCHEMA
    ).repartition(4)
    write_archive(pages_df, str(folder), CAPTURED_AT)
    return folder


@pytest.fixture
def replica(original, tmp_path):
    return shutil.copytree(original, tmp_path / "replica")


def build_archive_index(spark, folder):
    return index_archive(spark, str(folder), list_files(spark, str(folder)))


def flip_bit(path, offset):
    """Simulate corruption by flipping one bit of the byte at ``offset``."""
    data = bytearray(path.read_bytes())
    data[offset] ^= 4
    path.write_bytes(data)


def test_archive_is_standard_warc_and_contains_every_page(spark, pages, original):
    remaining = b"".join(
        gzip.decompress(path.read_bytes()) for path in original.iterdir()
    )
    blocks = []
    while remaining:
        header, _, remaining = remaining.partition(b"\r\n\r\n")
        size = int(re.search(rb"\r\nContent-Length: (\d+)", header)[1])
        assert header.startswith(b"WARC/1.1\r\n") and remaining[size:].startswith(
            b"\r\n\r\n"
        )
        blocks = [*blocks, remaining[:size].decode()]
        remaining = remaining[size + 4 :]
    assert sorted(blocks) == sorted(html or "" for *_, html in pages)
    with pytest.raises(FileExistsError):
        write_archive(
            spark.createDataFrame([], PAGE_SCHEMA), str(original), CAPTURED_AT
        )


def test_merkle_root_matches_reference_and_intact_replica(spark, original, replica):
    def compute_parent_digests(digests):
        return [
            hashlib.sha256(b"\x01" + b"".join(children)).digest()
            for children in batched(digests, 8)
        ]

    layout = build_layout(build_archive_index(spark, original), fanout_bits=3)
    ranges = sorted(collect_rows(layout.ranges, "file", "offset", "length"))
    file_digests = []
    for path in sorted(original.iterdir()):
        chunks = [
            path.read_bytes()[offset:][:size]
            for name, offset, size in ranges
            if name == path.name
        ]
        assert b"".join(chunks) == path.read_bytes()
        file_digests += compute_parent_digests(
            compute_parent_digests([hashlib.sha256(chunk).digest() for chunk in chunks])
        )
    trees = [build_tree(layout, str(folder)) for folder in (original, replica)]
    assert (
        trees[0].root()
        == trees[1].root()
        == compute_parent_digests(file_digests)[0].hex()
    )

    # Matching roots short-circuit the comparison, so even incorrect leaf digests are not checked.
    trees[1].levels[0] = (
        trees[1].levels[0].selectExpr("node", "X'00' AS digest", "bytes")
    )
    assert find_mismatched_leaves(*trees).isEmpty()


def test_audit_locates_every_fault_type(spark, original, replica):
    files = sorted(replica.iterdir())
    records = build_archive_index(spark, original).filter("record_id IS NOT NULL")
    ranges = sorted(collect_rows(records, "file", "offset", "length", "url"))
    altered, truncated, missing, _ = (
        [r for r in ranges if r[0] == path.name] for path in files
    )
    flip_bit(files[0], altered[0][1])
    flip_bit(files[0], altered[21][1] - 1)
    files[1].write_bytes(files[1].read_bytes()[: truncated[-2][1] + 9])
    files[2].rename(replica / "stray.warc.gz")
    size = files[3].stat().st_size
    files[3].write_bytes(files[3].read_bytes() + b"more")

    audit = audit_replica(spark, str(original), str(replica), fanout_bits=3)
    assert_same_unordered(
        collect_rows(audit, "file", "offset", "length", "url", "fault"),
        [
            (*altered[0], "altered"),
            (*altered[20], "altered"),
            (*truncated[-2], "truncated"),
            *[(*record, "missing") for record in [truncated[-1], *missing]],
            (files[3].name, size, 4, None, "extra"),
            ("stray.warc.gz", 0, sum(record[2] for record in missing), None, "extra"),
        ],
    )


def test_indexing_resumes_after_corrupt_record(spark, original, replica):
    expected = sorted(
        collect_rows(
            build_archive_index(spark, original), "file", "offset", "length", "url"
        )
    )
    name, offset, length, _ = expected[5]
    flip_bit(replica / name, offset + length // 2)
    expected[5] = (name, offset, length, None)
    assert_same_unordered(
        collect_rows(
            build_archive_index(spark, replica), "file", "offset", "length", "url"
        ),
        expected,
    )


def test_empty_archive(spark, folder):
    assert write_archive(
        spark.createDataFrame([], PAGE_SCHEMA), f"{folder}/a", CAPTURED_AT
    ).isEmpty()
    assert audit_replica(spark, f"{folder}/a", f"{folder}/b").isEmpty()
