import random
from itertools import pairwise

import pytest
import xxhash
from pyspark.sql import functions as F

from paysieve.llm.syncmers import (
    Syncmers,
    fingerprint_similarity,
    trace_passages,
    with_fingerprints,
)
from tests.llm.corpora import (
    assert_columns_preserved,
    documents,
    edge_case_rows,
    collect_rows,
    words,
)


def spark_hash(parts: list[bytes]) -> int:
    digest = 42
    for part in parts:
        digest = xxhash.xxh64_intdigest(part, digest)
    return digest - (digest >> 63 << 64)


def closed_syncmers(text: str, k: int, s: int) -> list[dict]:
    hashes = [
        spark_hash([w.encode()]).to_bytes(8, "little", signed=True)
        for w in text.split()
    ]
    anchors = []
    for start in range(len(hashes) - k + 1):
        kmer = hashes[start : start + k]
        smer_hashes = [spark_hash(kmer[i : i + s]) for i in range(k - s + 1)]
        if min(smer_hashes) in (smer_hashes[0], smer_hashes[-1]):
            anchors.append({"position": start, "hash": spark_hash(kmer)})
    return anchors


@pytest.mark.parametrize(("k", "s"), [(6, 2), (2, 1), (3, 1), (9, 4)])
def test_anchors_are_closed_syncmers_with_bounded_gaps(spark, k, s):
    rng = random.Random(k)
    texts = [" ".join(rng.choices(words(rng, 1 + n % 9), k=n)) for n in range(80)]
    anchors_col = Syncmers(k, s).anchors(F.col("text"))
    for text, actual in collect_rows(
        documents(spark, list(enumerate(texts))).select("text", anchors_col)
    ):
        assert actual == closed_syncmers(text, k, s)
        assert all(b["position"] - a["position"] <= k - s for a, b in pairwise(actual))


def test_fingerprint_similarity_approximates_text_overlap(spark):
    rng = random.Random(5)
    first, second, third = (" ".join(words(rng, 600)) for _ in range(3))
    cjk_text = "".join(chr(0x4E00 + rng.randrange(3000)) for _ in range(1800))
    pairs = [
        (f"{first} {second}", f"{first}\n\t{second} ", 1),
        (f"{first} {second}", f"{third} {first}", 1 / 3),
        (cjk_text[:1200], cjk_text[600:], 1 / 3),
        (first, second, 0),
        ("two words", "other words", 0),
        ("", None, 1),
    ]
    fingerprint_cols = [Syncmers().fingerprint(F.col(name)) for name in "ab"]
    pairs_df = spark.createDataFrame([pair[:2] for pair in pairs], "a string, b string")
    actual = [
        value
        for (value,) in pairs_df.select(
            fingerprint_similarity(*fingerprint_cols)
        ).collect()
    ]
    assert actual == pytest.approx([expected for *_, expected in pairs], abs=0.04)


def test_edge_case_rows_get_one_fingerprint_per_distinct_text(spark):
    docs = documents(spark, edge_case_rows())
    result = with_fingerprints(docs)
    assert_columns_preserved(result, docs)
    actual = [
        ((text or "").strip(), tuple(f))
        for text, f in collect_rows(result, "text", "fingerprint")
    ]
    assert len(actual) == len(edge_case_rows())
    assert len(set(actual)) == len(dict(actual)) == len(set(dict(actual).values()))
    assert with_fingerprints(documents(spark, [])).isEmpty()


def test_passages_are_traced_to_their_offset_in_first_document(spark):
    rng = random.Random(6)
    passage = words(rng, 60)
    texts = {n: words(rng, 10 * n) + passage + words(rng, 20) for n in range(1, 6)}
    rows = [(n, " ".join(text)) for n, text in texts.items()]
    matches = trace_passages(
        documents(spark, [*rows, rows[2], *edge_case_rows()])
    ).collect()
    assert sorted((row.doc_id, row.source_id) for row in matches) == [
        (n, 1) for n in range(2, 6)
    ]
    for doc_id, start, end, source_id, source_start in matches:
        assert end - start >= 60 - 2 * 4
        assert (
            texts[doc_id][start:end] == texts[source_id][source_start:][: end - start]
        )
    assert trace_passages(documents(spark, [])).isEmpty()
