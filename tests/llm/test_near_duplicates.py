import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from paysieve.llm.minhash import MinHash
from paysieve.llm.near_duplicates import (
    drop_near_duplicates,
    group_near_duplicates,
    near_duplicate_groups,
)
from tests.llm.corpora import (
    assert_columns_preserved,
    assert_same_unordered,
    documents,
    edge_case_rows,
    read_rows,
    collect_rows,
    words,
)


def shingles(text):
    tokens = (text or "").encode().lower().split()
    return {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, bool(tokens)))}


def group_duplicates_reference(rows):
    shingle_sets = [shingles(text) for _, text in rows]
    inverted_index = defaultdict(list)
    for idx, (doc_id, _) in enumerate(rows):
        for shingle in shingle_sets[idx] if doc_id is not None else ():
            inverted_index[shingle].append(idx)
    groups = [{idx} for idx in range(len(rows))]
    posting_lists = set(map(tuple, inverted_index.values()))
    for a, b in {
        pair for postings in posting_lists for pair in combinations(postings, 2)
    }:
        if 100 * len(shingle_sets[a] & shingle_sets[b]) >= 75 * len(
            shingle_sets[a] | shingle_sets[b]
        ):
            for idx in (merged := groups[a] | groups[b]):
                groups[idx] = merged
    for (doc_id, _), shingle_set, group in zip(rows, shingle_sets, groups, strict=True):
        min_doc_id = min(rows[idx][0] for idx in group)
        yield doc_id, len(shingle_set), min_doc_id, min_doc_id == doc_id


def apply_random_edits(rng, original, num_edits):
    edited = list(original)
    for i in rng.sample(range(len(edited)), num_edits):
        edited[i] = words(rng, 1)[0]
    return edited


@pytest.mark.parametrize("size", [4, 40, 400])
def test_signature_agreement_estimates_jaccard_even_with_mostly_empty_bins(size):
    rng = random.Random(size)
    minhash = MinHash(words=1)
    texts = []
    for _ in range(300):
        tokens = [str(rng.random()) for _ in range(size)]
        texts += [" ".join(tokens[: 3 * size // 4]), " ".join(tokens[size // 4 :])]
    signatures = minhash.signatures(minhash.shingle_sets(pa.array(texts)))
    agreement = (signatures[::2] == signatures[1::2]).mean(axis=1)
    assert signatures.all()
    assert agreement.mean() == pytest.approx(0.5, abs=0.01)
    assert agreement.std() < 0.05


def test_groups_near_threshold_match_all_pairs_reference(spark):
    rng = random.Random(15)
    original = words(rng, 160)
    passage = words(rng, 100)
    chain = [words(rng, 100)]
    for _ in range(15):
        chain.append(apply_random_edits(rng, chain[-1], 2))
    boundary_case = words(rng, 104)
    texts = [
        *[
            apply_random_edits(
                rng, original, rng.choices([1, 3, 4, 5], [1, 20, 50, 30])[0]
            )
            for _ in range(500)
        ],
        *[passage + words(rng, rng.randint(15, 40)) for _ in range(60)],
        *chain,
        *[boundary_case, boundary_case[:79], boundary_case[26:]],
        *[["Few", "words"], ["FEW", "WORDS"], ["É"], ["é"], ["few", "words", "more"]],
    ]
    rng.shuffle(texts)
    rows = edge_case_rows() + [(n, " ".join(text)) for n, text in enumerate(texts)]
    result = group_near_duplicates(documents(spark, rows))
    assert_same_unordered(collect_rows(result), group_duplicates_reference(rows))


def test_later_star_rounds_find_edges_missed_by_first_round(spark, monkeypatch):
    """All documents share one bucket, but each matches only its two neighbours. Broadcast is off."""

    class SingleBucketMinHash(MinHash):
        def buckets(self, sets):
            return np.zeros((len(sets), 1), np.int64)

    monkeypatch.setattr("paysieve.llm.near_duplicates.BROADCAST_BYTES", 0)
    tokens = words(random.Random(18), 1100)
    rows = [(n, " ".join(tokens[10 * n :][:100])) for n in range(100) if n != 50]
    result = group_near_duplicates(documents(spark, rows), SingleBucketMinHash(bands=1))
    assert_same_unordered(
        collect_rows(result, "doc_id", "component_id"),
        [(n, 51 * (n > 50)) for n, _ in rows],
    )


def test_sample_corpus_groups_match_reference(spark, sample_export):
    expected = group_duplicates_reference(read_rows(sample_export))
    assert_same_unordered(
        collect_rows(near_duplicate_groups(spark, sample_export)), expected
    )


def test_keeps_one_document_per_group(spark):
    long_text = dict(edge_case_rows())[-5]
    docs = documents(
        spark,
        [*edge_case_rows(), (1, long_text + " and more"), (2**62, long_text), (3, "")],
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert_same_unordered(
        collect_rows(deduplicated_df, "doc_id", "text"), {*edge_case_rows(), (3, "")}
    )
    assert_columns_preserved(deduplicated_df, docs)


def test_empty_input(spark):
    assert group_near_duplicates(documents(spark, [])).isEmpty()


def test_distinguishes_unrelated_texts_with_same_id_and_colliding_hash(spark):
    # Synthetic data: generate enough random words to get a 32-bit hash collision.
    texts_df = spark.range(300_000).select(
        F.md5(F.col("id").cast("string")).alias("text")
    )
    by_hash_df = texts_df.groupBy(F.hash("text")).agg(
        F.sort_array(F.collect_list("text")).alias("texts")
    )
    text_a, text_b = (
        by_hash_df.filter(F.size("texts") == 2).agg(F.min("texts")).first()[0]
    )
    expected = [(None, text_a), (None, text_b), (1, text_a), (2, text_b)]
    result = drop_near_duplicates(
        documents(spark, [*expected, (None, text_a), (2, text_a)])
    )
    assert_same_unordered(collect_rows(result, "doc_id", "text"), expected)
