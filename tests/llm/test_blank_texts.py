"""Operators must handle a task whose batch contains no words, sentences or lines."""

import pytest

from paysieve.llm import (
    line_runs,
    near_duplicates,
    packing,
    pieces,
    sentence_spans,
    toxicity,
)
from paysieve.llm.corpus import tokenizer_file
from tests.llm.corpora import assert_same_unordered, documents, collect_rows
from tests.shipping import shipping_only_closures


def train_and_score(docs):
    labels = docs.selectExpr("doc_id", "doc_id % 2 AS toxic")
    return toxicity.score_toxicity(docs, toxicity.train_model(docs, labels))


def encode(docs):
    return pieces.encode_pieces(
        docs, tokenizer_file(pieces.MODEL_FILE), with_decoded=True
    )


def pack(docs):
    return packing.pack_documents(docs, tokenizer_file(packing.TOKENIZER_FILE))


@pytest.mark.parametrize(
    "operator",
    [
        train_and_score,
        encode,
        pack,
        sentence_spans.remove_repeated_passages,
        line_runs.remove_repeated_lines,
        near_duplicates.drop_near_duplicates,
    ],
)
def test_preserves_rows_when_all_texts_are_blank(spark, operator):
    docs = documents(spark, [(1, None), (2, "")], partitions=1)
    with shipping_only_closures():
        assert_same_unordered(collect_rows(operator(docs), "doc_id"), [(1,), (2,)])
