import random

import pytest

from paysieve.llm.sentence_spans import PassageCriteria, remove_repeated_passages
from paysieve.llm.words import split_sentences
from tests.llm.corpora import (
    assert_columns_preserved,
    assert_same_unordered,
    documents,
    edge_case_rows,
    random_paragraph,
    collect_rows,
    random_sentence,
)


def remove_repeated_spans(texts: list[list[str]], criteria: PassageCriteria):
    seen = set()
    for doc_id, sentences in enumerate(texts):
        removed = set()
        for start in range(len(sentences)):
            for end in range(start + 1, len(sentences) + 1):
                span = tuple(sentences[start:end])
                n_chars = sum(map(len, span))
                meets_minimums = (
                    len(span) >= criteria.sentences and n_chars >= criteria.min_chars
                )
                if span in seen and (meets_minimums or n_chars >= criteria.sure_chars):
                    removed.update(range(start, end))
                seen.add(span)
        retained = [
            f"{sentence} " for i, sentence in enumerate(sentences) if i not in removed
        ]
        yield doc_id, "".join(retained), len(removed)


def test_splits_sentences_on_terminal_punctuation_and_newlines():
    sentences = [
        "Pi is 3.14! ",
        '"Really?"  ',
        "Well...\n\n",
        "no stop\n",
        "終わり。",
        "a.b",
    ]
    assert split_sentences("".join(sentences)) == sentences
    assert split_sentences("") == split_sentences(None) == []


@pytest.mark.parametrize(
    "passage",
    [PassageCriteria(), PassageCriteria(2, 1, 10**6), PassageCriteria(4, 30, 90)],
)
def test_removes_exactly_the_sentences_in_repeated_spans(spark, passage):
    rng = random.Random(11)
    sentence_pool = [
        random_sentence(rng, size) for size in (1, 1, 2, 3, 5, 8, 12, 20, 45)
    ]
    texts = [rng.choices(sentence_pool, k=rng.randrange(14)) for _ in range(150)]
    rows = [
        (n, "".join(f"{sentence} " for sentence in sentences))
        for n, sentences in enumerate(texts)
    ]
    result = remove_repeated_passages(documents(spark, rows), passage)
    expected = remove_repeated_spans(texts, passage)
    assert_same_unordered(
        collect_rows(result, "doc_id", "text", "n_removed_sentences"), expected
    )


def test_frequent_passage_is_kept_only_in_first_document(spark):
    rng = random.Random(12)
    passage = random_paragraph(rng, 6)
    unique_parts = [
        (random_paragraph(rng, 2), random_paragraph(rng, 2)) for _ in range(200)
    ]
    whitespace_variants = [passage.replace(" ", " " * (1 + n % 3)) for n in range(200)]
    rows = [
        (n, f"  {head} {whitespace_variants[n]}\n{tail}")
        for n, (head, tail) in enumerate(unique_parts)
    ]
    expected = [(n, f"  {head}\n{tail}") for n, (head, tail) in enumerate(unique_parts)]
    result = remove_repeated_passages(documents(spark, rows))
    assert_same_unordered(
        collect_rows(result, "doc_id", "text"), rows[:1] + expected[1:]
    )


def test_preserves_edge_case_rows_and_empties_exact_duplicate(spark):
    duplicate_text = dict(edge_case_rows())[-5]
    docs = documents(spark, [*edge_case_rows(), (1, duplicate_text)])
    result = remove_repeated_passages(docs)
    expected = [(*row, 0) for row in edge_case_rows()] + [(1, "", len(duplicate_text))]
    assert_same_unordered(
        collect_rows(result, "doc_id", "text", "n_removed_chars"), expected
    )
    assert_columns_preserved(result, docs)
    assert remove_repeated_passages(documents(spark, [])).isEmpty()
