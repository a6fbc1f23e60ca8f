import random

import pytest
from pyspark.sql import functions as F

from paysieve.llm.toxicity import (
    TrainingConfig,
    drop_toxic,
    score_toxicity,
    toxicity_scores,
    train_model,
    training_labels,
)
from tests.llm.corpora import (
    assert_columns_preserved,
    assert_same_unordered,
    documents,
    edge_case_rows,
    random_paragraph,
    read_rows,
    collect_rows,
    words,
)

# Synthetic insults used as test data.
TOXIC_WORDS = ["zzyxling", "zzyxface", "qwvort"]


def make_toxic_sentence(rng, word=None):
    return (
        " ".join([*words(rng, 3), word or rng.choice(TOXIC_WORDS), *words(rng, 3)])
        + "!"
    )


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(9)
    rows = [
        (
            n,
            f"{random_paragraph(rng, 3)} {'' if n % 5 else make_toxic_sentence(rng)} {random_paragraph(rng, 4)}",
        )
        for n in range(400)
    ]
    labels = [(n, int(n % 5 == 0)) for n in range(400)]
    edge_case_labels = [
        (None, 1),
        (1, None),
        (0, 0),
        (-1, 1),
        (-2, 0),
        (-7, 0),
        (-7, 0),
        (9999, 1),
    ]
    return documents(spark, rows + edge_case_rows()), spark.createDataFrame(
        labels + edge_case_labels, "doc_id long, toxic int"
    )


@pytest.fixture(scope="module")
def model(labelled):
    return train_model(*labelled)


def test_locates_toxic_sentence_regardless_of_text_length(spark, model):
    rng = random.Random(10)
    toxic_sentences = [
        make_toxic_sentence(rng),
        make_toxic_sentence(rng, "“QWVORT”"),
        make_toxic_sentence(rng, "zzyxlings"),
    ]
    texts = [
        f"😀 {random_paragraph(rng, 30**n)} {sentence}\n{random_paragraph(rng, 2)}"
        for n, sentence in enumerate(toxic_sentences)
    ]
    for row in score_toxicity(
        documents(spark, list(enumerate(texts))), model
    ).collect():
        assert row.score > 0.5
        assert [row.text[span.start : span.end] for span in row.offending] == [
            toxic_sentences[row.doc_id]
        ]


def test_document_score_is_noisy_or_of_sentence_scores(spark, model):
    bias_only_model = model._replace(weights=0 * model.weights, bias=-1.0)
    rows = [(count, "Some words. " * count) for count in range(4)]
    scored_by_id = {
        row.doc_id: row
        for row in score_toxicity(documents(spark, rows), bias_only_model).collect()
    }
    for count, row in scored_by_id.items():
        assert row.score == pytest.approx(1 - (1 - 0.2689414) ** count)
        assert bool(row.offending) == (count == 3)


def test_scores_edge_case_rows_and_drops_only_toxic_rows(spark, model):
    docs = documents(
        spark, [*edge_case_rows(), (None, "You qwvort."), (-7, "A zzyxface")]
    )
    scored_df = score_toxicity(docs, model)
    assert_columns_preserved(scored_df, docs, "score")
    assert collect_rows(scored_df.filter("nvl(text, '') = ''"), "score") == [(0.0,)] * 3
    filtered_df = drop_toxic(docs, model)
    assert filtered_df.columns == docs.columns
    assert_columns_preserved(filtered_df, docs)
    assert_same_unordered(collect_rows(filtered_df, "doc_id", "text"), edge_case_rows())


def test_scores_are_zero_unless_trained_on_both_classes(spark, labelled):
    docs, labels = labelled
    empty_df = documents(spark, [])
    for model in (
        train_model(docs, labels.filter("toxic = 1")),
        train_model(empty_df, labels),
    ):
        assert score_toxicity(docs, model).agg(F.max("score")).first()[0] == 0
        assert score_toxicity(empty_df, model).isEmpty()


def test_model_trained_on_capped_sample_detects_toxic_documents(labelled):
    docs, labels = labelled
    model = train_model(docs, labels, TrainingConfig(max_documents=300, max_hits=200))
    dropped_df = docs.select("doc_id").subtract(
        drop_toxic(docs, model).select("doc_id")
    )
    assert_same_unordered(collect_rows(dropped_df), [(n,) for n in range(0, 400, 5)])


def test_held_out_precision_and_recall(spark, large_export):
    """Some insults in this corpus are too rare to learn, and others also occur in clean documents."""
    labels = dict(read_rows(large_export, "labels", "toxic"))
    scores_df = toxicity_scores(spark, large_export).filter("held_out")
    predictions = {
        i: is_toxic
        for i, is_toxic in collect_rows(scores_df, "doc_id", "predicted")
        if i in labels
    }
    train_labels = dict(
        collect_rows(training_labels(spark, large_export), "doc_id", "toxic")
    )
    assert predictions.keys().isdisjoint(train_labels)
    true_positives = sum(
        is_toxic and labels[doc_id] for doc_id, is_toxic in predictions.items()
    )
    assert true_positives >= 0.85 * sum(map(labels.get, predictions))
    assert true_positives >= 0.88 * sum(predictions.values())
