import random
import re
from collections import Counter

import pytest

from paysieve.llm.quality import (
    ABSTAIN,
    BAD,
    GOOD,
    RULES,
    fit_label_model,
    evaluate_quality,
    quality_verdicts,
    text_statistics,
)
from tests.builders import explain_plan
from tests.llm.corpora import (
    assert_same_unordered,
    documents,
    edge_case_rows,
    random_paragraph,
    read_rows,
    collect_rows,
)

BASE_METRIC_COLUMNS = (
    "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
)


def compute_base_metrics(doc_id, text):
    words = re.findall(r"[^ \t-\r]+", text or "")
    lines = [line for line in (text or "").split("\n") if re.search(r"[^ \t-\r]", line)]
    trigrams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 2 * len(repeated_positions) > len(words),
    )


def test_base_metrics_match_reference_on_edge_case_and_random_texts(spark):
    rng = random.Random(2)
    fragments = ["a ", "b ", "ab ", "\n", "\r\n", "\v", "#", "😀", "\u00a0", "\u2028"]
    rows = edge_case_rows() + [
        (n, "".join(rng.choices(fragments, k=n))) for n in range(300)
    ]
    scored_df = evaluate_quality(documents(spark, rows))
    assert_same_unordered(
        collect_rows(scored_df, *BASE_METRIC_COLUMNS),
        [compute_base_metrics(*row) for row in rows],
    )
    assert scored_df.filter(
        "base_failed AND kept OR NOT quality BETWEEN 0 AND 1"
    ).isEmpty()


def test_label_model_recovers_rule_accuracies_from_unlabelled_votes():
    rng = random.Random(3)
    accuracy_on_good = [0.97, 0.9, 0.8, 0.95, 0.6]
    accuracy_on_bad = [0.9, 0.6, 0.8, 0.5, 0.55]

    def sample_votes():
        true_label, accuracies = (
            (GOOD, accuracy_on_good) if rng.random() < 0.75 else (BAD, accuracy_on_bad)
        )
        votes = [
            true_label if rng.random() < accuracy else -true_label
            for accuracy in accuracies
        ]
        return tuple(ABSTAIN if rng.random() < 0.2 else vote for vote in votes)

    model = fit_label_model(Counter(sample_votes() for _ in range(60_000)), 5)
    assert model.good_share == pytest.approx(0.75, abs=0.02)
    assert model.right_on_good == pytest.approx(accuracy_on_good, abs=0.02)
    assert model.right_on_bad == pytest.approx(accuracy_on_bad, abs=0.03)


def test_keeps_documents_failing_one_rule_and_rejects_those_failing_several(spark):
    rng = random.Random(4)
    clean_rows = [(n, random_paragraph(rng, 12)) for n in range(100)]
    all_caps_rows = [
        (100 + n, random_paragraph(rng, 12).upper().replace(" ", "!! "))
        for n in range(15)
    ]
    unterminated_row = (200, random_paragraph(rng, 12).rstrip("."))
    scored_df = evaluate_quality(
        documents(spark, [*clean_rows, *all_caps_rows, unterminated_row])
    )
    assert {
        doc_id for (doc_id,) in collect_rows(scored_df.filter("kept"), "doc_id")
    } == {*range(100), 200}
    assert scored_df.filter("doc_id = 200").first().objections == "finished_lines"


def test_verdicts_agree_with_held_out_labels(spark, sample_export):
    labels = dict(read_rows(sample_export, "labels", "quality"))
    verdicts_df = quality_verdicts(spark, sample_export)
    assert_same_unordered(
        collect_rows(verdicts_df, *BASE_METRIC_COLUMNS),
        [compute_base_metrics(*row) for row in read_rows(sample_export)],
    )
    predictions = collect_rows(verdicts_df.filter("NOT base_failed"), "doc_id", "kept")
    confusion_matrix = Counter(
        (labels[doc_id], kept) for doc_id, kept in predictions if doc_id in labels
    )
    assert confusion_matrix[1, True] >= 49 * confusion_matrix[1, False]
    assert confusion_matrix[0, False] >= 19 * confusion_matrix[0, True]


def test_empty_input_rule_limit_and_no_python_udfs_in_plan(spark):
    assert evaluate_quality(documents(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="rules"):
        evaluate_quality(documents(spark, []), RULES * 2)
    plan = explain_plan(text_statistics(documents(spark, [(1, "a")])))
    assert not re.search("Python|Pandas|InArrow", plan)
