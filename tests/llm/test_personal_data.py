import hashlib
import math
import random
import re
from collections import Counter

import pytest

from paysieve.llm.identifiers import IDENTIFIER_TYPES, IdentifierType
from paysieve.llm.personal_data import RedactionPolicy, personal_data_report, sanitize
from tests.llm.corpora import (
    assert_columns_preserved,
    assert_same_unordered,
    documents,
    edge_case_rows,
    read_rows,
    collect_rows,
)

# All names, addresses and numbers in this file are synthetic test data.
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid(kind, match):
    digits = [int(digit) for digit in re.findall("[0-9]", match)]
    if kind == "ip":
        return all(int(octet) <= 255 for octet in match.split("."))
    if kind == "card":
        luhn_sum = sum(digits[::-2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
        )
        return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0
    return kind == "email" or 8 <= len(digits) <= 15


def find_identifiers(text):
    return [
        (kind, *match.span())
        for kind, pattern in PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(kind, match[0])
    ]


def sanitize_reference(texts, strictness, min_texts):
    """Sanitize texts that contain only lowercase words and emails separated by single spaces."""

    def get_forms(word):
        return [word, word[:3] + "*"] if len(word) > 3 and "@" not in word else [word]

    text_forms = [
        (text, {form for word in text.split() for form in get_forms(word)})
        for text in texts
    ]
    doc_freq = Counter(form for _, forms in text_forms for form in forms)

    def discloses(form, entity):
        cooccurrences = [text for text, forms in text_forms if {form, entity} <= forms]
        information_content = math.log(len(texts) / doc_freq[entity])
        pmi = information_content + math.log(len(cooccurrences) / doc_freq[form])
        return (
            len(set(cooccurrences)) >= min_texts
            and pmi >= information_content / strictness
        )

    def redact_word(word, entities):
        is_risky = [
            any(discloses(form, entity) for entity in entities)
            for form in get_forms(word)
        ]
        return (
            "[REDACTED]"
            if is_risky[-1]
            else get_forms(word)[-1] if is_risky[0] else word
        )

    return [
        " ".join(
            (
                "[EMAIL]"
                if "@" in word
                else redact_word(word, [w for w in text.split() if "@" in w])
            )
            for word in text.split()
        )
        for text in texts
    ]


def test_identifier_spans_match_regex_reference(spark):
    rng = random.Random(7)
    fragments = [
        *"@.-+ (😀_a",
        "1.2",
        "255",
        "256",
        "007",
        "b@c.de",
        "+49 30 1234",
        "4111 1111 " * 2,
    ]
    rows = edge_case_rows() + [
        (n, "".join(rng.choices(fragments, k=40))) for n in range(600)
    ]
    docs = documents(spark, rows)
    result = sanitize(docs, RedactionPolicy(min_texts=10**6))
    actual = [
        (doc_id, [(span["kind"], span["start"], span["end"]) for span in spans])
        for doc_id, spans in collect_rows(result, "doc_id", "spans")
    ]
    assert_same_unordered(
        actual, [(doc_id, find_identifiers(text)) for doc_id, text in rows]
    )
    assert {kind for _, spans in actual for kind, *_ in spans} == set(PATTERNS)
    assert set(edge_case_rows()) <= set(collect_rows(result, "doc_id", "text"))
    assert_columns_preserved(result, docs, "spans")


def test_masking_handles_overlapping_matches_and_very_long_inputs(spark):
    cases = {
        "\ufeff😀 a@b.cd\ufeff, 10.0.0.1; 10.0.0.256": "\ufeff😀 [EMAIL]\ufeff, [IP]; 10.0.0.256",
        "+1.20.30.40.50 or 4111-1111-1111-1111": "[PHONE] or [CARD]",
        "+44 1234 5678@b.cd!": "[PHONE][EMAIL]!",
        "a@b.c_d@e.f": "[EMAIL][EMAIL]",
        "1 " * 100_000 + "a" * 200_000 + " @": "1 " * 100_000 + "a" * 200_000 + " @",
        "é x@y.z " * 30_000: "é [EMAIL] " * 30_000,
    }
    result = sanitize(
        documents(spark, list(enumerate(cases))), RedactionPolicy(min_texts=2)
    )
    assert_same_unordered(
        collect_rows(result, "doc_id", "text"), enumerate(cases.values())
    )


@pytest.mark.parametrize(("strictness", "min_texts"), [(1.0, 1), (1.6, 3)])
def test_term_redaction_matches_pmi_reference(spark, strictness, min_texts):
    rng = random.Random(8)
    common_words = ["quick", "brown", "the", "zebra", "market", "of", "harbour", "a"]
    quasi_identifiers = ["quillon", "xyston", "zed", "marlow", "harrow", "yew"]

    def random_text():
        person_id = rng.randrange(18)
        personal_terms = [
            f"p{person_id}@example.org",
            f"desk{person_id // 2}@example.org",
            quasi_identifiers[person_id % 6],
        ]
        sampled_terms = [
            word for word in personal_terms if person_id < 6 and rng.random() < 0.9
        ]
        return " ".join(rng.sample(common_words, 3) + sampled_terms)

    texts = [random_text() for _ in range(150)] + ["copied lone@example.org"] * 5
    expected = sanitize_reference(texts, strictness, min_texts)
    assert "*" in "".join(expected) and "[REDACTED]" in "".join(expected)
    policy = RedactionPolicy(strictness=strictness, min_texts=min_texts)
    result = sanitize(documents(spark, list(enumerate(texts))), policy)
    assert_same_unordered(collect_rows(result, "doc_id", "text"), enumerate(expected))


def test_threshold_applies_to_name_cooccurring_once_with_email(spark):
    # In a corpus of 100 texts, a term with document frequency 2 discloses an email that occurs in one or two texts; a term with frequency 3 does not.
    cases = {
        "quillon marlow once@example.org": "qui* marlow [EMAIL]",
        "xyston twice@example.org": "[REDACTED] [EMAIL]",
        "quick twice@example.org": "quick [EMAIL]",
    }
    other_texts = [
        "quillon xyston marlow",
        "marlow",
        *[f"quick {n}" for n in range(95)],
    ]
    result = sanitize(documents(spark, list(enumerate([*cases, *other_texts]))))
    assert_same_unordered(
        collect_rows(result, "doc_id", "text"),
        enumerate([*cases.values(), *other_texts]),
    )


def test_no_terms_are_redacted_for_email_present_in_every_text(spark):
    result = sanitize(
        documents(spark, [(n, f"note {n} desk@example.org") for n in range(3)])
    )
    assert_same_unordered(
        collect_rows(result, "doc_id", "text"),
        [(n, f"note {n} [EMAIL]") for n in range(3)],
    )


@pytest.mark.parametrize("room", [0, 2**20])
def test_custom_identifier_type_is_redacted_and_other_texts_are_unchanged(
    spark, monkeypatch, room
):
    monkeypatch.setattr("paysieve.llm.personal_data.BROADCAST_BYTES", room)
    pii_texts = [
        f"{greeting} Quillon, case AB-123" for greeting in ("Hi", "Dear", "Hello")
    ]
    other_texts = [f"Hi Dear Hello quite a case {n}" for n in range(60)] + [
        "Quillon the sword",
        None,
    ]
    policy = RedactionPolicy(
        kinds=(*IDENTIFIER_TYPES, IdentifierType("case", r"[A-Z]{2}-[0-9]{3}"))
    )
    result = sanitize(
        documents(spark, list(enumerate(pii_texts + other_texts))), policy
    )
    expected = [f"{greeting} qui*, case [CASE]" for greeting in ("Hi", "Dear", "Hello")]
    assert_same_unordered(
        collect_rows(result, "doc_id", "text"), enumerate(expected + other_texts)
    )


def test_sample_corpus_report_and_empty_input(spark, sample_export):
    texts = dict(read_rows(sample_export))
    report = personal_data_report(spark, sample_export).collect()
    assert len(report) == len(texts) and any(row.n_term for row in report)
    for row in report:
        spans = find_identifiers(texts[row.doc_id])
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        assert list(row[1:5]) == [
            [span[0] for span in spans].count(kind) for kind in PATTERNS
        ]
        assert row.base_sha256 == hashlib.sha256(serialized_spans.encode()).hexdigest()
        assert row.spans.startswith(serialized_spans) and not find_identifiers(row.text)
        assert (row.text == texts[row.doc_id]) == (not spans)
    assert sanitize(documents(spark, [])).isEmpty()
