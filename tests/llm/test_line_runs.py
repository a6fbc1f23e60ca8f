import random
from os.path import commonprefix

import pytest
from pyspark.sql import functions as F

from paysieve.llm.line_runs import remove_repeated_lines
from paysieve.llm.suffix_array import longest_earlier_matches, suffix_array
from paysieve.session import configured, materialize
from tests.llm.corpora import (
    assert_columns_preserved,
    assert_same_unordered,
    documents,
    edge_case_rows,
    collect_rows,
)

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture(scope="module")
def sequences():
    rng = random.Random(13)
    return [
        [0] * 21,
        [0, 1] * 9,
        *[rng.choices(range(3), k=rng.randrange(12)) for _ in range(60)],
    ]


@pytest.fixture(scope="module")
def suffixes(spark, sequences):
    sequences_df = spark.createDataFrame(
        enumerate(sequences), "sequence long, symbols array<long>"
    )
    with configured(spark, NO_COALESCE_CONF):
        return materialize(suffix_array(sequences_df, head=2))


def remove_repeated_runs_reference(
    texts: list[list[str]], min_lines: int, min_chars: int
):
    seen = set()
    for doc_id, lines in enumerate(texts):
        removed = set()
        for start in range(len(lines)):
            for end in range(start + min_lines, len(lines) + 1):
                run = tuple(lines[start:end])
                if run in seen and sum(map(len, run)) >= min_chars:
                    removed.update(range(start, end))
                seen.add(run)
        yield doc_id, "\n".join(
            line for i, line in enumerate(lines) if i not in removed
        ), len(removed)


def test_suffix_array_is_sorted_with_correct_lcp(sequences, suffixes):
    actual = sorted(collect_rows(suffixes, "position", "sequence", "start", "lcp"))
    expected = sorted(
        symbols[start:] for symbols in sequences for start in range(len(symbols))
    )
    assert [position for position, *_ in actual] == list(range(len(expected)))
    assert [sequences[seq_id][start:] for _, seq_id, start, _ in actual] == expected
    expected_lcps = [len(commonprefix(pair)) for pair in zip([[], *expected], expected)]
    assert [lcp for *_, lcp in actual] == expected_lcps


@pytest.mark.parametrize("block", [1, 7, 10_000])
def test_finds_earlier_matches_across_arrow_batches(spark, sequences, suffixes, block):
    all_suffixes = [
        (n, start, symbols[start:])
        for n, symbols in enumerate(sequences)
        for start in range(len(symbols))
    ]
    longest_matches = [
        (
            n,
            start,
            max(
                len(commonprefix([suffix, other]))
                for *_, other in [([],), *all_suffixes[:i]]
            ),
        )
        for i, (n, start, suffix) in enumerate(all_suffixes)
    ]
    batch_size_conf = {"spark.sql.execution.arrow.maxRecordsPerBatch": str(block)}
    with configured(spark, NO_COALESCE_CONF | batch_size_conf):
        with_origin = suffixes.withColumn("origin", F.struct("sequence", "start"))
        actual = collect_rows(
            longest_earlier_matches(with_origin), "origin.*", "length"
        )
    assert_same_unordered(actual, [match for match in longest_matches if match[2]])


def test_removes_exactly_the_lines_in_long_repeated_runs(spark):
    rng = random.Random(14)
    common_lines = ["}", "Yes.", "a line", "a somewhat longer line"]

    def random_line():
        return (
            rng.choice(common_lines)
            if rng.random() < 0.85
            else f"unique {rng.random()}"
        )

    texts = [[random_line() for _ in range(rng.randrange(1, 12))] for _ in range(150)]
    rows = [(n, "\n".join(lines)) for n, lines in enumerate(texts)]
    result = remove_repeated_lines(documents(spark, rows), min_lines=2, min_chars=20)
    expected = remove_repeated_runs_reference(texts, 2, 20)
    assert_same_unordered(
        collect_rows(result, "doc_id", "text", "n_removed_lines"), expected
    )


def test_handles_edge_case_rows_blank_lines_and_common_footer(spark):
    footer = "All rights reserved, and a few more words to say so."
    changed = {
        (1, dict(edge_case_rows())[-5]): ("", 300, 1),
        (3, f"\nown\n\n  Yes.\r\n\n{footer}\n \nend\n"): ("\nown\n\nend\n", 2, 1),
        **{(n, f"Yes.\n{n}\n{footer}"): (f"Yes.\n{n}", 1, 1) for n in range(4, 100)},
    }
    unchanged = [*edge_case_rows(), (2, f"Yes.\n{footer}")]
    docs = documents(spark, [*unchanged, *changed])
    result = remove_repeated_lines(docs)
    assert_same_unordered(
        collect_rows(result, "doc_id", "text", "n_removed_lines", "n_removed_runs"),
        [(*row, 0, 0) for row in unchanged]
        + [(n, *output) for (n, _), output in changed.items()],
    )
    assert_columns_preserved(result, docs)


def test_removes_short_boilerplate_and_keeps_trivial_lines(spark):
    # These notices are synthetic test data.
    notices = [
        "All rights reserved.",
        "Privacy policy",
        "Advertisement",
        "版权所有",
        "Home\nHelp",
    ]
    rows, expected = [], []
    for n, notice in enumerate(notices * 2):
        body = f"body {n}\n}}\n}} else {{\nend {n}\nYes."
        rows.append((n, f"title {n}\n{notice}\n{body}"))
        expected.append(rows[-1] if n < len(notices) else (n, f"title {n}\n{body}"))
    assert_same_unordered(
        collect_rows(remove_repeated_lines(documents(spark, rows)), "doc_id", "text"),
        expected,
    )


def test_empty_input(spark):
    assert remove_repeated_lines(documents(spark, [])).isEmpty()
