"""Small test corpora. All text, including personal data and insults, is synthetic."""

import random
from collections import Counter
from collections.abc import Iterable, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Document = tuple[int | None, str | None]

# Names of the operators' intermediate and output columns, plus two names that need quoting.
CONFLICTING_COLUMNS = [
    *"rest version node digest spans terms score Kept runs repeats start length words c0".split(),
    "a.b",
    "back`tick",
]


def words(rng: random.Random, count: int) -> list[str]:
    return [
        "".join(rng.choices("abcdefghiklmnoprstué", k=rng.randint(2, 8)))
        for _ in range(count)
    ]


def random_sentence(rng: random.Random, num_words: int = 10) -> str:
    return " ".join(words(rng, num_words)).capitalize() + "."


def random_paragraph(rng: random.Random, num_sentences: int) -> str:
    return " ".join(
        random_sentence(rng, rng.randint(6, 14)) for _ in range(num_sentences)
    )


def edge_case_rows() -> list[Document]:
    """Return rows with nulls, blank and very long texts, a duplicate row and a duplicate id."""
    rng = random.Random(0)
    duplicate_text = random_paragraph(rng, 8)
    null_id_text = random_paragraph(rng, 8)
    return [
        (-1, None),
        (-2, ""),
        (-3, " \t\r\n\n "),
        (-4, "x"),
        (-5, "\n".join(random_paragraph(rng, 20) for _ in range(300))),
        (
            -6,
            "ﬁ İΣ e\u0301 😀 漢字。終わり\u00a0▁ \x00 <s> <|endoftext|>\r\n\ufeff  end ",
        ),
        (-7, duplicate_text),
        (-7, duplicate_text),
        (2**62, random_paragraph(rng, 8)),
        (2**62, random_paragraph(rng, 9)),
        (None, null_id_text),
        (None, duplicate_text),
        (None, None),
    ]


def documents(
    spark: SparkSession, rows: Sequence[Document], partitions: int = 3
) -> DataFrame:
    """Build a DataFrame from ``rows``, adding an all-null column and ``CONFLICTING_COLUMNS``."""
    table = pa.table(
        {
            "doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64()),
            "text": pa.array([text for _, text in rows], pa.string()),
            "lang": pa.nulls(len(rows), pa.string()),
        }
    )
    extra_columns = [F.lit("own").alias(name) for name in CONFLICTING_COLUMNS]
    return (
        spark.createDataFrame(table).repartition(partitions).select("*", *extra_columns)
    )


def read_rows(
    data_dir: str, table_name: str = "documents", column: str = "text"
) -> list[tuple]:
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return list(
        zip(table["doc_id"].to_pylist(), table[column].to_pylist(), strict=True)
    )


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    table = df.select(*columns or ["*"]).toArrow()
    return list(zip(*table.to_pydict().values(), strict=True))


def assert_same_unordered(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows match, including duplicate counts, ignoring order."""
    actual_counts = Counter(map(repr, actual))
    expected_counts = Counter(map(repr, expected))
    extra, missing = (
        [row[:300] for row in rows]
        for rows in (actual_counts - expected_counts, expected_counts - actual_counts)
    )
    assert not extra and not missing, f"unexpected {extra[:3]}, missing {missing[:3]}"


def assert_columns_preserved(
    result: DataFrame, docs: DataFrame, *output_columns: str
) -> None:
    """Assert that ``docs`` columns come first and keep their values, except ``output_columns``."""
    assert result.columns[: len(docs.columns)] == docs.columns
    row = result.first().asDict()
    assert {
        row[name] for name in CONFLICTING_COLUMNS if name not in output_columns
    } == {"own"}
