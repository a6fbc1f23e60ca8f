"""Corpus table I/O, document keys, and helpers for passing extra columns through operators."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.session import new_scratch_path

DOCUMENT_KEY = ["doc_id", "version"]
# Lower than the broadcast limit for payments, since these tasks need most of their memory for text.
BROADCAST_BYTES = 32 * 2**20


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary in ``tokenizer_dir``, which defaults to $TOKENIZER_DIR."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def stored(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as Parquet in the shared scratch directory, which survives executor loss.

    Unlike a checkpoint, it is compressed, supports column pruning and gives the optimizer accurate
    size statistics.
    """
    path = new_scratch_path(df.sparkSession, "corpus")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    return docs.select(_doc_id(), _text_or_empty().alias("text"))


def with_version(df: DataFrame) -> DataFrame:
    """Add ``version``, the text hash in ``DOCUMENT_KEY`` that distinguishes texts sharing an id."""
    return df.withColumn("version", F.hash(_text_or_empty()))


def select_comparable_texts(docs: DataFrame) -> DataFrame:
    """Select ``DOCUMENT_KEY`` and ``text`` for comparison, excluding documents with a null id."""
    return with_version(select_texts(docs)).filter(F.col("doc_id").isNotNull())


def wrap_documents(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``; nest all non-text columns in ``rest`` to avoid collisions."""
    passthrough_columns = [
        F.col("`" + name.replace("`", "``") + "`").alias(f"c{i}")
        for i, name in enumerate(docs.columns)
        if name.lower() != "text"
    ]
    text = F.col("text").cast("string").alias("text")
    return docs.select(_doc_id(), text, F.struct(*passthrough_columns).alias("rest"))


def unwrap_documents(wrapped_df: DataFrame, docs: DataFrame) -> DataFrame:
    """Reverse ``wrap_documents``, restoring the columns of ``docs``.

    Top-level columns other than ``rest`` replace the originals of the same name or are appended.
    """
    result_columns = {
        name: F.col(name) for name in wrapped_df.columns if name != "rest"
    }
    doc_columns = [
        result_columns.pop(name.lower(), F.col(f"rest.c{i}").alias(name))
        for i, name in enumerate(docs.columns)
    ]
    return wrapped_df.select(*doc_columns, *result_columns.values())


def _doc_id() -> Column:
    return F.col("doc_id").cast("long").alias("doc_id")


def _text_or_empty() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))
