"""Preprocess raw documents into packed training sequences.

    spark-submit corpus_pipeline.py <directory with documents and labels> <new output directory>

Each stage is a function of ``(spark, docs, sf_dir)``. All but the last preserve their input
columns. ``run`` materializes each result in the shared scratch directory for the next stage.

Edge cases follow the operators (see ``paysieve.llm``): null, empty and very long texts and rows
with a null id pass through, the third stage drops duplicate rows, and empty input gives empty
output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.llm import line_runs, near_duplicates, packing, personal_data, toxicity
from paysieve.llm.corpus import (
    read_table,
    stored,
    tokenizer_file,
    unwrap_documents,
    wrap_documents,
)
from paysieve.session import build_session


def drop_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train on the labels in ``sf_dir`` and drop toxic documents. Null and empty texts are kept."""
    model = toxicity.train_model(docs, toxicity.training_labels(spark, sf_dir))
    return toxicity.drop_toxic(docs, model)


def delete_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate line sequences, keeping the first, and drop documents left blank as a result."""
    deduped_df = line_runs.remove_repeated_lines(wrap_documents(docs))
    became_blank = (F.col("n_removed_lines") > 0) & ~F.col("text").rlike(r"(?U)\S")
    return _unwrap_with_updated_text(deduped_df.filter(~became_blank), docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster. Texts without words are not clustered."""
    return near_duplicates.drop_near_duplicates(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask personal identifiers and the terms that reveal them. No rows are dropped."""
    return _unwrap_with_updated_text(personal_data.sanitize(wrap_documents(docs)), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and its position in a sequence."""
    packed_df = packing.pack_documents(docs, tokenizer_file(packing.TOKENIZER_FILE))
    return packed_df.withColumn("ids_crc32", F.crc32("ids"))


def _unwrap_with_updated_text(wrapped_df: DataFrame, docs: DataFrame) -> DataFrame:
    """Unwrap ``wrapped_df`` to the columns of ``docs`` and recompute ``n_chars`` if present."""
    updated_df = unwrap_documents(wrapped_df.select("rest", "text"), docs)
    if "n_chars" not in docs.columns:
        return updated_df
    return updated_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("line_dedup", delete_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("pii", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the padded sequences")
    arguments = parser.parse_args(argv)
    chunks_df = run(build_session("corpus-pipeline"), arguments.corpus)
    packing.assemble_sequences(chunks_df).write.parquet(arguments.output)


if __name__ == "__main__":
    main()
