import random
import struct

import pytest
from tokenizers import Tokenizer

from corpus_pipeline import STAGES, mask_personal_data, run
from paysieve.llm.corpus import tokenizer_file
from paysieve.llm.packing import TOKENIZER_FILE
from tests.llm.corpora import (
    assert_same_unordered,
    documents,
    edge_case_rows,
    random_paragraph,
    collect_rows,
)


def write_corpus(spark, folder, rows, labels):
    documents(spark, rows).write.parquet(f"{folder}/documents.parquet")
    labels_df = spark.createDataFrame(labels, "doc_id long, toxic int")
    labels_df.write.parquet(f"{folder}/labels.parquet")


def test_pipeline_applies_every_stage_and_preserves_edge_case_rows(spark, folder):
    rng = random.Random(17)
    clean_rows = [(n, random_paragraph(rng, 12)) for n in range(60)]
    # The insult and the email address are synthetic test data.
    toxic_rows = [(n, f"{random_paragraph(rng, 3)} You qwvort.") for n in range(60, 80)]
    unique_text = random_paragraph(rng, 3)
    injected_rows = [
        (100, f"{random_paragraph(rng, 3)} What a qwvort!"),
        (101, clean_rows[1][1]),
        (102, f"{unique_text}\n{clean_rows[2][1]}"),
        (103, f"{clean_rows[3][1]} Nearly."),
        (104, "Write to Quillon, q@example.org, today."),
        (105, "Write to us quickly, today."),
    ]
    labels = [(n, int(n >= 60)) for n in range(80)]
    write_corpus(
        spark,
        folder,
        [*clean_rows, *toxic_rows, *injected_rows, *edge_case_rows()],
        labels,
    )

    # At this corpus size, a term or stem that occurs in only one other text discloses the email.
    masked_text = "[REDACTED] to [REDACTED], [EMAIL], tod*."
    retained_rows = {
        *clean_rows,
        (102, unique_text),
        (104, masked_text),
        injected_rows[-1],
        *edge_case_rows(),
    }
    tokenizer = Tokenizer.from_file(tokenizer_file(TOKENIZER_FILE))
    expected = []
    for doc_id, text in retained_rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        packed = struct.pack(f"<{len(ids)}I", *ids)
        expected += [
            (doc_id, start, packed[4 * start :][: 4 * 2048])
            for start in range(0, len(ids), 2048)
        ]
    assert_same_unordered(
        collect_rows(run(spark, folder), "doc_id", "start", "ids"), expected
    )


def test_n_chars_is_recomputed_when_text_changes(spark, folder):
    docs = spark.createDataFrame(
        [(1, "a@b.cd", 6)], "doc_id long, text string, n_chars long"
    )
    assert collect_rows(mask_personal_data(spark, docs, folder)) == [(1, "[EMAIL]", 7)]


@pytest.mark.parametrize(("name", "stage"), STAGES)
def test_stage_accepts_empty_input_and_preserves_schema(spark, folder, name, stage):
    write_corpus(spark, folder, [], [])
    docs = documents(spark, [])
    result = stage(spark, docs, folder)
    assert result.isEmpty()
    assert (result.dtypes == docs.dtypes) == (name != STAGES[-1][0])
