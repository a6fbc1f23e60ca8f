"""Python workers are reused across stages, so each stage must release the memory it used."""

import random
import re
from concurrent.futures import ProcessPoolExecutor
from multiprocessing import get_context
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from pyspark.sql.types import StructType

from paysieve.llm.batches import map_text_batches
from paysieve.llm.corpus import tokenizer_file
from paysieve.llm.packing import TOKENIZER_FILE, _TextEncoder
from tests.llm.corpora import words


def run_in_subprocess(func):
    with ProcessPoolExecutor(1, get_context("spawn")) as executor:
        return executor.submit(func).result()


def measure_rss_mb_after_task(workload=lambda: None):
    """Run ``workload`` as a ``map_text_batches`` task and return this process's anonymous RSS in MB."""

    def process_batch(batch):
        workload()
        return batch.columns

    batches = [pa.record_batch({"text": ["a"]})]
    stub_df = SimpleNamespace(mapInArrow=lambda func, schema: list(func(batches)))
    map_text_batches(stub_df, process_batch, StructType().add("text", "string"))
    return (
        int(re.search(r"RssAnon:\s+(\d+)", Path("/proc/self/status").read_text())[1])
        / 1024
    )


def growth_by_working_arrays():
    retained_arrays = []

    def allocate_arrays():
        arrays = [np.ones(2**16, np.uint8) for _ in range(1600)]
        retained_arrays.extend(arrays[::-100])

    baseline_mb = measure_rss_mb_after_task()
    return measure_rss_mb_after_task(allocate_arrays) - baseline_mb


def growth_by_tokenizers():
    tokenizer_bytes = Path(tokenizer_file(TOKENIZER_FILE)).read_bytes()
    texts = pa.array([" ".join(words(random.Random(0), 40_000))])

    def encode_texts():
        _TextEncoder(tokenizer_bytes, shortcuts=True).encode(texts)

    rss_samples = [measure_rss_mb_after_task(encode_texts) for _ in range(5)]
    return rss_samples[-1] - rss_samples[0]


def test_task_releases_working_memory():
    assert run_in_subprocess(growth_by_working_arrays) < 10


def test_tokenizers_do_not_leak_memory_across_jobs():
    assert run_in_subprocess(growth_by_tokenizers) < 5
