"""Write and index WARC 1.1 archives: folders of files with one gzip member per record.

Tasks stream the files through PyArrow filesystems, so a folder can be any URI that PyArrow
supports, and a file can be larger than a task's memory.
"""

import base64
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterator, Sequence
from datetime import UTC, datetime
from itertools import batched, chain
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from paysieve.session import materialize, get_shuffle_partitions
from paysieve.sources.folders import HadoopFolder

SUFFIX = ".warc.gz"

_GZIP_FORMAT = 31
_GZIP_MAGIC = b"\x1f\x8b\x08"
_BUFFER_BYTES = 2**20
_CHUNK_BYTES = 2**12
_HEADER_BYTES = 2**16
_RANGES_PER_BATCH = 10_000
# Characters allowed in a URI besides letters and digits (RFC 3986).
_URI_SAFE_CHARS = "%/:?#[]@!$&'()*+,;=-._~"


def write_archive(
    pages: DataFrame, folder: str, captured_at: datetime, compression_level: int = 1
) -> DataFrame:
    """Write each (``page_id``, ``url``, ``html``) row as a resource record, one file per partition.

    Returns each ``file`` with its number of ``records``. Null HTML is written as an empty block, a
    null URL as about:blank, and duplicate rows as duplicate records. A file becomes visible only
    once it is complete, and a retried task overwrites it.
    """
    warc_date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(
            zip(*batch.columns, strict=True) for batch in batches
        )
        if (first_row := next(rows, None)) is None:
            return
        fs, path = FileSystem.from_uri(folder)
        fs.create_dir(path)
        file_name = f"pages-{TaskContext.get().partitionId():06d}{SUFFIX}"
        temp_path = f"{path}/.{uuid.uuid4().hex}.open"
        record_count = 0
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=_BUFFER_BYTES
        ) as file:
            for row in chain([first_row], rows):
                record = _build_record(*[value.as_py() for value in row], warc_date)
                file.write(zlib.compress(record, compression_level, _GZIP_FORMAT))
                record_count += 1
        fs.move(temp_path, f"{path}/{file_name}")
        yield pa.record_batch({"file": [file_name], "records": [record_count]})

    if list_files(pages.sparkSession, folder):
        raise FileExistsError(f"{folder} already holds an archive")
    columns = [F.col(name).cast("string").cast("binary") for name in ("url", "html")]
    manifest = pages.select("page_id", *columns).mapInArrow(
        write_partition, "file string, records long"
    )
    return materialize(manifest)


def list_files(spark: SparkSession, folder: str) -> list[str]:
    return [
        name for name in HadoopFolder(spark, folder).names() if name.endswith(SUFFIX)
    ]


def open_file(folder: str, file_name: str) -> BinaryIO:
    """Open an archive file for random-access reads. A missing file is treated as empty."""
    fs, path = FileSystem.from_uri(folder)
    try:
        return io.BufferedReader(
            fs.open_input_file(f"{path}/{file_name}"), _BUFFER_BYTES
        )
    except FileNotFoundError:
        return io.BytesIO()


def index_archive(
    spark: SparkSession, folder: str, file_names: Sequence[str]
) -> DataFrame:
    """Return contiguous byte ranges covering the given files, keyed by ``file_no`` and ``ordinal``.

    A record's range has its ``record_id`` and ``url``; both are null for ranges of unreadable
    bytes. Each file ends with a sentinel range of null ``length``, which covers any extra trailing
    bytes in a copy of the file.
    """
    schema = StructType.fromDDL(
        "file_no long, file string, ordinal long, offset long, length long, "
        "record_id string, url string"
    )
    arrow_schema = to_arrow_schema(schema)

    def scan_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with open_file(folder, entry["file"]) as file:
                rows = (
                    (*entry.values(), ordinal, *byte_range)
                    for ordinal, byte_range in enumerate(_scan_ranges(file))
                )
                for chunk in batched(rows, _RANGES_PER_BATCH):
                    yield pa.record_batch(
                        list(map(list, zip(*chunk, strict=True))), schema=arrow_schema
                    )

    listing = pa.table({"file_no": range(len(file_names)), "file": file_names})
    files = spark.createDataFrame(listing, "file_no long, file string")
    return files.repartition(
        min(len(file_names), get_shuffle_partitions(spark)) or 1
    ).mapInArrow(scan_files, schema)


def _build_record(
    page_id: int | None, url: bytes | None, html: bytes | None, date: str
) -> bytes:
    block = html or b""
    uri = quote(url or b"about:blank", _URI_SAFE_CHARS)
    digest = base64.b32encode(hashlib.sha256(block).digest()).decode()
    header = (
        "WARC/1.1",
        "WARC-Type: resource",
        f"WARC-Record-ID: <{uuid.uuid5(uuid.NAMESPACE_URL, f'{uri} {page_id} {digest}').urn}>",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {uri}",
        f"WARC-Block-Digest: sha256:{digest}",
        "Content-Type: text/html; charset=utf-8",
        f"Content-Length: {len(block)}",
    )
    return "\r\n".join(header).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _scan_ranges(
    file: BinaryIO,
) -> Iterator[tuple[int, int | None, str | None, str | None]]:
    file_size = file.seek(0, io.SEEK_END)
    last_end = offset = 0
    while offset < file_size:
        if (member := _read_gzip_member(file, offset)) is None:
            offset = _find_next_magic(file, offset + 1, file_size)
            continue
        if last_end < offset:
            yield last_end, offset - last_end, None, None
        length, header = member
        yield offset, length, _get_header_field(
            header, b"WARC-Record-ID"
        ), _get_header_field(header, b"WARC-Target-URI")
        last_end = offset = offset + length
    if last_end < file_size:
        yield last_end, file_size - last_end, None, None
    yield file_size, None, None, None


def _read_gzip_member(file: BinaryIO, offset: int) -> tuple[int, bytes] | None:
    """Return the compressed length and header of the record at ``offset``, or None if invalid."""
    file.seek(offset)
    decompressor = zlib.decompressobj(_GZIP_FORMAT)
    head = b""
    try:
        while not decompressor.eof and (chunk := file.read(_CHUNK_BYTES)):
            head += decompressor.decompress(chunk)[: _HEADER_BYTES - len(head)]
    except zlib.error:
        return None
    if not decompressor.eof or not head.startswith(b"WARC/"):
        return None
    return (
        file.tell() - len(decompressor.unused_data) - offset,
        head.partition(b"\r\n\r\n")[0],
    )


def _find_next_magic(file: BinaryIO, offset: int, file_size: int) -> int:
    for start in range(offset, file_size, _CHUNK_BYTES):
        file.seek(start)
        if (
            position := file.read(_CHUNK_BYTES + len(_GZIP_MAGIC) - 1).find(_GZIP_MAGIC)
        ) >= 0:
            return start + position
    return file_size


def _get_header_field(header: bytes, name: bytes) -> str | None:
    match = re.search(rb"(?im)^" + name + rb":[ \t]*([^\r\n]*)", header)
    return match and match[1].decode(errors="replace")
