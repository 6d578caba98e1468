"""Read and write pages as dictionary-compressed WARC files.

Files follow the WARC Zstandard format: a skippable frame containing the dictionary, then one frame
per record. This allows random access to any record, while headers and markup common to the records
are stored once per file.

Executors read and write through ``pyarrow.fs``, so the folder must be accessible to it from every
node. Each task attempt writes uniquely named files, and only the attempt that Spark commits adds
them to the index. Readers only use indexed files, so an executor failure cannot drop or duplicate
records.
"""

from __future__ import annotations

import hashlib
import io
import string
import struct
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import batched, chain
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, sha2, when

from logweir.folders import Folder
from logweir.llm.tasks import (
    Columns,
    hash_fraction,
    map_partitions,
    sample_approx,
    normalize_text,
)
from logweir.operators.joins import lookup_join

# The magic number of the dictionary frame, and the WARC profile of revisit records.
DICTIONARY_MAGIC = 0x184D2A5D
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# Placeholder target URI for pages without a URL.
NO_URL = "about:blank"

# Larger records gain little from a dictionary, so they are excluded from its training sample.
MAX_SAMPLE_RECORD_BYTES = 2**16

INDEX_SCHEMA = "page_id long, file string, offset long, length long"
WARC_RECORD_SCHEMA = """
    page_id long, url string, record_type string, refers_to long,
    payload_bytes long, payload_digest string, payload binary"""

_FRAME_HEADER = struct.Struct("<II")
_BATCH_BYTES = 4 * 2**20


def write_archive(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 100,
    dictionary_bytes: int = 112_640,
    sample_records: int = 2_000,
    level: int = 3,
    file_bytes: int = 2**30,
) -> DataFrame:
    """Archive ``page_id``, ``url`` and ``html`` in a new ``folder`` and return the record index.

    The payload is the UTF-8 encoded HTML, or empty if the HTML is null. Payloads of at least
    ``min_revisit_bytes`` are deduplicated: the page with the lowest ID is written as a response and
    the rest as revisits. Null IDs sort last, and rows tied for the lowest ID are all responses.
    Every row produces a record, other columns are ignored, and empty input writes no WARC files.

    The dictionary is trained on at most ``sample_records`` records, sampled across all pages.
    """
    spark = pages.sparkSession
    target = Folder(spark, folder)
    if target.exists():
        raise FileExistsError(folder)
    target.make()
    folder = target.uri
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"

    payload = normalize_text("html").cast("binary").alias("payload")
    payloads = pages.select("page_id", normalize_text("url").alias("url"), payload)
    originals = _find_original_pages(payloads, min_revisit_bytes)
    dictionary = spark.sparkContext.broadcast(
        _train_dictionary(
            _sample_records(payloads, sample_records, date), dictionary_bytes, level
        )
    )
    is_revisit = col("original.page_id").isNotNull() & ~col("page_id").eqNullSafe(
        col("original.page_id")
    )
    records_df = lookup_join(
        _with_size_and_digest(payloads), originals, ["digest"], "left"
    ).withColumns(
        {
            "original": when(is_revisit, col("original")),
            "payload": when(~is_revisit, col("payload")),
        }
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        rows = (row for batch in batches for row in batch.to_pylist())
        records = ((row["page_id"], _build_record(date, **row)) for row in rows)
        index_entries = _write_files(
            records, folder, dictionary.value, level, file_bytes
        )
        return (list(zip(*chunk)) for chunk in batched(index_entries, 10_000))

    map_partitions(records_df, write_partition, INDEX_SCHEMA).write.parquet(
        (target / "index").path
    )
    return read_index(spark, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``file``, ``offset`` and ``length`` of each page's record."""
    return spark.read.schema(INDEX_SCHEMA).parquet(
        (Folder(spark, folder) / "index").path
    )


def read_archive(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """Stream every file in an archive and return its records, verifying each response's digest.

    A revisit record has the size and digest of the full payload, the original page's ID in
    ``refers_to``, and a null ``payload``. If ``payloads`` is False, ``payload`` is always null.
    """
    files, folder = (
        read_index(spark, folder).select("file").distinct(),
        Folder(spark, folder).uri,
    )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for filename in (
            name for batch in batches for name in batch["file"].to_pylist()
        ):
            rows, buffered_bytes = [], 0
            for *fields, payload in _read_file(folder, filename):
                rows.append((*fields, payload if payloads else None))
                buffered_bytes += 256 + len(rows[-1][-1] or b"")
                if buffered_bytes > _BATCH_BYTES:
                    yield list(zip(*rows))
                    rows, buffered_bytes = [], 0
            if rows:
                yield list(zip(*rows))

    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return map_partitions(
        files.repartition(num_partitions), read_partition, WARC_RECORD_SCHEMA
    )


def read_record(folder: str, file: str, offset: int, length: int) -> bytes:
    """Read and decompress the record referenced by an index row."""
    fs, root = FileSystem.from_uri(folder)
    with fs.open_input_file(f"{root}/{file}") as source:
        return _load_decompressor(source).decompress(source.read_at(length, offset))


def _with_size_and_digest(payloads: DataFrame) -> DataFrame:
    return payloads.withColumns(
        {"size": F.length("payload"), "digest": sha2("payload", 256)}
    )


def _find_original_pages(payloads: DataFrame, min_bytes: int) -> DataFrame:
    """Return the lowest-ID page for each duplicated payload, shuffling digests but not payloads."""
    page = when(col("page_id").isNotNull(), F.struct("page_id", "url"))
    return (
        _with_size_and_digest(payloads)
        .filter(col("size") >= min_bytes)
        .groupBy("digest")
        .agg(F.min(page).alias("original"), count("*").alias("pages"))
        .filter(col("pages") > 1)
        .drop("pages")
    )


def _sample_records(payloads: DataFrame, size: int, date: str) -> list[bytes]:
    sampled_df = _with_size_and_digest(sample_approx(payloads, size, "page_id"))
    eligible_df = sampled_df.filter(
        col("size") + F.length("url") <= MAX_SAMPLE_RECORD_BYTES
    )
    rows = eligible_df.orderBy(hash_fraction("page_id"), "digest").limit(size).collect()
    return [_build_record(date, **row.asDict()) for row in rows]


def _train_dictionary(records: list[bytes], size: int, level: int) -> bytes:
    """Train a dictionary, always adding empty records so that the trainer has enough samples."""
    digest = hashlib.sha256().hexdigest()
    samples = records + [
        _build_record("", page_id, "", b"", 0, digest) for page_id in range(16)
    ]
    return zstandard.train_dictionary(size, samples, k=512, d=8, level=level).as_bytes()


def _build_record(
    date: str,
    page_id: int | None,
    url: str,
    payload: bytes | None,
    size: int,
    digest: str,
    original: dict | None = None,
) -> bytes:
    """Serialize a response record, or a revisit with only HTTP headers if ``original`` is set."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}"
    block = http.encode() + b"\r\n\r\n" + (payload or b"")
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(digest, page_id, url),
        "WARC-Date": date,
        "WARC-Target-URI": _escape_uri(url),
        "WARC-Page-ID": page_id,
        "WARC-Payload-Digest": f"sha256:{digest}",
    }
    if original:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(digest, **original),
            "WARC-Refers-To-Target-URI": _escape_uri(original["url"]),
            "WARC-Refers-To-Date": date,
            "WARC-Refers-To-Page-ID": original["page_id"],
        }
    fields |= {
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return f"WARC/1.1\r\n{header}\r\n".encode() + block + b"\r\n\r\n"


def _record_id(digest: str, page_id: int | None, url: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{digest} {page_id} {url}').urn}>"


def _escape_uri(url: str) -> str:
    """Percent-encode spaces, line breaks and non-ASCII characters, which would break the header."""
    return quote(url, safe=string.punctuation) or NO_URL


def _write_files(
    records: Iterator[tuple[int, bytes]],
    folder: str,
    dictionary: bytes,
    level: int,
    file_bytes: int,
) -> Iterator[tuple]:
    """Write records to files of about ``file_bytes`` bytes and yield their index entries."""
    fs, root = FileSystem.from_uri(folder)
    compressor = zstandard.ZstdCompressor(
        level, zstandard.ZstdCompressionDict(dictionary), write_checksum=True
    )
    for first_record in records:
        filename = f"{uuid.uuid4().hex}.warc.zst"
        with fs.open_output_stream(f"{root}/{filename}", compression=None) as file:
            offset = file.write(
                _FRAME_HEADER.pack(DICTIONARY_MAGIC, len(dictionary)) + dictionary
            )
            for page_id, record in chain([first_record], records):
                length = file.write(compressor.compress(record))
                yield page_id, filename, offset, length
                offset += length
                if offset >= file_bytes:
                    break


def _load_decompressor(source: BinaryIO) -> zstandard.ZstdDecompressor:
    """Create a decompressor from the dictionary frame at the start of a file."""
    magic, size = _FRAME_HEADER.unpack(source.read(_FRAME_HEADER.size))
    if magic != DICTIONARY_MAGIC:
        raise ValueError("The file does not begin with a dictionary frame")
    return zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(source.read(size)))


def _read_file(folder: str, filename: str) -> Iterator[tuple]:
    fs, root = FileSystem.from_uri(folder)
    with fs.open_input_stream(f"{root}/{filename}", compression=None) as source:
        frame_reader = _load_decompressor(source).stream_reader(
            source, read_across_frames=True
        )
        stream = io.BufferedReader(frame_reader)
        while stream.readline():
            fields = _parse_header_fields(iter(stream.readline, b"\r\n"))
            block = stream.read(int(fields["Content-Length"]))
            if stream.read(4) != b"\r\n\r\n":
                raise ValueError(
                    f"{filename} ends within record {fields['WARC-Record-ID']}"
                )
            yield _parse_record(fields, block)


def _parse_header_fields(lines: Iterable[bytes]) -> dict[str, str]:
    return dict(line.decode().rstrip().split(": ", 1) for line in lines)


def _parse_record(fields: dict[str, str], block: bytes) -> tuple:
    http, _, payload = block.partition(b"\r\n\r\n")
    record_type = fields["WARC-Type"]
    digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
    if record_type == "revisit":
        size = int(_parse_header_fields(http.splitlines()[1:])["Content-Length"])
        payload = None
    elif hashlib.sha256(payload).hexdigest() == digest:
        size = len(payload)
    else:
        raise ValueError(
            f"The payload of {fields['WARC-Record-ID']} does not match its digest"
        )
    page_id, refers_to = (
        int(fields[name]) if name in fields else None
        for name in ("WARC-Page-ID", "WARC-Refers-To-Page-ID")
    )
    return (
        page_id,
        fields["WARC-Target-URI"],
        record_type,
        refers_to,
        size,
        digest,
        payload,
    )
