"""Store token ids as length-delimited binary records, with an offset index for shuffled reads.

A dataset is a folder with ``records/*.rec`` and the Parquet table ``index``. Sorted by name, the
files contain the documents in ascending id order. All numbers are little-endian::

    record  = length u64 | checksum of length u32 | payload | checksum of payload u32
    payload = document id i64 | has-id flag u8 | bytes per token u8 | token ids

Checksums are CRC-32, masked by a rotation and an addition so that they stay reliable for data with
embedded checksums. Readers return token ids as binary values of packed unsigned 32-bit integers.
"""

import struct
import uuid
import zlib
from collections.abc import Iterator
from itertools import chain
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, xxhash64

from plugtrace.llm.batches import (
    sizes_to_offsets,
    map_batches,
    configure_workers,
    iter_batch_ranges,
    text_of,
)
from plugtrace.llm.tokens import ENCODING_BATCH_BYTES, Vocabulary

INDEX_SCHEMA = "doc_id long, file string, offset long, size long, n_tokens long"

_MASK_INCREMENT = 0xA282EAD8
_LENGTH = struct.Struct("<Q")
_CHECKSUM = struct.Struct("<I")
_DOCUMENT = struct.Struct("<q?B")
_BUFFER_BYTES = 2 << 20


class CorruptRecord(ValueError):
    """Raised when a record is missing, is truncated, or fails checksum verification."""


def compute_masked_checksum(data: bytes) -> bytes:
    """Return the masked CRC-32 of ``data`` as four bytes."""
    crc = zlib.crc32(data)
    return _CHECKSUM.pack(((crc >> 15 | crc << 17) + _MASK_INCREMENT) & 0xFFFFFFFF)


def frame(doc_id: int | None, ids: np.ndarray) -> bytes:
    """Serialize one document as a record."""
    payload = (
        _DOCUMENT.pack(doc_id or 0, doc_id is not None, ids.itemsize) + ids.tobytes()
    )
    length = _LENGTH.pack(len(payload))
    return b"".join(
        [
            length,
            compute_masked_checksum(length),
            payload,
            compute_masked_checksum(payload),
        ]
    )


def read_record(stream: pa.NativeFile) -> tuple[int | None, bytes]:
    """Read and verify the next record in the stream; return its document id and token ids."""

    def read_and_verify(size: int) -> bytes:
        data = stream.read(size)
        if len(data) < size or stream.read(_CHECKSUM.size) != compute_masked_checksum(
            data
        ):
            raise CorruptRecord("a record is cut off or does not match its checksum")
        return data

    payload = read_and_verify(*_LENGTH.unpack(read_and_verify(_LENGTH.size)))
    doc_id, has_id, bytes_per_token = _DOCUMENT.unpack_from(payload)
    ids = np.frombuffer(payload, f"<u{bytes_per_token}", offset=_DOCUMENT.size)
    return doc_id if has_id else None, ids.astype("<u4").tobytes()


def _resolve_record_folder(folder: str) -> tuple[fs.FileSystem, str]:
    location = urlparse(f"{folder}/records", allow_fragments=False)
    if location.scheme in ("", "file"):
        return fs.LocalFileSystem(), location.path
    return fs.FileSystem.from_uri(location.geturl())


def _qualify_path(spark: SparkSession, folder: str) -> str:
    """Return a fully qualified URI so that Python tasks and Spark resolve the same folder."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return (
        path.getFileSystem(spark._jsc.hadoopConfiguration())
        .makeQualified(path)
        .toString()
    )


def write_records(
    documents: DataFrame,
    folder: str,
    vocabulary: Vocabulary,
    end_id: int,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> None:
    """Tokenize each text in full, append ``end_id``, and write a new dataset in ascending id order.

    Each shuffle partition is streamed to a temporary file that is renamed on completion.
    Task retries write identical bytes, and the index is committed last. ``folder`` must be
    accessible from all executors, and the write fails if it already contains a dataset.

    Null or empty text is encoded as just ``end_id``. Null ids sort first. Duplicate rows are written
    as separate records, and rows with the same id are ordered by text hash. Empty input produces
    an empty index and no record files. Other columns are not read.
    """
    folder = _qualify_path(documents.sparkSession, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_batch = next(batches, None)
        if first_batch is None:
            return
        filesystem, root = _resolve_record_folder(folder)
        filename = f"part-{TaskContext.get().partitionId():08d}.rec"
        temp_path = f"{root}/.{filename}.{uuid.uuid4().hex}"
        bytes_written = 0
        filesystem.create_dir(root)
        with filesystem.open_output_stream(temp_path, compression=None) as stream:
            for batch in chain([first_batch], batches):
                ids = vocabulary.encode(batch["text"], end_id)
                sequences = np.split(ids.values, ids.bounds[1:-1])
                records = list(map(frame, batch["doc_id"].to_pylist(), sequences))
                offsets = bytes_written + sizes_to_offsets(
                    [len(record) for record in records]
                )
                bytes_written += stream.write(b"".join(records))
                location_columns = {
                    "file": [filename] * len(batch),
                    "offset": offsets[:-1],
                }
                size_columns = {"size": np.diff(offsets), "n_tokens": ids.sizes}
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"], **location_columns, **size_columns}
                )
        filesystem.move(temp_path, f"{root}/{filename}")

    texts = documents.select(
        col(id_column).cast("long").alias("doc_id"),
        xxhash64(text_column).alias("text_hash"),
        text_of(text_column).alias("text"),
    )
    sort_keys = ["doc_id", "text_hash"]
    sorted_texts = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    index = map_batches(
        sorted_texts, write_partition, INDEX_SCHEMA, limit=ENCODING_BATCH_BYTES
    )
    index.write.parquet(f"{folder}/index")


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Return the file, byte offset, size and token count of every record."""
    return spark.read.schema(INDEX_SCHEMA).parquet(f"{folder}/index")


def _to_record_batch(records: list[tuple[int | None, bytes]]) -> pa.RecordBatch:
    doc_ids, ids = zip(*records)
    return pa.record_batch(
        {"doc_id": pa.array(doc_ids, pa.int64()), "ids": pa.array(ids)}
    )


def scan_records(spark: SparkSession, folder: str) -> DataFrame:
    """Scan all files in parallel, reading each sequentially and verifying every checksum.

    Returns ``doc_id``, ``ids`` and ``start``, the total token count of all preceding records.
    """
    folder = _qualify_path(spark, folder)

    def scan_file(file: str, records: int, start: int) -> Iterator[pa.RecordBatch]:
        filesystem, root = _resolve_record_folder(folder)
        with filesystem.open_input_stream(
            f"{root}/{file}", None, _BUFFER_BYTES
        ) as stream:
            while records:
                buffer, starts = [], [start]
                while (
                    len(buffer) < records and 4 * (starts[-1] - start) < _BUFFER_BYTES
                ):
                    buffer.append(read_record(stream))
                    starts.append(starts[-1] + len(buffer[-1][1]) // 4)
                records, start = records - len(buffer), starts.pop()
                yield _to_record_batch(buffer).append_column("start", pa.array(starts))

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for entry in batch.to_pylist():
                yield from scan_file(**entry)

    file_totals = (
        read_index(spark, folder)
        .groupBy("file")
        .agg(count("*").alias("records"), F.sum("n_tokens").alias("tokens"))
    )
    start = F.sum("tokens").over(Window.orderBy("file")) - col("tokens")
    manifest = file_totals.select("file", "records", start.alias("start"))
    configure_workers()
    return manifest.repartition(max(1, file_totals.count())).mapInArrow(
        scan_partition, "doc_id long, ids binary, start long"
    )


def fetch_records(index_entries: DataFrame, folder: str) -> DataFrame:
    """Read ``doc_id`` and ``ids`` for the records in ``index_entries``, preserving their order."""
    folder = _qualify_path(index_entries.sparkSession, folder)

    def fetch_batch(entries: list[dict]) -> pa.RecordBatch:
        filesystem, root = _resolve_record_folder(folder)
        positions_by_file = {}
        records = [None] * len(entries)
        for position, entry in enumerate(entries):
            positions_by_file.setdefault(entry["file"], []).append(position)
        for file, positions in positions_by_file.items():
            with filesystem.open_input_file(f"{root}/{file}") as reader:
                for position in positions:
                    data = reader.read_at(
                        entries[position]["size"], entries[position]["offset"]
                    )
                    records[position] = read_record(pa.BufferReader(data))
        return _to_record_batch(records)

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in iter_batch_ranges(
                sizes_to_offsets(batch["size"].to_numpy()), _BUFFER_BYTES
            ):
                yield fetch_batch(batch[start:end].to_pylist())

    configure_workers()
    return index_entries.select("file", "offset", "size").mapInArrow(
        fetch_partition, "doc_id long, ids binary"
    )


def read_shuffled(spark: SparkSession, folder: str, seed: int) -> DataFrame:
    """Read every record once, in an order determined by ``seed``. Only the index is shuffled."""
    sort_key = xxhash64(lit(seed), "file", "offset")
    return fetch_records(read_index(spark, folder).orderBy(sort_key), folder)
