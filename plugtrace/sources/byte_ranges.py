"""Executor-side file operations that Spark's readers lack: full listings and byte-range reads.

This module is pickled by value, so executors need pyarrow but not this package.
"""

import codecs
import re
import sys
from collections.abc import Iterator
from fnmatch import fnmatchcase

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_LOOKBACK_BYTES = 1 << 16


def _resolve_path(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified, unescaped Hadoop path to a pyarrow file system and path."""
    scheme, authority, fs_path = re.fullmatch(
        r"(?s)([^:]+):(?://([^/]*))?(.*)", path
    ).groups()
    if scheme == "file":
        return fs.LocalFileSystem(), fs_path
    file_system, root = fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{authority}/"
    )
    return file_system, root.rstrip("/") + fs_path


def list_files(
    path: str, pattern: str, _: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the name and size of each matching file in a folder, or of the file at ``path``."""
    file_system, fs_path = _resolve_path(path)
    entries = [file_system.get_file_info(fs_path)]
    if not entries[0].is_file:
        entries = file_system.get_file_info(fs.FileSelector(fs_path))
        entries = [
            e for e in entries if e.is_file and fnmatchcase(e.base_name, pattern)
        ]
    names = [e.base_name for e in entries]
    sizes = [e.size for e in entries]
    yield pa.record_batch(
        {"file_name": pa.array(names, pa.string()), "size": pa.array(sizes, pa.int64())}
    )


def keep_files(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Filter to rows whose ``file_name`` is an existing file in ``folder``."""
    file_system, root = _resolve_path(folder)
    for batch in batches:
        entries = file_system.get_file_info(
            [f"{root}/{name}" for name in batch["file_name"].to_pylist()]
        )
        yield batch.filter(pa.array([entry.is_file for entry in entries], pa.bool_()))


def _offset_after_last_newline(data: bytes) -> int:
    return max(data.rfind(b"\n"), data.rfind(b"\r")) + 1


def _read_lines_in_range(
    file: pa.NativeFile, start: int, stop: int, is_last: bool
) -> list[bytes]:
    while start > 0:
        lookback = min(start, _LOOKBACK_BYTES)
        line_offset = _offset_after_last_newline(
            file.read_at(lookback, start - lookback)
        )
        start += line_offset - lookback
        if line_offset:
            break
    data = file.read_at(stop - start, start)
    if len(data) < stop - start:
        raise OSError("a log file became shorter while it was read")
    if start == 0:
        data = data.removeprefix(codecs.BOM_UTF8)
    return (data if is_last else data[: _offset_after_last_newline(data)]).splitlines()


def read_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each byte range, yield the lines whose terminator falls within it.

    Files can therefore be split at any offset, and a partially written line is deferred to a
    later range. Only a range marked ``is_last`` also includes an unterminated final line.
    """
    for split in (row for batch in batches for row in batch.to_pylist()):
        file_system, fs_path = _resolve_path(split["path"])
        with file_system.open_input_file(fs_path) as file:
            lines = _read_lines_in_range(
                file, split["start"], split["stop"], split["is_last"]
            )
        metadata = {
            key: pa.repeat(split[key], len(lines))
            for key in ("file_name", "split_start")
        }
        yield pa.record_batch({**metadata, "line_text": pa.array(lines, pa.binary())})
