"""Hadoop file system helpers for operations that Spark's readers and writers do not provide."""

import uuid
from collections.abc import Iterator
from contextlib import closing

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def _get_jvm_class(spark: SparkSession, name: str):
    return getattr(spark._jvm, name)


def locate(spark: SparkSession, path: str) -> tuple:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = _get_jvm_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def locate_without_checksums(spark: SparkSession, path: str) -> tuple:
    """Like ``locate``, but bypass local checksum files, which fail on names containing a colon."""
    file_system, hadoop_path = locate(spark, path)
    is_local = file_system.getUri().getScheme() == "file"
    return file_system.getRawFileSystem() if is_local else file_system, hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    file_system, hadoop_path = locate(spark, path)
    return file_system.exists(hadoop_path)


def is_hidden(name: str) -> bool:
    """Return whether Spark's readers ignore a file or folder with this name."""
    return name.startswith(("_", "."))


def list_visible_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted non-hidden names in a folder, or an empty list if it is missing."""
    file_system, hadoop_path = locate(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    names = (entry.getPath().getName() for entry in file_system.listStatus(hadoop_path))
    return sorted(name for name in names if not is_hidden(name))


def has_data_files(spark: SparkSession, folder: str) -> bool:
    """Return whether a folder or its subfolders contain a file that Spark would read."""
    file_system, hadoop_path = locate(spark, folder)
    if not file_system.exists(hadoop_path):
        return False
    entries = file_system.listStatusIterator(hadoop_path)
    while entries.hasNext():
        entry = entries.next()
        name = entry.getPath().getName()
        if not is_hidden(name) and (
            entry.isFile() or has_data_files(spark, f"{folder}/{name}")
        ):
            return True
    return False


def list_paths_at_depth(spark: SparkSession, folder: str, depth: int) -> Iterator[str]:
    """Yield the non-hidden relative paths exactly ``depth`` levels below a folder, in order."""
    for name in list_visible_names(spark, folder):
        if depth == 1:
            yield name
        else:
            yield from (
                f"{name}/{p}"
                for p in list_paths_at_depth(spark, f"{folder}/{name}", depth - 1)
            )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, which resolves the same way on any machine."""
    file_system, hadoop_path = locate(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is an existing file rather than a folder."""
    file_system, hadoop_path = locate(spark, path)
    return file_system.isFile(hadoop_path)


def size(spark: SparkSession, path: str) -> int:
    """Return the file size in bytes."""
    file_system, hadoop_path = locate(spark, path)
    return file_system.getFileStatus(hadoop_path).getLen()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file, returning an empty string if it is missing."""
    file_system, hadoop_path = locate_without_checksums(spark, path)
    if not file_system.exists(hadoop_path):
        return ""
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, creating parent folders as needed."""
    file_system, hadoop_path = locate_without_checksums(spark, path)
    with closing(file_system.create(hadoop_path, True)) as stream:
        stream.write(text.encode())


def require_safe_overwrite(spark: SparkSession, folder: str, prefix: str) -> None:
    """Raise if any visible entry lacks the job's output ``prefix``, to protect unrelated data."""
    unexpected = [
        name
        for name in list_visible_names(spark, folder)
        if not name.startswith(prefix)
    ]
    if unexpected:
        raise ValueError(
            f"refusing to overwrite {folder}, which also holds {unexpected[0]!r}"
        )


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder and its parents if they do not exist."""
    file_system, hadoop_path = locate(spark, folder)
    file_system.mkdirs(hadoop_path)


def try_rename(spark: SparkSession, path: str, new_path: str) -> bool:
    """Rename a path. Return True on success, or False if, say, another writer moved it first."""
    file_system, source = locate_without_checksums(spark, path)
    try:
        return file_system.rename(source, locate(spark, new_path)[1])
    except Py4JJavaError:
        if file_system.exists(source):
            raise
        return False


def publish(spark: SparkSession, staged: str, path: str) -> None:
    """Move staged output to its final path, which must not already exist."""
    file_system, target = locate(spark, path)
    if not file_system.exists(target.getParent()):
        file_system.mkdirs(target.getParent())
    if file_system.exists(target) or not try_rename(spark, staged, path):
        raise OSError(f"cannot publish {staged} as {path}")


class StagingFolder:
    """A hidden, uniquely named folder for staging output. No other folders are ever deleted."""

    def __init__(self, spark: SparkSession, parent: str):
        self.path = f"{parent}/_work-{uuid.uuid4().hex}"
        self._file_system, self._location = locate(spark, self.path)

    def remove(self) -> None:
        """Delete the folder and any remaining contents."""
        self._file_system.delete(self._location, True)

    def __enter__(self) -> str:
        return self.path

    def __exit__(self, *_: object) -> None:
        self.remove()
