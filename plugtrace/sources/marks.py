"""A durable record and a high-water mark, whose size and access cost do not grow with updates."""

import json
import random
import time
import uuid
from collections.abc import Callable
from contextlib import suppress
from dataclasses import dataclass

from pyspark.sql import SparkSession

from plugtrace.sources import files

_MAX_ATTEMPTS = 200
_RETRY_DELAY_SECONDS = 0.005


@dataclass(frozen=True)
class DurableRecord:
    """A small single-writer JSON record. Alternates between two files to survive torn writes."""

    spark: SparkSession
    folder: str

    def _newest(self) -> tuple[int, dict]:
        versions = {0: {}}
        for slot in range(2):
            with suppress(ValueError):
                version, record = json.loads(
                    files.read_text(self.spark, f"{self.folder}/{slot}")
                )
                versions[version] = record
        return max(versions), versions[max(versions)]

    def read(self) -> dict:
        """Return the latest fully written record, or an empty dict if there is none."""
        return self._newest()[1]

    def write(self, record: dict) -> None:
        """Replace the record."""
        version = self._newest()[0] + 1
        files.write_text(
            self.spark, f"{self.folder}/{version % 2}", json.dumps([version, record])
        )


@dataclass(frozen=True)
class HighWaterMark:
    """A lock-free monotonic counter shared by concurrent writers.

    The value is stored as the name of an empty file. Renaming it acts as a compare-and-swap: one
    writer succeeds and the others retry. Requires a file system with atomic renames.
    """

    spark: SparkSession
    folder: str
    initial: Callable[[], int]

    def advance(self, count: int) -> int:
        """Reserve the next ``count`` values and return the previous high-water mark."""
        return self._move(lambda current: current + count)

    def cover(self, value: int) -> None:
        """Raise the mark to at least ``value`` so that later reservations start above it."""
        self._move(lambda current: max(current, value))

    def _move(self, update: Callable[[int], int]) -> int:
        if not files.exists(self.spark, self.folder):
            self._create()
        for attempt in range(_MAX_ATTEMPTS):
            for current in map(int, files.list_visible_names(self.spark, self.folder)):
                old_path = f"{self.folder}/{current}"
                new_path = f"{self.folder}/{update(current)}"
                if old_path == new_path or files.try_rename(
                    self.spark, old_path, new_path
                ):
                    return current
            time.sleep(random.uniform(0, attempt * _RETRY_DELAY_SECONDS))
        raise OSError(f"cannot move the mark in {self.folder}")

    def _create(self) -> None:
        # If another writer creates the target first, the rename leaves this as a hidden subfolder.
        staging_path = f"{self.folder.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
        files.write_text(self.spark, f"{staging_path}/{self.initial()}", "")
        files.try_rename(self.spark, staging_path, self.folder)
