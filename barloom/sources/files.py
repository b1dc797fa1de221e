"""File system helpers for any storage accessible through the session's Hadoop configuration."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession

# Reader and writer options that only affect file: paths. Hadoop's default local file system writes a checksum file
# for every file, although Parquet has its own checksums, and cannot open names with a colon, such as XQ:ABC.json.
RAW_LOCAL_FS_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


@dataclass(frozen=True)
class StoragePath:
    """A ``pathlib.Path``-like reference to a file or folder on shared storage."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> StoragePath:
        return StoragePath(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def pattern(self) -> str:
        """The path with glob characters escaped for Spark readers."""
        return re.sub(r"([\\*?\[\]{}])", r"\\\1", self.path)

    def absolute(self) -> str:
        """Return the absolute path, without scheme or host."""
        fs, path = self._resolve()
        return fs.makeQualified(path).toUri().getPath()

    def exists(self) -> bool:
        fs, path = self._resolve()
        return fs.exists(path)

    def is_folder(self) -> bool:
        fs, path = self._resolve()
        return fs.exists(path) and fs.getFileStatus(path).isDirectory()

    def names(self) -> Iterator[str]:
        """Lazily yield this folder's entry names in arbitrary order, or nothing if it does not exist."""
        fs, path = self._resolve()
        if fs.exists(path):
            entries = fs.listStatusIterator(path)
            while entries.hasNext():
                yield entries.next().getPath().getName()

    def is_fragmented(self, max_files_per_folder: int, min_file_bytes: int) -> bool:
        """Return whether this tree averages over ``max_files_per_folder`` and under ``min_file_bytes`` per file."""
        fs, path = self._resolve()
        summary = fs.getContentSummary(path)
        max_files = max(
            max_files_per_folder * summary.getDirectoryCount(),
            summary.getLength() / min_file_bytes,
        )
        return summary.getFileCount() > max_files

    def move_files(self, depth: int, target: StoragePath) -> None:
        """Move the part files ``depth`` levels below this folder to the same relative paths under ``target``."""
        fs, pattern = StoragePath(
            self.spark, f"{self.pattern}{'/*' * depth}/part-*"
        )._resolve()
        for status in fs.globStatus(pattern) or ():
            relative_path = "/".join(
                status.getPath().toString().split("/")[-depth - 1 :]
            )
            _, destination = (target / relative_path)._resolve()
            if not fs.rename(status.getPath(), destination):
                raise OSError(f"Could not move {relative_path} into {target.path}")

    def touch(self) -> None:
        """Create an empty marker file if it does not exist."""
        fs, path = self._resolve()
        fs.createNewFile(path)

    @contextmanager
    def scratch_folder(self) -> Iterator[StoragePath]:
        """Yield a temporary subfolder that is deleted if the block succeeds and retained if it fails."""
        folder = self / uuid.uuid4().hex
        fs, path = folder._resolve()
        fs.mkdirs(path)
        yield folder
        fs.delete(path, True)

    @contextmanager
    def flag(self, name: str) -> Iterator[None]:
        """Create a new marker file in this folder that is deleted if the block succeeds and retained if it fails."""
        fs, path = (self / name)._resolve()
        if not fs.createNewFile(path):
            raise FileExistsError(f"{self.path}/{name}")
        yield
        fs.delete(path, False)

    def _resolve(self):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path
