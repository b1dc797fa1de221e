"""Reader for raw folders with one JSON file per symbol: ``[errors/]<source>/YYYY/MM/DD/<symbol>.json``."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, regexp_replace, substr, xxhash64

from barloom.functions.paths import percent_decode
from barloom.providers import SOURCES
from barloom.session import configure_session
from barloom.sources.files import RAW_LOCAL_FS_OPTIONS, StoragePath


def read_raw_folder(
    spark: SparkSession,
    root: str,
    start_date: date | None = None,
    end_date: date | None = None,
) -> DataFrame:
    """Read one row per file under ``root``, using the write log's schema so that jobs accept either input.

    ``path`` is relative to the root and ``written_at`` is the file's modification time. If either date is given, only
    provider folders in that inclusive range are listed. Missing folders produce no rows and the same schema.
    """
    configure_session(spark)
    root_path = StoragePath(spark, str(root))
    folders = [root_path]
    if start_date or end_date:
        start, end = (
            day.isoformat().split("-")
            for day in (start_date or date.min, end_date or date.max)
        )
        folders = [
            folder
            for source in SOURCES
            for folder in _iter_date_folders(root_path / source, [], start, end)
        ]
    files_df = (
        spark.read.format("binaryFile")
        .options(recursiveFileLookup=True, **RAW_LOCAL_FS_OPTIONS)
        .load([folder.pattern for folder in folders if folder.exists()])
    )
    absolute_path = percent_decode(
        regexp_replace("_metadata.file_path", r"\A[^:/]+:(?://[^/]*)?", "")
    )
    relative_path = substr(
        absolute_path, lit(len(root_path.absolute().rstrip("/")) + 2)
    )
    return files_df.select(
        xxhash64(relative_path).alias("write_id"),
        relative_path.alias("path"),
        col("modificationTime").alias("written_at"),
        col("content").cast("string").alias("payload"),
    )


def _iter_date_folders(
    folder: StoragePath, parts: list[str], start: list[str], end: list[str]
) -> Iterator[StoragePath]:
    """Yield the folders covering a date range: whole years and months inside it, and single days at its boundaries."""
    depth = len(parts) + 1
    for name in folder.names():
        child_parts = [*parts, name]
        if depth < len(start) and child_parts in (start[:depth], end[:depth]):
            yield from _iter_date_folders(folder / name, child_parts, start, end)
        elif name.isdigit() and start[:depth] <= child_parts <= end[:depth]:
            yield folder / name
