"""A partitioned, file-based table with idempotent writes."""

from __future__ import annotations

import re
import uuid
from collections.abc import Collection, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnull,
    lit,
    regexp_replace,
    struct,
    substring_index,
    url_decode,
    when,
)
from pyspark.sql.types import DoubleType, StringType, StructType

from barloom.functions.logic import null_safe_isin
from barloom.operators import skew
from barloom.session import override_settings
from barloom.sources.files import RAW_LOCAL_FS_OPTIONS, StoragePath
from barloom.sources.local_files import get_local_write_options

# Maximum number of partition folders to look up by name. Above this, listing their parents is faster.
_MAX_NAMED_FOLDERS = 100
# (files per folder, bytes per file). Each rewrite adds a file, so it also compacts once files are more and smaller.
_FRAGMENTATION_THRESHOLDS = (4, 2**24)
# Splitting a skewed shuffle partition also splits every small folder in it. With this many partitions, the most for
# which Spark tracks exact sizes, only those that contain oversized folders are split.
_FINE_PARTITIONS = 2_000
# Spark adds megabytes of open cost per file when planning a scan, so small-file scans use this many splits per task.
_SPLITS_PER_TASK = 32
# For small files, one sequential read is faster than fetching columns in parallel with vectored I/O.
_SMALL_FILE_READ_OPTIONS = RAW_LOCAL_FS_OPTIONS | {
    "parquet.hadoop.vectored.io.enabled": "false"
}
# Parquet allocates a full page (1 MB by default) for every output file, regardless of its row count.
_SMALL_FILE_WRITE_OPTIONS = RAW_LOCAL_FS_OPTIONS | {"parquet.page.size": str(2**16)}

# Spark's partition folder name for a null or empty value.
HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Characters that Spark percent-encodes in partition folder names.
_PARTITION_ESCAPE_PATTERN = re.compile(r"""[\x01-\x1f"#%'*/:=?\[\\\]^{\x7f]""")

_WRITE_SETTINGS = {
    # Rebalancing requires adaptive query execution, which Spark disables in stateful streams.
    "spark.sql.adaptive.enabled": "true",
    # Unlike the default encoding, this one has min/max statistics, so time filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Small writes are dominated by the cost of opening files, so avoid coalescing them into a single task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
}


class IncompleteRewriteError(RuntimeError):
    """Raised when a table is missing rows because a partition swap is in progress or was interrupted."""


def require_complete_table(table_path: StoragePath) -> None:
    """Raise if an unfinished rewrite would cause a read of this table to silently miss rows."""
    if table_path.is_folder() and _list_pending_journals(table_path):
        raise IncompleteRewriteError(
            f"A rewrite of {table_path.path} is unfinished. If its job has stopped, run it again."
        )


class FileTable:
    """A fixed-schema table in Hive-style ``column=value`` partitions under ``root``. Supports one writer at a time.

    Writes rebalance rows by the partition columns, so a small partition becomes one file and a skewed one is split
    across tasks. Pass ``arranged`` to skip this for data that is already distributed. Writes return the input row
    count. Reads fail while a rewrite is unfinished.

    Set ``many_folders`` if the first partition column has high cardinality and most values have few rows. Each such
    folder is then written by a single task and committed with a single rename, and each read task scans many files.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: str,
        partition_by: Sequence[str],
        sort_by: Sequence[str] = (),
        file_format: str = "parquet",
        many_folders: bool = False,
    ) -> None:
        self.spark = spark
        self.location = StoragePath(spark, str(root))
        self.schema: StructType = StructType.fromDDL(schema)
        self.partition_by = list(partition_by)
        self.sort_by = list(sort_by)
        self.file_format = file_format
        self.many_folders = many_folders
        options = _SMALL_FILE_WRITE_OPTIONS if many_folders else RAW_LOCAL_FS_OPTIONS
        # Prices rarely repeat, so Parquet dictionary encoding only adds overhead.
        price_cols = [
            field.name for field in self.schema if field.dataType == DoubleType()
        ]
        self._write_options = options | {
            f"parquet.enable.dictionary#{name}": "false" for name in price_cols
        }

    def is_empty(self) -> bool:
        """Return whether the table has no partitions."""
        return all(name.startswith(("_", ".")) for name in self.location.names())

    def read(
        self, partition_filters: Mapping[str, Collection] | None = None
    ) -> DataFrame:
        """Read the table, empty if never written. ``partition_filters`` maps partition columns to values to read."""
        partition_filters = partition_filters or {}
        require_complete_table(self.location)
        # Spark would otherwise start one listing task per folder.
        num_tasks = str(2 * self.spark.sparkContext.defaultParallelism)
        with override_settings(
            self.spark,
            {"spark.sql.sources.parallelPartitionDiscovery.parallelism": num_tasks},
        ):
            df = self._load(self._folders(partition_filters))
        # Folder names do not distinguish empty strings from null, and our string partition columns are never null.
        string_cols = [
            name
            for name in self.partition_by
            if self.schema[name].dataType == StringType()
        ]
        df = df.withColumns({name: coalesce(name, lit("")) for name in string_cols})
        for name, values in partition_filters.items():
            df = df.where(null_safe_isin(col(name), values))
        df = df.select(*self.schema.names)
        return _coalesce_scan(df) if self.many_folders else df

    def read_near(self, batch_df: DataFrame) -> DataFrame:
        """Read a superset of the partitions that ``batch_df`` touches, pruning on the partition columns it has."""
        return self.read(self._values_in(batch_df))

    def append(self, df: DataFrame, arranged: bool = False) -> int:
        """Append rows to the table."""
        self.recover()
        return self._write(df, "append", arranged)

    def missing(self, df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
        """Return the rows of ``df`` whose key is not in the table. A key must always map to the same partition."""
        self.recover()
        if self.is_empty():
            return df
        return skew.join_null_safe(
            df, self.read_near(df).select(*key_cols), key_cols, "left_anti"
        )

    def append_missing(self, df: DataFrame, key_cols: Sequence[str]) -> int:
        """Append only rows with new keys, so retries add no duplicates. ``df`` must be unique on ``key_cols``."""
        return self.append(self.missing(df, key_cols))

    def replace_partitions(self, df: DataFrame, arranged: bool = False) -> int:
        """Overwrite the partitions present in ``df``, leaving all other files untouched."""
        self.recover()
        return self._write(df, "append" if self.is_empty() else "overwrite", arranged)

    def upsert(
        self, df: DataFrame, key_cols: Sequence[str], version_cols: Sequence[str] = ()
    ) -> int:
        """Insert new keys and update existing rows, unless they are newer by ``version_cols``. Nothing is deleted.

        ``df`` must be unique on ``key_cols``, and a key must always map to the same partition. Only the partitions
        that change are rewritten.
        """
        return self._rewrite(df, key_cols, version_cols)

    def replace_groups(self, df: DataFrame, group_cols: Sequence[str]) -> int:
        """Overwrite each group present in ``df`` with its new rows. A group must not span partitions."""
        if set(group_cols) == set(self.partition_by):
            return self.replace_partitions(df)
        return self._rewrite(df, group_cols)

    def compact(self, partition_filters: Mapping[str, Collection]) -> int:
        """Rewrite the selected partitions to merge the small files left by repeated appends."""
        self.recover()
        with _get_journal_folder(self.location).scratch_folder() as journal:
            self._save(self.read(partition_filters), journal / "changed")
            with journal.flag("_READY"):
                return self._publish(journal)

    def recover(self) -> None:
        """Replay pending journals to complete interrupted partition swaps. Runs before every write."""
        for journal in _list_pending_journals(self.location):
            self._publish(journal)
            (journal / "_REPLAYED").touch()

    def _rewrite(
        self, df: DataFrame, key_cols: Sequence[str], version_cols: Sequence[str] = ()
    ) -> int:
        """Merge ``df`` into the table on ``key_cols``, keeping existing rows that are newer by ``version_cols``.

        A partition swap is not atomic and the existing rows have no other copy, so the new content is first staged
        in a journal that :meth:`recover` can replay. Unchanged rows, usually the vast majority, are written once to
        the journal's ``kept`` folder as their final files, directly from the tasks that scan them.
        """
        self.recover()
        if self.is_empty():
            return self._write(df, "append")
        metrics = Observation()
        null_counts = [
            count_if(isnull(name)).alias("unordered") for name in version_cols[:1]
        ]
        df = self._conformed(df).observe(
            metrics, count("*").alias("rows"), *null_counts
        )
        with _get_journal_folder(self.location).scratch_folder() as journal:
            # Materialize the input: it is reused, and may be a micro-batch that should be computed only once.
            incoming_df = changed_df = self._save(
                df, journal / ("incoming" if version_cols else "changed")
            )
            row_count = metrics.get.get("rows", 0)
            if version_cols:
                fresh_df = self._not_outdated(
                    incoming_df,
                    key_cols,
                    version_cols,
                    all_ordered=metrics.get.get("unordered") == 0,
                )
                changed_df = self._save(fresh_df, journal / "changed")
            partition_filters = self._values_in(changed_df)
            existing_df = skew.filter_by_keys(
                self.read(partition_filters), changed_df.select(*self.partition_by)
            )
            # Materializing candidate matches only pays off while the Bloom filter remains selective.
            materialize = (
                partial(self._save, folder=journal / "near")
                if row_count <= skew.BLOOM_FILTER_CAPACITY
                else None
            )
            unchanged_df = skew.drop_matching(
                existing_df,
                changed_df.select(*key_cols),
                self.partition_by,
                materialize,
            )
            if any(
                folder.is_fragmented(*_FRAGMENTATION_THRESHOLDS)
                for folder in self._folders(partition_filters)
            ):
                unchanged_df = self._rebalanced(unchanged_df)
            with override_settings(self.spark, _WRITE_SETTINGS):
                self._writer(unchanged_df).save((journal / "kept").path)
            with journal.flag("_READY"):
                self._publish(journal)
            return row_count

    def _not_outdated(
        self,
        incoming_df: DataFrame,
        key_cols: Sequence[str],
        version_cols: Sequence[str],
        all_ordered: bool,
    ) -> DataFrame:
        """Drop rows with a newer stored version. ``all_ordered`` means their first version column has no nulls."""
        existing_df = self.read_near(incoming_df)
        if all_ordered:
            # Rows older than the entire batch cannot supersede it, and this filter lets the scan skip their row groups.
            existing_df = existing_df.where(
                col(version_cols[0]) >= incoming_df.agg(F.min(version_cols[0])).scalar()
            )
        versions_df = existing_df.select(
            *key_cols, struct(*version_cols).alias("_stored")
        )
        candidates_df, _ = skew.split_near(versions_df, incoming_df, key_cols)
        return skew.join_null_safe(
            incoming_df,
            candidates_df,
            key_cols,
            "left_anti",
            col("_stored") > struct(*version_cols),
        )

    def _publish(self, journal: StoragePath) -> int:
        """Overwrite partitions with the changed rows, move in the unchanged files, and return the changed row count."""
        rows_written = 0
        # On replay, overwriting again would delete any files that were already moved in.
        if not (journal / "_OVERWRITTEN").exists():
            rows_written = self._write(self._saved(journal / "changed"), "overwrite")
            (journal / "_OVERWRITTEN").touch()
        (journal / "kept").move_files(len(self.partition_by), self.location)
        return rows_written

    def _values_in(self, batch_df: DataFrame) -> dict[str, list]:
        """Collect the distinct values of each partition column in ``batch_df``, skipping columns with too many."""
        partitions_df = batch_df.select(
            *(name for name in self.partition_by if name in batch_df.columns)
        ).distinct()
        partitions = skew.collect_if_small(partitions_df)
        partition_filters = {}
        for name in partitions_df.columns:
            collected = (
                partitions
                if partitions is not None
                else skew.collect_if_small(partitions_df.select(name).distinct())
            )
            if (
                collected is not None
                and len(values := collected[name].unique()) <= skew.MAX_LISTED_VALUES
            ):
                partition_filters[name] = values.to_pylist()
        return partition_filters

    def _save(self, df: DataFrame, folder: StoragePath) -> DataFrame:
        with override_settings(df.sparkSession, _WRITE_SETTINGS):
            self._conformed(df).write.options(**self._write_options).parquet(
                folder.path
            )
        return self._saved(folder)

    def _saved(self, folder: StoragePath) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(folder.pattern)

    def _conformed(self, df: DataFrame) -> DataFrame:
        return df.select(
            *(col(field.name).cast(field.dataType) for field in self.schema)
        )

    def _write(self, df: DataFrame, mode: str, arranged: bool = False) -> int:
        metrics, df = Observation(), self._conformed(df)
        balanced_df = df if arranged else self._rebalanced(df)
        with override_settings(df.sparkSession, _WRITE_SETTINGS):
            self._writer(balanced_df.observe(metrics, count("*").alias("rows"))).save(
                self.location.path, mode=mode
            )
        return metrics.get.get("rows", 0)

    def _rebalanced(self, df: DataFrame) -> DataFrame:
        if not self.many_folders:
            return df.hint("rebalance", *self.partition_by)
        num_partitions = max(
            _FINE_PARTITIONS,
            int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        )
        return df.hint("rebalance", num_partitions, self.partition_by[0])

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return (
            df.sortWithinPartitions(*self.partition_by, *self.sort_by)
            .write.format(self.file_format)
            .partitionBy(*self.partition_by)
            .option("partitionOverwriteMode", "dynamic")
            .options(
                ignoreNullFields=False,
                **self._write_options | get_local_write_options(df.sparkSession),
            )
            # A unique attempt ID prevents this write from committing files left behind by a killed job.
            .option("mapreduce.job.application.attempt.id", uuid.uuid4().int % 2**31)
        )

    def _load(self, folders: Sequence[StoragePath]) -> DataFrame:
        reader = self.spark.read.schema(self.schema).format(self.file_format)
        if not folders:
            return reader.load([]).limit(0)
        if self.many_folders:
            return self._load_by_paths(folders)
        return reader.option("basePath", self.location.path).load(
            [folder.pattern for folder in folders]
        )

    def _load_by_paths(self, folders: Sequence[StoragePath]) -> DataFrame:
        """Load the folders, parsing partition values from each file path on the executors.

        Spark's built-in partition discovery runs on the driver and scales superlinearly with the number of folders.
        """
        data_schema = StructType(
            [field for field in self.schema if field.name not in self.partition_by]
        )
        reader = self.spark.read.schema(data_schema).format(self.file_format)
        reader = reader.options(recursiveFileLookup=True, **_SMALL_FILE_READ_OPTIONS)
        values = {
            name: _extract_partition_value(name).cast(self.schema[name].dataType)
            for name in self.partition_by
        }
        return reader.load([folder.pattern for folder in folders]).withColumns(values)

    def _folders(
        self, partition_filters: Mapping[str, Collection]
    ) -> list[StoragePath]:
        """Return the existing folders to scan, pruning each partition level while within ``_MAX_NAMED_FOLDERS``."""
        folders = [self.location] if self.location.exists() else []
        for column in self.partition_by:
            if (
                column not in partition_filters
                or len(folders) * len(partition_filters[column]) > _MAX_NAMED_FOLDERS
            ):
                break
            names = {
                _format_partition_folder(column, value)
                for value in partition_filters[column]
            }
            folders = [
                folder / name
                for folder in folders
                for name in names
                if (folder / name).exists()
            ]
        return folders


def _coalesce_scan(df: DataFrame) -> DataFrame:
    num_splits = df.rdd.getNumPartitions()
    num_tasks = max(
        2 * df.sparkSession.sparkContext.defaultParallelism,
        num_splits // _SPLITS_PER_TASK,
    )
    return df.coalesce(num_tasks) if num_tasks < num_splits else df


def _get_journal_folder(table_path: StoragePath) -> StoragePath:
    return table_path / "_journal"


def _list_pending_journals(table_path: StoragePath) -> list[StoragePath]:
    journals = (
        _get_journal_folder(table_path) / name
        for name in _get_journal_folder(table_path).names()
    )
    return [
        journal
        for journal in journals
        if (journal / "_READY").exists() and not (journal / "_REPLAYED").exists()
    ]


def _format_partition_folder(column: str, value: object) -> str:
    escaped = (
        ""
        if value is None
        else _PARTITION_ESCAPE_PATTERN.sub(
            lambda match: f"%{ord(match[0]):02X}", str(value)
        )
    )
    return f"{column}={escaped or HIVE_DEFAULT_PARTITION}"


def _extract_partition_value(column: str) -> Column:
    """Parse a partition value from the row's file path. It is encoded twice: as a folder name, then as a URL."""
    value = substring_index(
        substring_index("_metadata.file_path", f"/{column}=", -1), "/", 1
    )
    return when(value.contains("%"), _percent_decode(_percent_decode(value))).when(
        value != HIVE_DEFAULT_PARTITION, value
    )


def _percent_decode(text: Column) -> Column:
    return url_decode(
        regexp_replace(regexp_replace(text, r"%(?!\p{XDigit}{2})", "%25"), r"\+", "%2B")
    )
