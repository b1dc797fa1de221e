"""The bar store: partitioned Parquet with one row per bar and provider."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    explode,
    expr,
    lit,
    month,
    octet_length,
    pmod,
    sequence,
    sha2,
    when,
    xxhash64,
    year,
)

from barloom.functions.times import as_utc, timestamp_literal
from barloom.operators.bars import with_year_month
from barloom.operators.skew import filter_by_keys
from barloom.schemas import BAR_KEY, BAR_PARTITION_COLUMNS, PARTITIONED_BARS_SCHEMA
from barloom.sources.file_table import HIVE_DEFAULT_PARTITION, FileTable

# A few hundred megabytes of Parquet.
_ROWS_PER_BUCKET = 10_000_000
# Escaping can triple a symbol's length, and directory names are limited to 255 bytes.
_MAX_FOLDER_SYMBOL_LENGTH = 80
_DIGEST_MARKER = "~"


class BarStore:
    """Reads and writes the store under ``root``, in one of two partition layouts that give the same results.

    By default it is partitioned by ``symbol/year/month``, so any tool can select a symbol. With many symbols
    this creates many small files, and file-open overhead dominates every job. If ``buckets`` is set, it is
    partitioned by ``year/month/bucket`` instead: symbols are hashed into buckets and sorted within each file,
    so reads still skip most of the data. The bucket count is persisted with the store.

    A symbol that is unsafe as a directory name is partitioned by its SHA-256 digest, with the original value
    kept in the ``exact_symbol`` column.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        buckets: int | None = None,
        schema: str = PARTITIONED_BARS_SCHEMA,
    ) -> None:
        sort_columns = ["source", "timestamp"]
        self.table = FileTable(
            spark,
            root,
            f"{schema}, exact_symbol STRING",
            BAR_PARTITION_COLUMNS,
            sort_columns,
            many_folders=True,
        )
        self._layout = BucketLayout(self.table, buckets)
        self.buckets = self._layout.buckets
        if self.buckets:
            partition_columns = ["year", "month", "bucket"]
            self.table = FileTable(
                spark,
                root,
                f"{schema}, bucket INT",
                partition_columns,
                ["symbol", *sort_columns],
            )

    def read(self) -> DataFrame:
        """Read all bars. The schema is explicit, so a symbol such as ``0700`` is not inferred as a number."""
        return self._as_given(self.table.read())

    def read_near(self, keys_df: DataFrame) -> DataFrame:
        """Read the bars for each ``symbol``, ``year`` and ``month`` in ``keys_df``. May return a superset."""
        return self._as_given(self.table.read_near(self._as_filed(keys_df)))

    def read_range(
        self, watch_list_df: DataFrame, start: datetime, end: datetime
    ) -> DataFrame:
        """Read the watch list's bars in ``[start, end)``, scanning only the matching partitions."""
        min_time = as_utc(start)
        max_time = as_utc(end) - timedelta(microseconds=1)
        month_bounds = [
            lit(bound.date().replace(day=1)) for bound in (min_time, max_time)
        ]
        month_start = explode(sequence(*month_bounds, expr("INTERVAL 1 MONTH"))).alias(
            "day"
        )
        keys_df = watch_list_df.select("symbol", month_start)
        candidates_df = self.read_near(
            keys_df.withColumns({"year": year("day"), "month": month("day")})
        )
        month_index = col("year") * 12 + col("month")
        in_range_df = candidates_df.where(
            month_index.between(
                min_time.year * 12 + min_time.month, max_time.year * 12 + max_time.month
            )
            & (col("timestamp") >= timestamp_literal(start))
            & (col("timestamp") < timestamp_literal(end))
        )
        return filter_by_keys(in_range_df, watch_list_df.select("symbol"))

    def replace(self, bars_df: DataFrame) -> int:
        """Overwrite each symbol/year/month group present in ``bars_df``, and return the input row count.

        All existing rows in those groups are deleted, including other providers' bars; :meth:`merge` keeps them.
        """
        return self.table.replace_groups(self._prepare(bars_df), BAR_PARTITION_COLUMNS)

    def merge(
        self, bars_df: DataFrame, recency_columns: Sequence[str] = ("ingestion_time",)
    ) -> int:
        """Upsert ``bars_df``, keeping any stored bar that is more recent, and return the input row count."""
        return self.table.upsert(self._prepare(bars_df), BAR_KEY, recency_columns)

    def _prepare(self, bars_df: DataFrame) -> DataFrame:
        """Record the layout before any data file is written, and add its partition columns to ``bars_df``."""
        self._layout.record()
        return self._as_filed(with_year_month(bars_df))

    def _as_filed(self, df: DataFrame) -> DataFrame:
        if self.buckets:
            return df.withColumn("bucket", self._layout.bucket())
        symbol = col("symbol")
        is_reserved = symbol.rlike(
            rf"\x00|\A(?:{HIVE_DEFAULT_PARTITION}|{_DIGEST_MARKER}[0-9a-f]{{64}})\z"
        )
        needs_digest = is_reserved | (octet_length(symbol) > _MAX_FOLDER_SYMBOL_LENGTH)
        partition_value = when(
            needs_digest, concat(lit(_DIGEST_MARKER), sha2(symbol, 256))
        ).otherwise(symbol)
        return df.withColumns(
            {"symbol": partition_value, "exact_symbol": when(needs_digest, symbol)}
        )

    def _as_given(self, stored_df: DataFrame) -> DataFrame:
        if self.buckets:
            return stored_df.drop("bucket")
        return stored_df.withColumn("symbol", coalesce("exact_symbol", "symbol")).drop(
            "exact_symbol"
        )


class BucketLayout:
    """Optional hash bucketing of a table by symbol. The bucket count is persisted as a marker file in the table."""

    def __init__(
        self, table: FileTable, buckets: int | None, default: int | None = None
    ) -> None:
        if buckets is not None and buckets < 1:
            raise ValueError("A store needs at least one bucket.")
        self._markers = table.location / "_buckets"
        stored_buckets = next(map(int, self._markers.names()), None)
        if buckets not in (None, stored_buckets) and (
            stored_buckets or not table.is_empty()
        ):
            raise ValueError(
                f"The store at {table.location.path} was not created with {buckets} buckets."
            )
        self.buckets = stored_buckets or buckets or default

    def record(self) -> None:
        if self.buckets:
            (self._markers / str(self.buckets)).touch()

    def bucket(self) -> Column:
        return pmod(xxhash64("symbol"), lit(self.buckets)).cast("int")


def buckets_for(max_bars_per_month: int) -> int:
    """Return the bucket count for a new store, given its expected peak monthly bar count."""
    return max_bars_per_month // _ROWS_PER_BUCKET + 1
