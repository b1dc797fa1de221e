"""The loader's input tables, each a Parquet file or folder named ``<table>.parquet`` in one data folder."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from barloom import schemas
from barloom.operators.skew import filter_by_keys
from barloom.session import configure_session
from barloom.sources.bar_store import BarStore
from barloom.sources.file_table import require_complete_table
from barloom.sources.files import StoragePath
from barloom.sources.landing import LandingStore
from barloom.sources.run_log import RunLog

TABLE_SCHEMAS = {
    "default_symbols": schemas.WATCH_LIST_SCHEMA,
    "fetch_runs": schemas.RUNS_SCHEMA,
    "responses": schemas.RESPONSES_SCHEMA,
    "raw_files": schemas.FILE_WRITES_SCHEMA,
    "stored_bars": schemas.BARS_SCHEMA,
    "staged_bars": schemas.STAGED_BARS_SCHEMA,
    "legacy_bars": schemas.LEGACY_BARS_SCHEMA,
}


@dataclass(frozen=True)
class InputTables:
    """Batch and streaming readers for the fixed-schema tables in ``data_dir``."""

    spark: SparkSession
    data_dir: str

    def __post_init__(self) -> None:
        configure_session(self.spark)

    def path(self, name: str) -> str:
        """Return the path of the named table."""
        return f"{self.data_dir}/{name}.parquet"

    @property
    def landing_root(self) -> str:
        """The default landing zone path for ingestion."""
        return f"{self.data_dir}/landing"

    def table(self, name: str) -> DataFrame:
        """Read a table as a batch. It may be partitioned, so a bar store can serve as ``stored_bars``."""
        schema = StructType.fromDDL(TABLE_SCHEMAS[name])
        table_path = StoragePath(self.spark, self.path(name))
        require_complete_table(table_path)
        first_entry = next(
            (entry for entry in table_path.names() if not entry.startswith(("_", "."))),
            "",
        )
        if name == "stored_bars" and first_entry.startswith("symbol="):
            df = BarStore(self.spark, table_path.path).read()
        else:
            df = self.spark.read.schema(schema).parquet(table_path.pattern)
        return df if df.columns == schema.names else df.select(*schema.names)

    def stream(self, name: str, max_files_per_trigger: int = 1_000) -> DataFrame:
        """Read a table as a stream of new files. Any backlog is processed in bounded micro-batches."""
        reader = self.spark.readStream.schema(TABLE_SCHEMAS[name])
        reader = reader.options(
            maxFilesPerTrigger=max_files_per_trigger, recursiveFileLookup=True
        )
        # A glob also matches a single file, which the file source would otherwise reject.
        return reader.parquet(f"{self._folder}/{{{name}.parquet}}")

    @property
    def watch_list(self) -> DataFrame:
        """The default symbols to fetch for runs that do not specify their own."""
        return self.table("default_symbols")

    @property
    def runs(self) -> DataFrame:
        """One row per ingest run, with its options."""
        return self.table("fetch_runs")

    @property
    def responses(self) -> DataFrame:
        """The provider response log, with at-least-once delivery."""
        return self.table("responses")

    def responses_of(self, runs_df: DataFrame) -> DataFrame:
        """Return the responses for the given runs. A log written by live runs is pruned to the matching dates."""
        log = RunLog(self.spark, self.path("responses"))
        return (
            log.of_runs(runs_df)
            if log.knows_run_days()
            else filter_by_keys(self.responses, runs_df.select("run_id"))
        )

    @property
    def raw_writes(self) -> DataFrame:
        """The raw folder's write log. Falls back to the landing store if the table does not exist."""
        table_path = StoragePath(self.spark, self.path("raw_files"))
        landing_path = StoragePath(self.spark, self.landing_root)
        if landing_path.exists() and not table_path.exists():
            return LandingStore.under(self.spark, self.landing_root).as_writes()
        return self.table("raw_files")

    @property
    def stored_bars(self) -> DataFrame:
        """The bars in the store."""
        return self.table("stored_bars")

    @property
    def staged_bars(self) -> DataFrame:
        """Flattened bars from loads that have not been merged yet."""
        return self.table("staged_bars")

    @property
    def legacy_bars(self) -> DataFrame:
        """The legacy store's bars, with values stored as strings."""
        return self.table("legacy_bars")

    @property
    def _folder(self) -> str:
        return StoragePath(self.spark, str(self.data_dir)).pattern
