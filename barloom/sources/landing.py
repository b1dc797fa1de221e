"""Landing storage for ingestion: the raw zone, the dead-letter zone and the run summaries."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, to_json, xxhash64

from barloom.functions.paths import ERRORS, RAW, parse_summary_time
from barloom.operators.statuses import (
    RECORD_TIEBREAKERS,
    route_outcomes,
    get_latest_records,
    with_response_bodies,
)
from barloom.operators.summaries import COUNT_COLUMNS
from barloom.providers import SOURCES
from barloom.schemas import (
    DOCUMENT_KEY,
    LANDING_RECORDS_SCHEMA,
    REQUEST_KEY,
    RUN_SUMMARIES_SCHEMA,
)
from barloom.sources.file_table import FileTable

RECORD_KEY = (*REQUEST_KEY, "response_id")


class LandingStore:
    """Two append-only payload zones partitioned by source and fetch date, plus JSON summaries by run date.

    Each zone stores all records in a few large files instead of one small file per symbol. The latest record for
    each storage key is resolved at read time.
    """

    def __init__(
        self,
        spark: SparkSession,
        raw_root: str,
        dead_letter_root: str,
        summary_root: str,
    ) -> None:
        self.zones = {
            zone: FileTable(
                spark,
                root,
                LANDING_RECORDS_SCHEMA,
                ["source", "fetch_date"],
                ["symbol"],
            )
            for zone, root in ((RAW, raw_root), (ERRORS, dead_letter_root))
        }
        self.summaries = FileTable(
            spark, summary_root, RUN_SUMMARIES_SCHEMA, ["run_date"], ["run_id"], "json"
        )

    @classmethod
    def under(cls, spark: SparkSession, root: str) -> LandingStore:
        """Create a store that uses the ``raw``, ``errors`` and ``summaries`` folders under ``root``."""
        return cls(spark, f"{root}/{RAW}", f"{root}/{ERRORS}", f"{root}/summaries")

    def store_payloads(self, statuses_df: DataFrame, responses_df: DataFrame) -> None:
        """Append the response body of each successful outcome to the raw zone, skipping existing records."""
        raw_table = self.zones[RAW]
        new_df = raw_table.missing(
            route_outcomes(statuses_df).where(col("zone") == RAW), RECORD_KEY
        )
        raw_table.append(with_response_bodies(new_df, responses_df), arranged=True)

    def store_dead_letters(self, statuses_df: DataFrame) -> None:
        """Append the error value of each failed outcome to the dead-letter zone, skipping existing records."""
        self.zones[ERRORS].append_missing(
            route_outcomes(statuses_df).where(col("zone") == ERRORS), RECORD_KEY
        )

    def store_records(self, routed_df: DataFrame) -> None:
        """Append routed outcomes that already include payloads to their zones, skipping existing records."""
        for zone, table in self.zones.items():
            table.append_missing(routed_df.where(col("zone") == zone), RECORD_KEY)

    def store_summaries(self, summaries_df: DataFrame) -> None:
        """Upsert run summaries by ``run_id``."""
        self.summaries.upsert(summaries_df, ["run_id"])

    def compact(self, fetch_date: date) -> int:
        """Compact the partitions of a completed fetch date and return the record count."""
        return sum(
            table.compact({"source": SOURCES, "fetch_date": [fetch_date]})
            for table in self.zones.values()
        )

    def records(self) -> DataFrame:
        """Return all records from both zones, including superseded ones, with a ``zone`` column."""
        raw_df, errors_df = (
            table.read().select(lit(zone).alias("zone"), "*")
            for zone, table in self.zones.items()
        )
        return raw_df.unionByName(errors_df)

    def as_writes(self) -> DataFrame:
        """Return records and summaries as a log of writes to their storage keys, for backfills and raw-file audits.

        Records also include ``landed``, their zone and partition, so readers can prune partitions, and
        ``tie_order``, which breaks ties the same way as :meth:`documents`.
        """
        records_df = self.records().select(
            xxhash64(*RECORD_KEY).alias("write_id"),
            col("storage_key").alias("path"),
            col("fetched_at").alias("written_at"),
            "payload",
            struct("zone", "source", "fetch_date").alias("landed"),
            struct(*RECORD_TIEBREAKERS).alias("tie_order"),
        )
        summaries_df = self.summaries.read().select(
            col("run_id").alias("write_id"),
            col("storage_key").alias("path"),
            parse_summary_time(col("storage_key")).alias("written_at"),
            to_json(struct(*COUNT_COLUMNS, "per_symbol")).alias("payload"),
        )
        return records_df.unionByName(summaries_df, allowMissingColumns=True)

    def documents(self, fetch_date: date) -> DataFrame:
        """Return the latest successful payload per document for a fetch date, ready to be flattened."""
        records_df = self.zones[RAW].read(
            {"source": SOURCES, "fetch_date": [fetch_date]}
        )
        # Add the constant zone last: grouping by it would make Spark lose the partitioning and shuffle all the bars.
        return get_latest_records(records_df, DOCUMENT_KEY).withColumn("zone", lit(RAW))
