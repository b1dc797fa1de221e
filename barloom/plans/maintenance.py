"""Storage maintenance jobs: merge, migration, compaction, retention and quarantine."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    lit,
    max_by,
    struct,
    to_json,
    when,
    xxhash64,
)

from barloom.functions.prices import violated_rules
from barloom.functions.times import utc_day
from barloom.operators.bars import extract_document_bars, get_latest_staged_bars
from barloom.operators.documents import compact_writes, documents
from barloom.operators.legacy import convert_legacy_bars, get_rejected_rows
from barloom.operators.skew import drop_matching
from barloom.schemas import (
    BAR_KEY,
    DOCUMENT_KEY,
    FILE_WRITES_SCHEMA,
    LEGACY_BARS_SCHEMA,
    STAGED_BARS_SCHEMA,
    VALUE_COLUMNS,
)
from barloom.session import checkpoint_rows
from barloom.sources.bar_store import BarStore
from barloom.sources.file_table import FileTable

log = logging.getLogger(__name__)

_COMPACTED_SCHEMA = """
    zone STRING, source STRING, fetch_date DATE, symbol STRING,
    write_id BIGINT, written_at TIMESTAMP, payload STRING, writes BIGINT, versions BIGINT
"""


@dataclass(frozen=True)
class MigrationReport:
    """Row counts for a legacy migration. ``read`` is the sum of the other three."""

    read: int
    rejected: int
    repeats: int
    written: int


def merge_staged(staged: DataFrame, store: BarStore) -> int:
    """Upsert the latest version of each staged bar, keeping all history. Returns the number of bars."""
    return store.merge(get_latest_staged_bars(staged))


def overwrite_with_staged(staged: DataFrame, store: BarStore) -> int:
    """Overwrite the symbol-month partitions present in the staged bars. Returns the number of bars."""
    return store.replace(get_latest_staged_bars(staged))


def migrate_legacy(
    legacy: DataFrame, store: BarStore, rejects_root: str
) -> MigrationReport:
    """Migrate the string-typed legacy store, rejecting rows without a symbol or a parseable timestamp.

    Rejected rows are partitioned by reason. Bars are upserted, so migrating into a live store preserves newer data.
    """
    rejects_table = FileTable(
        legacy.sparkSession,
        rejects_root,
        f"{LEGACY_BARS_SCHEMA}, reason STRING",
        ["reason"],
    )
    rejected_count = rejects_table.replace_partitions(get_rejected_rows(legacy))
    read_count = legacy.count()
    written_count = store.merge(convert_legacy_bars(legacy))
    report = MigrationReport(
        read_count,
        rejected_count,
        read_count - rejected_count - written_count,
        written_count,
    )
    log.info("Migrated the legacy store: %s", report)
    return report


def compact_raw_files(writes: DataFrame, root: str) -> FileTable:
    """Compact the latest version of each small raw and dead-letter file into one table of large files."""
    table = FileTable(
        writes.sparkSession,
        root,
        _COMPACTED_SCHEMA,
        ["zone", "source", "fetch_date"],
        ["symbol"],
    )
    table.replace_partitions(compact_writes(writes))
    return table


def validate_staged(
    staged: DataFrame, clean_root: str, quarantine_root: str
) -> tuple[FileTable, FileTable]:
    """Idempotently append valid rows to the clean table and invalid rows, with ``reasons``, to quarantine. Returns both tables."""
    spark = staged.sparkSession
    clean = FileTable(
        spark, clean_root, f"{STAGED_BARS_SCHEMA}, load_date DATE", ["load_date"]
    )
    quarantine = FileTable(
        spark,
        quarantine_root,
        f"{STAGED_BARS_SCHEMA}, reasons STRING, load_date DATE",
        ["load_date"],
    )
    validated = staged.withColumns(
        {"reasons": violated_rules(), "load_date": utc_day("ingestion_time")}
    )
    clean.append_missing(validated.where(col("reasons") == "").distinct(), ["row_id"])
    quarantine.append_missing(
        validated.where(col("reasons") != "").distinct(), ["row_id"]
    )
    return clean, quarantine


def expire_documents(writes: DataFrame, root: str, cutoff: date) -> DataFrame:
    """Copy the raw zone, excluding documents fetched before ``cutoff`` whose bars have all been superseded.

    Under ``root``, ``retained`` holds the remaining documents as a write log and ``expired`` holds the excluded paths,
    both partitioned by cutoff. The input is not modified, and the job fails unless the copy rebuilds the same bars.
    Returns the ``bars`` and ``winning_bars`` counts and the retention ``decision`` for each document.
    """
    latest_documents = documents(writes)
    bars = checkpoint_rows(_compute_bar_digests(latest_documents))
    decisions = latest_documents.select(*DOCUMENT_KEY, "path")
    for count_column, bars_to_count in (
        ("bars", bars),
        ("winning_bars", _get_latest_digests(bars)),
    ):
        counts = bars_to_count.groupBy(*DOCUMENT_KEY).agg(
            count("*").alias(count_column)
        )
        decisions = decisions.join(counts, list(DOCUMENT_KEY), "left").fillna(
            0, [count_column]
        )
    decision_expr = (
        when(col("fetch_date") >= cutoff, "recent")
        .when(col("bars") == 0, "no_bars")
        .when(col("winning_bars") > 0, "needed")
        .otherwise("expired")
    )
    decisions = checkpoint_rows(decisions.withColumn("decision", decision_expr))
    expired_paths = decisions.where(col("decision") == "expired").select("path")

    def write_cutoff_partition(
        table_name: str, schema: str, df: DataFrame
    ) -> DataFrame:
        table = FileTable(
            writes.sparkSession,
            f"{root}/{table_name}",
            f"{schema}, cutoff DATE",
            ["cutoff"],
            ["path"],
        )
        table.replace_partitions(df.withColumn("cutoff", lit(cutoff)), arranged=True)
        return table.read({"cutoff": [cutoff]})

    retained = write_cutoff_partition(
        "retained", FILE_WRITES_SCHEMA, drop_matching(latest_documents, expired_paths)
    )
    if _compute_checksum(
        _compute_bar_digests(documents(retained))
    ) != _compute_checksum(bars):
        raise RuntimeError(
            f"The documents retained under {root} do not rebuild the same bars."
        )
    write_cutoff_partition("expired", "path STRING", expired_paths)
    return decisions.drop("path")


def _compute_bar_digests(latest_documents: DataFrame) -> DataFrame:
    digest = xxhash64(to_json(struct(*BAR_KEY, *VALUE_COLUMNS)))
    return extract_document_bars(latest_documents).select(
        *DOCUMENT_KEY, "timestamp", digest.alias("digest")
    )


def _get_latest_digests(bars: DataFrame) -> DataFrame:
    return bars.groupBy(*BAR_KEY).agg(
        *(max_by(name, "fetch_date").alias(name) for name in ("fetch_date", "digest"))
    )


def _compute_checksum(bars: DataFrame) -> tuple:
    """Return the row count and XOR checksum over the latest version of each bar."""
    return tuple(_get_latest_digests(bars).agg(count("*"), bit_xor("digest")).first())
