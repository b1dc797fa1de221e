"""Transform jobs that load raw documents into the bar store: daily load, backfill and catch-up."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.functions.times import HOUR, timestamp_literal, utc_time
from barloom.operators.bars import (
    extract_document_bars,
    preview_bars,
    extract_latest_bars,
    with_ingestion_time,
    with_year_month,
)
from barloom.operators.documents import documents, parse_write_paths
from barloom.operators.skew import filter_by_keys
from barloom.schemas import BAR_PARTITION_COLUMNS
from barloom.session import cached
from barloom.sources.bar_store import BarStore
from barloom.sources.files import StoragePath

log = logging.getLogger(__name__)

SCHEDULED_HOUR = 18


@dataclass(frozen=True)
class DailyLoadReport:
    """The number of ``bars`` that a daily transform wrote, and a ``preview`` of the first five in key order."""

    bars: int
    preview: DataFrame


def load_day(
    day_documents: DataFrame, store: BarStore, run_time: datetime, merge: bool = False
) -> int:
    """Flatten the latest documents for one fetch day and write their bars. Returns the number of bars.

    By default the batch overwrites the affected symbol-month partitions, deleting any of their bars that are
    not in the batch. With ``merge`` it is upserted instead. Both modes are idempotent.
    """
    return _load(extract_document_bars(day_documents), store, run_time, merge)


def transform_day(
    writes: DataFrame,
    store: BarStore,
    day: date,
    run_time: datetime,
    merge: bool = False,
) -> DailyLoadReport:
    """Load the documents for one fetch day from the write log or a directory tree, and report what was written."""
    with cached(
        extract_document_bars(documents(writes, first_day=day, last_day=day))
    ) as bars:
        count = _load(bars, store, run_time, merge)
        preview = with_year_month(
            preview_bars(with_ingestion_time(bars, timestamp_literal(run_time)))
        )
        return DailyLoadReport(
            count,
            writes.sparkSession.createDataFrame(preview.toArrow(), preview.schema),
        )


def backfill(
    writes: DataFrame,
    store: BarStore,
    run_time: datetime,
    first_day: date | None = None,
    last_day: date | None = None,
    merge: bool = False,
) -> int:
    """Load all fetch days, or an inclusive range, as one batch. Bars absent from later fetches are retained."""
    return _load(
        extract_latest_bars(documents(writes, first_day=first_day, last_day=last_day)),
        store,
        run_time,
        merge,
    )


def get_pending_days(writes: DataFrame, store: BarStore) -> list[date]:
    """Return all fetch days starting from the earliest one that :func:`catch_up` has not completed.

    Later completed days are included because they must be replayed to overwrite older, late-arriving data.
    """
    completed_days = set(_get_marker_folder(store).names())
    days = sorted(
        row.fetch_date
        for row in parse_write_paths(writes).select("fetch_date").distinct().collect()
    )
    incomplete_days = [day for day in days if day.isoformat() not in completed_days]
    return [day for day in days if day >= incomplete_days[0]] if incomplete_days else []


def catch_up(
    writes: DataFrame,
    store: BarStore,
    until: date | None = None,
    merge: bool = False,
    days_per_step: int = 31,
) -> list[date]:
    """Load pending days with the same result as running each daily transform up to ``until``. Returns the days processed.

    Loading day by day would repeatedly overwrite most symbol-month partitions, so each batch of days is applied in
    one write. Each partition gets the bars from its latest fetch day; with ``merge``, each bar gets its latest version.
    Days are marked complete only after they are written, and an interrupted job resumes from the first incomplete day.
    """
    marker_folder = _get_marker_folder(store)
    completed_days = set(marker_folder.names())
    last_completed_day = (
        date.fromisoformat(max(completed_days)) if completed_days else date.min
    )
    days = [
        day
        for day in get_pending_days(writes, store)
        if day <= max(until or date.max, last_completed_day)
    ]
    for start in range(0, len(days), days_per_step):
        batch_days = days[start : start + days_per_step]
        _apply_days(
            documents(writes, first_day=batch_days[0], last_day=batch_days[-1]),
            store,
            merge,
        )
        log.info("Applied fetch days %s to %s", batch_days[0], batch_days[-1])
        # Mark a late-arriving day complete only after the days following it have been replayed.
        if batch_days[-1] >= last_completed_day:
            for marker_name in sorted(
                {day.isoformat() for day in days if day <= batch_days[-1]}
                - completed_days
            ):
                (marker_folder / marker_name).touch()
                completed_days.add(marker_name)
    return days


def _load(bars: DataFrame, store: BarStore, run_time: datetime, merge: bool) -> int:
    write = store.merge if merge else store.replace
    count = write(with_ingestion_time(bars, timestamp_literal(run_time)))
    log.info("Loaded %d bars into %s", count, store.table.location.path)
    return count


def _apply_days(raw_documents: DataFrame, store: BarStore, merge: bool) -> None:
    run_time = utc_time("fetch_date", SCHEDULED_HOUR * HOUR)
    if merge:
        store.merge(with_ingestion_time(extract_latest_bars(raw_documents), run_time))
        return
    with cached(with_year_month(extract_document_bars(raw_documents))) as bars:
        latest_fetch_dates = bars.groupBy(*BAR_PARTITION_COLUMNS).agg(
            F.max("fetch_date").alias("fetch_date")
        )
        store.replace(
            with_ingestion_time(filter_by_keys(bars, latest_fetch_dates), run_time)
        )


def _get_marker_folder(store: BarStore) -> StoragePath:
    """Return the store folder containing one empty marker file per completed day."""
    return store.table.location / "_finished_days"
