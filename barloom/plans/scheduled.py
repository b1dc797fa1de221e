"""The scheduled daily pipeline: credential check, ingest, transform and report."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, datetime, timedelta
from typing import TypeVar

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, count_if, sort_array

from barloom.functions.times import timestamp_literal
from barloom.plans.ingest import ingest
from barloom.plans.transform import SCHEDULED_HOUR, load_day
from barloom.providers import PROVIDERS
from barloom.session import checkpoint_rows
from barloom.sources.bar_store import BarStore
from barloom.sources.landing import LandingStore

log = logging.getLogger(__name__)

Result = TypeVar("Result")


class StageFailedError(RuntimeError):
    """Raised when a stage exhausts its retries. ``stage`` is its name, and the last error is chained as the cause."""

    def __init__(self, stage: str) -> None:
        super().__init__(f"The {stage} stage failed")
        self.stage = stage


@dataclass(frozen=True)
class RetryPolicy:
    """The maximum number of retries for a failed stage, and the delay between attempts in seconds."""

    times: int = 2
    delay: float = 5.0

    def run(self, stage: str, func: Callable[[], Result]) -> Result:
        """Call ``func`` with retries, raising :class:`StageFailedError` if every attempt fails."""
        for _ in range(self.times):
            try:
                return func()
            except Exception:
                log.warning(
                    "The %s stage failed and will be tried again", stage, exc_info=True
                )
                time.sleep(self.delay)
        try:
            return func()
        except Exception as error:
            log.error("The %s stage failed for good", stage)
            raise StageFailedError(stage) from error


@dataclass(frozen=True)
class DayReport:
    """Summary of a successful daily pipeline. ``refused`` lists each rejected run and the sources missing credentials."""

    day: date
    accepted_runs: int
    refused_runs: int
    bars: int
    refused: DataFrame


def filter_runs_by_day(runs: DataFrame, day: date) -> DataFrame:
    """Return the runs that started on the given UTC day."""
    midnight = datetime(day.year, day.month, day.day)
    return runs.where(
        (col("run_ts") >= timestamp_literal(midnight))
        & (col("run_ts") < timestamp_literal(midnight + timedelta(1)))
    )


def check_credentials(runs: DataFrame, responses: DataFrame) -> DataFrame:
    """Add ``missing_credentials``: the sources that a run called without a required API key, or null if there are none."""
    requires_credential = col("source").isin(
        [provider.source for provider in PROVIDERS if provider.credential]
    )
    missing_by_run = responses.where(
        requires_credential & ~col("has_credential")
    ).groupBy("run_id")
    return runs.join(
        missing_by_run.agg(
            sort_array(collect_set("source")).alias("missing_credentials")
        ),
        "run_id",
        "left",
    )


def run_day(
    runs: DataFrame,
    watch_list: DataFrame,
    read_responses: Callable[[DataFrame], DataFrame],
    landing: LandingStore,
    store: BarStore,
    day: date,
    merge: bool = False,
    retries: RetryPolicy = RetryPolicy(),
) -> DayReport:
    """Ingest the runs that started on ``day``, excluding dry runs, and load the bars fetched that day into the store.

    A run with a missing credential is rejected entirely before anything is written. Failed fetches do not block the
    transform. The transform reads the persisted raw zone, so it is retried without re-ingesting, and responses received
    after midnight are left for the next day's load. ``read_responses`` reads only the responses for the given runs.
    """
    day_runs = filter_runs_by_day(runs, day).where(~col("dry_run"))
    responses = retries.run("check", lambda: read_responses(day_runs))
    checked_runs = retries.run(
        "check", lambda: checkpoint_rows(check_credentials(day_runs, responses))
    )
    is_rejected = col("missing_credentials").isNotNull()
    accepted_count, rejected_count = checked_runs.agg(
        count_if(~is_rejected), count_if(is_rejected)
    ).first()
    if rejected_count:
        log.warning(
            "Refused %d runs of %s that lacked a credential", rejected_count, day
        )

    retries.run(
        "ingest",
        lambda: ingest(
            checked_runs.where(~is_rejected), watch_list, responses, landing
        ),
    )
    run_time = datetime(day.year, day.month, day.day, SCHEDULED_HOUR)
    bar_count = retries.run(
        "transform", lambda: load_day(landing.documents(day), store, run_time, merge)
    )

    log.info(
        "Finished %s: %d runs ingested, %d refused, %d bars loaded",
        day,
        accepted_count,
        rejected_count,
        bar_count,
    )
    rejected_runs = checked_runs.where(is_rejected).select(
        "run_id", "missing_credentials"
    )
    return DayReport(day, accepted_count, rejected_count, bar_count, rejected_runs)
