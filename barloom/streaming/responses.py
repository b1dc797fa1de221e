"""Streaming jobs over the response log."""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lag,
    when,
    zeroifnull,
)

from barloom.functions.times import (
    MINUTE,
    add_seconds,
    period_start,
    seconds_between,
    utc_day,
)
from barloom.operators.requests import get_selected_requests
from barloom.operators.responses import ERROR, classify_responses
from barloom.operators.skew import join_salted, filter_by_keys
from barloom.operators.statuses import route_outcomes
from barloom.providers import HTTP_THROTTLED, PROVIDERS
from barloom.schemas import REQUEST_KEY
from barloom.session import cached, checkpoint_rows
from barloom.sources.file_table import FileTable
from barloom.sources.landing import LandingStore
from barloom.sources.run_log import RunLog
from barloom.streaming.job import StreamJob

# Throttled calls belong to the same burst if the gap between them does not exceed the maximum retry backoff.
BURST_GAP = max(provider.longest_wait for provider in PROVIDERS)


class RouteResponsesJob(StreamJob):
    """Routes each response to the raw or dead-letter zone exactly once, skipping dry runs.

    Responses are deduplicated against the zones, where a duplicate always maps to the same partition as the
    original. No streaming state is needed, and each batch reads only the keys for the affected fetch dates.
    ``read_runs`` is called for every batch to pick up runs that started after the stream did.
    """

    def __init__(
        self, spark: SparkSession, root: str, read_runs: Callable[[], DataFrame]
    ) -> None:
        super().__init__(spark, root)
        self.read_runs = read_runs
        self.landing = LandingStore.under(spark, root)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return route_outcomes(classify_responses(stream)).drop("body")

    def store(self, batch: DataFrame) -> None:
        dry_runs = self.read_runs().where("dry_run").select("run_id")
        with cached(batch.dropDuplicates(["response_id"])) as deduplicated_df:
            self.landing.store_records(
                join_salted(deduplicated_df, dry_runs, ["run_id"], "left_anti")
            )

    def read(self) -> DataFrame:
        columns = [
            "response_id",
            "zone",
            "source",
            "symbol",
            "fetch_date",
            "storage_key",
            "payload",
        ]
        return self.landing.records().select(*columns)


class _CallCountsJob(StreamJob):
    """Aggregates calls into time buckets (``cell``), counting each response once regardless of how late it arrives.

    No streaming state is needed. A few columns of each call are stored by fetch date and deduplicated within that
    partition. Each batch recomputes the time buckets for the affected days from the stored calls.
    """

    def __init__(
        self, spark: SparkSession, root: str, call_columns: str, cell_columns: str
    ) -> None:
        super().__init__(spark, root)
        calls_schema = f"response_id BIGINT, source STRING, fetched_at TIMESTAMP, {call_columns}, day DATE"
        cells_schema = f"source STRING, cell TIMESTAMP, {cell_columns}, day DATE"
        self.calls = FileTable(spark, f"{root}/calls", calls_schema, ["day"])
        self.cells = FileTable(
            spark, f"{root}/cells", cells_schema, ["day"], ["source", "cell"]
        )

    def store(self, batch: DataFrame) -> None:
        projected_df = batch.withColumn("day", utc_day("fetched_at")).select(
            *self.calls.schema.names
        )
        with cached(projected_df.distinct()) as calls:
            self.calls.append_missing(calls, ["response_id"])
            self.cells.replace_partitions(self._count(self.calls.read_near(calls)))

    @abstractmethod
    def _count(self, calls: DataFrame) -> DataFrame:
        """Aggregate complete daily partitions of calls into time buckets."""


class ErrorRatesJob(_CallCountsJob):
    """Counts each provider's calls, errors and throttled calls in 15-minute windows that slide by 5 minutes."""

    _SLIDE = 5 * MINUTE
    _WINDOW = 15 * MINUTE

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(
            spark,
            root,
            "status STRING, http_status INT",
            "calls BIGINT, errors BIGINT, throttled BIGINT",
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return classify_responses(stream).select(
            "response_id", "source", "fetched_at", "status", "http_status"
        )

    def _count(self, calls: DataFrame) -> DataFrame:
        return calls.groupBy(
            "source", "day", period_start("fetched_at", self._SLIDE).alias("cell")
        ).agg(
            count("*").alias("calls"),
            count_if(col("status") == ERROR).alias("errors"),
            count_if(col("http_status") == HTTP_THROTTLED).alias("throttled"),
        )

    def read(self) -> DataFrame:
        starts = array(
            *(
                add_seconds("cell", -offset)
                for offset in range(0, self._WINDOW, self._SLIDE)
            )
        )
        windows = (
            self.cells.read()
            .withColumn("window_start", explode(starts))
            .groupBy("source", "window_start")
        )
        window_totals = windows.agg(
            *(F.sum(name).alias(name) for name in ("calls", "errors", "throttled"))
        )
        return window_totals.withColumn("error_rate", col("errors") / col("calls"))


class ThrottleBurstsJob(_CallCountsJob):
    """Sessionizes each provider's throttled calls into bursts.

    Calls are counted per run in time buckets of length ``BURST_GAP``. A bucket cannot span two bursts, so a late
    call updates only one bucket, even if it connects two bursts. Buckets are merged into bursts at read time.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        cell_columns = (
            "run_id BIGINT, started_at TIMESTAMP, ended_at TIMESTAMP, calls BIGINT"
        )
        super().__init__(spark, root, "run_id BIGINT", cell_columns)

    def prepare(self, stream: DataFrame) -> DataFrame:
        throttled_calls = stream.where(col("http_status") == HTTP_THROTTLED)
        return throttled_calls.select("response_id", "source", "fetched_at", "run_id")

    def _count(self, calls: DataFrame) -> DataFrame:
        return calls.groupBy(
            "source",
            "day",
            period_start("fetched_at", BURST_GAP).alias("cell"),
            "run_id",
        ).agg(
            F.min("fetched_at").alias("started_at"),
            F.max("fetched_at").alias("ended_at"),
            count("*").alias("calls"),
        )

    def read(self) -> DataFrame:
        cells = self.cells.read()
        time_bounds = [
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
        ]
        # Window partitions stay small: a source has at most 288 time buckets per day, regardless of call volume.
        source_window = Window.partitionBy("source").orderBy("cell")
        gap_seconds = seconds_between(lag("ended_at").over(source_window), "started_at")
        bursts = (
            cells.groupBy("source", "cell")
            .agg(*time_bounds)
            .withColumn("starts_burst", gap_seconds > BURST_GAP)
            .select(
                "source",
                "cell",
                count_if("starts_burst").over(source_window).alias("burst"),
            )
        )
        return (
            join_salted(cells, bursts, ["source", "cell"])
            .groupBy("source", "burst")
            .agg(
                *time_bounds,
                F.sum("calls").alias("calls"),
                count_distinct("run_id").alias("runs"),
            )
            .drop("burst")
        )


class RunProgressJob(StreamJob):
    """Tracks how many of each run's planned requests have a response, to help detect stalled runs.

    The first response to each request is stored by fetch date. Each batch recomputes progress for the affected runs,
    reading only their partitions. Runs without stored progress are computed at read time, so a response that
    arrives before its run record is still counted.
    """

    _ANSWERS = "run_id BIGINT, position INT, source STRING, fetched_at TIMESTAMP"
    _PROGRESS = "run_id BIGINT, expected BIGINT, answered BIGINT, state STRING, completed_at TIMESTAMP, run_date DATE"

    def __init__(
        self, spark: SparkSession, root: str, runs: DataFrame, watch_list: DataFrame
    ) -> None:
        super().__init__(spark, root)
        self.runs = runs
        self.watch_list = watch_list
        self.answers = RunLog(spark, f"{root}/answers", self._ANSWERS)
        self.counted = FileTable(
            spark, f"{root}/runs", self._PROGRESS, ["run_date"], ["run_id"]
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select(*REQUEST_KEY, "fetched_at")

    def store(self, batch: DataFrame) -> None:
        # Only the earliest response per request is counted, so appending a replayed batch is safe.
        with cached(_get_first_responses(batch)) as responses:
            self.answers.append(responses)
            self.counted.upsert(
                self._progress(
                    checkpoint_rows(
                        filter_by_keys(self.runs, responses.select("run_id"))
                    )
                ),
                ["run_id"],
            )

    def read(self) -> DataFrame:
        progress = self.counted.read()
        return progress.unionByName(
            self._progress(self.runs.join(progress, "run_id", "left_anti"))
        ).drop("run_date")

    def _progress(self, runs: DataFrame) -> DataFrame:
        request_counts = (
            get_selected_requests(runs, self.watch_list)
            .join(
                _get_first_responses(self.answers.of_runs(runs)),
                list(REQUEST_KEY),
                "left",
            )
            .groupBy("run_id")
            .agg(
                count("*").alias("expected"),
                count("fetched_at").alias("answered"),
                F.max("fetched_at").alias("answered_at"),
            )
        )
        expected = zeroifnull("expected")
        answered = zeroifnull("answered")
        is_complete = answered == expected
        return runs.join(request_counts, "run_id", "left").select(
            "run_id",
            expected.alias("expected"),
            answered.alias("answered"),
            when(is_complete, "complete")
            .when(answered == 0, "waiting")
            .otherwise("partial")
            .alias("state"),
            when(is_complete, col("answered_at")).alias("completed_at"),
            utc_day("run_ts").alias("run_date"),
        )


def _get_first_responses(responses: DataFrame) -> DataFrame:
    return responses.groupBy(*REQUEST_KEY).agg(F.min("fetched_at").alias("fetched_at"))
