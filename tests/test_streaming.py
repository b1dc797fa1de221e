"""Tests that streaming jobs match batch results regardless of arrival order, batching and restarts."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from barloom.schemas import RUNS_SCHEMA, WATCH_LIST_SCHEMA
from barloom.sources.inputs import TABLE_SCHEMAS, InputTables
from barloom.streaming.bars import (
    HourlyCandlesJob,
    LatestBarsJob,
    ProviderMatchJob,
    RawToBarsJob,
)
from barloom.streaming.responses import (
    ErrorRatesJob,
    RouteResponsesJob,
    RunProgressJob,
    ThrottleBurstsJob,
)
from tests.support import (
    make_arrow_table,
    assert_tables_equal,
    parse_utc,
    make_bar,
    run_duckdb_query,
    list_data_files,
    make_dataframe,
    make_response,
    rows,
    run,
)

# Maps each streaming query name to (input table, job class, factory for the job's extra arguments).
STREAMS = {
    "stream_raw_to_bars": ("raw_files", RawToBarsJob, lambda _: ()),
    "stream_latest_bar": ("staged_bars", LatestBarsJob, lambda _: ()),
    "stream_hourly_candles": ("staged_bars", HourlyCandlesJob, lambda _: ()),
    "stream_provider_match": ("staged_bars", ProviderMatchJob, lambda _: ()),
    "stream_route_responses": (
        "responses",
        RouteResponsesJob,
        lambda inputs: (lambda: inputs.runs,),
    ),
    "stream_provider_error_rates": ("responses", ErrorRatesJob, lambda _: ()),
    "stream_throttle_bursts": ("responses", ThrottleBurstsJob, lambda _: ()),
    "stream_run_progress": (
        "responses",
        RunProgressJob,
        lambda inputs: (inputs.runs, inputs.watch_list),
    ),
}


class IncrementalFileSource:
    """An input table to which files are added one at a time."""

    def __init__(self, spark, folder: Path, table: str):
        self.inputs = InputTables(spark, str(folder))
        self.table = table
        self.folder = folder / f"{table}.parquet"
        self.folder.mkdir()

    def add(self, batch):
        if isinstance(batch, list):
            batch = make_arrow_table(TABLE_SCHEMAS[self.table], batch)
        pq.write_table(
            batch, self.folder / f"{len(list(self.folder.iterdir()))}.parquet"
        )
        return self.inputs.stream(self.table)


@pytest.mark.parametrize("name", STREAMS)
def test_stream_matches_batch_with_out_of_order_rows_duplicates_and_crash(
    spark, data_dir, tmp_path, name
):
    table, job_class, get_extra_args = STREAMS[name]
    full_table = pq.read_table(f"{data_dir}/{table}.parquet")
    indices = random.Random(4).sample(range(full_table.num_rows), full_table.num_rows)
    first_batch, second_batch, third_batch = (
        full_table.take(indices[start::3] + indices[:40]) for start in range(3)
    )
    source = IncrementalFileSource(spark, tmp_path, table)

    class CrashingJob(job_class):
        def store(self, batch):
            super().store(batch)
            raise OSError(
                "made-up crash between writing a batch and saving the progress"
            )

    def create_job(job_type=job_class):
        return job_type(
            spark, tmp_path / "job", *get_extra_args(InputTables(spark, data_dir))
        )

    create_job().drain(source.add(first_batch))
    with pytest.raises(Exception, match="made-up crash"):
        create_job(CrashingJob).drain(source.add(second_batch))
    assert_tables_equal(
        create_job().drain(source.add(third_batch)), run_duckdb_query(name, data_dir)
    )


def test_invalid_revision_removes_published_candle(spark, tmp_path):
    source = IncrementalFileSource(spark, tmp_path, "staged_bars")
    job = HourlyCandlesJob(spark, tmp_path / "job")
    assert rows(job.drain(source.add([make_bar(row_id=1, high=99.0)])), "high") == [
        (99,)
    ]
    assert rows(
        job.drain(
            source.add([make_bar(row_id=3, high=11.0), make_bar(row_id=2, high=50.0)])
        ),
        "high",
    ) == [(11,)]
    assert rows(job.drain(source.add([make_bar(row_id=4, high=None)]))) == []


def test_provider_match_joins_late_bar_across_midnight(spark, tmp_path):
    source = IncrementalFileSource(spark, tmp_path, "staged_bars")
    job = ProviderMatchJob(spark, tmp_path / "job")
    alpha_bar = make_bar(row_id=1, source="alpha_vantage", loaded="2024-01-02T23:30")
    assert rows(
        job.drain(source.add([alpha_bar])), "alpha_row_id", "finnhub_row_id"
    ) == [(1, None)]
    ingestion_times = {2: "2024-01-03T00:30", 3: "2024-01-03T00:30:00.000001"}
    finnhub_bars = [
        make_bar(row_id=row_id, source="finnhub", close=15.0, loaded=time)
        for row_id, time in ingestion_times.items()
    ]
    assert rows(job.drain(source.add(finnhub_bars)), "finnhub_row_id", "deviation") == [
        (2, 0.5)
    ]


def test_late_call_merges_two_throttle_bursts(spark, tmp_path):
    def make_throttled_response(response_id, time):
        return make_response(
            response_id,
            http_status=429,
            fetched=f"2024-03-05T{time}",
            run_id=response_id % 2,
        )

    source = IncrementalFileSource(spark, tmp_path, "responses")
    job = ThrottleBurstsJob(spark, tmp_path / "job")
    assert (
        job.drain(
            source.add(
                [
                    make_throttled_response(1, "18:01"),
                    make_throttled_response(2, "18:11"),
                    make_throttled_response(3, "18:16:00.1"),
                ]
            )
        ).count()
        == 3
    )
    assert rows(
        job.drain(source.add([make_throttled_response(4, "18:06")])),
        "started_at",
        "calls",
        "runs",
    ) == [
        (parse_utc("2024-03-05T18:01"), 3, 2),
        (parse_utc("2024-03-05T18:16:00.1"), 1, 1),
    ]


@pytest.mark.parametrize("job_class", [ErrorRatesJob, ThrottleBurstsJob])
def test_call_counting_is_stateless_and_writes_only_dates_in_batch(
    spark, tmp_path, job_class
):
    source = IncrementalFileSource(spark, tmp_path, "responses")
    job = job_class(spark, tmp_path / "job")
    job.drain(source.add([make_response(i, http_status=429) for i in range(50)]))
    files_before = list_data_files(tmp_path / "job" / "cells")
    query = job.start(
        source.add([make_response(51, http_status=429, fetched="2020-03-08T12:00")] * 2)
    )
    query.awaitTermination()
    assert set(rows(job.read(), "calls")) == {(1,), (50,)}
    assert (
        files_before < list_data_files(tmp_path / "job" / "cells")
        and not query.lastProgress["stateOperators"]
    )


def test_progress_recomputes_only_affected_runs_and_defers_unknown_runs(
    spark, tmp_path
):
    runs = [run(i, "A,B", f"2024-03-0{i}", only_finnhub=True) for i in (1, 2, 3, 4)]
    initial_job, restarted_job = (
        RunProgressJob(
            spark,
            tmp_path / "job",
            make_dataframe(RUNS_SCHEMA, runs[:n]),
            make_dataframe(WATCH_LIST_SCHEMA, []),
        )
        for n in (2, 4)
    )
    source = IncrementalFileSource(spark, tmp_path, "responses")
    initial_job.drain(source.add([make_response(i, run_id=i) for i in (1, 2, 3)]))
    files_before = list_data_files(tmp_path / "job" / "runs" / "run_date=2024-03-01")
    progress_df = restarted_job.drain(
        source.add([make_response(4, run_id=2, position=1, fetched="2024-03-09")])
    )
    assert rows(progress_df, "run_id", "state") == [
        (1, "partial"),
        (2, "complete"),
        (3, "partial"),
        (4, "waiting"),
    ]
    assert (
        files_before
        == list_data_files(tmp_path / "job" / "runs" / "run_date=2024-03-01")
        != set()
    )
