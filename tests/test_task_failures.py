"""Tests that jobs produce the same rows and counts when tasks fail and are retried."""

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrameWriter

from barloom.plans.ingest import ingest, build_ingest_report
from barloom.plans.maintenance import merge_staged
from barloom.plans.transform import transform_day
from barloom.queries.transform import FETCH_DAY, RUN_TIME
from barloom.sources.bar_store import BarStore
from barloom.sources.inputs import InputTables
from barloom.sources.landing import LandingStore
from tests.support import assert_tables_equal, run_duckdb_query


@pytest.fixture
def inputs(spark, small_data_dir, monkeypatch, tmp_path):
    """Yield the sample tables, with every write task patched to fail its first attempt after emitting all its rows."""
    failure_marker = tmp_path / "died"

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            failure_marker.touch()
            raise OSError("made-up loss of an executor")

    failing_writer = property(
        lambda df: DataFrameWriter(df.mapInArrow(fail_first_attempt, df.schema))
    )
    monkeypatch.setattr(type(spark.range(0)), "write", failing_writer)
    yield InputTables(spark, small_data_dir)
    assert failure_marker.exists()


def test_daily_transform_tolerates_task_retries(spark, inputs, tmp_path):
    store = BarStore(spark, tmp_path / "bars")
    expected = run_duckdb_query("daily_bars_job", inputs.data_dir)
    assert (
        transform_day(inputs.raw_writes, store, FETCH_DAY, RUN_TIME).bars
        == expected.num_rows
    )
    assert_tables_equal(store.read(), expected)


def test_merge_tolerates_task_retries(spark, inputs, tmp_path):
    store = BarStore(spark, tmp_path / "bars", 2)
    store.replace(inputs.stored_bars)
    merge_staged(inputs.staged_bars, store)
    assert_tables_equal(
        store.read(), run_duckdb_query("merge_bars_job", inputs.data_dir)
    )


def test_ingest_tolerates_task_retries(spark, inputs, tmp_path):
    landing = LandingStore.under(spark, tmp_path / "landing")
    entries = ingest(inputs.runs, inputs.watch_list, inputs.responses, landing)
    assert_tables_equal(
        build_ingest_report(inputs.runs, entries, landing),
        run_duckdb_query("ingest_job", inputs.data_dir),
    )
