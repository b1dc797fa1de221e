"""Tests that a store partitioned by symbol and month has low per-file read and write overhead."""

import os
from contextlib import closing
from pathlib import Path

import pytest
from pyspark.sql.functions import spark_partition_id, timestamp_seconds

from barloom.queries.ingest import scheduled_run_job
from barloom.schemas import BARS_SCHEMA
from barloom.session import override_settings
from barloom.sources.bar_store import BarStore
from tests.support import (
    make_bar,
    list_data_files,
    make_finnhub_json,
    make_dataframe,
    make_response,
    rows,
    run,
    write_inputs,
)

DAYS = [f"2023-{month:02}-02" for month in range(1, 11)]
SYMBOLS = [f"S{i}" for i in range(20)]


def make_monthly_bars(close=10.0):
    return make_dataframe(
        BARS_SCHEMA,
        [make_bar(symbol, day, close=close) for symbol in SYMBOLS for day in DAYS],
    )


@pytest.fixture
def child_page_faults(spark):
    """Return a function that reads the JVM's child page fault count, which Linux increases for each reaped subprocess."""
    stat_path = Path(f"/proc/{spark.sparkContext._gateway.proc.pid}/stat")
    return lambda: int(stat_path.read_text().rpartition(")")[2].split()[8])


def test_write_and_overwrite_do_not_spawn_process_per_file(
    spark, tmp_path, child_page_faults
):
    store = BarStore(spark, tmp_path)
    faults_before = child_page_faults()
    assert [store.replace(make_monthly_bars(close)) for close in (1.0, 2.0)] == [
        200,
        200,
    ]
    assert child_page_faults() - faults_before < 2_000
    assert rows(store.read(), "close") == [(2,)] * 200
    files = [tmp_path / name for name in list_data_files(tmp_path)]
    assert {
        (os.stat(file).st_mode & 0o777, os.stat(file.parent).st_mode & 0o777)
        for file in files
    } == {(0o644, 0o755)}


def test_single_task_writes_all_partitions_of_small_symbol(spark, tmp_path):
    BarStore(spark, tmp_path).replace(make_monthly_bars())
    symbol_tasks = {
        (path.parts[0], path.name.split("-")[1]) for path in list_data_files(tmp_path)
    }
    assert (
        len(symbol_tasks) == len(SYMBOLS)
        and len({task for _, task in symbol_tasks}) > 1
    )


def test_parquet_page_size_is_bounded_in_large_files(spark, tmp_path):
    store = BarStore(spark, tmp_path)
    repeated_df = make_dataframe(BARS_SCHEMA, [make_bar("A", DAYS[0])]).crossJoin(
        spark.range(20_000)
    )
    store.replace(repeated_df.withColumn("timestamp", timestamp_seconds("id")))
    (name,) = list_data_files(tmp_path)
    parquet = spark._jvm.org.apache.parquet
    path = spark._jvm.java.io.File(str(tmp_path / name)).toPath()
    with closing(
        parquet.hadoop.ParquetFileReader.open(parquet.io.LocalInputFile(path))
    ) as reader:
        offset_indexes = [
            reader.readOffsetIndex(column)
            for column in reader.getRowGroups()[0].getColumns()
        ]
    page_sizes = [
        index.getCompressedPageSize(page)
        for index in offset_indexes
        for page in range(index.getPageCount())
    ]
    assert max(page_sizes) <= 2**16 and store.read().count() == 20_000


def test_read_packs_small_files_and_skips_driver_partition_discovery(
    spark, tmp_path, capsys
):
    store = BarStore(spark, tmp_path / "symbol=outer" / "a+b %41")
    store.replace(make_monthly_bars())
    with override_settings(spark, {"spark.sql.files.maxPartitionBytes": "4m"}):
        bars_df = store.read()
        partition_ids = set(rows(bars_df.select(spark_partition_id())))
    assert 1 < len(partition_ids) <= 2 * spark.sparkContext.defaultParallelism
    assert rows(bars_df.drop("year", "month")) == rows(make_monthly_bars())
    filtered_df = bars_df.where("symbol = 'S7' AND month = 3")
    filtered_df.explain()
    assert "PartitionFilters: []" in capsys.readouterr().out
    assert rows(filtered_df, "symbol", "year", "month") == [("S7", 2023, 3)]


def test_partition_filter_skips_files_in_other_partitions(spark, tmp_path):
    store = BarStore(spark, tmp_path)
    store.replace(
        make_dataframe(
            BARS_SCHEMA,
            [make_bar(symbol, day) for symbol in ("^A", "B") for day in DAYS[:2]],
        )
    )
    for name in list_data_files(tmp_path):
        if "symbol=B" in name.parts or "month=1" in name.parts:
            # Deliberately corrupt the file so that the read fails if it is opened.
            (tmp_path / name).write_bytes(b"not a Parquet file")
    assert rows(
        store.table.read().where("symbol = '^A' AND month = 2"), "symbol", "close"
    ) == [("^A", 10)]


def test_scheduled_run_does_not_launch_process_or_task_per_partition(
    spark, tmp_path, child_page_faults
):
    body = make_finnhub_json(dict.fromkeys(DAYS, 10.0))
    responses = [
        make_response(position, body=body, position=position, symbol=symbol)
        for position, symbol in enumerate(SYMBOLS)
    ]
    input_dir = write_inputs(
        tmp_path,
        fetch_runs=[run(1, ",".join(SYMBOLS), only_finnhub=True)],
        responses=responses,
    )
    faults_before = child_page_faults()
    with override_settings(spark, {"spark.sql.files.maxPartitionBytes": "4m"}):
        actual = rows(
            scheduled_run_job(spark, input_dir).select(
                "symbol", "month", spark_partition_id()
            )
        )
    assert [row[:2] for row in actual] == [
        (symbol, month) for symbol in sorted(SYMBOLS) for month in range(1, 11)
    ]
    assert (
        len({partition_id for _, _, partition_id in actual})
        <= 2 * spark.sparkContext.defaultParallelism
    )
    assert child_page_faults() - faults_before < 10_000
