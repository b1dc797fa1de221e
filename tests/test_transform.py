"""Tests for the transform jobs, reading from the write log and from a directory tree. All input files are synthetic."""

from datetime import date

import pytest

from barloom.operators.documents import documents
from barloom.plans import maintenance, transform
from barloom.plans.maintenance import compact_raw_files, expire_documents
from barloom.plans.transform import backfill, catch_up, get_pending_days, transform_day
from barloom.schemas import BARS_SCHEMA, FILE_WRITES_SCHEMA
from barloom.sources.bar_store import BarStore
from barloom.sources.inputs import InputTables
from barloom.sources.raw_folder import read_raw_folder
from tests.support import (
    assert_tables_equal,
    parse_utc,
    make_bar,
    run_duckdb_query,
    list_data_files,
    make_finnhub_json,
    make_dataframe,
    records,
    rows,
    write,
)

DAY = date(2024, 2, 7)
RUN_TIME = parse_utc("2024-02-07T18:00")


@pytest.fixture
def store(spark, tmp_path):
    return BarStore(spark, tmp_path / "bars")


def write_files(root, files):
    for path, payload in files.items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_bytes(payload.encode())
    return root


def make_daily_writes(*days):
    """Build a write log with one document per given February day, containing its bar. Day 1 also has a January bar."""
    closes = {
        day: {f"2024-02-{day:02}": float(day)}
        | ({"2024-01-31": 0.5} if day == 1 else {})
        for day in days
    }
    writes = [
        write(day, f"finnhub/2024/02/{day:02}/A.json", make_finnhub_json(closes[day]))
        for day in days
    ]
    return make_dataframe(FILE_WRITES_SCHEMA, writes)


def test_backfill_from_raw_folder_matches_write_log(
    spark, small_data_dir, store, tmp_path
):
    writes_df = InputTables(spark, small_data_dir).raw_writes.orderBy(
        "written_at", "write_id"
    )
    raw_dir = write_files(
        tmp_path / "raw", {row["path"]: row["payload"] for row in records(writes_df)}
    )
    backfill(read_raw_folder(spark, raw_dir), store, parse_utc("2024-02-24T18:00"))
    assert_tables_equal(
        store.read(), run_duckdb_query("backfill_bars_job", small_data_dir)
    )


def test_transform_day_preserves_special_symbols_and_skips_unrelated_or_invalid_files(
    spark, store, tmp_path
):
    symbols = ["0700", "A B", "A%20", "A+B", "A=X", "BRK.B", "X:Y", "^IDX", "株"]
    valid_payload = make_finnhub_json({"2024-02-06": 1.0})
    ignored_paths = [
        "finnhub/2024/02/06/OLD.json",
        "errors/finnhub/2024/02/07/DEAD.json",
        "checkpoints/checkpoint_1.json",
    ]
    ignored_paths += [
        f"finnhub/2024/02/07/{name}"
        for name in ("T.txt", "_U.json", ".H.json", "backup/S.json")
    ]
    files = dict.fromkeys(
        ignored_paths + [f"finnhub/2024/02/07/{symbol}.json" for symbol in symbols],
        valid_payload,
    )
    files |= {
        "finnhub/2024/02/07/CUT.json": valid_payload[:20],
        "finnhub/2024/02/07/EMPTY.json": "",
    }
    raw_dir = write_files(tmp_path / "raw {1}+%", files)
    for date_range in ((), (DAY, DAY)):
        assert transform_day(
            read_raw_folder(spark, raw_dir, *date_range), store, DAY, RUN_TIME
        ).bars == len(symbols)
        assert rows(store.read(), "symbol", "ingestion_time") == [
            (symbol, RUN_TIME) for symbol in symbols
        ]


def test_missing_folder_returns_empty_dataframe_with_same_schema(
    spark, store, tmp_path
):
    for date_range in ((), (DAY, DAY)):
        empty_df = read_raw_folder(spark, tmp_path / "nowhere", *date_range)
        assert (
            documents(empty_df).dtypes
            == documents(make_dataframe(FILE_WRITES_SCHEMA, [])).dtypes
        )
        assert transform_day(empty_df, store, DAY, RUN_TIME).bars == 0


def test_merge_preserves_existing_bars_and_overwrite_drops_them(store):
    store.replace(make_dataframe(BARS_SCHEMA, [make_bar("A", "2024-02-01")]))
    assert (
        transform_day(make_daily_writes(7), store, DAY, RUN_TIME, merge=True).bars == 1
    )
    assert rows(store.read(), "source") == [("finnhub",), ("yahoo",)]
    transform_day(make_daily_writes(7), store, DAY, RUN_TIME)
    assert rows(store.read(), "source") == [("finnhub",)]


def test_backfill_date_range_is_inclusive(store):
    assert (
        backfill(
            make_daily_writes(1, 2, 3, 4),
            store,
            RUN_TIME,
            date(2024, 2, 2),
            date(2024, 2, 3),
        )
        == 2
    )
    assert rows(store.read(), "close") == [(2,), (3,)]


@pytest.mark.parametrize("merge", [False, True])
def test_catch_up_matches_sequential_daily_runs(spark, store, tmp_path, merge):
    writes_df = make_daily_writes(1, 2, 5)
    sequential_store = BarStore(spark, tmp_path / "day-by-day")
    for day in (1, 2, 5):
        transform_day(
            writes_df,
            sequential_store,
            date(2024, 2, day),
            parse_utc(f"2024-02-{day:02}T18:00"),
            merge,
        )
    assert catch_up(writes_df, store, merge=merge) == [
        date(2024, 2, day) for day in (1, 2, 5)
    ]
    assert rows(store.read()) == rows(sequential_store.read())

    files_before = list_data_files(tmp_path / "bars")
    assert (
        catch_up(writes_df, store) == []
        and list_data_files(tmp_path / "bars") == files_before
    )


def crash_at_second_step(monkeypatch, writes_df, store):
    original_apply_days = transform._apply_days
    should_succeed = iter([True, False])
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(
            transform,
            "_apply_days",
            lambda *args: original_apply_days(*args) if next(should_succeed) else 1 / 0,
        )
        catch_up(writes_df, store, days_per_step=1)


def test_catch_up_resumes_from_first_pending_day(store, monkeypatch):
    writes_df = make_daily_writes(1, 2, 5)
    crash_at_second_step(monkeypatch, writes_df, store)
    assert catch_up(writes_df, store, until=date(2024, 2, 4)) == [date(2024, 2, 2)]
    assert catch_up(writes_df, store) == [date(2024, 2, 5)]
    assert rows(store.read(), "close") == [(0.5,), (5,)]


def test_late_arriving_day_does_not_overwrite_newer_data_after_crash_recovery(
    store, monkeypatch
):
    catch_up(make_daily_writes(5), store)
    crash_at_second_step(monkeypatch, make_daily_writes(1, 5), store)
    assert catch_up(make_daily_writes(1, 5), store) == [
        date(2024, 2, 1),
        date(2024, 2, 5),
    ]
    assert rows(store.read(), "close") == [(0.5,), (5,)]
    assert get_pending_days(make_daily_writes(1, 5), store) == []


def test_compaction_keeps_latest_write_per_zone(tmp_path):
    path = "yahoo/2024/02/07/A.json"
    emptied_path = "yahoo/2024/02/07/B.json"
    writes = [
        write(1, path, "x", "2024-02-08"),
        write(2, path, ""),
        write(3, path, "x"),
    ]
    writes += [
        write(4, f"errors/{path}", "e"),
        write(5, emptied_path, "x"),
        write(6, emptied_path, ""),
    ]
    for _ in range(2):
        compacted_df = compact_raw_files(
            make_dataframe(FILE_WRITES_SCHEMA, writes), tmp_path
        ).read()
        assert rows(compacted_df, "zone", "write_id", "writes", "versions") == [
            ("errors", 4, 1, 1),
            ("raw", 1, 3, 2),
        ]


def test_read_raw_folder_filters_by_multi_year_date_range(spark, tmp_path):
    days = [
        "2020/06/14",
        "2020/06/15",
        "2020/12/01",
        "2022/01/01",
        "2024/02/07",
        "2024/02/08",
        "2025/01/01",
    ]
    raw_dir = write_files(tmp_path, {f"yahoo/{day}/A.json": "{}" for day in days})
    actual_df = read_raw_folder(spark, raw_dir, date(2020, 6, 15), DAY)
    assert rows(actual_df, "path") == [(f"yahoo/{day}/A.json",) for day in days[1:5]]


def test_expires_only_old_fully_superseded_documents(spark, tmp_path, monkeypatch):
    bars_by_day = {
        1: ["2024-01-01", "2024-01-02"],
        2: ["2024-01-02"],
        3: [],
        7: ["2024-01-02"],
        8: ["2024-01-02"],
    }
    payloads = {
        day: make_finnhub_json(dict.fromkeys(timestamps, day))
        for day, timestamps in bars_by_day.items()
    }
    writes_df = make_dataframe(
        FILE_WRITES_SCHEMA,
        [
            write(day, f"finnhub/2024/02/0{day}/A.json", payload)
            for day, payload in payloads.items()
        ],
    )
    for _ in range(2):
        decisions = rows(
            expire_documents(writes_df, tmp_path, DAY),
            "fetch_date",
            "winning_bars",
            "decision",
        )
        assert [row[1:] for row in decisions] == [
            *[(1, "needed"), (0, "expired"), (0, "no_bars")],
            *[(0, "recent"), (1, "recent")],
        ]
        assert rows(spark.read.parquet(f"{tmp_path}/retained"), "write_id") == [
            (1,),
            (3,),
            (7,),
            (8,),
        ]
        assert rows(spark.read.parquet(f"{tmp_path}/expired"), "path") == [
            ("finnhub/2024/02/02/A.json",)
        ]
    monkeypatch.setattr(
        maintenance, "drop_matching", lambda df, _: df.where("write_id > 2")
    )
    with pytest.raises(RuntimeError, match="do not rebuild"):
        expire_documents(writes_df, tmp_path / "faulty", DAY)
