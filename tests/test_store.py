"""Tests for bar store writes, merges, crash recovery and reads."""

import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, pmod, timestamp_seconds

from barloom.operators import skew
from barloom.plans.maintenance import MigrationReport, migrate_legacy, validate_staged
from barloom.plans.publish import RefreshReport, load_and_refresh, publish_daily_bars
from barloom.schemas import (
    BARS_SCHEMA,
    LEGACY_BARS_SCHEMA,
    STAGED_BARS_SCHEMA,
    WATCH_LIST_SCHEMA,
)
from barloom.session import override_settings
from barloom.sources.bar_store import BarStore
from barloom.sources.file_table import FileTable, IncompleteRewriteError
from barloom.sources.files import StoragePath
from barloom.sources.inputs import InputTables
from barloom.sources.legacy_store import read_legacy_store
from tests.support import parse_utc, make_bar, list_data_files, make_dataframe, rows

EDGE_CASE_SYMBOLS = [
    "BRK.B",
    "^IDX",
    "A+B",
    "0700",
    "700",
    "a",
    "A",
    "",
    "A%20B",
    "X:Y",
    "A/B",
    "A=X",
]
EDGE_CASE_SYMBOLS += [
    "_A",
    "{A}",
    "~*",
    "株 ",
    "^" * 90,
    "^" * 80,
    "A\x00B",
    "__HIVE_DEFAULT_PARTITION__",
    "~" + "0" * 64,
]
PARAMETRIZE_BUCKETS = pytest.mark.parametrize("buckets", [None, 2])


@pytest.fixture
def root(tmp_path):
    return tmp_path / "bars [1]"


@pytest.fixture
def buckets():
    return None


@pytest.fixture
def store(spark, root, buckets):
    return BarStore(spark, root, buckets)


def bars(*records):
    return make_dataframe(BARS_SCHEMA, records)


@PARAMETRIZE_BUCKETS
def test_new_store_is_empty_with_bar_schema(store):
    empty_df = store.read()
    assert store.replace(bars()) == 0
    assert store.replace(bars(make_bar())) == 1
    assert empty_df.isEmpty() and empty_df.dtypes == store.read().dtypes


@pytest.mark.parametrize(
    "symbols, buckets",
    [
        (EDGE_CASE_SYMBOLS, None),
        (EDGE_CASE_SYMBOLS, 3),
        ([symbol for symbol in EDGE_CASE_SYMBOLS if symbol], None),
    ],
)
def test_symbols_round_trip_through_write_merge_and_range_read(
    store, both_paths, symbols
):
    store.replace(bars(*(make_bar(symbol) for symbol in symbols)))
    store.merge(bars(*(make_bar(symbol, "2024-01-03") for symbol in symbols)))
    expected = sorted((symbol,) for symbol in symbols * 2)
    assert rows(store.read(), "symbol") == expected
    watch_list_df = make_dataframe(WATCH_LIST_SCHEMA, enumerate(symbols))
    assert (
        rows(
            store.read_range(
                watch_list_df, parse_utc("2024-01-01"), parse_utc("2024-02-01")
            ),
            "symbol",
        )
        == expected
    )


def test_replace_overwrites_only_partitions_in_batch(store, root):
    store.replace(
        bars(
            make_bar("A", "2023-12-29"),
            make_bar("A", source="finnhub"),
            make_bar("A", None),
            make_bar("B"),
        )
    )
    untouched_files = {
        path
        for path in list_data_files(root)
        if "year=2023" in path.parts or "symbol=B" in path.parts
    }
    for _ in range(2):
        assert (
            store.replace(
                bars(
                    make_bar("A", "2024-01-05", close=1.0),
                    make_bar("A", None, close=2.0),
                )
            )
            == 2
        )
        actual = rows(store.read(), "symbol", "month", "close")
        assert actual == [("A", None, 2), ("A", 1, 1), ("A", 12, 10), ("B", 1, 10)]
    assert len(untouched_files) == 2 and untouched_files < list_data_files(root)


@pytest.mark.parametrize("buckets", [1])
def test_replace_preserves_other_symbols_in_same_bucket(store, root, both_paths):
    store.replace(
        bars(
            make_bar("A", "2023-12-29"),
            make_bar("A", source="finnhub"),
            make_bar("A", None),
            make_bar("B"),
            make_bar("B", None),
        )
    )
    december_files = {
        path for path in list_data_files(root) if "year=2023" in path.parts
    }
    for _ in range(2):
        assert (
            store.replace(
                bars(
                    make_bar("A", "2024-01-05", close=1.0),
                    make_bar("A", None, close=2.0),
                    make_bar("C"),
                )
            )
            == 3
        )
        assert rows(store.read(), "symbol", "month", "close") == [
            *[("A", None, 2), ("A", 1, 1), ("A", 12, 10)],
            *[("B", None, 10), ("B", 1, 10), ("C", 1, 10)],
        ]
    assert december_files < list_data_files(root)


def test_store_persists_layout_and_rejects_mismatched_bucket_count(spark, tmp_path):
    bars_df = bars(*(make_bar(f"S{i}") for i in range(50)))
    BarStore(spark, tmp_path / "bucketed", 4).replace(bars_df)
    BarStore(spark, tmp_path / "plain").replace(bars(make_bar()))
    reopened = BarStore(spark, tmp_path / "bucketed")
    assert (
        reopened.buckets,
        reopened.read().count(),
        len(list_data_files(tmp_path / "bucketed")),
    ) == (4, 50, 4)
    result_df = reopened.read_range(
        make_dataframe(WATCH_LIST_SCHEMA, [(0, "S7")]),
        parse_utc("2024-01-01"),
        parse_utc("2024-02-01"),
    )
    assert rows(result_df, "symbol") == [("S7",)] and len(result_df.inputFiles()) == 1
    for name in ("bucketed", "plain"):
        with pytest.raises(ValueError, match="not created with 5 buckets"):
            BarStore(spark, tmp_path / name, 5)
    with pytest.raises(ValueError, match="at least one"):
        BarStore(spark, tmp_path / "new", -2)


@PARAMETRIZE_BUCKETS
def test_merge_preserves_history_and_ignores_stale_updates(store, root, both_paths):
    store.replace(
        bars(
            make_bar("A", "2023-12-29"),
            make_bar("A", None),
            make_bar("A"),
            make_bar("B"),
            make_bar("B", source="finnhub"),
        )
    )
    december_files = {
        path for path in list_data_files(root) if "year=2023" in path.parts
    }
    batch_df = bars(
        make_bar("A", None, close=1.0),
        make_bar("A", close=None),
        make_bar("B", close=3.0, loaded="2024-05-01"),
        make_bar("C"),
    )
    for _ in range(2):
        store.merge(batch_df)
        assert rows(store.read(), "symbol", "month", "close") == [
            *[("A", None, 1), ("A", 1, None), ("A", 12, 10)],
            *[("B", 1, 10), ("B", 1, 10), ("C", 1, 10)],
        ]
    assert december_files < list_data_files(root)
    assert list((root / "_journal").iterdir()) == []


@PARAMETRIZE_BUCKETS
def test_merge_skips_version_comparison_for_bars_older_than_entire_batch(
    store, monkeypatch
):
    store.replace(
        bars(
            make_bar("OLDER", loaded="2024-05-01"),
            make_bar("NEWER", loaded="2024-07-01"),
        )
    )
    compared_symbols = []
    original_split_near = skew.split_near

    def spy_split_near(stored_df, *args):
        compared_symbols.extend(rows(stored_df, "symbol"))
        return original_split_near(stored_df, *args)

    monkeypatch.setattr(skew, "split_near", spy_split_near)
    assert (
        store.merge(bars(make_bar("OLDER", close=1.0), make_bar("NEWER", close=1.0)))
        == 2
    )
    assert compared_symbols == [("NEWER",)]
    assert rows(store.read(), "symbol", "close") == [("NEWER", 10), ("OLDER", 1)]


@pytest.mark.parametrize("buckets", [1])
def test_large_merge_finds_hot_keys_without_rescanning_store(
    store, tiny_tasks, monkeypatch
):
    store.replace(bars(*map(make_bar, "ABCD")))
    scanned_files = []
    original_hot_keys = skew.hot_keys

    def spy_hot_keys(df, *args):
        scanned_files.extend(df.inputFiles())
        return original_hot_keys(df, *args)

    monkeypatch.setattr(skew, "hot_keys", spy_hot_keys)
    assert store.merge(bars(*(make_bar(symbol, close=1.0) for symbol in "CDE"))) == 3
    assert scanned_files and all("/_journal/" in path for path in scanned_files)
    assert rows(store.read(), "symbol", "close") == [
        ("A", 10),
        ("B", 10),
        ("C", 1),
        ("D", 1),
        ("E", 1),
    ]


def test_upsert_handles_null_keys_null_versions_duplicates_and_empty_batches(
    spark, root, both_paths
):
    schema = "id INT, load INT, turn INT, part INT"
    table = FileTable(spark, root, schema, ["part"])
    table.append(
        make_dataframe(
            schema,
            [
                (1, 1, 0, 1),
                (2, None, 5, 1),
                (3, None, 0, 1),
                (None, 9, 5, 1),
                (4, 1, 0, 1),
            ]
            * 2,
        )
    )
    batch_with_null_versions = [
        (1, None, 1, 1),
        (2, None, 1, 1),
        (3, 9, 1, 1),
        (5, 9, 1, 1),
        (6, None, None, None),
    ]
    for batch in (batch_with_null_versions, [(None, 9, 1, 1)], []):
        assert table.upsert(
            make_dataframe(schema, batch), ["id"], ["load", "turn"]
        ) == len(batch)
        assert rows(table.read(), "id", "turn") == [
            *[(None, 5), (None, 5), (1, 0), (1, 0), (2, 5), (2, 5)],
            *[(3, 1), (4, 0), (4, 0), (5, 1), (6, None)],
        ]


def test_merge_crash_between_delete_and_rename_loses_no_data(store, root, monkeypatch):
    store.replace(bars(make_bar("A", "2024-01-02"), make_bar("B")))

    def fail_after_delete(*_):
        shutil.rmtree(root / "symbol=A")
        raise OSError("made-up crash")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up"):
        patch.setattr(FileTable, "_write", fail_after_delete)
        store.merge(bars(make_bar("A", "2024-01-03", close=1.0)))
    with pytest.raises(IncompleteRewriteError):
        store.read()

    store.merge(bars(make_bar("A", "2024-01-03", close=2.0)))
    store.merge(bars(make_bar("C")))
    assert rows(store.read(), "symbol", "close") == [
        ("A", 2),
        ("A", 10),
        ("B", 10),
        ("C", 10),
    ]


def test_merge_crash_during_file_move_blocks_reads_until_recovery(
    spark, tmp_path, monkeypatch
):
    inputs = InputTables(spark, str(tmp_path))
    original_move_files = StoragePath.move_files
    store = BarStore(spark, inputs.path("stored_bars"))
    store.replace(bars(make_bar("A"), make_bar("B")))

    def fail_after_partial_move(source, depth, target):
        original_move_files(source / "symbol=A", depth - 1, target / "symbol=A")
        raise OSError("made-up crash")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up"):
        patch.setattr(StoragePath, "move_files", fail_after_partial_move)
        store.merge(bars(make_bar("A", "2024-01-03"), make_bar("B", "2024-01-03")))
    with pytest.raises(IncompleteRewriteError):
        inputs.table("stored_bars")
    store.table.recover()
    assert rows(inputs.stored_bars, "symbol") == [("A",), ("A",), ("B",), ("B",)]


def test_merge_writes_unchanged_rows_once_and_bounds_file_count(
    spark, root, monkeypatch
):
    table = FileTable(spark, root, "id INT, part INT", ["part"])
    write_counts = []
    original_write = FileTable._write
    table.append(make_dataframe("id INT, part INT", [(i, 1) for i in range(100)]))
    monkeypatch.setattr(
        FileTable, "_write", lambda *args: write_counts.append(original_write(*args))
    )
    for i in range(97, 103):
        table.upsert(make_dataframe("id INT, part INT", [(i, 1)]), ["id"])
    assert write_counts == [1] * 6 and rows(table.read()) == [
        (i, 1) for i in range(103)
    ]
    assert len(list_data_files(root)) <= 5


def test_append_ignores_uncommitted_files_from_killed_job(spark, root):
    table = FileTable(spark, root, "id INT, part INT", ["part"])
    df = make_dataframe("id INT, part INT", [(1, 1)])
    uncommitted_dir = root / "_temporary" / "0" / "task_1_0001_m_000000" / "part=1"
    uncommitted_dir.mkdir(parents=True)
    pq.write_table(df.select("id").toArrow(), uncommitted_dir / "part-0.parquet")
    assert [table.append_missing(df, ["id"]) for _ in range(2)] == [1, 0]
    assert rows(table.read()) == [(1, 1)]


def test_compaction_rewrites_only_selected_partitions(spark, root):
    table = FileTable(spark, root, "id INT, part INT", ["part"])
    for i in range(3):
        table.append(make_dataframe("id INT, part INT", [(i, 1), (i, 2)]))
    before = rows(table.read())
    assert [table.compact({"part": [part]}) for part in (1, 7)] == [3, 0]
    assert rows(table.read()) == before and [
        len(list_data_files(root / f"part={part}")) for part in (1, 2)
    ] == [1, 3]


def test_skewed_partition_is_written_by_multiple_tasks_as_sorted_files(
    spark, store, root
):
    timestamp_col = timestamp_seconds(
        1_704_067_200 + pmod(col("id") * 7919, lit(40_000))
    )
    skewed_df = spark.range(0, 40_000, 1, 8).select(
        *(lit(value).alias(name) for name, value in make_bar("HOT").items()),
        timestamp_col,
    )
    skewed_df = skewed_df.drop("timestamp").toDF(
        *(name for name in make_bar() if name != "timestamp"), "timestamp"
    )
    with override_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k"}
    ):
        store.replace(
            skewed_df.unionByName(
                bars(make_bar("COLD"), make_bar("COLD", "2024-01-03"))
            )
        )
    assert (
        len(list_data_files(root / "symbol=COLD")) == 1
        and len(list_data_files(root / "symbol=HOT")) >= 4
    )
    for name in list_data_files(root):
        timestamps = pq.ParquetFile(root / name).read()["timestamp"].to_pylist()
        assert timestamps == sorted(timestamps)


def test_range_read_scans_only_required_partitions(store):
    days = [
        "2023-01-05",
        "2023-12-14",
        "2023-12-15",
        "2024-01-09",
        "2024-01-10",
        "2024-12-20",
        None,
    ]
    store.replace(bars(*(make_bar(symbol, day) for symbol in "AB" for day in days)))
    result_df = store.read_range(
        make_dataframe(WATCH_LIST_SCHEMA, [(0, "A"), (1, "A"), (2, "NONE")]),
        parse_utc("2023-12-15"),
        parse_utc("2024-01-10"),
    )
    assert rows(result_df, "symbol", "timestamp") == [
        ("A", parse_utc("2023-12-15")),
        ("A", parse_utc("2024-01-09")),
    ]
    assert all("symbol=A" in path for path in result_df.inputFiles())


@PARAMETRIZE_BUCKETS
def test_store_is_readable_as_stored_bars_input_table(spark, tmp_path, buckets):
    inputs = InputTables(spark, str(tmp_path))
    bars_df = bars(
        make_bar("0700"), make_bar("B", None), make_bar(""), make_bar("^" * 90)
    )
    BarStore(spark, inputs.path("stored_bars"), buckets).replace(bars_df)
    assert rows(inputs.stored_bars) == rows(bars_df)


def test_migration_accounts_for_every_row(spark, store, tmp_path):
    def make_legacy_bar(symbol, timestamp, volume):
        return dict(
            symbol=symbol,
            timestamp=timestamp,
            source="yahoo",
            volume=volume,
            ingestion_time=parse_utc("2023-07-10"),
        )

    duplicates = [
        make_legacy_bar("A", "2023-07-05", "9"),
        make_legacy_bar("A", "1688515200", "10.75"),
        make_legacy_bar("A", "2023-07-05", "n/a"),
    ]
    rejected = [
        make_legacy_bar("", "2023-07-05", "1"),
        make_legacy_bar("A", None, "1"),
        make_legacy_bar("A", "07/05/2023", "1"),
    ]
    for _ in range(2):
        report = migrate_legacy(
            make_dataframe(LEGACY_BARS_SCHEMA, duplicates + rejected),
            store,
            tmp_path / "rejects",
        )
        assert report == MigrationReport(read=6, rejected=3, repeats=2, written=1)
        assert rows(store.read(), "timestamp", "volume") == [
            (parse_utc("2023-07-05"), 10)
        ]
        reasons = rows(spark.read.parquet(str(tmp_path / "rejects")), "reason")
        assert reasons == [("no_symbol",), ("no_time",), ("unreadable_time",)]


@pytest.mark.parametrize(
    "kind, time",
    [
        ("STRING", "1962-01-02 14:30:05"),
        ("TIMESTAMP", parse_utc("1962-01-02T14:30:05")),
    ],
)
def test_migrates_partitioned_legacy_store_with_either_timestamp_type(
    spark, store, tmp_path, kind, time
):
    legacy_bars = [
        (symbol, time, "yahoo", "1", "2", "1", "1.5", "7", parse_utc("2023-07-10"))
        for symbol in ("0700", "")
    ]
    legacy_bars = make_dataframe(
        LEGACY_BARS_SCHEMA.replace("timestamp STRING", f"timestamp {kind}"), legacy_bars
    ).withColumn("year", lit(1962))
    legacy_bars.write.partitionBy("symbol", "year").parquet(str(tmp_path / "old"))
    report = migrate_legacy(
        read_legacy_store(spark, tmp_path / "old"), store, tmp_path / "rejects"
    )
    assert report == MigrationReport(read=2, rejected=1, repeats=0, written=1)
    assert rows(store.read(), "symbol", "timestamp", "close") == [
        ("0700", parse_utc("1962-01-02T14:30:05"), 1.5)
    ]


def test_each_staged_row_is_written_once_to_clean_or_quarantine_table(tmp_path):
    staged_df = make_dataframe(
        STAGED_BARS_SCHEMA,
        [
            make_bar(row_id=1),
            make_bar(row_id=2, volume=None),
            make_bar(row_id=3, timestamp=None),
        ]
        * 2,
    )
    for _ in range(2):
        clean, quarantine = validate_staged(
            staged_df, tmp_path / "clean", tmp_path / "quarantine"
        )
        assert rows(clean.read(), "row_id") == [(1,)]
        assert rows(quarantine.read(), "row_id", "reasons") == [
            (2, "bad_volume"),
            (3, "no_time"),
        ]


def test_publish_is_idempotent(tmp_path):
    candidates_df = bars(
        make_bar(source="finnhub"),
        make_bar(close=7.0),
        make_bar(source="alpha_vantage", low=0.0),
        make_bar(source="trialfeed"),
    )
    for _ in range(2):
        assert rows(
            publish_daily_bars(candidates_df, tmp_path).read(),
            "source",
            "close",
            "providers",
        ) == [("yahoo", 7, 2)]


def test_interrupted_refresh_completes_on_retry_and_ignores_rejected_revision(
    store, tmp_path, monkeypatch
):
    stored_df = bars(make_bar("A"), make_bar("A", "2023-12-29"), make_bar("B"))
    store.replace(stored_df)
    published = publish_daily_bars(stored_df, tmp_path / "daily")
    december_files = list_data_files(tmp_path / "daily" / "year=2023")
    staged_df = make_dataframe(
        STAGED_BARS_SCHEMA,
        [
            make_bar(row_id=1, close=7.0),
            make_bar(row_id=2, close=-1.0),
            make_bar("C", row_id=3),
        ],
    )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(published, "upsert", lambda *_: 1 / 0)
        load_and_refresh(staged_df, store, published, tmp_path)
    assert load_and_refresh(staged_df, store, published, tmp_path) == RefreshReport(
        bars=2, days=2
    )
    assert rows(published.read(), "symbol", "close") == [
        ("A", 7),
        ("A", 10),
        ("B", 10),
        ("C", 10),
    ]
    assert list_data_files(tmp_path / "daily" / "year=2023") == december_files
