"""Tests that compare query output on small inline inputs with hand-computed results. All documents are synthetic."""

import json
import math
from datetime import date, timedelta

import pytest
from pytest import approx

from barloom.queries.catalog import discover_queries
from tests.support import (
    parse_utc,
    make_bar,
    make_finnhub_json,
    make_response,
    rows,
    write,
    write_inputs,
)

ALPHA = "alpha_vantage"
NAN = approx(math.nan, nan_ok=True)
VALUE_COLUMNS = "open high low close volume"


@pytest.fixture
def answer(spark, tmp_path):
    """Provide a function that runs a query on the given tables and returns the selected columns as sorted rows."""

    def run_query(query_name: str, columns: str, **tables) -> list[tuple]:
        return rows(
            discover_queries()[query_name](spark, write_inputs(tmp_path, **tables)),
            *columns.split(),
        )

    return run_query


def jan(day: int) -> date:
    return date(2024, 1, day)


def feb(day: int) -> date:
    return date(2024, 2, day)


def make_document_write(
    day: int,
    payload: str,
    symbol: str = "A",
    source: str = "finnhub",
    write_id: int = 0,
) -> dict:
    return write(write_id or day, f"{source}/2024/02/{day:02}/{symbol}.json", payload)


def test_dedup_keeps_entire_row_with_latest_load_time_then_highest_id(answer):
    staged = [
        make_bar(row_id=9, loaded="2024-05-01"),
        make_bar(row_id=1),
        *[make_bar(row_id=2, close=None)] * 2,
    ]
    staged += [
        make_bar(row_id=3, timestamp=None),
        make_bar(row_id=4, timestamp=None, close=math.nan),
    ]
    staged += [make_bar("a", "2023-12-31T23:59:59", row_id=5)]
    expected = [
        ("A", None, None, NAN, 2),
        ("A", 2024, 1, None, 3),
        ("a", 2023, 12, 10, 1),
    ]
    assert (
        answer("dedup_bars", "symbol year month close versions", staged_bars=staged)
        == expected
    )


def test_preview_sorts_by_code_point_with_null_timestamps_last(answer):
    keys = [
        ("a", "2024-01-01"),
        ("Z", None),
        ("Z", "2024-01-09"),
        ("Z", "2024-01-09", ALPHA),
        ("0", None),
    ]
    staged = [
        make_bar(*key, row_id=i)
        for i, key in enumerate([*keys, ("B", "2024-01-01"), ("B", None), ("B", None)])
    ]
    assert answer(
        "preview_bars", "symbol timestamp source total_bars", staged_bars=staged
    ) == [
        *[
            ("0", None, "yahoo", 7),
            ("B", None, "yahoo", 7),
            ("B", parse_utc("2024-01-01"), "yahoo", 7),
        ],
        *[
            ("Z", parse_utc("2024-01-09"), ALPHA, 7),
            ("Z", parse_utc("2024-01-09"), "yahoo", 7),
        ],
    ]


def test_parsers_map_array_positions_and_fields_to_bars(answer):
    arrays = [[2, 12], [4, 14], [1], [3, "NaN"], [5, 15.9]]
    quotes = [
        dict(zip(VALUE_COLUMNS.split(), arrays)),
        dict.fromkeys(VALUE_COLUMNS.split(), [9, 9]),
    ]
    fields = {
        "1. open": "2",
        "2. high": "4",
        "3. low": "1",
        "4. close": "3",
        "5. volume": "5",
    }
    payloads = {
        "yahoo": {
            "chart": {
                "result": [{"timestamp": [60, None], "indicators": {"quote": quotes}}]
            }
        },
        "finnhub": {"s": "ok", "t": [60, None], **dict(zip("ohlcv", arrays))},
        ALPHA: {"Time Series (Daily)": {"2024-02-30": fields, "2024-02-01": None}},
    }
    files = [
        make_document_write(day, json.dumps(payload), source=source)
        for day, (source, payload) in enumerate(payloads.items(), 1)
    ]
    expected = [(0, "60", 2, 4, 1, 3, 5), (1, None, 12, 14, None, None, 15)]
    assert (
        answer("yahoo_zip_bars", f"bar_pos epoch {VALUE_COLUMNS}", raw_files=files)
        == expected
    )
    assert (
        answer("finnhub_zip_bars", f"bar_pos epoch {VALUE_COLUMNS}", raw_files=files)
        == expected
    )
    assert answer(
        "alpha_explode_series", f"date_key {VALUE_COLUMNS}", raw_files=files
    ) == [("2024-02-30", 2, 4, 1, 3, 5)]


def test_change_feed_skips_unchanged_and_stale_bars(answer):
    stored = [
        make_bar("SAME", close=math.nan, volume=None),
        make_bar("TIE", None),
        make_bar("LATE"),
    ]
    staged = [
        stored[0],
        make_bar("TIE", None, close=2.0),
        make_bar("LATE", close=2.0, loaded="2024-05-31"),
        make_bar("NEW"),
    ]
    staged = [row | {"row_id": i} for i, row in enumerate(staged)]
    actual = answer(
        "bar_change_feed",
        "symbol change close old_close",
        stored_bars=stored,
        staged_bars=staged,
    )
    assert actual == [("NEW", "insert", 10, None), ("TIE", "update", 2, 10)]


def test_revision_history_and_revision_rate_by_age(answer):
    loads = [(3, 7.0), (3, 1.0), (4, math.nan), (5, math.nan), (6, 1.0)]
    staged = [
        make_bar(row_id=i, close=close, loaded=f"2024-01-0{day}")
        for i, (day, close) in enumerate(loads)
    ] * 2
    staged += [make_bar(row_id=9, timestamp=None)]
    assert answer(
        "bar_revision_history",
        "version close valid_from valid_to deliveries",
        staged_bars=staged,
    ) == [
        (1, 1, parse_utc("2024-01-03"), parse_utc("2024-01-04"), 1),
        (2, NAN, parse_utc("2024-01-04"), parse_utc("2024-01-06"), 2),
        (3, 1, parse_utc("2024-01-06"), None, 1),
    ]
    revision_rates = answer(
        "bar_settling_times", "age_days redeliveries revision_rate", staged_bars=staged
    )
    assert revision_rates == [(2, 1, 1), (3, 1, 0), (4, 1, 1)]


def test_revision_history_handles_skewed_keys_nulls_and_duplicates(answer, both_paths):
    staged = [
        make_bar("OFTEN", row_id=day, close=day // 10, loaded=f"2024-02-{day:02}")
        for day in range(1, 21)
    ] * 2
    staged += [
        make_bar("ONCE", row_id=30, close=None, volume=None),
        make_bar("UNDATED", None, row_id=31),
    ]
    staged += [
        make_bar(None, row_id=32, loaded="2024-05-01"),
        make_bar(None, row_id=33, close=1.0),
    ]
    assert answer(
        "bar_revision_history",
        "symbol version close valid_to deliveries",
        staged_bars=staged,
    ) == [
        (None, 1, 10, parse_utc("2024-06-01"), 1),
        (None, 2, 1, None, 1),
        ("OFTEN", 1, 0, parse_utc("2024-02-10"), 9),
        ("OFTEN", 2, 1, parse_utc("2024-02-20"), 10),
        ("OFTEN", 3, 2, None, 1),
        ("ONCE", 1, None, None, 1),
    ]
    assert answer("bar_revision_history", "symbol", staged_bars=[]) == []


def test_as_of_cutoff_is_inclusive_and_prefers_staged_rows_on_ties(answer):
    cutoff = "2024-01-26"
    after_cutoff = "2024-01-26T00:00:00.000001"
    stored = [
        make_bar("TIE", None, loaded=cutoff),
        make_bar("KEPT", loaded=cutoff),
        make_bar("UNBORN", loaded=after_cutoff),
    ]
    staged = [
        make_bar("TIE", None, close=None, loaded=cutoff, row_id=1),
        make_bar("KEPT", close=2.0, loaded=after_cutoff, row_id=2),
    ]
    actual = answer(
        "bars_as_of", "symbol close origin", stored_bars=stored, staged_bars=staged
    )
    assert actual == [("KEPT", 10, "stored"), ("TIE", None, "staged")]


def test_daily_health_counts_each_attempt_once_by_first_failure_reason(answer):
    failures = [
        dict(has_credential=False),
        dict(transport_error=""),
        dict(http_status=503),
        dict(body="<p>"),
    ]
    responses = [
        make_response(0),
        make_response(0),
        make_response(1),
        make_response(2, symbol="a"),
        make_response(3, body="{}"),
    ]
    responses += [
        make_response(i, **failure) for i, failure in enumerate(failures, 4)
    ] + [make_response(8, fetched="2024-03-06")]
    columns = "calls ok_calls no_credential transport http not_json shape ok_rate symbols redundant_calls"
    expected = [(1, 1, 0, 0, 0, 0, 0, 1, 1, 0), (8, 3, 1, 1, 1, 1, 1, 3 / 8, 2, 1)]
    assert answer("provider_daily_health", columns, responses=responses) == expected


def test_only_successful_response_ends_failure_streak(answer):
    failed_days = [1, 1, 2, 9, 10, 11, 12, 13, 14, 15, 16]
    responses = [
        make_response(i, body="{}", fetched=f"2024-02-{day:02}")
        for i, day in enumerate(failed_days)
    ]
    responses += [
        make_response(20, fetched="2024-02-10"),
        make_response(21, fetched="2024-02-13"),
        responses[0],
    ]
    actual = answer(
        "failing_symbol_streaks",
        "first_day last_day failed_days calls ongoing",
        responses=responses,
    )
    assert actual == [(feb(1), feb(9), 3, 4, False), (feb(14), feb(16), 3, 3, True)]


def test_stale_periods_span_missing_days_and_ignore_superseded_writes(answer):
    files = [
        make_document_write(day, payload)
        for day, payload in {1: "x", 3: "", 5: "y", 6: "x ", 7: "x", 8: "x"}.items()
    ]
    files += [make_document_write(5, "x", write_id=50)]
    actual = answer(
        "stale_documents",
        "first_date last_date document_count ongoing",
        raw_files=files,
    )
    assert actual == [(feb(1), feb(5), 2, False), (feb(7), feb(8), 2, True)]


def test_yield_audit_assigns_first_matching_verdict(answer):
    valid_payload = make_finnhub_json({"2024-01-02": 1.0})
    corrupt_payload = json.dumps(
        {
            "s": "ok",
            "t": [60, 60, None, None],
            **dict.fromkeys("ohlc", [1] * 4),
            "v": [1] * 3,
        }
    )
    files = [
        make_document_write(day, payload)
        for day, payload in enumerate(
            [valid_payload, f"{valid_payload} 1", '{"s":"no_data"}', corrupt_payload], 1
        )
    ]
    assert answer(
        "document_yield_audit",
        "verdict bars null_times null_values repeated_times",
        raw_files=files,
    ) == [
        *[("clean", 1, 0, 0, 0), ("damaged", 4, 2, 1, 1)],
        *[("invalid_json", 0, 0, 0, 0), ("no_bars", 0, 0, 0, 0)],
    ]


def test_overwrite_audit_reports_stored_bars_missing_from_staged_partition(answer):
    timestamps = ["2024-01-01", "2024-01-02", "2024-01-31T23:59", "2024-02-01", None]
    stored = [
        *(make_bar(timestamp=ts) for ts in timestamps),
        make_bar(timestamp=None, source=ALPHA),
        make_bar("B"),
    ]
    staged = [
        make_bar(row_id=1),
        make_bar(row_id=1),
        make_bar(row_id=2, timestamp=None),
    ]
    columns = "month source stored_count lost_count first_lost last_lost source_absent"
    assert answer(
        "overwrite_loss_audit", columns, stored_bars=stored, staged_bars=staged
    ) == [
        (None, ALPHA, 1, 1, None, None, True),
        (1, "yahoo", 3, 2, parse_utc(timestamps[0]), parse_utc(timestamps[2]), False),
    ]


def test_reconciliation_compares_latest_raw_version_with_store(answer):
    older_closes = {"2024-01-01": 5.0, "2024-01-02": 5.0, "2024-01-03": 5.0}
    newer_closes = {"2024-01-01": 0.1}
    files = [
        make_document_write(1, make_finnhub_json(older_closes)),
        make_document_write(2, make_finnhub_json(newer_closes)),
    ]
    stored = [
        make_bar("A", ts, "finnhub", 0.1, volume=1)
        for ts in ("2024-01-01", "2024-01-02", "2024-01-04", None)
    ]
    columns = "symbol same_count differing_count only_raw only_stored"
    actual = answer(
        "raw_store_reconciliation",
        columns,
        raw_files=files,
        stored_bars=[*stored, make_bar("a")],
    )
    assert actual == [("A", 1, 1, 1, 1), ("a", 0, 0, 0, 1)]


def test_freshness_includes_missing_providers_and_skips_invalid_closes(answer):
    stored = [
        make_bar(close=3.0),
        make_bar(timestamp="2024-01-02T23:59", close=math.nan),
        make_bar(timestamp=None, source=ALPHA),
    ]
    stored += [make_bar(timestamp="2024-01-05", source="finnhub", close=0.0)]
    actual = answer(
        "series_freshness",
        "source bars days_covered last_close days_behind",
        stored_bars=stored,
    )
    assert actual == [
        (ALPHA, 0, 0, None, None),
        ("finnhub", 1, 1, None, 0),
        ("yahoo", 2, 1, 3, 3),
    ]


def test_resamples_bars_to_daily_weekly_and_monthly(answer):
    stored = [
        make_bar(
            timestamp="2024-01-31", open=2.0, high=9.0, low=2.0, close=3.0, volume=-5
        ),
        make_bar(
            timestamp="2024-01-31T23:59",
            open=3.0,
            high=5.0,
            low=1.0,
            close=4.0,
            volume=7,
        ),
        make_bar(timestamp="2024-01-31T12:00", high=math.inf),
        make_bar(timestamp="2024-02-04", close=6.0, volume=None),
        make_bar(timestamp="2024-02-05", close=8.0),
        make_bar(timestamp=None),
    ]
    assert answer(
        "resample_daily_bars", f"day {VALUE_COLUMNS} bars", stored_bars=stored
    ) == [
        *[
            (jan(31), 2, 9, 1, 4, 7, 2),
            (feb(4), 6, 6, 6, 6, None, 1),
            (feb(5), 8, 8, 8, 8, 100, 1),
        ]
    ]
    assert answer(
        "resample_period_bars",
        f"period period_start {VALUE_COLUMNS} days_traded",
        stored_bars=stored,
    ) == [
        *[("month", jan(1), 2, 9, 1, 4, 7, 1), ("month", feb(1), 6, 8, 6, 8, 100, 2)],
        *[("week", jan(29), 2, 9, 1, 6, 7, 2), ("week", feb(5), 8, 8, 8, 8, 100, 1)],
    ]


def test_forward_fills_closes_and_computes_returns_across_gaps(answer):
    closes = {
        "2024-01-05": 1.0,
        "2024-01-05T16:00": 2.0,
        "2024-01-06": 4.0,
        "2024-01-08": math.nan,
        "2024-01-09": 3.0,
    }
    stored = [make_bar(timestamp=ts, close=close) for ts, close in closes.items()]
    filled = answer(
        "forward_filled_closes", "day close close_day filled", stored_bars=stored
    )
    assert filled == [
        (jan(5), 2, jan(5), False),
        (jan(8), 4, jan(6), True),
        (jan(9), 3, jan(9), False),
    ]
    assert answer(
        "daily_returns",
        "day prev_day simple_return log_return growth",
        stored_bars=stored,
    ) == [
        (jan(5), None, None, None, 1),
        (jan(6), jan(5), 1, approx(math.log(2)), 2),
        (jan(9), jan(6), -0.25, approx(math.log(0.75)), 1.5),
    ]


def test_rolling_stats_are_null_until_window_is_full(answer):
    stored = [
        make_bar(
            timestamp=parse_utc("2024-01-01") + timedelta(2 * i),
            close=(1.0, 2.0)[i % 2],
        )
        for i in range(21)
    ]
    actual = answer(
        "rolling_price_stats",
        "day mean_20 min_20 max_20 volatility_20",
        stored_bars=stored,
    )
    volatility = approx(math.log(2) * math.sqrt(20 / 19))
    assert [row[1:] for row in actual] == [(None,) * 4] * 19 + [
        (1.5, 1, 2, None),
        (1.5, 1, 2, volatility),
    ]


def test_top_movers_break_ties_by_symbol_and_exclude_zero_returns(answer):
    closes = dict.fromkeys("ABCDEFGHIJa", 15.0) | {"z": 20.0, "FLAT": 10.0, "DOWN": 5.0}
    stored = [make_bar(symbol, "2023-12-01", ALPHA) for symbol in closes] + [
        make_bar("NEW", source=ALPHA, close=99.0)
    ]
    stored += [
        make_bar(symbol, source=ALPHA, close=close) for symbol, close in closes.items()
    ]
    ties = [("gainer", rank, symbol, 0.5) for rank, symbol in enumerate("ABCDEFGHI", 2)]
    actual = answer(
        "daily_top_movers", "side rank symbol simple_return", stored_bars=stored
    )
    assert actual == [("gainer", 1, "z", 1), *ties, ("loser", 1, "DOWN", -0.5)]


def test_close_median_and_spread_for_one_to_three_providers(answer):
    closes = {"A": (2.0, 8.0, 3.0), "B": (2.0, math.nan, 3.0), "C": (None, 5.0, 0.0)}
    sources = (ALPHA, "yahoo", "finnhub")
    stored = [
        make_bar(symbol, source=source, close=close)
        for symbol in closes
        for source, close in zip(sources, closes[symbol])
    ]
    stored += [make_bar("C", source="trialfeed")]
    actual = answer(
        "provider_close_comparison",
        "symbol yahoo_close providers median_close spread",
        stored_bars=stored,
    )
    assert actual == [("A", 8, 3, 3, 3), ("B", None, 2, 2.5, 0.5), ("C", 5, 1, 5, None)]
