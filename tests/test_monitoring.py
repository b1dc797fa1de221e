"""Tests for audit edge cases and for sketch accuracy against exact results. The payloads are synthetic."""

import json
from datetime import date

import numpy as np

from barloom.monitoring.dead_letters import (
    get_recovery_status,
    recover_dead_letter_bars,
    classify_dead_letters,
)
from barloom.monitoring.health import find_outage_windows
from barloom.monitoring.raw_zone import detect_schema_drift
from barloom.monitoring.runs import compute_run_timings
from barloom.monitoring.store import (
    detect_price_jumps,
    build_backfill_plan,
    find_trading_day_gaps,
)
from barloom.operators.documents import get_dead_letters, documents
from barloom.queries import monitoring
from barloom.schemas import (
    BARS_SCHEMA,
    FILE_WRITES_SCHEMA,
    RESPONSES_SCHEMA,
    RUNS_SCHEMA,
)
from tests.support import (
    parse_utc,
    make_bar,
    run_duckdb_query,
    make_finnhub_json,
    make_dataframe,
    records,
    make_response,
    rows,
    run,
    write,
)


def index_by_key(table, *key_columns):
    return {tuple(row[name] for name in key_columns): row for row in table}


def test_classifies_dead_letters_with_any_payload_shape():
    cases = {
        '"text"': ("not_object", None),
        '{"error":': ("not_object", None),
        '{"error":"missing KEY","Note":1}': ("no_credential", None),
        '{"Note":null}': ("throttled", None),
        '{"error":{"status":404}}': ("unknown_symbol", 404),
        '{"error":{"status":"429"}}': ("http", None),
        '{"error":{"status":429.5}}': ("http", None),
        '{"error":"{\\"status\\":429}"}': ("message", None),
        '{"error":null,"note":1}': ("shape", None),
    }
    writes = [
        write(i, f"errors/yahoo/2024/02/07/{i}.json", payload)
        for i, payload in enumerate(cases)
    ]
    actual = rows(
        classify_dead_letters(
            get_dead_letters(make_dataframe(FILE_WRITES_SCHEMA, writes))
        ),
        "symbol",
        "cause",
        "http_status",
    )
    assert [row[1:] for row in actual] == list(cases.values())


def test_recovery_requires_strictly_later_document():
    files = [
        ("errors/yahoo/2024/02/07", "18:00"),
        ("yahoo/2024/02/07", "18:00"),
        ("yahoo/2024/02/01", "18:00:00.5"),
    ]
    writes = [
        write(i, f"{folder}/A.json", "{}", f"2024-02-07T{time}")
        for i, (folder, time) in enumerate(files)
    ]
    assert rows(
        get_recovery_status(make_dataframe(FILE_WRITES_SCHEMA, writes)),
        "day_covered",
        "recovery_seconds",
    ) == [(True, 0.5)]


def test_recovers_bars_only_from_complete_bodies_for_uncovered_days():
    body = make_finnhub_json({"2024-02-06": 4.0})
    bodies = {
        "WHOLE": body,
        "CUT": body[:-1],
        "COVERED": body,
        "PAGE": "<html>{}</html>",
    }
    writes = [
        write(
            i,
            f"errors/finnhub/2024/02/07/{symbol}.json",
            json.dumps({"error": {"status": 502, "text": text}}),
        )
        for i, (symbol, text) in enumerate(bodies.items())
    ]
    writes.append(write(9, "finnhub/2024/02/07/COVERED.json", body))
    assert rows(
        recover_dead_letter_bars(make_dataframe(FILE_WRITES_SCHEMA, writes)),
        "symbol",
        "close",
    ) == [("WHOLE", 4.0)]


def test_schema_drift_counts_empty_objects_and_uses_last_duplicate_key():
    payloads = ['{"a":1,"a":"[]","":true}', "{}", "[1]", '{"a":']
    writes = [
        write(i, f"yahoo/2024/02/07/{i}.json", payload)
        for i, payload in enumerate(payloads)
    ]
    actual = rows(
        detect_schema_drift(documents(make_dataframe(FILE_WRITES_SCHEMA, writes))),
        "member",
        "json_type",
        "share",
    )
    assert actual == [("", "boolean", 0.5), ("a", "string", 0.5)]


def test_low_traffic_hours_do_not_end_outage():
    failures_and_calls = {1: (5, 5), 2: (0, 4), 4: (4, 6), 5: (3, 6), 6: (5, 5)}
    responses = [
        make_response(
            10 * hour + call,
            fetched=f"2024-03-05T0{hour}:30",
            http_status=500 if call < failures else 200,
        )
        for hour, (failures, calls) in failures_and_calls.items()
        for call in range(calls)
    ]
    assert rows(
        find_outage_windows(make_dataframe(RESPONSES_SCHEMA, responses)),
        "ended_at",
        "bad_hours",
        "errors",
    ) == [
        (parse_utc("2024-03-05T05:00"), 2, 9),
        (parse_utc("2024-03-05T07:00"), 1, 5),
    ]


def test_detects_fast_calls_within_and_across_second_boundaries():
    seconds = ["00.9", "00.9", "01.1", "02.1", "03.099999", "09"]
    responses_df = make_dataframe(
        RESPONSES_SCHEMA,
        [
            make_response(i, fetched=f"2024-03-05T18:30:{second}")
            for i, second in enumerate(seconds)
        ]
        * 2,
    )
    timings_df = compute_run_timings(
        make_dataframe(RUNS_SCHEMA, [run(1), run(2)]), responses_df
    )
    assert rows(timings_df, "calls", "retries", "fast_calls", "over_timeout") == [
        (0, 0, 0, False),
        (6, 5, 3, True),
    ]


def test_weekend_bar_does_not_split_gap():
    calendar = [
        make_bar("MARKET", f"2024-01-0{day}", "alpha_vantage") for day in (4, 5, 8, 9)
    ]
    bars_df = make_dataframe(
        BARS_SCHEMA, calendar + [make_bar("A", f"2024-01-0{day}") for day in (4, 6, 9)]
    )
    assert rows(find_trading_day_gaps(bars_df)) == [
        ("A", "yahoo", date(2024, 1, 5), date(2024, 1, 8), 2)
    ]


def test_backfill_plan_covers_gaps_and_lag_with_one_call_per_series():
    calendar = [
        make_bar("MARKET", f"2024-01-0{day}", "alpha_vantage")
        for day in (2, 3, 4, 5, 8, 9)
    ]
    stored_days = {"GAPS": (2, 4, 6), "BEHIND": (5, 8), "NEW": (9,)}
    bars_df = make_dataframe(
        BARS_SCHEMA,
        calendar
        + [
            make_bar(symbol, f"2024-01-0{day}")
            for symbol in stored_days
            for day in stored_days[symbol]
        ],
    )
    assert rows(build_backfill_plan(bars_df, reach=4).drop("source")) == [
        ("BEHIND", date(2024, 1, 9), 1, 1, True),
        ("GAPS", date(2024, 1, 3), 4, 5, False),
    ]


def test_classifies_price_jumps(both_paths):
    closes = [10.0, 1000.0, 10.0, None, 5.0, 5.0, 7.5]
    bars_df = make_dataframe(
        BARS_SCHEMA,
        [
            make_bar(timestamp=f"2024-01-0{day + 1}", close=close)
            for day, close in enumerate(closes)
        ],
    )
    kinds = [kind for _, kind in rows(detect_price_jumps(bars_df), "timestamp", "kind")]
    assert kinds == ["spike", "rebound", "shift", "unconfirmed"]


def test_distinct_estimates_are_within_five_percent(spark, data_dir):
    exact = index_by_key(
        run_duckdb_query("exact_load_sizes", data_dir).to_pylist(),
        "source",
        "load_date",
    )
    estimates = index_by_key(
        records(monitoring.approx_distinct_bars(spark, data_dir)), "source", "load_date"
    )
    assert estimates.keys() == exact.keys()
    for key, expected in exact.items():
        assert estimates[key]["row_count"] == expected["row_count"]
        for name in ("distinct_bars", "distinct_symbols"):
            assert abs(estimates[key][name] - expected[name]) <= max(
                2, 0.05 * expected[name]
            )


def test_delay_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    exact = index_by_key(
        run_duckdb_query("exact_fetch_delays", data_dir).to_pylist(),
        "source",
        "run_date",
    )
    estimates = index_by_key(
        records(monitoring.approx_fetch_delay_quantiles(spark, data_dir)),
        "source",
        "run_date",
    )
    assert estimates.keys() == exact.keys()
    for key, row in estimates.items():
        delays = np.array(exact[key]["delays"])
        assert row["calls"] == len(delays)
        for name, quantile in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            assert row[name] in delays
            assert (
                np.mean(delays < row[name]) <= quantile + 0.005
                and np.mean(delays <= row[name]) >= quantile - 0.005
            )


def test_frequent_symbols_include_all_heavy_hitters_and_no_rare_symbols(
    spark, data_dir
):
    exact = index_by_key(
        run_duckdb_query("exact_symbol_rows", data_dir).to_pylist(), "source", "symbol"
    )
    estimates = index_by_key(
        records(monitoring.approx_frequent_symbols(spark, data_dir)), "source", "symbol"
    )
    shares = {
        key: row["symbol_rows"] / row["source_rows"] for key, row in exact.items()
    }
    assert {key for key, share in shares.items() if share >= 0.01} <= estimates.keys()
    for key, row in estimates.items():
        assert shares[key] >= 0.005 and row["source_rows"] == exact[key]["source_rows"]
        assert (
            abs(row["estimated_rows"] - exact[key]["symbol_rows"])
            <= 0.005 * row["source_rows"]
        )
