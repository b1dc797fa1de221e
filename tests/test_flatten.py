"""Test flattening of provider documents. All payloads are synthetic, and many are intentionally malformed."""

import json
import random
from datetime import date, timedelta

from barloom.functions.prices import parse_ohlcv
from barloom.operators.bars import extract_latest_bars
from barloom.operators.flatten import extract_text_blocks, flatten, zip_quotes
from barloom.schemas import BAR_KEY, VALUE_COLUMNS
from tests.support import parse_utc, make_dataframe, rows

ALPHA_FIELDS = ["1. open", "2. high", "3. low", "4. close", "5. volume"]


def documents(source, *payloads):
    texts = [
        payload if isinstance(payload, str) else json.dumps(payload)
        for payload in payloads
    ]
    records = [
        (source, f"S{index}", date(2024, 2, 7), text)
        for index, text in enumerate(texts)
    ]
    return make_dataframe(
        "source STRING, symbol STRING, fetch_date DATE, payload STRING", records
    )


def candles(**overrides):
    return {"s": "ok", "t": [60, 120], **dict.fromkeys("ohlcv", [1, 2])} | overrides


def make_chart_payload(*results):
    return {"chart": {"result": list(results)}}


def make_chart_result(timestamps, *quote_values):
    return {
        "timestamp": timestamps,
        "indicators": {
            "quote": [dict.fromkeys(VALUE_COLUMNS, values) for values in quote_values]
        },
    }


def test_bars_round_trip_through_provider_payloads():
    rng = random.Random(3)
    days = [parse_utc("2023-12-20") + timedelta(days=offset) for offset in range(30)]
    bars = [
        (day, *(rng.uniform(1e-4, 1e5) for _ in range(4)), rng.randrange(2**62))
        for day in days
    ]
    timestamps, *columns = [
        [int(day.timestamp()) for day in days],
        *list(map(list, zip(*bars)))[1:],
    ]
    payloads_by_source = {
        "alpha_vantage": {
            "Time Series (Daily)": {
                f"{day:%Y-%m-%d}": dict(zip(ALPHA_FIELDS, map(str, ohlcv)))
                for day, *ohlcv in bars
            }
        },
        "yahoo": make_chart_payload(
            {
                "timestamp": timestamps,
                "indicators": {"quote": [dict(zip(VALUE_COLUMNS, columns))]},
            }
        ),
        "finnhub": {"s": "ok", "t": timestamps, **dict(zip("ohlcv", columns))},
    }
    for source, payload in payloads_by_source.items():
        assert (
            rows(flatten(documents(source, payload)), "timestamp", *VALUE_COLUMNS)
            == bars
        )


def test_alpha_vantage_skips_non_object_entries():
    series = {
        "2024-02-05": {"4. close": "n/a", "1. open": 3, "5. volume": 12.0},
        "2024-02-30": {"4. close": "2"},
        "2024-02-06": {},
        "2024-02-07": None,
        "2024-02-08": '{"4. close": "5"}',
        "2024-02-09": [1],
    }
    assert rows(
        flatten(documents("alpha_vantage", {"Time Series (Daily)": series})),
        "time",
        "timestamp",
        *VALUE_COLUMNS,
    ) == [
        ("2024-02-05", parse_utc("2024-02-05"), 3.0, None, None, None, 12),
        ("2024-02-06", parse_utc("2024-02-06"), None, None, None, None, None),
        ("2024-02-30", None, None, None, None, 2.0, None),
    ]


def test_alpha_vantage_deduplication_keeps_last_entry():
    def make_series_json(*entries):
        bars = ",".join(f'"{name}": {{"4. close": {close}}}' for name, close in entries)
        return '{"Time Series (Daily)": {' + bars + "}}"

    payloads = [
        make_series_json(("2024-02-05", 1), ("2024-02-05", 2)),
        make_series_json(("zulu", 1), ("2024-02-05", 9), ("alfa", 2)),
        make_series_json(("mike", 1), ("zulu", 2), ("alfa", 3), ("mike", 4)),
    ]
    assert rows(
        extract_latest_bars(documents("alpha_vantage", *payloads)),
        "symbol",
        "timestamp",
        "close",
    ) == [
        ("S0", parse_utc("2024-02-05"), 2.0),
        ("S1", None, 2.0),
        ("S1", parse_utc("2024-02-05"), 9.0),
        ("S2", None, 4.0),
    ]


def test_yahoo_uses_first_quote_block_of_each_result():
    payload = make_chart_payload(
        make_chart_result([60], [1], [7]),
        None,
        "junk",
        make_chart_result([60]),
        make_chart_result([60, 120], [2]),
    )
    assert rows(
        flatten(documents("yahoo", payload)), "result_pos", "bar_pos", "close"
    ) == [
        (0, 0, 1.0),
        (4, 0, 2.0),
        (4, 1, None),
    ]
    assert rows(extract_latest_bars(documents("yahoo", payload)), "close") == [
        (None,),
        (2.0,),
    ]


def test_short_arrays_are_padded_and_only_invalid_values_become_null():
    payload = candles(
        t=["60", 1_700_000_000_000], c=[True, {"a": 1}, "3.5"], v=[1.2e7, "4,100"], o=[]
    )
    assert rows(
        flatten(documents("finnhub", payload)),
        "bar_pos",
        "timestamp",
        "open",
        "high",
        "close",
        "volume",
    ) == [
        (0, parse_utc("1970-01-01T00:01"), None, 1.0, None, 12_000_000),
        (1, None, None, 2.0, None, None),
        (2, None, None, None, 3.5, None),
    ]


def test_malformed_documents_are_skipped_without_error():
    valid_json = json.dumps(candles())
    malformed = [
        "",
        "null",
        "[]",
        "{}",
        valid_json[:-1],
        valid_json + "x",
        [candles()],
        candles(s="OK"),
        candles(v=None),
    ]
    malformed += [
        candles(v=5),
        {"chart": None},
        {"chart": {"result": None}},
        {"Time Series (Daily)": [{}]},
    ]
    for source in ("alpha_vantage", "yahoo", "finnhub"):
        assert rows(flatten(documents(source, *malformed)), *BAR_KEY) == []
    assert rows(flatten(documents("trialfeed", valid_json)), *BAR_KEY) == []
    assert (
        flatten(documents("yahoo")).schema
        == flatten(documents("finnhub", valid_json)).schema
    )


def corrupt_json(value, rng):
    """Return a copy of a JSON value with a few nodes randomly replaced by values of assorted types."""
    if rng.random() < 0.03:
        return rng.choice(
            [
                None,
                True,
                "",
                "NaN",
                "7",
                "1e3",
                2.5,
                -4,
                10**30,
                1e300,
                [],
                [1],
                [[2]],
                {},
                {"s": 1},
            ]
        )
    if isinstance(value, dict):
        return {key: corrupt_json(child, rng) for key, child in value.items()}
    return (
        [corrupt_json(child, rng) for child in value]
        if isinstance(value, list)
        else value
    )


def test_fast_parser_matches_permissive_parser_on_corrupt_documents():
    rng = random.Random(8)
    daily_series = {
        f"2024-02-0{day}": dict.fromkeys(ALPHA_FIELDS, "1.5") for day in (3, 2, 1)
    }
    payloads_by_source = {
        "alpha_vantage": {"Time Series (Daily)": daily_series},
        "yahoo": make_chart_payload(
            make_chart_result([60, 120], [1, 2]), make_chart_result([180], [3])
        ),
        "finnhub": candles(),
    }
    for source, payload in payloads_by_source.items():
        texts = [
            json.dumps(corrupt_json(payload, rng)).replace("1e+300", "1e999")
            for _ in range(500)
        ]
        input_df = documents(source, *texts)
        columns = ["symbol", "result_pos", "time", *VALUE_COLUMNS]
        expected_df = zip_quotes(extract_text_blocks(input_df)).withColumns(
            parse_ohlcv()
        )
        assert rows(flatten(input_df), *columns) == rows(expected_df, *columns)


def test_volume_in_scientific_notation_keeps_64_bit_precision():
    volumes = "[9.007199254740993E15, 9.223372036854775807E18]"
    text = json.dumps(
        candles(v="@", note='a "1.234567890123456789e5" in a string')
    ).replace('"@"', volumes)
    assert rows(flatten(documents("finnhub", text)), "volume") == [
        (2**53 + 1,),
        (2**63 - 1,),
    ]
