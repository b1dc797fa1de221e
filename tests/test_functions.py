"""Test column expressions on edge cases. All inputs are synthetic, and many are intentionally malformed."""

import json
from datetime import date
from urllib.parse import quote

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from barloom.functions.json import error_envelope, json_type, with_json, with_typed_json
from barloom.functions.numbers import parse_finite, parse_long
from barloom.functions.paths import (
    percent_decode,
    percent_encode,
    parse_storage_key,
    summary_key,
)
from barloom.functions.prices import violated_rules
from barloom.functions.times import (
    from_epoch,
    parse_any_time,
    parse_day,
    period_start,
    utc_day,
)
from barloom.schemas import BARS_SCHEMA
from tests.support import parse_utc, make_bar, make_dataframe, records


def evaluate(function, inputs, data_type="STRING"):
    df = make_dataframe(f"value {data_type}", [(value,) for value in inputs])
    results = records(df.select(function(col("value")).alias("result")))
    return {value: row["result"] for value, row in zip(inputs, results)}


def assert_function_results(function, expected, data_type="STRING"):
    assert evaluate(function, list(expected), data_type) == expected


def get_json_types(texts):
    parsed = with_json(
        make_dataframe("text STRING", [(text,) for text in texts]), "text", "value"
    )
    return {
        row["text"]: row["kind"]
        for row in records(parsed.select("text", json_type(col("value")).alias("kind")))
    }


def test_parse_finite_accepts_only_finite_decimals():
    valid = {
        "10.5000": 10.5,
        "-3": -3.0,
        "1.2E6": 1.2e6,
        "+.5": 0.5,
        "7.": 7.0,
        "1e-400": 0.0,
    }
    invalid = [
        "NaN",
        "Infinity",
        "-inf",
        "4,100",
        "n/a",
        "",
        "-",
        "1.5f",
        "0x1p3",
        "1e999",
        " 1",
        "1\n",
        "true",
        "٣",
        None,
    ]
    assert_function_results(parse_finite, valid | dict.fromkeys(invalid))


def test_parse_long_truncates_toward_zero_with_64_bit_precision():
    max_long = 2**63 - 1
    truncation_cases = {
        "12.0": 12,
        "918.75": 918,
        "-2.9": -2,
        "1.2E7": 12_000_000,
        "9.99e-1": 0,
        "-1.55e1": -15,
        ".7": 0,
    }
    boundary_cases = {
        str(max_long): max_long,
        f"{max_long}.9": max_long,
        str(-max_long - 1): -max_long - 1,
        "1e-999999999": 0,
        "0." + "9" * 30: 0,
    }
    assert_function_results(
        parse_long,
        truncation_cases
        | boundary_cases
        | dict.fromkeys(
            [str(max_long + 1), "9.3e18", "1e30", "1e999999999", "NaN", "4,100"]
        ),
    )


def test_parse_day_accepts_only_valid_iso_dates():
    invalid = [
        "2024-02-30",
        "2024-2-6",
        "2024-02-06 16:00:00",
        "2024-02-06\n",
        "02/05/2024",
        "0000-01-01",
        "latest",
    ]
    assert_function_results(
        parse_day, {"2024-02-29": date(2024, 2, 29)} | dict.fromkeys(invalid)
    )


def test_from_epoch_is_unambiguous_across_dst_transition():
    valid = {
        "1699162200": parse_utc("2023-11-05T05:30"),
        "1699165800": parse_utc("2023-11-05T06:30"),
        "-1": parse_utc("1969-12-31T23:59:59"),
    }
    invalid = ["1699162200000", "253402300800", "9" * 25, "soon"]
    assert_function_results(
        lambda text: from_epoch(parse_long(text)), valid | dict.fromkeys(invalid)
    )


def test_parse_any_time_accepts_three_legacy_formats():
    valid = {
        "2023-07-05 14:30:00": parse_utc("2023-07-05T14:30"),
        "2023-07-05": parse_utc("2023-07-05"),
        "0": parse_utc("1970-01-01"),
    }
    assert_function_results(
        parse_any_time,
        valid
        | dict.fromkeys(
            ["2023-07-05 24:00:00", "2023-07-05T14:30:00", "16885674000", "-5", ""]
        ),
    )


def test_date_arithmetic_uses_utc_before_and_after_epoch():
    post_epoch = parse_utc("2024-03-10T23:59:59.999999")
    pre_epoch = parse_utc("1969-12-31T00:00:00.5")
    assert_function_results(
        utc_day,
        {post_epoch: date(2024, 3, 10), pre_epoch: date(1969, 12, 31)},
        "TIMESTAMP",
    )
    assert_function_results(
        lambda timestamp: period_start(timestamp, 3600),
        {post_epoch: parse_utc("2024-03-10T23:00"), pre_epoch: parse_utc("1969-12-31")},
        "TIMESTAMP",
    )
    assert_function_results(
        summary_key,
        {post_epoch: "checkpoints/checkpoint_20240310T235959Z.json"},
        "TIMESTAMP",
    )


def test_json_parsing_requires_single_complete_value():
    valid = {
        '{"a":1,"a":2}': "object",
        " [1]\n": "array",
        '"{}"': "string",
        "-1.5": "number",
        "false": "boolean",
    }
    trailing_content = [
        "502 Bad Gateway",
        "{} x",
        "{}{}",
        "{}}",
        "1,2",
        "1,2]",
        "[]],[1",
    ]
    malformed = [
        "",
        " ",
        '{"a":',
        "{'a':1}",
        "[1,]",
        "NaN",
        "01",
        '"a\tb"',
        "<html>",
        None,
    ]
    expected = valid | {"null": "null"} | dict.fromkeys(trailing_content + malformed)
    assert get_json_types(expected) == expected


@settings(
    max_examples=4,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(
    st.lists(
        st.lists(st.sampled_from([*'{}[],:" 1-.e', '"a"', "null"]), max_size=6).map(
            "".join
        ),
        min_size=300,
    )
)
def test_json_validation_matches_strict_parser(texts):
    def is_json(text):
        try:
            json.loads(text)
        except ValueError:
            return False
        return True

    assert {
        text: type_name is not None for text, type_name in get_json_types(texts).items()
    } == {t: is_json(t) for t in texts}


def test_typed_json_requires_single_object_matching_schema():
    valid = {
        '{"a":[1,null],"other":{}}': {"a": [1, None]},
        ' {"a":[1],"a":null}\n': {"a": None},
        "{}": {"a": None},
    }
    schema_mismatches = [
        '{"a":[1.5]}',
        '{"a":["1"]}',
        '{"a":{}}',
        '{"a":""}',
        "[{}]",
        "null",
        "1",
    ]
    malformed = [
        "",
        None,
        '{"a":[1]',
        "{'a':[1]}",
        '{"b":NaN}',
        '{"b":"\t"}',
        "{} x",
        "{},{}",
        '{}],"values":[{},{}',
    ]
    expected = valid | dict.fromkeys(schema_mismatches + malformed)
    parsed = with_typed_json(
        make_dataframe("text STRING", [(text,) for text in expected]),
        "text",
        "value",
        "a: array<int>",
    )
    assert {row["text"]: row["value"] for row in records(parsed)} == expected


def test_error_envelope_uses_minimal_json_escaping():
    text = 'a "b" \\ / \t\r\n é 株 😀'
    assert_function_results(
        error_envelope,
        {text: json.dumps({"error": text}, ensure_ascii=False, separators=(",", ":"))},
    )


def test_percent_encoding_follows_uri_rules():
    symbols = ["^IDX", "A B", "A+B", "A~*", "株É", "A%7E", "X:Y/Z&W", "a.b-c_d"]
    assert_function_results(
        percent_encode, {symbol: quote(symbol, safe="") for symbol in symbols}
    )
    assert_function_results(percent_decode, {"A+B%20%25": "A+B %"})


def test_fetch_date_is_parsed_only_from_valid_storage_keys():
    invalid_keys = [
        "yahoo/2024/02/30/A.json",
        "yahoo/2024/02/07/_A.json",
        "yahoo/2024/02/07/.json",
    ]
    invalid_keys += [
        "Yahoo/2024/02/07/A.json",
        "yahoo/0000/02/07/A.json",
        "yahoo/2024/2/07/A.json",
    ]
    invalid_keys += [
        "yahoo/2024/02/07/b/A.json",
        "yahoo/2024/02/07/A.json\n",
        "errors/errors/yahoo/2024/02/07/A.json",
    ]
    valid_keys = dict.fromkeys(
        ["yahoo/2024/02/07/A.B.json", "errors/finnhub/2024/02/07/^a%20.json"],
        date(2024, 2, 7),
    )
    assert_function_results(
        lambda path: parse_storage_key(path)["fetch_date"],
        valid_keys | dict.fromkeys(invalid_keys),
    )


def test_violated_rules_lists_all_violations_per_bar():
    cases = {
        "": make_bar(volume=0),
        "no_time,missing_price,bad_price,bad_volume": make_bar(
            timestamp=None, open=None, low=float("nan"), volume=-1
        ),
        "future_time,bad_range": make_bar(timestamp="2025-01-01", high=9.0),
        "bad_price": make_bar(high=0.0),
    }
    actual = records(
        make_dataframe(BARS_SCHEMA, cases.values()).select(
            violated_rules().alias("rules")
        )
    )
    assert [row["rules"] for row in actual] == list(cases)
