"""Tests for analytics against brute-force references, using the sample tables and synthetic edge-case bars."""

import math
import random
from collections import defaultdict
from datetime import timedelta

import numpy as np
import pytest

from barloom.analytics import aliases, correlation
from barloom.analytics.agreement import estimate_source_weights
from barloom.analytics.correlation import LshBanding
from barloom.analytics.returns import market_betas
from barloom.analytics.splits import adjust_for_splits, find_splits
from barloom.queries import analytics
from barloom.schemas import BARS_SCHEMA
from barloom.session import override_settings
from tests.support import (
    assert_tables_equal,
    parse_utc,
    make_bar,
    run_duckdb_query,
    make_dataframe,
    rows,
    write_inputs,
)

START_TIME = parse_utc("2024-01-01")


def make_daily_bars(symbol, closes, source="alpha_vantage"):
    return [
        make_bar(symbol, START_TIME + timedelta(days=day), source, close)
        for day, close in enumerate(closes)
    ]


def make_bars_from_returns(symbol, returns):
    return make_daily_bars(symbol, (100 * np.exp(np.cumsum([0, *returns]))).tolist())


def test_r_squared_is_null_for_flat_symbol_and_beta_is_null_for_flat_market():
    flat_bars = make_daily_bars("FLAT", [5.0] * 25)
    moving_bars = make_bars_from_returns("MOVING", np.sin(np.arange(24)) / 50)
    assert rows(market_betas(make_dataframe(BARS_SCHEMA, flat_bars))) == [
        ("FLAT", 24, None, None, None)
    ]
    actual = rows(
        market_betas(make_dataframe(BARS_SCHEMA, flat_bars + moving_bars)),
        "beta",
        "r_squared",
    )
    assert actual == [(0.0, None), (pytest.approx(2), pytest.approx(1))]


def test_trust_weights_match_python_reference(spark, data_dir):
    log_closes = defaultdict(dict)
    for row in run_duckdb_query("daily_closes", data_dir).to_pylist():
        log_closes[row["symbol"], row["day"]][row["source"]] = math.log(row["close"])
    multi_source_closes = [closes for closes in log_closes.values() if len(closes) > 1]
    weights = dict.fromkeys(
        sorted({source for closes in multi_source_closes for source in closes}), 1.0
    )
    for _ in range(10):
        deviations = defaultdict(list)
        for closes in multi_source_closes:
            consensus = np.average(
                list(closes.values()), weights=[weights[source] for source in closes]
            )
            for source, value in closes.items():
                deviations[source].append(abs(value - consensus))
        losses = {source: np.mean(deviations[source]) + 1e-9 for source in weights}
        scores = {
            source: math.log(sum(losses.values()) / loss)
            for source, loss in losses.items()
        }
        weights = {
            source: score / sum(scores.values()) for source, score in scores.items()
        }
    assert rows(analytics.provider_trust_weights(spark, data_dir)) == [
        (
            source,
            len(deviations[source]),
            pytest.approx(losses[source]),
            pytest.approx(weights[source]),
        )
        for source in weights
    ]


def test_source_weights_exclude_source_without_overlapping_bars():
    bars = [
        make_bar(source="yahoo"),
        make_bar(source="finnhub"),
        make_bar("ALONE", source="alpha_vantage"),
    ]
    assert rows(
        estimate_source_weights(make_dataframe(BARS_SCHEMA, bars)), "source", "weight"
    ) == [("finnhub", 0.5), ("yahoo", 0.5)]


def test_source_weights_support_many_sources():
    bars = [make_bar(source=f"feed{i:03}", close=10.0 + (i == 100)) for i in range(101)]
    weights = [
        weight
        for _, weight in rows(
            estimate_source_weights(make_dataframe(BARS_SCHEMA, bars), iterations=2),
            "source",
            "weight",
        )
    ]
    assert (
        len(weights) == 101
        and sum(weights) == pytest.approx(1)
        and weights[100] < weights[0] / 10
    )


def assert_finds_correlated_pairs(spark, data_dir):
    exact_pairs = {
        (a, b): metrics
        for a, b, *metrics in map(
            dict.values,
            run_duckdb_query("exact_correlated_pairs", data_dir).to_pylist(),
        )
    }
    actual = rows(analytics.correlated_symbol_pairs(spark, data_dir))
    assert (
        len({row[:2] for row in actual}) == len(actual) >= 0.98 * len(exact_pairs) > 0
    )
    assert all(list(row[2:]) == pytest.approx(exact_pairs[row[:2]]) for row in actual)


def test_finds_correlated_pairs_in_sample_data(spark, data_dir):
    assert_finds_correlated_pairs(spark, data_dir)


def test_finds_correlated_pairs_near_threshold_and_among_duplicate_series(
    spark, tmp_path, both_paths
):
    rng = np.random.default_rng(6)
    bars = make_daily_bars("FLAT", [1.0] * 40) + make_bars_from_returns(
        "SHORT", [0.01] * 10
    )
    for pair_id in range(100):
        base_returns = rng.normal(0, 0.02, 40)
        bars += make_bars_from_returns(
            f"A{pair_id}", base_returns
        ) + make_bars_from_returns(
            f"B{pair_id}", (base_returns + rng.normal(0, 0.009, 40))[:38]
        )
    for duplicate_id in range(30):
        bars += make_bars_from_returns(f"COPY{duplicate_id}", base_returns)
    assert_finds_correlated_pairs(spark, write_inputs(tmp_path, stored_bars=bars))


@pytest.mark.parametrize("vectors", [0, 100, 10**6, 10**9])
def test_lsh_band_width_scales_with_input_and_bounds_false_negative_rate(vectors):
    banding = LshBanding.plan(
        vectors, {width: vectors**2 / 2 / 2**width for width in range(64)}, 0.9, 0.002
    )
    assert 2**banding.width > vectors
    assert (
        1 - (1 - math.acos(0.9) / math.pi) ** banding.width
    ) ** banding.bands <= 0.002


def test_comparisons_scale_linearly_with_shared_market_factor():
    rng = np.random.default_rng(9)
    market_returns = rng.normal(size=100)
    for count in (500, 5_000):
        returns = math.sqrt(0.4) * market_returns + math.sqrt(0.6) * rng.normal(
            size=(count, 100)
        )
        vector_rows = [
            (b"%d" % i, list(enumerate(series)))
            for i, series in enumerate(returns.tolist())
        ]
        vectors_df = make_dataframe(
            "vector BINARY, returns MAP<INT, DOUBLE>", vector_rows
        )
        banding = LshBanding.plan(
            count, correlation._estimate_collisions(vectors_df), 0.9, 0.002
        )
        buckets_df = correlation._compute_signatures(
            vectors_df, banding.width, banding.bands
        ).selectExpr("explode(buckets)")
        [(comparisons,)] = rows(
            buckets_df.groupBy("col").count().selectExpr("sum(count * (count - 1) / 2)")
        )
        assert comparisons < 50 * count


def make_bars_from_daily_symbols(symbols_by_day):
    return [
        make_bar(symbol, START_TIME + timedelta(days=day))
        for day, symbols in enumerate(symbols_by_day)
        for symbol in symbols
    ]


def test_aliases_require_three_shared_bars_regardless_of_other_symbols(
    spark, tmp_path, both_paths
):
    symbols = [f"S{i}" for i in range(30)]
    symbols_by_day = [
        symbols,
        symbols,
        ["S7", "S9"],
        ["a", "x", "y"],
        ["b", "x", "y"],
        ["c", "x", "y"],
        *[["y", "z"]] * 3,
    ]
    groups = analytics.symbol_alias_groups(
        spark,
        write_inputs(
            tmp_path, stored_bars=make_bars_from_daily_symbols(symbols_by_day)
        ),
    )
    alias_rows = [row for row in rows(groups) if row[2] > 1]
    assert alias_rows == [
        ("S7", "S7", 2),
        ("S9", "S7", 2),
        ("x", "x", 3),
        ("y", "x", 3),
        ("z", "x", 3),
    ]


def test_symbols_sharing_placeholder_bars_are_grouped_without_pairwise_comparison(
    monkeypatch,
):
    pairs = []
    original_pairs_across_groups = aliases._pairs_across_groups

    def spy_pairs_across_groups(memberships):
        pairs.extend(rows(original_pairs_across_groups(memberships)))
        return original_pairs_across_groups(memberships)

    monkeypatch.setattr(aliases, "_pairs_across_groups", spy_pairs_across_groups)
    symbols = [f"S{i:03}" for i in range(800)]
    symbols_by_day = [[min_symbol, *symbols] for min_symbol in "ABC"] + [
        [min_symbol, f"x{day}"] for min_symbol in "ABC" for day in range(3)
    ]
    groups = aliases.find_alias_groups(
        make_dataframe(BARS_SCHEMA, make_bars_from_daily_symbols(symbols_by_day))
    )
    assert rows(groups.where("group_size > 1")) == [
        (symbol, "S000", 800) for symbol in symbols
    ]
    # None of the 319,600 pairs of symbols that share the placeholder bars is compared.
    assert pairs == [("C", "x1", 1), ("C", "x2", 1)]


def test_history_is_stitched_under_most_recently_traded_symbol():
    old_bars = make_daily_bars("OLD", [1.0, 2.0, 3.0, 4.0, 5.0, 6.0])
    new_bars = make_daily_bars("ZNEW", [9.0, 2.0, 3.0, 4.0, None, 7.0, 8.0])[1:]
    bars = make_dataframe(
        BARS_SCHEMA,
        [
            *old_bars,
            *new_bars,
            make_bar("OLD", None),
            make_bar("ALONE", close=math.inf),
        ],
    )
    stitched_df = aliases.stitch_bars(bars, aliases.find_alias_groups(bars))
    assert rows(
        stitched_df, "current_symbol", "close", "original_symbol", "candidates"
    ) == [
        *[("ALONE", math.inf, "ALONE", 1), ("ZNEW", 1, "OLD", 1)],
        *[("ZNEW", close, "ZNEW", 2) for close in (2, 3, 4)],
        *[("ZNEW", 5, "OLD", 2), ("ZNEW", 7, "ZNEW", 2), ("ZNEW", 8, "ZNEW", 1)],
    ]


@pytest.mark.parametrize("seed", range(2))
def test_alias_groups_match_all_pairs_reference_on_random_overlaps(
    spark, tmp_path, seed
):
    rng = random.Random(seed)
    symbols_by_day = [
        [f"S{i}" for i in rng.sample(range(60), rng.randint(2, 7))] for _ in range(70)
    ]
    input_dir = write_inputs(
        tmp_path, stored_bars=make_bars_from_daily_symbols(symbols_by_day)
    )
    assert_tables_equal(
        analytics.symbol_alias_groups(spark, input_dir),
        run_duckdb_query("symbol_alias_groups", input_dir),
    )


def test_detects_and_adjusts_splits_but_ignores_spikes_and_crashes(both_paths):
    closes = {
        "TWICE": [40.0, 40.0, 40.0, 10.0, 10.0, 10.0, 20.0, 20.0],
        "SPIKE": [10.0, 10.0, 10.0, 20.0, 10.0, 10.0],
        "CRASH": [10.0, 10.0, 10.0, 4.0, 4.0, 4.0],
    }
    bars = [
        bar
        for item in closes.items()
        for source in ("yahoo", "finnhub")
        for bar in make_daily_bars(*item, source)
    ]
    bars = make_dataframe(
        BARS_SCHEMA,
        [
            *bars,
            *make_daily_bars("ONE_PROVIDER", closes["TWICE"]),
            make_bar("TWICE", None, close=20.0),
        ],
    )
    splits = find_splits(bars)
    assert rows(splits, "symbol", "old_shares", "new_shares") == [
        ("TWICE", 1, 4),
        ("TWICE", 2, 1),
    ]
    adjusted_df = adjust_for_splits(bars, splits)
    assert set(rows(adjusted_df.where("symbol = 'TWICE'"), "close", "volume")) == {
        (20, 200),
        (20, 50),
        (20, 100),
    }
    other_symbols_filter = "symbol != 'TWICE'"
    assert rows(adjusted_df.where(other_symbols_filter).drop("split_factor")) == rows(
        bars.where(other_symbols_filter).drop("ingestion_time")
    )


def duplicate_for_two_providers(bars):
    return make_dataframe(
        BARS_SCHEMA,
        [bar | {"source": source} for bar in bars for source in ("yahoo", "finnhub")],
    )


def test_infers_standard_split_ratio_of_any_size_despite_same_day_price_move():
    post_event_closes = {
        "ROSE": 100 / 20 * 1.03,
        "FELL": 100 / 10 * 0.95,
        "REVERSE": 10_000.0,
        "ODD": 100 / 9,
        "CRASH": 18.0,
    }
    bars = [
        bar
        for symbol, close in post_event_closes.items()
        for bar in make_daily_bars(symbol, [100.0] * 3 + [close] * 3)
    ]
    splits = rows(
        find_splits(duplicate_for_two_providers(bars)),
        "symbol",
        "old_shares",
        "new_shares",
    )
    assert splits == [
        ("FELL", 1, 10),
        ("ODD", 1, 9),
        ("REVERSE", 100, 1),
        ("ROSE", 1, 20),
    ]


def test_split_detection_precision_and_recall_on_noisy_series_with_crashes():
    rng = random.Random(10)
    bars = []
    expected_splits = set()
    for i in range(200):
        is_split = i % 2
        volatility = rng.uniform(0.005, 0.05)
        old_shares, new_shares = rng.choice(
            [
                (1, 2),
                (1, 3),
                (1, 4),
                (1, 5),
                (1, 10),
                (1, 20),
                (10, 1),
                (50, 1),
                (200, 1),
            ]
        )
        log_drop = rng.uniform(0.5, 2)
        overnight_fraction = rng.random()
        expected_splits |= {(f"S{i}", old_shares, new_shares)} if is_split else set()
        close, base_volume = 100.0, 1e6
        for day in range(40):
            open_price = close * math.exp(rng.gauss(0, volatility / 2))
            close = open_price * math.exp(rng.gauss(0, volatility))
            volume_factor = math.exp(rng.gauss(0, 0.3))
            if day == 20 and is_split:
                open_price = open_price * old_shares / new_shares
                close = close * old_shares / new_shares
                base_volume = base_volume * new_shares / old_shares
            elif day == 20:
                open_price = open_price / math.exp(log_drop * overnight_fraction)
                close = close / math.exp(log_drop)
                volume_factor = volume_factor * 8
            values = dict(
                open=open_price, close=close, volume=int(base_volume * volume_factor)
            )
            bars.append(make_bar(f"S{i}", START_TIME + timedelta(day), **values))
    detected_splits = set(
        rows(
            find_splits(duplicate_for_two_providers(bars)),
            "symbol",
            "old_shares",
            "new_shares",
        )
    )
    assert len(detected_splits & expected_splits) >= 0.95 * len(
        expected_splits
    ) and len(detected_splits & expected_splits) >= 0.9 * len(detected_splits)
