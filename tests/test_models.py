"""Model tests for holdout accuracy, data leakage and injected anomalies. The error messages are synthetic."""

import itertools
import json
import math
import random
from datetime import date, timedelta

import pytest
from pyspark.sql.functions import col, when

from barloom.models.bad_ticks import score_ticks
from barloom.models.fetch_failure import predict_failures
from barloom.models.templates import mine_templates
from barloom.models.volume import forecast_volumes
from barloom.schemas import BARS_SCHEMA, RESPONSES_SCHEMA
from barloom.sources.inputs import InputTables
from tests.support import parse_utc, make_bar, make_dataframe, make_response, rows

CALL_CUTOFF = parse_utc("2024-03-11")
DAY_CUTOFF = date(2024, 1, 1)


def test_failure_predictions_beat_baseline_without_label_leakage(spark, data_dir):
    responses_df = InputTables(spark, data_dir).responses
    result = predict_failures(responses_df, CALL_CUTOFF)
    probabilities = dict(rows(result.predictions, "response_id", "probability"))
    assert (
        result.rows == len(probabilities) >= 300
        and result.error < 0.9 * result.baseline_error
    )
    assert all(0 <= probability <= 1 for probability in probabilities.values())

    masked_df = responses_df.withColumn(
        "body", when(col("fetched_at") < CALL_CUTOFF, col("body"))
    )
    masked_predictions_df = predict_failures(masked_df, CALL_CUTOFF).predictions
    assert dict(
        rows(masked_predictions_df, "response_id", "probability")
    ) == pytest.approx(probabilities)


@pytest.mark.parametrize("bodies", [[], ["{}"], ["{}", '{"s":"ok"}']])
def test_unseen_symbols_get_probability_with_little_or_no_training_data(bodies):
    training_rows = [make_response(i, body=body) for i, body in enumerate(bodies)]
    responses_df = make_dataframe(
        RESPONSES_SCHEMA,
        [
            *training_rows,
            make_response(9, symbol="NEW", position=-1, fetched="2024-03-12"),
        ],
    )
    [(probability,)] = rows(
        predict_failures(responses_df, CALL_CUTOFF).predictions, "probability"
    )
    assert 0 <= probability <= 1


def test_volume_forecasts_beat_baseline_without_lookahead(spark, data_dir):
    bars_df = InputTables(spark, data_dir).stored_bars
    result = forecast_volumes(bars_df, DAY_CUTOFF)
    assert result.rows >= 200 and result.error < 0.95 * result.baseline_error

    inflated_volume = when(
        col("timestamp") >= parse_utc("2024-01-10"), col("volume") * 50
    ).otherwise(col("volume"))
    inflated_result = forecast_volumes(
        bars_df.withColumn("volume", inflated_volume), DAY_CUTOFF
    )
    before, after = (
        dict(
            rows(
                forecast.predictions.where("day = '2024-01-10'"),
                "symbol",
                "predicted_volume",
            )
        )
        for forecast in (result, inflated_result)
    )
    assert before and after == pytest.approx(before)


def test_forecast_falls_back_to_symbol_baseline_without_training_data():
    bars_df = make_dataframe(
        BARS_SCHEMA,
        [make_bar("A", f"2024-01-0{day}", "alpha_vantage") for day in range(1, 7)],
    )
    forecast = forecast_volumes(bars_df, DAY_CUTOFF)
    assert rows(forecast.predictions) == [
        ("A", date(2024, 1, 6), 100, 100, pytest.approx(100))
    ]


def test_forecast_fits_small_training_sets():
    days = [
        parse_utc("2024-01-01") + timedelta(days=offset) for offset in range(-34, 1)
    ]
    bars = [
        make_bar("A", day, "alpha_vantage", volume=(100, 1_000)[i % 2])
        for i, day in enumerate(days)
    ]
    for count, upper_bound in ((35, 120), (7, 2_000)):
        [(predicted,)] = rows(
            forecast_volumes(
                make_dataframe(BARS_SCHEMA, bars[-count:]), DAY_CUTOFF
            ).predictions,
            "predicted_volume",
        )
        assert 80 < predicted < upper_bound


def test_detects_boundary_consecutive_and_alternating_bad_ticks_in_noisy_series(
    both_paths,
):
    rng, bars, expected = random.Random(8), [], set()
    for i, anomaly_days in enumerate(
        [{0}, {0, 1}, {20, 21}, {20, 22}, {30, 31, 32}, {79}, set()] * 3
    ):
        price = 50.0
        for day in range(80):
            price *= math.exp(rng.gauss(0, 0.02)) / (3 if day == 50 else 1)
            close = price * rng.choice([100, 0.01]) if day in anomaly_days else price
            bars.append(
                make_bar(
                    f"S{i}", parse_utc("2024-01-01") + timedelta(days=day), close=close
                )
            )
            expected |= (
                {(f"S{i}", bars[-1]["timestamp"])} if day in anomaly_days else set()
            )
    assert (
        set(
            rows(
                score_ticks(make_dataframe(BARS_SCHEMA, bars)).where("suspect"),
                "symbol",
                "timestamp",
            )
        )
        == expected
    )


def test_ticks_are_scored_per_series_and_stock_splits_are_not_flagged(both_paths):
    rng = random.Random(7)
    bars = [make_bar("CALM", None)]
    for symbol, volatility in (("CALM", 0.002), ("WILD", 0.05)):
        price = 100.0
        for day in range(120):
            price *= math.exp(rng.gauss(0, volatility)) / (2 if day == 60 else 1)
            close = price * {20: 1.1, 40: 100}.get(day, 1)
            volume = rng.randint(900, 1100) * (1000 if day == 80 else 1)
            bars.append(
                make_bar(
                    symbol,
                    parse_utc("2024-01-01") + timedelta(days=day),
                    close=close,
                    volume=volume,
                )
            )
    scored_df = score_ticks(make_dataframe(BARS_SCHEMA, bars))
    is_consistent = col("score").between(0, 1) & (
        (col("score") > 0.5) == col("suspect")
    )
    assert scored_df.where(is_consistent).count() == len(bars)
    assert rows(scored_df.where("suspect"), "symbol", "timestamp", "reasons") == [
        ("CALM", None, "no_time"),
        ("CALM", parse_utc("2024-01-21"), "price_spike"),
        ("CALM", parse_utc("2024-02-10"), "price_spike"),
        ("CALM", parse_utc("2024-03-21"), "odd_volume"),
        ("WILD", parse_utc("2024-02-10"), "price_spike"),
        ("WILD", parse_utc("2024-03-21"), "odd_volume"),
    ]


def test_template_mining_masks_known_tokens_infers_wildcards_and_flags_new_templates(
    both_paths,
):
    dead_letters = [
        (symbol, 1, {"Error Message": f"No listing for {symbol}."})
        for symbol in ("A+B", "^Q", "0700")
    ]
    hosts = ("ASH", "ELM", "OAK")
    dead_letters += [
        (host, 2, {"error": {"text": f"host {host.lower()} refused call 17"}})
        for host in hosts
    ]
    dead_letters += [
        ("A", 3, {"error": "<p>node 1 is down</p>\n" * repeats}) for repeats in (1, 500)
    ]
    dead_letters += [
        ("A", 20, {"error": "certificate has expired"}),
        ("A", 20, {"s": "no_data"}),
        ("A", 20, None),
    ]
    records = [
        ("yahoo", symbol, date(2024, 2, day), json.dumps(payload))
        for symbol, day, payload in dead_letters
    ]
    templates_df = mine_templates(
        make_dataframe(
            "source STRING, symbol STRING, fetch_date DATE, payload STRING", records
        )
    )
    assert rows(templates_df, "template", "letters", "symbols", "is_new") == [
        ("No listing for <symbol>.", 3, 3, False),
        ("certificate has expired", 1, 1, True),
        ("host <*> refused call <n>", 3, 3, False),
        ("node <n> is down", 2, 1, False),
    ]


def test_templates_are_merged_until_convergence():
    messages = (
        f"host {a} in {b} refused {c}"
        for a, b, c in itertools.product(("ash", "elm", "oak"), repeat=3)
    )
    records = [
        ("yahoo", "A", date(2024, 2, 1), json.dumps({"error": message}))
        for message in messages
    ]
    templates_df = mine_templates(
        make_dataframe(
            "source STRING, symbol STRING, fetch_date DATE, payload STRING", records
        )
    )
    assert rows(templates_df, "template", "letters") == [
        ("host <*> in <*> refused <*>", 27)
    ]
