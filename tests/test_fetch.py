"""Test the fetch job against a scripted provider and clock, using fake API keys and responses."""

import io
import urllib.error
import urllib.request

import pytest

from barloom.plans.fetch import REQUESTS_PER_STEP, fetch
from barloom.schemas import RESPONSES_SCHEMA, RUNS_SCHEMA, WATCH_LIST_SCHEMA
from barloom.sources.provider_api import (
    ProviderResponse,
    FetchPolicy,
    HttpClient,
    ProviderAccess,
)
from barloom.sources.run_log import RunLog
from tests.scripted_provider import API_KEYS, RealTimeClient, ScriptedClient
from tests.support import make_dataframe, records, make_response, rows, run


@pytest.fixture
def log(spark, tmp_path):
    return RunLog(spark, tmp_path / "responses")


def run_fetch(log, client, symbols, keys=API_KEYS, step=REQUESTS_PER_STEP, **flags):
    runs = make_dataframe(RUNS_SCHEMA, [run(1, symbols, **flags)])
    return fetch(
        runs,
        make_dataframe(WATCH_LIST_SCHEMA, []),
        log,
        ProviderAccess(keys, client=client),
        step,
    )


def get_attempt_intervals(attempts):
    timestamps = [timestamp for timestamp, in rows(attempts, "fetched_at")]
    return [
        (current - previous).total_seconds()
        for previous, current in zip(timestamps, timestamps[1:])
    ]


def test_workers_send_each_request_once_and_share_rate_limit(log, calls):
    assert (
        run_fetch(
            log, ScriptedClient(calls), ",".join(f"S{index}" for index in range(40))
        )
        == 120
    )
    assert calls.value == log.read().select("response_id").distinct().count() == 120
    for source in ("alpha_vantage", "yahoo", "finnhub"):
        assert min(get_attempt_intervals(log.read().where(f"source = '{source}'"))) >= 1


def test_retries_back_off_until_exhausted_and_rerun_resumes_failures(log, calls):
    assert (
        run_fetch(log, ScriptedClient(calls), "SLOW,DOWN,FINE", only_yahoo=True)
        == 2 + 10 + 1
    )
    assert get_attempt_intervals(log.read().where("symbol = 'SLOW'"))[0] >= 120
    assert all(
        delay >= 2**attempt
        for attempt, delay in enumerate(
            get_attempt_intervals(log.read().where("symbol = 'DOWN'"))
        )
    )
    assert (
        run_fetch(
            log,
            ScriptedClient(calls, "2024-03-05T20:00"),
            "SLOW,DOWN,FINE",
            only_yahoo=True,
        )
        == 10
    )


@pytest.mark.parametrize("provider, wait", [("yahoo", 120), ("alpha", 20)])
def test_rate_limited_request_is_retried_after_provider_delay(
    log, calls, provider, wait
):
    assert (
        run_fetch(log, ScriptedClient(calls), "SLOW", **{f"only_{provider}": True}) == 2
    )
    assert get_attempt_intervals(log.read()) == [wait]


def test_rate_limit_spaces_requests_on_real_clock(log, calls):
    assert run_fetch(log, RealTimeClient(calls), "A,B,C,D,E") == 15
    assert (
        4 <= sum(get_attempt_intervals(log.read().where("source = 'yahoo'"))) < 5
        and sum(get_attempt_intervals(log.read())) < 8
    )


def test_throttling_pauses_all_workers_for_provider(log, calls, monkeypatch):
    monkeypatch.setattr(FetchPolicy, "wait_after", lambda *_: 2.5)
    assert run_fetch(log, RealTimeClient(calls), "SLOW,A,B", only_yahoo=True) == 4
    statuses = [status for _, status in rows(log.read(), "fetched_at", "http_status")]
    assert get_attempt_intervals(log.read())[statuses.index(429)] >= 2.5


def test_run_log_prunes_date_partitions_by_run(log):
    fetch_times = {
        1: "2024-03-01",
        2: "2024-03-05T23:59",
        3: "2024-03-06",
        4: "2024-03-09",
    }
    log.append(
        make_dataframe(
            RESPONSES_SCHEMA,
            [
                make_response(response_id, run_id=response_id // 2, fetched=fetched_at)
                for response_id, fetched_at in fetch_times.items()
            ],
        )
    )
    run_responses = log.of_runs(make_dataframe(RUNS_SCHEMA, [run(1)]))
    assert (
        rows(run_responses, "response_id") == [(2,), (3,)]
        and len(run_responses.inputFiles()) == 2
    )
    assert not log.of_runs(make_dataframe(RUNS_SCHEMA, [run(7)])).inputFiles()


def test_interrupted_fetch_preserves_completed_batches(log, calls, monkeypatch):
    symbols = ",".join(f"S{index}" for index in range(12))
    original_append = log.append
    append_outcomes = iter([True, False])
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(
            log,
            "append",
            lambda responses: (
                original_append(responses) if next(append_outcomes) else 1 / 0
            ),
        )
        run_fetch(log, ScriptedClient(calls), symbols, step=4, only_yahoo=True)
    logged_count = log.read().count()
    assert (
        0 < logged_count < 12
        and run_fetch(log, ScriptedClient(calls), symbols, only_yahoo=True)
        == 12 - logged_count
    )


def test_api_keys_are_sent_but_redacted_in_log(log, calls):
    run_fetch(log, ScriptedClient(calls), "FINE,DOWN")
    log_text = str(records(log.read()))
    assert (
        "made-up" not in log_text
        and "apikey=<redacted>" in log_text
        and '"X-Finnhub-Token": "<redacted>"' in log_text
    )


def test_provider_with_missing_api_key_is_not_called(log, calls):
    run_fetch(log, ScriptedClient(calls), "FINE", keys={})
    assert calls.value == 1
    assert rows(log.read(), "has_credential", "http_status") == [
        (False, None),
        (False, None),
        (False, 200),
    ]


def test_backoff_ignores_invalid_retry_after_and_is_capped():
    policy = FetchPolicy(max_jitter=0)
    assert [
        policy.wait_after(3, header, 30)
        for header in (None, "soon", "-1", " 15 ", "900")
    ] == [4, 4, 4, 15, 30]


@pytest.mark.parametrize(
    "error, answer",
    [
        (
            urllib.error.HTTPError(
                "url", 429, "", {"Retry-After": "7"}, io.BytesIO(b"slow")
            ),
            ProviderResponse(429, "slow", "7"),
        ),
        (TimeoutError("timed out"), ProviderResponse(transport_error="timed out")),
    ],
)
def test_http_and_transport_errors_are_returned_as_responses(
    monkeypatch, error, answer
):
    def failing_urlopen(*_, **__):
        raise error

    monkeypatch.setattr(urllib.request, "urlopen", failing_urlopen)
    assert HttpClient().get("https://provider.invalid/", {}) == answer
