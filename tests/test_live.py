"""Test live runs against a scripted provider, starting from an empty data directory."""

import pytest

from barloom.plans.ingest import plan_restart
from barloom.plans.live import (
    DEFAULT_WATCH_LIST,
    RunOptions,
    fetch_and_ingest,
    fetch_and_run_day,
    create_run,
    create_restart_runs,
)
from barloom.plans.scheduled import StageFailedError
from barloom.queries import monitoring, transform
from barloom.sources.bar_store import BarStore
from barloom.sources.inputs import InputTables
from barloom.sources.landing import LandingStore
from barloom.sources.provider_api import ProviderAccess
from barloom.streaming.responses import RunProgressJob
from tests.scripted_provider import API_KEYS, ScriptedClient
from tests.support import parse_utc, rows

EVENING = parse_utc("2024-03-05T18:00")


@pytest.fixture
def inputs(spark, tmp_path):
    return InputTables(spark, str(tmp_path / "data"))


@pytest.fixture
def landing(spark, tmp_path):
    return LandingStore.under(spark, tmp_path / "landing")


@pytest.fixture
def access(calls):
    return ProviderAccess(API_KEYS, client=ScriptedClient(calls))


def test_fetch_and_ingest_is_idempotent(
    spark, inputs, landing, access, calls, tmp_path
):
    run = create_run(spark, RunOptions(EVENING, " A, B ", only=["finnhub"]))
    for _ in range(2):
        report = fetch_and_ingest(inputs, run, access, landing)
        assert rows(report, "symbol", "fetched_selected") == [("A", 2), ("B", 2)]
        assert (calls.value, inputs.runs.count(), landing.summaries.read().count()) == (
            2,
            1,
            1,
        )
        assert rows(landing.records(), "storage_key") == [
            (f"finnhub/2024/03/05/{symbol}.json",) for symbol in "AB"
        ]
    progress_job = RunProgressJob(
        spark, tmp_path / "progress", inputs.runs, inputs.watch_list
    )
    assert rows(
        progress_job.drain(inputs.stream("responses")), "answered", "state"
    ) == [(2, "complete")]


def test_dry_run_fetches_without_writing_to_landing(
    spark, inputs, landing, access, tmp_path
):
    run = create_run(spark, RunOptions(EVENING, "A,DOWN", ["yahoo"], dry_run=True))
    report = fetch_and_ingest(inputs, run, access, landing)
    assert rows(report, "symbol", "yahoo_outcome", "fetched_selected") == [
        ("A", "ok", 1),
        ("DOWN", "transport", 1),
    ]
    assert not (tmp_path / "landing").exists()


def test_restart_fetches_only_pending_requests(
    spark, inputs, landing, access, calls, tmp_path
):
    def build_restart_plan(planned_at):
        return plan_restart(
            inputs.runs,
            inputs.watch_list,
            inputs.responses,
            tmp_path / "work",
            planned_at,
        )

    unauthenticated_access = ProviderAccess(
        {}, client=ScriptedClient(calls, "2024-03-05T17:00")
    )
    initial_run = create_run(
        spark, RunOptions(parse_utc("2024-03-05T17:00"), "A,B,A", ["yahoo", "finnhub"])
    )
    fetch_and_ingest(inputs, initial_run, unauthenticated_access, landing)
    report = fetch_and_ingest(
        inputs,
        create_restart_runs(build_restart_plan(EVENING), EVENING),
        access,
        landing,
    )
    assert (
        rows(report, "total", "fetched_selected") == [(2, 2)] * 2
        and calls.value == 3 + 2
    )
    assert build_restart_plan(parse_utc("2024-03-05T19:00")).isEmpty()


def test_nightly_run_loads_watch_list_bars_into_store(
    spark, inputs, landing, access, tmp_path
):
    store = BarStore(spark, tmp_path / "bars")
    report = fetch_and_run_day(inputs, RunOptions(EVENING), access, landing, store)
    assert (report.accepted_runs, report.bars) == (1, len(DEFAULT_WATCH_LIST))
    assert rows(store.read(), "symbol") == sorted(
        (symbol,) for symbol in DEFAULT_WATCH_LIST
    )


def test_landing_data_can_be_audited_and_backfilled(spark, inputs, access):
    run = create_run(spark, RunOptions(EVENING, "A,B", ["alpha_vantage", "finnhub"]))
    fetch_and_ingest(
        inputs, run, access, LandingStore.under(spark, inputs.landing_root)
    )
    assert rows(transform.backfill_bars_job(spark, inputs.data_dir), "symbol") == [
        ("A",),
        ("B",),
    ]
    assert (
        rows(monitoring.dead_letter_triage(spark, inputs.data_dir), "cause")
        == [("shape",)] * 2
    )
    [(ended_at,)] = rows(inputs.responses.agg({"fetched_at": "max"}))
    open_failures = rows(
        monitoring.checkpoint_open_failures(spark, inputs.data_dir),
        "symbol",
        "source",
        "failing_since",
    )
    assert open_failures == [(symbol, "alpha_vantage", ended_at) for symbol in "AB"]


def test_missing_credentials_fail_nightly_run_before_any_request(
    spark, inputs, landing, calls, tmp_path
):
    unauthenticated_access = ProviderAccess({}, client=ScriptedClient(calls))
    store = BarStore(spark, tmp_path / "bars")
    with pytest.raises(StageFailedError) as exc_info:
        fetch_and_run_day(
            inputs, RunOptions(EVENING), unauthenticated_access, landing, store
        )
    assert (exc_info.value.stage, calls.value, list(tmp_path.iterdir())) == (
        "check",
        0,
        [],
    )


def test_repr_omits_secrets_and_unknown_sources_are_rejected(access):
    assert "made-up" not in repr(access)
    with pytest.raises(ValueError, match="alpha"):
        RunOptions(EVENING, only=["alpha"])
