"""Test request planning, response classification and ingestion. All responses are synthetic."""

import json
import shutil
from datetime import date

import pytest

from barloom.operators.documents import documents
from barloom.operators.pacing import schedule_requests
from barloom.operators.requests import (
    expand_symbols,
    plan_requests,
    get_selected_requests,
    with_targets,
)
from barloom.operators.responses import classify_responses, get_throttled_calls
from barloom.operators.statuses import (
    pivot_entry_statuses,
    resolve_request_statuses,
    get_latest_records,
)
from barloom.operators.summaries import (
    build_outcome_report,
    build_run_summaries,
    flatten_summaries,
)
from barloom.plans import scheduled
from barloom.plans.ingest import ingest, build_ingest_report, plan_restart
from barloom.schemas import RESPONSES_SCHEMA, RUNS_SCHEMA, WATCH_LIST_SCHEMA
from barloom.sources.bar_store import BarStore
from barloom.sources.landing import LandingStore
from tests.support import (
    parse_utc,
    list_data_files,
    make_finnhub_json,
    make_dataframe,
    records,
    make_response,
    rows,
    run,
)

ALPHA = "alpha_vantage"
SERIES = '{"Time Series (Daily)":null}'


@pytest.fixture
def watch_list():
    return make_dataframe(WATCH_LIST_SCHEMA, [(7, " Z"), (3, "Y")])


@pytest.fixture
def landing(spark, tmp_path):
    return LandingStore.under(spark, tmp_path / "landing")


def test_expand_symbols_preserves_order_case_and_duplicates(watch_list):
    runs = make_dataframe(
        RUNS_SCHEMA,
        [run(1, " A,\tb c ,,\nA"), run(2, ""), run(3, None), run(4, " , ,")],
    )
    assert rows(expand_symbols(runs, watch_list), "run_id", "position", "symbol") == [
        *[(1, 0, "A"), (1, 1, "b c"), (1, 2, "A")],
        *[(2, 0, "Y"), (2, 1, " Z"), (3, 0, "Y"), (3, 1, " Z")],
    ]


def test_flags_select_providers_and_targets_are_url_encoded(watch_list):
    requests = plan_requests(
        make_dataframe(
            RUNS_SCHEMA, [run(1, "^I X", only_alpha=True, only_finnhub=True)]
        ),
        watch_list,
    )
    assert rows(with_targets(requests, "60", 5), "selected", "target") == [
        (False, "/v8/finance/chart/%5EI%20X"),
        (True, "/api/v1/stock/candle?symbol=%5EI%20X&resolution=60&count=5"),
        (True, "/query?function=TIME_SERIES_DAILY&symbol=%5EI%20X"),
    ]


def test_responses_are_classified_and_wrapped_per_provider():
    cases = [
        (ALPHA, SERIES, dict(http_status=500), None, SERIES),
        (ALPHA, '{"Note":"x"}', {}, "shape", '{"Note":"x"}'),
        (ALPHA, f'{{"data":{SERIES}}}', {}, "shape", f'{{"data":{SERIES}}}'),
        (ALPHA, "oops", {}, "not_json", '{"error":"oops"}'),
        (ALPHA, None, {}, "not_json", '{"error":""}'),
        (
            ALPHA,
            SERIES,
            dict(has_credential=False),
            "no_credential",
            '{"error":"missing ALPHA_VANTAGE_API_KEY"}',
        ),
        ("yahoo", '{"chart":{"result":null}}', {}, None, '{"chart":{"result":null}}'),
        (
            "yahoo",
            '{"chart":"{\\"result\\":1}"}',
            {},
            "shape",
            '{"chart":"{\\"result\\":1}"}',
        ),
        ("yahoo", "null", {}, "shape", '{"error":{"status":200,"text":"null"}}'),
        (
            "yahoo",
            "slow",
            dict(http_status=429),
            "http",
            '{"error":"Yahoo 429: retry-after=None text=slow"}',
        ),
        (
            "yahoo",
            "x",
            dict(http_status=429, transport_error=""),
            "transport",
            '{"error":""}',
        ),
        ("finnhub", "null", {}, "shape", "null"),
        ("finnhub", '[{"s":"ok"}]', {}, "shape", '[{"s":"ok"}]'),
        ("finnhub", '{"s":"no","s":"ok"}', {}, None, '{"s":"no","s":"ok"}'),
        (
            "finnhub",
            "200 OK",
            {},
            "not_json",
            '{"error":{"status":200,"text":"200 OK"}}',
        ),
        (
            "finnhub",
            None,
            dict(http_status=None),
            "http",
            '{"error":{"status":null,"text":""}}',
        ),
        ("trialfeed", '{"s":"ok"}', {}, "shape", '{"s":"ok"}'),
    ]
    responses = make_dataframe(
        RESPONSES_SCHEMA,
        [
            make_response(n, source, body, **overrides)
            for n, (source, body, overrides, _, _) in enumerate(cases)
        ],
    )
    expected = [(n, reason, payload) for n, (*_, reason, payload) in enumerate(cases)]
    assert (
        rows(classify_responses(responses), "response_id", "reason", "payload")
        == expected
    )


def test_exponential_backoff_respects_retry_after_and_is_capped(both_paths):
    headers = [None, " +7 ", "1.5", "-1", "900", "9" * 12] + [None] * 1100
    responses = [
        make_response(n, "yahoo", http_status=429, retry_after=header)
        for n, header in enumerate(headers)
    ]
    actual = rows(
        get_throttled_calls(
            make_dataframe(RESPONSES_SCHEMA, responses + responses[:2])
        ),
        "attempt",
        "retry_seconds",
        "wait_seconds",
    )
    assert actual[:6] == [
        (1, None, 1),
        (2, 7, 7),
        (3, None, 4),
        (4, -1, 8),
        (5, 900, 300),
        (6, None, 32),
    ]
    assert actual[-1] == (1106, None, 300)


def test_request_status_uses_last_attempt_and_ignores_unplanned_responses(watch_list):
    requests = plan_requests(
        make_dataframe(RUNS_SCHEMA, [run(only_alpha=True, only_finnhub=True)]),
        watch_list,
    )
    responses = [
        make_response(1),
        make_response(2, body="{}"),
        make_response(3, "yahoo"),
        make_response(4, position=5),
        make_response(5, run_id=9),
    ]
    assert rows(
        resolve_request_statuses(requests, make_dataframe(RESPONSES_SCHEMA, responses)),
        "source",
        "status",
        "fetched_at",
        "payload",
    ) == [
        (ALPHA, "error", parse_utc("2024-03-05T18:00"), '{"error":"no response"}'),
        ("finnhub", "error", parse_utc("2024-03-05T18:01"), "{}"),
        ("yahoo", "skipped", None, None),
    ]


def test_ingest_counts_and_writes_respect_run_options(watch_list, landing, tmp_path):
    finnhub_only = dict(only_finnhub=True)
    runs = [
        run(1, "A,A,B", **finnhub_only),
        run(2, dry_run=True),
        run(3, save_checkpoint=False, **finnhub_only),
        run(4, ","),
    ]
    runs = make_dataframe(RUNS_SCHEMA, runs)
    responses = make_dataframe(
        RESPONSES_SCHEMA,
        [
            make_response(1),
            make_response(1),
            make_response(2, position=1),
            make_response(3, run_id=3, body="{}"),
        ],
    )
    assert rows(
        build_ingest_report(runs, ingest(runs, watch_list, responses, landing), landing)
    ) == [
        (1, 3, 0, 3, 2, 2, 1, True),
        (2, 1, 0, 1, 0, 0, 0, False),
        (3, 1, 0, 1, 0, 0, 1, False),
        (4, 0, 0, 0, 0, 0, 0, True),
    ]
    assert rows(
        get_latest_records(landing.records()), "storage_key", "run_id", "position"
    ) == [
        ("errors/finnhub/2024/03/05/A.json", 3, 0),
        ("errors/finnhub/2024/03/05/B.json", 1, 2),
        ("finnhub/2024/03/05/A.json", 1, 1),
    ]
    summaries_dir = tmp_path / "landing" / "summaries"
    summaries = [
        json.loads(line)
        for name in list_data_files(summaries_dir)
        for line in (summaries_dir / name).read_text().splitlines()
    ]
    assert [len(summary["per_symbol"]) for summary in summaries] == [3, 0]
    assert summaries[0]["per_symbol"][0]["finnhub_error"] is None


def test_ingest_is_idempotent_across_reruns_and_failures(
    watch_list, landing, monkeypatch
):
    runs = make_dataframe(RUNS_SCHEMA, [run(1, "A,B"), run(2)])
    responses = make_dataframe(
        RESPONSES_SCHEMA, [make_response(1), make_response(2, run_id=2)]
    )
    with monkeypatch.context() as patch:
        patch.setattr(landing.zones["errors"], "append", lambda _: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            ingest(runs, watch_list, responses, landing)
    assert landing.summaries.read().isEmpty()
    for replayed_runs in (runs, runs.where("run_id = 2")):
        ingest(replayed_runs, watch_list, responses, landing)
        assert rows(landing.records().groupBy("zone").count()) == [
            ("errors", 7),
            ("raw", 2),
        ]
        assert rows(landing.summaries.read(), "run_id", "total") == [(1, 2), (2, 1)]


def test_ingest_after_interrupted_compaction_adds_no_duplicates(
    watch_list, landing, tmp_path, monkeypatch
):
    def fail_during_overwrite(*_):
        shutil.rmtree(tmp_path / "landing" / "raw" / "source=finnhub")
        raise OSError("made-up crash")

    runs = make_dataframe(RUNS_SCHEMA, [run(only_finnhub=True)])
    responses = make_dataframe(RESPONSES_SCHEMA, [make_response()])
    ingest(runs, watch_list, responses, landing)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up"):
        patch.setattr(landing.zones["raw"], "_write", fail_during_overwrite)
        landing.compact(date(2024, 3, 5))
    ingest(runs, watch_list, responses, landing)
    assert landing.records().count() == 1


def test_backfill_and_nightly_run_break_timestamp_ties_consistently(
    watch_list, landing
):
    runs = make_dataframe(
        RUNS_SCHEMA,
        [
            run(run_id, ",".join(map(str, range(20))), only_finnhub=True)
            for run_id in (1, 2)
        ],
    )
    responses = [
        make_response(100 - 20 * run_id + n, run_id=run_id, position=n)
        for run_id in (1, 2)
        for n in range(20)
    ]
    ingest(runs, watch_list, make_dataframe(RESPONSES_SCHEMA, responses), landing)
    day = date(2024, 3, 5)
    backfilled = documents(landing.as_writes(), first_day=day, last_day=day)
    assert (
        rows(backfilled, "tie_order.run_id")
        == rows(landing.documents(day), "run_id")
        == [(2,)] * 20
    )


def test_large_watch_list_is_expanded_in_order(spark):
    large_watch_list = spark.range(100_001).selectExpr(
        "3 * (100000 - id) AS position", "string(100000 - id) AS symbol"
    )
    entries = expand_symbols(
        make_dataframe(RUNS_SCHEMA, [run(1, None), run(2, ""), run(3, "0,1")]),
        large_watch_list,
    )
    in_order_counts = (
        entries.where("string(position) = symbol").distinct().groupBy("run_id").count()
    )
    assert (
        rows(in_order_counts) == [(1, 100_001), (2, 100_001), (3, 2)]
        and entries.count() == 200_004
    )


def test_outcome_report_lists_failure_reason_per_symbol_and_provider(
    watch_list, landing
):
    runs = make_dataframe(
        RUNS_SCHEMA, [run(1, "A,B,C", only_finnhub=True, dry_run=True), run(2, ",")]
    )
    responses = make_dataframe(
        RESPONSES_SCHEMA,
        [make_response(1), make_response(2, position=1, body='{"s":"no_data"}')],
    )
    report = build_outcome_report(
        runs, ingest(runs, watch_list, responses, landing, dry_run=True)
    )
    assert rows(
        report,
        "run_id",
        "symbol",
        "total",
        "yahoo_outcome",
        "finnhub_outcome",
        "finnhub_error",
    ) == [
        (1, "A", 3, "skipped", "ok", None),
        (1, "B", 3, "skipped", "shape", '{"s":"no_data"}'),
        (1, "C", 3, "skipped", "no_response", '{"error":"no response"}'),
        (2, None, 0, None, None, None),
    ]


def test_request_backlog_carries_over_midnight_and_drains(watch_list, both_paths):
    start_times = {
        1: "2024-03-05T23:59:58",
        2: "2024-03-05T23:59:59.5",
        3: "2024-03-05T23:59:59.5",
        4: "2024-03-06T01:00",
    }
    runs = [
        run(run_id, "A,B", started_at, only_yahoo=True)
        for run_id, started_at in start_times.items()
    ]
    runs = make_dataframe(
        RUNS_SCHEMA, [*runs, run(5, "A", start_times[2], only_alpha=True)]
    )
    scheduled_requests = schedule_requests(
        get_selected_requests(runs, watch_list), timeout=3
    )
    assert rows(
        scheduled_requests, "run_id", "wait_seconds", "held", "over_timeout"
    ) == [
        *[
            (1, 0, False, False),
            (1, 1, False, False),
            (2, 0.5, True, False),
            (2, 1.5, True, False),
        ],
        *[
            (3, 2.5, True, False),
            (3, 3.5, True, True),
            (4, 0, False, False),
            (4, 1, False, False),
        ],
        (5, 0, False, False),
    ]


def test_dry_run_writes_nothing(watch_list, landing, tmp_path):
    entries = ingest(
        make_dataframe(RUNS_SCHEMA, [run()]),
        watch_list,
        make_dataframe(RESPONSES_SCHEMA, [make_response()]),
        landing,
        dry_run=True,
    )
    assert rows(entries, "alpha_status", "finnhub_status", "finnhub_error") == [
        ("error", "ok", None)
    ]
    assert list(tmp_path.iterdir()) == []


def test_large_summary_is_single_record_preserving_symbol_order(
    watch_list, landing, tiny_tasks, tmp_path
):
    symbols = ",".join(f"S{index}" for index in range(4_500, 0, -1))
    runs = make_dataframe(RUNS_SCHEMA, [run(1, symbols, only_finnhub=True)])
    entries = pivot_entry_statuses(
        resolve_request_statuses(
            plan_requests(runs, watch_list),
            make_dataframe(RESPONSES_SCHEMA, [make_response()]),
        )
    )
    landing.store_summaries(build_run_summaries(runs, entries))
    assert [
        len((tmp_path / name).read_text().splitlines())
        for name in list_data_files(tmp_path)
    ] == [1]
    flattened_df = flatten_summaries(landing.summaries.read())
    assert rows(flattened_df, "total", "symbols", "failed_symbols") == [
        (4_500, symbols, symbols.removeprefix("S4500,"))
    ]


def test_new_restart_plan_drops_completed_requests(watch_list, tmp_path):
    runs = make_dataframe(
        RUNS_SCHEMA,
        [run(1, only_finnhub=True), run(2, only_finnhub=True, dry_run=True)],
    )
    initial_plan = plan_restart(
        runs,
        watch_list,
        make_dataframe(RESPONSES_SCHEMA, [make_response(run_id=2)]),
        tmp_path,
        parse_utc("2024-03-06"),
    )
    assert rows(initial_plan) == [(date(2024, 3, 5), "A", "finnhub", 1, 1, None, 1)]
    assert (
        rows(
            plan_restart(
                runs,
                watch_list,
                make_dataframe(RESPONSES_SCHEMA, [make_response()]),
                tmp_path,
                parse_utc("2024-03-07"),
            )
        )
        == []
    )


@pytest.fixture
def run_scheduled_day(spark, watch_list, landing, tmp_path):
    body = make_finnhub_json({"2024-03-04": 5.0})
    runs = [
        run(1, "A,LATE"),
        run(2, "KEYLESS"),
        run(3, "DRY", dry_run=True),
        run(4, "NEXT", "2024-03-06"),
    ]
    responses = [
        make_response(run_id, body=body, run_id=run_id) for run_id in (1, 2, 3, 4)
    ]
    responses += [make_response(5, body=body, position=1, fetched="2024-03-06")]
    responses += [make_response(6, ALPHA, run_id=2, has_credential=False)]
    store = BarStore(spark, tmp_path / "bars")
    inputs = (
        make_dataframe(RUNS_SCHEMA, runs),
        watch_list,
        lambda due_runs: make_dataframe(RESPONSES_SCHEMA, responses).join(
            due_runs, "run_id", "left_semi"
        ),
    )
    retry_policy = scheduled.RetryPolicy(1, 0)
    return lambda: (
        scheduled.run_day(
            *inputs, landing, store, date(2024, 3, 5), retries=retry_policy
        ),
        store,
    )


def test_run_day_rejects_runs_missing_credentials_and_retries_only_failed_stage(
    run_scheduled_day, monkeypatch
):
    calls = []

    def spy_on_stage(name, original, num_failures):
        def wrapper(*args):
            calls.append(name)
            if calls.count(name) <= num_failures:
                raise OSError("made-up outage")
            return original(*args)

        monkeypatch.setattr(scheduled, name, wrapper)

    spy_on_stage("ingest", scheduled.ingest, 0)
    spy_on_stage("load_day", scheduled.load_day, 1)
    report, store = run_scheduled_day()
    assert calls == ["ingest", "load_day", "load_day"]
    assert (report.accepted_runs, report.refused_runs, report.bars) == (1, 1, 1)
    assert records(report.refused) == [{"run_id": 2, "missing_credentials": [ALPHA]}]
    assert rows(store.read(), "symbol", "close", "ingestion_time") == [
        ("A", 5.0, parse_utc("2024-03-05T18:00"))
    ]


def test_write_failure_raises_error_with_stage_name(run_scheduled_day, tmp_path):
    (tmp_path / "landing").write_text("a file where a folder should be")
    with pytest.raises(scheduled.StageFailedError) as exc_info:
        run_scheduled_day()
    assert exc_info.value.stage == "ingest"
