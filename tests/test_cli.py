"""Test the CLI in-process against the smallest sample tables."""

import json

import pytest

from barloom.cli import main
from barloom.providers import CREDENTIALS
from tests.support import run_duckdb_query


@pytest.fixture
def barloom(small_data_dir, tmp_path, capsys):
    def run_cli(command, exit_code=0):
        assert (
            main(
                [
                    *command.replace("@", f"{tmp_path}/").split(),
                    "--data",
                    small_data_dir,
                ]
            )
            == exit_code
        )
        return json.loads(capsys.readouterr().out.splitlines()[-1])

    return run_cli


@pytest.mark.parametrize(
    "command, figure, definition",
    [
        ("transform --store @bars --day 2024-02-07", "bars", "daily_bars_job"),
        ("backfill --store @bars --buckets 2 --merge", "bars", "backfill_bars_job"),
        (
            "run-day --store @bars --landing @landing --day 2024-03-05",
            "bars",
            "scheduled_run_job",
        ),
        ("ingest --landing @landing", "runs", "ingest_job"),
        ("plan-restart --output @out", "open_requests", "resume_ingest_plan"),
        ("screen --output @out", "quarantined", "quarantine_bad_bars"),
        ("migrate --store @bars --output @out", "written", "migrate_legacy_store"),
        ("compact --output @out", "files", "compact_raw_zone"),
        ("stream latest-bars --output @out", "rows", "stream_latest_bar"),
        ("stream raw-to-bars --output @out --buckets 2", "rows", "stream_raw_to_bars"),
        ("stream throttle-bursts --output @out", "rows", "stream_throttle_bursts"),
        ("query daily_returns --output @out", "rows", "daily_returns"),
    ],
)
def test_command_reports_output_count(
    barloom, small_data_dir, command, figure, definition
):
    assert (
        barloom(command)[figure]
        == run_duckdb_query(definition, small_data_dir).num_rows
    )


def test_commands_run_in_sequence_on_shared_store(barloom, small_data_dir):
    assert (
        barloom("merge --store @bars")["bars"]
        == run_duckdb_query("dedup_bars", small_data_dir).num_rows
    )
    assert (
        barloom("catch-up --store @bars")["days"]
        and not barloom("catch-up --store @bars")["days"]
    )
    assert (
        barloom("copy-store --store @bars --output @bucketed --buckets 2")["bars"] > 0
    )
    published_counts = [
        barloom(f"publish --store @{name} --output @daily-{name}")["bars"]
        for name in ("bars", "bucketed")
    ]
    assert published_counts[0] == published_counts[1] > 0
    assert (
        barloom(
            "refresh --store @bucketed --screened @screened --output @daily-bucketed"
        )["days"]
        > 0
    )
    assert barloom("stitch --store @bucketed --output @histories")["bars"] > 0
    assert barloom("expire --cutoff 2024-02-17 --output @expiry")["recent"] > 0


def test_live_commands_make_no_requests_without_credentials(
    tmp_path, monkeypatch, capsys, caplog
):
    for name in CREDENTIALS:
        monkeypatch.delenv(name, raising=False)
    common_args = [
        "--data",
        f"{tmp_path}/data",
        "--landing",
        f"{tmp_path}/landing",
        "--run-time",
        "2024-03-05T18:00",
    ]
    assert main(["nightly", *common_args, "--store", f"{tmp_path}/bars"]) == 1
    assert (
        main(
            [
                "collect",
                *common_args,
                "--symbols",
                "A,B",
                "--only",
                "finnhub",
                "--finnhub-lanes",
                "1",
            ]
        )
        == 0
    )
    assert main(["restart", *common_args, "--output", f"{tmp_path}/work"]) == 0
    day = min(
        path.name for path in tmp_path.glob("landing/errors/*/fetch_date=*")
    ).removeprefix("fetch_date=")
    assert (
        main(["compact-landing", "--landing", f"{tmp_path}/landing", "--day", day]) == 0
    )
    nightly, collect, restart, compact = map(
        json.loads, capsys.readouterr().out.splitlines()
    )
    assert (
        nightly["stage"],
        collect["total"],
        collect["errors"],
        restart["total"],
    ) == ("check", 2, 2, 2)
    assert compact["records"] > 0
    assert (
        'B: alpha skipped; yahoo skipped; finnhub no_credential {"error":"missing FINNHUB_API_KEY"}'
        in caplog.text
    )


def test_fetch_makes_no_requests_for_day_without_runs(barloom):
    assert barloom("fetch --output @log --day 1999-01-01")["attempts"] == 0


def test_failed_stage_is_reported_with_nonzero_exit_code(barloom, tmp_path):
    (tmp_path / "bars").write_text("a file where a folder should be")
    report = barloom(
        "run-day --store @bars --landing @landing --day 2024-03-05 --retries 0",
        exit_code=1,
    )
    assert (report["status"], report["stage"]) == ("failed", "transform")
