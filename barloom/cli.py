"""Run the loader's jobs from a shell or a scheduler. Each command prints a single-line JSON summary."""

from __future__ import annotations

import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, when, zeroifnull

from barloom.functions.times import as_utc
from barloom.operators.summaries import COUNT_COLUMNS, build_outcome_report
from barloom.plans import live, maintenance, publish, transform
from barloom.plans.fetch import fetch
from barloom.plans.ingest import ingest, plan_restart
from barloom.plans.scheduled import (
    DayReport,
    RetryPolicy,
    StageFailedError,
    run_day,
    filter_runs_by_day,
)
from barloom.providers import PROVIDERS, SOURCES
from barloom.queries.catalog import discover_queries
from barloom.session import build_session
from barloom.sources.bar_store import BarStore
from barloom.sources.inputs import InputTables
from barloom.sources.landing import LandingStore
from barloom.sources.legacy_store import read_legacy_store
from barloom.sources.provider_api import FetchPolicy, ProviderAccess
from barloom.sources.raw_folder import read_raw_folder
from barloom.sources.run_log import RunLog
from barloom.streaming import bars, responses
from barloom.streaming.job import StreamJob

log = logging.getLogger(__name__)

# Stream name -> (input table, job class, factory for the job arguments that follow the session and root path).
_STREAMS: dict[
    str, tuple[str, type[StreamJob], Callable[[InputTables, Namespace], tuple]]
] = {
    "raw-to-bars": ("raw_files", bars.RawToBarsJob, lambda _, args: (args.buckets,)),
    "latest-bars": ("staged_bars", bars.LatestBarsJob, lambda _, args: (args.buckets,)),
    "hourly-candles": ("staged_bars", bars.HourlyCandlesJob, lambda *_: ()),
    "provider-match": ("staged_bars", bars.ProviderMatchJob, lambda *_: ()),
    "route": (
        "responses",
        responses.RouteResponsesJob,
        lambda inputs, _: (lambda: inputs.runs,),
    ),
    "error-rates": ("responses", responses.ErrorRatesJob, lambda *_: ()),
    "throttle-bursts": ("responses", responses.ThrottleBurstsJob, lambda *_: ()),
    "run-progress": (
        "responses",
        responses.RunProgressJob,
        lambda inputs, _: (inputs.runs, inputs.watch_list),
    ),
}


def _collect(inputs: InputTables, args: Namespace) -> dict:
    """Start a run: call the providers and store the payloads, dead letters and run summary."""
    options = live.RunOptions(
        args.run_time, args.symbols, args.only, args.dry_run, not args.no_summary
    )
    landing = _open_landing(inputs, args)
    return _report_outcomes(
        live.fetch_and_ingest(
            inputs,
            live.create_run(inputs.spark, options),
            _build_provider_access(args),
            landing,
        )
    )


def _restart(inputs: InputTables, args: Namespace) -> dict:
    """Write the pending requests from today's runs, then fetch and ingest only those."""
    todays_runs = filter_runs_by_day(inputs.runs, as_utc(args.run_time).date())
    pending_df = plan_restart(
        todays_runs,
        inputs.watch_list,
        inputs.responses_of(todays_runs),
        args.output,
        args.run_time,
    )
    landing = _open_landing(inputs, args)
    return _report_outcomes(
        live.fetch_and_ingest(
            inputs,
            live.create_restart_runs(pending_df, args.run_time),
            _build_provider_access(args),
            landing,
        )
    )


def _nightly(inputs: InputTables, args: Namespace) -> dict:
    """Check credentials, start a run, and load the day's data into the bar store."""
    options = live.RunOptions(args.run_time, args.symbols, args.only)
    outputs = _open_landing(inputs, args), _open_store(inputs, args)
    return _summarize_report(
        live.fetch_and_run_day(
            inputs,
            options,
            _build_provider_access(args),
            *outputs,
            args.merge,
            _build_retry_policy(args),
        )
    )


def _fetch(inputs: InputTables, args: Namespace) -> dict:
    """Call the providers for one day's recorded runs and append the responses to a response log."""
    response_log = RunLog(inputs.spark, args.output)
    return {
        "attempts": fetch(
            filter_runs_by_day(inputs.runs, args.day),
            inputs.watch_list,
            response_log,
            _build_provider_access(args),
        )
    }


def _ingest(inputs: InputTables, args: Namespace) -> dict:
    """Validate the runs' responses, and store payloads, dead letters and run summaries."""
    landing = _open_landing(inputs, args)
    entries = ingest(
        inputs.runs, inputs.watch_list, inputs.responses, landing, args.dry_run
    )
    return _report_outcomes(build_outcome_report(inputs.runs, entries))


def _plan_restart(inputs: InputTables, args: Namespace) -> dict:
    """Write the pending requests from interrupted or partially failed runs."""
    pending_df = plan_restart(
        inputs.runs, inputs.watch_list, inputs.responses, args.output, args.run_time
    )
    return {"open_requests": pending_df.count()}


def _transform(inputs: InputTables, args: Namespace) -> dict:
    """Load one fetch day's raw documents into the bar store."""
    raw_writes = _read_raw_writes(inputs, args, args.day, args.day)
    result = transform.transform_day(
        raw_writes, _open_store(inputs, args), args.day, args.run_time, args.merge
    )
    return {"bars": result.bars, "preview": result.preview.toArrow().to_pylist()}


def _backfill(inputs: InputTables, args: Namespace) -> dict:
    """Load all fetch days, or a range of them, into the bar store."""
    date_range = (args.first_day, args.last_day)
    raw_writes = _read_raw_writes(inputs, args, *date_range)
    return {
        "bars": transform.backfill(
            raw_writes,
            _open_store(inputs, args),
            args.run_time,
            *date_range,
            args.merge,
        )
    }


def _catch_up(inputs: InputTables, args: Namespace) -> dict:
    """Run the daily transforms not yet applied to the bar store."""
    return {
        "days": transform.catch_up(
            _read_raw_writes(inputs, args),
            _open_store(inputs, args),
            args.last_day,
            args.merge,
        )
    }


def _run_day(inputs: InputTables, args: Namespace) -> dict:
    """Run the credential check, ingest, transform and report stages for one day's recorded runs."""
    tables = inputs.runs, inputs.watch_list, inputs.responses_of
    outputs = _open_landing(inputs, args), _open_store(inputs, args)
    return _summarize_report(
        run_day(*tables, *outputs, args.day, args.merge, _build_retry_policy(args))
    )


def _merge(inputs: InputTables, args: Namespace) -> dict:
    """Upsert the staged bars into the bar store."""
    return {
        "bars": maintenance.merge_staged(inputs.staged_bars, _open_store(inputs, args))
    }


def _screen(inputs: InputTables, args: Namespace) -> dict:
    """Validate the staged bars and split them into the clean and quarantine folders."""
    tables = maintenance.validate_staged(
        inputs.staged_bars, f"{args.output}/clean", f"{args.output}/quarantine"
    )
    return dict(
        zip(("clean", "quarantined"), (table.read().count() for table in tables))
    )


def _migrate(inputs: InputTables, args: Namespace) -> dict:
    """Migrate the legacy store, writing rejected rows to the output folder."""
    legacy_df = (
        read_legacy_store(inputs.spark, args.legacy_store)
        if args.legacy_store
        else inputs.legacy_bars
    )
    return asdict(
        maintenance.migrate_legacy(legacy_df, _open_store(inputs, args), args.output)
    )


def _compact(inputs: InputTables, args: Namespace) -> dict:
    """Compact the raw folder's small files into one table."""
    return {
        "files": maintenance.compact_raw_files(
            _read_raw_writes(inputs, args), args.output
        )
        .read()
        .count()
    }


def _compact_landing(inputs: InputTables, args: Namespace) -> dict:
    """Compact the small raw-zone and dead-letter files written by a completed day's runs or streams."""
    return {"records": _open_landing(inputs, args).compact(args.day)}


def _copy_store(inputs: InputTables, args: Namespace) -> dict:
    """Merge the bar store into another, such as a new one with a different number of buckets."""
    source = BarStore(inputs.spark, args.store)
    return {
        "bars": BarStore(inputs.spark, args.output, args.buckets).merge(source.read())
    }


def _publish(inputs: InputTables, args: Namespace) -> dict:
    """Publish one daily bar per symbol from the bar store."""
    bars_df = BarStore(inputs.spark, args.store).read()
    return {"bars": publish.publish_daily_bars(bars_df, args.output).read().count()}


def _refresh(inputs: InputTables, args: Namespace) -> dict:
    """Validate and merge the staged bars, then refresh the affected days in the published daily table."""
    daily_table = publish.get_daily_table(inputs.spark, args.output)
    return asdict(
        publish.load_and_refresh(
            inputs.staged_bars, _open_store(inputs, args), daily_table, args.screened
        )
    )


def _stitch(inputs: InputTables, args: Namespace) -> dict:
    """Publish one history per instrument under its current symbol."""
    return {
        "bars": publish.publish_histories(
            BarStore(inputs.spark, args.store).read(), args.output
        )
        .read()
        .count()
    }


def _expire(inputs: InputTables, args: Namespace) -> dict:
    """Copy the raw documents, omitting old ones fully duplicated by later ones, and list those omitted."""
    decisions = maintenance.expire_documents(
        _read_raw_writes(inputs, args), args.output, args.cutoff
    )
    return dict(decisions.groupBy("decision").count().collect())


def _stream(inputs: InputTables, args: Namespace) -> dict:
    """Resume a streaming job and process the available input, or run indefinitely if an interval is given."""
    table, job_class, get_job_args = _STREAMS[args.stream]
    job = job_class(inputs.spark, args.output, *get_job_args(inputs, args))
    job.start(inputs.stream(table), args.interval).awaitTermination()
    return {"rows": job.read().count()}


def _query(inputs: InputTables, args: Namespace) -> dict:
    """Run a named query, and write its result as Parquet to a new folder."""
    discover_queries()[args.query](inputs.spark, inputs.data_dir).write.parquet(
        args.output
    )
    return {"rows": inputs.spark.read.parquet(args.output).count()}


def _open_store(inputs: InputTables, args: Namespace) -> BarStore:
    return BarStore(inputs.spark, args.store, args.buckets)


def _open_landing(inputs: InputTables, args: Namespace) -> LandingStore:
    return LandingStore.under(inputs.spark, args.landing or inputs.landing_root)


def _build_provider_access(args: Namespace) -> ProviderAccess:
    policies = {
        provider.source: FetchPolicy(
            args.calls_per_second,
            getattr(args, f"{provider.short_name}_lanes") or args.lanes,
        )
        for provider in PROVIDERS
    }
    return ProviderAccess.from_environment(
        policies=policies, resolution=args.resolution, count=args.count
    )


def _build_retry_policy(args: Namespace) -> RetryPolicy:
    return RetryPolicy(args.retries, args.retry_delay)


def _report_outcomes(outcomes: DataFrame) -> dict:
    """Log each symbol's outcome, subject to the log level, and return the totals across all runs."""
    provider_names = [provider.short_name for provider in PROVIDERS]
    has_error = coalesce(*(f"{name}_error" for name in provider_names)).isNotNull()
    log_entries = outcomes.withColumn(
        "level", when(has_error, logging.WARNING).otherwise(logging.INFO)
    )
    entries_to_log = log_entries.where(
        col("symbol").isNotNull() & (col("level") >= log.getEffectiveLevel())
    )
    for entry in entries_to_log.orderBy("run_id", "position").toLocalIterator():
        messages = (
            " ".join(
                filter(None, (name, entry[f"{name}_outcome"], entry[f"{name}_error"]))
            )
            for name in provider_names
        )
        log.log(
            entry.level,
            "Run %d, %s: %s",
            entry.run_id,
            entry.symbol,
            "; ".join(messages),
        )
    sum_exprs = [zeroifnull(F.sum(name)).alias(name) for name in COUNT_COLUMNS]
    return (
        outcomes.where(zeroifnull("position") == 0)
        .agg(count("*").alias("runs"), *sum_exprs)
        .first()
        .asDict()
    )


def _summarize_report(report: DayReport) -> dict:
    return {
        name: getattr(report, name)
        for name in ("day", "accepted_runs", "refused_runs", "bars")
    }


def _read_raw_writes(
    inputs: InputTables, args: Namespace, *date_range: date | None
) -> DataFrame:
    return (
        read_raw_folder(inputs.spark, args.raw_folder, *date_range)
        if args.raw_folder
        else inputs.raw_writes
    )


_PROVIDER_LANE_OPTIONS = {
    f"--{provider.short_name}-lanes": provider.source for provider in PROVIDERS
}
_FETCH_OPTIONS = f"--calls-per-second --lanes {' '.join(_PROVIDER_LANE_OPTIONS)} --resolution --count"
_STORE_OPTIONS = "--store --buckets"

# Each command's handler and options.
_COMMANDS = {
    "collect": (
        _collect,
        f"--landing --symbols --only --dry-run --no-summary --run-time {_FETCH_OPTIONS}",
    ),
    "nightly": (
        _nightly,
        f"--landing {_STORE_OPTIONS} --symbols --only --run-time --merge --retries --retry-delay {_FETCH_OPTIONS}",
    ),
    "restart": (_restart, f"--landing --output --run-time {_FETCH_OPTIONS}"),
    "fetch": (_fetch, f"--output --day {_FETCH_OPTIONS}"),
    "ingest": (_ingest, "--landing --dry-run"),
    "plan-restart": (_plan_restart, "--output --run-time"),
    "transform": (
        _transform,
        f"{_STORE_OPTIONS} --raw-folder --day --run-time --merge",
    ),
    "backfill": (
        _backfill,
        f"{_STORE_OPTIONS} --raw-folder --first-day --last-day --run-time --merge",
    ),
    "catch-up": (_catch_up, f"{_STORE_OPTIONS} --raw-folder --last-day --merge"),
    "run-day": (
        _run_day,
        f"--landing {_STORE_OPTIONS} --day --merge --retries --retry-delay",
    ),
    "merge": (_merge, _STORE_OPTIONS),
    "screen": (_screen, "--output"),
    "migrate": (_migrate, f"{_STORE_OPTIONS} --legacy-store --output"),
    "compact": (_compact, "--raw-folder --output"),
    "compact-landing": (_compact_landing, "--landing --day"),
    "copy-store": (_copy_store, f"{_STORE_OPTIONS} --output"),
    "publish": (_publish, "--store --output"),
    "refresh": (_refresh, f"{_STORE_OPTIONS} --screened --output"),
    "stitch": (_stitch, "--store --output"),
    "expire": (_expire, "--raw-folder --cutoff --output"),
    "stream": (_stream, "stream --output --interval --buckets"),
    "query": (_query, "query --output"),
}


def _build_parser() -> ArgumentParser:
    now = datetime.now(timezone.utc)
    options = {
        "--data": dict(default=".", help="folder of the input tables"),
        "--log-level": dict(
            default="INFO", choices=["DEBUG", "INFO", "WARNING", "ERROR", "CRITICAL"]
        ),
        "--store": dict(required=True, help="root of the bar store"),
        "--buckets": dict(
            type=int,
            help="give a new store this many folders a month instead of one per symbol",
        ),
        "--landing": dict(
            help="root of the raw zone, dead letters and summaries (default: <data>/landing)"
        ),
        "--output": dict(required=True, help="folder to write to"),
        "--raw-folder": dict(
            help="read this tree of JSON files instead of the table raw_files"
        ),
        "--legacy-store": dict(
            help="read this old store instead of the table legacy_bars"
        ),
        "--day": dict(
            type=date.fromisoformat, default=now.date(), help="UTC day (default: today)"
        ),
        "--first-day": dict(type=date.fromisoformat, help="first fetch day to load"),
        "--last-day": dict(type=date.fromisoformat, help="last fetch day to load"),
        "--cutoff": dict(
            type=date.fromisoformat,
            required=True,
            help="first fetch day that is always retained",
        ),
        "--screened": dict(
            required=True, help="folder for the clean and the quarantined rows"
        ),
        "--run-time": dict(
            type=datetime.fromisoformat,
            default=now,
            help="UTC time to record (default: now)",
        ),
        "--merge": dict(
            action="store_true",
            help="upsert bars instead of replacing their symbol-months",
        ),
        "--dry-run": dict(action="store_true", help="validate, but store nothing"),
        "--no-summary": dict(action="store_true", help="store no run summary"),
        "--symbols": dict(help="comma-separated symbols (default: the watch list)"),
        "--only": dict(
            nargs="+", choices=SOURCES, default=(), help="call only these providers"
        ),
        "--resolution": dict(
            default=ProviderAccess.resolution,
            help="grain of the bars, where it can be chosen",
        ),
        "--count": dict(
            type=int,
            default=ProviderAccess.count,
            help="bars per call, where it can be chosen",
        ),
        "--calls-per-second": dict(
            type=float, default=FetchPolicy.calls_per_second, help="limit per provider"
        ),
        "--lanes": dict(
            type=int, default=FetchPolicy.lanes, help="calls in flight per provider"
        ),
        **{
            option: dict(type=int, help=f"calls in flight to {source}")
            for option, source in _PROVIDER_LANE_OPTIONS.items()
        },
        "--retries": dict(
            type=int,
            default=RetryPolicy.times,
            help="further attempts of a failed stage",
        ),
        "--retry-delay": dict(
            type=float, default=RetryPolicy.delay, help="seconds between attempts"
        ),
        "--interval": dict(help="time between batches, such as '1 minute'"),
        "stream": dict(choices=list(_STREAMS)),
        "query": dict(
            choices=list(discover_queries()),
            metavar="query",
            help="one of: %(choices)s",
        ),
    }
    parser = ArgumentParser(prog="barloom", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, (handler, option_names) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for option in (*option_names.split(), "--data", "--log-level"):
            subparser.add_argument(option, **options[option])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command, and return the exit code."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("barloom").setLevel(args.log_level)
    spark = SparkSession.getActiveSession() or build_session(f"barloom {args.command}")
    handler, _ = _COMMANDS[args.command]
    try:
        report = {"status": "ok", **handler(InputTables(spark, args.data), args)}
    except StageFailedError as exc:
        report = {"status": "failed", "stage": exc.stage, "error": str(exc.__cause__)}
    print(json.dumps({"command": args.command, **report}, default=str))
    return 0 if report["status"] == "ok" else 1
