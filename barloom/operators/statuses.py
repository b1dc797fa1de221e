"""Resolve request statuses and derive the records to store and the requests still pending."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    first,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from barloom.functions.json import error_envelope
from barloom.functions.paths import ERRORS, RAW, storage_key
from barloom.functions.times import utc_day
from barloom.operators.responses import ERROR, OK, SKIPPED, classify_responses
from barloom.operators.skew import get_skew_threshold, hot_keys, split_near
from barloom.operators.versions import get_latest_per_key
from barloom.providers import PROVIDERS
from barloom.schemas import FILE_KEY, REQUEST_KEY

# Columns that break ties between records with the same fetch time.
RECORD_TIEBREAKERS = ("run_id", "position", "response_id")
OUTCOME_COLUMNS = tuple(f"{provider.short_name}_outcome" for provider in PROVIDERS)


def resolve_request_statuses(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Add the final ``status``, ``response_id``, ``fetched_at`` and ``payload`` to each planned request.

    The latest attempt sets the status, even after an earlier success. Unselected requests are skipped. Selected
    requests with no response are errors, timestamped at the start of their run. Successful response bodies make up
    most of the data, so ``payload`` is set only for errors; :func:`with_response_bodies` adds the rest. ``outcome``
    is the status or, for errors, the failure reason (``no_response`` if no response was received).
    """
    payload = when(col("status") == ERROR, col("payload"))
    attempts = classify_responses(responses).select(
        *REQUEST_KEY,
        "status",
        "response_id",
        "fetched_at",
        col("reason").alias("outcome"),
        payload.alias("payload"),
    )
    latest_attempts = get_latest_per_key(
        attempts, REQUEST_KEY, ["fetched_at", "response_id"]
    )

    is_selected = col("selected")
    has_no_response = col("response_id").isNull()
    error_payload = when(has_no_response, error_envelope(lit("no response"))).otherwise(
        col("payload")
    )
    outcome = when(has_no_response, "no_response").otherwise(
        coalesce("outcome", lit(OK))
    )
    return requests.join(latest_attempts, list(REQUEST_KEY), "left").withColumns(
        {
            "status": when(is_selected, coalesce("status", lit(ERROR))).otherwise(
                SKIPPED
            ),
            "response_id": when(is_selected, col("response_id")),
            "fetched_at": when(is_selected, coalesce("fetched_at", "run_ts")),
            "outcome": when(is_selected, outcome).otherwise(SKIPPED),
            "payload": when(is_selected, error_payload),
        }
    )


def with_response_bodies(routed: DataFrame, responses: DataFrame) -> DataFrame:
    """Add the response body as ``payload`` to successful routed outcomes, without parsing it again.

    Bodies make up nearly all of the data, so a Bloom filter prunes unneeded ones before the shuffle. A single
    exchange then matches the rest to their outcomes, deduplicates them and partitions them by source and fetch date.
    """
    partition_columns = ["source", "fetch_date"]
    max_partition_rows = (
        routed.groupBy(*partition_columns).count().agg(F.max("count")).first()[0] or 0
    )
    salt = pmod(
        xxhash64("response_id"),
        lit(max_partition_rows // get_skew_threshold(routed.sparkSession) + 1),
    )
    all_bodies = responses.select(
        "response_id", "source", utc_day("fetched_at").alias("fetch_date"), "body"
    )
    bodies, _ = split_near(all_bodies, routed, ["response_id"])
    if hot_keys(responses, ["response_id"]) is not None:
        # Deduplicate map-side so that a heavily duplicated response does not skew the shuffle.
        bodies = bodies.dropDuplicates(["response_id"])
    outcome_fields = [
        name
        for name in routed.columns
        if name not in (*partition_columns, "response_id", "payload")
    ]
    outcomes = routed.select(
        "response_id", *partition_columns, struct(*outcome_fields).alias("outcome")
    )
    return (
        outcomes.unionByName(bodies, allowMissingColumns=True)
        .withColumn("part", salt)
        .repartition(*partition_columns, "part")
        .groupBy(*partition_columns, "part", "response_id")
        .agg(
            *(first(name, ignorenulls=True).alias(name) for name in ("outcome", "body"))
        )
        .where(col("outcome").isNotNull())
        .select(
            *partition_columns, "response_id", "outcome.*", col("body").alias("payload")
        )
    )


def pivot_entry_statuses(statuses: DataFrame) -> DataFrame:
    """Pivot to one row per entry, with each provider's status, error and outcome, and the latest ``fetched_at``."""
    fields = {
        "status": col("status"),
        "error": col("payload"),
        "outcome": col("outcome"),
    }
    provider_columns = [
        F.max(when(col("source") == provider.source, value)).alias(
            f"{provider.short_name}_{field}"
        )
        for field, value in fields.items()
        for provider in PROVIDERS
    ]
    entries = statuses.groupBy("run_id", "position", "symbol")
    return entries.agg(*provider_columns, F.max("fetched_at").alias("fetched_at"))


def route_outcomes(outcomes: DataFrame) -> DataFrame:
    """Add the ``zone``, ``fetch_date`` and ``storage_key`` under which each outcome is stored.

    Valid payloads go to the raw zone and errors to the dead-letter zone. Skipped requests are dropped.
    """
    zone = when(col("status") == OK, RAW).otherwise(ERRORS)
    fetch_date = utc_day("fetched_at")
    key = storage_key(zone, col("source"), fetch_date, col("symbol"))
    records = outcomes.where(col("status") != SKIPPED)
    return records.withColumns(
        {"zone": zone, "fetch_date": fetch_date, "storage_key": key}
    )


def get_latest_records(records: DataFrame, keys: Sequence[str] = FILE_KEY) -> DataFrame:
    """Return the latest record for each storage key across reruns. Each zone is deduplicated separately.

    ``keys`` may omit the zone if all records belong to the same one.
    """
    return get_latest_per_key(records, keys, ["fetched_at", *RECORD_TIEBREAKERS])


def open_requests(statuses: DataFrame) -> DataFrame:
    """Return, per run date, the requested symbol and provider pairs that no run fetched successfully."""
    has_response = col("response_id").isNotNull()
    return (
        statuses.where("selected")
        .groupBy(utc_day("run_ts").alias("run_date"), "symbol", "source")
        .agg(
            count("*").alias("requests"),
            count_if(~has_response).alias("unanswered"),
            F.max(when(has_response, col("fetched_at"))).alias("last_tried_at"),
            F.max(struct("run_ts", "run_id"))["run_id"].alias("last_run_id"),
            bool_or(col("status") == OK).alias("cleared"),
        )
        .where(~col("cleared"))
        .drop("cleared")
    )
