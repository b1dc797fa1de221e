"""Validate captured provider responses and build the payloads to store."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    greatest,
    is_variant_null,
    least,
    lit,
    struct,
    trim,
    when,
)

from barloom.functions.json import error_envelope, get_json_field, with_json
from barloom.functions.times import add_seconds
from barloom.operators.series import Series
from barloom.providers import (
    ALPHA,
    ALPHA_SERIES,
    FINNHUB,
    FINNHUB_OK,
    HTTP_OK,
    HTTP_THROTTLED,
    PROVIDERS,
    YAHOO,
)

OK = "ok"
ERROR = "error"
SKIPPED = "skipped"

FAILURE_REASONS = ("no_credential", "transport", "http", "not_json", "shape")


def has_provider_shape(source: Column, document: Column | str) -> Column:
    """Check whether parsed JSON matches the provider's price response format, as opposed to an API notice."""
    return (
        when(source == ALPHA.source, get_json_field(document, ALPHA_SERIES).isNotNull())
        .when(
            source == YAHOO.source,
            get_json_field(document, "chart", "result").isNotNull(),
        )
        .when(
            source == FINNHUB.source,
            get_json_field(document, "s", schema="string").eqNullSafe(FINNHUB_OK),
        )
        .otherwise(False)
    )


def classify_responses(responses: DataFrame) -> DataFrame:
    """Add ``status`` (ok or error), the first matching failure ``reason``, and the ``payload`` to store.

    This is a narrow transformation, so it supports streaming and does not shuffle response bodies.
    """
    parsed = with_json(responses, "body", "_document")
    classified = parsed.withColumns(
        {"reason": _failure_reason(), "payload": _build_payload()}
    ).drop("_document")
    return classified.withColumn(
        "status", when(col("reason").isNull(), OK).otherwise(ERROR)
    )


def get_classified_attempts(responses: DataFrame, *columns: Column | str) -> DataFrame:
    """Classify responses and return ``response_id`` and the given columns, deduplicating redeliveries."""
    return classify_responses(responses).select("response_id", *columns).distinct()


def get_throttled_calls(responses: DataFrame) -> DataFrame:
    """Return throttled Yahoo calls with their earliest retry time.

    The delay doubles with each throttled attempt of a request (exponential backoff). It is raised to at least
    the ``Retry-After`` header value, if given in whole seconds, then capped at the provider's maximum wait.
    """
    retry_after = trim("retry_after")
    throttled_calls = (
        responses.where(
            (col("source") == YAHOO.source)
            & (col("http_status") == HTTP_THROTTLED)
            & col("transport_error").isNull()
        )
        .withColumn(
            "retry_seconds",
            when(retry_after.rlike(r"\A[+-]?\d+\z"), retry_after.try_cast("int")),
        )
        .select(
            "response_id", "run_id", "position", "symbol", "retry_seconds", "fetched_at"
        )
        .distinct()
    )
    attempts = Series.of(
        throttled_calls, ["run_id", "position"], ["fetched_at", "response_id"]
    )
    backoff = F.pow(lit(2), col("attempt") - 1)
    wait_seconds = least(
        greatest(backoff, col("retry_seconds")), lit(YAHOO.longest_wait)
    ).cast("int")
    return attempts.with_running_sums(attempt=lit(1)).rows.select(
        "response_id",
        "run_id",
        "position",
        "symbol",
        "retry_seconds",
        col("attempt").try_cast("int").alias("attempt"),
        wait_seconds.alias("wait_seconds"),
        add_seconds("fetched_at", wait_seconds).alias("retry_at"),
    )


def _is_http_error() -> Column:
    return ~col("http_status").eqNullSafe(HTTP_OK)


def _failure_reason() -> Column:
    source = col("source")
    return (
        when(~col("has_credential") & (source != YAHOO.source), "no_credential")
        .when(col("transport_error").isNotNull(), "transport")
        # Alpha Vantage reports errors in the response body, so ignore its HTTP status.
        .when((source != ALPHA.source) & _is_http_error(), "http")
        .when(col("_document").isNull(), "not_json")
        .when(~has_provider_shape(source, "_document"), "shape")
    )


def _build_payload() -> Column:
    """Return the body of a usable JSON response, even if it reports an error; otherwise an error envelope."""
    source = col("source")
    status = col("http_status")
    document = col("_document")
    body = coalesce("body", lit(""))
    is_yahoo = source == YAHOO.source
    credential_error = coalesce(
        *(
            when(source == provider.source, f"missing {provider.credential}")
            for provider in PROVIDERS
            if provider.credential
        )
    )
    retry_after = coalesce("retry_after", lit("None"))
    throttle_error = concat(
        lit("Yahoo 429: retry-after="), retry_after, lit(" text="), body
    )
    is_unusable = (
        _is_http_error() | document.isNull() | (is_yahoo & is_variant_null(document))
    )
    response_details = struct(status.alias("status"), body.alias("text"))
    return (
        when(
            ~col("has_credential") & credential_error.isNotNull(),
            error_envelope(credential_error),
        )
        .when(
            col("transport_error").isNotNull(), error_envelope(col("transport_error"))
        )
        .when(is_yahoo & (status == HTTP_THROTTLED), error_envelope(throttle_error))
        .when((source == ALPHA.source) & document.isNull(), error_envelope(body))
        .when(
            source.isin(YAHOO.source, FINNHUB.source) & is_unusable,
            error_envelope(response_details),
        )
        .otherwise(body)
    )
