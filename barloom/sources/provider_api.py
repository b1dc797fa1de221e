"""Call provider APIs from Spark tasks and record every attempt as a row in the response log.

This step is bound by rate limits rather than cluster size, so each provider gets one task with a small thread pool.
The threads share a rate limiter, so the allowed rate is fully used and a throttled call pauses them all.
"""

from __future__ import annotations

import json
import os
import random
import sys
import threading
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from http.client import HTTPException
from itertools import groupby, islice

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, lit, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from barloom import providers
from barloom.operators.requests import with_targets
from barloom.providers import (
    ALPHA_SERIES,
    CREDENTIALS,
    HTTP_THROTTLED,
    PROVIDERS,
    SOURCES,
    Provider,
)
from barloom.schemas import REQUEST_KEY, RESPONSES_SCHEMA
from barloom.session import checkpoint_rows

# Pickle these modules by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(providers)

_USER_AGENT = "Mozilla/5.0 (compatible; barloom)"
_REQUESTS_PER_BATCH = 256


@dataclass(frozen=True)
class FetchPolicy:
    """Rate limit, thread count (``lanes``) and retry settings for a provider. Durations are in seconds."""

    calls_per_second: float = 1.0
    lanes: int = 5
    max_attempts: int = 10
    first_backoff: float = 1.0
    max_jitter: float = 3.0

    def __post_init__(self) -> None:
        if min(self.calls_per_second, self.lanes, self.max_attempts) <= 0:
            raise ValueError(
                "The rate, the lanes and the attempts must all be positive."
            )

    def wait_after(
        self, attempt: int, retry_after: str | None, max_delay: float
    ) -> float:
        """Return the retry delay: the larger of jittered exponential backoff and Retry-After, up to ``max_delay``."""
        header = (retry_after or "").strip()
        requested_delay = (
            float(header) if header.isascii() and header.isdigit() else 0.0
        )
        backoff = self.first_backoff * 2 ** (attempt - 1) + random.uniform(
            0, self.max_jitter
        )
        return min(max(backoff, requested_delay), max_delay)


@dataclass(frozen=True)
class ProviderResponse:
    """The result of one API call. Fields correspond to response log columns."""

    http_status: int | None = None
    body: str | None = None
    retry_after: str | None = None
    transport_error: str | None = None

    @property
    def is_broken(self) -> bool:
        return self.transport_error is not None or (self.http_status or 0) >= 500

    def is_throttled(self, provider: Provider) -> bool:
        """Return whether the HTTP status, or a notice in place of price data, indicates rate limiting."""
        if self.http_status == HTTP_THROTTLED or not provider.throttle_notices:
            return self.http_status == HTTP_THROTTLED
        try:
            document = json.loads(self.body or "")
        except (ValueError, RecursionError):
            return False
        keys = document.keys() if isinstance(document, dict) else ()
        return ALPHA_SERIES not in keys and any(
            notice in keys for notice in provider.throttle_notices
        )


class HttpClient:
    """HTTP transport and clock. Subclass it to add a proxy or to stub out the network and time."""

    timeout = 30.0

    def get(self, url: str, headers: Mapping[str, str]) -> ProviderResponse:
        """Send a GET request. HTTP and transport errors are returned as responses instead of raised."""
        try:
            try:
                response = urllib.request.urlopen(
                    urllib.request.Request(url, headers=headers), timeout=self.timeout
                )
            except urllib.error.HTTPError as http_error:
                response = http_error
            with response:
                return ProviderResponse(
                    response.status,
                    response.read().decode(errors="replace"),
                    response.headers.get("Retry-After"),
                )
        except (OSError, HTTPException) as error:
            return ProviderResponse(transport_error=str(error))

    def now(self) -> float:
        return time.time()

    def sleep(self, seconds: float) -> None:
        time.sleep(seconds)


@dataclass(frozen=True)
class ProviderAccess:
    """Credentials and configuration for calling the provider APIs.

    ``credentials`` maps the providers' credential names to secrets, and ``policies`` overrides the default policy
    by source. ``resolution`` and ``count`` set the bar interval and number of bars for providers that support them.
    """

    credentials: Mapping[str, str] = field(repr=False)
    policies: Mapping[str, FetchPolicy] = field(default_factory=dict)
    client: HttpClient = field(default_factory=HttpClient)
    resolution: str = "D"
    count: int = 100

    @classmethod
    def from_environment(cls, **options) -> ProviderAccess:
        """Load each credential from the environment variable of the same name."""
        return cls({name: os.environ.get(name, "") for name in CREDENTIALS}, **options)

    def require_credentials(self) -> None:
        """Raise ``PermissionError`` if any required credential is missing."""
        if missing := [name for name in CREDENTIALS if not self.credentials.get(name)]:
            raise PermissionError(f"No secret for {' or '.join(missing)}")


class _RateLimiter:
    """Enforces a minimum interval between calls to one provider across all worker threads."""

    def __init__(self, client: HttpClient, calls_per_second: float) -> None:
        self._client = client
        self._interval = 1 / calls_per_second
        self._not_before = 0.0
        self._turn = threading.Lock()
        self._update = threading.Lock()

    def take_turn(self) -> float:
        """Block until the next call is allowed, and return its start time."""
        with self._turn:
            while (now := self._client.now()) < self._not_before:
                self._client.sleep(self._not_before - now)
            self.pause(self._interval)
            return now

    def pause(self, seconds: float) -> None:
        """Block new calls for at least ``seconds``."""
        with self._update:
            self._not_before = max(self._not_before, self._client.now() + seconds)


class _ProviderClient:
    """Sends a Spark task's requests to one provider, with rate limiting and retries."""

    def __init__(self, provider: Provider, access: ProviderAccess) -> None:
        self.provider = provider
        self.client = access.client
        self.secret = access.credentials.get(provider.credential)
        self.policy = access.policies.get(provider.source, FetchPolicy())
        self._pacer = _RateLimiter(self.client, self.policy.calls_per_second)

    def work_off(self, requests: Iterator[dict]) -> Iterator[list[dict]]:
        """Process requests in batches, yielding the log rows for all attempts in each batch."""
        with ThreadPoolExecutor(self.policy.lanes) as pool:
            while batch := list(islice(requests, _REQUESTS_PER_BATCH)):
                yield [
                    row
                    for rows in pool.map(
                        lambda request: list(self._attempts(request)), batch
                    )
                    for row in rows
                ]

    def _attempts(self, request: dict) -> Iterator[dict]:
        """Retry until the response is final or ``max_attempts`` is reached, yielding one log row per attempt."""
        if self.provider.credential and not self.secret:
            yield request | self._row(self.client.now(), ProviderResponse())
            return
        for attempt in range(1, self.policy.max_attempts + 1):
            started_at = self._pacer.take_turn()
            response = self._call(request["url"])
            yield request | self._row(started_at, response)
            delay = self.policy.wait_after(
                attempt, response.retry_after, self.provider.longest_wait
            )
            if response.is_throttled(self.provider):
                self._pacer.pause(delay)
            elif response.is_broken and attempt < self.policy.max_attempts:
                self.client.sleep(delay)
            else:
                return

    def _call(self, url: str) -> ProviderResponse:
        headers = {"User-Agent": _USER_AGENT}
        if self.provider.credential_header:
            headers[self.provider.credential_header] = self.secret
        if self.provider.credential_parameter:
            url += "&" + urllib.parse.urlencode(
                {self.provider.credential_parameter: self.secret}
            )
        return self.client.get(url, headers)

    def _row(self, started_at: float, response: ProviderResponse) -> dict:
        return {
            "fetched_at": int(started_at * 1_000_000),
            "has_credential": bool(self.secret),
            "transport_error": self._redacted(response.transport_error),
            "http_status": response.http_status,
            "retry_after": response.retry_after,
            "body": self._redacted(response.body),
        }

    def _redacted(self, text: str | None) -> str | None:
        """Redact the API key, which error messages and notices may echo and which must never be persisted."""
        if text and self.secret:
            for variant in (self.secret, urllib.parse.quote_plus(self.secret)):
                text = text.replace(variant, "<redacted>")
        return text


def call_providers(requests_df: DataFrame, access: ProviderAccess) -> DataFrame:
    """Eagerly execute the planned requests and return the response log, with one row per attempt.

    Providers with a missing credential are not called, and their rows record this. The log is checkpointed, so
    reading it never repeats the calls. Keep speculative execution disabled, as it would duplicate a task's calls.
    """
    log_schema = StructType(
        [
            column
            for column in StructType.fromDDL(RESPONSES_SCHEMA)
            if column.name != "response_id"
        ]
    )
    arrow_schema = to_arrow_schema(log_schema)

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        requests = (request for batch in batches for request in batch.to_pylist())
        for provider_index, provider_requests in groupby(
            requests, lambda request: request["provider"]
        ):
            for rows in _ProviderClient(PROVIDERS[provider_index], access).work_off(
                provider_requests
            ):
                yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    provider_col = (array_position(lit(list(SOURCES)), col("source")) - 1).cast("int")
    log_df = (
        with_targets(requests_df, access.resolution, access.count)
        .select(*REQUEST_KEY, "symbol", "url", provider_col.alias("provider"))
        .repartitionById(len(PROVIDERS), "provider")
        .sortWithinPartitions("provider", "run_id", "position")
        .mapInArrow(fetch_partition, log_schema)
    )
    return checkpoint_rows(
        log_df.select(xxhash64(*REQUEST_KEY, "fetched_at").alias("response_id"), "*")
    )
