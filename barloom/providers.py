"""Market data provider configuration: names, endpoints, credentials and limits."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Provider:
    """Configuration for a provider of price bars.

    ``source`` identifies it in tables and paths, and ``short_name`` in run flags and summary fields.
    ``credential`` is the name of the required secret, which is sent as either a query parameter or a
    header. ``longest_wait`` is the maximum retry backoff in seconds. ``throttle_notices`` are the JSON
    keys that signal rate limiting in a response with a successful HTTP status.
    """

    source: str
    short_name: str
    origin: str
    target: str
    longest_wait: int
    credential: str | None = None
    credential_parameter: str | None = None
    credential_header: str | None = None
    throttle_notices: tuple[str, ...] = ()


ALPHA = Provider(
    source="alpha_vantage",
    short_name="alpha",
    origin="https://www.alphavantage.co",
    target="/query?function=TIME_SERIES_DAILY&symbol={symbol}",
    longest_wait=30,
    credential="ALPHA_VANTAGE_API_KEY",
    credential_parameter="apikey",
    throttle_notices=("Note", "Information"),
)
YAHOO = Provider(
    source="yahoo",
    short_name="yahoo",
    origin="https://query1.finance.yahoo.com",
    target="/v8/finance/chart/{symbol}",
    longest_wait=300,
)
FINNHUB = Provider(
    source="finnhub",
    short_name="finnhub",
    origin="https://finnhub.io",
    target="/api/v1/stock/candle?symbol={symbol}&resolution={resolution}&count={count}",
    longest_wait=30,
    credential="FINNHUB_API_KEY",
    credential_header="X-Finnhub-Token",
)

# In order of preference: the first is the primary provider.
PROVIDERS = (ALPHA, YAHOO, FINNHUB)
PRIMARY = PROVIDERS[0]
SOURCES = tuple(provider.source for provider in PROVIDERS)
CREDENTIALS = tuple(
    provider.credential for provider in PROVIDERS if provider.credential
)

# The JSON key that holds the bars in an Alpha Vantage document.
ALPHA_SERIES = "Time Series (Daily)"
# The value of the status field "s" when a Finnhub document contains bars.
FINNHUB_OK = "ok"

HTTP_OK = 200
HTTP_NOT_FOUND = 404
HTTP_THROTTLED = 429
