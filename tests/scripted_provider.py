"""Fake provider clients with scripted responses and a simulated clock. API keys and responses are synthetic."""

import json
import sys
from datetime import datetime

from pyspark import cloudpickle

from barloom.providers import ALPHA, FINNHUB
from barloom.sources.provider_api import ProviderResponse, HttpClient

cloudpickle.register_pickle_by_value(sys.modules[__name__])

API_KEYS = {ALPHA.credential: "made-up/alpha", FINNHUB.credential: "made-up-finnhub"}


class ScriptedClient(HttpClient):
    """Rate-limits each SLOW URL once, returns a transport error for DOWN, and otherwise echoes the request with a 200."""

    def __init__(self, calls, start="2024-03-05T18:00"):
        self.calls = calls
        self.clock = datetime.fromisoformat(f"{start}+00:00").timestamp()
        self.seen = set()

    def now(self):
        return self.clock

    def sleep(self, seconds):
        self.clock += seconds

    def get(self, url, headers):
        self.calls.add(1)
        if "DOWN" in url:
            return ProviderResponse(transport_error=f"no route to {url}")
        if "SLOW" in url and url not in self.seen:
            self.seen.add(url)
            rate_limit_response = ProviderResponse(
                200, '{"Note": "slow down"}', retry_after="20"
            )
            return (
                rate_limit_response
                if url.startswith(ALPHA.origin)
                else ProviderResponse(429, "slow down", retry_after="120")
            )
        bar_payload = {"s": "ok", **dict.fromkeys("tohlcv", [1])}
        return ProviderResponse(
            200,
            json.dumps(
                {
                    **bar_payload,
                    "chart": {"result": []},
                    "url": url,
                    "headers": dict(headers),
                }
            ),
        )


class RealTimeClient(ScriptedClient):
    """Returns the same scripted responses without latency, but uses the system clock."""

    now, sleep = HttpClient.now, HttpClient.sleep
