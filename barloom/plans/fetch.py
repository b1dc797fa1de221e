"""The fetch job: send the runs' requests to the providers and append the responses to the response log."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod

from barloom.operators.requests import get_selected_requests
from barloom.operators.responses import OK, classify_responses
from barloom.schemas import REQUEST_KEY
from barloom.session import checkpoint_rows
from barloom.sources.provider_api import ProviderAccess, call_providers
from barloom.sources.run_log import RunLog

# Ten minutes of requests at one per second to each of three providers.
REQUESTS_PER_STEP = 1_800


def fetch(
    runs: DataFrame,
    watch_list: DataFrame,
    response_log: RunLog,
    access: ProviderAccess,
    batch_size: int = REQUESTS_PER_STEP,
) -> int:
    """Send the runs' selected requests, log every attempt, and return the number of attempts.

    Responses are logged after each batch of about ``batch_size`` requests, and requests that already have a
    successful response in the log are skipped. A rerun therefore uses API quota only for failed or unsent
    requests, and an interruption loses at most one batch.
    """
    succeeded = (
        classify_responses(response_log.of_runs(runs))
        .where(col("status") == OK)
        .select(*REQUEST_KEY)
        .distinct()
    )
    pending = checkpoint_rows(
        get_selected_requests(runs, watch_list).join(
            succeeded, list(REQUEST_KEY), "left_anti"
        )
    )
    num_batches = math.ceil(pending.count() / batch_size)
    num_attempts = 0
    for batch_index in range(num_batches):
        requests = pending.where(
            pmod(F.hash("run_id", "position"), lit(num_batches)) == batch_index
        )
        num_attempts += response_log.append(call_providers(requests, access))
    return num_attempts
