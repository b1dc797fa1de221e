"""Test that each query with a SQL definition matches the DuckDB result for that definition."""

import pytest

from barloom.queries.catalog import discover_queries
from barloom.queries.definitions import has_sql_definition
from tests.support import rows, write_inputs

QUERIES = discover_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if has_sql_definition(name)]
SKEW_HANDLING_QUERIES = """
    response_throttled catch_up_days_job merge_bars_job read_watchlist_range bar_revision_history
    checkpoint_open_failures overwrite_loss_audit price_jump_alerts intraday_prior_close intraday_running_vwap
    max_drawdown bar_settling_times split_adjusted_bars scheduled_run_job
    stream_provider_match stream_route_responses stream_throttle_bursts
""".split()


@pytest.mark.parametrize("name", QUERIES)
def test_empty_inputs_return_empty_results(spark, tmp_path, name):
    expected_totals = {
        "count_bars": [(0,)],
        "approx_distinct_bars": [(None, None, 0, 0, 0)],
    }
    assert rows(QUERIES[name](spark, write_inputs(tmp_path))) == expected_totals.get(
        name, []
    )
