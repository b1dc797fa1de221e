"""Tests for the physical plan properties that determine job performance at scale."""

import re
from datetime import date

import pytest

from barloom.operators.bars import extract_document_bars
from barloom.operators.documents import documents
from barloom.operators.statuses import route_outcomes, with_response_bodies
from barloom.queries import analytics, ingest, monitoring, store, transform
from barloom.queries.stages import flattening
from barloom.session import checkpoint_rows, override_settings
from barloom.sources.inputs import InputTables
from barloom.sources.landing import LandingStore
from tests.support import make_finnhub_json, make_response, rows, run, write_inputs


@pytest.fixture
def plan_of(spark, small_data_dir, capsys):
    def explain(query):
        with override_settings(
            spark,
            {
                "spark.sql.maxMetadataStringLength": "9999",
                "spark.sql.debug.maxToStringFields": "999",
            },
        ):
            query(spark, small_data_dir).explain()
        return capsys.readouterr().out

    return explain


def count_shuffles(plan):
    return len(re.findall(r"\bExchange hashpartitioning", plan))


@pytest.mark.parametrize(
    "query",
    [transform.bars_alpha, flattening.union_providers, monitoring.document_yield_audit],
)
def test_flattening_scans_and_parses_once_in_jvm_without_extra_shuffle(plan_of, query):
    plan = plan_of(query)
    assert (plan.count("FileScan"), plan.count("parseJson"), count_shuffles(plan)) == (
        1,
        1,
        1,
    )
    assert plan.count("from_json(StructField(values") == 1
    assert "Python" not in plan


@pytest.mark.parametrize(
    "query", [ingest.fetch_status, monitoring.provider_outage_windows]
)
def test_responses_are_parsed_once_and_before_any_shuffle(plan_of, query):
    plan = plan_of(query)
    assert (
        plan.count("parseJson") == 1
        and count_shuffles(plan[plan.index("parseJson") :]) == 0
    )


def test_fetch_date_filter_is_pushed_down_to_scan(plan_of):
    assert "GreaterThanOrEqual(path,yahoo/2024/02/07/)" in plan_of(
        flattening.scan_raw_day
    )


def test_range_read_prunes_partitions_and_row_groups(plan_of):
    plan = plan_of(store.read_watchlist_range)
    assert re.search(
        r"PartitionFilters: \[.*year.*\], PushedFilters: \[.*GreaterThanOrEqual\(timestamp",
        plan,
    )


@pytest.mark.parametrize(
    "query", [transform.scan_raw_documents, store.bars_as_of, analytics.daily_returns]
)
def test_versions_are_partially_aggregated_before_shuffle(plan_of, query):
    plan = plan_of(query)
    shuffle_inputs = re.findall(r"Exchange hashpartitioning.*\n(.*)", plan)
    # Ignore Bloom filter builds, which shuffle only the filter's bits and no data rows.
    first_data_shuffle_input = [
        node for node in shuffle_inputs if "partial_bit_or" not in node
    ][-1]
    assert "partial_max_by" in first_data_shuffle_input


def test_revision_history_shuffles_once(plan_of):
    assert count_shuffles(plan_of(store.bar_revision_history)) == 1


def test_skewed_bar_keys_are_partially_aggregated_before_shuffle_and_sliced(
    plan_of, tiny_tasks
):
    plan = plan_of(store.bar_revision_history)
    assert re.search(
        r"Exchange hashpartitioning.*ingestion_time.*\n.*partial_max_by", plan
    )
    assert re.search(r"Exchange hashpartitioning.*_slice", plan)


def test_daily_closes_scan_is_pruned_to_four_columns(plan_of):
    assert (
        "struct<symbol:string,timestamp:timestamp,source:string,close:double>"
        in plan_of(analytics.daily_returns)
    )


def test_top_movers_are_limited_before_shuffle(plan_of):
    assert re.search(r"WindowGroupLimit .*Partial", plan_of(analytics.daily_top_movers))


def test_request_plan_has_no_join_or_shuffle(plan_of):
    assert not re.search("Join|Exchange", plan_of(ingest.request_plan))


def test_single_day_bar_deduplication_reuses_document_partitioning(plan_of):
    assert (
        count_shuffles(
            plan_of(
                lambda spark, input_dir: extract_document_bars(
                    documents(InputTables(spark, input_dir).raw_writes)
                )
            )
        )
        == 1
    )


@pytest.mark.parametrize("query, scans", [(monitoring.price_jump_alerts, 1)])
def test_slicing_long_series_keeps_plan_small(plan_of, tiny_tasks, query, scans):
    plan = plan_of(query)
    assert "_slice" in plan and plan.count("FileScan") == scans and len(plan) < 30_000


def test_response_bodies_shuffle_once_and_landing_date_filter_prunes_partitions(
    spark, small_data_dir, plan_of, tmp_path
):
    successful_df = checkpoint_rows(
        route_outcomes(
            ingest.fetch_status(spark, small_data_dir).where("status = 'ok'")
        )
    )
    payloads_df = with_response_bodies(
        successful_df, InputTables(spark, small_data_dir).responses
    )
    assert re.findall(
        r"Exchange hashpartitioning\(([a-z]+)", plan_of(lambda *_: payloads_df)
    ) == ["source"]

    landing = LandingStore.under(spark, tmp_path)
    day = date(2024, 3, 5)
    landing.zones["raw"].append(payloads_df, arranged=True)
    plan = plan_of(
        lambda *_: documents(landing.as_writes(), first_day=day, last_day=day)
    )
    assert plan.count("FileScan") == 1 and re.search(
        r"PartitionFilters: \[[^]]*fetch_date#\d+ >= 2024-03-05", plan
    )


def test_daily_landing_read_shuffles_documents_but_not_bars(spark, plan_of, tmp_path):
    runs = [run(i, only_finnhub=True) for i in (1, 2)]
    responses = [
        make_response(i, body=make_finnhub_json({"2024-03-04": i}), run_id=i)
        for i in (1, 2)
    ]
    input_dir = write_inputs(tmp_path, fetch_runs=runs, responses=responses)
    landing = LandingStore.under(spark, tmp_path)
    landing.store_payloads(
        checkpoint_rows(ingest.fetch_status(spark, input_dir)),
        InputTables(spark, input_dir).responses,
    )
    bars_df = extract_document_bars(landing.documents(date(2024, 3, 5)))
    assert count_shuffles(plan_of(lambda *_: bars_df)) == 1
    assert rows(bars_df, "zone", "symbol", "close") == [("raw", "A", 2)]
