"""Shared test fixtures, including the local Spark session and sample data directories."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from barloom.operators import skew
from barloom.operators.skew import BROADCAST_ROWS_SETTING, GROUP_ROWS_SETTING
from barloom.session import build_session, override_settings

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session", autouse=True)
def spark():
    options = {
        # Retry failed tasks once to mimic a cluster.
        "spark.master": "local[8, 2]",
        "spark.driver.memory": "4g",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
        # Fail the test if a plan is too large to compile, instead of silently falling back to interpreted mode.
        "spark.sql.codegen.fallback": "false",
        # Use a large, fractional-hour UTC offset to verify that results do not depend on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("barloom-tests", options)
    session.sparkContext.setLogLevel("ERROR")
    return session


def get_sample_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def data_dir() -> str:
    return get_sample_folder("sf0.01")


@pytest.fixture(scope="session")
def small_data_dir() -> str:
    return get_sample_folder("sf0.001")


@pytest.fixture
def tiny_tasks(spark):
    """Lower the group size and broadcast thresholds so that small inputs exercise the large-data code paths."""
    with override_settings(
        spark, {GROUP_ROWS_SETTING: "3", BROADCAST_ROWS_SETTING: "2"}
    ):
        yield


@pytest.fixture(params=["whole", "split"])
def both_paths(request):
    """Run a test both with and without group splitting."""
    if request.param == "split":
        request.getfixturevalue("tiny_tasks")


@pytest.fixture
def shuffled_texts(tiny_tasks, monkeypatch):
    """Record the number of text rows passed to each salted join against a lookup too large to broadcast."""
    row_counts, original_join = [], skew.join_salted

    def join_spy(df, *args, **kwargs):
        if "text:" in df.schema.simpleString():
            row_counts.append(df.count())
        return original_join(df, *args, **kwargs)

    monkeypatch.setattr(skew, "join_salted", join_spy)
    return row_counts


@pytest.fixture
def calls(spark):
    """Return an accumulator that counts the calls tasks make to a stub provider."""
    return spark.sparkContext.accumulator(0)
