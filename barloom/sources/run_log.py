"""Append-only run log that supports reading selected runs without a full scan."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64

from barloom.functions.times import utc_day
from barloom.operators.skew import filter_by_keys
from barloom.schemas import RESPONSES_SCHEMA
from barloom.sources.file_table import FileTable

_RUN_INDEX_SCHEMA = "run_id BIGINT, fetch_date DATE, bucket INT"
_RUN_BUCKETS = 4


class RunLog:
    """Log of rows with ``run_id`` and ``fetched_at`` (provider calls by default), partitioned by UTC fetch date.

    A small index table inside the log maps each run to its fetch dates. The index is written before the data, so
    after an interrupted write it may list an extra date, but never misses one.
    """

    def __init__(
        self, spark: SparkSession, root: str, schema: str = RESPONSES_SCHEMA
    ) -> None:
        self._rows = FileTable(
            spark,
            root,
            f"{schema}, fetch_date DATE",
            ["fetch_date"],
            ["run_id", "position"],
        )
        self._run_days = FileTable(
            spark, f"{root}/_run_days", _RUN_INDEX_SCHEMA, ["bucket"], ["run_id"]
        )

    def knows_run_days(self) -> bool:
        """Return whether the log has a run index. Externally written logs do not."""
        return not self._run_days.is_empty()

    def append(self, df: DataFrame) -> int:
        """Append ``df`` and return its row count. The input is evaluated more than once."""
        dated_df = df.withColumn("fetch_date", utc_day("fetched_at"))
        run_dates = dated_df.select("run_id", "fetch_date")
        if not self.knows_run_days():
            run_dates = run_dates.union(self._rows.read().select(*run_dates.columns))
        self._run_days.append_missing(
            _with_bucket(run_dates.distinct()), run_dates.columns
        )
        return self._rows.append(dated_df)

    def read(self) -> DataFrame:
        """Read the full log."""
        return self._rows.read().drop("fetch_date")

    def of_runs(self, runs: DataFrame) -> DataFrame:
        """Read the rows for the given runs, pruning partitions with the run index if there is one."""
        run_ids = runs.select("run_id")
        if not self.knows_run_days():
            return filter_by_keys(self.read(), run_ids)
        run_dates = self._run_days.read_near(_with_bucket(run_ids)).join(
            run_ids, "run_id", "left_semi"
        )
        return filter_by_keys(self._rows.read_near(run_dates), run_ids).drop(
            "fetch_date"
        )


def _with_bucket(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "bucket", pmod(xxhash64("run_id"), lit(_RUN_BUCKETS)).cast("int")
    )
