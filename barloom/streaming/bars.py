"""Streaming jobs over raw documents and staged bars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    col,
    count,
    date_add,
    explode,
    floor,
    unix_seconds,
    when,
)

from barloom.functions.prices import ohlcv_aggregates, is_valid_bar
from barloom.functions.times import (
    HOUR,
    add_seconds,
    period_start,
    seconds_between,
    utc_day,
)
from barloom.operators.bars import (
    DELIVERY_ORDER,
    get_latest_staged_bars,
    extract_latest_bars,
)
from barloom.operators.documents import parse_write_paths
from barloom.operators.skew import join_salted
from barloom.operators.versions import get_latest_per_key
from barloom.providers import ALPHA, FINNHUB
from barloom.schemas import (
    BAR_COLUMNS,
    BAR_KEY,
    CANDLE_SCHEMA,
    PARTITIONED_BARS_SCHEMA,
    PRICE_COLUMNS,
    SERIES_KEY,
    STAGED_BARS_SCHEMA,
)
from barloom.sources.bar_store import BarStore, BucketLayout
from barloom.sources.file_table import FileTable
from barloom.streaming.job import StreamJob


class RawToBarsJob(StreamJob):
    """Upserts the bars from each newly written raw document into a bar store.

    The store's files also record which write each bar came from, so a late-arriving older write cannot overwrite a
    newer one. Readers using the standard bar schema do not see these lineage columns.
    """

    _RECENCY = ("fetch_date", "ingestion_time", "write_id")

    def __init__(
        self, spark: SparkSession, root: str, buckets: int | None = None
    ) -> None:
        super().__init__(spark, root)
        self.bars = BarStore(
            spark,
            f"{root}/bars",
            buckets,
            f"{PARTITIONED_BARS_SCHEMA}, fetch_date DATE, write_id BIGINT",
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return parse_write_paths(stream).withColumnRenamed(
            "written_at", "ingestion_time"
        )

    def store(self, batch: DataFrame) -> None:
        self.bars.merge(extract_latest_bars(batch, self._RECENCY), self._RECENCY)

    def read(self) -> DataFrame:
        return self.bars.read().drop("fetch_date", "write_id")


class LatestBarsJob(StreamJob):
    """Maintains the latest bar for each series. Streaming state is bounded at one row per series.

    The table is bucketed by symbol into ``buckets`` partitions, and each batch rewrites only the affected ones.
    """

    _DEFAULT_BUCKETS = 16
    _SYMBOLS_PER_BUCKET = 10_000

    def __init__(
        self, spark: SparkSession, root: str, buckets: int | None = None
    ) -> None:
        super().__init__(spark, root)
        self.latest = FileTable(
            spark,
            f"{root}/latest",
            f"{STAGED_BARS_SCHEMA}, bucket INT",
            ["bucket"],
            SERIES_KEY,
        )
        self._layout = BucketLayout(self.latest, buckets, self._DEFAULT_BUCKETS)

    @classmethod
    def buckets_for(cls, bars: DataFrame) -> int:
        """Estimate a suitable bucket count from the number of distinct symbols in ``bars``."""
        return (
            bars.agg(approx_count_distinct("symbol")).first()[0]
            // cls._SYMBOLS_PER_BUCKET
            + 1
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        timestamped_bars = stream.where(col("timestamp").isNotNull())
        return get_latest_per_key(
            timestamped_bars, SERIES_KEY, ["timestamp", *DELIVERY_ORDER]
        )

    def store(self, batch: DataFrame) -> None:
        self._layout.record()
        self.latest.upsert(
            batch.withColumn("bucket", self._layout.bucket()), SERIES_KEY
        )

    def read(self) -> DataFrame:
        return self.latest.read().select(*BAR_COLUMNS, "row_id")


class HourlyCandlesJob(StreamJob):
    """Maintains hourly candles from a stream of bars in which revisions replace earlier versions.

    A running maximum cannot retract a revised high, so the latest version of every bar is stored in a table
    partitioned by day. Each batch recomputes the candles for the affected days from that table.
    """

    _CANDLES = f"symbol STRING, source STRING, hour_start TIMESTAMP, {CANDLE_SCHEMA}, bars BIGINT, day DATE"

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        self.bars = FileTable(
            spark,
            f"{root}/bars",
            f"{STAGED_BARS_SCHEMA}, day DATE",
            ["day"],
            SERIES_KEY,
        )
        self.candles = FileTable(
            spark, f"{root}/candles", self._CANDLES, ["day"], SERIES_KEY
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.where(col("timestamp").isNotNull()).withColumn(
            "day", utc_day("timestamp")
        )

    def store(self, batch: DataFrame) -> None:
        self.bars.upsert(get_latest_staged_bars(batch), BAR_KEY, DELIVERY_ORDER)
        # Group invalid bars under a null hour so that a partition with no candles left is still overwritten.
        hour_start = when(
            is_valid_bar(*PRICE_COLUMNS), period_start("timestamp", HOUR)
        ).alias("hour_start")
        bars_by_hour = self.bars.read_near(batch).groupBy(
            *SERIES_KEY, "day", hour_start
        )
        self.candles.replace_partitions(
            bars_by_hour.agg(*ohlcv_aggregates("timestamp"), count("*").alias("bars"))
        )

    def read(self) -> DataFrame:
        return self.candles.read().where(col("hour_start").isNotNull()).drop("day")


class ProviderMatchJob(StreamJob):
    """Matches each Alpha Vantage close to the Finnhub closes for the same bar ingested within an hour of it.

    A stream-stream outer join would buffer unmatched rows until the watermark passes, then drop late matches.
    Instead, closes are partitioned by load date, and matches are recomputed for the load dates within an hour of
    each batch. An unmatched close is visible immediately and is replaced when its match arrives.
    """

    _CLOSES = """
        row_id BIGINT, symbol STRING, timestamp TIMESTAMP, source STRING, close DOUBLE,
        ingestion_time TIMESTAMP, load_date DATE
    """
    _MATCHES = """
        alpha_row_id BIGINT, finnhub_row_id BIGINT, symbol STRING, timestamp TIMESTAMP,
        alpha_close DOUBLE, finnhub_close DOUBLE, deviation DOUBLE, load_date DATE
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        self.closes = FileTable(
            spark, f"{root}/closes", self._CLOSES, ["load_date"], ["source", "symbol"]
        )
        self.matches = FileTable(
            spark, f"{root}/matches", self._MATCHES, ["load_date"], ["symbol"]
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        valid_closes = stream.where(
            col("source").isin(ALPHA.source, FINNHUB.source) & is_valid_bar("close")
        )
        return valid_closes.withColumn("load_date", utc_day("ingestion_time")).select(
            *self.closes.schema.names
        )

    def store(self, batch: DataFrame) -> None:
        self.closes.append_missing(batch.distinct(), ["row_id"])
        window_bounds = [
            utc_day(add_seconds("ingestion_time", offset)) for offset in (-HOUR, HOUR)
        ]
        affected_days = batch.select(
            explode(array(*window_bounds)).alias("load_date")
        ).distinct()
        day_range = array(*(date_add("load_date", offset) for offset in (-1, 0, 1)))
        candidate_days = affected_days.select(explode(day_range).alias("load_date"))
        self.matches.replace_partitions(
            match_closes(
                self.closes.read_near(affected_days),
                self.closes.read_near(candidate_days),
            )
        )

    def read(self) -> DataFrame:
        return self.matches.read().drop("load_date")


def match_closes(closes: DataFrame, candidates: DataFrame) -> DataFrame:
    """Left-join Alpha Vantage rows in ``closes`` to Finnhub rows in ``candidates`` ingested within an hour of them.

    The ingestion hour is part of the join key to avoid comparing all versions of a frequently revised bar.
    """
    hour = floor(unix_seconds("ingestion_time") / HOUR)
    alpha_closes = closes.where(col("source") == ALPHA.source).withColumn("hour", hour)
    finnhub_closes = candidates.where(col("source") == FINNHUB.source).select(
        "symbol",
        "timestamp",
        explode(array(hour - 1, hour, hour + 1)).alias("hour"),
        *(
            col(name).alias(f"finnhub_{name}")
            for name in ("row_id", "close", "ingestion_time")
        ),
    )
    within_hour = (
        F.abs(seconds_between("ingestion_time", "finnhub_ingestion_time")) <= HOUR
    )
    return (
        join_salted(
            alpha_closes,
            finnhub_closes,
            ["symbol", "timestamp", "hour"],
            "left",
            condition=within_hour,
        )
        .withColumn("deviation", col("finnhub_close") / col("close") - 1)
        .withColumnsRenamed({"row_id": "alpha_row_id", "close": "alpha_close"})
    )
