"""Audits of the bar store: data loss from overwrites, missing data, freshness and price anomalies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    lead,
    lit,
    max_by,
    posexplode,
    sequence,
    sort_array,
    when,
)

from barloom.analytics.intraday import close_series
from barloom.analytics.resample import daily_series_window
from barloom.functions.prices import is_valid_price, ohlcv_equal
from barloom.functions.times import utc_day
from barloom.operators.bars import with_year_month
from barloom.operators.skew import join_null_safe, filter_by_keys
from barloom.providers import PRIMARY, SOURCES
from barloom.schemas import BAR_KEY, BAR_PARTITION_COLUMNS, SERIES_KEY, VALUE_COLUMNS
from barloom.session import checkpoint_rows


def find_overwrite_losses(stored: DataFrame, staged: DataFrame) -> DataFrame:
    """Count the stored bars that a partition overwrite with ``staged`` would delete, per partition and provider."""
    incoming = with_year_month(staged.select(*BAR_KEY))
    affected_bars = filter_by_keys(
        with_year_month(stored.select(*BAR_KEY)),
        incoming.select(*BAR_PARTITION_COLUMNS),
    )
    incoming_keys = (
        incoming.select(*BAR_KEY).distinct().withColumn("delivered", lit(True))
    )
    is_lost = col("delivered").isNull()
    group_cols = [*BAR_PARTITION_COLUMNS, "source"]
    losses = (
        join_null_safe(affected_bars, incoming_keys, BAR_KEY, "left")
        .groupBy(*group_cols)
        .agg(
            count("*").alias("stored_count"),
            count_if(is_lost).alias("lost_count"),
            F.min(when(is_lost, col("timestamp"))).alias("first_lost"),
            F.max(when(is_lost, col("timestamp"))).alias("last_lost"),
        )
        .where(col("lost_count") > 0)
    )
    incoming_groups = (
        incoming.select(*group_cols).distinct().withColumn("present", lit(True))
    )
    flagged_losses = join_null_safe(losses, incoming_groups, group_cols, "left")
    return flagged_losses.withColumn("source_absent", col("present").isNull()).drop(
        "present"
    )


def reconcile(raw_bars: DataFrame, stored: DataFrame) -> DataFrame:
    """Count matching, differing, raw-only and store-only bars per series, ignoring null timestamps."""

    def prepare_join_side(bars: DataFrame, prefix: str) -> DataFrame:
        value_cols = [col(name).alias(prefix + name) for name in VALUE_COLUMNS]
        return bars.where(col("timestamp").isNotNull()).select(
            *BAR_KEY, *value_cols, lit(1).alias(f"{prefix}here")
        )

    in_raw = col("raw_here").isNotNull()
    in_store = col("here").isNotNull()
    return (
        prepare_join_side(raw_bars, "raw_")
        .join(prepare_join_side(stored, ""), list(BAR_KEY), "full")
        .groupBy(*SERIES_KEY)
        .agg(
            count_if(in_raw & in_store & ohlcv_equal("raw_")).alias("same_count"),
            count_if(in_raw & in_store & ~ohlcv_equal("raw_")).alias("differing_count"),
            count_if(~in_store).alias("only_raw"),
            count_if(~in_raw).alias("only_stored"),
        )
    )


def find_trading_day_gaps(bars: DataFrame) -> DataFrame:
    """Find ranges of missing trading days between the first and last bar of each series.

    A trading day is any day with a bar from the primary provider, so no weekend or holiday calendar is needed.
    """
    calendar = broadcast(_get_trading_days(bars))
    series_window = daily_series_window()
    return (
        _get_covered_days(bars)
        .join(calendar, col("day") == col("trading_day"), "left")
        # Only a covered trading day starts a new gap: a bar on a weekend does not split one.
        .withColumns(
            {
                "next": lead("day").over(series_window),
                "gap": count("trading_day").over(series_window),
            }
        )
        .where(datediff("next", "day") > 1)
        .withColumn(
            "trading_day", explode(sequence(date_add("day", 1), date_sub("next", 1)))
        )
        .join(calendar, "trading_day")
        .groupBy(*SERIES_KEY, "gap")
        .agg(
            F.min("trading_day").alias("gap_start"),
            F.max("trading_day").alias("gap_end"),
            count("*").alias("missing_days"),
        )
        .drop("gap")
    )


def build_backfill_plan(bars: DataFrame, reach: int = 100) -> DataFrame:
    """Plan a backfill for each series with missing trading days after its first, up to and including the latest.

    Providers return the latest N bars, so a single request for ``bars_to_request`` bars fills every gap in a
    series. ``within_reach`` flags the series that a standard request for ``reach`` bars would fully backfill.
    """
    trading_days_desc = _get_trading_days(bars).agg(
        sort_array(collect_list("trading_day"), asc=False).alias("days")
    )
    calendar = trading_days_desc.select(posexplode("days").alias("age", "trading_day"))
    covered_days = _get_covered_days(bars).join(
        broadcast(calendar), col("day") == col("trading_day")
    )
    gap_length = col("age") - lead("age", 1, -1).over(daily_series_window()) - 1
    backfills = (
        covered_days.withColumn("missed", gap_length)
        .where(col("missed") > 0)
        .groupBy(*SERIES_KEY)
        .agg(
            F.sum("missed").alias("missing_days"), F.max("age").alias("bars_to_request")
        )
    )
    return backfills.join(
        broadcast(calendar), col("bars_to_request") - 1 == col("age")
    ).select(
        *SERIES_KEY,
        col("trading_day").alias("first_missing_day"),
        "missing_days",
        "bars_to_request",
        (col("bars_to_request") <= reach).alias("within_reach"),
    )


def compute_freshness(bars: DataFrame) -> DataFrame:
    """Compute coverage and lag behind the latest bar for every symbol and provider, including pairs with no bars."""
    priced_at = when(is_valid_price("close"), col("timestamp"))
    daily_stats = bars.groupBy(*SERIES_KEY, utc_day("timestamp").alias("day")).agg(
        count("timestamp").alias("bars"),
        F.min("timestamp").alias("first_timestamp"),
        F.max("timestamp").alias("last_timestamp"),
        max_by("close", priced_at).alias("close"),
        F.max(priced_at).alias("priced_at"),
    )
    series_stats = daily_stats.groupBy(*SERIES_KEY).agg(
        F.sum("bars").alias("bars"),
        count("day").alias("days_covered"),
        F.min("first_timestamp").alias("first_timestamp"),
        F.max("last_timestamp").alias("last_timestamp"),
        max_by("close", "priced_at").alias("last_close"),
    )
    series_stats = checkpoint_rows(series_stats)
    expected_series = (
        series_stats.select("symbol")
        .distinct()
        .withColumn("source", explode(lit(list(SOURCES))))
    )
    latest_day = series_stats.agg(utc_day(F.max("last_timestamp"))).scalar()
    return (
        expected_series.join(series_stats, list(SERIES_KEY), "left")
        .fillna(0, ["bars", "days_covered"])
        .withColumn("days_behind", datediff(latest_day, utc_day("last_timestamp")))
    )


def detect_price_jumps(bars: DataFrame, factor: float = 1.5) -> DataFrame:
    """Find bars whose close rose or fell from the previous close by at least ``factor``, classified by ``kind``.

    A ``spike`` reverts on the next bar, which is labelled ``rebound``. A ``shift`` persists, as after an unadjusted
    split. A jump on the last bar of a series is ``unconfirmed``.
    """

    def is_jump(a: str, b: str) -> Column:
        return (col(a) >= factor * col(b)) | (col(b) >= factor * col(a))

    neighbour_offsets = {"older_close": -2, "prev_close": -1, "next_close": 1}
    jumps = close_series(bars).where_neighbours(
        "close", neighbour_offsets, is_jump("close", "prev_close")
    )
    kind = (
        when(~is_jump("older_close", "close"), "rebound")
        .when(col("next_close").isNull(), "unconfirmed")
        .when(~is_jump("next_close", "prev_close"), "spike")
        .otherwise("shift")
    )
    ratio = (col("close") / col("prev_close")).alias("ratio")
    return jumps.select(
        *SERIES_KEY, "timestamp", "close", "prev_close", ratio, kind.alias("kind")
    )


def _get_covered_days(bars: DataFrame) -> DataFrame:
    dated_bars = bars.where(col("timestamp").isNotNull())
    return dated_bars.select(*SERIES_KEY, utc_day("timestamp").alias("day")).distinct()


def _get_trading_days(bars: DataFrame) -> DataFrame:
    """Return the days on which the primary provider has bars. At most one row per day, so it is safe to broadcast."""
    primary_bars = bars.where(
        (col("source") == PRIMARY.source) & col("timestamp").isNotNull()
    )
    return primary_bars.select(utc_day("timestamp").alias("trading_day")).distinct()
