"""Analytics queries over the bar store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barloom.analytics import agreement, aliases, correlation, resample, returns, splits
from barloom.plans.publish import publish_daily_bars, publish_histories
from barloom.session import make_temp_path
from barloom.sources.inputs import InputTables


def resample_daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each series to daily bars."""
    return resample.daily_bars(InputTables(spark, data_dir).stored_bars)


def resample_period_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each series to weekly and monthly bars."""
    return resample.period_bars(InputTables(spark, data_dir).stored_bars)


def consolidated_daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one daily bar per symbol from the best available provider, and read the table back."""
    daily_table = publish_daily_bars(
        InputTables(spark, data_dir).stored_bars, make_temp_path(spark, "daily")
    )
    return daily_table.read().drop("year", "month")


def forward_filled_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a close for every weekday in each series, forward-filling gaps."""
    return resample.forward_fill_weekday_closes(
        InputTables(spark, data_dir).stored_bars
    )


def daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily and cumulative returns for each series."""
    return returns.returns(InputTables(spark, data_dir).stored_bars)


def rolling_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 20-day moving average, price range and volatility for each series."""
    return returns.rolling_stats(InputTables(spark, data_dir).stored_bars)


def daily_top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten gainers and losers for each day."""
    return returns.top_movers(InputTables(spark, data_dir).stored_bars)


def market_beta_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each symbol's market beta from daily returns."""
    return returns.market_betas(InputTables(spark, data_dir).stored_bars)


def provider_close_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily closes across the three providers and report discrepancies."""
    return agreement.compare_closes(InputTables(spark, data_dir).stored_bars)


def provider_trust_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each provider's reliability weight based on its deviation from the weighted consensus."""
    return agreement.estimate_source_weights(InputTables(spark, data_dir).stored_bars)


def correlated_symbol_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find symbol pairs with highly correlated daily returns."""
    return correlation.find_correlated_pairs(InputTables(spark, data_dir).stored_bars)


def symbol_alias_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of symbols that are aliases for the same instrument."""
    return aliases.find_alias_groups(InputTables(spark, data_dir).stored_bars)


def stitch_instrument_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each instrument's bars under its current symbol, across renames and spelling variants, and read them back."""
    histories = publish_histories(
        InputTables(spark, data_dir).stored_bars, make_temp_path(spark, "histories")
    )
    return histories.read().drop("year", "month")


def detect_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect stock splits confirmed by prices from at least two providers."""
    return splits.find_splits(InputTables(spark, data_dir).stored_bars)


def split_adjusted_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjust each stored bar's prices and volume for subsequent detected splits."""
    bars = InputTables(spark, data_dir).stored_bars
    return splits.adjust_for_splits(bars, splits.find_splits(bars))
