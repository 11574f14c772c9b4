"""Query entry points that run each analysis on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from marketlens.analytics import labels, market, polls, series, standings
from marketlens.sources.folder import read_table
from marketlens.tables import GLOBAL_LOG, MARKET_LOG, PRICE_HISTORY, RANK_SNAPSHOT


def fill_price_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill gaps in each coin's daily price series."""
    return series.forward_fill_prices(read_table(spark, data_dir, PRICE_HISTORY))


def trailing_90d_high(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the point-in-time trailing 90-day high and low per coin and day."""
    return series.compute_rolling_high_low(read_table(spark, data_dir, PRICE_HISTORY))


def return_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling volatility of daily returns over 7 and 30 calendar days."""
    return series.return_volatility(read_table(spark, data_dir, PRICE_HISTORY))


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each coin's maximum drawdown and recovery date."""
    return series.max_drawdown(read_table(spark, data_dir, PRICE_HISTORY))


def average_crossovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the dates on which a coin's 7-row and 30-row moving average prices cross."""
    return series.average_crossovers(read_table(spark, data_dir, PRICE_HISTORY))


def exponential_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exponential moving averages of price with spans of 7 and 30 rows."""
    return series.exponential_averages(read_table(spark, data_dir, PRICE_HISTORY))


def return_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outliers in each coin's daily returns, such as bad ticks and pumps."""
    return series.return_outliers(read_table(spark, data_dir, PRICE_HISTORY))


def replay_daily_increments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the mart's price ranks and high flags from daily incremental loads with those from a full rebuild."""
    return series.replay_daily_increments(read_table(spark, data_dir, PRICE_HISTORY))


def daily_top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five gainers and losers per day."""
    return market.get_top_movers(read_table(spark, data_dir, PRICE_HISTORY))


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily advancer and decliner counts, the median return and the advance-decline line."""
    return market.compute_market_breadth(read_table(spark, data_dir, PRICE_HISTORY))


def market_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the largest coins' share of the total market cap per day."""
    return market.compute_market_concentration(
        read_table(spark, data_dir, PRICE_HISTORY)
    )


def monthly_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each coin's monthly OHLC bar, return and return rank across all coins."""
    return market.monthly_performance(read_table(spark, data_dir, PRICE_HISTORY))


def cap_weighted_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a daily index of the 20 largest coins, weighted by the previous day's market cap."""
    return market.compute_cap_weighted_index(read_table(spark, data_dir, PRICE_HISTORY))


def capped_index_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily market cap weights for all coins, capped at 10%."""
    return market.compute_capped_weights(read_table(spark, data_dir, PRICE_HISTORY))


def leader_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute every coin's correlation and beta against each of the five largest coins over the last 90 days."""
    return market.leader_correlations(read_table(spark, data_dir, PRICE_HISTORY))


def tracked_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 coins by market cap per poll."""
    return polls.get_tracked_universe(read_table(spark, data_dir, MARKET_LOG))


def history_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five coin ids to request daily history for."""
    return polls.history_universe(read_table(spark, data_dir, MARKET_LOG))


def dominance_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each coin's market cap share per observation, using point-in-time market totals."""
    return polls.compute_dominance_history(
        read_table(spark, data_dir, MARKET_LOG), read_table(spark, data_dir, GLOBAL_LOG)
    )


def daily_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build daily OHLC candles from polled quotes, since the chart feed does not provide them."""
    return polls.build_daily_candles(read_table(spark, data_dir, MARKET_LOG))


def approx_change_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate daily quantiles of the 24-hour price change."""
    return polls.compute_price_change_quantiles(read_table(spark, data_dir, MARKET_LOG))


def approx_active_coins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct coin and quote counts per day, and the distinct coin count over the trailing 30 days."""
    return polls.estimate_active_coins(read_table(spark, data_dir, MARKET_LOG))


def rank_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each coin's periods of constant rank, ignoring price changes."""
    return standings.rank_spells(read_table(spark, data_dir, MARKET_LOG))


def top_twenty_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each coin's periods in the top 20, with entry time, exit time and best rank."""
    return standings.compute_top_rank_periods(
        read_table(spark, data_dir, RANK_SNAPSHOT)
    )


def history_with_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each daily price to the coin's rank and name as of that date."""
    snapshot = read_table(spark, data_dir, RANK_SNAPSHOT)
    return standings.join_rank_as_of(
        read_table(spark, data_dir, PRICE_HISTORY), snapshot
    )


def coin_label_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history of name and symbol changes, which the rank snapshot does not track."""
    return labels.find_label_changes(read_table(spark, data_dir, MARKET_LOG))


def ambiguous_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find symbols and names shared by multiple coins, with the largest coin for each."""
    return labels.find_ambiguous_labels(read_table(spark, data_dir, MARKET_LOG))


def coin_lineage_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group coin ids that refer to the same asset across relaunches and renames."""
    return labels.build_lineage_groups(read_table(spark, data_dir, MARKET_LOG))
