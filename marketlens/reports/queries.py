"""Reports built directly from a folder of raw tables. Each computes only the parts of a mart that it needs."""

from pyspark.sql import DataFrame, SparkSession

from marketlens.models import history, performance, ranks, staging
from marketlens.reports import dashboard
from marketlens.sources.folder import read_table
from marketlens.tables import GLOBAL_LOG, MARKET_LOG, PRICE_HISTORY, RANK_SNAPSHOT


def _read_global_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.latest_global(read_table(spark, data_dir, GLOBAL_LOG))


def _read_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    analysis_df = performance.price_analysis(
        staging.latest_markets(read_table(spark, data_dir, MARKET_LOG))
    )
    return performance.build_coin_performance(
        analysis_df, _read_global_stats(spark, data_dir)
    )


def _read_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.clean_price_history(read_table(spark, data_dir, PRICE_HISTORY))


def _with_coin_names(df: DataFrame, data_dir: str) -> DataFrame:
    coin_names_df = staging.latest_markets(
        read_table(df.sparkSession, data_dir, MARKET_LOG), ["coin_id", "coin_name"]
    )
    return df.join(coin_names_df, "coin_id", "left")


def _read_coins_with_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return _with_coin_names(
        _read_prices(spark, data_dir).select("coin_id").distinct(), data_dir
    )


def _read_rank_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return ranks.build_rank_changes(read_table(spark, data_dir, RANK_SNAPSHOT))


def market_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest total market cap, dominance shares and 24-hour change."""
    return dashboard.market_overview(_read_global_stats(spark, data_dir))


def performance_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all coins, sorted by rank and formatted for display."""
    return dashboard.performance_table(_read_performance(spark, data_dir))


def top_five_coins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five coins by market cap rank."""
    return dashboard.top_coins(_read_performance(spark, data_dir))


def coins_with_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every coin with at least one daily price, along with the ID its name resolves to."""
    return dashboard.coin_picker(_read_coins_with_prices(spark, data_dir))


def selected_coin_series(
    spark: SparkSession, data_dir: str, coin_name: str | None = None
) -> DataFrame:
    """Return the daily series for ``coin_name`` (default: the picker's first entry)."""
    coin_id = dashboard.resolve_coin_id(
        _read_coins_with_prices(spark, data_dir), coin_name
    )
    return dashboard.coin_series(
        history.rolling_metrics(_read_prices(spark, data_dir)), coin_id
    )


def last_seven_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest seven daily prices per coin, with daily return, 7-day average and volatility."""
    return dashboard.latest_prices(
        _with_coin_names(
            history.rolling_metrics(_read_prices(spark, data_dir)), data_dir
        )
    )


def current_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 top-ranked current versions in the snapshot."""
    return dashboard.current_rankings(read_table(spark, data_dir, RANK_SNAPSHOT))


def recent_rank_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 50 rank changes that are still current."""
    return dashboard.recent_moves(_read_rank_changes(spark, data_dir))


def rank_move_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the total, upward and downward moves among the latest 50 current rank changes."""
    return dashboard.move_summary(_read_rank_changes(spark, data_dir))


def open_rank_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all current rank changes."""
    return dashboard.open_changes(_read_rank_changes(spark, data_dir))
