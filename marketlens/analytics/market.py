"""Daily and monthly cross-sectional market metrics.

Each date contains every coin, so a full day is never sorted in a single task. Only results with one row per day are
broadcast or passed through an unpartitioned window.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    col,
    desc,
    expr,
    isnotnull,
    product,
    trunc,
)

from marketlens.analytics.returns import (
    compute_daily_returns,
    get_latest_price_date,
    filter_positive_prices,
    compute_recent_returns,
)
from marketlens.functions.numeric import percent_change
from marketlens.operators.distribution import medians, running_totals, with_rank
from marketlens.operators.top import top_n_per_group
from marketlens.session import materialize


def _select_positive_market_caps(price_history: DataFrame) -> DataFrame:
    return price_history.filter("market_cap_usd > 0").selectExpr(
        "price_date", "coin_id", "market_cap_usd AS cap"
    )


def _top_n_by_market_cap(df: DataFrame, cap_column: str, count: int) -> DataFrame:
    return top_n_per_group(
        df, ["price_date"], [desc(cap_column), asc("coin_id")], count
    )


def get_top_movers(price_history: DataFrame, count: int = 5) -> DataFrame:
    """Return the top ``count`` gainers and losers per day, excluding coins whose price is unchanged."""
    price_changes = compute_daily_returns(price_history).filter(
        "price_usd <> previous_price"
    )
    classified = price_changes.withColumn(
        "side", expr("if(price_usd > previous_price, 'gainer', 'loser')")
    )
    movers = top_n_per_group(
        classified,
        ["price_date", "side"],
        [F.abs("return_pct").desc(), asc("coin_id")],
        count,
    )
    return movers.select(
        "price_date", "side", "position", "coin_id", "price_usd", "return_pct"
    )


def compute_market_breadth(price_history: DataFrame) -> DataFrame:
    """Compute daily advancer, decliner and unchanged counts, the exact median return and the advance-decline line."""
    returns = materialize(
        compute_daily_returns(price_history).selectExpr(
            "price_date", "return_pct", "sign(price_usd - previous_price) AS move"
        )
    )
    count_exprs = {
        "advancers": "int(move > 0)",
        "decliners": "int(move < 0)",
        "unchanged": "int(move = 0)",
    }
    daily_stats = medians(
        returns, "price_date", "return_pct", "median_return_pct", count_exprs
    )
    return daily_stats.selectExpr(
        "*",
        "sum(advancers - decliners) OVER (ORDER BY price_date) AS advance_decline_line",
    )


def compute_market_concentration(
    price_history: DataFrame, top_count: int = 20, share_pct: int = 90
) -> DataFrame:
    """Compute daily top-coin market cap shares, the Herfindahl index and the coin count that reaches ``share_pct``."""
    market_caps = _select_positive_market_caps(price_history)
    shortfall_sql = f"(value_total * {share_pct:d} - value_before * 100)"
    threshold_rows = running_totals(
        market_caps,
        "price_date",
        "cap",
        {"coins": "1", "value": "cap", "squares": "double(cap) * double(cap)"},
        descending=True,
        locate=f"{shortfall_sql} > 0 AND {shortfall_sql} <= value * 100",
    )
    leaders = (
        _top_n_by_market_cap(market_caps, "cap", top_count)
        .groupBy("price_date")
        .agg(
            expr("min_by(coin_id, position) AS leader_id"),
            expr("max(cap) AS leader"),
            expr("sum(cap) AS top"),
        )
    )
    tied_coins_needed_sql = (
        f"{shortfall_sql} div (cap * 100) + if({shortfall_sql} % (cap * 100) > 0, 1, 0)"
    )
    return threshold_rows.join(leaders, "price_date").selectExpr(
        "price_date",
        "coins_total AS coins",
        "double(value_total) AS total_cap_usd",
        "leader_id",
        "double(leader) / double(value_total) * 100 AS leader_share_pct",
        f"double(top) / double(value_total) * 100 AS top{top_count}_share_pct",
        f"coins_before + {tied_coins_needed_sql} AS coins_for_{share_pct}_pct",
        "squares_total / (double(value_total) * double(value_total)) AS herfindahl",
    )


def monthly_performance(price_history: DataFrame) -> DataFrame:
    """Compute monthly OHLC bars and returns per coin, ranked by return within each month. Ties share a rank."""
    monthly_bars = (
        filter_positive_prices(price_history)
        .groupBy("coin_id", trunc("price_date", "month").alias("month_start"))
        .agg(
            expr("count(*) AS days"),
            expr("min_by(price_usd, price_date) AS open_price"),
            expr("max(price_usd) AS high_price"),
            expr("min(price_usd) AS low_price"),
            expr("max_by(price_usd, price_date) AS close_price"),
            expr("double(sum(volume_usd)) AS volume_usd"),
        )
        .withColumn("return_pct", percent_change("close_price", "open_price", 4))
    )
    return with_rank(
        materialize(monthly_bars),
        "month_start",
        "return_pct",
        "return_rank",
        spread_by="coin_id",
    )


def compute_cap_weighted_index(
    price_history: DataFrame, num_constituents: int = 20
) -> DataFrame:
    """Compute a daily index (base 100) of the largest coins, selected and weighted by the previous day's market cap."""
    candidates = compute_daily_returns(price_history).filter("previous_cap > 0")
    index_returns = (
        _top_n_by_market_cap(candidates, "previous_cap", num_constituents)
        .groupBy("price_date")
        .agg(
            expr("count(*) AS members"),
            expr(
                "sum(return_pct * double(previous_cap)) / double(sum(previous_cap)) AS index_return_pct"
            ),
        )
    )
    cumulative_growth = product(expr("1 + index_return_pct / 100")).over(
        Window.orderBy("price_date")
    )
    return index_returns.withColumn("index_level", 100 * cumulative_growth)


def compute_capped_weights(
    price_history: DataFrame, min_holdings: int = 10
) -> DataFrame:
    """Compute daily market cap weights capped at ``1 / min_holdings``, redistributing the excess to uncapped coins.

    No iteration is needed. Capping the k largest coins implies a weight per dollar for the rest, and iterative capping
    converges to the k that maximizes it. Since k < ``min_holdings``, only that many top coins per day are evaluated.
    """
    max_weight_sql = f"(1D / {min_holdings:d})"
    market_caps = _select_positive_market_caps(price_history)
    daily_totals = market_caps.groupBy("price_date").agg(
        F.sum("cap").alias("total"), F.count("*").alias("coins")
    )
    candidates = _top_n_by_market_cap(market_caps, "cap", min_holdings).selectExpr(
        "price_date",
        "position - 1 AS capped",
        "sum(cap) OVER (PARTITION BY price_date ORDER BY position) - cap AS held",
    )
    scale_factors = (
        candidates.join(daily_totals, "price_date")
        .groupBy("price_date", expr("double(total) AS day_total"), "coins")
        .agg(
            expr(
                f"max((1 - capped * {max_weight_sql}) / double(total - held)) AS per_dollar"
            )
        )
    )
    return market_caps.join(broadcast(scale_factors), "price_date").selectExpr(
        "price_date",
        "coin_id",
        "double(cap) / day_total AS raw_weight",
        f"if(coins <= {min_holdings:d}, 1D / coins, least({max_weight_sql}, double(cap) * per_dollar)) AS capped_weight",
    )


def leader_correlations(
    price_history: DataFrame, leaders: int = 5, days: int = 90, min_days: int = 30
) -> DataFrame:
    """Compute correlation and beta of each coin's recent log returns against each of the latest date's top coins."""
    latest_date = get_latest_price_date(price_history)
    latest_prices = filter_positive_prices(price_history).filter(
        (col("price_date") == latest_date) & isnotnull("market_cap_usd")
    )
    leader_rows = (
        latest_prices.orderBy(desc("market_cap_usd"), "coin_id")
        .select("coin_id")
        .take(leaders)
    )

    returns = compute_recent_returns(price_history, latest_date, days)
    # Small enough to broadcast: at most ``leaders * days`` rows.
    leader_returns = returns.filter(
        col("coin_id").isin([row.coin_id for row in leader_rows])
    ).selectExpr("coin_id AS leader_id", "price_date", "log_return AS leader_return")
    moments = (
        returns.join(broadcast(leader_returns), "price_date")
        .filter("coin_id <> leader_id")
        .groupBy("coin_id", "leader_id")
        .agg(
            expr("count(*) AS shared_days"),
            expr(
                "if(min(log_return) < max(log_return), covar_pop(log_return, leader_return), 0) AS covariance"
            ),
            expr(
                "if(min(log_return) < max(log_return), var_pop(log_return), 0) AS own_variance"
            ),
            expr(
                "if(min(leader_return) < max(leader_return), var_pop(leader_return), 0) AS leader_variance"
            ),
        )
    )
    return moments.filter(col("shared_days") >= min_days).selectExpr(
        "coin_id",
        "leader_id",
        "shared_days",
        "try_divide(covariance, sqrt(own_variance * leader_variance)) AS correlation",
        "try_divide(covariance, leader_variance) AS beta",
    )
