"""Analysis of market cap rank history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from marketlens.models import staging
from marketlens.operators.sequences import collapse_runs
from marketlens.operators.versions import join_version_at_midnight


def rank_spells(market_log: DataFrame) -> DataFrame:
    """Return each coin's periods of constant rank. Null counts as a distinct rank; polling gaps do not end a period."""
    observations = staging.observations(market_log, ["market_cap_rank"]).withColumn(
        "observations", lit(1)
    )
    periods = collapse_runs(
        observations,
        "coin_id",
        "extracted_at",
        ["market_cap_rank"],
        {"observations": F.sum},
    )
    return periods.selectExpr(
        "coin_id",
        "market_cap_rank",
        "previous.market_cap_rank AS previous_rank",
        "extracted_at AS valid_from",
        "ended_at AS valid_to",
        "observations",
    )


def compute_top_rank_periods(snapshot: DataFrame, top_count: int = 20) -> DataFrame:
    """Return each coin's periods in the top ``top_count``, with entry and exit times, best rank and version count."""
    versions = snapshot.filter("coin_id IS NOT NULL").selectExpr(
        "coin_id",
        "valid_from",
        f"coalesce(market_cap_rank <= {top_count:d}, false) AS inside",
        "market_cap_rank AS best_rank",
        "1 AS versions",
    )
    periods = collapse_runs(
        versions,
        "coin_id",
        "valid_from",
        ["inside"],
        {"best_rank": F.min, "versions": F.sum},
    )
    return periods.filter("inside").selectExpr(
        "coin_id",
        "valid_from AS entered_at",
        "ended_at AS left_at",
        "best_rank",
        "versions",
    )


def join_rank_as_of(price_history: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Join each daily price to the coin's name and rank as of the start of that day; nulls if no version was valid."""
    prices = staging.clean_price_history(price_history).select(
        "coin_id", "price_date", "price_usd"
    )
    snapshot_columns = ["coin_name", "market_cap_rank", "valid_from"]
    return join_version_at_midnight(
        prices, snapshot, "coin_id", "price_date", snapshot_columns
    )
