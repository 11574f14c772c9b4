"""SCD Type 2 snapshot of rank, price and market cap, and the rank change history derived from it."""

from pyspark.sql import DataFrame

from marketlens.models import staging
from marketlens.operators.versions import (
    build_versions_from_observations,
    with_adjacent_versions,
)

# Only a change in a tracked column creates a new version. Symbol and name are stored but not tracked.
TRACKED_COLUMNS = ["market_cap_rank", "price_usd", "market_cap_usd"]
RECORDED_COLUMNS = ["coin_symbol", "coin_name", *TRACKED_COLUMNS]

# Direction labels for rank changes.
UP = "📈 UP"
DOWN = "📉 DOWN"
UNCHANGED = "➡️ UNCHANGED"


def build_versions_from_log(market_log: DataFrame) -> DataFrame:
    """Rebuild the snapshot as if it had been updated after every load, including each version's ``previous_rank``."""
    return build_scd2_versions(staging.observations(market_log, RECORDED_COLUMNS))


def build_scd2_versions(observations: DataFrame) -> DataFrame:
    """Build SCD Type 2 versions, including ``previous_rank``, from one observation per coin and load time."""
    versions = build_versions_from_observations(
        observations, "coin_id", "extracted_at", TRACKED_COLUMNS
    )
    return versions.selectExpr("*", "previous.market_cap_rank AS previous_rank").drop(
        "previous"
    )


def with_previous_rank(snapshot: DataFrame) -> DataFrame:
    """Add the rank from the coin's previous version, even across validity gaps. Null ids are treated as one coin."""
    return with_adjacent_versions(
        snapshot, "coin_id", previous={"previous_rank": "market_cap_rank"}
    )


def classify_rank_changes(versions: DataFrame) -> DataFrame:
    """Return a rank change mart row for each version with a non-null ``previous_rank``.

    A smaller rank number is a move up. Versions with only a price change, or with a null rank, count as unchanged.
    """
    return versions.filter("previous_rank IS NOT NULL").selectExpr(
        "coin_id",
        "coin_name",
        "coin_symbol",
        "market_cap_rank AS current_rank",
        "previous_rank",
        "market_cap_rank - previous_rank AS rank_change",
        f"""CASE WHEN market_cap_rank < previous_rank THEN '{UP}'
                 WHEN market_cap_rank > previous_rank THEN '{DOWN}' ELSE '{UNCHANGED}' END AS direction""",
        "abs(market_cap_rank - previous_rank) AS positions_moved",
        "price_usd AS price_at_change",
        "market_cap_usd AS market_cap_at_change",
        "valid_from AS changed_at",
        "valid_to AS valid_until",
        "valid_to IS NULL AS is_current",
    )


def build_rank_changes(snapshot: DataFrame) -> DataFrame:
    """Build the full rank change mart from the snapshot."""
    return classify_rank_changes(with_previous_rank(snapshot))
