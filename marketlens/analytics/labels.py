"""Analysis of coin labels (symbols and names): changes, collisions between coins and lineage across relaunches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from marketlens.models import staging
from marketlens.operators.components import connected_components
from marketlens.operators.groups import with_group_aggregate
from marketlens.operators.sequences import collapse_runs
from marketlens.session import materialize

_LABEL_COLUMNS = ["coin_symbol", "coin_name"]


def _normalize_label(column: str) -> str:
    """Return a SQL expression that trims and lowercases ``column``, converting empty strings to null."""
    return f"nullif(lower(trim({column})), '')"


def find_label_changes(market_log: DataFrame) -> DataFrame:
    """Return observations whose symbol or name does not exactly match the coin's previous observation."""
    runs = collapse_runs(
        staging.observations(market_log, _LABEL_COLUMNS),
        "coin_id",
        "extracted_at",
        _LABEL_COLUMNS,
    )
    return runs.filter("previous IS NOT NULL").selectExpr(
        "coin_id",
        "extracted_at AS changed_at",
        "previous.coin_symbol AS old_symbol",
        "coin_symbol AS new_symbol",
        "previous.coin_name AS old_name",
        "coin_name AS new_name",
    )


def find_ambiguous_labels(market_log: DataFrame) -> DataFrame:
    """Return current symbols and names shared by multiple coins, with the largest coin by market cap for each."""
    coins = staging.latest_markets(
        market_log.filter("id IS NOT NULL"),
        ["coin_id", *_LABEL_COLUMNS, "market_cap_usd"],
    )
    unpivot_sql = f"stack(2, 'symbol', {_normalize_label('coin_symbol')}, 'name', {_normalize_label('coin_name')}) AS (kind, label)"
    largest_coin_sql = (
        "min(struct(market_cap_usd IS NULL, -market_cap_usd, coin_id)).coin_id"
    )
    return (
        coins.selectExpr("coin_id", "market_cap_usd", unpivot_sql)
        .filter("label IS NOT NULL")
        .groupBy("kind", "label")
        .agg(
            expr("count(*) AS coin_count"),
            expr(f"{largest_coin_sql} AS leading_coin_id"),
        )
        .filter("coin_count > 1")
    )


def build_lineage_groups(market_log: DataFrame) -> DataFrame:
    """Group coins into connected components, linking those that have ever used the same (symbol, name) pair.

    Each coin is linked only to the smallest coin id for its label, so a label shared by n coins gives n edges, not n^2.
    """
    coin_labels = materialize(
        market_log.filter("id IS NOT NULL")
        .selectExpr(
            "id AS coin_id",
            f"{_normalize_label('symbol')} AS symbol",
            f"{_normalize_label('name')} AS name",
        )
        .distinct()
    )
    edges = with_group_aggregate(
        coin_labels.dropna(),
        ["symbol", "name"],
        "first_holder",
        F.min,
        "coin_id",
        "coin_id",
    )
    components = connected_components(
        edges, "coin_id", "first_holder"
    ).withColumnRenamed("node", "coin_id")
    groups = (
        coin_labels.select("coin_id")
        .unionByName(components, allowMissingColumns=True)
        .groupBy("coin_id")
        .agg(expr("coalesce(min(component), coin_id) AS group_id"))
    )
    groups_with_size = with_group_aggregate(
        groups, ["group_id"], "group_size", F.sum, lit(1), spread_by="coin_id"
    )
    return groups_with_size.select("coin_id", "group_id", "group_size")
