"""Warehouse reports, which read the marts materialized by the last run."""

from pyspark.sql import DataFrame

from marketlens.models import staging
from marketlens.reports import dashboard
from marketlens.sources.warehouse import Warehouse
from marketlens.tables import (
    GLOBAL_LOG,
    HISTORY_MART,
    PERFORMANCE_MART,
    RANK_CHANGE_MART,
    RANK_SNAPSHOT,
)

# Report name -> (report function, source table).
REPORTS = {
    "market_overview": (
        lambda global_log: dashboard.market_overview(staging.latest_global(global_log)),
        GLOBAL_LOG,
    ),
    "performance_table": (dashboard.performance_table, PERFORMANCE_MART),
    "top_coins": (dashboard.top_coins, PERFORMANCE_MART),
    "coin_picker": (dashboard.coin_picker, HISTORY_MART),
    "coin_series": (dashboard.coin_series, HISTORY_MART),
    "latest_prices": (dashboard.latest_prices, HISTORY_MART),
    "current_rankings": (dashboard.current_rankings, RANK_SNAPSHOT),
    "recent_moves": (dashboard.recent_moves, RANK_CHANGE_MART),
    "move_summary": (dashboard.move_summary, RANK_CHANGE_MART),
    "open_changes": (dashboard.open_changes, RANK_CHANGE_MART),
}


def build_warehouse_report(
    warehouse: Warehouse, report_name: str, coin_name: str | None = None
) -> DataFrame:
    """Build one of ``REPORTS``. ``coin_name`` selects the coin for ``coin_series`` and filters ``latest_prices``."""
    report_fn, table = REPORTS[report_name]
    source_df = warehouse.read(table)
    if coin_name is None and report_fn is not dashboard.coin_series:
        return report_fn(source_df)
    if report_fn not in (dashboard.coin_series, dashboard.latest_prices):
        raise ValueError(f"The report {report_name} takes no coin.")
    coin_id = dashboard.resolve_coin_id(source_df, coin_name)
    return report_fn(
        source_df.limit(0) if coin_id is None else source_df, coin_id=coin_id
    )
