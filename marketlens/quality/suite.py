"""The 24 data quality checks run at the end of every pipeline run, on the three staging views and the three marts."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from marketlens.models import ranks
from marketlens.models.views import (
    COIN_MARKETS_VIEW,
    PRICE_HISTORY_VIEW,
    GLOBAL_STATS_VIEW,
    Views,
)
from marketlens.quality.checks import (
    accepted_values,
    compute_check_evidence,
    evaluate_evidence,
    not_null,
    unique,
)
from marketlens.session import cached
from marketlens.sources.warehouse import Stored, Warehouse
from marketlens.tables import (
    CHECK_EVIDENCE,
    CHECK_RESULTS,
    HISTORY_MART,
    PERFORMANCE_MART,
    PRICE_HISTORY,
    RANK_CHANGE_MART,
)

logger = logging.getLogger(__name__)

_CURRENT_COIN_CHECKS = [
    unique("coin_id"),
    *not_null("coin_id", "coin_symbol", "price_usd", "market_cap_rank"),
]
_DAILY_PRICE_CHECKS = not_null("coin_id", "price_date", "price_usd")

SUITE = {
    COIN_MARKETS_VIEW.name: _CURRENT_COIN_CHECKS,
    GLOBAL_STATS_VIEW.name: not_null("total_market_cap_usd", "btc_dominance_pct"),
    PRICE_HISTORY_VIEW.name: _DAILY_PRICE_CHECKS,
    PERFORMANCE_MART.name: [
        *_CURRENT_COIN_CHECKS,
        *not_null("coin_market_dominance_pct"),
    ],
    HISTORY_MART.name: _DAILY_PRICE_CHECKS,
    RANK_CHANGE_MART.name: [
        *not_null("coin_id", "changed_at", "current_rank", "direction"),
        accepted_values("direction", ranks.UP, ranks.DOWN, ranks.UNCHANGED),
    ],
}


class DataQualityError(RuntimeError):
    """Raised when at least one data quality check fails."""


@dataclass(frozen=True)
class Verdict:
    """The outcome of the suite, with one result row per check."""

    results: list[Row]

    @property
    def failed(self) -> list[Row]:
        return [result for result in self.results if not result.passed]

    @property
    def passed(self) -> bool:
        return not self.failed

    def raise_if_failed(self) -> None:
        """Raise ``DataQualityError`` if any check failed, for callers that need an exception, such as a scheduler."""
        if self.failed:
            raise DataQualityError(str(self))

    def __str__(self) -> str:
        lines = [
            f"  {row.table_name}.{row.column_name} {row.check_name}: {row.failures}"
            for row in self.failed
        ]
        return "\n".join(
            [f"{len(self.failed)} of {len(self.results)} checks failed.", *lines]
        )


def check_warehouse(warehouse: Warehouse, views: Views) -> Verdict:
    """Run every check, write the results to the ``check_results`` table and return them.

    Tables that grow without bound are checked incrementally: data folders are immutable, so each is scanned once and
    its evidence is persisted.
    """
    incremental_tables = {
        PRICE_HISTORY_VIEW.name: PRICE_HISTORY,
        HISTORY_MART.name: HISTORY_MART,
        RANK_CHANGE_MART.name: RANK_CHANGE_MART,
    }
    stored_tables = {
        name: warehouse.open(table) for name, table in incremental_tables.items()
    }
    performance_df = warehouse.read(PERFORMANCE_MART)
    full_scan_dfs = {
        COIN_MARKETS_VIEW.name: views.coins,
        GLOBAL_STATS_VIEW.name: views.totals,
        PERFORMANCE_MART.name: performance_df,
    }
    current_folders = {
        folder for table in stored_tables.values() for folder in table.entries
    }
    evidence_table = warehouse.open(CHECK_EVIDENCE)
    checked_folders = set(warehouse.progress(CHECK_EVIDENCE.name) or [])

    retained_evidence_df = evidence_table.read().filter(
        ~col("found_in").isin(*checked_folders - current_folders)
    )
    with cached(
        retained_evidence_df.unionByName(
            _evidence_by_folder(stored_tables, current_folders - checked_folders)
        )
    ) as evidence_df:
        results_df = evaluate_evidence(
            evidence_df.drop("found_in").unionByName(
                compute_check_evidence(full_scan_dfs, SUITE)
            ),
            SUITE,
        )
        changes = evidence_table.replace(evidence_df), warehouse.open(
            CHECK_RESULTS
        ).replace(results_df)
        warehouse.publish(
            *changes, progress={CHECK_EVIDENCE.name: sorted(current_folders)}
        )
    suite_result = Verdict(sorted(warehouse.read(CHECK_RESULTS).collect()))
    logger.log(
        logging.INFO if suite_result.passed else logging.WARNING, "%s", suite_result
    )
    return suite_result


def _evidence_by_folder(
    stored_tables: dict[str, Stored], folders: set[str]
) -> DataFrame:
    table_dfs = {
        name: table.among(folders).read_by_folder()
        for name, table in stored_tables.items()
    }
    table_dfs[PRICE_HISTORY_VIEW.name] = PRICE_HISTORY_VIEW.model(
        table_dfs[PRICE_HISTORY_VIEW.name]
    )
    evidence_df = compute_check_evidence(
        table_dfs, SUITE, keep=["folder"]
    ).withColumnRenamed("folder", "found_in")
    return evidence_df.groupBy(*CHECK_EVIDENCE.columns[:-1]).agg(
        F.sum("occurrences").alias("occurrences")
    )
