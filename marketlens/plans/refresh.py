"""Half-hourly refresh pipeline: load the three feeds, purge expired rows, capture changes, build and test the marts."""

import logging
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import SparkSession
from pyspark.sql.functions import col, lit

from marketlens.functions.times import as_utc, timestamp_ntz_literal
from marketlens.plans.latest_rows import remember_latest_rows
from marketlens.plans.loads import load_feed
from marketlens.plans.maintenance import (
    APPENDED_TABLES,
    compact_small_folders,
    purge_expired_rows,
)
from marketlens.plans.marts import build_marts, name_tables, publish_warehouse_views
from marketlens.plans.snapshots import advance_snapshot
from marketlens.quality.suite import Verdict, check_warehouse
from marketlens.session import cached
from marketlens.sources.feeds import FEEDS
from marketlens.sources.folder import read_table
from marketlens.sources.warehouse import Warehouse
from marketlens.tables import RAW_TABLES

logger = logging.getLogger(__name__)

STAGES = (
    *(f"load_{feed.name}" for feed in FEEDS),
    "purge",
    "latest_rows",
    "snapshot",
    "marts",
)

_JOB = "refresh"


class _StageRunner:
    """Runs stages in order. Each publishes its changes together with a checkpoint of this run's completed stages."""

    def __init__(self, warehouse: Warehouse, run_at: datetime, last_stage: str):
        self.warehouse = warehouse
        self.run_at = as_utc(run_at).isoformat()
        self.last_stage = last_stage
        progress = warehouse.progress(_JOB)
        self.finished = (
            progress["finished"]
            if progress and progress["run_at"] == self.run_at
            else []
        )

    def stage(self, name: str, job: Callable[..., None], *args: object) -> None:
        if name in self.finished or STAGES.index(name) > STAGES.index(self.last_stage):
            return
        logger.info("Run of %s: %s.", self.run_at, name)
        self.finished = [*self.finished, name]
        job(
            self.warehouse.for_step(
                _JOB, {"run_at": self.run_at, "finished": self.finished}
            ),
            *args,
        )


def refresh(
    spark: SparkSession,
    warehouse_dir: str,
    landing_dir: str,
    run_at: datetime,
    stop_after: str | None = None,
    fetched_by: datetime | None = None,
) -> Verdict | None:
    """Refresh the warehouse from the responses in ``landing_dir`` and return the data quality results.

    The warehouse directory may be empty. A failing stage raises, so later stages do not run. Rerunning with the same
    ``run_at`` resumes after the last completed stage. Failed quality checks do not roll back any changes.

    If ``stop_after`` names one of ``STAGES``, the run stops after that stage and returns ``None``. Responses fetched
    after ``fetched_by`` are deferred to later runs, so missed runs can be backfilled one at a time. After the refresh,
    the session can query the tables and views by name in SQL.
    """
    if stop_after not in (None, *STAGES):
        raise ValueError(f"stop_after must be one of {STAGES}, not {stop_after!r}.")
    warehouse = Warehouse(spark, warehouse_dir)
    runner = _StageRunner(warehouse, run_at, stop_after or STAGES[-1])

    warehouse.create(*RAW_TABLES)
    within_cutoff = (
        lit(True)
        if fetched_by is None
        else col("extracted_at") <= timestamp_ntz_literal(fetched_by)
    )
    for feed in FEEDS:
        runner.stage(
            f"load_{feed.name}",
            load_feed,
            feed,
            read_table(spark, landing_dir, feed.landing).filter(within_cutoff),
        )
    runner.stage("purge", purge_expired_rows, run_at)
    runner.stage("latest_rows", remember_latest_rows)

    views = publish_warehouse_views(warehouse)
    with cached(views.coins):
        runner.stage("snapshot", advance_snapshot, views.coins, run_at)
        runner.stage("marts", build_marts, views)
        if stop_after:
            return None
        compact_small_folders(warehouse, *APPENDED_TABLES)
        suite_result = check_warehouse(warehouse, views)
    name_tables(warehouse)
    return suite_result
