"""Streaming change data capture: apply incoming observations to the SCD2 snapshot and the rank-change mart.

Versions use load timestamps rather than run timestamps, so a warehouse can use this stream or the batch snapshot job,
but not both.
"""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr
from pyspark.sql.streaming import StreamingQuery

from marketlens.functions.times import timestamp_ntz_literal
from marketlens.models import ranks, staging
from marketlens.session import cached
from marketlens.sources.warehouse import Change, Stored, Warehouse
from marketlens.streaming.sink import start_stream
from marketlens.tables import (
    OPEN_PARTITION,
    RANK_CHANGE_MART,
    RANK_SNAPSHOT,
    Grain,
    Table,
)

# Keep all observations: late data can turn a previously unchanged observation into the start of a new version.
OBSERVATIONS = Table(
    "rank_observations",
    staging.get_quote_column_types(ranks.RECORDED_COLUMNS),
    partitioned_by="extracted_at",
    grain=Grain.DAY,
)


def capture_rank_changes(
    warehouse: Warehouse, market_log_df: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Incrementally update the snapshot and the rank-change mart, with the same result as a full rebuild."""
    observations_df = (
        staging.quotes(market_log_df)
        .filter("coin_id IS NOT NULL")
        .select(*OBSERVATIONS.columns)
    )
    tables_to_compact = [OBSERVATIONS, RANK_SNAPSHOT, RANK_CHANGE_MART]
    return start_stream(
        observations_df,
        warehouse,
        "change_capture",
        _capture_rank_changes,
        every,
        tables_to_compact,
    )


def _capture_rank_changes(warehouse: Warehouse, batch: DataFrame) -> None:
    earliest, latest = batch.agg(F.min("extracted_at"), F.max("extracted_at")).first()
    if earliest is None:
        return
    high_water_mark = datetime.fromisoformat(
        warehouse.progress(OBSERVATIONS.name) or datetime.min.isoformat()
    )
    observations_change = Change(
        OBSERVATIONS,
        batch,
        progress={OBSERVATIONS.name: max(latest, high_water_mark).isoformat()},
    )
    if not warehouse.open(RANK_SNAPSHOT).entries:
        with cached(ranks.build_versions_from_log(batch)) as versions_df:
            mart_change = Change(
                RANK_CHANGE_MART, ranks.classify_rank_changes(versions_df)
            )
            warehouse.publish(
                observations_change, Change(RANK_SNAPSHOT, versions_df), mart_change
            )
        return
    if not warehouse.has(OBSERVATIONS):
        raise RuntimeError(
            "This warehouse's snapshot comes from batch runs, which the stream cannot continue."
        )
    with cached(
        batch.groupBy(expr("coin_id AS replayed")).agg(
            expr("min(extracted_at) AS replay_from")
        )
    ) as replay_starts_df:
        _VersionReplay(
            warehouse, replay_starts_df, earliest, in_order=earliest > high_water_mark
        ).apply(observations_change)


@dataclass(frozen=True)
class _VersionReplay:
    """Rebuilds each coin's SCD2 versions from its earliest row in a batch, seeded with the version valid just before.

    A batch is ``in_order`` if all its rows are newer than those of previous batches. In that case, only the current
    versions are read and rewritten.
    """

    warehouse: Warehouse
    starts: DataFrame
    earliest: datetime
    in_order: bool

    def apply(self, observations_change: Change) -> None:
        seed_versions_df = self._reached(self._recent(RANK_SNAPSHOT)).filter(
            "valid_from < replay_from"
        )
        quotes_df = (
            self._reached(self._recent(OBSERVATIONS))
            .select(*OBSERVATIONS.columns)
            .union(observations_change.rows)
        )
        observations_df = staging.observations(quotes_df, ranks.RECORDED_COLUMNS)
        versions_df = ranks.build_scd2_versions(
            observations_df.union(seed_versions_df.select(*observations_df.columns))
        )

        # The version before a seed is not replayed, so recover its rank from the seed's existing mart row.
        seed_changes_df = self._reached(self._recent(RANK_CHANGE_MART)).filter(
            "changed_at < replay_from"
        )
        previous_ranks_df = seed_changes_df.selectExpr(
            "coin_id", "changed_at AS valid_from", "previous_rank AS known_rank"
        )
        joined_df = versions_df.join(previous_ranks_df, list(RANK_SNAPSHOT.key), "left")
        with cached(
            joined_df.withColumn(
                "previous_rank", coalesce("previous_rank", "known_rank")
            )
        ) as replayed_df:
            mart_change = self._redo(
                RANK_CHANGE_MART, ranks.classify_rank_changes(replayed_df)
            )
            self.warehouse.publish(
                observations_change, self._redo(RANK_SNAPSHOT, replayed_df), mart_change
            )

    def _recent(self, table: Table) -> Stored:
        return self.warehouse.open(table).within(
            first=OPEN_PARTITION if self.in_order else table.period_at(self.earliest)
        )

    def _is_reached(self, table: Table) -> Column:
        """Build the join condition for rows whose partition timestamp is null or at or after their coin's replay start.

        For SCD2 versions, the partition timestamp is the end of validity. The comparison with the batch's earliest
        timestamp is logically redundant, but filters rows before the join.
        """
        partition_time = col(table.partitioned_by)
        in_replay_range = (partition_time >= timestamp_ntz_literal(self.earliest)) & (
            partition_time >= col("replay_from")
        )
        return expr("coin_id = replayed") & (partition_time.isNull() | in_replay_range)

    def _reached(self, snapshot: Stored) -> DataFrame:
        return snapshot.read().join(self.starts, self._is_reached(snapshot.table))

    def _redo(self, table: Table, replayed_df: DataFrame) -> Change:
        recent_partitions = self._recent(table)
        affected_partitions = recent_partitions.touched_by(
            self._reached(recent_partitions)
        )
        retained_df = affected_partitions.read().join(
            self.starts, self._is_reached(table), "left_anti"
        )
        return affected_partitions.replace(
            retained_df.unionByName(replayed_df.select(*table.columns))
        )
