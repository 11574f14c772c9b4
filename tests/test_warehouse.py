"""Test that publishing is atomic, rewrites only affected partitions, and never deletes files."""

from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import lit, raise_error

from marketlens.session import (
    materialize,
    create_work_folder,
    setting,
    get_shared_folder,
)
from marketlens.sources.folder import table_path
from marketlens.sources.warehouse import Change, ConcurrentModificationError, Warehouse
from marketlens.tables import GLOBAL_LOG, OPEN_PARTITION, PRICE_HISTORY, RANK_SNAPSHOT
from tests.comparing import assert_same_rows
from tests.rows import at, day, make_df, write_landing_file, prices, version


def history(spark, coin_id, daily_prices, first_day=0):
    return make_df(spark, PRICE_HISTORY, prices(coin_id, daily_prices, first_day))


def read_stored_prices(warehouse):
    return warehouse.read(PRICE_HISTORY).select("coin_id", "price_date", "price_usd")


def test_missing_table_raises_and_created_table_is_empty_with_schema(warehouse):
    with pytest.raises(LookupError):
        warehouse.read(GLOBAL_LOG)
    warehouse.create(GLOBAL_LOG)
    assert warehouse.read(GLOBAL_LOG).isEmpty()
    assert dict(warehouse.read(GLOBAL_LOG).dtypes) == GLOBAL_LOG.types


def test_create_preserves_existing_rows(spark, warehouse):
    warehouse.publish(Change(PRICE_HISTORY, history(spark, "a", [1])))
    warehouse.create(PRICE_HISTORY)
    assert read_stored_prices(warehouse).count() == 1


def test_reads_are_snapshot_isolated(spark, warehouse):
    warehouse.publish(Change(PRICE_HISTORY, history(spark, "a", [1])))
    snapshot_df = read_stored_prices(warehouse)
    warehouse.publish(warehouse.open(PRICE_HISTORY).replace(history(spark, "b", [2])))
    assert_same_rows(snapshot_df, [("a", day(0), 1)])
    assert_same_rows(
        read_stored_prices(Warehouse(spark, warehouse.root)), [("b", day(0), 2)]
    )


def test_publish_is_atomic_when_one_write_fails(spark, warehouse):
    warehouse.publish(Change(PRICE_HISTORY, history(spark, "a", [1])))
    valid_change = warehouse.open(PRICE_HISTORY).replace(history(spark, "b", [2]))
    versions_df = make_df(spark, RANK_SNAPSHOT, [version("a", 1, at())]).repartition(1)
    failing_change = Change(
        RANK_SNAPSHOT,
        versions_df.withColumn(
            "coin_name", raise_error(lit("disk full")).cast("string")
        ),
    )
    with pytest.raises(Exception, match="disk full"):
        warehouse.publish(valid_change, failing_change, progress={"job": 1})
    assert_same_rows(read_stored_prices(warehouse), [("a", day(0), 1)])
    assert not warehouse.has(RANK_SNAPSHOT) and warehouse.progress("job") is None


def test_upsert_rewrites_only_affected_monthly_partitions(spark, warehouse):
    warehouse.publish(Change(PRICE_HISTORY, history(spark, "a", [1, 2], first_day=30)))
    original_folders = {
        partition[:7]: folder
        for folder, partition in warehouse.open(PRICE_HISTORY).folders.items()
    }
    warehouse.publish(
        warehouse.open(PRICE_HISTORY).upsert(
            history(spark, "a", [None, 4], first_day=31)
        )
    )

    assert_same_rows(
        read_stored_prices(warehouse),
        [("a", day(30), 1), ("a", day(31), None), ("a", day(32), 4)],
    )
    assert original_folders["2024-01"] in warehouse.open(PRICE_HISTORY).folders
    old_manifest, replaced_folder = warehouse.unused_paths()
    assert old_manifest.endswith("01.json") and replaced_folder == warehouse.path(
        original_folders["2024-02"]
    )
    assert Path(urlparse(replaced_folder).path).exists()


def test_upsert_supersedes_external_files_without_modifying_them(
    spark, warehouse, tmp_path
):
    source_dir = Path(
        table_path(
            write_landing_file(
                tmp_path, PRICE_HISTORY, prices("a", [1, 2], first_day=30)
            ),
            PRICE_HISTORY,
        )
    )
    original_contents = {path: path.read_bytes() for path in source_dir.iterdir()}
    warehouse.create(PRICE_HISTORY, adopting={PRICE_HISTORY: str(source_dir)})
    warehouse.publish(
        warehouse.open(PRICE_HISTORY).upsert(history(spark, "a", [5], first_day=31))
    )

    assert_same_rows(
        read_stored_prices(warehouse), [("a", day(30), 1), ("a", day(31), 5)]
    )
    assert {
        path: path.read_bytes() for path in source_dir.iterdir()
    } == original_contents
    assert all("/listings/" in path for path in warehouse.unused_paths())


def test_changes_from_stale_snapshot_conflict_unless_they_commute(spark, warehouse):
    warehouse.publish(Change(PRICE_HISTORY, history(spark, "a", [1, 2])))
    snapshot = warehouse.open(PRICE_HISTORY)
    Warehouse(spark, warehouse.root).publish(
        Change(PRICE_HISTORY, history(spark, "b", [9]))
    )

    rewrite_change = snapshot.rewrite(snapshot.read().filter("price_usd = 2"))
    for stale_change in (
        snapshot.append(history(spark, "b", [8])),
        snapshot.upsert(history(spark, "b", [7])),
    ):
        with pytest.raises(ConcurrentModificationError):
            warehouse.publish(stale_change)
    warehouse.publish(rewrite_change)
    with pytest.raises(ConcurrentModificationError):
        warehouse.publish(rewrite_change)
    assert_same_rows(
        read_stored_prices(warehouse), [("a", day(1), 2), ("b", day(0), 9)]
    )


def test_schema_mismatch_is_rejected_on_write_and_read(spark, warehouse):
    with pytest.raises(TypeError):
        warehouse.publish(
            Change(
                PRICE_HISTORY,
                history(spark, "a", [1]).withColumn("price_usd", lit(1.0)),
            )
        )
    warehouse.create(PRICE_HISTORY)
    with pytest.raises(TypeError):
        warehouse.read(replace(PRICE_HISTORY, types={"coin_id": "string"}))


def test_versions_are_partitioned_by_end_month(spark, warehouse):
    versions = [version("a", 1, at(days=-40), at()), version("a", 2, at())]
    warehouse.publish(Change(RANK_SNAPSHOT, make_df(spark, RANK_SNAPSHOT, versions)))
    assert sorted(warehouse.open(RANK_SNAPSHOT).folders.values()) == [
        "2024-03",
        OPEN_PARTITION,
    ]


def test_work_folders_are_unique_and_under_shared_folder(spark):
    first_folder = create_work_folder(spark)
    second_folder = create_work_folder(spark)
    assert first_folder != second_folder and first_folder.startswith(
        get_shared_folder(spark)
    )


def test_materialize_truncates_lineage_to_shared_folder_scan(spark):
    materialized_df = materialize(spark.range(5))
    assert materialized_df.inputFiles()
    assert (
        all(
            urlparse(get_shared_folder(spark)).path in path
            for path in materialized_df.inputFiles()
        )
        and materialized_df.count() == 5
    )


def test_spark_conf_is_restored_after_exception(spark):
    conf_key = "spark.sql.shuffle.partitions"
    original_value = spark.conf.get(conf_key)
    with pytest.raises(OSError), setting(spark, conf_key, "3"):
        assert spark.conf.get(conf_key) == "3"
        raise OSError
    assert spark.conf.get(conf_key) == original_value


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    fake_spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=fake_spark_context, conf={}))
