"""Spark session setup, and shared storage helpers that let a job tolerate executor loss."""

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from marketlens.functions.json_values import allow_duplicate_json_keys
from marketlens.sources import files

# These only affect performance and logging: job results do not depend on the session configuration.
RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Window functions over decimals are expensive per byte, so even a small shuffle is worth parallelizing.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def local_mode_settings(cores: int) -> dict[str, str]:
    """Return settings for local mode, where Spark's cluster-oriented defaults mostly add fixed overhead."""
    return {
        "spark.master": f"local[{cores}]",
        "spark.sql.shuffle.partitions": str(cores),
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
        "spark.sql.artifact.isolation.enabled": "false",
    }


def create_session(
    app_name: str = "marketlens", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session that can read the feeds. ``settings`` extends or overrides ``RECOMMENDED_SETTINGS``."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    spark = builder.getOrCreate()
    allow_duplicate_json_keys(spark)
    return spark


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that the cluster names in ``spark.checkpoint.dir``.

    Only a local session may fall back to a temporary folder, because the executors of a cluster could not reach it.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="marketlens-"))
        checkpoint_dir = sc.getCheckpointDir()
    return checkpoint_dir


def create_work_folder(spark: SparkSession) -> str:
    """Create a temporary folder on shared storage that is deleted when the application exits."""
    return files.make_temporary_folder(
        spark, get_shared_folder(spark), f"marketlens-{uuid.uuid4().hex}"
    )


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to shared storage and read it back, so neither reuse nor executor loss triggers recomputation.

    Parquet is smaller and faster to read than a checkpoint, and gives the optimizer accurate size statistics.
    """
    path = f"{create_work_folder(df.sparkSession)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def spread(df: DataFrame) -> DataFrame:
    """Repartition a scan across all cores before expensive per-row work, unless it already has enough partitions."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if 2 * df.rdd.getNumPartitions() <= parallelism
        else df
    )


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Override a Spark setting within a ``with`` block. A stream or cache started in the block keeps the override."""
    previous_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, previous_value)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` within a ``with`` block. Cached blocks lost with an executor are recomputed."""
    # Let AQE coalesce partitions. Otherwise a small result keeps every shuffle partition and writes a tiny file for each.
    with setting(
        df.sparkSession,
        "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning",
        "true",
    ):
        df.persist()
    try:
        yield df
    finally:
        df.unpersist()
