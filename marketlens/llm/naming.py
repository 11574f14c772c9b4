"""Integer surrogate keys that are equal if and only if the underlying values are equal."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    dense_rank,
    desc,
    lit,
    pmod,
    rank,
    row_number,
    shiftleft,
    struct,
    when,
    xxhash64,
)

from marketlens.session import materialize

# A surrogate key holds the bucket id in its high bits and the value's rank within the bucket in its low bits.
_BUCKET_BITS = 22
_RANK_BITS = 32
SURROGATE_KEY_BITS = _BUCKET_BITS + _RANK_BITS

HOT_KEY_THRESHOLD = 1000
_MAX_HOT_KEYS = 512
_NUM_SALTS = 512


def find_hot_keys(
    df: DataFrame, column: str, crowd: int = HOT_KEY_THRESHOLD
) -> DataFrame:
    """Return the most frequent values of ``column`` with more than ``crowd`` rows, and their counts in ``_rows``.

    The result has a broadcast hint and at most ``_MAX_HOT_KEYS`` rows. Any value left out by that limit accounts for
    less than ``1 / _MAX_HOT_KEYS`` of the input rows.
    """
    counts = (
        df.groupBy(column).agg(count("*").alias("_rows")).filter(col("_rows") > crowd)
    )
    return broadcast(counts.orderBy(desc("_rows"), column).limit(_MAX_HOT_KEYS))


def with_surrogate_keys(
    df: DataFrame,
    value_columns: Sequence[str],
    keep: Sequence[str],
    spread_by: Sequence[str],
    crowd: int = HOT_KEY_THRESHOLD,
) -> DataFrame:
    """Return each row's ``keep`` columns plus ``name``, a surrogate key for its ``value_columns``.

    Hashing is used only for bucketing, never for equality: each bucket is sorted and its values are dense-ranked. The
    values are shuffled once.

    Hot keys (see ``find_hot_keys``) are salted across buckets by ``spread_by``. Each salted group first gets its own
    key, then a broadcast mapping of at most ``_MAX_HOT_KEYS * _NUM_SALTS`` rows resolves those to one key per value.
    """
    hashed = df.withColumn("_hash", xxhash64(*value_columns))
    is_hot_key = col("_rows").isNotNull()
    salt = when(is_hot_key, pmod(F.hash(*spread_by), lit(_NUM_SALTS)))
    bucketed = hashed.join(find_hot_keys(hashed, "_hash", crowd), "_hash", "left")
    bucketed = bucketed.withColumn(
        "_bucket", pmod(xxhash64("_hash", salt), lit(1 << _BUCKET_BITS))
    )

    bucket_window = Window.partitionBy("_bucket").orderBy(*value_columns)
    surrogate_key = shiftleft("_bucket", _RANK_BITS) + dense_rank().over(bucket_window)
    is_salted_group_start = is_hot_key & (
        rank().over(bucket_window) == row_number().over(bucket_window)
    )
    keyed = materialize(
        bucketed.select(
            *keep,
            surrogate_key.alias("name"),
            when(is_salted_group_start, struct(*value_columns)).alias("_value")
        )
    )

    canonical_key = F.min("name").over(Window.partitionBy("_value"))
    key_mapping = keyed.filter("_value IS NOT NULL").select(
        "name", canonical_key.alias("_common")
    )
    return keyed.join(broadcast(key_mapping), "name", "left").select(
        *keep, coalesce("_common", "name").alias("name")
    )
