"""Skewed key detection, and salted joins that distribute a hot key's rows across tasks.

Adaptive Query Execution also splits skewed joins, but only for some plan shapes, and based on input bytes
rather than the work the join produces. These joins do not depend on it.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.columns import unique_column_name
from tickloom.primitives.joins import is_broadcastable
from tickloom.workspace import materialize

SALT_ROWS_SETTING = "spark.tickloom.saltRows"
MAX_HOT_KEYS = 200_000

_DEFAULT_SALT_ROWS = 5000

Join = Callable[..., DataFrame]


def find_skewed_keys(
    rows: DataFrame, key: str, rows_per_salt: int, weight_col: str | None = None
) -> DataFrame:
    """Return the keys that need more than one salt and their number of ``salts``, with a broadcast hint.

    Rows are weighted by ``weight_col`` if given, and otherwise count once. Each salt is sized for at least
    ``1 / MAX_HOT_KEYS`` of all rows, which caps the number of hot keys at ``MAX_HOT_KEYS``.
    """
    row_count = F.sum(weight_col) if weight_col else F.count("*")
    total_rows = rows.select(row_count).first()[0] or 0
    bucket_size = max(rows_per_salt, total_rows // MAX_HOT_KEYS)
    hot_keys = (
        rows.groupBy(key)
        .agg(F.ceil(row_count / bucket_size).cast("int").alias("salts"))
        .where("salts > 1")
    )
    return F.broadcast(
        materialize(hot_keys) if total_rows > bucket_size else hot_keys.limit(0)
    )


def salted_join(
    rows: DataFrame,
    side: DataFrame,
    key: str,
    how: str = "inner",
    *,
    spread_by: str | None = None,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows`` to ``side`` on ``key``, salting hot keys and replicating their ``side`` rows for each salt.

    A row's salt is derived from its input partition and its ``spread_by`` column, so task retries assign the
    same salts. Hot keys are detected by scanning ``rows``, or ``sizes`` if given as a cheaper alternative.
    ``sizes`` has two columns: a key, which may repeat, and a row count. It only affects performance.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"A {how} join would return the side's copies.")
    if rows.schema[key].simpleString() != side.schema[key].simpleString():
        raise ValueError(
            f"Both tables must have the same type of {key}, or they would hash it differently."
        )
    hash_col, num_salts_col, salt_col = (
        unique_column_name(name, rows, side) for name in ("hashed_key", "salts", "salt")
    )
    sizes = (rows.select(key, F.lit(1)) if sizes is None else sizes).toDF("key", "size")
    rows_per_salt = int(
        rows.sparkSession.conf.get(SALT_ROWS_SETTING, str(_DEFAULT_SALT_ROWS))
    )
    # Hashing the keys also bounds the broadcast size in bytes. A collision with a hot key only causes extra salting.
    hot_keys = find_skewed_keys(
        sizes.withColumn("key", F.xxhash64("key")), "key", rows_per_salt, "size"
    ).toDF(hash_col, num_salts_col)
    if hot_keys.isEmpty():
        return rows.join(side, key, how)

    def with_salt_count(df: DataFrame) -> DataFrame:
        return df.withColumn(hash_col, F.xxhash64(key)).join(hot_keys, hash_col, "left")

    num_salts = F.coalesce(num_salts_col, F.lit(1))
    row_hash = F.hash(F.spark_partition_id(), spread_by or key)
    salted_df = with_salt_count(rows).withColumn(salt_col, F.pmod(row_hash, num_salts))
    replicated_df = with_salt_count(side).withColumn(
        salt_col, F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return (
        salted_df.drop(hash_col, num_salts_col)
        .join(replicated_df.drop(hash_col, num_salts_col), [key, salt_col], how)
        .drop(salt_col)
    )


def lookup_join(
    rows: DataFrame, side: DataFrame, key: str, how: str = "inner", **salting: object
) -> DataFrame:
    """Join ``rows`` to ``side``, using a broadcast join if ``side`` is small enough and ``salted_join`` otherwise."""
    return choose_join_strategy(side)(rows, side, key, how, **salting)


def choose_join_strategy(side: DataFrame) -> Join:
    """Return the join function that ``lookup_join`` would use, for reuse with ``side`` or smaller DataFrames."""
    return _broadcast_join if is_broadcastable(side) else salted_join


def _broadcast_join(
    rows: DataFrame, side: DataFrame, key: str, how: str = "inner", **salting: object
) -> DataFrame:
    return rows.join(F.broadcast(side), key, how)
