"""Tests comparing salted and unsalted joins on synthetic data where one key accounts for a third of the rows."""

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows
from tickloom.primitives.components import connected_components
from tickloom.primitives.skew import find_skewed_keys, lookup_join, salted_join


def make_skewed_tables(spark) -> tuple[DataFrame, DataFrame]:
    """Build fact and lookup tables. Keys 0 and null are hot, 0 has two lookup rows, and odd keys have no match."""
    fact_df = spark.range(600, numPartitions=8).selectExpr(
        "id",
        "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 7 > 0 THEN id END AS key",
        "'own' AS salt",
        "1 AS `a.b`",
    )
    lookup_df = spark.range(-2, 300).selectExpr(
        "if(id = -2, NULL, greatest(id, 0) * 2) AS key", "id AS Salts"
    )
    return fact_df, lookup_df


def max_partition_rows(df: DataFrame) -> int:
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_salt_count_scales_with_key_size_and_hot_key_count_is_capped(
    spark, monkeypatch
):
    keys_df = spark.range(300).selectExpr("if(id < 100, -1, id div 10) AS key")
    assert find_skewed_keys(keys_df, "key", 5).count() == 21
    assert_same_rows(
        find_skewed_keys(keys_df.groupBy("key").count(), "key", 30, "count"), [(-1, 4)]
    )
    monkeypatch.setattr("tickloom.primitives.skew.MAX_HOT_KEYS", 15)
    assert_same_rows(find_skewed_keys(keys_df, "key", 5), [(-1, 5)])


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(no_broadcasts, how):
    fact_df, lookup_df = make_skewed_tables(no_broadcasts)
    salted_df = lookup_join(fact_df, lookup_df, "key", how, spread_by="id")
    unsalted_df = fact_df.join(lookup_df, "key", how)
    assert salted_df.columns == unsalted_df.columns
    assert sorted(salted_df.collect(), key=repr) == sorted(
        unsalted_df.collect(), key=repr
    )


@pytest.mark.parametrize("spread_by", ["id", None])
def test_salted_join_spreads_hot_key_across_partitions(no_broadcasts, spread_by):
    no_broadcasts.conf.set("spark.sql.adaptive.enabled", "false")
    no_broadcasts.conf.set("spark.sql.shuffle.partitions", "32")
    fact_df, lookup_df = make_skewed_tables(no_broadcasts)
    assert max_partition_rows(fact_df.join(lookup_df, "key")) >= 400
    assert (
        max_partition_rows(salted_join(fact_df, lookup_df, "key", spread_by=spread_by))
        <= 120
    )


def test_salting_is_deterministic_across_task_retries(no_broadcasts):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up loss of an executor")

    fact_df, lookup_df = make_skewed_tables(no_broadcasts)
    fact_df = fact_df.select("id", "key")
    failing_df = fact_df.mapInArrow(fail_first_attempt, fact_df.schema)
    salted_df = salted_join(
        failing_df,
        lookup_df,
        "key",
        spread_by="id",
        sizes=fact_df.groupBy("key").count(),
    )
    assert sorted(salted_df.collect()) == sorted(
        fact_df.join(lookup_df, "key").collect()
    )


def test_salted_join_handles_empty_inputs_and_rejects_unsafe_joins(no_broadcasts):
    fact_df, lookup_df = make_skewed_tables(no_broadcasts)
    assert salted_join(fact_df.limit(0), lookup_df, "key").isEmpty()
    assert salted_join(fact_df, lookup_df.limit(0), "key", "left").count() == 600
    with pytest.raises(ValueError, match="copies"):
        salted_join(fact_df, lookup_df, "key", "full")
    with pytest.raises(ValueError, match="same type"):
        salted_join(
            fact_df, lookup_df.withColumn("key", F.col("key").cast("int")), "key"
        )


def test_connected_components_handles_star_and_chain_without_broadcasts(no_broadcasts):
    edges = [(0, leaf) for leaf in range(1, 60)] + [
        (node, node + 1) for node in range(100, 120)
    ]
    labels_df = connected_components(
        no_broadcasts.createDataFrame(edges, "one BIGINT, other BIGINT")
    )
    components_df = labels_df.groupBy("component").agg(
        F.min("node"), F.max("node"), F.count("*")
    )
    assert_same_rows(components_df.drop("component"), [(0, 59, 60), (100, 120, 21)])
