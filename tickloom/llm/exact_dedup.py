"""Exact deduplication with skew-safe aggregation, using only built-in Spark functions.

Duplicates are aggregated in three stages, each grouping on the digest *and* the full text:

1. within each input partition, by Spark's partial aggregation;
2. per salt, with hot digests spread over several salts;
3. across the per-salt results of each digest.

A digest with one salt is fully aggregated after the second stage, so a typical text is shuffled
once, and a text that makes up a third of the corpus is shuffled once per input partition.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.columns import struct_of
from tickloom.llm.columns import text_bytes, text_digest
from tickloom.primitives.skew import find_skewed_keys
from tickloom.workspace import materialize

ROWS_PER_SALT = 1000


def exact_duplicates(
    docs: DataFrame, rows_per_salt: int = ROWS_PER_SALT, digest: Column | None = None
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``digest`` for each row.

    ``keep_id`` is the largest id among rows with the same text. Texts are compared exactly and in full; null
    is treated as empty. The ``digest`` (SHA-256 by default) is only a shuffle key, so hash collisions never
    merge distinct texts. Repeated rows are each reported and counted, with the same result. Null ids rank
    lowest and are kept only if every id in the group is null. Other columns are ignored, and empty input
    produces empty output.
    """
    keyed = docs.select("doc_id", text_bytes().alias("content"), _digest_column(digest))
    digests = materialize(keyed.drop("content"))
    skewed_keys = find_skewed_keys(digests, "digest", rows_per_salt)
    groups = materialize(_duplicate_groups(keyed, skewed_keys))
    report = _salted_join(digests, groups.where("NOT collides"), skewed_keys)
    collisions = groups.where("collides").select("digest")
    if not collisions.isEmpty():
        report = report.unionByName(
            _assign_groups_by_text(keyed.join(collisions, "digest", "left_semi")),
            allowMissingColumns=True,
        )
    is_kept = F.col("doc_id").eqNullSafe(F.col("keep_id"))
    return report.select(
        "doc_id", "keep_id", "group_size", is_kept.alias("kept"), "digest"
    )


def drop_exact_duplicates(
    docs: DataFrame, rows_per_salt: int = ROWS_PER_SALT, digest: Column | None = None
) -> DataFrame:
    """Return exactly one row per distinct text: the one ``exact_duplicates`` keeps, with all columns unchanged.

    Ties between rows with the same text and id are broken deterministically by a hash of the other columns.
    """
    quoted_cols = {
        name: F.col("`" + name.replace("`", "``") + "`") for name in docs.columns
    }
    other_cols = F.struct(
        *(column for name, column in quoted_cols.items() if name != "text")
    )
    keyed = docs.select(
        text_bytes().alias("content"),
        _digest_column(digest),
        struct_of(
            doc_id="doc_id",
            has_text=F.isnotnull("text"),
            lot=F.xxhash64(F.to_json(other_cols)),
        ).alias("rank"),
        other_cols.alias("others"),
    )
    skewed_keys = find_skewed_keys(keyed.select("digest"), "digest", rows_per_salt)
    top_row_aggs = F.max("rank").alias("rank"), F.max_by("others", "rank").alias(
        "others"
    )
    # Aggregating ``salts`` prevents filter pushdown below the shuffle, so both branches reuse the same exchange.
    per_salt = _aggregate_by_salt(
        keyed, skewed_keys, *top_row_aggs, F.max("salts").alias("salts")
    )
    merged_skewed = (
        per_salt.where("salts IS NOT NULL")
        .groupBy("digest", "content")
        .agg(*top_row_aggs)
    )
    deduped = (
        per_salt.where("salts IS NULL")
        .select(merged_skewed.columns)
        .unionByName(merged_skewed)
    )
    text = F.when(F.col("rank.has_text"), F.col("content").cast("string"))
    return deduped.select(
        [
            (text if name == "text" else F.col("others")[name]).alias(name)
            for name in docs.columns
        ]
    )


def _digest_column(digest: Column | None) -> Column:
    return (text_digest() if digest is None else digest).alias("digest")


def _aggregate_by_salt(
    keyed: DataFrame, skewed_keys: DataFrame, *agg_exprs: Column
) -> DataFrame:
    """Run the first two stages. Duplicates in a partition share a salt, so they combine into one row map-side."""
    salted = keyed.join(skewed_keys, "digest", "left").withColumn(
        "salt", F.pmod(F.spark_partition_id(), "salts")
    )
    return salted.groupBy("digest", "salt", "content").agg(*agg_exprs)


def _duplicate_groups(keyed: DataFrame, skewed_keys: DataFrame) -> DataFrame:
    """Return one row per distinct text, with ``collides`` set if another text has the same digest."""
    per_salt = _aggregate_by_salt(
        keyed,
        skewed_keys,
        F.max("doc_id").alias("keep_id"),
        F.count("*").alias("group_size"),
    )
    # Unsalted texts are already fully aggregated, so a surrogate key can replace the text.
    surrogate_key = F.when(F.isnull("salt"), F.monotonically_increasing_id())
    return (
        per_salt.withColumns(
            {
                "stand_in": surrogate_key,
                "content": F.when(F.isnotnull("salt"), F.col("content")),
            }
        )
        .repartition("digest")
        .groupBy("digest", "stand_in", "content")
        .agg(F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))
        .withColumn("collides", F.count("*").over(Window.partitionBy("digest")) > 1)
        .drop("stand_in", "content")
    )


def _salted_join(
    digests: DataFrame, groups: DataFrame, skewed_keys: DataFrame
) -> DataFrame:
    """Join each row to its duplicate group, salting skewed digests and replicating their groups for each salt."""
    num_salts = F.coalesce("salts", F.lit(1))
    salted_rows = digests.join(skewed_keys, "digest", "left").withColumn(
        "salt", F.pmod(F.hash("doc_id"), num_salts)
    )
    replicated_groups = groups.join(skewed_keys, "digest", "left").withColumn(
        "salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_rows.drop("salts").join(
        replicated_groups.drop("salts"), ["digest", "salt"]
    )


def _assign_groups_by_text(keyed: DataFrame) -> DataFrame:
    """Join each row to its duplicate group on the full text, to resolve digest collisions."""
    groups = keyed.groupBy("content").agg(
        F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )
    return keyed.join(materialize(groups), "content").drop("content")
