"""Backfill silver from the raw messages in bronze."""

from collections.abc import Iterable, Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.operators import messages
from tickloom.primitives.joins import broadcast_if_small
from tickloom.schemas import MESSAGE_ID_COLUMNS, PARTITION_COLUMNS
from tickloom.sources.layers import Lake
from tickloom.sources.versioned import collect_partition_dates, build_date_filter
from tickloom.workspace import materialize


def replay_bronze(
    bronze_df: DataFrame,
    dates: Iterable[date] | None = None,
    extra_text_fields: Mapping[str, str] | None = None,
) -> DataFrame:
    """Parse valid ticks from bronze messages, optionally reading only the given broker dates."""
    filtered_df = (
        bronze_df if dates is None else bronze_df.where(build_date_filter(dates))
    )
    return messages.valid_ticks(messages.from_bronze(filtered_df), extra_text_fields)


def backfill_silver(
    lake: Lake, dates: Iterable[date], silver_fields: Mapping[str, str] | None = None
) -> None:
    """Append missing ticks from the given bronze dates to silver. Pass the same ``silver_fields`` as its stream.

    Ticks are matched by message ID, so the backfill is idempotent. A tick's event date can differ from its
    broker date, and only the silver partitions for the replayed ticks' dates are scanned.

    The silver stream must be stopped or already past these dates. On restart, it skips the backfilled rows.
    """
    ticks_df = replay_bronze(lake.bronze.read(), dates, silver_fields)
    replayed_df = materialize(
        messages.to_silver(ticks_df, replayed=True, more_columns=silver_fields or ())
    )
    existing_ids_df = _silver_ids_in_offset_range(
        lake.silver.read().where(
            build_date_filter(collect_partition_dates(replayed_df))
        ),
        replayed_df,
    )
    missing_df = replayed_df.join(
        broadcast_if_small(materialize(existing_ids_df)),
        MESSAGE_ID_COLUMNS,
        "left_anti",
    )
    lake.silver.append(missing_df.select(replayed_df.columns))


def _silver_ids_in_offset_range(
    silver_df: DataFrame, replayed_df: DataFrame
) -> DataFrame:
    """Return silver message IDs in the replayed offset ranges. Few match after an outage, which avoids a shuffle."""
    offset_ranges_df = replayed_df.groupBy(*PARTITION_COLUMNS).agg(
        F.min("offset_no").alias("lowest"), F.max("offset_no").alias("highest")
    )
    in_range_df = silver_df.join(
        broadcast_if_small(offset_ranges_df), PARTITION_COLUMNS
    ).where("offset_no BETWEEN lowest AND highest")
    return in_range_df.select(MESSAGE_ID_COLUMNS)
