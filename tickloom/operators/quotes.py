"""Route poll results to ticks or dead letters, and compute polling health metrics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom import schemas
from tickloom.defaults import HOUR, MAX_ATTEMPTS, ZERO_PRICE_ERROR, ZERO_PRICE_MESSAGE
from tickloom.functions.clock import micros_between, period_start
from tickloom.functions.columns import alias_columns, coalesce_zero, struct_of
from tickloom.operators.messages import encode_messages
from tickloom.primitives.sequences import Sequences

_POLL_ORDER = ["fetched_at", "poll_id"]


def is_failed_poll() -> Column:
    """Check for an error or a zero price, which vendors return when they have no quote.

    Null and negative prices are still published and left to silver validation.
    """
    return F.isnotnull("error_type") | F.col("c").eqNullSafe(0.0)


def normalize_quotes(polls: DataFrame, volume: Column | None = None) -> DataFrame:
    """Convert successful polls to the tick history schema. Quotes have no volume, so it defaults to 0."""
    tick_columns = {
        "tick_id": "poll_id",
        "ticker": "ticker",
        "event_time": "fetched_at",
        "price": "c",
        "day_high": "h",
        "day_low": "l",
        "day_open": "o",
        "volume": F.lit(0) if volume is None else volume,
        "feed": "feed",
        "received_at": "fetched_at",
    }
    return polls.where(~is_failed_poll()).select(alias_columns(tick_columns))


def shift_tick_ids(ticks: DataFrame, history: DataFrame) -> DataFrame:
    """Offset tick IDs to start after the maximum ID in the history, where rows sharing an ID are duplicates."""
    max_stored_id = history.select(coalesce_zero(F.max("tick_id"))).first()[0]
    min_new_id = ticks.select(coalesce_zero(F.min("tick_id"))).first()[0]
    return ticks.withColumn(
        "tick_id", F.col("tick_id") - min_new_id + max_stored_id + 1
    )


def with_last_good_poll(
    polls: DataFrame, fields: tuple[str, ...] = ("c", "h", "l", "o", "feed")
) -> DataFrame:
    """Add ``last_good``: the timestamp, ID and ``fields`` of the symbol's previous successful poll, or null."""
    good_poll = F.when(~is_failed_poll(), F.struct(*_POLL_ORDER, *fields))
    by_symbol = Sequences.by_sample(polls, ["ticker"], _POLL_ORDER)
    return by_symbol.running(exclusive=True, last_good=(F.max, good_poll)).table()


def latest_good_polls(polls: DataFrame) -> DataFrame:
    """Return the latest successful poll for each symbol."""
    latest_poll = F.max_by(
        F.struct(*schemas.column_names(schemas.POLL_SCHEMA)), F.struct(*_POLL_ORDER)
    )
    return (
        polls.where(~is_failed_poll())
        .groupBy("ticker")
        .agg(latest_poll.alias("newest"))
        .select("newest.*")
    )


def route_quotes(polls: DataFrame) -> DataFrame:
    """Label each poll as a tick or dead letter, and add the symbol's previously published quote and its age."""
    return with_last_good_poll(polls, fields=("c",)).select(
        "poll_id",
        "ticker",
        "fetched_at",
        F.when(is_failed_poll(), "dead_letter").otherwise("tick").alias("route"),
        F.col("last_good.poll_id").alias("last_poll_id"),
        F.col("last_good.c").alias("last_price"),
        micros_between("last_good.fetched_at", "fetched_at").alias("age_micros"),
    )


def failed_polls(polls: DataFrame, fixed_labels: bool = False) -> DataFrame:
    """Return failed polls with ``last_good`` and error details.

    With ``fixed_labels``, every failure is reported as a zero-price error with retries exhausted, which
    existing consumers of the dead-letter topic expect.
    """
    is_relabelled = F.lit(fixed_labels) | F.isnull("error_type")
    error_columns = {
        "error_type": F.when(is_relabelled, ZERO_PRICE_ERROR).otherwise(
            F.col("error_type")
        ),
        "error_message": F.when(is_relabelled, ZERO_PRICE_MESSAGE).otherwise(
            F.col("error_message")
        ),
        "retry_count": F.lit(MAX_ATTEMPTS) if fixed_labels else F.col("attempts"),
    }
    return with_last_good_poll(polls).where(is_failed_poll()).withColumns(error_columns)


def to_dead_letter_rows(failures: DataFrame) -> DataFrame:
    """Flatten the output of ``failed_polls`` into dead-letter records."""
    return failures.selectExpr(
        "poll_id",
        "ticker",
        "fetched_at AS failed_at",
        "error_type",
        "error_message",
        "retry_count",
        "last_good.c AS last_price",
        "last_good.h AS last_high",
        "last_good.l AS last_low",
        "last_good.o AS last_open",
        "last_good.fetched_at AS last_time",
    )


def encode_dead_letters(failures: DataFrame) -> DataFrame:
    """Serialize the output of ``failed_polls`` as dead-letter messages that embed the full last published tick."""
    last_tick = struct_of(
        ticker="ticker",
        price="last_good.c",
        high="last_good.h",
        low="last_good.l",
        open="last_good.o",
        volume=F.lit(0),
        timestamp="last_good.fetched_at",
        source="last_good.feed",
    )
    payload = struct_of(
        ticker="ticker",
        timestamp="fetched_at",
        error="error_type",
        error_message="error_message",
        retry_count="retry_count",
        source=F.concat("feed", F.lit("_producer")),
        last_known_price=F.when(F.isnotnull("last_good"), last_tick),
    )
    return encode_messages(
        failures, payload, sent_at="fetched_at", sequence_no="poll_id"
    )


def poll_health(polls: DataFrame) -> DataFrame:
    """Aggregate poll outcomes per vendor and hour. Backoff is 2 seconds before attempt 2 and 4 before attempt 3."""
    is_failed = is_failed_poll()
    attempts = F.col("attempts")
    hourly_stats = polls.groupBy(
        "feed", period_start("fetched_at", HOUR).alias("hour_start")
    ).agg(
        F.count("*").alias("poll_count"),
        F.count_if(~is_failed).alias("published_count"),
        F.count("error_type").alias("error_count"),
        F.count_if(is_failed & F.isnull("error_type")).alias("zero_price_count"),
        F.count_if(~is_failed & (attempts > 1)).alias("saved_by_retry"),
        F.sum(F.when(attempts >= 3, 2 + 4).when(attempts == 2, 2).otherwise(0)).alias(
            "backoff_seconds"
        ),
        F.count_distinct(F.when(is_failed, F.col("ticker"))).alias("failed_tickers"),
    )
    return hourly_stats.withColumn(
        "availability", F.col("published_count") / F.col("poll_count")
    )


def find_outages(polls: DataFrame) -> DataFrame:
    """Find runs of consecutive failed polls per symbol, with the published prices before and after each run.

    A run's failures and its recovery poll share the same previous successful poll, whose ID is the grouping key.
    """
    is_failed = F.col("failed")
    fetched_at = F.col("fetched_at")
    with_previous = Sequences.by_sample(
        polls.withColumn("failed", is_failed_poll()), ["ticker"], _POLL_ORDER
    ).running(
        exclusive=True,
        last_good=(F.max, F.when(~is_failed, F.struct(*_POLL_ORDER, "c"))),
        previous=(F.max, F.struct(*_POLL_ORDER, is_failed)),
    )
    runs = (
        with_previous.table()
        .where("failed OR previous.failed")
        .groupBy("ticker", F.col("last_good.poll_id").alias("follows_poll"))
    )
    aggregations = {
        "first_failure": F.min(fetched_at),
        "last_failure": F.max(F.when(is_failed, fetched_at)),
        "poll_count": F.count_if(is_failed),
        "error_count": F.count("error_type"),
        "price_before": F.max("last_good.c"),
        "price_after": F.max(F.when(~is_failed, F.col("c"))),
        "recovered_at": F.max(F.when(~is_failed, fetched_at)),
    }
    first_poll_id = F.min(F.struct(*_POLL_ORDER)).poll_id.alias("first_poll_id")
    return runs.agg(first_poll_id, *alias_columns(aggregations)).select(
        "first_poll_id", "ticker", *aggregations
    )
