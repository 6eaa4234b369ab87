"""Publish polled quotes to the tick topic and the dead-letter topic."""

from pyspark.sql import DataFrame

from tickloom.operators import quotes
from tickloom.operators.messages import encode_ticks
from tickloom.session import run_concurrently
from tickloom.sources.topics import Topic


def build_quote_messages(
    polls: DataFrame, fixed_labels: bool = True
) -> tuple[DataFrame, DataFrame]:
    """Return the tick messages and the dead-letter messages. Each poll appears in exactly one of the two."""
    dead_letters = quotes.encode_dead_letters(quotes.failed_polls(polls, fixed_labels))
    return encode_ticks(quotes.normalize_quotes(polls)), dead_letters


def publish_quotes(
    polls: DataFrame,
    tick_topic: Topic,
    dead_letter_topic: Topic,
    fixed_labels: bool = True,
) -> None:
    """Publish each poll to exactly one topic. Failed polls leave gaps in the ticks; prices are not forward-filled.

    With ``fixed_labels=False``, dead letters include the actual failure reason and attempt count. Use this
    for a bounded batch of polls, and ``QuotePublisher`` for a table that is still being appended to.
    """
    ticks, dead_letters = build_quote_messages(polls, fixed_labels)
    run_concurrently(
        polls.sparkSession,
        lambda: tick_topic.publish(ticks),
        lambda: dead_letter_topic.publish(dead_letters),
    )
