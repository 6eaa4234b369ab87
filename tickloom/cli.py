"""Run the tick pipeline, its upkeep jobs and its named queries."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom import defaults, schemas
from tickloom.folders import write_parquet
from tickloom.jobs import storage
from tickloom.jobs.audit import audit_delivery
from tickloom.jobs.backfill import backfill_silver
from tickloom.jobs.catalog import register_layer
from tickloom.jobs.corrected_gold import CorrectedGold
from tickloom.jobs.daily_mart import DailyMart
from tickloom.jobs.migration import migrate
from tickloom.jobs.quality import evaluate_alarm
from tickloom.jobs.reader_group import ConsumerGroup
from tickloom.jobs.retention import LogArchive
from tickloom.plans import named_queries
from tickloom.session import build_session
from tickloom.sources.layers import Lake
from tickloom.sources.tables import create_empty_df, stream_files
from tickloom.sources.topics import STARTING_OFFSETS, open_topic
from tickloom.streaming.medallion import LAYERS, QUALITY_LAYERS, Medallion
from tickloom.streaming.progress import ProgressLog
from tickloom.streaming.routing import QuotePublisher

Command = Callable[[SparkSession, argparse.Namespace], DataFrame | None]

_TOPIC_HELP = "a folder of message files, or kafka://HOST:PORT/TOPIC"


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, function in named_queries().items():
            print(f"{name}: {_docstring_summary(function)}")
        return
    spark = SparkSession.getActiveSession() or build_session(
        options.master, dict(options.conf)
    )
    result = options.run(spark, options)
    if result is None:
        return
    if options.save:
        write_parquet(result, options.save, mode="errorifexists")
    else:
        result.show(options.rows, truncate=60)


def _ingest(spark: SparkSession, options: argparse.Namespace) -> None:
    """Stream a topic into the bronze, silver and gold layers. A restart resumes where it stopped."""
    lake = Lake(spark, options.lake, options.format)
    Medallion(
        open_topic(spark, options.topic, batch_size=options.batch_size),
        lake,
        _thresholds(spark, options),
        starting=options.starting,
        interval=options.interval,
        layers=options.layers,
        delay_seconds=options.delay_seconds,
        validated_gold=options.validated_gold,
        chained=options.chained,
        progress=ProgressLog(lake) if options.record_progress else None,
        silver_fields=dict(options.silver_field),
        gold_columns={
            name: F.expr(expression) for name, expression in options.gold_column
        },
        skip_stored=not options.caught_up,
    ).run()


def _lag(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Show how far each layer is behind the topic in each partition, whether or not it is running."""
    return (
        _build_medallion_job(spark, options).lag().orderBy(F.desc("backlog_messages"))
    )


def _migrate(spark: SparkSession, options: argparse.Namespace) -> None:
    """Copy a stopped lake's layers and checkpoints to another root. Run it again if it is cut off."""
    migrate(_build_medallion_job(spark, options), options.new_root)


def _build_medallion_job(spark: SparkSession, options: argparse.Namespace) -> Medallion:
    topic = open_topic(spark, options.topic)
    lake = Lake(spark, options.lake)
    return Medallion(topic, lake, layers=options.layers, chained=options.chained)


def _publish(spark: SparkSession, options: argparse.Namespace) -> None:
    """Publish new polls as ticks, and failed ones as dead letters. The lake remembers what has been published."""
    publisher = QuotePublisher(
        Lake(spark, options.lake),
        open_topic(spark, options.topic),
        open_topic(spark, options.dead_letter_topic, defaults.DEAD_LETTER_TOPIC),
        fixed_labels=not options.real_causes,
    )
    polls = stream_files(spark, options.polls, schemas.POLL_SCHEMA, options.batch_size)
    publisher.start(polls, options.interval).awaitTermination()


def _consume(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Decode the messages that a reader group has not read yet, and commit its new positions."""
    group = ConsumerGroup(Lake(spark, options.lake), options.group)
    return group.resume(
        open_topic(spark, options.topic).read(),
        _read(spark, options.offsets, schemas.CONSUMER_OFFSET_SCHEMA),
    )


def _alarm(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Store the alarm state of every period of a log, and show the periods in alarm, newest first."""
    lake = Lake(spark, options.lake)
    if options.log:
        states = evaluate_alarm(
            _read(spark, options.log, schemas.LOG_LINE_SCHEMA), lake
        )
    else:
        states = evaluate_alarm(
            lake.quality_log.read(), lake, lake.bronze.read().select("kafka_timestamp")
        )
    return states.where("alarm_state = 'ALARM'").orderBy(
        "period_start", ascending=False
    )


def _archive(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Add a log's new lines to the lake's archive, and purge the lines that are past their retention."""
    archive = LogArchive(Lake(spark, options.lake))
    archive.store(_read(spark, options.log, schemas.LOG_LINE_SCHEMA))
    report = archive.purge(options.days * defaults.DAY)
    for folder in archive.table.superseded():
        print(f"No longer part of the archive, and safe to delete: {folder}")
    return report.orderBy("log_date")


def _audit(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Count the messages of a topic that the layers lack or hold twice."""
    return audit_delivery(
        open_topic(spark, options.topic).read(), Lake(spark, options.lake)
    )


def _backfill(spark: SparkSession, options: argparse.Namespace) -> None:
    """Replay dates of bronze into silver, adding only the ticks that silver lacks."""
    backfill_silver(
        Lake(spark, options.lake), options.dates, dict(options.silver_field)
    )


def _correct(spark: SparkSession, options: argparse.Namespace) -> None:
    """Merge the topic's new messages, however late, into the corrected gold table."""
    table = CorrectedGold(Lake(spark, options.lake), _thresholds(spark, options))
    topic = open_topic(spark, options.topic, batch_size=options.batch_size)
    table.start(topic.subscribe(), options.interval).awaitTermination()


def _mart(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load newly received ticks into the daily table per symbol."""
    mart = DailyMart(Lake(spark, options.lake), _thresholds(spark, options))
    history = stream_files(
        spark, options.history, schemas.TICK_HISTORY_SCHEMA, options.batch_size
    )
    mart.start(history, options.interval).awaitTermination()


def _stats(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Show the rows, partitions, files and bytes of each layer."""
    lake = Lake(spark, options.lake)
    return storage.layer_stats({name: getattr(lake, name) for name in LAYERS})


def _history(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """List the writes that added rows to a layer, newest first."""
    return storage.layer_history(
        getattr(Lake(spark, options.lake), options.layer)
    ).orderBy(F.desc("version_no"))


def _compact(spark: SparkSession, options: argparse.Namespace) -> None:
    """Rewrite a layer's small files as a few large, sorted ones, which its readers use from then on."""
    layer = getattr(Lake(spark, options.lake), options.layer)
    storage.compact(layer, storage.COMPACTION_ORDER[options.layer], options.file_bytes)


def _export(spark: SparkSession, options: argparse.Namespace) -> None:
    """Copy a layer into a new, plain Parquet folder for other tools."""
    storage.export_parquet(
        getattr(Lake(spark, options.lake), options.layer), options.target
    )


def _register(spark: SparkSession, options: argparse.Namespace) -> None:
    """Register the layers in the session's catalog as the tables bronze, silver and gold."""
    for name in LAYERS:
        register_layer(getattr(Lake(spark, options.lake), name), name)


def _sql(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run a statement on bronze, silver and gold, as they are now or as they stood at an earlier time."""
    for name in LAYERS:
        layer = getattr(Lake(spark, options.lake), name)
        (
            layer.as_of_time(options.as_of) if options.as_of else layer.read_evolved()
        ).createOrReplaceTempView(name)
    return spark.sql(options.statement)


def _query(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run a named query on a folder of input tables."""
    query = named_queries()[options.name]
    if options.output_root is None:
        return query(spark, options.data_dir)
    if "output_root" not in inspect.signature(query).parameters:
        raise SystemExit(
            f"{options.name} writes no tables of its own; use --save to keep its result."
        )
    return query(spark, options.data_dir, options.output_root)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tickloom", description=__doc__)
    parser.add_argument(
        "--master", help="where Spark runs; leave it out under spark-submit"
    )
    _add_key_value_option(parser, "--conf", "KEY=VALUE")
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="List the named queries.")

    def command(
        run: Command, *shared: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        name = run.__name__.removeprefix("_")
        summary = _docstring_summary(run)
        added = commands.add_parser(
            name, help=summary, description=summary, parents=shared
        )
        added.set_defaults(run=run)
        return added

    lake, topic, pace, limits, layer, layout, result = (
        argparse.ArgumentParser(add_help=False) for _ in range(7)
    )
    lake.add_argument(
        "--lake", required=True, help="the root folder of the tables and checkpoints"
    )
    topic.add_argument("--topic", required=True, help=_TOPIC_HELP)
    pace.add_argument(
        "--interval",
        help='such as "30 seconds"; without it the job ends when it has caught up',
    )
    pace.add_argument(
        "--batch-size",
        type=int,
        help="the most files, or Kafka offsets, that a micro-batch takes",
    )
    limits.add_argument(
        "--limits", help="a Parquet table of ticker and volume_threshold"
    )
    layer.add_argument("layer", choices=LAYERS)
    layout.add_argument(
        "--layers", nargs="+", choices=LAYERS + QUALITY_LAYERS, default=LAYERS
    )
    layout.add_argument(
        "--chained", action="store_true", help="stream each layer from the one before"
    )
    result.add_argument("--rows", type=int, default=20, help="how many rows to show")
    result.add_argument(
        "--save",
        help="write the whole result to this new Parquet folder instead of showing it",
    )

    ingest = command(_ingest, topic, lake, layout, pace, limits)
    ingest.add_argument(
        "--starting",
        choices=STARTING_OFFSETS,
        default="latest",
        help="used at the first start",
    )
    ingest.add_argument(
        "--delay-seconds",
        type=int,
        default=defaults.WATERMARK_SECONDS,
        help="wait for late ticks",
    )
    ingest.add_argument(
        "--validated-gold",
        action="store_true",
        help="leave rejected ticks out of the bars",
    )
    ingest.add_argument(
        "--caught-up",
        action="store_true",
        help="no longer look out for rows stored by other writers",
    )
    ingest.add_argument(
        "--record-progress",
        action="store_true",
        help="keep a table of all micro-batches",
    )
    _add_key_value_option(ingest, "--silver-field", "COLUMN=PAYLOAD_FIELD")
    _add_key_value_option(ingest, "--gold-column", "COLUMN=EXPRESSION")
    ingest.add_argument("--format", choices=("parquet", "delta"), default="parquet")

    publish = command(_publish, topic, lake, pace)
    publish.add_argument("polls", help="a Parquet table of poll outcomes")
    publish.add_argument("--dead-letter-topic", required=True, help=_TOPIC_HELP)
    publish.add_argument(
        "--real-causes",
        action="store_true",
        help="label dead letters with their own error",
    )

    consume = command(_consume, topic, lake, result)
    consume.add_argument("--group", required=True)
    consume.add_argument(
        "--offsets",
        help="a Parquet table of position snapshots for the first run to start from",
    )

    backfill = command(_backfill, lake)
    backfill.add_argument("dates", nargs="+", type=date.fromisoformat)
    _add_key_value_option(backfill, "--silver-field", "COLUMN=PAYLOAD_FIELD")

    archive = command(_archive, lake, result)
    archive.add_argument("log", help="a Parquet table of log lines")
    archive.add_argument(
        "--days", type=int, default=defaults.LOG_RETENTION_SECONDS // defaults.DAY
    )

    command(_lag, topic, lake, layout, result)
    command(_migrate, topic, lake, layout).add_argument(
        "new_root", help="an empty folder, or an unfinished copy"
    )
    command(_audit, topic, lake, result)
    command(_alarm, lake, result).add_argument(
        "--log", help="a Parquet table of log lines; by default the lake's own"
    )
    command(_correct, topic, lake, limits, pace)
    command(_mart, lake, limits, pace).add_argument(
        "history", help="a Parquet table of stored ticks"
    )
    command(_stats, lake, result)
    command(_history, lake, layer, result)
    command(_compact, lake, layer).add_argument(
        "--file-bytes", type=int, default=defaults.TARGET_FILE_BYTES
    )
    command(_export, lake, layer).add_argument(
        "target", help="a folder that does not exist yet"
    )
    command(_register, lake)

    sql = command(_sql, lake, result)
    sql.add_argument("statement")
    sql.add_argument(
        "--as-of",
        type=datetime.fromisoformat,
        help="a UTC time, such as one that history lists",
    )

    query = command(_query, result)
    query.add_argument(
        "name", choices=named_queries(), metavar="name", help="see the list command"
    )
    query.add_argument(
        "data_dir", help="the folder that holds the input tables as <table>.parquet"
    )
    query.add_argument(
        "--output-root",
        help="an empty folder in which to keep the tables that the query builds",
    )
    return parser


def _add_key_value_option(
    parser: argparse.ArgumentParser, option: str, metavar: str
) -> None:
    parser.add_argument(
        option,
        action="append",
        default=[],
        type=_setting,
        metavar=metavar,
        help="may be repeated",
    )


def _setting(text: str) -> tuple[str, str]:
    key, equals, value = text.partition("=")
    if not equals:
        raise argparse.ArgumentTypeError(f"{text!r} is not KEY=VALUE")
    return key, value


def _docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _read(spark: SparkSession, path: str | None, schema: str) -> DataFrame:
    return (
        spark.read.schema(schema).parquet(path)
        if path
        else create_empty_df(spark, schema)
    )


def _thresholds(
    spark: SparkSession, options: argparse.Namespace
) -> DataFrame | dict[str, int]:
    return (
        _read(spark, options.limits, schemas.VOLUME_THRESHOLD_SCHEMA)
        if options.limits
        else defaults.VOLUME_LIMITS
    )
