"""Builders for small test inputs. All symbols, vendors, prices and texts are synthetic."""

import json
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tickloom import schemas
from tickloom.defaults import TICK_TOPIC
from tickloom.operators.candles import clean_ticks, build_minute_bars
from tickloom.sources.tables import SCHEMAS, table_path

START = datetime(2024, 1, 2, 9, 30)

_ARROW_TYPES = {
    "STRING": pa.string(),
    "BINARY": pa.binary(),
    "BOOLEAN": pa.bool_(),
    "INT": pa.int32(),
    "BIGINT": pa.int64(),
    "DOUBLE": pa.float64(),
    "DATE": pa.date32(),
    "TIMESTAMP": pa.timestamp("us", UTC),
}


def at(seconds: float = 0, minutes: float = 0, days: int = 0) -> datetime:
    """Return the UTC timestamp at the given offset from ``START``."""
    return START + timedelta(days=days, minutes=minutes, seconds=seconds)


def arrow_table(schema: str, rows: list[tuple | dict]) -> pa.Table:
    """Build an Arrow table from tuples in schema order or from dicts. Missing columns are null."""
    arrow_schema = pa.schema(
        [
            (name, _ARROW_TYPES[sql_type])
            for name, sql_type in map(str.split, schema.split(","))
        ]
    )
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(spark: SparkSession, schema: str, rows: list[tuple | dict]) -> DataFrame:
    return spark.createDataFrame(arrow_table(schema, rows))


def land_file(directory: Path | str, schema: str, rows: list[tuple | dict]) -> None:
    """Atomically add a Parquet file to a directory, so a streaming reader never sees a partial write."""
    directory = Path(directory)
    directory.mkdir(parents=True, exist_ok=True)
    temp_path = directory / ".writing"
    pq.write_table(arrow_table(schema, rows), temp_path)
    temp_path.rename(directory / f"{len(list(directory.iterdir())):04}.parquet")


def write_tables(data_dir: Path, **tables: list[tuple | dict]) -> str:
    """Write all input tables to ``data_dir`` and return its path. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            arrow_table(schema, tables.get(name, [])), table_path(str(data_dir), name)
        )
    return str(data_dir)


def make_tick_json(
    ticker="AAA", time: datetime | str | None = START, price=10.0, volume=1, **fields
) -> str:
    timestamp = time.isoformat() if isinstance(time, datetime) else time
    base_fields = {
        "ticker": ticker,
        "price": price,
        "high": 11.0,
        "low": 9.0,
        "open": 10.0,
        "volume": volume,
    }
    return json.dumps(
        {**base_fields, "timestamp": timestamp, "source": "vendor", **fields}
    )


def make_dead_letter_json(
    ticker="AAA",
    time: datetime | None = START,
    error="ZeroPrice",
    last_tick: str | None = None,
) -> str:
    return json.dumps(
        {
            "ticker": ticker,
            "timestamp": time and time.isoformat(),
            "error": error,
            "error_message": "made-up failure",
            "retry_count": 3,
            "source": "vendor_producer",
            "last_known_price": last_tick and json.loads(last_tick),
        }
    )


def make_message(
    offset: int,
    payload: str | bytes | None,
    time=START,
    key="AAA",
    partition=0,
    topic=TICK_TOPIC,
) -> tuple:
    key_bytes, value_bytes = (
        part.encode() if isinstance(part, str) else part for part in (key, payload)
    )
    return topic, partition, offset, key_bytes, value_bytes, time


def make_messages_df(spark: SparkSession, *payloads: str | bytes | None) -> DataFrame:
    return make_df(
        spark,
        schemas.ENVELOPE_SCHEMA,
        [make_message(offset, payload) for offset, payload in enumerate(payloads)],
    )


def make_poll(
    poll_id: int,
    price: float | None,
    time: datetime | None = None,
    ticker="AAA",
    error=None,
    attempts=1,
) -> dict:
    return {
        "poll_id": poll_id,
        "ticker": ticker,
        "fetched_at": time or at(poll_id),
        "feed": "vendor",
        **{"c": price, "h": price and price + 1, "l": price and price - 1, "o": price},
        "error_type": error,
        "error_message": error and "made-up failure",
        "attempts": attempts,
    }


def make_stored_tick(
    tick_id: int, time: datetime | None, price=10.0, volume=1, ticker="AAA", **overrides
) -> dict:
    defaults = {
        "day_high": 11.0,
        "day_low": 9.0,
        "day_open": 10.0,
        "feed": "vendor",
        "received_at": time or START,
    }
    base_fields = {
        "tick_id": tick_id,
        "ticker": ticker,
        "event_time": time,
        "price": price,
        "volume": volume,
    }
    return {**base_fields, **defaults, **overrides}


def make_bars_df(spark: SparkSession, ticks: list[dict]) -> DataFrame:
    return build_minute_bars(
        clean_ticks(make_df(spark, schemas.TICK_HISTORY_SCHEMA, ticks))
    )
