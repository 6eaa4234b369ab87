"""SparkSession setup, and temporary settings scoped to the start of a write or streaming query.

No result depends on the session's time zone or ANSI mode, so any session can be passed in.
"""

import threading
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

PARQUET_SETTINGS = {
    # Spark's default, INT96, has no usable statistics, which prevents timestamp filters from skipping row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # A task reads at least one row group. Ticks compress so well that a default-sized row group holds millions.
    "parquet.block.row.count.limit": "131072",
}

# Without this, Spark keeps a completed job's shuffle files until its plan is garbage-collected.
SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# Store streaming state on executor disks instead of the heap. Must be set before a query's first run.
DISK_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_setting_ref_counts: Counter[tuple[str, str]] = Counter()
_setting_ref_counts_lock = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the UTC time zone. If ``master`` is omitted, ``spark-submit`` determines it."""
    builder = SparkSession.builder.appName("tickloom")
    if master:
        builder = builder.master(master)
    base_settings = {
        "spark.sql.session.timeZone": "UTC",
        # Payloads are expensive to parse, so even one megabyte justifies its own input split.
        "spark.sql.files.openCostInBytes": "512k",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.ui.enabled": "false",
    }
    return builder.config(map={**base_settings, **(settings or {})}).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode, with executors inside the driver process."""
    return spark.sparkContext.master.partition("[")[0] == "local"


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply settings the user has not set. Intended for those with no reader or writer option.

    Settings are reference-counted across threads sharing the session, and unset when their last context exits.
    """
    session_id = spark._jsparkSession.sessionUUID()
    with _setting_ref_counts_lock:
        acquired_keys = [
            key
            for key in settings
            if _setting_ref_counts[session_id, key] or spark.conf.get(key, None) is None
        ]
        for key in acquired_keys:
            if not _setting_ref_counts[session_id, key]:
                spark.conf.set(key, settings[key])
            _setting_ref_counts[session_id, key] += 1
    try:
        yield
    finally:
        with _setting_ref_counts_lock:
            for key in acquired_keys:
                _setting_ref_counts[session_id, key] -= 1
                if not _setting_ref_counts[session_id, key]:
                    del _setting_ref_counts[session_id, key]
                    spark.conf.unset(key)


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Result]) -> list[Result]:
    """Run independent jobs concurrently to make use of otherwise idle cores.

    Waits for all jobs to finish before returning or raising.
    """
    with ThreadPoolExecutor(len(jobs)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]
