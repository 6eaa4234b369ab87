"""Named queries. Each takes a SparkSession and a directory of input tables, and returns a DataFrame.

Queries that write tables build them from scratch under ``output_root`` and read the result back.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tickloom.plans import (
    analytics,
    ingestion,
    learning,
    live_lake,
    quality,
    quotes,
    readers,
    tables,
    topic,
)


def named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return every public function defined in the query packages, keyed by name."""
    return {
        name: function
        for module in (
            ingestion,
            live_lake,
            topic,
            quotes,
            readers,
            quality,
            tables,
            analytics,
            learning,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
