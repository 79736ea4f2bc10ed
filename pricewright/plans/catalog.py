"""Registry of all queries by name, used by the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from pricewright.plans import (
    cleaning,
    evaluation,
    features,
    fitting,
    ingestion,
    pricing,
    profiling,
    shaping,
    streams,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (
        pricing,
        ingestion,
        shaping,
        cleaning,
        features,
        profiling,
        fitting,
        evaluation,
        streams,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
}
