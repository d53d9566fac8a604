"""Registry of all plans, keyed by function name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from logrove.plans import (
    detection,
    diagnosis,
    evaluation,
    features,
    ingest,
    models,
    panels,
    search,
    storage,
    streams,
)

PLANS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (
        ingest,
        storage,
        search,
        panels,
        diagnosis,
        features,
        models,
        detection,
        evaluation,
        streams,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
