"""Registry of named queries for the CLI."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from signtally.plans import (
    batches,
    commits,
    counting,
    ledger,
    logs,
    registrations,
    routing,
    skew,
    streams,
    traffic,
    windows,
)

_MODULES = (
    logs,
    registrations,
    windows,
    batches,
    counting,
    streams,
    ledger,
    commits,
    traffic,
    skew,
    routing,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
