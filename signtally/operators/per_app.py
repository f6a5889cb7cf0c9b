"""Wide-format counts with one column per app, such as ``n_pc``, instead of one row per app.

The apps are a small fixed set. Aggregating in wide format produces a third as many groups and keeps
strings out of the grouping keys; the result is unpivoted to one row per app only at the end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signtally.settings import APPS


def columns(*measures: str) -> list[str]:
    """Return the per-app column names for each measure."""
    return [f"{measure}_{app.lower()}" for measure in measures for app in APPS]


def schema(*measures: str) -> str:
    """Return the DDL schema string for the measures' per-app columns."""
    return ", ".join(f"{name} bigint" for name in columns(*measures))


def app_conditions(measure: str) -> dict[str, Column]:
    """Map each of the measure's per-app columns to a condition matching its ``app_name``."""
    return {name: F.col("app_name") == app for name, app in zip(columns(measure), APPS)}


def counts(measure: str, condition: Column | bool = True) -> list[Column]:
    """Return aggregates that count rows matching ``condition`` into the measure's per-app columns."""
    return [
        F.count_if(matches_app & condition).alias(name)
        for name, matches_app in app_conditions(measure).items()
    ]


def sum_aggregates(*measures: str) -> list[Column]:
    """Return aggregates that sum each of the measures' per-app columns."""
    return [F.sum(name).alias(name) for name in columns(*measures)]


def unpivot_apps(wide: DataFrame, *measures: str) -> DataFrame:
    """Unpivot to one row per ``app_name`` with a column per measure, dropping all-zero rows."""
    app_rows = zip(map(F.lit, APPS), *map(columns, measures))
    stacked = F.stack(F.lit(len(APPS)), *(value for row in app_rows for value in row))
    unpivoted = wide.select("*", stacked.alias("app_name", *measures)).drop(
        *columns(*measures)
    )
    return unpivoted.filter(F.greatest(F.lit(0), *measures) > 0)
