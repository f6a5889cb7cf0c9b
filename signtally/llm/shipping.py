"""Broadcast a fitted model or vocabulary to the executors."""

from __future__ import annotations

from collections.abc import Callable
from typing import TypeVar

from pyspark import cloudpickle
from pyspark.sql import SparkSession

Model = TypeVar("Model")


def broadcast_model(spark: SparkSession, model: Model) -> Callable[[], Model]:
    """Broadcast ``model`` and return a function that tasks call to load it.

    The model's size must not grow with the data. Its class is serialised with it, because a plain
    broadcast would require this library to be installed on the executors.
    """
    pickled = spark.sparkContext.broadcast(cloudpickle.dumps(model))
    return lambda: cloudpickle.loads(pickled.value)
