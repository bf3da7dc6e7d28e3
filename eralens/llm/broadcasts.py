"""Broadcast models to executors that do not have this package installed."""

from collections.abc import Callable

from pyspark.sql import SparkSession


def broadcast_fields[Model](spark: SparkSession, model: Model) -> Callable[[], Model]:
    """Broadcast a dataclass of plain values and return a function that rebuilds it in a task.

    Broadcasting the instance would require the worker to import its class. Instead, only the
    fields are broadcast, and the class is serialized with the task closure.
    """
    model_cls, fields = type(model), spark.sparkContext.broadcast(vars(model))
    return lambda: model_cls(**fields.value)
