"""Broadcast models and other bounded-size objects to Spark tasks."""

from collections.abc import Callable
from typing import TypeVar

from pyspark import cloudpickle
from pyspark.sql import SparkSession

Shared = TypeVar("Shared")


def broadcast_worker_singleton(
    spark: SparkSession, factory: Callable[[], Shared]
) -> Callable[[], Shared]:
    """Broadcast ``factory`` and return a getter that calls it once per Python worker and caches the result.

    Unlike a plain broadcast value, the object may be an instance of a class that the executors cannot import.
    """
    broadcast = spark.sparkContext.broadcast({"build": cloudpickle.dumps(factory)})

    def get_instance() -> Shared:
        # A worker keeps its copy of a broadcast between tasks, so the instance can be cached in it.
        if "built" not in broadcast.value:
            broadcast.value["built"] = cloudpickle.loads(broadcast.value["build"])()
        return broadcast.value["built"]

    return get_instance
