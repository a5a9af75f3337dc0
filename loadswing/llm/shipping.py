"""Broadcast a tokenizer or model once per Python worker instead of sending it with every task."""

from __future__ import annotations

import pickle
from dataclasses import dataclass

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession


def broadcast_with_code(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a small object with its class definition, so workers don't need the package."""
    return spark.sparkContext.broadcast(_PickledByValue(cloudpickle.dumps(value)))


@dataclass(frozen=True)
class _PickledByValue:
    pickled: bytes

    def __reduce__(self) -> tuple:
        return pickle.loads, (self.pickled,)
