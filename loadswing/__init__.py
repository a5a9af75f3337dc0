"""Load-cycle analytics for fleets of power plant units, on Apache Spark."""

import sys

from pyspark import cloudpickle

from loadswing.operators.detector import detect_cycles, graded_falls
from loadswing.operators.summaries import (
    count_cycles,
    observed_cycles,
    summarize_events,
)
from loadswing.session import build_session
from loadswing.settings import CycleRules, Series

__all__ = [
    "CycleRules",
    "Series",
    "build_session",
    "count_cycles",
    "detect_cycles",
    "graded_falls",
    "observed_cycles",
    "summarize_events",
]

# Pickle the package's Python functions by value so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
