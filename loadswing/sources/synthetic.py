"""Synthetic ramp readings for testing jobs and sizing clusters before real data is available."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadswing.functions.times import interval_literal, timestamp_literal
from loadswing.operators.setpoints import with_floored_sum
from loadswing.settings import RUN_KEYS, Series

# Number of readings per ramp. Each reading changes the load by 0.5 to 2 MW.
RAMP_READINGS = 15
MIN_STEP_WATTS = 500_000
MAX_STEP_WATTS = 2_000_000

_READINGS_PER_ROW = 10_000


def generate_readings(
    units: DataFrame,
    num_runs: int = 2,
    num_samples: int = 120,
    seed: int = 42,
    start: str = "2024-01-01",
) -> DataFrame:
    """Generate `num_runs` runs per `unit`, each with `num_samples` readings one minute apart.

    Each run starts from 0, alternately ramps up and down in random steps, and is floored at 0. Steps
    are hashed from the seed, run key and minute, so the output is deterministic on any cluster.
    """
    if num_runs < 1 or num_samples < 1:
        raise ValueError("runs and samples must be at least 1")
    chunk_start = F.col("_first")
    minute = F.col("_minute")
    chunk_end = F.least(chunk_start + _READINGS_PER_ROW, F.lit(num_samples)) - 1
    run_numbers = F.sequence(F.lit(1), F.lit(num_runs).cast("long"))
    chunk_starts = F.sequence(
        F.lit(0), F.lit(num_samples - 1), F.lit(_READINGS_PER_ROW)
    )
    time_grid = (
        units.select("unit", F.explode(run_numbers).alias("run_number"))
        .withColumn("_first", F.explode(chunk_starts))
        .repartition(
            units.sparkSession.sparkContext.defaultParallelism, *RUN_KEYS, "_first"
        )
        .withColumn("_minute", F.explode(F.sequence(chunk_start, chunk_end)))
    )
    digest = F.md5(F.concat_ws(":", F.lit(seed), *RUN_KEYS, minute))
    hash_value = F.conv(F.substring(digest, 1, 12), 16, 10).cast("long")
    watts = MIN_STEP_WATTS + hash_value % (MAX_STEP_WATTS - MIN_STEP_WATTS)
    is_rising = minute % (2 * RAMP_READINGS) < RAMP_READINGS
    steps = time_grid.select(
        *RUN_KEYS, "_minute", F.when(is_rising, watts).otherwise(-watts).alias("_step")
    )
    return with_floored_sum(
        steps, Series(time="_minute", value="_step"), "_watts"
    ).select(
        (
            timestamp_literal(start) + interval_literal(timedelta(minutes=1)) * minute
        ).alias("local_time"),
        *RUN_KEYS,
        (F.round("_watts", -4) / 1e6).alias("mwsel"),
    )
