"""Distinguish meter faults from real load dips, using the engineers' verdicts as labels."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadswing.models.scoring import is_held_out, with_probability
from loadswing.operators.chunks import drop_overlap_rows
from loadswing.operators.intervals import partition_clean_readings
from loadswing.settings import STANDARD_RULES

_CONTEXT_ROWS = 4


def score_dips(
    clean_readings: DataFrame, reviews: DataFrame, holdout_start: date
) -> DataFrame:
    """Compute `sensor_score`, the meter fault probability, for each sudden load drop of over 50%.

    The random forest's features are the loads around the dip relative to the preceding load. After
    a meter fault, readings tend to return to their previous level, while a real dip recovers slowly
    or repeats.
    """
    chunks, chunked_df = partition_clean_readings(
        clean_readings, behind=_CONTEXT_ROWS, ahead=_CONTEXT_ROWS
    )
    load_cols = {
        offset: f"_load_{offset + _CONTEXT_ROWS}"
        for offset in range(-_CONTEXT_ROWS, _CONTEXT_ROWS + 1)
    }
    context_df = chunked_df.withColumns(
        {
            name: F.lead("mwsel", offset).over(chunks.window())
            for offset, name in load_cols.items()
        }
    )
    prev_load = F.col(load_cols[-1])
    dips = drop_overlap_rows(context_df).filter(
        (prev_load > STANDARD_RULES.min_peak) & (F.col("mwsel") < prev_load / 2)
    )
    latest_verdicts = (
        reviews.filter(F.col("verdict").isin("real", "sensor"))
        .groupBy("reading_id")
        .agg(F.max_by("verdict", "review_id").alias("verdict"))
    )
    labelled_df = dips.join(latest_verdicts, "reading_id", "left")
    labelled_df = labelled_df.withColumn(
        "held_out", is_held_out("local_time", holdout_start)
    )

    load_ratios = {
        offset: F.try_divide(name, prev_load) for offset, name in load_cols.items()
    }
    recovery_diffs = [F.abs(load_ratios[offset] - 1) for offset in (1, 2, 3)]
    repeat_diffs = [F.abs(load_ratios[offset] - load_ratios[0]) for offset in (-2, 2)]
    features = [
        *(ratio for offset, ratio in load_ratios.items() if offset != -1),
        *recovery_diffs,
        F.least(*recovery_diffs),
        *repeat_diffs,
        F.least(*repeat_diffs),
        F.abs(load_ratios[1] - load_ratios[0]),
    ]
    # Disable bootstrapping so the model does not depend on how the rows are partitioned.
    classifier = RandomForestClassifier(
        numTrees=40, maxDepth=6, minInstancesPerNode=3, bootstrap=False, seed=1
    )
    is_fault = F.col("verdict") == "sensor"
    scored_df = with_probability(
        labelled_df, classifier, features, is_fault, "sensor_score"
    )
    return scored_df.select("reading_id", "verdict", "held_out", "sensor_score")
