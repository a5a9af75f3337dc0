"""Train a classifier with a time-based holdout and score all rows."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.ml import Estimator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadswing.functions.times import timestamp_literal
from loadswing.functions.values import finite_or_null
from loadswing.sources.files import materialize


def is_held_out(time_col: str, holdout_start: date) -> Column:
    """Return whether a row is in the holdout period and so excluded from training."""
    return F.col(time_col) >= timestamp_literal(str(holdout_start))


def with_probability(
    df: DataFrame,
    classifier: Estimator,
    features: Sequence[Column],
    target: Column,
    output_col: str,
) -> DataFrame:
    """Add the probability of `target` as `output_col`, training on labelled rows not `held_out`.

    If the training set does not contain both classes, no model is fitted and every probability is
    0.5. Null and non-finite features are imputed as 0.
    """
    imputed_features = [
        F.coalesce(finite_or_null(feature), F.lit(0.0)) for feature in features
    ]
    label = F.when(~F.col("held_out"), target.cast("double"))
    examples = materialize(
        df.withColumns({"features": F.array(*imputed_features), "label": label}),
        output_col,
    )
    examples = examples.withColumn("features", array_to_vector("features"))
    training_set = examples.filter(F.isnotnull("label")).select("features", "label")
    if training_set.select("label").distinct().count() < 2:
        return examples.withColumn(output_col, F.lit(0.5))
    scored = classifier.fit(training_set).transform(examples)
    return scored.withColumn(output_col, vector_to_array("probability")[1])
