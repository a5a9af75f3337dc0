"""Label operating regimes with a hidden Markov model fitted by Baum-Welch (Rabiner, 1989).

Each reading has three features: level, drift and zigzag, all relative to its run's mean load.
Each regime has Gaussian emissions and tends to persist. Runs are packed into blocks of bounded
length, so every EM iteration is a parallel scan that returns only sufficient statistics. Blocks of
a long run exchange forward and backward messages, so block boundaries do not affect the result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadswing.models.messages import (
    TRANSFERS_SCHEMA,
    to_list_array,
    compute_block_messages,
    to_ndarray,
    with_uniform_messages,
)
from loadswing.operators.chunks import drop_overlap_rows
from loadswing.operators.intervals import partition_clean_readings
from loadswing.operators.running import RunningAggregate, with_running_aggregates
from loadswing.settings import RUN_KEYS
from loadswing.sources.files import materialize

# Initial emission means as (level, drift, zigzag). The ramps include start-up and shutdown.
INITIAL_MEANS = {
    "idle": (0.0, 0.0, 0.0),
    "ramp-up": (0.6, 2.0, 0.0),
    "low hold": (0.7, 0.0, 0.0),
    "high hold": (1.2, 0.0, 0.0),
    "hunting": (0.8, 0.0, 3.0),
    "ramp-down": (0.6, -2.0, 0.0),
}
BLOCK_ROWS = 512

# Spark limits a batch by its number of blocks, but memory use here is about 1 KB per reading.
_READINGS_PER_CALL = 2**16
_FEATURES = ("level", "drift", "zigzag")
# Changes above this fraction of the mean load are compressed so that jumps do not dominate ramps.
_CHANGE_SCALE = 0.02
# Variance floors prevent the regimes from fitting differences in meter noise.
_MIN_VARIANCES = (0.01, 0.3, 0.3)


class RegimeModel(NamedTuple):
    """HMM parameters: initial and transition probabilities, and emission means and variances."""

    first: np.ndarray
    transitions: np.ndarray
    means: np.ndarray
    variances: np.ndarray


class _Observations(NamedTuple):
    """A batch's features, block layout and per-regime emission densities divided by exp(`peak`)."""

    features: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    opens_run: np.ndarray
    density: np.ndarray
    peak: np.ndarray


def label_regimes(clean_readings: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Fit the model to the whole fleet and label each reading with its most likely `regime`."""
    blocks = materialize(_build_blocks(clean_readings, block_rows), "regime-blocks")
    max_blocks = blocks.agg(F.max("blocks")).first()[0] or 0
    model = fit_regimes(blocks, max_blocks)
    blocks_with_messages = _with_messages(blocks, model, max_blocks)
    schema = (
        blocks_with_messages.schema.toNullable().toDDL()
        + ", state array<bigint>, confidence array<double>"
    )
    decoded = blocks_with_messages.mapInArrow(partial(_decode, model), schema)
    readings = F.inline(
        F.arrays_zip("reading_id", "local_time", "mwsel", "state", "confidence")
    )
    regime = F.lit(list(INITIAL_MEANS))[F.col("state")].alias("regime")
    labelled = decoded.select(*RUN_KEYS, readings)
    return labelled.select(
        "reading_id", *RUN_KEYS, "local_time", "mwsel", regime, "confidence"
    )


def fit_regimes(
    blocks: DataFrame, max_blocks: int, tolerance: float = 0.005
) -> RegimeModel:
    """Run EM until the log-likelihood per reading improves by less than `tolerance`."""
    num_states = len(INITIAL_MEANS)
    means = np.array(list(INITIAL_MEANS.values()))
    variances = np.maximum(means**2 / 4, _MIN_VARIANCES)
    transitions = 0.8 * np.eye(num_states) + 0.2 / num_states
    model = RegimeModel(
        np.full(num_states, 1 / num_states), transitions, means, variances
    )
    log_likelihood = -np.inf
    while max_blocks:
        blocks_with_messages = _with_messages(blocks, model, max_blocks)
        blocks_with_messages = blocks_with_messages.select(
            "block", "entering", "leaving", *_FEATURES
        )
        partial_stats = blocks_with_messages.mapInArrow(
            partial(_e_step, model), "term bigint, amount double"
        )
        stats = np.array(
            [
                row[1]
                for row in sorted(partial_stats.groupBy("term").sum("amount").collect())
            ]
        )
        model = _m_step(model, stats[2:])
        prev_log_likelihood = log_likelihood
        log_likelihood = stats[0] / stats[1]
        if log_likelihood - prev_log_likelihood < tolerance:
            break
    return model


def _with_messages(blocks: DataFrame, model: RegimeModel, max_blocks: int) -> DataFrame:
    num_states = len(model.first)
    single_block_runs = with_uniform_messages(blocks.filter("blocks = 1"), num_states)
    if max_blocks <= 1:
        return single_block_runs
    multi_block_runs = blocks.filter("blocks > 1")
    features = multi_block_runs.select(*RUN_KEYS, "block", *_FEATURES)
    transfers = features.mapInArrow(
        partial(_compute_transfer_matrices, model), TRANSFERS_SCHEMA
    )
    messages = compute_block_messages(transfers, num_states, max_blocks)
    return single_block_runs.unionByName(
        multi_block_runs.join(messages, [*RUN_KEYS, "block"])
    )


def _build_blocks(clean_readings: DataFrame, block_rows: int) -> DataFrame:
    """Return one row per `block_rows` readings of a run, with an array per column and feature."""
    chunks, rows = partition_clean_readings(clean_readings, behind=1, ahead=1)
    load = F.col("mwsel")
    deltas = {
        "_into": load - F.lag(load).over(chunks.window()),
        "_out": F.lead(load).over(chunks.window()) - load,
    }
    rows = with_running_aggregates(
        drop_overlap_rows(rows.withColumns(deltas)),
        chunks,
        _place=RunningAggregate.count(),
        _size=RunningAggregate.count().overall(),
        _total=RunningAggregate.sum(F.abs(load)).overall(),
    )
    scale = F.greatest(F.col("_total") / F.col("_size"), F.lit(1.0))
    delta_in = F.coalesce("_into", "_out", F.lit(0.0))
    delta_out = F.coalesce("_out", "_into", F.lit(0.0))
    reversal_size = F.when(
        delta_in * delta_out < 0, F.least(F.abs(delta_in), F.abs(delta_out))
    ).otherwise(0.0)
    features = (
        load / scale,
        F.asinh((delta_in + delta_out) / 2 / scale / _CHANGE_SCALE),
        F.asinh(reversal_size / scale / _CHANGE_SCALE),
    )
    clipped_features = [
        F.greatest(F.least(feature, F.lit(10.0)), F.lit(-10.0)).alias(name)
        for name, feature in zip(_FEATURES, features)
    ]
    reading = F.struct("local_time", "reading_id", "mwsel", *clipped_features)
    block = F.floor((F.col("_place") - 1) / block_rows).alias("block")
    by_block = rows.groupBy(
        *RUN_KEYS, block, F.ceil(F.col("_size") / block_rows).alias("blocks")
    )
    packed = by_block.agg(F.sort_array(F.collect_list(reading)).alias("_rows"))
    columns = (
        f"_rows.{name}" for name in ("local_time", "reading_id", "mwsel", *_FEATURES)
    )
    return packed.select(*RUN_KEYS, "block", "blocks", *columns)


def _split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches at block boundaries into slices of up to about `_READINGS_PER_CALL` readings."""
    for batch in batches:
        lengths = batch[_FEATURES[0]].value_lengths().to_numpy()
        slice_ids = (np.cumsum(lengths) - lengths) // _READINGS_PER_CALL
        _, offsets, sizes = np.unique(slice_ids, return_index=True, return_counts=True)
        yield from map(batch.slice, offsets.tolist(), sizes.tolist())


def _compute_emissions(model: RegimeModel, batch: pa.RecordBatch) -> _Observations:
    features = np.column_stack([batch[name].flatten().to_numpy() for name in _FEATURES])
    lengths = batch[_FEATURES[0]].value_lengths().to_numpy()
    distances = (features[:, None, :] - model.means) ** 2 / model.variances
    log_density = -0.5 * (distances + np.log(2 * np.pi * model.variances)).sum(axis=2)
    log_scale = log_density.max(axis=1, keepdims=True)
    starts = np.cumsum(lengths) - lengths
    is_first_block = batch["block"].to_numpy() == 0
    return _Observations(
        features,
        starts,
        lengths,
        is_first_block,
        np.exp(log_density - log_scale),
        log_scale,
    )


def _compute_transfer_matrices(
    model: RegimeModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute P(readings, final state | preceding state) for each block, up to a scale factor."""
    for batch in _split_batches(batches):
        _, starts, lengths, is_first_block, density, _ = _compute_emissions(
            model, batch
        )
        entry_probs = np.where(
            is_first_block[:, None, None], model.first, model.transitions
        )
        transfers = entry_probs * density[starts, None]
        for step in range(1, lengths.max()):
            is_active = lengths > step
            updated = (transfers[is_active] @ model.transitions) * density[
                starts[is_active] + step, None
            ]
            transfers[is_active] = updated / updated.sum(axis=(1, 2), keepdims=True)
        yield batch.select([*RUN_KEYS, "block"]).append_column(
            "transfer", to_list_array(transfers)
        )


def _forward_backward(
    model: RegimeModel, batch: pa.RecordBatch
) -> tuple[_Observations, np.ndarray, np.ndarray, float]:
    """Run the forward-backward algorithm, vectorised over all blocks in a batch.

    Returns the observations, each reading's posterior state probabilities, the expected transition
    counts, and the log-likelihood.
    """
    _, starts, lengths, is_first_block, density, log_scale = observations = (
        _compute_emissions(model, batch)
    )
    rows_by_step = [starts[lengths > step] + step for step in range(lengths.max())]
    num_states = len(model.first)
    entering = to_ndarray(batch["entering"], num_states)
    leaving = to_ndarray(batch["leaving"], num_states)
    entering = entering / entering.sum(axis=1, keepdims=True)
    prior = np.where(is_first_block[:, None], model.first, entering @ model.transitions)

    forward = np.empty_like(density)
    norm = np.empty_like(log_scale)
    for step, rows in enumerate(rows_by_step):
        joint = density[rows] * (
            forward[rows - 1] @ model.transitions if step else prior
        )
        norm[rows] = joint.sum(axis=1, keepdims=True)
        forward[rows] = joint / norm[rows]

    backward = np.empty_like(density)
    transition_weights = 0
    last_rows = starts + lengths - 1
    backward[last_rows] = leaving / (forward[last_rows] * leaving).sum(
        axis=1, keepdims=True
    )
    for rows in rows_by_step[:0:-1]:
        evidence = density[rows] * backward[rows] / norm[rows]
        backward[rows - 1] = evidence @ model.transitions.T
        transition_weights += forward[rows - 1].T @ evidence
    boundaries = starts[~is_first_block]
    transition_weights += entering[~is_first_block].T @ (
        density[boundaries] * backward[boundaries] / norm[boundaries]
    )
    log_likelihood = float((np.log(norm) + log_scale).sum())
    return (
        observations,
        forward * backward,
        transition_weights * model.transitions,
        log_likelihood,
    )


def _e_step(
    model: RegimeModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the log-likelihood and reading count, followed by sufficient statistics for `_m_step`."""
    for batch in _split_batches(batches):
        observations, posteriors, transition_counts, log_likelihood = _forward_backward(
            model, batch
        )
        features = observations.features
        run_starts = observations.starts[observations.opens_run]
        powers = np.column_stack([np.ones(len(features)), features, features**2])
        per_state = np.column_stack(
            [
                posteriors[run_starts].sum(axis=0),
                transition_counts,
                posteriors.T @ powers,
            ]
        )
        stats = np.concatenate([[log_likelihood, len(features)], per_state.ravel()])
        yield pa.record_batch({"term": np.arange(len(stats)), "amount": stats})


def _m_step(model: RegimeModel, stats: np.ndarray) -> RegimeModel:
    """Re-estimate parameters. A pseudo-observation from `model` keeps unused regimes well defined."""
    num_states, num_features = model.means.shape
    split_indices = np.cumsum([1, num_states, 1, num_features])
    start_counts, transition_counts, weight, sums, sums_sq = np.split(
        stats.reshape(num_states, -1), split_indices, axis=1
    )
    means = (sums + model.means) / (weight + 1)
    variances = (sums_sq + model.variances + model.means**2) / (weight + 1) - means**2
    return RegimeModel(
        (start_counts[:, 0] + 1) / (start_counts.sum() + num_states),
        (transition_counts + 1) / (transition_counts + 1).sum(axis=1, keepdims=True),
        means,
        np.maximum(variances, _MIN_VARIANCES),
    )


def _decode(
    model: RegimeModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in _split_batches(batches):
        observations, posteriors, _, _ = _forward_backward(model, batch)
        offsets = np.append(observations.starts, len(posteriors)).astype(np.int32)
        predictions = {
            "state": posteriors.argmax(axis=1),
            "confidence": posteriors.max(axis=1).clip(max=1),
        }
        for name, values in predictions.items():
            batch = batch.append_column(name, pa.ListArray.from_arrays(offsets, values))
        yield batch
