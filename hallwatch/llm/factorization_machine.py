"""A factorization machine (Rendle, 2010) for binary classification, trained by parameter averaging across shards."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hallwatch.llm.arrays import (
    lengths_to_offsets,
    to_list_array,
    flatten_lists,
    ranges,
)

_ROWS_PER_SHARD = 4096
_BATCH_SIZE = 64


class Features(NamedTuple):
    """A sparse matrix of flattened feature indices and values, with entry counts per row. Rows must not be empty."""

    numbers: np.ndarray
    values: np.ndarray
    counts: np.ndarray

    def take(self, row_indices: np.ndarray) -> "Features":
        positions = ranges(
            lengths_to_offsets(self.counts)[row_indices], self.counts[row_indices]
        )
        return Features(
            self.numbers[positions], self.values[positions], self.counts[row_indices]
        )

    @staticmethod
    def side_by_side(parts: Sequence["Features"]) -> "Features":
        """Concatenate each row's features across ``parts``, which must all describe the same rows."""
        counts = sum(part.counts for part in parts)
        write_offsets = lengths_to_offsets(counts)[:-1]
        indices = np.empty(counts.sum(), np.int32)
        values = np.empty(counts.sum(), np.float32)
        for part in parts:
            positions = ranges(write_offsets, part.counts)
            indices[positions], values[positions] = part.numbers, part.values
            write_offsets = write_offsets + part.counts
        return Features(indices, values, counts)


class TrainingSettings(NamedTuple):
    """Training hyperparameters.

    In each round, every shard runs ``steps`` AdaGrad steps from the global model, and the results are averaged.
    """

    rank: int = 4
    rounds: int = 3
    steps: int = 100
    rate: float = 0.1
    decay: float = 0.003


class FactorizationMachine(NamedTuple):
    """A binary classifier. Row 0 of ``parameters`` holds the linear weights, and the other rows the latent factors."""

    parameters: np.ndarray

    def probabilities(self, features: Features) -> np.ndarray:
        """Return the probability of class 1 for each row."""
        return self._forward(features)[0]

    def gradient(self, features: Features, labels: np.ndarray) -> np.ndarray:
        """Compute the gradient of the mean log loss."""
        probabilities, terms, sums = self._forward(features)
        grads = sums.repeat(features.counts, axis=1) - terms
        grads[0] = 1
        grads *= ((probabilities - labels) / len(labels)).repeat(
            features.counts
        ) * features.values
        return np.stack(
            [
                np.bincount(features.numbers, grad, self.parameters.shape[1])
                for grad in grads
            ]
        )

    def _forward(self, features: Features) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run the forward pass, computing pairwise interactions as ``(sum(terms)**2 - sum(terms**2)) / 2``."""
        starts = lengths_to_offsets(features.counts)[:-1]
        terms = self.parameters.take(features.numbers, axis=1) * features.values
        sums = np.add.reduceat(terms, starts, axis=1)
        interactions = (
            np.square(sums[1:]).sum(axis=0)
            - np.add.reduceat(np.square(terms[1:]).sum(axis=0), starts)
        ) / 2
        return (1 + np.tanh((sums[0] + interactions) / 2)) / 2, terms, sums


def fit_factorization_machine(
    examples: DataFrame, num_features: int, settings: TrainingSettings, seed: int
) -> FactorizationMachine:
    """Fit a model to ``examples`` (id, label, numbers, values). If there are none, the model always predicts 0.5.

    Examples are sharded and sorted by id, so the model does not depend on partitioning or task retries. Each round
    collects one model per shard to the driver, so the number of examples must be bounded.
    """
    num_shards = -(-examples.count() // _ROWS_PER_SHARD)
    parameters = np.zeros((1 + settings.rank, num_features))
    if not num_shards:
        return FactorizationMachine(parameters)
    parameters[1:] = np.random.default_rng(seed).normal(0, 0.02, parameters[1:].shape)
    sharded = examples.withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(num_shards)))
    for round_index in range(settings.rounds):
        parameters = _train_round(
            sharded,
            parameters,
            settings._replace(rate=settings.rate / (1 + round_index)),
            seed + round_index,
        )
    return FactorizationMachine(parameters)


def _train_round(
    sharded: DataFrame,
    initial_parameters: np.ndarray,
    settings: TrainingSettings,
    seed: int,
) -> np.ndarray:
    def train_shard(key, shard):
        shard = shard.sort_by("id")
        (indices, counts), labels = (
            flatten_lists(shard["numbers"]),
            shard["label"].to_numpy(),
        )
        features = Features(indices, flatten_lists(shard["values"])[0], counts)
        rng = np.random.default_rng([seed, key[0].as_py()])
        parameters = initial_parameters.copy()
        squared_gradient_sum = np.full_like(initial_parameters, 1e-4)
        for batch in np.resize(
            rng.permutation(len(labels)), (settings.steps, _BATCH_SIZE)
        ):
            gradient = FactorizationMachine(parameters).gradient(
                features.take(batch), labels[batch]
            )
            gradient += settings.decay * parameters
            squared_gradient_sum += np.square(gradient)
            parameters -= settings.rate * gradient / np.sqrt(squared_gradient_sum)
        return pa.table(
            {
                "shard": [key[0]],
                "parameters": to_list_array(
                    parameters.ravel(), np.array([initial_parameters.size])
                ),
            }
        )

    models = (
        sharded.groupBy("shard")
        .applyInArrow(train_shard, "shard bigint, parameters array<double>")
        .toArrow()
    )
    return (
        flatten_lists(models.sort_by("shard")["parameters"])[0]
        .reshape(-1, *initial_parameters.shape)
        .mean(axis=0)
    )
