"""Sparse logistic regression over hashed text features, trained with FTRL-proximal.

See McMahan et al., "Ad Click Prediction: a View from the Trenches" (2013). Training is
sequential, so it runs in one task on a bounded sample. Scoring scales to any amount of text.
"""

from collections.abc import Callable, Collection, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, lit, make_valid_utf8, xxhash64

from wavetally.llm.documents import limit_arrow_batch_size
from wavetally.llm.words import find_run_starts, slices

FEATURE_BITS = 22
_INTERCEPT_INDEX = 1 << FEATURE_BITS
_QUANTIZATION_STEPS = 1000

# The intercept is trained as a feature with this value, so regularization barely affects it.
_INTERCEPT_VALUE = 4.0


@dataclass(frozen=True)
class Features:
    """Sparse text vectors in COO format, sorted by row (`owners`). Training needs values in [0, 1]."""

    owners: np.ndarray
    indices: np.ndarray
    values: np.ndarray

    @classmethod
    def counted(cls, rows: np.ndarray, indices: np.ndarray) -> "Features":
        """Count the occurrences of each feature index in each text."""
        keys = np.sort(rows << FEATURE_BITS | indices)
        starts = find_run_starts(keys)
        counts = np.diff(starts, append=len(keys))
        return cls(
            keys[starts] >> FEATURE_BITS, keys[starts] & (_INTERCEPT_INDEX - 1), counts
        )


Featurizer = Callable[[pa.Array], Features]
Example = tuple[np.ndarray, np.ndarray, float]


def hash_to_feature_index(hashes: np.ndarray, bits: int = FEATURE_BITS) -> np.ndarray:
    """Map 64-bit hashes to feature indices."""
    return (hashes >> np.uint64(64 - bits)).view(np.int64)


@dataclass(frozen=True)
class TrainingSettings:
    """Training hyperparameters and sample size limits.

    The per-coordinate learning rate is `alpha / (beta + sqrt(sum of squared gradients))`. The `l1`
    and `l2` penalties are per epoch. The sample holds at most `max_examples` texts, and stops early
    after the text that brings it to `max_features` non-zero features.
    """

    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 1.0
    l2: float = 0.0
    epochs: int = 8
    snapshots: int = 100
    max_examples: int = 20_000
    max_features: int = 40_000_000
    seed: int = 1


@dataclass(frozen=True)
class LinearScorer:
    """A trained model, stored as its non-zero weights and their feature indices."""

    featurize: Featurizer
    indices: np.ndarray
    weights: np.ndarray
    intercept: float

    def probability(self, spark: SparkSession, text: Column) -> Column:
        """Return the probability of label 1 for each full text. Null text is treated as empty."""
        limit_arrow_batch_size(spark)
        # The broadcast holds at most one weight per feature, regardless of corpus size.
        broadcast_weights = spark.sparkContext.broadcast((self.indices, self.weights))
        featurize = self.featurize
        intercept = self.intercept

        @arrow_udf("double")
        def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            dense_weights = np.zeros(_INTERCEPT_INDEX, dtype=np.float32)
            dense_weights.put(*broadcast_weights.value)
            for texts in batches:
                margins = np.full(len(texts), intercept)
                for chunk in slices(texts):
                    features = featurize(texts[chunk])
                    terms = dense_weights[features.indices] * features.values
                    margins[chunk] += np.bincount(
                        features.owners, terms, chunk.stop - chunk.start
                    )
                yield pa.array(_sigmoid(margins))

        return score(make_valid_utf8(text))


def fit_scorer(
    sample: DataFrame, featurize: Featurizer, settings: TrainingSettings
) -> LinearScorer:
    """Train a scorer on a bounded sample of `doc_id`, `text` and a `label` between 0 and 1.

    The training order is deterministic: it depends only on the examples' content and the seed.
    """
    limit_arrow_batch_size(sample.sparkSession)
    sort_key = xxhash64(lit(settings.seed), "text", "doc_id")
    ordered = sample.repartition(1).sortWithinPartitions(sort_key, "label")
    examples = ordered.select("text", col("label").cast("double"))
    fit = partial(_fit_partition, featurize, settings)
    model = examples.mapInArrow(fit, "coordinate bigint, weight double").toArrow()
    indices, weights = (column.to_numpy() for column in model.columns)
    is_feature = indices != _INTERCEPT_INDEX
    intercept = _INTERCEPT_VALUE * float(weights[~is_feature].sum())
    return LinearScorer(featurize, indices[is_feature], weights[is_feature], intercept)


def fit_weights(
    examples: Collection[Example], settings: TrainingSettings
) -> np.ndarray:
    """Run FTRL-proximal over `(indices, values, label)` and return the dense weight vector.

    A single misprediction shifts the weights of all common words at once. The result is therefore
    the mean of evenly spaced snapshots from the last epoch rather than the final weights.
    """
    l1 = settings.l1 * settings.epochs
    l2 = settings.l2 * settings.epochs
    z, grad_norms, avg_weights = (np.zeros(_INTERCEPT_INDEX + 1) for _ in range(3))
    snapshot_steps = range(
        len(examples), 0, -max(len(examples) // settings.snapshots, 1)
    )

    def compute_weights(z_i: np.ndarray, norm: np.ndarray) -> np.ndarray:
        return (z_i.clip(-l1, l1) - z_i) / (
            (settings.beta + norm) / settings.alpha + l2
        )

    for epochs_left in reversed(range(settings.epochs)):
        for step, (indices, values, label) in enumerate(examples, 1):
            z_i, norm = z[indices], grad_norms[indices]
            weights = compute_weights(z_i, norm)
            gradient = (_sigmoid((weights * values).sum()) - label) * values
            new_norm = np.sqrt(norm * norm + gradient * gradient)
            z[indices] = z_i + gradient - (new_norm - norm) / settings.alpha * weights
            grad_norms[indices] = new_norm
            if not epochs_left and step in snapshot_steps:
                active = np.flatnonzero((z < -l1) | (z > l1))
                avg_weights[active] += compute_weights(
                    z[active], grad_norms[active]
                ) / len(snapshot_steps)
    return avg_weights


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


class _PackedSample:
    """Examples packed as one uint32 per feature: index in the low bits, quantized value above."""

    def __init__(self, settings: TrainingSettings):
        self._training = settings
        self._labels = []
        self._ends = [0]
        self._cells = np.empty(
            settings.max_features + _INTERCEPT_INDEX, dtype=np.uint32
        )

    def add(self, features: Features, labels: list[float]) -> None:
        """Append a chunk of examples, dropping the rest once a sample limit is reached."""
        quantized = np.rint(features.values * _QUANTIZATION_STEPS).astype(np.int64)
        packed = quantized << FEATURE_BITS | features.indices
        limits = self._training
        split_points = np.searchsorted(features.owners, np.arange(1, len(labels)))
        for example, label in zip(np.split(packed, split_points), labels):
            start = self._ends[-1]
            if len(self) < limits.max_examples and start < limits.max_features:
                self._cells[start : start + len(example)] = example
                self._ends.append(start + len(example))
                self._labels.append(label)

    def __len__(self) -> int:
        return len(self._labels)

    def __iter__(self) -> Iterator[Example]:
        for (start, end), label in zip(pairwise(self._ends), self._labels):
            quantized, indices = np.divmod(self._cells[start:end], _INTERCEPT_INDEX)
            values = np.append(quantized / _QUANTIZATION_STEPS, _INTERCEPT_VALUE)
            yield np.append(indices, _INTERCEPT_INDEX), values, label


def _fit_partition(
    featurize: Featurizer, settings: TrainingSettings, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    sample = _PackedSample(settings)
    for batch in batches:
        for chunk in slices(batch["text"]):
            sample.add(
                featurize(batch["text"][chunk]), batch["label"][chunk].to_pylist()
            )
    weights = fit_weights(sample, settings)
    nonzero = np.flatnonzero(weights)
    yield pa.record_batch({"coordinate": nonzero, "weight": weights[nonzero]})
