"""A toxicity classifier: sparse logistic regression over hashed word n-grams and skip-grams.

Features encode presence rather than frequency, so a toxic phrase has the same weight regardless of
document length and is not diluted by surrounding non-toxic text.
"""

import math
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_if

from wavetally.llm.documents import deterministic_rand, sample_bottom_k
from wavetally.llm.ftrl import (
    FEATURE_BITS,
    Features,
    LinearScorer,
    TrainingSettings,
    hash_to_feature_index,
    fit_scorer,
)
from wavetally.llm.words import Words, combine_hashes
from wavetally.workspace import materialize

THRESHOLD = 0.3
DEFAULT_TRAINING_SETTINGS = TrainingSettings(alpha=2.0, l1=2.0)

MAX_SKIPPED_WORDS = 2

# Unigrams use the lower half of the feature space and word pairs the upper. Pairs have a smaller
# value, so regularisation selects a pair only when its unigrams alone do not explain the label.
_PAIR_FEATURE_OFFSET = 1 << (FEATURE_BITS - 1)
_PAIR_FEATURE_VALUE = 0.5


def word_grams(texts: pa.Array) -> Features:
    """Extract each text's distinct unigrams, bigrams and skip-grams as hashed features."""
    words = Words.normalised(texts)
    hashes = words.hashes()
    text_indices = words.owners()
    row_indices = [text_indices]
    feature_indices = [hash_to_feature_index(hashes, FEATURE_BITS - 1)]
    for distance in range(1, MAX_SKIPPED_WORDS + 2):
        same_text = text_indices[distance:] == text_indices[:-distance]
        pair_hashes = combine_hashes(
            hashes[:-distance] + np.uint64(distance > 1), hashes[distance:]
        )[same_text]
        row_indices.append(text_indices[distance:][same_text])
        feature_indices.append(
            _PAIR_FEATURE_OFFSET + hash_to_feature_index(pair_hashes, FEATURE_BITS - 1)
        )
    features = Features.counted(
        np.concatenate(row_indices), np.concatenate(feature_indices)
    )
    return replace(
        features,
        values=np.where(
            features.indices < _PAIR_FEATURE_OFFSET, 1.0, _PAIR_FEATURE_VALUE
        ),
    )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    settings: TrainingSettings = DEFAULT_TRAINING_SETTINGS,
) -> LinearScorer:
    """Train on the documents labelled 0 or 1 in `labels` (`doc_id`, `toxic`).

    Each class is randomly downsampled to at most half of `settings.max_examples`, and the intercept
    is corrected for the sampling rates. Null labels, null ids and labels with no matching document
    are ignored. Duplicate ids resolve to the maximum label and the lexicographically greatest text.
    With no labels, the model predicts every text as non-toxic.
    """
    grouped_labels = labels.filter(col("toxic").isNotNull()).groupBy("doc_id")
    doc_labels = grouped_labels.agg(F.max(col("toxic").cast("int")).alias("label"))
    valid_labels = materialize(
        doc_labels.join(docs.select("doc_id"), "doc_id", "semi"), "labels"
    )
    class_counts = valid_labels.agg(
        *(count_if(col("label") == label) for label in (0, 1))
    ).first()
    if not any(class_counts):
        return LinearScorer(
            word_grams, np.zeros(0, dtype=np.int64), np.zeros(0), -math.inf
        )

    max_per_class = settings.max_examples // 2
    sort_key = deterministic_rand(settings.seed, "doc_id")
    negatives, positives = (
        sample_bottom_k(
            valid_labels.filter(col("label") == label), count, max_per_class, sort_key
        )
        for label, count in enumerate(class_counts)
    )
    sampled_docs = docs.select("doc_id", "text").join(
        broadcast(negatives.union(positives)), "doc_id"
    )
    examples = sampled_docs.groupBy("doc_id", "label").agg(F.max("text").alias("text"))
    model = fit_scorer(examples, word_grams, settings)
    negative_rate, positive_rate = (
        max_per_class / max(count, max_per_class) for count in class_counts
    )
    return replace(
        model, intercept=model.intercept + math.log(negative_rate / positive_rate)
    )


def score_toxicity(
    docs: DataFrame, model: LinearScorer, threshold: float = THRESHOLD
) -> DataFrame:
    """Add `score`, the toxicity probability, and `predicted`, which is 1 if `score >= threshold`.

    The score depends only on the text, which is not truncated. Every row is scored, including
    duplicates. Null or empty text scores the same as text with only out-of-vocabulary words.
    """
    scored = docs.withColumn("score", model.probability(docs.sparkSession, col("text")))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, model: LinearScorer, threshold: float = THRESHOLD
) -> DataFrame:
    """Filter out rows that `score_toxicity` predicts as toxic, leaving the rest unchanged."""
    return docs.filter(model.probability(docs.sparkSession, col("text")) < threshold)
