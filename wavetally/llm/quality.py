"""A weakly supervised text quality classifier that needs no manual labels.

Overlapping heuristic labelling functions vote on every document. Expectation-maximisation estimates
their reliability from their agreement (Dawid and Skene, 1979). The resulting soft labels train a
linear scorer over hashed words and word shapes, which also covers texts where all functions abstain.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    col,
    exp,
    get,
    lit,
    when,
    zip_with,
)

from wavetally.llm.documents import deterministic_rand, limit_arrow_batch_size
from wavetally.llm.ftrl import (
    Features,
    LinearScorer,
    TrainingSettings,
    hash_to_feature_index,
    fit_scorer,
)
from wavetally.llm.word_shapes import ShapedWords
from wavetally.llm.words import combine_hashes, mix64, slices

JUNK, GOOD, ABSTAIN = range(3)
THRESHOLD = 0.5
DEFAULT_TRAINING_SETTINGS = TrainingSettings(l1=0.02, epochs=4)

MAX_ITERATIONS = 200
TOLERANCE = 1e-8

_PSEUDO_COUNT = 0.5


@dataclass(frozen=True)
class LabellingFunction:
    """A rule that votes using one of `word_shapes.METRICS` and abstains between its thresholds."""

    measure: str
    good_up_to: float
    junk_from: float


LABELLING_FUNCTIONS = (
    LabellingFunction("with_symbols", 0.05, 0.25),
    LabellingFunction("without_letters", 0.1, 0.3),
    LabellingFunction("shouted", 0.1, 0.5),
    LabellingFunction("overpunctuated", 0.05, 0.3),
    LabellingFunction("irregular", 0.2, 0.4),
    LabellingFunction("stuttered", 0.08, 0.25),
    LabellingFunction("in_repeated_pairs", 0.3, 0.6),
    LabellingFunction("commonest_again", 0.15, 0.3),
)


@dataclass(frozen=True)
class LabelModel:
    """Class priors (`shares`) and vote likelihoods indexed by [labeller, vote, class]."""

    shares: np.ndarray
    vote_chances: np.ndarray

    @classmethod
    def fit(cls, votes: np.ndarray, counts: np.ndarray) -> "LabelModel":
        """Fit the model to distinct vote patterns and their document counts."""
        one_hot_votes = np.eye(3)[votes]
        # Each rule detects only some kinds of junk, so two junk votes suffice for the initial label.
        p_good = 1 - np.minimum((votes == JUNK).sum(axis=1) / 2, 1)
        for _ in range(MAX_ITERATIONS):
            expected_counts = counts[:, None] * np.column_stack([1 - p_good, p_good])
            class_counts = expected_counts.sum(axis=0) + _PSEUDO_COUNT
            vote_counts = (
                np.einsum("plv,pc->lvc", one_hot_votes, expected_counts) + _PSEUDO_COUNT
            )
            model = cls(
                class_counts / class_counts.sum(),
                vote_counts / vote_counts.sum(axis=1, keepdims=True),
            )
            prev_p_good = p_good
            p_good = model.chance_of_good(votes)
            if np.allclose(prev_p_good, p_good, rtol=0, atol=TOLERANCE):
                break
        return model

    def chance_of_good(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of `GOOD` for each row of votes."""
        joint = self.shares * self.vote_chances[np.arange(votes.shape[1]), votes].prod(
            axis=1
        )
        return joint[:, GOOD] / joint.sum(axis=1)

    def posterior(self, votes: Column) -> Column:
        """Return the posterior probability of `GOOD` for an array column of votes."""
        log_likelihood_ratios = np.log(
            self.vote_chances[..., GOOD] / self.vote_chances[..., JUNK]
        )
        prior_log_odds = lit(float(np.log(self.shares[GOOD] / self.shares[JUNK])))
        terms = zip_with(
            lit(log_likelihood_ratios.tolist()),
            votes,
            lambda ratios, vote: get(ratios, vote),
        )
        return 1 / (
            1 + exp(-aggregate(terms, prior_log_odds, lambda acc, term: acc + term))
        )

    def accuracies(self) -> np.ndarray:
        """Return each labeller's estimated accuracy, excluding abstentions."""
        joint = self.vote_chances[:, :ABSTAIN] * self.shares
        return (joint[:, JUNK, JUNK] + joint[:, GOOD, GOOD]) / joint.sum(axis=(1, 2))


@dataclass(frozen=True)
class QualityModel:
    """The labelling functions, their fitted label model, and the scorer trained on its labels."""

    labellers: Sequence[LabellingFunction]
    label_model: LabelModel
    scorer: LinearScorer


def apply_labelling_functions(
    text: Column, labellers: Sequence[LabellingFunction] = LABELLING_FUNCTIONS
) -> Column:
    """Return an array of each labeller's vote on the full text. All abstain if it has no words."""

    def iter_votes(texts: pa.Array) -> Iterator[np.ndarray]:
        metrics = ShapedWords.of(texts).measures()
        for labeller in labellers:
            metric = metrics[labeller.measure]
            conditions = [metric >= labeller.junk_from, metric <= labeller.good_up_to]
            yield np.select(conditions, [JUNK, GOOD], ABSTAIN)

    @arrow_udf("array<int>")
    def compute_votes(texts: pa.Array) -> pa.Array:
        vote_matrix = np.zeros((len(texts), len(labellers)), dtype=np.int32)
        for chunk in slices(texts):
            vote_matrix[chunk] = np.column_stack(list(iter_votes(texts[chunk])))
        return pa.array(vote_matrix.tolist(), pa.list_(pa.int32()))

    return compute_votes(text)


def word_and_shape_shares(texts: pa.Array) -> Features:
    """Return the square root of the relative frequency of each word, word shape and shape bigram."""
    words = ShapedWords.of(texts)
    shapes = mix64(words.shapes())
    shape_bigrams = combine_hashes(
        shapes, np.where(words.is_first, 0, np.roll(shapes, 1))
    )
    hashes = np.concatenate([words.hashes, shapes, shape_bigrams])
    features = Features.counted(np.tile(words.owners, 3), hash_to_feature_index(hashes))
    return replace(
        features, values=np.sqrt(features.values / words.counts[features.owners])
    )


def fit_quality(
    docs: DataFrame,
    labellers: Sequence[LabellingFunction] = LABELLING_FUNCTIONS,
    settings: TrainingSettings = DEFAULT_TRAINING_SETTINGS,
) -> QualityModel:
    """Fit the label model on all documents and the scorer on about `settings.max_examples` of them.

    Only one count per vote pattern is collected to the driver. Rows are not deduplicated.
    """
    limit_arrow_batch_size(docs.sparkSession)
    votes = apply_labelling_functions(col("text"), labellers)
    pattern_counts = sorted(
        docs.select(votes.alias("votes")).groupBy("votes").count().collect()
    )
    counts = np.array([count for _, count in pattern_counts])
    patterns = np.array([pattern for pattern, _ in pattern_counts], dtype=int).reshape(
        -1, len(labellers)
    )
    label_model = LabelModel.fit(patterns, counts)
    is_sampled = (
        deterministic_rand(settings.seed, "doc_id", "text") * int(counts.sum())
        < settings.max_examples
    )
    sample = docs.filter(is_sampled).select(
        "doc_id", "text", label_model.posterior(votes).alias("label")
    )
    return QualityModel(
        labellers, label_model, fit_scorer(sample, word_and_shape_shares, settings)
    )


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add the label model's `weak_label`, the scorer's `score`, and `keep` (`score >= threshold`).

    Both numbers are probabilities that the full text is good. Null or blank text scores 0.
    """
    text = col("text")
    probability = model.scorer.probability(docs.sparkSession, text)
    score = when(text.rlike(r"\S"), probability).otherwise(0)
    weak_label = model.label_model.posterior(
        apply_labelling_functions(text, model.labellers)
    )
    scored = docs.withColumns({"weak_label": weak_label, "score": score})
    return scored.withColumn("keep", col("score") >= threshold)
