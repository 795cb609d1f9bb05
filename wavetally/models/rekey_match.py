"""Record linkage between missing and new payers, trained on clerical review decisions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, length, levenshtein, struct

from wavetally.functions.text import clean_text
from wavetally.functions.values import filled
from wavetally.models.training import LogisticModel, train_logistic, with_probability
from wavetally.operators.joins import join_lookup
from wavetally.vocabulary import REFERENCE_COLUMNS

_TEXT_COLUMNS = (*REFERENCE_COLUMNS, "tariff")
_EXACT_MATCH_COLUMNS = ("wave_id", "fee", "active_from")
FEATURES = (
    *(f"same_{name}" for name in (*_TEXT_COLUMNS, *_EXACT_MATCH_COLUMNS)),
    "name_likeness",
    "near_name",
)

# Allows for a typo or two; unrelated names rarely reach this similarity.
_NAME_SIMILARITY_THRESHOLD = 0.8
_REGULARISATION = 0.03


def add_pair_features(
    pairs: DataFrame, old_export: DataFrame, new_export: DataFrame
) -> DataFrame:
    """Add similarity features to each (`old_platce_id`, `new_platce_id`) pair.

    Blank values never match, so a payer missing from its export is treated as dissimilar.
    The pairs may be reviews or candidates from `rekeyed_payer_candidates`.
    """
    joined = pairs
    for side, export in (("old", old_export), ("new", new_export)):
        joined = join_lookup(
            joined,
            _get_payer_attributes(export, pairs, side),
            [f"{side}_platce_id"],
            "left",
        )
    match_flags = (
        col(f"old.{name}") == col(f"new.{name}")
        for name in (*_TEXT_COLUMNS, *_EXACT_MATCH_COLUMNS)
    )
    max_length = greatest(length("old.payer_name"), length("new.payer_name"))
    similarity = F.round(
        1 - levenshtein("old.payer_name", "new.payer_name") / max_length, 1
    )
    feature_exprs = (*match_flags, similarity, similarity >= _NAME_SIMILARITY_THRESHOLD)
    return joined.withColumns(dict(zip(FEATURES, feature_exprs, strict=True))).drop(
        "old", "new"
    )


def train(review_features: DataFrame, model_path: str) -> LogisticModel:
    """Train and save a model on the reviews that have a decision."""
    labelled = review_features.filter(filled("same_payer")).withColumn(
        "label", col("same_payer")
    )
    return train_logistic(labelled, FEATURES, _REGULARISATION, model_path)


def score(model: LogisticModel, pair_features: DataFrame) -> DataFrame:
    """Return the pairs with their match probability as `score`."""
    return with_probability(model, pair_features, FEATURES, "score").drop(*FEATURES)


def _get_payer_attributes(export: DataFrame, pairs: DataFrame, side: str) -> DataFrame:
    """Return one export row for each payer referenced on the given side of the pairs."""
    join_key = f"{side}_platce_id"
    renamed = export.withColumnRenamed("platce_id", join_key)
    cleaned_columns = (
        clean_text(col(name)).alias(name) for name in ("payer_name", *_TEXT_COLUMNS)
    )
    return (
        join_lookup(renamed, pairs.select(join_key).distinct(), [join_key], "semi")
        .groupBy(join_key)
        .agg(F.max(struct(*cleaned_columns, *_EXACT_MATCH_COLUMNS)).alias(side))
    )
