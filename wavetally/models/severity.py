"""Predict the source system's severity grade from a service row's other attributes.

Uses a decision tree because the grade depends on thresholds and attribute interactions.
"""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import FeatureHasher, IndexToString, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, expr, lit, log1p, signum

from wavetally.functions.text import clean_text
from wavetally.functions.values import filled
from wavetally.models.training import build_weighted_examples
from wavetally.vocabulary import REFERENCE_COLUMNS

_CATEGORICAL_COLUMNS = ("service_state", "status_reason", "service_type")
FEATURES = (
    *_CATEGORICAL_COLUMNS,
    "fee_step",
    "has_fee",
    "further_services",
    "incomplete",
)

# Fees are bucketed on a log scale, with each bucket about 1% wide.
_FEE_BUCKETS_PER_LOG_UNIT = 100
_NUM_HASH_FEATURES = 512


def train(
    services: DataFrame, model_path: str, max_depth: int = 9
) -> PipelineModel | None:
    """Train and save a model on the distinct labelled rows. Return None if there are none."""
    labelled = _extract_features(services.filter(filled("zavaznost")))
    examples = build_weighted_examples(
        labelled.withColumn("label", expr("string(zavaznost)")), FEATURES
    )
    if examples.isEmpty():
        return None
    label_indexer = StringIndexer(
        inputCol="label",
        outputCol="grade_no",
        stringOrderType="alphabetAsc",
        handleInvalid="keep",
    ).fit(examples)
    tree = DecisionTreeClassifier(
        labelCol="grade_no", weightCol="weight", maxDepth=max_depth, maxBins=128, seed=0
    )
    label_decoder = IndexToString(
        inputCol="prediction", outputCol="grade", labels=label_indexer.labels
    )
    # Feature hashing needs no vocabulary, so null and unseen values can be scored.
    hasher = FeatureHasher(
        inputCols=list(FEATURES), outputCol="features", numFeatures=_NUM_HASH_FEATURES
    )
    model = Pipeline(stages=[hasher, tree, label_decoder]).fit(
        label_indexer.transform(examples)
    )
    model.save(model_path)
    return model


def predict(model: PipelineModel | None, services: DataFrame) -> DataFrame:
    """Return each distinct row's actual grade and its `predicted` grade (null without a model)."""
    features = _extract_features(services)
    predictions = (
        model.transform(features) if model else features.withColumn("grade", lit(None))
    )
    return predictions.select(
        "report_id", "zavaznost", col("grade").cast("bigint").alias("predicted")
    )


def _extract_features(services: DataFrame) -> DataFrame:
    fee = coalesce(col("fee").cast("double"), lit(0.0))
    return services.select(
        "report_id",
        "zavaznost",
        *(
            coalesce(clean_text(col(name)), lit("")).alias(name)
            for name in _CATEGORICAL_COLUMNS
        ),
        F.round(signum(fee) * log1p(F.abs(fee)) * _FEE_BUCKETS_PER_LOG_UNIT).alias(
            "fee_step"
        ),
        filled("fee").alias("has_fee"),
        ceil(log1p("pocet_dalsich")).alias("further_services"),
        (~filled("platce_id", "service_id", "tariff", *REFERENCE_COLUMNS)).alias(
            "incomplete"
        ),
    ).distinct()
