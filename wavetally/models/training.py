"""Model training on pre-aggregated, weighted examples.

All features have low cardinality, so input of any size aggregates to a small table of distinct
weighted examples. That aggregation is the only full scan; the optimizer iterates over the weighted
examples and produces the same model as training on the raw rows.
"""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.classification import LogisticRegressionModel as LogisticModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, lit

from wavetally.sources.tables import literal_table
from wavetally.workspace import materialize

# A pseudocount of 0.5 per class keeps the model defined when a class has no training examples.
_PRIOR = ((0.0, 0.5), (1.0, 0.5))


def build_weighted_examples(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Count rows per combination of `features` and `label` as `weight`, in deterministic order."""
    counts = df.groupBy(*features, "label").agg(
        count("*").cast("double").alias("weight")
    )
    return materialize(counts.orderBy(*features, "label"), "examples")


def train_logistic(
    df: DataFrame, features: Sequence[str], reg_param: float, model_path: str
) -> LogisticModel:
    """Fit a logistic regression of the boolean `label` on numeric or boolean features.

    The model is saved to `model_path` and reloaded, so it scores identically now and in later runs.
    """
    examples = build_weighted_examples(
        df.withColumn("label", col("label").cast("double")), features
    )
    prior = literal_table(df.sparkSession, _PRIOR, "label double, weight double")
    estimator = LogisticRegression(
        weightCol="weight", regParam=reg_param, maxIter=30, tol=1e-5
    )
    training_df = _with_feature_vector(
        examples.unionByName(prior, allowMissingColumns=True), features
    )
    estimator.fit(training_df).save(model_path)
    return LogisticModel.load(model_path)


def with_probability(
    model: LogisticModel, df: DataFrame, features: Sequence[str], name: str
) -> DataFrame:
    """Add the positive-class probability as column `name`, rounded to six decimal places."""
    predictions = model.transform(_with_feature_vector(df, features))
    probability = vector_to_array(col("probability"))[1]
    return predictions.select(*df.columns, F.round(probability, 6).alias(name))


def _with_feature_vector(df: DataFrame, features: Sequence[str]) -> DataFrame:
    feature_cols = (coalesce(col(name).cast("double"), lit(0.0)) for name in features)
    return df.withColumn("features", array_to_vector(array(*feature_cols)))
