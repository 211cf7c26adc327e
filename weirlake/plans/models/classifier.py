"""Logistic regression on an array column of features, shared by both risk models."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weirlake.storage.scratch import materialize

_MARGIN = 1e-6


def train(
    examples: DataFrame, feature_count: int, model_path: str, penalty: float
) -> None:
    """Fit a model that predicts `label` from `features` and save it to a new directory.

    One all-zero example per class is added with negligible weight, so that training still succeeds on
    a new lake with no examples or only one class.
    """
    zero_features = F.array_repeat(F.lit(0.0), feature_count).alias("features")
    labels = examples.sparkSession.range(2, numPartitions=1).toDF("label")
    prior = labels.select(zero_features, "label", F.lit(0.01).alias("weight"))
    weighted = materialize(
        examples.select("features", "label", F.lit(1.0).alias("weight")).unionByName(
            prior
        )
    )
    estimator = LogisticRegression(
        featuresCol="_vector", weightCol="weight", regParam=penalty, tol=1e-5
    )
    estimator.fit(weighted.withColumn("_vector", array_to_vector("features"))).save(
        model_path
    )


def score(df: DataFrame, model_path: str) -> DataFrame:
    """Add the saved model's positive-class `probability`, clipped so that it is never exactly 0 or 1."""
    scored = LogisticRegressionModel.load(model_path).transform(
        df.withColumn("_vector", array_to_vector("features"))
    )
    probability = F.least(
        F.greatest(vector_to_array("probability")[1], F.lit(_MARGIN)),
        F.lit(1 - _MARGIN),
    )
    return scored.select(*df.columns, probability.alias("probability"))
