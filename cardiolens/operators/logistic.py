"""L2-regularised logistic regression on the survey features (Spark MLlib).

The model minimises the mean log loss over training rows plus
``reg_param / 2`` times the sum of squared weights of the standardised
features (each feature divided by its sample standard deviation; a feature
with zero deviation gets weight 0), with an unpenalised intercept. MLlib
solves this with L-BFGS, summing gradients with a tree aggregation per
iteration, so the fit scales with the cluster. Coefficients are reported on
the original feature scale.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardiolens.schema import FEATURES

COEFFICIENT_SCHEMA = T.StructType(
    [
        T.StructField("term", T.StringType(), False),
        T.StructField("position", T.IntegerType(), False),
        T.StructField("coefficient", T.DoubleType()),
    ]
)


def fit_logistic(
    train: DataFrame,
    features_col: str = "features",
    label_col: str = "label",
    reg_param: float = 0.3,
    max_iter: int = 200,
    tol: float = 1e-12,
    model_path: str | None = None,
) -> LogisticRegressionModel:
    """Fit on rows with an array<double> feature column and a 0/1 label; optionally save the model."""
    data = train.select(
        array_to_vector(F.col(features_col).cast("array<double>")).alias("features"),
        F.col(label_col).cast("double").alias("label"),
    )
    lr = LogisticRegression(
        featuresCol="features",
        labelCol="label",
        regParam=reg_param,
        elasticNetParam=0.0,
        standardization=True,
        fitIntercept=True,
        maxIter=max_iter,
        tol=tol,
    )
    model = lr.fit(data)
    if model_path:
        model.write().overwrite().save(model_path)
    return model


def coefficient_table(
    spark: SparkSession, model: LogisticRegressionModel, features: Sequence[str] = FEATURES
) -> DataFrame:
    """(term, position, coefficient): the intercept at position 0, then each feature."""
    coefs = model.coefficients.toArray().tolist()
    rows = [("intercept", 0, float(model.intercept))]
    rows += [(f, i + 1, float(c)) for i, (f, c) in enumerate(zip(features, coefs))]
    return spark.createDataFrame(rows, COEFFICIENT_SCHEMA)


def score_logistic(
    model: LogisticRegressionModel,
    df: DataFrame,
    features_col: str = "features",
    threshold: float = 0.5,
) -> DataFrame:
    """Adds probability (of label 1) and prediction (1.0 when probability > threshold)."""
    vec = df.withColumn("_vec", array_to_vector(F.col(features_col).cast("array<double>")))
    scored = model.setFeaturesCol("_vec").setProbabilityCol("_prob").setPredictionCol("_pred").setRawPredictionCol("_raw").transform(vec)
    prob = F.get(vector_to_array(F.col("_prob")), 1)
    return (
        scored.withColumn("probability", prob)
        .withColumn("prediction", F.when(F.col("probability") > threshold, F.lit(1.0)).otherwise(F.lit(0.0)))
        .drop("_vec", "_prob", "_pred", "_raw")
    )
