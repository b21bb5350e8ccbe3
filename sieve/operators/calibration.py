"""Turning a model's scores into probabilities that can be taken at their word.

Boosted trees rank URLs well, but of the URLs they score 0.8 not always 80 % are phishing.
Isotonic regression learns, from URLs the model was not trained on, a rising curve from
score to observed share. It never changes the order of scores.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sieve.operators.urls import seeded_hash

#: Scores are rounded to so many steps before the fit, which bounds its input at any number of URLs.
STEPS = 10_000


def calibration_part(key: Column) -> Column:
    """'fit' for half of the keys and 'test' for the rest, the same on every run."""
    return F.when(F.pmod(seeded_hash(F.concat(key, F.lit("#calibration"))), F.lit(2)) == 0, "fit").otherwise("test")


def fit_calibration(scored: DataFrame) -> IsotonicRegressionModel:
    """The curve from ``probability`` to the share of label 1, from scored rows.

    The fitted stage reads the score of class 1 from the vector that classifiers put out
    (``probability``) and writes ``calibrated``, so it can follow them in a pipeline.
    """
    step = F.round(F.col("probability") * STEPS) / STEPS
    points = scored.groupBy(step.alias("score")).agg(F.avg("label").alias("share"), F.count("*").cast("double").alias("weight"))
    curve = IsotonicRegression(featuresCol="score", labelCol="share", weightCol="weight", predictionCol="calibrated").fit(points)
    return curve.setFeaturesCol("probability").setFeatureIndex(1)


def with_calibration(model: PipelineModel, curve: IsotonicRegressionModel) -> PipelineModel:
    """The model followed by its calibration, to be saved and loaded as one."""
    return PipelineModel([*model.stages, curve])
