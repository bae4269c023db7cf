"""Decline-risk model: learn how likely a payment is to be declined.

A logistic regression (Spark ML) over payment features that exist before the
outcome is known: method, amount (log magnitude, sign, zero, quoted-number
buckets), card network and hour of day.  The status field is only the label.
Training and scoring are distributed Spark ML stages; the fitted pipeline is
saved to a folder.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrail.operators.routing import is_failed

FEATURES = ["log_amount", "negative", "zero", "amount_sq"]
CATEGORIES = ["paymentMethod", "detail", "amount_band"]
# Amounts beyond this, infinite ones included, count as this large.
LARGEST_AMOUNT = 1e15
# Card networks are free text, so categories are hashed and no list of them is kept.
CATEGORY_FEATURES = 4096


def payment_features(valid: DataFrame) -> DataFrame:
    """Feature columns of valid rows; ``label`` is 1.0 for declined payments."""
    amount = F.greatest(F.least(F.col("amount"), F.lit(LARGEST_AMOUNT)), F.lit(-LARGEST_AMOUNT))
    log_amount = F.log1p(F.abs(amount))
    band = F.floor(F.log10(F.greatest(F.abs(amount), F.lit(0.01)))).cast("string")
    detail = F.when(F.col("paymentMethod") == "CARD", F.upper(F.trim(F.col("paymentDetail"))))
    return valid.select(
        "*",
        log_amount.alias("log_amount"),
        (amount < 0).cast("double").alias("negative"),
        (amount == 0).cast("double").alias("zero"),
        (log_amount * log_amount).alias("amount_sq"),
        F.coalesce(detail, F.lit("none")).alias("detail"),
        band.alias("amount_band"),
        is_failed().cast("double").alias("label"),
    )


def train_failure_model(train: DataFrame) -> PipelineModel | None:
    """Fit the pipeline on labelled rows; None when there are no rows."""
    if train.limit(1).count() == 0:
        return None
    hasher = FeatureHasher(inputCols=CATEGORIES, outputCol="categories", numFeatures=CATEGORY_FEATURES)
    assembler = VectorAssembler(inputCols=[*FEATURES, "categories"], outputCol="features")
    lr = LogisticRegression(maxIter=50, regParam=0.001, labelCol="label", featuresCol="features")
    return Pipeline(stages=[hasher, assembler, lr]).fit(payment_features(train))


def score_failures(model: PipelineModel | None, rows: DataFrame) -> DataFrame:
    """Rows with failureScore, the predicted probability of a decline.

    Without a model (nothing to learn from) every row scores 0.5.
    """
    if model is None:
        return rows.withColumn("failureScore", F.lit(0.5))
    scored = model.transform(payment_features(rows))
    return scored.withColumn("failureScore", vector_to_array(F.col("probability"))[1])
