"""A logistic regression model for predicting payment failures."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.epoch import utc_literal
from millrace.session import materialize, new_scratch_path
from millrace.shop.orders import FAILED, PAID

TRAIN, TEST, OPEN = "train", "test", "open"

_FEATURES = ("payment_method", "time_of_day", "log_amount", "amount_known")
# Feature hashing fixes the model size regardless of payment method cardinality and avoids an indexing pass.
_HASHED_FEATURES = 4096
_HOURS_PER_PERIOD = 3
_PROBABILITY_MARGIN = 1e-6


def label_payments(
    payments: DataFrame, orders: DataFrame, test_start: datetime
) -> DataFrame:
    """Return payments with their order timestamp, ``failed`` label and dataset ``split``.

    Unsettled payments are assigned to ``open``. Settled payments are split chronologically, so all test rows
    are later than the training data.
    """
    failed = F.when(F.col("status") == FAILED, True).when(
        F.col("status") == PAID, False
    )
    split = (
        F.when(failed.isNull(), OPEN)
        .when(F.col("created_at") < utc_literal(test_start), TRAIN)
        .otherwise(TEST)
    )
    return payments.join(
        orders.select(F.col("id").alias("order_id"), "created_at"), "order_id"
    ).select(
        F.col("id").alias("payment_id"),
        "payment_method",
        "amount",
        "created_at",
        failed.alias("failed"),
        split.alias("split"),
    )


@dataclass(frozen=True)
class FailureModel:
    """Predicts failure from payment method, amount and time of day. Uses ``base_rate`` if ``pipeline`` is None."""

    pipeline: PipelineModel | None
    base_rate: float

    @classmethod
    def fit(cls, labeled_payments: DataFrame) -> FailureModel:
        """Train on payments with a non-null ``failed`` label.

        Payments with identical features and label are first aggregated into weighted samples, so the cost of
        a solver iteration does not grow with the number of payments.
        """
        samples = (
            _with_features(labeled_payments)
            .groupBy(*_FEATURES, F.col("failed").cast("double").alias("label"))
            .count()
        )
        samples = materialize(
            samples, new_scratch_path(labeled_payments.sparkSession, "payment-cells")
        )
        label_counts = dict(samples.groupBy("label").sum("count").collect())
        total = sum(label_counts.values())
        base_rate = label_counts.get(1.0, 0) / total if total else 0.5
        if len(label_counts) < 2:
            return cls(None, base_rate)
        hasher = FeatureHasher(
            inputCols=list(_FEATURES),
            outputCol="features",
            numFeatures=_HASHED_FEATURES,
        )
        regression = LogisticRegression(weightCol="count", regParam=1 / total, tol=1e-4)
        return cls(Pipeline(stages=[hasher, regression]).fit(samples), base_rate)

    def score(self, payments: DataFrame) -> DataFrame:
        """Add a ``failure_probability`` column, clipped to lie strictly between 0 and 1."""
        scored = payments
        probability = F.lit(self.base_rate)
        if self.pipeline:
            scored = self.pipeline.transform(_with_features(payments))
            probability = vector_to_array(F.col("probability"))[1]
        clipped = F.least(
            F.greatest(probability, F.lit(_PROBABILITY_MARGIN)),
            F.lit(1 - _PROBABILITY_MARGIN),
        )
        return scored.select(*payments.columns, clipped.alias("failure_probability"))


def _with_features(payments: DataFrame) -> DataFrame:
    return payments.withColumns(
        {
            "time_of_day": F.floor(F.hour("created_at") / _HOURS_PER_PERIOD).cast(
                "string"
            ),
            "log_amount": F.round(F.log1p(F.greatest("amount", F.lit(0))), 1),
            "amount_known": F.col("amount").isNotNull().cast("double"),
        }
    )
