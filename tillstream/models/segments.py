"""Segment prediction from purchase behaviour, to impute missing labels and audit recorded ones."""

import logging
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.util import inheritable_thread_target

from tillstream.functions.money import finite_or_null
from tillstream.functions.rules import DEFAULT_LIMITS, is_discounted
from tillstream.sources.files import materialize

log = logging.getLogger(__name__)

# Categorical values known to the model. Ties between segments resolve to the first one listed.
SEGMENTS = ("Budget", "Premium", "Regular")
CATEGORICAL_FEATURES = {
    "payment_method": ("Credit Card", "Debit Card", "PayPal", "Bank Transfer"),
    "order_source": ("Web", "Mobile App", "Store"),
    "device_type": ("Desktop", "Mobile", "Tablet"),
}


def classify_segments(events: DataFrame, n_folds: int = 3) -> DataFrame:
    """Return each customer's ``recorded_segment`` and ``predicted_segment``, and log the accuracy.

    Customers are hashed into folds, and each fold is scored by a logistic regression trained on
    the others. Out-of-fold prediction prevents label leakage, so mismatches are meaningful.
    """
    fold = F.pmod(F.xxhash64("customer_id"), F.lit(n_folds))
    customers = materialize(_build_features_and_labels(events).withColumn("fold", fold))
    customers = customers.withColumn("features", array_to_vector("habits"))

    @inheritable_thread_target(events.sparkSession)
    def predict_fold(test_fold: int) -> DataFrame:
        train_df = customers.where((F.col("fold") != test_fold) & F.isnotnull("label"))
        return _fit_and_predict(train_df, customers.where(F.col("fold") == test_fold))

    with ThreadPoolExecutor(n_folds) as pool:
        predictions = reduce(
            DataFrame.unionByName, pool.map(predict_fold, range(n_folds))
        )
    segments = predictions.select(
        "customer_id",
        _segment_name("label").alias("recorded_segment"),
        _segment_name("prediction").alias("predicted_segment"),
    )
    metrics = held_out_accuracy(segments).first()
    log.info("Segment model on held-out customers: %s", metrics.asDict())
    return segments


def held_out_accuracy(segments: DataFrame) -> DataFrame:
    """Return one row with the labelled customer count, accuracy and majority-class baseline."""
    labelled = segments.where(F.isnotnull("recorded_segment")).groupBy(
        "recorded_segment"
    )
    segment_counts = labelled.agg(
        F.count("*").alias("customers"),
        F.count_if(F.col("predicted_segment") == F.col("recorded_segment")).alias(
            "right"
        ),
    )
    return segment_counts.agg(
        F.coalesce(F.sum("customers"), F.lit(0)).alias("labelled_customers"),
        (F.sum("right") / F.sum("customers")).alias("accuracy"),
        (F.max("customers") / F.sum("customers")).alias("commonest_share"),
    )


def _build_features_and_labels(events: DataFrame) -> DataFrame:
    """Return each customer's mean purchase features and most frequent segment index."""
    discount = finite_or_null(F.col("discount_percentage"))
    purchase_features = [
        _clip(F.col("quantity"), DEFAULT_LIMITS.max_quantity),
        F.log(finite_or_null(F.col("unit_price"))),
        _clip(discount, DEFAULT_LIMITS.max_discount),
        is_discounted(),
        *(
            F.col(name) == value
            for name, values in CATEGORICAL_FEATURES.items()
            for value in values
        ),
    ]
    features = [
        F.coalesce(F.avg(value.cast("double")), F.lit(0.0))
        for value in purchase_features
    ]
    counts = F.array(
        *[F.count_if(F.col("customer_segment") == name) for name in SEGMENTS]
    )
    label = F.when(
        F.array_max(counts) > 0, F.array_position(counts, F.array_max(counts)) - 1
    )
    customers = events.where(F.isnotnull("customer_id")).groupBy("customer_id")
    return customers.agg(F.array(*features).alias("habits"), label.alias("label"))


def _clip(value: Column, upper_bound: float) -> Column:
    """Cap values so that one outlier cannot dominate a customer's mean. Negatives become null."""
    return F.when(value > upper_bound, upper_bound).when(value >= 0, value)


def _fit_and_predict(train_df: DataFrame, test_df: DataFrame) -> DataFrame:
    if train_df.isEmpty():
        predictions = test_df.withColumn("prediction", F.lit(0.0))
    else:
        classifier = LogisticRegression(
            family="multinomial", regParam=0.001, maxIter=30, tol=1e-3
        )
        predictions = classifier.fit(train_df).transform(test_df)
    return predictions.select("customer_id", "label", "prediction")


def _segment_name(index_col: str) -> Column:
    return F.get(F.lit(list(SEGMENTS)), F.col(index_col).cast("int"))
