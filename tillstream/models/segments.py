"""Customer segmentation by views, purchases and spend."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.messages import deduplicate_messages, filter_decoded
from tillstream.workspace import materialize

_FEATURE_COLUMNS = ("purchases", "views", "spend")


def customer_activity(purchases: DataFrame, views: DataFrame) -> DataFrame:
    """Return each customer's purchase count, view count and total spend, excluding refunds from the spend."""
    unique_purchases = deduplicate_messages(
        filter_decoded(purchases, "customerid"), "customerid", "totalsaleamount"
    )
    unique_views = deduplicate_messages(
        filter_decoded(views, "customerid"), "customerid"
    )
    events = unique_purchases.selectExpr(
        "customerid",
        "1 AS purchases",
        "0 AS views",
        "greatest(totalsaleamount, 0) AS spend",
    )
    events = events.union(unique_views.selectExpr("customerid", "0", "1", "0"))
    return events.groupBy("customerid").agg(
        *[F.sum(name).alias(name) for name in _FEATURE_COLUMNS]
    )


def segment_customers(
    activity: DataFrame, num_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Add a ``segment`` column with each customer's k-means cluster.

    Features are log-transformed and standardised so that a few very active accounts do not
    dominate the scale.
    """
    activity = materialize(activity, "customer-activity")
    log_features = [F.log1p(name) for name in _FEATURE_COLUMNS]
    stats = activity.agg(
        *[
            F.struct(F.avg(col), F.stddev_pop(col), F.min(col) < F.max(col))
            for col in log_features
        ]
    ).first()
    scaled_features = [
        (col - mean) / stddev
        for col, (mean, stddev, has_variance) in zip(log_features, stats)
        if has_variance
    ]
    if not scaled_features:
        return activity.withColumn("segment", F.lit(0))
    features_df = activity.withColumn(
        "features", array_to_vector(F.array(*scaled_features))
    )
    model = KMeans(k=num_segments, seed=seed, predictionCol="segment").fit(features_df)
    return model.transform(features_df).drop("features")
