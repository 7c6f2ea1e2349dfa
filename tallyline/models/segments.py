"""Clusters accounts by the count and volume of what they send and receive."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, log1p

from tallyline.functions.columns import alias_columns
from tallyline.functions.money import UNITS_PER_COIN
from tallyline.scratch import materialize_measuring


def segment_accounts(
    profiles: DataFrame, num_segments: int = 6, seed: int = 1
) -> DataFrame:
    """Return each profiled account's four log-scaled features and its k-means ``segment``."""
    features = {
        "log_sent_count": log1p("sent_count"),
        "log_received_count": log1p("received_count"),
        "log_sent": log1p(col("sent").cast("double") / UNITS_PER_COIN),
        "log_received": log1p(col("received").cast("double") / UNITS_PER_COIN),
    }
    account_features, row_count = materialize_measuring(
        profiles.select("account_id", *alias_columns(features)), count("*")
    )
    if not row_count:
        return account_features.withColumn("segment", lit(0))
    vectors = VectorAssembler(inputCols=list(features), outputCol="features").transform(
        account_features
    )
    model = KMeans(
        k=num_segments, seed=seed, tol=0.01, maxIter=50, predictionCol="segment"
    ).fit(vectors)
    return model.transform(vectors).drop("features")
