"""Segment customers by payment behaviour using k-means clustering."""

from collections.abc import Sequence
from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    expr,
    get,
    lit,
    log,
    stddev_pop,
)

from cashloom.functions.columns import age_in_days
from cashloom.session import materialize_with_metrics

FEATURE_COLUMNS = ["payments", "mean_amount", "card_share", "days_since_last"]

# Round statistics and centroids to this many decimals so that non-deterministic floating-point
# summation order does not change segment assignments.
_DECIMALS = 6
_SEED = 1
_MIN_TASKS = 8
_CUSTOMERS_PER_TASK = 1_000_000


def build_payer_features(payments: DataFrame, as_of_date: date) -> DataFrame:
    """Compute each customer's payment count, mean amount, share of card payments and recency."""
    payment_count = count("*")
    return payments.groupBy("customer_id").agg(
        payment_count.alias("payments"),
        (F.sum("amount").cast("double") / payment_count).alias("mean_amount"),
        (expr("count_if(channel = 'card')") / payment_count).alias("card_share"),
        age_in_days(F.max("pay_date"), as_of_date).alias("days_since_last"),
    )


def assign_segments(features_df: DataFrame, num_segments: int = 6) -> DataFrame:
    """Add a zero-based ``segment`` and ``point``, the standardized feature vector used to assign it."""
    features = [
        log("payments"),
        log("mean_amount"),
        col("card_share"),
        col("days_since_last"),
    ]
    features_df, stats = materialize_with_metrics(
        features_df,
        customers=count("*"),
        **{
            f"mean_{n}": F.round(avg(feature), _DECIMALS)
            for n, feature in enumerate(features)
        },
        **{
            f"spread_{n}": F.round(stddev_pop(feature), _DECIMALS)
            for n, feature in enumerate(features)
        },
    )
    standardized = [
        (
            (feature - stats[f"mean_{n}"]) / stats[f"spread_{n}"]
            if stats[f"spread_{n}"]
            else lit(0.0)
        )
        for n, feature in enumerate(features)
    ]
    scaled_df = features_df.withColumn("point", array(*standardized))
    if not stats["customers"]:
        return scaled_df.withColumn("segment", lit(0))
    # Seeded initialisation is reproducible only with the same partitioning and row order.
    num_partitions = max(_MIN_TASKS, stats["customers"] // _CUSTOMERS_PER_TASK)
    partitioned_df = scaled_df.repartition(
        num_partitions, "customer_id"
    ).sortWithinPartitions("customer_id")
    k_means = KMeans(k=num_segments, seed=_SEED, maxIter=50, tol=0.02)
    model = k_means.fit(
        partitioned_df.select(array_to_vector("point").alias("features"))
    )
    centroids = sorted(
        centroid.round(_DECIMALS).tolist() for centroid in model.clusterCenters()
    )
    return scaled_df.withColumn("segment", _nearest_centroid(centroids))


def describe_segments(assignments: DataFrame) -> DataFrame:
    """Return each segment's ``size``, standardized centroid (``centre``) and mean feature values."""
    centroid = array(*(avg(get("point", dim)) for dim in range(len(FEATURE_COLUMNS))))
    return assignments.groupBy("segment").agg(
        count("*").alias("size"),
        centroid.alias("centre"),
        *(avg(name).alias(name) for name in FEATURE_COLUMNS),
    )


def _nearest_centroid(centroids: Sequence[Sequence[float]]) -> Column:
    def squared_distance_sql(centroid: Sequence[float]) -> str:
        return " + ".join(
            f"pow(point[{dim}] - double({value}), 2)"
            for dim, value in enumerate(centroid)
        )

    candidates = (
        f"struct({squared_distance_sql(centroid)}, {n} AS segment)"
        for n, centroid in enumerate(centroids)
    )
    return expr(f"array_min(array({', '.join(candidates)})).segment")
