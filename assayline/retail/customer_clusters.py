"""K-means customer clustering, initialised from the rule-based personas."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayline.functions.columns import alias_columns
from assayline.functions.stats import zero_if_negligible
from assayline.operators.clustering import (
    distance_to_centroid,
    compute_centroids,
    nearest_centroid,
    fit_kmeans,
)
from assayline.operators.lineage import materialize
from assayline.retail.customers import CUSTOMER_KEY

MAX_ITERATIONS = 20

# Log-transform the features so that a few outlier customers do not form their own cluster.
FEATURES = {
    "log_spend": "ln(1 + greatest(total_price_unique_cust, 0))",
    "log_volume": "ln(order_volume)",
}


def cluster_customers_by_value(
    personas: DataFrame, max_iterations: int = MAX_ITERATIONS
) -> DataFrame:
    """Return each customer's cluster, named after its seed persona, and distance to its centroid."""
    feature_cols = list(FEATURES)
    scaled_df = _standardise_features(
        materialize(
            personas.select(
                CUSTOMER_KEY, "customer_persona", *alias_columns(**FEATURES)
            )
        )
    )
    initial_centroids = compute_centroids(
        scaled_df, F.col("customer_persona"), feature_cols, weight="1"
    )
    if not initial_centroids:
        null_cols = alias_columns(
            cluster_name="string(NULL)", centre_distance="double(NULL)"
        )
        return scaled_df.select(CUSTOMER_KEY, "customer_persona", *null_cols)

    # Many customers have the same spend and volume, so fit on distinct points weighted by count.
    points = materialize(
        scaled_df.groupBy(*feature_cols).agg(*alias_columns(people="count(*)"))
    )
    assignment_centroids, final_centroids = fit_kmeans(
        points, initial_centroids, feature_cols, "people", max_iterations
    )
    return scaled_df.withColumn(
        "cluster_name", nearest_centroid(assignment_centroids, feature_cols)
    ).select(
        CUSTOMER_KEY,
        "customer_persona",
        "cluster_name",
        zero_if_negligible(
            distance_to_centroid(final_centroids, F.col("cluster_name"), feature_cols)
        ).alias("centre_distance"),
    )


def _standardise_features(df: DataFrame) -> DataFrame:
    """Scale each feature to zero mean and unit variance. Constant features are set to 0."""
    feature_stats = df.selectExpr(
        *(
            f"array(avg({feature}), stddev_pop({feature})) AS {feature}"
            for feature in FEATURES
        )
    ).first()
    return df.withColumns(
        {
            feature: (F.col(feature) - mean) / stddev if stddev else F.lit(0.0)
            for feature, (mean, stddev) in feature_stats.asDict().items()
        }
    )
