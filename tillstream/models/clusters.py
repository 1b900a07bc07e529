"""Customer clustering by purchase behaviour, for comparison with the recorded segments."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.functions import money
from tillstream.functions.money import safe_divide
from tillstream.functions.rules import is_discounted
from tillstream.sources.files import materialize


def build_customer_profiles(purchases: DataFrame) -> DataFrame:
    """Return the count, average amount and discounted share of each customer's paid purchases."""
    paid_purchases = purchases.where(
        F.isnotnull("customer_id") & (money.as_double("amount") > 0)
    )
    return paid_purchases.groupBy("customer_id").agg(
        F.count("*").alias("purchase_count"),
        money.mean(money.total("amount"), F.count("*")).alias("avg_amount"),
        safe_divide(F.count_if(is_discounted()), F.count("*")).alias(
            "discounted_share"
        ),
    )


def cluster_customers(
    purchases: DataFrame, n_clusters: int = 3, seed: int = 1
) -> DataFrame:
    """Return each customer's purchase profile with its k-means ``cluster_id``.

    Counts and amounts are log-transformed so that a few very large accounts do not dominate the
    clusters.
    """
    profiles = materialize(build_customer_profiles(purchases))
    if profiles.isEmpty():
        return profiles.withColumn("cluster_id", F.lit(0))
    raw_features = F.array(
        F.log("purchase_count"), F.log("avg_amount"), "discounted_share"
    )
    vectorized = profiles.withColumn("point", array_to_vector(raw_features))
    scaler = StandardScaler(inputCol="point", outputCol="features", withMean=True)
    scaled = scaler.fit(vectorized).transform(vectorized)
    # Use the row solver: the block solver fails with fewer distinct points than clusters.
    k_means = KMeans(
        k=n_clusters,
        seed=seed,
        maxIter=50,
        tol=0.01,
        solver="row",
        predictionCol="cluster_id",
    )
    return k_means.fit(scaled).transform(scaled).drop("point", "features")
