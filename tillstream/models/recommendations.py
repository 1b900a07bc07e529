"""Product recommendations based on what customers buy at about the same time.

Uses item-to-item collaborative filtering (Deshpande and Karypis, 2004). Each product has a few
nearest neighbours, which are recommended to the customers who bought it. The model is a plain
table, and every step produces a fixed number of rows per purchase, regardless of catalogue size.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstream.operators.cumulative import Running, with_running_aggregates
from tillstream.operators.customers import filter_attributable
from tillstream.operators.ranking import top_per_group
from tillstream.sources.files import materialize

_CUSTOMER_PRODUCT_KEY = ["customer_id", "product_id"]

# Shrinkage term added to each buyer count to damp chance similarity between rare products.
_PRIOR_BUYERS = 20


def recommend_and_backtest(
    purchases: DataFrame, top_n: int = 10, held_out_days: int = 7
) -> DataFrame:
    """Recommend with the last ``held_out_days`` held out, and flag hits as ``bought_later``."""
    interactions = materialize(
        filter_attributable(purchases)
        .where(F.isnotnull("product_id"))
        .groupBy(*_CUSTOMER_PRODUCT_KEY)
        .agg(
            F.min("event_date").alias("first_bought"),
            F.max("event_date").alias("last_bought"),
        )
    )
    (cutoff,) = interactions.agg(
        F.date_sub(F.max("last_bought"), held_out_days)
    ).first()
    held_out = interactions.where(F.col("last_bought") > F.lit(cutoff))
    recommended = recommend(
        interactions.where(F.col("first_bought") <= F.lit(cutoff)), top_n
    )
    return recommended.join(held_out, _CUSTOMER_PRODUCT_KEY, "left").select(
        *recommended.columns, F.isnotnull("last_bought").alias("bought_later")
    )


def recommend(interactions: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each customer's ``top_n`` unpurchased products by score, or all if fewer remain.

    ``interactions`` has one row per customer and purchased product, with its ``first_bought`` date.
    When there are too few neighbours, best sellers fill the remaining slots with negative scores.
    """
    popularity = materialize(_rank_by_popularity(interactions))
    affinities = materialize(_compute_product_affinity(interactions, popularity))
    affinity_candidates = interactions.join(affinities, "product_id").select(
        "customer_id", F.col("companion").alias("product_id"), "affinity"
    )
    # Fetch enough best sellers to leave top_n after excluding the customer's own purchases.
    depths = interactions.groupBy("customer_id").agg(
        (F.count("*") + top_n).alias("depth")
    )
    ranks = depths.select(
        "customer_id", F.explode(F.sequence(F.lit(1), "depth")).alias("place")
    )
    popular_candidates = ranks.join(popularity, "place").select(
        *_CUSTOMER_PRODUCT_KEY, "place"
    )

    signals = affinity_candidates.unionByName(
        popular_candidates, allowMissingColumns=True
    ).unionByName(
        interactions.select(*_CUSTOMER_PRODUCT_KEY, F.lit(True).alias("owned")),
        allowMissingColumns=True,
    )
    score = F.coalesce(F.sum("affinity").cast("double"), 1 / (F.min("place") + 1) - 1)
    scored = signals.groupBy(*_CUSTOMER_PRODUCT_KEY).agg(
        score.alias("score"), F.count("owned").alias("owned")
    )
    order = [F.desc("score"), "product_id"]
    top_products = top_per_group(
        scored.where("owned = 0"), ["customer_id"], order, top_n, "product_rank"
    )
    return top_products.select("customer_id", "product_rank", "product_id", "score")


def _rank_by_popularity(interactions: DataFrame) -> DataFrame:
    """Return each product's number of ``buyers`` and its popularity rank (``place``)."""
    products = interactions.groupBy("product_id").agg(F.count("*").alias("buyers"))
    # Salt products with equal buyer counts into buckets so that no single task sorts all the ties.
    bucket = F.pmod(F.xxhash64("product_id"), F.lit(1 << 16)) - F.shiftleft(
        "buyers", 16
    )
    rank_in_bucket = F.row_number().over(
        Window.partitionBy("tier").orderBy("product_id")
    )
    bucketed = products.withColumn("tier", bucket).withColumn("in_tier", rank_in_bucket)
    ranked = with_running_aggregates(
        bucketed, "tier", {"so_far": Running.total(F.lit(1).cast("long"))}
    )
    rank = F.col("so_far") - F.col("in_tier") + 1
    return ranked.select("product_id", "buyers", rank.alias("place"))


def _compute_product_affinity(
    interactions: DataFrame,
    popularity: DataFrame,
    window_radius: int = 8,
    max_neighbours: int = 10,
) -> DataFrame:
    """Return each product's top neighbours by co-occurrence within ``window_radius`` purchases.

    A pair must co-occur for at least two customers. ``affinity`` is the smoothed share of the
    product's buyers for whom it does, stored as a decimal so that sums are deterministic.
    """
    customer_window = Window.partitionBy("customer_id").orderBy(
        "first_bought", F.xxhash64(*_CUSTOMER_PRODUCT_KEY)
    )
    nearby = F.collect_list("product_id").over(
        customer_window.rowsBetween(-window_radius, window_radius)
    )
    cooccurrences = (
        interactions.withColumn("nearby", nearby)
        .select("product_id", F.explode("nearby").alias("companion"))
        .where(F.col("product_id") != F.col("companion"))
        .groupBy("product_id", "companion")
        .count()
        .where(F.col("count") >= 2)
    )
    order = [F.desc("count"), F.xxhash64("product_id", "companion")]
    neighbours = top_per_group(
        cooccurrences, ["product_id"], order, max_neighbours, "closeness"
    )
    affinity = (F.col("count") / (F.col("buyers") + _PRIOR_BUYERS)).cast("decimal(8,7)")
    return neighbours.join(popularity, "product_id").select(
        "product_id", "companion", affinity.alias("affinity")
    )
