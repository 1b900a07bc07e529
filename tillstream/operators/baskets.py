"""Market basket analysis of products that customers buy together."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstream.operators.customers import filter_attributable
from tillstream.sources.files import materialize

_BASKET_KEY = ["customer_id", "event_date"]


def compute_association_rules(
    purchases: DataFrame,
    guest_account: str | None,
    min_baskets: int = 2,
    block_size: int = 256,
) -> DataFrame:
    """Compute support, confidence and lift for ordered product pairs in at least ``min_baskets``.

    A basket is the set of products that one customer bought on one date. The ``guest_account`` is
    excluded because many people share it. Large baskets are split into blocks of about
    ``block_size`` products to distribute pair generation across tasks.
    """
    is_not_guest = ~F.col("customer_id").eqNullSafe(guest_account)
    valid_purchases = filter_attributable(purchases).where(
        is_not_guest & F.isnotnull("product_id")
    )
    items = materialize(valid_purchases.select(*_BASKET_KEY, "product_id").distinct())
    total_baskets = items.select(*_BASKET_KEY).distinct().agg(F.count("*")).scalar()
    product_counts = items.groupBy("product_id").agg(
        F.count("*").alias("product_baskets")
    )
    frequent_products = materialize(
        product_counts.where(F.col("product_baskets") >= min_baskets)
    )

    pairs = (
        _generate_basket_pairs(
            items.join(frequent_products, "product_id", "semi"), block_size
        )
        .groupBy("product_id", "other_product_id")
        .agg(F.count("*").alias("pair_baskets"))
        .where(F.col("pair_baskets") >= min_baskets)
        .join(frequent_products, "product_id")
        .join(
            frequent_products.toDF("other_product_id", "other_baskets"),
            "other_product_id",
        )
    )
    confidence = F.col("pair_baskets") / F.col("product_baskets")
    return pairs.select(
        "product_id",
        "other_product_id",
        "pair_baskets",
        "product_baskets",
        "other_baskets",
        (F.col("pair_baskets") / total_baskets).alias("support"),
        confidence.alias("confidence"),
        (confidence * total_baskets / F.col("other_baskets")).alias("lift"),
    )


def _generate_basket_pairs(items: DataFrame, block_size: int) -> DataFrame:
    n_blocks = F.ceil(F.count("*").over(Window.partitionBy(*_BASKET_KEY)) / block_size)
    with_block = items.withColumn("block", F.pmod(F.xxhash64("product_id"), n_blocks))
    blocks = with_block.groupBy(*_BASKET_KEY, "block").agg(
        F.collect_list("product_id").alias("products")
    )
    block_pairs = blocks.join(
        blocks.toDF(*_BASKET_KEY, "other_block", "others"), _BASKET_KEY
    )

    # Block pairs are small until exploded. An explicit partition count prevents AQE coalescing.
    n_partitions = int(items.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        block_pairs.repartition(n_partitions, *_BASKET_KEY, "block", "other_block")
        .select(F.explode("products").alias("product_id"), "others")
        .select("product_id", F.explode("others").alias("other_product_id"))
        .where(F.col("product_id") != F.col("other_product_id"))
    )
