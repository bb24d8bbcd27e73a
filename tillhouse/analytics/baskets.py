"""Market basket analysis: co-purchased product pairs, groups and rankings."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_distinct, greatest

from tillhouse.models.enriched import filter_revenue_items
from tillhouse.operators.graph import connected_components, pagerank
from tillhouse.operators.pairs import find_frequent_pairs
from tillhouse.storage.scratch import materialize

# Two products are linked into one group if they co-occur in at least 1/N of the better-selling product's orders.
GROUP_EDGE_SHARE_DENOMINATOR = 20

RANK_ITERATIONS = 20


def pair_affinity(items: DataFrame) -> DataFrame:
    """Return product pairs that co-occur in at least two orders, with no limit on basket size.

    ``lift`` is the ratio of observed co-occurrences to those expected if the two products sold independently.
    """
    order_items = filter_revenue_items(items).where("order_id IS NOT NULL")
    basket_items = materialize(
        order_items.selectExpr("order_id AS basket", "product_id AS item").distinct()
    )
    total_orders = basket_items.agg(count_distinct("basket")).scalar()
    pairs = find_frequent_pairs(basket_items).toDF(
        "product_a", "product_b", "shared_orders", "orders_a", "orders_b"
    )
    shared_orders = col("shared_orders").cast("double")
    orders_a = col("orders_a").cast("double")
    return pairs.withColumn(
        "lift", shared_orders * total_orders / (orders_a * col("orders_b"))
    )


def product_groups(
    pairs: DataFrame,
    products: DataFrame,
    share_denominator: int = GROUP_EDGE_SHARE_DENOMINATOR,
) -> DataFrame:
    """Assign each staged product to its connected component of strong pairs, labeled by the smallest product id."""
    strong_pairs = pairs.where(
        col("shared_orders") * share_denominator >= greatest("orders_a", "orders_b")
    )
    components = connected_components(
        strong_pairs.selectExpr("product_a AS a", "product_b AS b")
    )
    return products.join(
        components.withColumnRenamed("node", "product_id"), "product_id", "left"
    ).selectExpr(
        "product_id",
        "coalesce(component, product_id) AS group_id",
        "coalesce(size, 1) AS group_size",
    )


def product_rank(pairs: DataFrame, iterations: int = RANK_ITERATIONS) -> DataFrame:
    """Compute each paired product's PageRank in the co-purchase graph, with edges weighted by shared order count."""
    edges = pairs.selectExpr(
        "product_a AS a", "product_b AS b", "shared_orders AS weight"
    )
    return pagerank(edges, iterations).withColumnRenamed("node", "product_id")
