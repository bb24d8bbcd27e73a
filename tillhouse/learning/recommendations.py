"""Item-to-item product recommendations based on adjacent order items, with a fallback to best sellers.

The model is a Markov chain over the items of each order, so it has at most two transitions per purchase.
"""

import math
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    collect_list,
    count,
    count_if,
    desc,
    expr,
    inline,
    least,
    lit,
    row_number,
    some,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tillhouse.models.enriched import filter_revenue_items
from tillhouse.operators.frames import union_by_name
from tillhouse.operators.lookup import join_dimensions
from tillhouse.operators.ranking import with_global_row_number
from tillhouse.storage.scratch import materialize

LIST_LENGTH = 10

# Smoothing term added to each product's neighbour count, so that chance co-occurrences carry little weight.
UNSEEN_NEIGHBOURS = 20

# Ranked related products are joined to customers in pages of this size.
LEADS_PER_PAGE = 32

# Target number of candidates ranked per task. More candidates increase the task count, not the task size.
CANDIDATES_PER_TASK = 500_000

# Skew threshold: candidates for a customer who owns more products than this are spread across all tasks.
LARGE_ACCOUNT = 100


def materialize_purchases(items: DataFrame) -> DataFrame:
    """Materialize the sold-item columns that this module reads repeatedly."""
    columns = "user_id", "product_id", "order_id", "order_item_id", "order_date"
    return materialize(
        filter_revenue_items(items).where("order_date IS NOT NULL").select(*columns)
    )


def recommend(
    purchases: DataFrame, cutoff: date, top_k: int = LIST_LENGTH
) -> DataFrame:
    """Return the top ``top_k`` products for each customer who ordered before the cutoff.

    Only products that others had bought by the cutoff, and the customer had not, are eligible. A product's score is its
    share of all distinct customer-product pairs, plus its highest smoothed transition probability from any product the
    customer owns. Ties are broken by the smaller ID. A list is shorter than ``top_k`` only if no eligible product is left.

    For a customer with n products, only the top ``n + top_k`` related products of each are considered. This pruning
    does not affect the result: any later candidate ranks behind at least ``top_k`` products that are new to the
    customer and score at least as high.
    """
    history = purchases.where(col("order_date") < cutoff)
    user_products = materialize(history.select("user_id", "product_id").distinct())
    related_products = _rank_related_products(history, user_products)
    eligible = (
        _generate_candidates(
            materialize(_candidate_rank_ranges(user_products, related_products, top_k)),
            related_products,
        )
        .groupBy("user_id", "part", "product_id")
        .agg(F.max("score").alias("score"), F.max("is_owned").alias("is_owned"))
        .where("is_owned IS NULL")
    )
    # Spark also applies the top-k limit before the shuffle, so no task receives all candidates of a very large account.
    position = row_number().over(
        Window.partitionBy("user_id").orderBy(desc("score"), "product_id")
    )
    return (
        eligible.withColumn("list_position", position)
        .where(col("list_position") <= top_k)
        .select("user_id", col("list_position").cast("bigint"), "product_id")
    )


def evaluate_recommendations(
    recommendations: DataFrame, purchases: DataFrame, cutoff: date
) -> DataFrame:
    """Return one row with the hit rate among customers who got recommendations and later bought a product new to them."""
    first_purchases = purchases.groupBy("user_id", "product_id").agg(
        F.min("order_date").alias("since")
    )
    new_purchases = first_purchases.where(col("since") >= cutoff)
    is_recommended = col("list_position").isNotNull()
    is_purchased = col("since").isNotNull()
    customers = (
        recommendations.join(new_purchases, ["user_id", "product_id"], "full_outer")
        .groupBy("user_id")
        .agg(
            (some(is_recommended) & some(is_purchased)).alias("tested"),
            some(is_recommended & is_purchased).alias("hit"),
        )
    )
    test_users = count_if("tested")
    hits = count_if("hit")
    return customers.agg(
        test_users.alias("test_users"),
        hits.alias("hits"),
        try_divide(hits, test_users).alias("hit_rate"),
    )


def _rank_related_products(history: DataFrame, user_products: DataFrame) -> DataFrame:
    """Score each (``origin``, ``product_id``) pair and assign a global ``position`` by origin and descending ``score``.

    The null origin is the fallback for all customers: it ranks every product by popularity alone.
    """
    popularity = count("*") / user_products.agg(count("*")).scalar()
    popularity_scores = materialize(
        user_products.groupBy("product_id").agg(popularity.alias("score"))
    )
    transitions = _count_adjacent_products(history)
    totals = transitions.groupBy("origin").agg(
        (F.sum("meetings") + UNSEEN_NEIGHBOURS).alias("neighbours")
    )
    scored = join_dimensions(
        transitions.withColumn("link", xxhash64("origin", "product_id")),
        {"origin": totals, "product_id": popularity_scores},
        "link",
    ).select(
        "origin",
        "product_id",
        (col("score") + col("meetings") / col("neighbours")).alias("score"),
    )
    ranked = with_global_row_number(
        union_by_name([scored, popularity_scores]),
        [asc("origin"), desc("score"), asc("product_id")],
    )
    return materialize(ranked.drop("positions"))


def _count_adjacent_products(history: DataFrame) -> DataFrame:
    """Count how often each ``product_id`` directly precedes or follows an ``origin`` within an order.

    Items are numbered with a range sort and self-joined on the next row number, because a window would put all of a
    very large order in one partition.
    """
    order_items = history.where("order_id IS NOT NULL").select(
        "order_id", "order_item_id", "product_id"
    )
    numbered = with_global_row_number(
        order_items, [asc("order_id"), asc("order_item_id")]
    )
    next_items = numbered.selectExpr(
        "order_id", "position - 1 AS position", "product_id AS next_id"
    )
    pairs = numbered.join(next_items, ["order_id", "position"]).where(
        "product_id <> next_id"
    )
    symmetric_pairs = pairs.selectExpr(
        "stack(2, product_id, next_id, next_id, product_id) AS (origin, product_id)"
    )
    return materialize(
        symmetric_pairs.groupBy("origin", "product_id").agg(
            count("*").alias("meetings")
        )
    )


def _candidate_rank_ranges(
    user_products: DataFrame, related_products: DataFrame, top_k: int
) -> DataFrame:
    """Return the ``first`` and ``last`` candidate position, if any, for each ``user_id`` and owned ``origin``.

    Each customer gets one extra row, with a null ``is_owned``, for the best sellers.
    """
    product_counts = user_products.groupBy("user_id").agg(count("*").alias("products"))
    origin_ranges = related_products.groupBy("origin").agg(
        F.min("position").alias("first"), F.max("position").alias("last")
    )
    owned_origins = user_products.selectExpr(
        "user_id",
        "product_id AS origin",
        "true AS is_owned",
        "xxhash64(user_id, product_id) AS purchase",
    )
    # Nulls sort first, so the best sellers start at position 1.
    best_sellers_end = origin_ranges.where("origin IS NULL").select("last").scalar()
    spans = union_by_name(
        [
            join_dimensions(
                owned_origins,
                {"user_id": product_counts, "origin": origin_ranges},
                spread_by="purchase",
                how="left",
            ),
            product_counts.withColumns({"first": lit(1), "last": best_sellers_end}),
        ]
    )
    max_position = col("first") + col("products") + top_k - 1
    last = when(max_position.isNotNull(), least("last", max_position)).alias("last")
    is_large = col("user_id").isNull() | (col("products") > LARGE_ACCOUNT)
    return spans.select(
        "user_id", "origin", "is_owned", "first", last, is_large.alias("is_large")
    )


def _generate_candidates(spans: DataFrame, related_products: DataFrame) -> DataFrame:
    """Return each customer's candidate and owned products, repartitioned to keep partition sizes bounded.

    Related products are joined in pages and exploded only just before that shuffle, with the same number of tasks.
    A typical customer stays in one partition; a large account is salted by product ID, stored in ``part``.
    """
    (num_candidates,) = spans.selectExpr(
        "zeroifnull(sum(last - first + 1)) + count(is_owned)"
    ).first()
    num_partitions = max(
        spans.sparkSession.sparkContext.defaultParallelism,
        math.ceil(num_candidates / CANDIDATES_PER_TASK),
    )
    pages = related_products.groupBy(
        expr(f"position DIV {LEADS_PER_PAGE} AS page")
    ).agg(collect_list(struct("position", "product_id", "score")).alias("leads"))
    required_pages = spans.where("last IS NOT NULL").selectExpr(
        *("user_id", "is_large", "first", "last", "xxhash64(user_id, first) AS span"),
        f"explode(sequence(first DIV {LEADS_PER_PAGE}, last DIV {LEADS_PER_PAGE})) AS page",
    )
    scored_candidates = (
        join_dimensions(
            required_pages, {"page": pages}, spread_by="span", tasks=num_partitions
        )
        .select("user_id", "is_large", "first", "last", inline("leads"))
        .where("position BETWEEN first AND last")
        .select("user_id", "is_large", "product_id", "score")
    )
    owned_products = spans.where("is_owned").selectExpr(
        "user_id", "is_large", "origin AS product_id", "is_owned"
    )
    candidates = union_by_name([scored_candidates, owned_products]).withColumn(
        "part", when(col("is_large"), col("product_id"))
    )
    return candidates.drop("is_large").repartition(num_partitions, "user_id", "part")
