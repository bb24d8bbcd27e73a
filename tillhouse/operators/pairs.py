"""Find item pairs that co-occur in at least two baskets, using an exact set-overlap join with prefix filtering.

Enumerating all pairs in every basket is quadratic in the size of the largest basket. Instead, baskets are ordered by
size and each item is excluded from the last basket that contains it. Two items with two common baskets still co-occur
in the earlier one, so no result is lost. A verification join then recovers the one co-occurrence that may be missing.

As a result, the largest basket generates no pairs, and any other basket only pairs items that also appear in a larger
one. Items that reappear in the same larger basket are result pairs, so the cost of large baskets is tied to the output
size.

See Chaudhuri, Ganti and Kaushik, "A Primitive Operator for Similarity Joins in Data Cleaning", ICDE 2006.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tillhouse.operators.lookup import join_dimensions
from tillhouse.session import get_shuffle_partitions
from tillhouse.storage.scratch import materialize

# Approximate block size for splitting a basket's items, so that each pair of blocks can be joined in a separate task.
ITEMS_PER_BLOCK = 256


def find_frequent_pairs(
    basket_items: DataFrame, block_items: int = ITEMS_PER_BLOCK
) -> DataFrame:
    """Return pairs ``item_a < item_b`` with at least two ``shared`` baskets, along with each item's basket count.

    ``basket_items`` must contain distinct, non-null ``basket`` and ``item`` rows. It is read several times, so
    materialize it first.
    """
    candidates = _count_cooccurrences(_build_prefixes(basket_items), block_items)

    # Of the two items' last baskets, only the earlier one can contain both items.
    a_ends_first = col("a.last") <= col("b.last")
    probes = candidates.withColumns(
        {
            "basket": least("a.last", "b.last")["basket"],
            "item": when(a_ends_first, col("b.item")).otherwise(col("a.item")),
        }
    )
    verified = probes.join(
        basket_items.withColumn("met", lit(1)), ["basket", "item"], "left"
    )
    return verified.selectExpr(
        "a.item AS item_a",
        "b.item AS item_b",
        "meetings + coalesce(met, 0) AS shared",
        "a.baskets AS baskets_a",
        "b.baskets AS baskets_b",
    ).where("shared >= 2")


def _build_prefixes(basket_items: DataFrame) -> DataFrame:
    """Drop each item from its last basket, and add the basket size and the item's basket count and last basket."""
    basket_sizes = basket_items.groupBy("basket").agg(count("*").alias("size"))
    with_sizes = materialize(
        join_dimensions(basket_items, {"basket": basket_sizes}, spread_by="item")
    )
    item_stats = with_sizes.groupBy("item").agg(
        count("*").alias("baskets"), F.max(struct("size", "basket")).alias("last")
    )
    return join_dimensions(
        with_sizes.where("size > 1"), {"item": item_stats}, spread_by="basket"
    ).where("basket <> last.basket")


def _count_cooccurrences(prefixes: DataFrame, block_items: int) -> DataFrame:
    """Count the baskets in which each item pair (``a``, ``b``) co-occurs, using a blocked self-join."""
    num_blocks = ceil(col("size") / block_items)
    replicated = prefixes.select(
        "basket",
        struct("item", "baskets", "last").alias("member"),
        pmod(xxhash64("item"), num_blocks).alias("own_block"),
        explode(sequence(lit(0), num_blocks - 1)).alias("other_block"),
    )
    join_keys = ["basket", "block_a", "block_b"]
    # Block pairs are small but can produce many rows. An explicit partition count stops AQE from coalescing them by size.
    left = replicated.toDF("basket", "a", "block_a", "block_b").repartition(
        get_shuffle_partitions(replicated.sparkSession), *join_keys
    )
    right = replicated.toDF("basket", "b", "block_b", "block_a")
    return (
        left.join(right, join_keys)
        .where("a.item < b.item")
        .groupBy("a", "b")
        .agg(count("*").alias("meetings"))
    )
