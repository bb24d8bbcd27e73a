"""Iterative algorithms on an undirected graph, represented as an edge list with columns ``a`` and ``b``.

Intermediate results are written to the shared checkpoint directory, so losing an executor only recomputes the steps
since the last checkpoint. No step collects all of a node's neighbours in a single task.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from tillhouse.operators.lookup import join_dimensions
from tillhouse.storage.scratch import Scratch, materialize

# Target shard size when salting a node's edges to spread them across tasks.
EDGES_PER_SHARD = 100_000

# Target number of edges per task, and per output file, as the graph shrinks with each iteration.
EDGES_PER_TASK = 250_000

CHECKPOINT_INTERVAL = 5


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return each non-isolated ``node`` with its ``component`` (the smallest node in it) and the component's ``size``."""
    membership_df = find_component_representatives(edges_df)
    components_df = membership_df.groupBy("leader").agg(
        F.min("node").alias("component"), count("*").alias("size")
    )
    return join_dimensions(
        membership_df, {"leader": components_df}, spread_by="node"
    ).drop("leader")


def find_component_representatives(edges_df: DataFrame) -> DataFrame:
    """Map each non-isolated ``node`` to a ``leader``, an arbitrary node that represents its whole component.

    Uses randomised contraction: each iteration assigns a new pseudo-random node order, merges each node into the
    minimum of itself and its neighbours, and continues on the contracted graph until no edges remain. Every component
    shrinks by a constant factor on average, so the number of iterations is logarithmic even for long chains.
    Intermediate checkpoints are deleted once they are no longer needed; only the result stays on disk.

    See Boegeholz, Brand and Todor, "In-database connected component analysis", ICDE 2020.
    """
    with Scratch(edges_df.sparkSession) as scratch:
        edges_df = scratch.materialize(edges_df.select("a", "b"))
        contractions = []
        while edge_count := edges_df.count():
            num_partitions = math.ceil(edge_count / EDGES_PER_TASK)
            min_order_key = F.min(
                least(
                    _random_order_key("node", len(contractions)),
                    _random_order_key("neighbour", len(contractions)),
                )
            )
            mapping_df = (
                _to_bidirectional_edges(edges_df)
                .groupBy("node")
                .agg(min_order_key["node"].alias("leader"))
            )
            mapping_df = scratch.materialize(mapping_df.coalesce(num_partitions))
            contractions.append((mapping_df, num_partitions))
            previous_edges_df, edges_df = edges_df, scratch.materialize(
                _contract_edges(edges_df, mapping_df).coalesce(num_partitions)
            )
            scratch.free(previous_edges_df)
        if not contractions:
            return materialize(edges_df.toDF("node", "leader"))

        # Compose the mappings in reverse, starting from the smallest graph, so that only the last joins are large.
        membership_df, _ = contractions.pop()
        for earlier_mapping_df, num_partitions in reversed(contractions):
            resolved_df = join_dimensions(
                earlier_mapping_df,
                {"leader": membership_df.toDF("leader", "root")},
                spread_by="node",
                how="left",
            )
            resolved_df = resolved_df.select(
                "node", coalesce("root", "leader").alias("leader")
            )
            previous_membership_df, membership_df = membership_df, scratch.materialize(
                resolved_df.coalesce(num_partitions)
            )
            scratch.free(earlier_mapping_df, previous_membership_df)
        return materialize(membership_df)


def pagerank(
    edges_df: DataFrame,
    iterations: int,
    damping: float = 0.85,
    links_per_shard: int = EDGES_PER_SHARD,
) -> DataFrame:
    """Return each non-isolated ``node`` with its degree (``neighbours``) and PageRank ``score``. Scores sum to 1.

    Scores are initialised uniformly. In each iteration, a node distributes its score to its neighbours in proportion
    to the edge ``weight``, which must be positive.
    """
    with Scratch(edges_df.sparkSession) as scratch:
        directed_edges_df = _to_bidirectional_edges(
            scratch.materialize(edges_df.select("a", "b", "weight"))
        )
        degree_aggregates = count("*").alias("neighbours"), F.sum("weight").alias(
            "strength"
        )
        nodes_df = scratch.materialize(
            directed_edges_df.groupBy("node").agg(*degree_aggregates)
        )
        uniform_score = 1 / max(nodes_df.count(), 1)

        num_shards = ceil(col("neighbours") / links_per_shard)
        sharded_edges_df = join_dimensions(
            directed_edges_df, {"node": nodes_df}, spread_by="neighbour"
        ).select(
            *directed_edges_df.columns,
            pmod(xxhash64("neighbour"), num_shards).alias("shard"),
        )
        score_per_weight = (col("score") / col("strength")).alias("per_weight")
        exploded_shards = explode(sequence(lit(0), num_shards - 1)).alias("shard")
        new_score = (
            (1 - damping) * uniform_score
            + damping * F.sum(col("weight") * col("per_weight"))
        ).alias("score")

        scores_df, checkpoints = nodes_df.withColumn("score", lit(uniform_score)), []
        for iteration in range(1, iterations + 1):
            contributions_df = sharded_edges_df.join(
                scores_df.select("node", score_per_weight, exploded_shards),
                ["node", "shard"],
            )
            # Edges are symmetric, so a node's incoming edges also give its degree and strength (weighted degree).
            scores_df = contributions_df.groupBy(col("neighbour").alias("node")).agg(
                *degree_aggregates, new_score
            )
            if iteration % CHECKPOINT_INTERVAL == 0 and iteration < iterations:
                scores_df = scratch.materialize(scores_df)
                scratch.free(*checkpoints)
                checkpoints = [scores_df]
        return materialize(scores_df.drop("strength"))


def _to_bidirectional_edges(edges_df: DataFrame) -> DataFrame:
    """Return every edge in both directions, with columns ``node`` and ``neighbour``."""
    return edges_df.selectExpr(
        "stack(2, a, b, b, a) AS (node, neighbour)", "* EXCEPT (a, b)"
    )


def _random_order_key(column: str, seed: int) -> Column:
    return struct(xxhash64(column, lit(seed)).alias("place"), col(column).alias("node"))


def _contract_edges(edges_df: DataFrame, mapping_df: DataFrame) -> DataFrame:
    """Replace each endpoint with its representative, then drop self-loops and duplicate edges."""
    endpoint_lookups = {
        "a": mapping_df.toDF("a", "leader_a"),
        "b": mapping_df.toDF("b", "leader_b"),
    }
    relabelled_df = join_dimensions(
        edges_df.withColumn("edge", xxhash64("a", "b")),
        endpoint_lookups,
        spread_by="edge",
    )
    contracted_df = relabelled_df.where("leader_a <> leader_b")
    return contracted_df.selectExpr(
        "least(leader_a, leader_b) AS a", "greatest(leader_a, leader_b) AS b"
    ).distinct()
