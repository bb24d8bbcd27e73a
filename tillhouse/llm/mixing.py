"""Curriculum-based data mixing: decide how much of each source a training run samples, and in what order.

Each source has a weight schedule over the run, from position 0 to position 1. The integral of the schedule sets the
source's share of the token budget, and its cumulative integral gives the source's token demand up to any position. Each
source's documents are queued in a seeded random order. Inverting the cumulative demand at a document's token offset in
the queue gives its position, and a single range-partitioned sort by position interleaves all sources.

Documents are never split: one is sampled each time the demand reaches its midpoint. Each source therefore ends within
half a document of its target, and no document is repeated until all others from its source have been sampled.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    ceil,
    col,
    count_if,
    greatest,
    least,
    lit,
    posexplode,
    shiftright,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from tillhouse.llm.columns import unpack_columns, pack_columns
from tillhouse.session import get_shuffle_partitions
from tillhouse.storage.scratch import materialize

# Minimum number of hash ranges per shuffle partition for each source's queue. The value does not affect the mix plan.
RANGES_PER_PARTITION = 4


def schedule(*points: tuple[float, float]) -> Column:
    """A weight that runs in straight lines through ``(position, weight)`` points, from position 0 to position 1.

    Two points at one position make a step.
    """
    positions, weights = zip(*points)
    if (
        positions[0] != 0
        or positions[-1] != 1
        or list(positions) != sorted(positions)
        or min(weights) < 0
    ):
        raise ValueError(
            "a schedule runs from position 0 to position 1, and has no negative weight"
        )
    points_array = array(
        *(
            struct(lit(float(position)), lit(float(weight)))
            for position, weight in points
        )
    )
    return points_array.cast("array<struct<position: double, weight: double>>")


def source_sizes(
    docs: DataFrame, size: str = "size", source: str = "source"
) -> DataFrame:
    """Return the total ``source_size`` per ``source``, including the null source. Null or negative sizes count as 0."""
    return docs.groupBy(col(source).alias("source")).agg(
        F.sum(_non_negative_size(size)).alias("source_size")
    )


def source_targets(
    sources: DataFrame, budget_share: float, max_epochs: int
) -> DataFrame:
    """Add a ``target`` token count to ``sources``, which has one row per source with ``source_size`` and ``schedule``.

    The budget is ``budget_share`` times the total size, allocated in proportion to the integrals of the schedules. Each
    target is capped at ``max_epochs`` times the source size, and the excess is redistributed by weight until no source
    exceeds its cap. Any budget left once all positively weighted sources are capped stays unallocated. A null schedule
    has zero weight.
    """
    weight = aggregate(
        _pieces("schedule"), lit(0.0), lambda acc, segment: acc + segment["area"]
    )
    weighted_sources = materialize(
        sources.select(
            "source", "source_size", "schedule", zeroifnull(weight).alias("weight")
        )
    )
    cap = col("source_size") * float(max_epochs)
    weight = col("weight")

    # Water-filling: raise the tokens per unit of weight as sources reach their caps, until no new source is capped.
    tokens_per_weight, prev_num_capped = 0.0, None
    while True:
        is_capped = cap <= tokens_per_weight * weight
        num_capped, remaining_budget, uncapped_weight = weighted_sources.agg(
            count_if(is_capped),
            budget_share * F.sum("source_size")
            - F.sum(when(is_capped, cap).otherwise(0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if num_capped == prev_num_capped or not uncapped_weight:
            return weighted_sources.withColumn(
                "target", least(cap, tokens_per_weight * weight)
            )
        tokens_per_weight = max(tokens_per_weight, remaining_budget / uncapped_weight)
        prev_num_capped = num_capped


def plan_mix(
    docs: DataFrame,
    targets: DataFrame,
    size: str = "size",
    source: str = "source",
    seed: int = 0,
) -> DataFrame:
    """Add ``source_size``, ``target`` and ``positions`` to each document, with one position per time it is sampled.

    ``targets`` is the output of :func:`source_targets`. Documents with no tokens, or whose source has no target, get no
    positions. Duplicate rows are treated as separate documents. The result is deterministic given the rows and
    ``seed``, except that rows with the same source, ``doc_id`` and size may swap positions.

    Queue offsets are running sums, computed per hash range so that a very large source is spread across all tasks.
    """
    sort_key = xxhash64("doc_id", _non_negative_size(size), lit(seed))
    range_bits = math.ceil(
        math.log2(RANGES_PER_PARTITION * get_shuffle_partitions(docs.sparkSession))
    )
    # Wrap the source in a struct to make the join key null-safe.
    keyed_docs = pack_columns(
        docs,
        queue=struct(col(source).alias("source")),
        stretch=shiftright(sort_key, 64 - range_bits),
        draw=sort_key,
        size=_non_negative_size(size),
    )
    hash_ranges = keyed_docs.groupBy("queue", "stretch").agg(
        F.sum("size").alias("size")
    )
    hash_ranges = hash_ranges.select(
        "queue",
        "stretch",
        _exclusive_running_sum(["queue"], "stretch").alias("stretch_offset"),
    )
    keyed_targets = targets.select(
        struct("source").alias("queue"),
        "source_size",
        "target",
        "weight",
        _pieces("schedule").alias("pieces"),
    )
    docs_with_offsets = keyed_docs.withColumn(
        "offset", _exclusive_running_sum(["queue", "stretch"], "draw")
    ).join(hash_ranges.join(keyed_targets, "queue"), ["queue", "stretch"], "left")

    midpoint = col("stretch_offset") + col("offset") + col("size") / 2
    num_epochs = when(
        col("size") > 0, ceil(try_divide(col("target") - midpoint, col("source_size")))
    )
    positions = transform(
        array_repeat(midpoint, greatest(num_epochs, lit(0)).cast("int")),
        lambda offset, epoch: _position(
            (offset + epoch * col("source_size")) / col("target") * col("weight")
        ),
    )
    return unpack_columns(
        docs_with_offsets.withColumn("positions", positions),
        "source_size",
        "target",
        "positions",
    )


def training_order(plan: DataFrame) -> DataFrame:
    """Explode a :func:`plan_mix` result into one row per sample, with ``epoch`` and ``position``, in training order.

    The sort is range-partitioned, so output files preserve the order when read in filename order.
    """
    samples = pack_columns(
        plan.drop("source_size", "target"),
        doc_id=col("doc_id"),
        positions=col("positions"),
    )
    samples = samples.select(
        "row", "doc_id", posexplode("positions").alias("epoch", "position")
    )
    return (
        unpack_columns(samples, "epoch", "position")
        .drop("positions")
        .orderBy("position", "doc_id", "epoch")
    )


def _non_negative_size(column: str) -> Column:
    return greatest(col(column).cast("long"), lit(0))


def _exclusive_running_sum(partition_cols: Sequence[str], order_col: str) -> Column:
    window = (
        Window.partitionBy(*partition_cols)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.sum("size").over(window) - col("size")


def _pieces(schedule_col: str) -> Column:
    """Return the linear segments of a schedule that have a positive area."""

    def build_segment(start: Column, end: Column) -> Column:
        width = end["position"] - start["position"]
        return struct(
            start["position"].alias("position"),
            start["weight"].alias("weight"),
            try_divide(end["weight"] - start["weight"], width).alias("slope"),
            (width * (start["weight"] + end["weight"]) / 2).alias("area"),
        )

    return F.filter(
        zip_with(
            schedule_col, F.slice(schedule_col, 2, F.size(schedule_col)), build_segment
        ),
        lambda segment: segment["area"] > 0,
    )


def _position(demand: Column) -> Column:
    """Return the position where the area under ``pieces`` reaches ``demand``, solving a quadratic within a segment."""

    def consume_segment(state: Column, segment: Column) -> Column:
        area = least(state["demand"], segment["area"])
        weight = segment["weight"]
        # This form of the quadratic formula is also valid when the slope is zero.
        width = (
            2
            * area
            / (
                weight
                + sqrt(greatest(weight**2 + 2 * segment["slope"] * area, lit(0.0)))
            )
        )
        next_state = struct(
            (state["demand"] - area).alias("demand"),
            (segment["position"] + width).alias("position"),
        )
        return when(state["demand"] > 0, next_state).otherwise(state)

    return aggregate(
        "pieces",
        struct(demand.alias("demand"), lit(0.0).alias("position")),
        consume_segment,
    )["position"]
