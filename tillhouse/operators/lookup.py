"""Skew-aware fact-to-dimension joins, for facts dominated by a few hot keys such as the guest account."""

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
    zeroifnull,
)

from tillhouse.session import get_shuffle_partitions

# A key is hot if its rows exceed this fraction of a shuffle partition, so there are at most two hot keys per partition.
HOT_KEY_PARTITION_FRACTION = 0.5

# Fraction of fact rows sampled to detect hot keys. The estimate only affects partitioning: every row is still joined.
SAMPLE_FRACTION = 0.01

# Keys with fewer sampled rows are too small to cause skew, regardless of their share of the sample.
MIN_SAMPLED_ROWS = 3

# Salts are hash-partitioned. With only one salt per partition, collisions would load the partitions unevenly.
SALTS_PER_PARTITION = 8

# Maximum size of a broadcast key bitmap in 64-bit words, regardless of the number of keys.
BITMAP_WORDS = 2**20


def join_dimensions(
    facts: DataFrame,
    dimensions: Mapping[str, DataFrame],
    spread_by: str,
    how: str = "inner",
    condition: str = "true",
    tasks: int | None = None,
) -> DataFrame:
    """Join the facts to each dimension, salting hot keys to mitigate skew.

    Spark broadcasts dimensions within the broadcast threshold, which avoids shuffling the facts. Larger dimensions use
    a salted shuffle join: each hot key gets salts in proportion to its row count, and only the dimension rows of hot
    keys are replicated per salt. Because the salt is part of the join key, downstream stages do not inherit a
    partitioning on the unsalted key, and adaptive query execution (AQE) can still split any remaining skew.

    Args:
        facts: The large side of the join.
        dimensions: Maps each join key in ``facts`` to a dimension with a column of the same name.
        spread_by: A fact column with high cardinality within each hot key, usually the id. The salt is its hash, so
            partitioning is deterministic across task retries.
        how: ``"inner"`` drops unmatched fact rows and ``"left"`` keeps them.
        condition: An additional SQL join condition.
        tasks: Number of partitions for the last shuffle, if there is one. AQE sizes tasks by their input, which makes
            them too large when the join makes the rows several times wider.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"a lookup is 'inner' or 'left', not {how!r}")
    shuffle_keys = [
        key for key, dimension in dimensions.items() if not fits_broadcast(dimension)
    ]
    hot_keys = find_hot_keys(facts, shuffle_keys, spread_by) if shuffle_keys else {}
    for key, dimension in dimensions.items():
        dimension = dimension.withColumnRenamed(key, "_key")
        join_condition = f"{key} = _key AND ({condition})"
        if key in shuffle_keys:
            facts, dimension = _add_salt_columns(
                facts, dimension, key, hot_keys[key], spread_by
            )
            join_condition += " AND _fact_salt = _dimension_salt"
            if tasks and key == shuffle_keys[-1]:
                facts = facts.repartition(tasks, key, "_fact_salt")
                dimension = dimension.repartition(tasks, "_key", "_dimension_salt")
        facts = facts.join(dimension, expr(join_condition), how).drop(
            "_key", "_fact_salt", "_dimension_salt"
        )
    return facts


def flag_possible_matches(
    facts: DataFrame, keys: Mapping[str, DataFrame], flag_column: str
) -> DataFrame:
    """Add a boolean ``flag_column`` marking the fact rows that may match one of the given keys.

    Keys are hashed into a bounded, broadcast bitmap (a single-hash Bloom filter), so the facts are not shuffled. There
    are no false negatives, but the false positive rate grows with the number of keys. Rows with the same key values
    always get the same flag, even across tables.

    Args:
        keys: Maps each key column in ``facts`` to a DataFrame with a column of the same name and type.
    """
    facts = facts.withColumn(flag_column, lit(False))
    for key, keys_df in keys.items():
        word_index = expr(f"pmod(shiftright(xxhash64({key}), 6), {BITMAP_WORDS})")
        bit_mask = expr(f"shiftleft(1L, int(xxhash64({key}) & 63))")
        bitmap = keys_df.groupBy(word_index.alias("_word")).agg(
            bit_or(bit_mask).alias("_bits")
        )
        is_bit_set = zeroifnull("_bits").bitwiseAND(bit_mask) != 0
        joined = facts.join(broadcast(bitmap), word_index == col("_word"), "left")
        facts = joined.withColumn(flag_column, col(flag_column) | is_bit_set).drop(
            "_word", "_bits"
        )
    return facts


def fits_broadcast(df: DataFrame) -> bool:
    """Whether Spark's size estimate of ``rows`` is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold


def estimate_num_tasks(facts: DataFrame, bytes_per_task: int) -> int | None:
    """Estimate a task count from the largest input table, or ``None`` if its size is unknown or one per core suffices."""
    spark = facts.sparkSession
    leaves = facts._jdf.queryExecution().optimizedPlan().collectLeaves()
    max_bytes = max(leaves.apply(i).stats().sizeInBytes() for i in range(leaves.size()))
    has_stats = (
        max_bytes < spark._jsparkSession.sessionState().conf().defaultSizeInBytes()
    )
    tasks = math.ceil(max_bytes / bytes_per_task)
    return (
        min(tasks, get_shuffle_partitions(spark))
        if has_stats and tasks > spark.sparkContext.defaultParallelism
        else None
    )


def find_hot_keys(
    facts: DataFrame, keys: Sequence[str], spread_by: str
) -> dict[str, dict[object, float]]:
    """Return the hot values of each key column, mapped to their load: the number of shuffle partitions each would fill.

    Rows are sampled by a hash of ``spread_by``. Unlike ``sample``, this is a filter that Spark can push down through
    upstream transformations, which avoids recomputing all of the facts.
    """
    num_partitions = get_shuffle_partitions(facts.sparkSession)
    sampled = facts.where(
        xxhash64(spread_by, lit("profile")) > int(2**63 * (1 - 2 * SAMPLE_FRACTION))
    )
    counts = sampled.groupingSets([[], *([key] for key in keys)], *keys).agg(
        count("*").alias("facts")
    )
    # One row for the grand total, which sorts first, plus the maximum possible number of hot keys.
    max_rows = 1 + int(len(keys) * num_partitions / HOT_KEY_PARTITION_FRACTION)
    top_counts = (
        counts.where(col("facts") >= MIN_SAMPLED_ROWS)
        .orderBy(desc("facts"))
        .take(max_rows)
    )
    loads = [
        (row, num_partitions * row.facts / top_counts[0].facts) for row in top_counts
    ]
    return {
        key: {
            row[key]: load
            for row, load in loads
            if load > HOT_KEY_PARTITION_FRACTION and row[key] is not None
        }
        for key in keys
    }


def _add_salt_columns(
    facts: DataFrame,
    dimension: DataFrame,
    key: str,
    hot_keys: Mapping[object, float],
    spread_by: str,
) -> tuple[DataFrame, DataFrame]:
    # Salt null keys across all partitions. They never match, but a left join keeps them and would send them to one task.
    num_null_salts = SALTS_PER_PARTITION * get_shuffle_partitions(facts.sparkSession)
    num_salts = when(col(key).isNull(), num_null_salts).otherwise(
        _num_salts(key, hot_keys)
    )
    return (
        facts.withColumn(
            "_fact_salt", pmod(xxhash64(spread_by), num_salts).cast("int")
        ),
        dimension.withColumn(
            "_dimension_salt",
            explode(sequence(lit(0), _num_salts("_key", hot_keys) - 1)),
        ),
    )


def _num_salts(key: str, hot_keys: Mapping[object, float]) -> Column:
    """Return each key's salt count, rounded up to a power of two so that a few ``isin`` checks cover all keys."""
    keys_by_num_salts = defaultdict(list)
    for value, load in hot_keys.items():
        keys_by_num_salts[2 ** math.ceil(math.log2(SALTS_PER_PARTITION * load))].append(
            value
        )
    return coalesce(
        *(
            when(col(key).isin(values), num_salts)
            for num_salts, values in keys_by_num_salts.items()
        ),
        lit(1),
    )
