"""Hash-partitioned count tables, and joins of locally counted keys to their global totals, using packed array rows.

Keys are hashes, and a *bucket* is a key range. A *sender* is a map-side block that has counted its own keys. A *part*
is a row holding one sender's keys in one bucket and their counts, both compressed. Parts are shuffled by bucket and
summed by key to form that partition of the count table, then each part's keys are joined to it.

If every sender had a part in every bucket, parts would shrink to single keys as the corpus grows. When there are too
many buckets, tree aggregation is used instead: senders are grouped into *teams* that pre-aggregate their counts, and
each team acts as one sender at the next level.
"""

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillhouse.session import get_shuffle_partitions

# The low bits of a key hold the hash, and the high bits hold the table index.
KEY_BITS = 56

PARTS_SCHEMA = "sender int, bucket int, keys binary, counts binary"
_TOTALS_SCHEMA = "sender int, bucket int, totals binary"


@dataclass(frozen=True)
class PartitionConfig:
    """Partition sizing settings. They do not affect results.

    Attributes:
        block_bytes: Bytes of text per sender. A task needs about 12 times this much memory.
        keys_per_bucket: Target number of key occurrences per task. Each needs up to 40 bytes of memory.
        fan_out: Maximum number of buckets per table that a sender splits its keys into. The defaults are enough
            for 50 GB of text, or 100 TB with one level of pre-aggregation.
    """

    block_bytes: int = 12 << 20
    keys_per_bucket: int = 4_000_000
    fan_out: int = 2048

    def splits(self, occurrences: int) -> list[int]:
        """Return the fan-out at each aggregation level: buckets per table first, then sub-buckets per bucket."""
        num_buckets = max(math.ceil(occurrences / self.keys_per_bucket), 1)
        num_levels = 1
        while self.fan_out**num_levels < num_buckets:
            num_levels += 1
        return [math.ceil(num_buckets ** (1 / num_levels))] * num_levels


def join_totals(
    parts: DataFrame, num_tables: int, splits: Sequence[int], level: int = 1
) -> DataFrame:
    """Return each part's ``sender``, ``bucket`` and the ``totals`` of its keys across all senders, in key order."""
    buckets_per_table = math.prod(splits[:level])
    num_teams = math.prod(splits[level:])
    if level == len(splits):
        return (
            repartition_round_robin(parts, "bucket", num_tables * buckets_per_table)
            .groupBy("bucket")
            .applyInArrow(_join_local_totals, _TOTALS_SCHEMA)
        )

    grouped_parts = parts.withColumn("team", col("sender") % num_teams).groupBy(
        "team", "bucket"
    )
    combined_parts = grouped_parts.applyInArrow(
        lambda group: _combine_parts(group, splits[level], buckets_per_table),
        PARTS_SCHEMA,
    )
    sub_bucket_totals = join_totals(
        combined_parts, num_tables, splits, level + 1
    ).selectExpr(
        "sender AS team",
        f"int(bucket DIV {splits[level]}) AS bucket",
        "bucket AS finer_bucket",
        "totals",
    )
    return grouped_parts.cogroup(
        sub_bucket_totals.groupBy("team", "bucket")
    ).applyInArrow(_join_sub_bucket_totals, _TOTALS_SCHEMA)


def repartition_round_robin(df: DataFrame, id_column: str, numbers: int) -> DataFrame:
    """Assign ``numbers`` consecutive IDs to partitions round-robin. Hashing a few large groups would cause skew."""
    return df.repartitionById(
        max(min(numbers, get_shuffle_partitions(df.sparkSession)), 1), col(id_column)
    )


def split_into_parts(
    sender: int,
    keys: np.ndarray,
    counts: np.ndarray,
    buckets: range,
    buckets_per_table: int,
) -> pa.RecordBatch:
    """Split sorted distinct keys, all within ``buckets``, into :data:`PARTS_SCHEMA` rows. Keys are delta-encoded."""
    starts = np.searchsorted(
        keys, [(bucket << KEY_BITS) // buckets_per_table for bucket in buckets]
    )
    slices = {
        bucket: slice(*bounds)
        for bucket, bounds in zip(buckets, pairwise([*starts, len(keys)]))
        if bounds[0] < bounds[1]
    }
    return pa.record_batch(
        {
            "sender": np.full(len(slices), sender, np.int32),
            "bucket": np.fromiter(slices, np.int32),
            "keys": _pack_arrays(
                np.diff(keys[key_slice], prepend=0) for key_slice in slices.values()
            ),
            "counts": _pack_arrays(counts[key_slice] for key_slice in slices.values()),
        }
    )


class _CountPartition:
    """Counts summed by key over a set of parts from one bucket, with each part's row indices into those sums."""

    def __init__(self, parts: pa.Table):
        keys = np.concatenate([np.cumsum(unpack(deltas)) for deltas in parts["keys"]])
        indices = dense_rank_keys(keys) - 1
        self.keys = keys[is_run_start(keys)]
        self.sums = np.zeros_like(self.keys)
        self._parts = parts
        self._rows = []
        for counts in map(unpack, parts["counts"]):
            part_indices, indices = np.split(indices, [len(counts)])
            self.sums[part_indices] += counts
            self._rows.append(part_indices)

    def join(self, totals: np.ndarray) -> pa.Table:
        """Return one row per part with the packed totals of its keys."""
        joined = _pack_arrays(totals[indices] for indices in self._rows)
        return self._parts.select(["sender", "bucket"]).append_column("totals", joined)


def _join_local_totals(parts: pa.Table) -> pa.Table:
    partition = _CountPartition(parts)
    return partition.join(partition.sums)


def _join_sub_bucket_totals(parts: pa.Table, answers: pa.Table) -> pa.Table:
    return _CountPartition(parts).join(
        np.concatenate([*map(unpack, answers.sort_by("finer_bucket")["totals"])])
    )


def _combine_parts(parts: pa.Table, fan_out: int, buckets_per_table: int) -> pa.Table:
    """Sum a team's counts in one bucket and split the result into parts across ``fan_out`` sub-buckets."""
    partition = _CountPartition(parts)
    team = parts["team"][0].as_py()
    first_bucket = parts["bucket"][0].as_py() * fan_out
    sub_parts = split_into_parts(
        team,
        partition.keys,
        partition.sums,
        range(first_bucket, first_bucket + fan_out),
        buckets_per_table * fan_out,
    )
    return pa.Table.from_batches([sub_parts])


def dense_rank_keys(keys: np.ndarray, after: int = 0) -> np.ndarray:
    """Return each key's dense rank, starting at ``after + 1``, or 0 for the sentinel -1. Sorts ``keys`` in place."""
    sort_order = np.argsort(keys).astype(np.int32)
    keys.sort()
    is_valid = keys >= 0
    ranks = np.empty_like(sort_order)
    ranks[sort_order] = (
        np.cumsum(is_run_start(keys) & is_valid, dtype=np.int32) + after
    ) * is_valid
    return ranks


def is_run_start(keys: np.ndarray) -> np.ndarray:
    """Return a mask marking the first key in each run of equal keys."""
    return np.append(True, keys[1:] != keys[:-1])[: len(keys)]


def pack(numbers: np.ndarray) -> bytes:
    """Compress 64-bit integers with Zstandard after a byte shuffle, which groups their bytes by significance."""
    byte_planes = numbers.astype("<i8", copy=False).view(np.uint8).reshape(-1, 8).T
    return zstandard.compress(byte_planes.tobytes(), level=1)


def unpack(packed: pa.BinaryScalar) -> np.ndarray:
    """Decompress an array produced by :func:`pack`."""
    byte_planes = np.frombuffer(
        zstandard.decompress(packed.as_buffer()), np.uint8
    ).reshape(8, -1)
    return np.stack(byte_planes, axis=1).view("<i8").ravel()


def _pack_arrays(arrays: Iterable[np.ndarray]) -> pa.Array:
    return pa.array(map(pack, arrays), pa.binary())
