"""Join every n-gram in a corpus to its count in a hash-partitioned table.

With one Spark row per n-gram, a trigram model would shuffle ten times the size of the corpus. The DataFrames here are
therefore column-packed: each row holds the compressed columns of many n-grams, and Spark partitions those rows.

1. Documents are grouped into *blocks* and dictionary-encoded as word IDs.
2. Each block is exploded into n-grams, which are pre-aggregated within the block. An n-gram is shuffled once per block,
   regardless of its frequency.
3. The n-grams are joined to the hash-partitioned table of their global counts; see :mod:`.count_tables`.
4. The counts are joined back to their blocks and mapped to each n-gram occurrence.

N-grams are keyed by a :data:`KEY_BITS`-bit hash. With a trillion distinct n-grams, about one in 70,000 collides and
shares its count with another.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    inline,
    sort_array,
    spark_partition_id,
    struct,
    when,
)
from xxhash import xxh3_64_intdigest

from tillhouse.llm.count_tables import (
    KEY_BITS,
    PARTS_SCHEMA,
    PartitionConfig,
    repartition_round_robin,
    join_totals,
    dense_rank_keys,
    is_run_start,
    pack,
    split_into_parts,
    unpack,
)
from tillhouse.llm.shards import compute_shard_ranges, build_shard
from tillhouse.storage.scratch import materialize

# Approximate number of word occurrences in each batch that a block returns to Spark.
WORDS_PER_BATCH = 100_000

# Odd multipliers for 64-bit hash mixing.
_HASH_MULTIPLIERS = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9)


def with_ngram_counts(
    texts: DataFrame, order: int, layout: PartitionConfig = PartitionConfig()
) -> DataFrame:
    """For each word in each document, count how often the n-grams ending at it occur in all *other* counted documents.

    ``texts`` must have ``doc_id``, a non-null ``text`` and two flags: ``counted`` (the row contributes to the counts)
    and ``wanted`` (the row is included in the output). The result has one row per ``wanted`` row, keyed by ``block``
    and ``place``. It contains ``doc_id``, ``corpus_words`` (the total words in the other counted rows) and ``ngrams``,
    an array with one struct per word. Each struct has a ``count_n`` field for every n up to ``order``, which is 0 if
    the word has too few preceding words in its document.
    """
    id_type = texts.schema["doc_id"].dataType.simpleString()
    docs_schema = f"docs array<struct<doc_id: {id_type}, counted: boolean, wanted: boolean, n_words: bigint>>"
    to_blocks = partial(_encode_blocks, layout.block_bytes)
    blocks = texts.mapInArrow(
        to_blocks, f"{docs_schema}, vocabulary binary, words binary, turn bigint"
    )
    # Materialize the blocks so that both downstream consumers see the same data, even if a task is retried.
    blocks = materialize(blocks.withColumn("task", spark_partition_id()))
    block_stats = blocks.select("task", "turn", inline("docs")).agg(
        F.max("task") + 1,
        F.max("turn") + 1,
        F.sum("n_words"),
        F.sum(when(col("counted"), col("n_words"))),
    )
    num_tasks, blocks_per_task, total_words, counted_words = (
        value or 0 for value in block_stats.first()
    )
    blocks = blocks.withColumn(
        "block", (col("turn") * num_tasks + col("task")).cast("int")
    ).drop("task", "turn")

    splits = layout.splits(total_words)
    partial_counts = blocks.mapInArrow(
        partial(_emit_ngram_counts, order, splits[0]), PARTS_SCHEMA
    )
    joined = join_totals(partial_counts, order, splits).withColumnRenamed(
        "sender", "block"
    )

    # The collected list holds one count per distinct n-gram in the block, so it is bounded by the block size.
    sorted_totals = sort_array(collect_list(struct("bucket", "totals")))[
        "totals"
    ].alias("totals")
    totals = (
        repartition_round_robin(joined, "block", num_tasks * blocks_per_task)
        .groupBy("block")
        .agg(sorted_totals)
    )
    blocks_with_totals = repartition_round_robin(
        blocks, "block", num_tasks * blocks_per_task
    ).join(totals.hint("merge"), "block", "left")
    count_fields = ", ".join(f"count_{n}: bigint" for n in range(1, order + 1))
    docs_with_counts = blocks_with_totals.mapInArrow(
        partial(_map_counts_to_words, order),
        f"block bigint, place bigint, doc_id {id_type}, own_words bigint, ngrams array<struct<{count_fields}>>",
    )
    corpus_words = (counted_words - col("own_words")).alias("corpus_words")
    return docs_with_counts.select("block", "place", "doc_id", corpus_words, "ngrams")


class _DocumentBlock:
    """A decoded block. Its documents are processed in batches where that avoids allocating a full per-word array."""

    def __init__(self, row: pa.StructScalar):
        self.number = row["block"].as_py()
        self.docs = row["docs"].values
        self.lengths = self.docs.field("n_words").to_numpy()
        self.bounds = np.concatenate([[0], np.cumsum(self.lengths)])
        self.is_counted = self.docs.field("counted").to_numpy(zero_copy_only=False)
        self._vocabulary = unpack(row["vocabulary"]).view(np.uint64)
        self._words = unpack(row["words"]).astype(np.int32)

    def batches(self) -> Iterator[tuple[slice, slice]]:
        """Yield a ``(document slice, word slice)`` pair for each batch."""
        starts = np.flatnonzero(
            np.diff(self.bounds[:-1] // WORDS_PER_BATCH, prepend=-1)
        ).tolist()
        for start, end in pairwise([*starts, len(self.lengths)]):
            yield slice(start, end), slice(self.bounds[start], self.bounds[end])

    def keys(self, n: int) -> np.ndarray:
        """Return the key of the n-gram ending at each word, or -1 if too few words precede it in its document.

        The upper bits of a key encode n, so concatenating the sorted keys of each order gives a sorted array.
        """
        keys = np.empty(len(self._words), np.int64)
        for doc_slice, word_slice in self.batches():
            hashes = word_hashes = self._vocabulary[self._words[word_slice]]
            for _ in range(n - 1):
                prefix_hashes = np.roll(hashes, 1) * _HASH_MULTIPLIERS[0]
                hashes = (
                    (prefix_hashes ^ (prefix_hashes >> 32)) + word_hashes
                ) * _HASH_MULTIPLIERS[1]
            offset_in_doc = np.arange(word_slice.start, word_slice.stop) - np.repeat(
                self.bounds[doc_slice], self.lengths[doc_slice]
            )
            batch_keys = (hashes >> (64 - KEY_BITS)).view(np.int64) + (
                (n - 1) << KEY_BITS
            )
            keys[word_slice] = np.where(offset_in_doc >= n - 1, batch_keys, -1)
        return keys

    def counts(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted distinct keys of order n and the number of times each occurs in the counted documents."""
        keys = self.keys(n)
        counted_keys = (
            keys
            if self.is_counted.all()
            else np.sort(keys[np.repeat(self.is_counted, self.lengths)])
        )
        keys.sort()
        distinct_keys = keys[is_run_start(keys) & (keys >= 0)]
        return distinct_keys, np.diff(
            np.searchsorted(counted_keys, distinct_keys), append=len(counted_keys)
        )


def _encode_blocks(
    block_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one row per block, with its index within the task in ``turn``."""
    for block_idx, docs in enumerate(
        batch[row_range]
        for batch in batches
        for row_range in compute_shard_ranges(batch["text"], block_bytes)
    ):
        yield _encode_block(docs).append_column("turn", pa.array([block_idx]))
    # Later steps on this worker allocate through NumPy, which cannot reuse memory held by Arrow's pool.
    pa.default_memory_pool().release_unused()


def _encode_block(batch: pa.RecordBatch) -> pa.RecordBatch:
    shard = build_shard(batch["text"])
    docs = (
        batch.drop_columns("text")
        .append_column("n_words", pa.array(np.diff(shard.bounds)))
        .to_struct_array()
    )
    vocabulary_bytes = shard.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxh3_64_intdigest, vocabulary_bytes), np.uint64)
    # Assign word IDs by descending frequency so that most words fit in one byte.
    by_frequency = np.argsort(-np.bincount(shard.words), kind="stable")
    packed = {
        "vocabulary": [pack(hashes[by_frequency])],
        "words": [pack(np.argsort(by_frequency)[shard.words])],
    }
    return pa.record_batch(
        {"docs": pa.ListArray.from_arrays([0, len(docs)], docs), **packed}
    )


def _emit_ngram_counts(
    order: int, per_table: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each block's distinct n-grams and partial counts, split into parts of the count table for their order."""
    for block in map(_DocumentBlock, _rows(batches)):
        for n in range(1, order + 1):
            yield split_into_parts(
                block.number,
                *block.counts(n),
                range((n - 1) * per_table, n * per_table),
                per_table,
            )


def _map_counts_to_words(
    order: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for row in _rows(batches):
        yield from _leave_one_out_counts(
            _DocumentBlock(row), row["totals"].values or (), order
        )


def _leave_one_out_counts(
    block: _DocumentBlock, packed_totals: Iterable[pa.BinaryScalar], order: int
) -> Iterator[pa.RecordBatch]:
    """Yield the global counts of the n-grams ending at each word, minus the contribution of the word's own document."""
    ranks_by_order, max_rank = [], 0
    for n in range(1, order + 1):
        ranks_by_order.append(dense_rank_keys(block.keys(n), after=max_rank))
        max_rank = ranks_by_order[-1].max(initial=max_rank)
    totals = np.concatenate([[0], *map(unpack, packed_totals)])

    for doc_slice, word_slice in block.batches():
        doc_idx = np.repeat(
            np.arange(doc_slice.start, doc_slice.stop), block.lengths[doc_slice]
        )
        counts = {}
        for n, ranks in enumerate(ranks_by_order, start=1):
            doc_ngram_ids = dense_rank_keys(doc_idx * len(totals) + ranks[word_slice])
            in_doc_counts = np.bincount(doc_ngram_ids)[doc_ngram_ids] * (
                block.is_counted[doc_idx] & (ranks[word_slice] > 0)
            )
            counts[f"count_{n}"] = totals[ranks[word_slice]] - in_doc_counts
        offsets = block.bounds[doc_slice.start : doc_slice.stop + 1] - word_slice.start
        yield pa.record_batch(
            {
                "block": np.full(len(offsets) - 1, block.number),
                "place": np.arange(doc_slice.start, doc_slice.stop),
                "doc_id": block.docs.field("doc_id")[doc_slice],
                "own_words": block.lengths[doc_slice] * block.is_counted[doc_slice],
                "ngrams": pa.ListArray.from_arrays(
                    offsets, pa.record_batch(counts).to_struct_array()
                ),
            }
        ).filter(block.docs.field("wanted")[doc_slice])


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.StructScalar]:
    return (row for batch in batches for row in batch.to_struct_array())
