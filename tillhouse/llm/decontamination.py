"""Benchmark decontamination: detect and remove training documents that contain verbatim benchmark text.

Each task splits its documents into shards and builds a suffix array per shard. Every benchmark suffix is then looked
up by binary search, and each occurrence is extended to a maximal match. Documents are never shuffled, so even a passage
shared by a third of them causes no skew.

See Lee et al., "Deduplicating Training Data Makes Language Models Better", ACL 2022.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    concat,
    get,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from tillhouse.llm.columns import (
    arrow_type,
    arrow_batch_udf,
    unpack_columns,
    pack_columns,
    sanitize_text,
)
from tillhouse.llm.shards import Shard, compute_shard_ranges, build_shard
from tillhouse.llm.suffix_array import narrow_suffix_ranges, build_suffix_array
from tillhouse.storage.scratch import Scratch

WINDOW_WORDS = 10

# Building a suffix array needs about 20 times the shard size in memory, but each shard costs one search per benchmark
# word. Shard size is therefore this multiple of the benchmark size, clamped to these bounds. It does not affect results.
SHARD_TO_BENCHMARK_RATIO = 16
MIN_SHARD_BYTES = 1 << 20
MAX_SHARD_BYTES = 4 << 20

# The benchmark is broadcast in blocks of about this size, with one pass over the documents per block.
BLOCK_BYTES = 16 << 20

_MATCHES_TYPE = "array<struct<item_id: string, item_start: bigint, doc_start: bigint, length: bigint>>"
_SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"
_CONTAMINATION_TYPE = (
    f"struct<n_words: bigint, matches: {_MATCHES_TYPE}, spans: {_SPANS_TYPE}>"
)

# Sentinel word IDs that terminate a match. _END marks the end of a document; _ABSENT marks the end of a benchmark item
# or a word missing from the shard's vocabulary.
_END, _ABSENT = 0, -1


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    text: str = "text",
) -> DataFrame:
    """Return the rows for which :func:`find_contamination` finds no match, with their columns unchanged."""
    annotated = find_contamination(
        pack_columns(docs, text=col(text)), benchmark, window
    )
    return annotated.where("n_hit = 0").select("row.*")


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    text: str = "text",
    shard_bytes: int = MAX_SHARD_BYTES,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Annotate documents with matches of ``window`` or more consecutive words of a benchmark item, or all of a shorter item.

    Matching ignores ASCII case and ASCII punctuation between words. Word offsets are zero-based. Adds these columns:

    - ``matches``: the longest verbatim match of each matched item, with its start offsets in the item and the document,
      sorted by item ID as a string. Ties are broken by the earliest position in the document.
    - ``hit_spans``: the word ranges covered by any match, from ``start`` (inclusive) to ``end`` (exclusive).
    - ``n_words`` and ``n_hit``: the total word count and the number of words within those spans.

    Null and empty texts on either side have no words and never match. Rows of ``benchmark`` (``item_id``, ``text``)
    with the same ID are treated as one item, and a null ID is reported as an empty string.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    annotated = pack_columns(
        docs,
        text=sanitize_text(text),
        matches=array().cast(_MATCHES_TYPE),
        spans=array().cast(_SPANS_TYPE),
    )
    scratch = Scratch(docs.sparkSession)
    materialized = []
    for block_index, block in enumerate(
        _broadcast_benchmark_blocks(benchmark, block_bytes)
    ):
        if block_index:
            # Materialize each pass so that executors hold only one benchmark block in memory at a time.
            annotated = scratch.materialize(annotated)
            scratch.free(*materialized)
            materialized = [annotated]
        annotated = annotated.withColumn(
            "new", _search_block(block, window, shard_bytes)
        ).select(
            "row",
            "text",
            "new.n_words",
            _sort_matches(concat("matches", "new.matches")).alias("matches"),
            concat("spans", "new.spans").alias("spans"),
        )
    longest_matches = F.filter(
        "matches",
        lambda match, i: ~match["item_id"].eqNullSafe(get("matches", i - 1)["item_id"]),
    )
    annotated = annotated.withColumns(
        {"matches": longest_matches, "hit_spans": _merge_spans(col("spans"))}
    )
    n_hit = aggregate(
        "hit_spans",
        lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return unpack_columns(
        annotated.withColumn("n_hit", n_hit), "n_words", "n_hit", "matches", "hit_spans"
    )


def _broadcast_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[Broadcast]:
    """Compute the benchmark's size, then collect and broadcast it one block at a time."""
    item_id = coalesce(col("item_id").cast("string"), lit(""))
    items = benchmark.select(
        item_id.alias("id"), sanitize_text("text").alias("text")
    ).distinct()
    total_bytes = (
        items.agg(F.sum(octet_length("id") + octet_length("text"))).first()[0] or 1
    )
    num_blocks = math.ceil(total_bytes / block_bytes)
    for block_index in range(num_blocks):
        block = items.where(
            pmod(xxhash64("id", "text"), lit(num_blocks)) == block_index
        )
        yield benchmark.sparkSession.sparkContext.broadcast(block.toArrow())


def _search_block(block: Broadcast, window: int, shard_bytes: int) -> Column:
    result_type = arrow_type(_CONTAMINATION_TYPE)

    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        items = build_shard(block.value["text"].combine_chunks())
        item_ids = block.value["id"].to_pylist()
        target_bytes = min(
            max(SHARD_TO_BENCHMARK_RATIO * block.value["text"].nbytes, MIN_SHARD_BYTES),
            shard_bytes,
        )
        for texts in batches:
            shards = (
                build_shard(texts[shard_range])
                for shard_range in compute_shard_ranges(texts, target_bytes)
            )
            yield pa.array(
                [
                    row
                    for shard in shards
                    for row in _find_shard_matches(shard, items, item_ids, window)
                ],
                result_type,
            )

    return arrow_batch_udf(search, _CONTAMINATION_TYPE)("text")


def _find_shard_matches(
    shard: Shard, items: Shard, item_ids: list[str], window: int
) -> list[dict]:
    """Return the word count, longest match per item and matched spans for each document in a shard."""
    words, doc_starts = _append_sentinels(shard.words + 1, shard.bounds, _END)
    shard_word_ids = (
        pc.add(pc.index_in(items.vocabulary, shard.vocabulary), 1)
        .fill_null(_ABSENT)
        .to_numpy()
    )
    benchmark_words, item_starts = _append_sentinels(
        shard_word_ids[items.words], items.bounds, _ABSENT
    )

    longest_matches = {}
    match_ends = np.zeros(len(words), np.int64)
    for start, positions in _find_window_occurrences(
        words, benchmark_words, item_starts, window
    ):
        # Skip occurrences that also match one word earlier: they are part of a longer match from an earlier suffix.
        positions = positions[words[positions - 1] != benchmark_words[start - 1]]
        lengths = _match_lengths(words, positions, benchmark_words[start:])
        match_ends[positions] = np.maximum(match_ends[positions], positions + lengths)
        item_index = np.searchsorted(item_starts, start, "right") - 1
        doc_indices = np.searchsorted(doc_starts, positions, "right") - 1
        for doc_index, doc_start, length in zip(
            doc_indices.tolist(),
            (positions - doc_starts[doc_indices]).tolist(),
            lengths.tolist(),
        ):
            match = -length, doc_start, start - item_starts[item_index]
            longest_matches[doc_index, item_ids[item_index]] = min(
                match, longest_matches.get((doc_index, item_ids[item_index]), match)
            )

    results = [
        {"n_words": count, "matches": [], "spans": []}
        for count in np.diff(shard.bounds).tolist()
    ]
    for (doc_index, item_id), (
        negated_length,
        doc_start,
        item_start,
    ) in longest_matches.items():
        results[doc_index]["matches"].append(
            (item_id, item_start, doc_start, -negated_length)
        )
    is_hit = np.maximum.accumulate(match_ends) > np.arange(len(words))
    for start, end in np.flatnonzero(np.diff(is_hit, prepend=False)).reshape(-1, 2):
        doc_index = np.searchsorted(doc_starts, start, "right") - 1
        results[doc_index]["spans"].append(
            (start - doc_starts[doc_index], end - doc_starts[doc_index])
        )
    return results


def _append_sentinels(
    words: np.ndarray, bounds: np.ndarray, sentinel: int
) -> tuple[np.ndarray, np.ndarray]:
    """Insert ``sentinel`` after each text and return the word IDs with the adjusted bounds."""
    return np.insert(words, bounds[1:], sentinel), bounds + np.arange(len(bounds))


def _find_window_occurrences(
    words: np.ndarray, benchmark_words: np.ndarray, item_starts: np.ndarray, window: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the offset of each benchmark suffix whose first window occurs in ``words``, with all matching positions."""
    suffix_array = build_suffix_array(words)
    min_lengths = np.full(len(benchmark_words), window)
    min_lengths[item_starts[:-1]] = np.clip(np.diff(item_starts) - 1, 1, window)

    starts = np.flatnonzero(benchmark_words != _ABSENT)
    low, high = np.zeros_like(starts), np.full_like(starts, len(suffix_array))
    for depth in range(window):
        low, high = narrow_suffix_ranges(
            words, suffix_array, low, high, depth, benchmark_words[starts + depth]
        )
        has_match, is_complete = low < high, min_lengths[starts] == depth + 1
        for i in np.flatnonzero(has_match & is_complete):
            yield starts[i], suffix_array[low[i] : high[i]]
        starts, low, high = (
            values[has_match & ~is_complete] for values in (starts, low, high)
        )


def _match_lengths(
    words: np.ndarray, positions: np.ndarray, suffix: np.ndarray
) -> np.ndarray:
    """Return the longest common prefix length, in words, of a benchmark suffix and the shard at each position."""
    lengths = np.zeros_like(positions)
    active_indices = np.arange(len(positions))
    for depth, word in enumerate(suffix):
        active_indices = active_indices[
            words[positions[active_indices] + depth] == word
        ]
        if not active_indices.size:
            break
        lengths[active_indices] += 1
    return lengths


def _sort_matches(matches: Column) -> Column:
    """Sort matches by item ID, then longest first. An ID can have several matches if its rows span multiple blocks."""

    def with_sort_key(match: Column) -> Column:
        return struct(
            match["item_id"], -match["length"], match["doc_start"], match.alias("match")
        )

    return sort_array(transform(matches, with_sort_key))["match"]


def _merge_spans(spans: Column) -> Column:
    """Sort spans and merge those that overlap or are adjacent."""
    starts = sort_array(spans["start"])
    ends = sort_array(spans["end"])
    # With starts and ends sorted independently, a gap occurs exactly where a start exceeds the previous end.
    boundaries = arrays_zip(
        array_prepend(ends, lit(None)).alias("end"), starts.alias("start")
    )
    gaps = F.filter(
        boundaries,
        lambda boundary: coalesce(boundary["start"] > boundary["end"], lit(True)),
    )
    return arrays_zip(array_compact(gaps["start"]), array_compact(gaps["end"])).cast(
        _SPANS_TYPE
    )
