"""Near-duplicate detection: group documents whose 64-bit SimHash fingerprints are within Hamming distance 2.

A fingerprint is split into three segments. If at most two bits differ, one segment is identical in both fingerprints,
and Golay decoding absorbs the differences in the other two. A blocking key is therefore one exact segment plus two
codeword indices, 45 bits in total, so unrelated fingerprints rarely collide even among tens of billions. Candidate
pairs that share a key are then verified.

Identical fingerprints are collapsed into one node up front, so exact duplicates do not increase the size of the graph.
"""

from itertools import islice, repeat

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    bit_count,
    col,
    concat,
    concat_ws,
    count,
    explode,
    expr,
    lit,
    shiftleft,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
)
from xxhash import xxh64_intdigest

from tillhouse.llm.columns import elementwise_udf, pack_columns
from tillhouse.llm.golay import nearby_codewords
from tillhouse.operators.graph import find_component_representatives
from tillhouse.operators.lookup import join_dimensions
from tillhouse.storage.scratch import materialize

FINGERPRINT_BITS = 64
HASH_SEED = 42
SHINGLE_SIZE = 3
MAX_HAMMING_DISTANCE = 2

# The (bit offset, width) of each segment, and the width of a codeword index.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
INDEX_BITS = 12

# Pairwise comparison is only used for blocking keys shared by at most this many fingerprints.
HOT_KEY_THRESHOLD = 16

# Number of shingle hashes per batch when counting the set bits for a long text.
SHINGLES_PER_BATCH = 1 << 15


def find_near_duplicate_groups(
    docs_df: DataFrame,
    shingle_words: int = SHINGLE_SIZE,
    max_distance: int = MAX_HAMMING_DISTANCE,
    text: str = "text",
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the minimum ID in its connected component.

    Null, empty and blank texts have fingerprint zero and are matched like any other. Duplicate input rows produce
    duplicate output rows. Rows with a null ID are grouped normally, and ``component_id`` is null only if every ID in
    the group is null.
    """
    fingerprints_df = docs_df.select(
        "doc_id", fingerprint(text, shingle_words).alias("fingerprint")
    )
    return _with_group_min(
        fingerprints_df, col("doc_id"), max_distance
    ).withColumnRenamed("least", "component_id")


def drop_near_duplicates(
    docs_df: DataFrame,
    shingle_words: int = SHINGLE_SIZE,
    max_distance: int = MAX_HAMMING_DISTANCE,
    text: str = "text",
) -> DataFrame:
    """Keep exactly one row per near-duplicate group: the one with the minimum ``doc_id``, nulls last.

    Columns are unchanged. Ties on ``doc_id`` are broken by text hash. If the texts also match, any one row is kept.
    """
    dedup_key = concat_ws(" ", "doc_id", xxhash64(text))
    sort_key = struct(
        col("doc_id").isNull().alias("unnamed"), "doc_id", dedup_key.alias("identity")
    )
    fingerprints_df = docs_df.select(
        "doc_id",
        sort_key.alias("rank"),
        fingerprint(text, shingle_words).alias("fingerprint"),
    )
    retained_keys_df = (
        _with_group_min(fingerprints_df, col("rank"), max_distance)
        .where("rank = least")
        .select("rank.identity")
    )
    # Spark prunes duplicate rows before the window's shuffle, and the join reuses that partitioning.
    row_number = F.row_number().over(Window.partitionBy("identity").orderBy("identity"))
    deduplicated_df = (
        pack_columns(docs_df, identity=dedup_key)
        .withColumn("copy", row_number)
        .where("copy = 1")
    )
    return deduplicated_df.join(retained_keys_df, "identity", "left_semi").select(
        "row.*"
    )


def fingerprint(text: str, shingle_words: int = SHINGLE_SIZE) -> Column:
    """Compute a text's SimHash as a signed long. A bit is set if it is set in over half of the shingles' XXH64 hashes.

    Shingles are word n-grams, including duplicates, with A-Z lowercased. A text with fewer than ``shingle_words`` words
    is a single shingle.
    """
    if shingle_words < 1:
        raise ValueError("a shingle has at least one word")

    def compute_simhash(text_bytes: bytes | None) -> int:
        words = (text_bytes or b"").lower().split()
        shingles = map(
            b" ".join,
            zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
        )
        hashes = map(xxh64_intdigest, shingles, repeat(HASH_SEED))
        votes = np.zeros(FINGERPRINT_BITS, np.int64)
        while (batch := np.fromiter(islice(hashes, SHINGLES_PER_BATCH), "<u8")).size:
            bit_counts = (
                np.unpackbits(batch.view(np.uint8))
                .reshape(-1, FINGERPRINT_BITS)
                .sum(axis=0, dtype=np.uint16)
            )
            votes += 2 * bit_counts.astype(np.int64) - batch.size
        return int.from_bytes(np.packbits(votes > 0), "little", signed=True)

    return elementwise_udf(lambda: compute_simhash, "bigint")(col(text).cast("binary"))


def build_near_duplicate_edges(
    fingerprints_df: DataFrame,
    max_distance: int = MAX_HAMMING_DISTANCE,
    hot_key_threshold: int = HOT_KEY_THRESHOLD,
) -> DataFrame:
    """Build edges (``a``, ``b``) so that all distinct fingerprints within ``max_distance`` bits are connected.

    Pairwise comparison is quadratic for a hot key, such as one from a large cluster of near duplicates. Those
    fingerprints use :func:`_build_edges_by_midpoint` instead, which is linear and preserves connectivity.
    """
    if not 0 <= max_distance <= MAX_HAMMING_DISTANCE:
        raise ValueError(
            f"the keys find distances of up to {MAX_HAMMING_DISTANCE} bits, not {max_distance}"
        )
    # At most about 2^25 distinct fingerprints decode to one key, which bounds the window partition size for any corpus.
    key_count = count("*").over(Window.partitionBy("key"))
    candidates_df = materialize(
        generate_blocking_keys(fingerprints_df)
        .withColumn("sharing", key_count)
        .where("sharing > 1")
    )

    cold_df = candidates_df.where(col("sharing") <= hot_key_threshold).select(
        "key", "fingerprint"
    )
    is_within_distance = bit_count(col("a").bitwiseXOR(col("b"))) <= max_distance
    verified_df = (
        cold_df.toDF("key", "a")
        .join(cold_df.toDF("key", "b"), "key")
        .where((col("a") < col("b")) & is_within_distance)
    )
    hot_df = (
        candidates_df.where(col("sharing") > hot_key_threshold)
        .select("fingerprint")
        .distinct()
    )
    return (
        verified_df.select("a", "b")
        .union(_build_edges_by_midpoint(hot_df, max_distance))
        .distinct()
    )


def generate_blocking_keys(fingerprints_df: DataFrame) -> DataFrame:
    """Explode each ``fingerprint`` into up to 33 ``key`` rows. Fingerprints within two bits share at least one key.

    Any such pair has a midpoint that differs from each fingerprint in at most one bit, so it is enough to vary the
    codeword of one segment at a time.
    """
    segments = [
        shiftrightunsigned("fingerprint", offset).bitwiseAND(2**width - 1)
        for offset, width in SEGMENTS
    ]
    decoded_df = fingerprints_df.select(
        "fingerprint",
        *(
            nearby_codewords(segment).alias(f"near_{i}")
            for i, segment in enumerate(segments)
        ),
    )

    def build_keys(exact_segment_index: int) -> Column:
        first_codewords, second_codewords = (
            col(f"near_{i}") for i in range(len(SEGMENTS)) if i != exact_segment_index
        )
        key_prefix = shiftleft(
            segments[exact_segment_index] * len(SEGMENTS) + exact_segment_index,
            2 * INDEX_BITS,
        )
        return array_union(
            transform(
                first_codewords,
                lambda index: key_prefix
                + shiftleft(index, INDEX_BITS)
                + second_codewords[0],
            ),
            transform(
                second_codewords,
                lambda index: key_prefix
                + shiftleft(first_codewords[0], INDEX_BITS)
                + index,
            ),
        )

    return decoded_df.select(
        "fingerprint",
        explode(concat(*map(build_keys, range(len(SEGMENTS))))).alias("key"),
    )


def _build_edges_by_midpoint(
    fingerprints_df: DataFrame, max_distance: int
) -> DataFrame:
    """Connect fingerprints through shared midpoints (values within one bit of them), avoiding pairwise comparison.

    All fingerprints around a midpoint are within two bits of each other, so each only needs an edge to one hub among
    them. When ``max_distance`` is 1 the hub must be the midpoint itself, so a fingerprint equal to it is preferred.
    """
    flip_masks = array(
        lit(0),
        *(shiftleft(lit(1).cast("long"), bit) for bit in range(FINGERPRINT_BITS)),
    )
    exploded_df = fingerprints_df.select(
        col("fingerprint").alias("b"), explode(flip_masks).alias("flip")
    )
    # A midpoint has 64 one-bit neighbours, which bounds the window partition size.
    midpoint_window = Window.partitionBy(col("b").bitwiseXOR(col("flip")))
    hub = F.min(struct(col("flip") != 0, "b")).over(midpoint_window)["b"]
    return exploded_df.select(hub.alias("a"), "b").where(
        bit_count(expr("a ^ b")).between(1, max_distance)
    )


def _with_group_min(
    fingerprints_df: DataFrame, value: Column, max_distance: int
) -> DataFrame:
    """Add ``least``, the minimum ``value`` in each near-duplicate group. Requires ``doc_id`` and ``fingerprint``."""
    fingerprints_df = materialize(fingerprints_df)
    nodes_df = materialize(
        fingerprints_df.groupBy("fingerprint").agg(F.min(value).alias("least"))
    )
    components_df = find_component_representatives(
        build_near_duplicate_edges(nodes_df, max_distance)
    ).toDF("fingerprint", "leader")

    connected_df = materialize(components_df.join(nodes_df, "fingerprint"))
    group_min_df = connected_df.groupBy("leader").agg(F.min("least").alias("least"))
    propagated_df = join_dimensions(
        connected_df.drop("least"), {"leader": group_min_df}, spread_by="fingerprint"
    ).drop("leader")
    resolved_df = (
        nodes_df.unionByName(propagated_df)
        .groupBy("fingerprint")
        .agg(F.min("least").alias("least"))
    )
    return join_dimensions(
        fingerprints_df, {"fingerprint": resolved_df}, spread_by="doc_id"
    )
