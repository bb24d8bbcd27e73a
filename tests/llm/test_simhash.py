import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql.functions import lit, xxhash64
from xxhash import xxh64_intdigest

from tests.compare import to_multiset, create_dataframe, physical_plan, rows
from tests.llm.corpus import (
    edge_case_documents,
    documents,
    documents_from_texts,
    generate_text,
    with_conflicting_columns,
)
from tillhouse.llm.golay import corrections
from tillhouse.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    generate_blocking_keys,
    find_near_duplicate_groups,
    build_near_duplicate_edges,
)
from tillhouse.storage.scratch import materialize


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, 1))
        if words
    ]
    hashes = [f"{xxh64_intdigest(shingle, seed=42):064b}" for shingle in shingles]
    return to_signed_int64(
        int(
            "0"
            + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in zip(*hashes)),
            2,
        )
    )


def hamming_distance(a, b):
    return ((a ^ b) % 2**64).bit_count()


def reference_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return components


def brute_force_edges(fingerprints, max_distance):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if hamming_distance(a, b) <= max_distance
    ]


def create_fingerprint_df(spark, fingerprints):
    """Materialize the fingerprints, as the operator does. With inline rows, Spark would rebuild the decoding table per row."""
    return materialize(
        create_dataframe(
            spark, "fingerprint bigint", [(value,) for value in fingerprints]
        )
    )


def test_golay_word_decodes_to_one_or_six_codewords():
    assert Counter(map(len, corrections())) == {1: 1 + 23 + 253, 6: 1771}


def test_fingerprints_within_two_bits_share_a_blocking_key(spark):
    rng = random.Random(7)
    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(3))]
    flip_masks = {1 << low | 1 << high for low in range(64) for high in range(64)}
    blocking_keys = defaultdict(set)
    fingerprints_df = create_fingerprint_df(
        spark,
        [
            to_signed_int64(centre ^ mask)
            for centre in centres
            for mask in {0, *flip_masks}
        ],
    )
    for value, key in zip(
        *generate_blocking_keys(fingerprints_df).toArrow().to_pydict().values()
    ):
        blocking_keys[value % 2**64].add(key)
    assert all(
        blocking_keys[centre] & blocking_keys[centre ^ mask]
        for centre in centres
        for mask in flip_masks
    )
    assert not any(
        blocking_keys[a] & blocking_keys[b] for a, b in combinations(centres, 2)
    )
    assert max(map(len, blocking_keys.values())) == 33


@pytest.mark.parametrize(
    ("max_distance", "crowded_above"), [(2, 10_000), (2, 16), (2, 1), (1, 4), (0, 16)]
)
def test_connected_components_match_brute_force_at_any_skew_threshold(
    spark, max_distance, crowded_above
):
    rng = random.Random(8)
    cluster_specs = [(14, 400), *[(6, 6)] * 30]
    clusters = [
        (rng.getrandbits(64), rng.sample(range(64), num_variable_bits), size)
        for num_variable_bits, size in cluster_specs
    ]
    fingerprints = {
        to_signed_int64(
            centre
            ^ sum(
                1 << bit
                for bit in rng.sample(
                    variable_bits, rng.randint(0, len(variable_bits) // 2)
                )
            )
        )
        for centre, variable_bits, size in clusters
        for _ in range(size)
    }
    edges = build_near_duplicate_edges(
        create_fingerprint_df(spark, fingerprints), max_distance, crowded_above
    ).collect()
    assert all(1 <= hamming_distance(a, b) <= max_distance for a, b in edges)
    assert reference_components(fingerprints, edges) == reference_components(
        fingerprints, brute_force_edges(fingerprints, max_distance)
    )


def test_single_shingle_fingerprint_equals_spark_xxhash64(spark):
    hashes = (
        documents_from_texts(spark, [" Déjà\tVU\n"])
        .select(fingerprint("text"), xxhash64(lit("déjà vu")))
        .first()
    )
    assert hashes[0] == hashes[1]


@pytest.fixture(scope="module")
def corpus():
    """Return edge-case, near-duplicate and exact-duplicate rows, with their fingerprints and brute-force groups."""
    base_words = generate_text("family", 400).split()
    near_duplicates = [
        (
            100 + n,
            " ".join([*base_words[: 10 * n], f"edit{n}", *base_words[10 * n + 1 :]]),
            "near",
        )
        for n in range(40)
    ]
    exact_duplicates = [
        (doc_id, generate_text("copied", 50), "copies")
        for doc_id in (None, *range(200, 230))
    ]
    records = edge_case_documents() + near_duplicates + exact_duplicates
    fingerprints = [reference_fingerprint(text) for _, text, _ in records]
    groups = reference_components(fingerprints, brute_force_edges(set(fingerprints), 2))
    assert max(map(len, groups.values())) > 5
    return records, fingerprints, [groups[value] for value in fingerprints]


def min_id_by_group(records, groups):
    ids_by_group = defaultdict(list)
    for (doc_id, _, _), group in zip(records, groups):
        ids_by_group[group] += [] if doc_id is None else [doc_id]
    return {
        group: min(doc_ids, default=None) for group, doc_ids in ids_by_group.items()
    }


def test_groups_match_brute_force(spark, corpus):
    records, fingerprints, groups = corpus
    min_ids = min_id_by_group(records, groups)
    groups_df = find_near_duplicate_groups(
        with_conflicting_columns(documents(spark, records), "fingerprint", "least")
    )
    expected = (
        (row[0], value, min_ids[group])
        for row, value, group in zip(records, fingerprints, groups)
    )
    assert rows(groups_df, "doc_id", "fingerprint", "component_id") == to_multiset(
        *expected
    )


def test_deduplication_keeps_exactly_one_row_per_group(spark, as_if_huge, corpus):
    records, _, groups = corpus
    docs_df = with_conflicting_columns(documents(spark, records), "identity", "copy")
    deduplicated_df = drop_near_duplicates(docs_df)
    deduplicated_rows = rows(deduplicated_df)
    assert deduplicated_df.dtypes == docs_df.dtypes and deduplicated_rows <= rows(
        docs_df
    )
    assert Counter(row[0] for row in deduplicated_rows.elements()) == Counter(
        min_id_by_group(records, groups).values()
    )


def test_texts_are_shuffled_once(spark, as_if_huge):
    plan = physical_plan(
        drop_near_duplicates(
            materialize(documents_from_texts(spark, ["one text", "and another"]))
        )
    )
    assert (
        plan.count("Exchange hashpartitioning(identity") == 2
    ), "once for the documents, and once for those that stay"


def test_empty_input_returns_no_rows(spark):
    empty_df = documents(spark, [])
    assert (
        find_near_duplicate_groups(empty_df).collect()
        == drop_near_duplicates(empty_df).collect()
        == []
    )


def test_rejects_max_distance_unsupported_by_blocking_keys(spark):
    with pytest.raises(ValueError, match="up to 2 bits"):
        build_near_duplicate_edges(create_fingerprint_df(spark, [0]), max_distance=3)
