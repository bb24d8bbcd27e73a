"""Test the generic operators against brute-force results, on skewed data where one key has a third of the rows."""

import random
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, desc_nulls_last, spark_partition_id

from tests.compare import (
    to_multiset,
    create_dataframe,
    physical_plan,
    rows,
    shuffle_metrics,
)
from tests.conftest import configured
from tests.shop import at
from tillhouse.functions.times import timestamp_literal
from tillhouse.operators.dedupe import DedupeOrder, first_by_minimum, first_by_ranking
from tillhouse.operators.graph import connected_components, pagerank
from tillhouse.operators.lookup import (
    find_hot_keys,
    join_dimensions,
    estimate_num_tasks,
)
from tillhouse.operators.merge import (
    add_up,
    count_differences,
    build_key_range_predicate,
    upsert,
    upsert_tracking_changes,
)
from tillhouse.operators.pairs import find_frequent_pairs
from tillhouse.operators.ranking import with_global_row_number
from tillhouse.operators.versions import EXTRACTS_PER_MASK, apply_extracts, as_of
from tillhouse.storage.scratch import materialize

FACT_ROW_COUNT = 30_000


@pytest.fixture
def facts(spark):
    """Return skewed facts: a third have key 1, a third a null key, and a tenth of the rest match no dimension row."""
    return spark.range(FACT_ROW_COUNT).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 1 WHEN 1 THEN id % 1000 END AS key"
    )


def max_partition_rows(df):
    return df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_plain_join_and_distributes_hot_and_null_keys(
    spark, as_if_huge, facts, how
):
    dimension_df = spark.range(900).selectExpr("id AS key", "2 * id AS value")
    joined_df = join_dimensions(facts, {"key": dimension_df}, spread_by="id", how=how)
    assert rows(joined_df) == rows(
        facts.join(dimension_df, "key", how), "id", "key", "value"
    )
    assert max_partition_rows(joined_df) < FACT_ROW_COUNT / 6


def test_finds_only_hot_values_for_each_join_key(spark):
    facts_df = spark.range(300_000).selectExpr(
        "id", "if(id % 3 = 0, -1, id) AS a", "if(id % 2 = 0, NULL, id) AS b"
    )
    assert find_hot_keys(facts_df, ["a", "b"], spread_by="id") == {
        "a": {-1: pytest.approx(8 / 3, rel=0.1)},
        "b": {},
    }
    assert find_hot_keys(facts_df.where("false"), ["a"], spread_by="id") == {"a": {}}


def test_hot_key_threshold_decreases_with_more_shuffle_partitions(spark):
    facts_df = spark.range(3_000_000).selectExpr(
        "id", "if(id % 500 = 0, -1, id) AS key"
    )
    assert find_hot_keys(facts_df, ["key"], spread_by="id") == {"key": {}}
    with configured(spark, {"spark.sql.shuffle.partitions": "2000"}):
        assert find_hot_keys(facts_df, ["key"], spread_by="id") == {
            "key": {-1: pytest.approx(4, rel=0.4)}
        }


def test_small_dimension_is_broadcast_without_salting(spark, facts):
    plan = physical_plan(
        join_dimensions(facts, {"key": spark.range(900).toDF("key")}, spread_by="id")
    )
    assert "BroadcastHashJoin" in plan and "salt" not in plan


@pytest.mark.parametrize(
    ("first_per_key", "step"),
    [(first_by_ranking, "Partial"), (first_by_minimum, "partial_min")],
)
def test_dedupe_reduces_duplicates_before_shuffle(facts, first_per_key, step):
    deduped_df = first_per_key(
        facts.withColumn("rank", -facts.id),
        ["key"],
        ["id"],
        DedupeOrder(smallest=("rank",)),
    )
    assert rows(deduped_df, "key", "id") == rows(facts.groupBy("key").max("id"))
    assert step in physical_plan(deduped_df)


@pytest.mark.parametrize("first_per_key", [first_by_ranking, first_by_minimum])
def test_dedupe_sorts_nulls_first_for_smallest_and_last_for_latest_and_ties(
    spark, first_per_key
):
    min_ts = at("0001-01-01")
    max_ts = at("9999-12-31 23:59:59.999999")
    near_max_ts = at("9999-12-31 23:59:59.999998")
    candidates = [
        *[(1, "a", max_ts, 1), (1, None, min_ts, 2)],
        *[(2, "a", None, 1), (2, "a", min_ts, 2)],
        *[(3, "a", min_ts, 1), (3, "a", max_ts, 2), (3, "a", near_max_ts, 0)],
        *[(4, None, None, None), (4, None, None, 9), (4, None, None, 8)],
    ]
    df = create_dataframe(
        spark, "key bigint, code string, time timestamp_ntz, value bigint", candidates
    )
    deduped_df = first_per_key(
        df, ["key"], ["value"], DedupeOrder(smallest=("code",), latest=("time",))
    )
    assert rows(deduped_df) == to_multiset((1, 2), (2, 2), (3, 2), (4, 8))


def test_upsert_matches_null_keys_and_uses_batch_schema(spark):
    target_df = create_dataframe(
        spark,
        "key bigint, old string, kept bigint",
        [(1, "a", 1), (2, "b", 2), (None, "c", 3)],
    )
    batch_df = create_dataframe(
        spark,
        "key bigint, kept bigint, new string",
        [(None, 30, "x"), (2, None, "y"), (4, 4, "z")],
    )
    assert rows(upsert(target_df, batch_df, ["key"])) == to_multiset(
        (1, 1, None), (None, 30, "x"), (2, None, "y"), (4, 4, "z")
    )
    assert upsert(target_df, batch_df.limit(0), ["key"]).columns == batch_df.columns


def test_change_tracking_skips_unchanged_rows_and_ignored_columns(spark):
    before, now = at("2025-01-01"), at("2025-02-01")
    schema = "key bigint, value bigint, stamp bigint"
    existing_rows = [(1, None, 1), (2, None, 1), (None, 5, 1), (3, 3, 1)]
    target_df = create_dataframe(
        spark,
        f"{schema}, changed_at timestamp_ntz",
        [(*row, before) for row in existing_rows],
    )
    batch_df = create_dataframe(
        spark, schema, [(1, None, 2), (2, 7, 2), (None, 5, 2), (4, 4, 2)]
    )
    merged_df = upsert_tracking_changes(
        target_df, batch_df, ["key"], now, ignoring=["stamp"]
    )
    assert rows(merged_df) == to_multiset(
        (1, None, 2, before),
        (2, 7, 2, now),
        (None, 5, 2, before),
        (3, 3, 1, before),
        (4, 4, 2, now),
    )
    assert rows(
        count_differences(target_df, batch_df, ["key"], ignoring=["stamp"])
    ) == to_multiset((1, 1, 1, 2))


def test_add_up_applies_negative_deltas_and_drops_zero_totals(spark):
    schema = "key bigint, items bigint, loaded_at timestamp_ntz"
    early = at("2025-01-01")
    late = at("2025-02-01")
    target_df = create_dataframe(spark, schema, [(1, 2, late), (None, 1, early)])
    batch_df = create_dataframe(
        spark, schema, [(1, -1, early), (None, -1, late), (2, 0, late)]
    )
    assert rows(add_up(target_df, batch_df, ["key"])) == to_multiset((1, 1, late))


@pytest.mark.parametrize(
    "keys", [[], [None], [-(2**63), 0, 2**63 - 1, None], [n * n for n in range(100)]]
)
def test_key_range_predicate_covers_all_keys_and_excludes_largest_gaps(spark, keys):
    batch_df = create_dataframe(spark, "key bigint", [(key,) for key in keys])
    target_df = batch_df.union(
        create_dataframe(spark, "key bigint", [(-7,), (99 * 99 - 1,), (2**62,)])
    )
    assert rows(target_df.where(build_key_range_predicate(batch_df, "key"))) == rows(
        batch_df
    )


def test_global_row_number_is_exact_when_equal_values_span_range_partitions(
    as_if_huge, facts
):
    ranked_df = with_global_row_number(facts, [desc_nulls_last("key"), asc("id")])
    sorted_rows = sorted(
        facts.collect(), key=lambda row: (row.key is None, -(row.key or 0), row.id)
    )
    expected = (
        (row.id, position, FACT_ROW_COUNT)
        for position, row in enumerate(sorted_rows, start=1)
    )
    assert rows(ranked_df, "id", "position", "positions") == to_multiset(*expected)


def test_frequent_pairs_match_brute_force_with_large_baskets_and_hot_item(
    spark, as_if_huge
):
    rng = random.Random(3)
    baskets = {
        basket_id: set(rng.sample(range(60), rng.choice([1, 2, 2, 3, 5])))
        for basket_id in range(300)
    }
    baskets = {
        basket_id: items | ({0} if basket_id % 3 == 0 else set())
        for basket_id, items in baskets.items()
    }
    baskets |= {
        1000: set(range(400)),
        1001: set(range(30, 90)),
        1002: set(range(60, 120)),
        1003: set(range(60, 120)),
    }
    basket_items = [
        (basket_id, item) for basket_id, items in baskets.items() for item in items
    ]
    pair_counts = Counter(
        pair for items in baskets.values() for pair in combinations(sorted(items), 2)
    )
    item_counts = Counter(item for _, item in basket_items)
    expected = (
        (a, b, count, item_counts[a], item_counts[b])
        for (a, b), count in pair_counts.items()
        if count >= 2
    )
    pairs_df = find_frequent_pairs(
        create_dataframe(spark, "basket bigint, item bigint", basket_items),
        block_items=16,
    )
    assert rows(pairs_df) == to_multiset(*expected)


def test_connected_components_converge_on_long_chain(spark):
    chain = random.Random(4).sample(range(100, 400), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((1000, spoke) for spoke in range(1001, 1150)),
        (7, 5),
    ]
    components_df = connected_components(
        create_dataframe(spark, "a bigint, b bigint", edges)
    )
    expected = [(node, 100, 300) for node in chain] + [
        (node, 1000, 150) for node in range(1000, 1150)
    ]
    assert rows(components_df, "node", "component", "size") == to_multiset(
        *expected, (5, 5, 2), (7, 5, 2)
    )


def test_graph_algorithms_clean_up_intermediate_checkpoints(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_paths = set(checkpoint_dir.glob("*/*"))
    edges_df = create_dataframe(
        spark,
        "a bigint, b bigint, weight bigint",
        [(node, node + 1, 1) for node in range(20)],
    )
    results = connected_components(edges_df), pagerank(edges_df, iterations=11)
    assert len(set(checkpoint_dir.glob("*/*")) - existing_paths) == 2
    assert [result.count() for result in results] == [21, 21]


def test_pagerank_matches_power_iteration_with_sharded_hub(spark):
    edges = [(0, spoke, 1 + spoke % 4) for spoke in range(1, 30)] + [
        (3, 4, 9),
        (40, 41, 2),
    ]
    adjacency = defaultdict(dict)
    for a, b, weight in edges:
        adjacency[a][b] = adjacency[b][a] = weight
    scores = dict.fromkeys(adjacency, 1 / len(adjacency))
    for _ in range(6):
        contribs = {
            node: scores[node] / sum(adjacency[node].values()) for node in adjacency
        }
        incoming = {
            node: sum(
                weight * contribs[neighbour]
                for neighbour, weight in adjacency[node].items()
            )
            for node in adjacency
        }
        scores = {
            node: 0.15 / len(adjacency) + 0.85 * incoming[node] for node in adjacency
        }
    ranked_rows = pagerank(
        create_dataframe(spark, "a bigint, b bigint, weight bigint", edges),
        6,
        links_per_shard=4,
    ).collect()
    assert {row.node: row.score for row in ranked_rows} == pytest.approx(scores)
    assert {row.node: row.neighbours for row in ranked_rows} == {
        node: len(adjacency[node]) for node in adjacency
    }


def test_scd2_versions_close_on_update_or_delete_and_reopen_on_reinsert(spark):
    t1, t2, t3, t4 = extract_times = [at(f"2025-01-0{day}") for day in range(1, 5)]
    extract_rows = [
        *((1, "a", note, time) for note, time in enumerate(extract_times)),
        *(
            (2, value, 0, time)
            for value, time in zip([None, None, "a", "A"], extract_times)
        ),
        *[(3, "a", 0, t1), (3, "a", 0, t1), (3, "a", 1, t3)],
    ]
    extracts_df = create_dataframe(
        spark,
        "id bigint, value string, note bigint, extracted_at timestamp_ntz",
        extract_rows,
    )
    history_df = apply_extracts(None, extracts_df, extract_times, "id", ["value"])
    assert rows(
        history_df, "id", "value", "note", "valid_from", "valid_to"
    ) == to_multiset(
        (1, "a", 0, t1, None),
        *[(2, None, 0, t1, t3), (2, "a", 0, t3, t4), (2, "A", 0, t4, None)],
        *[(3, "a", 0, t1, t2), (3, "a", 1, t3, t4)],
    )
    closed_rows, open_df = Counter(), None
    for time in extract_times:
        batch_df = extracts_df.where(
            extracts_df.extracted_at == timestamp_literal(time)
        )
        versions_df = materialize(
            apply_extracts(open_df, batch_df, [time], "id", ["value"])
        )
        closed_rows = closed_rows + rows(versions_df.where("valid_to IS NOT NULL"))
        open_df = versions_df.where("valid_to IS NULL")
    assert closed_rows + rows(open_df) == rows(history_df)

    events_df = create_dataframe(
        spark,
        "event bigint, id bigint, time timestamp_ntz",
        [(1, 3, t1), (2, 3, t2), (3, 2, t3)],
    )
    as_of_df = as_of(events_df, history_df, "id", "time", spread_by="event")
    assert rows(as_of_df, "event", "valid_from") == to_multiset(
        (1, t1), (2, None), (3, t3)
    )


def test_long_backfill_matches_applying_extracts_sequentially(spark):
    rng = random.Random(5)
    extract_times = [
        at("2025-01-01") + timedelta(days=day)
        for day in range(2 * EXTRACTS_PER_MASK + 5)
    ]
    extract_rows, expected = [], []
    for key, change_probability in enumerate([0, 0.01, 0.05, 0.05, 0.5]):
        state, open_version = ("a", 0), None
        for time in extract_times:
            state = (
                rng.choice([None, ("a", 0), ("a", 1), ("b", 0)])
                if rng.random() < change_probability
                else state
            )
            if open_version and (state is None or state[0] != open_version[1]):
                expected.append((*open_version, time))
                open_version = None
            if state:
                extract_rows += [(key, *state, time)] * rng.choice([1, 2])
                open_version = open_version or (key, *state, time)
        expected += [(*open_version, None)] if open_version else []
    extracts_df = create_dataframe(
        spark,
        "id bigint, value string, note bigint, extracted_at timestamp_ntz",
        extract_rows,
    )
    history_df = apply_extracts(None, extracts_df, extract_times, "id", ["value"])
    assert rows(
        history_df, "id", "value", "note", "valid_from", "valid_to"
    ) == to_multiset(*expected)


def test_count_differences_does_not_shuffle_value_columns(spark, fixed_plans):
    old_df = spark.range(100).selectExpr("id", "repeat('a', 2000) AS note")
    new_df = old_df.selectExpr("id", "if(id < 10, concat(note, 'b'), note) AS note")
    diff_df = count_differences(old_df, new_df, ["id"])
    assert sum(shuffle.bytes for shuffle in shuffle_metrics(diff_df)) < 200 * 64
    assert rows(diff_df) == to_multiset((0, 0, 10, 90))


def test_count_differences_detects_values_moved_between_columns_or_array_positions(
    spark,
):
    schema = "id int, first string, second string, list array<int>"
    old_rows = [
        (1, "a", None, []),
        (2, "ab", "c", []),
        (3, "", "", []),
        (4, "", "", [1, None]),
        (None, None, None, None),
    ]
    new_rows = [
        (1, None, "a", []),
        (2, "a", "bc", []),
        (3, "", None, []),
        (4, "", "", [None, 1]),
        (None, None, None, None),
    ]
    old_df, new_df = (
        create_dataframe(spark, schema, data) for data in (old_rows, new_rows)
    )
    assert rows(count_differences(old_df, new_df, ["id"])) == to_multiset((0, 0, 4, 1))
    assert rows(count_differences(old_df, new_df.select("id"), ["id"])) == to_multiset(
        (0, 0, 0, 5)
    )


def test_join_that_widens_rows_does_not_coalesce_partitions(spark):
    facts_df = spark.range(10_000).selectExpr("id", "id % 100 AS key")
    dimensions = {
        "key": spark.range(100).selectExpr("id AS key", "repeat('a', 100) AS note")
    }
    num_tasks = spark.sparkContext.defaultParallelism + 1
    with configured(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": num_tasks,
        },
    ):
        joined_df = join_dimensions(
            facts_df,
            dimensions,
            "id",
            tasks=estimate_num_tasks(facts_df, bytes_per_task=8),
        )
        assert joined_df.rdd.getNumPartitions() == num_tasks
        assert rows(joined_df) == rows(join_dimensions(facts_df, dimensions, "id"))
