import math
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, size, spark_partition_id, when

from tests.compare import to_multiset, create_dataframe, physical_plan, rows
from tests.conftest import configured
from tests.llm.corpus import collect_by_id, with_conflicting_columns
from tillhouse.llm.mixing import (
    plan_mix,
    schedule,
    source_sizes,
    source_targets,
    training_order,
)
from tillhouse.llm.queries import plan_standard_mix

SIZED_DOCS_SCHEMA = "doc_id bigint, source string, size bigint"


def build_targets(docs, schedules, budget_share, max_epochs=2):
    schedule_col = coalesce(
        *(
            when(col("source") == name, schedule(*points))
            for name, points in schedules.items()
        )
    )
    return source_targets(
        source_sizes(docs).withColumn("schedule", schedule_col),
        budget_share,
        max_epochs,
    )


def flat(weight):
    return [(0, weight), (1, weight)]


@pytest.mark.parametrize(
    ("budget_share", "expected"),
    [
        (0.03, [15, 10, 5, 0]),
        (0.5, [20, 180, 300, 0]),
        (1.7, [20, 180, 1500, 0]),
        (5, [20, 180, 1600, 0]),
    ],
)
def test_excess_budget_is_redistributed_until_no_source_exceeds_its_cap(
    spark, budget_share, expected
):
    docs = create_dataframe(
        spark,
        SIZED_DOCS_SCHEMA,
        [(1, "a", 10), (2, "b", 90), (3, "c", 800), (4, "d", 100)],
    )
    targets = build_targets(
        docs,
        {"a": flat(3), "b": [(0, 0), (1, 4)], "c": flat(1), "d": flat(0)},
        budget_share,
    )
    assert collect_by_id(targets, "target", key="source") == pytest.approx(
        dict(zip("abcd", expected))
    )


def test_positions_follow_inverse_cdf_of_each_schedule(spark):
    schedules = {
        "flat": flat(1),
        "rising": [(0, 0), (1, 2)],
        "falling": [(0, 2), (1, 0)],
        "late": [(0, 0), (0.75, 0), (0.75, 4), (1, 4)],
        "peak": [(0, 0), (0.5, 2), (1, 0)],
    }
    inverse_cdfs = {
        "flat": lambda q: q,
        "rising": math.sqrt,
        "falling": lambda q: 1 - math.sqrt(1 - q),
        "late": lambda q: 0.75 + q / 4,
        "peak": lambda q: math.sqrt(q / 2) if q < 0.5 else 1 - math.sqrt((1 - q) / 2),
    }
    docs = create_dataframe(
        spark,
        SIZED_DOCS_SCHEMA,
        [(doc_id, source, 10) for source in schedules for doc_id in range(20)],
    )
    ordered_rows = training_order(
        plan_mix(docs, build_targets(docs, schedules, budget_share=1.5))
    ).collect()
    assert [row.position for row in ordered_rows] == sorted(
        row.position for row in ordered_rows
    )
    for source, inverse_cdf in inverse_cdfs.items():
        source_rows = [row for row in ordered_rows if row.source == source]
        assert [row.position for row in source_rows] == pytest.approx(
            [inverse_cdf((rank + 0.5) / 30) for rank in range(30)]
        )
        assert [row.epoch for row in source_rows] == [0] * 20 + [1] * 10
        assert (
            [row.doc_id for row in source_rows[20:]]
            == [row.doc_id for row in source_rows[:10]]
            != list(range(10))
        )


@pytest.fixture
def skewed(spark):
    rng = random.Random(9)
    sources = ["hot"] * 5 + ["a", "b", "Z", "é", None]
    return create_dataframe(
        spark,
        SIZED_DOCS_SCHEMA,
        [(doc_id, rng.choice(sources), rng.randint(0, 400)) for doc_id in range(3000)],
    )


def test_sampled_size_per_source_is_within_half_a_document_of_target(skewed):
    sampled_size = F.sum(col("size") * size("positions"))
    by_source = plan_standard_mix(skewed).groupBy("source", "source_size", "target")
    totals = by_source.agg(sampled_size, F.max(size("positions"))).collect()
    assert len(totals) == 6 and sum(row.target for row in totals) == pytest.approx(
        1.5 * sum(row[1] for row in totals)
    )
    assert all(
        abs(actual - target) <= 200 and epochs <= 2
        for _, _, target, actual, epochs in totals
    )


def test_mix_depends_on_seed_but_not_on_partitioning(spark, skewed):
    targets = build_targets(
        skewed, {"hot": [(0, 2), (1, 1)], "a": flat(1)}, budget_share=0.5
    )

    def collect_training_order(docs, seed):
        return training_order(plan_mix(docs, targets, seed=seed)).collect()

    baseline = collect_training_order(skewed, 0)
    with configured(
        spark,
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        assert (
            collect_training_order(skewed.repartition(5), 0)
            == baseline
            != collect_training_order(skewed, 1)
        )
    assert {row.source for row in baseline} == {"hot", "a"}


def test_skewed_source_is_spread_across_partitions_and_output_is_range_partitioned(
    as_if_huge, skewed
):
    mix_df = plan_standard_mix(skewed)
    partition_counts = (
        mix_df.groupBy(spark_partition_id()).agg(F.count("positions")).collect()
    )
    assert max(count for _, count in partition_counts) < 3000 / 4
    assert "rangepartitioning(position" in physical_plan(training_order(mix_df))


def test_handles_edge_case_rows(spark):
    data = [
        (1, "a", None),
        (2, "a", -5),
        (3, "b", 0),
        (4, "c", 10),
        (4, "c", 10),
        (None, None, 7),
        (5, None, 10**12),
    ]
    mix_df = plan_standard_mix(
        with_conflicting_columns(
            create_dataframe(spark, SIZED_DOCS_SCHEMA, data),
            "offset",
            "weight",
            "target",
            "epoch",
        )
    )
    sample_counts_df = mix_df.selectExpr("doc_id", "weight", "size(positions)").where(
        "doc_id < 5"
    )
    assert rows(sample_counts_df) == to_multiset(
        (1, "mine", 0), (2, "mine", 0), (3, "mine", 0), (4, "mine", 2), (4, "mine", 2)
    )
    assert mix_df.where("size(positions) > 0").count() == 4
    assert rows(
        training_order(mix_df).where("doc_id = 4"), "epoch", "offset"
    ) == to_multiset(*[(0, "mine"), (1, "mine")] * 2)


def test_empty_input_returns_no_rows(spark):
    assert (
        training_order(
            plan_standard_mix(create_dataframe(spark, SIZED_DOCS_SCHEMA, []))
        ).collect()
        == []
    )


@pytest.mark.parametrize(
    "points",
    [[(0, 1), (0.5, 1)], [(0, 1), (1, -1)], [(0, 1), (0.7, 1), (0.3, 1), (1, 1)]],
)
def test_rejects_invalid_schedule(points):
    with pytest.raises(ValueError, match="from position 0 to position 1"):
        schedule(*points)
