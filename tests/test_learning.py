"""Test the ML models for holdout quality, recomputed here without Spark, and for data leakage."""

from collections import Counter, defaultdict
from datetime import date, timedelta
from functools import cache
from itertools import pairwise

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from tests.compare import create_dataframe, rows, run_sql, shuffle_metrics
from tests.conftest import side_by_side
from tillhouse.learning import forecast, jobs, lapse, recommendations, return_risk
from tillhouse.learning.segments import value_segments
from tillhouse.plans import expected_sql
from tillhouse.plans.tables import CUSTOMERS, ENRICHED, get_derived_tables
from tillhouse.settings import CLOSING_RUN
from tillhouse.sources import Sources
from tillhouse.storage import Warehouse


@cache
def enriched_items(source_dir):
    columns, records = run_sql(expected_sql.INT_ORDER_ITEMS_ENRICHED, source_dir)
    return [dict(zip((name for name, _ in columns), row)) for row in records]


def dated_revenue_items(source_dir):
    return [
        row
        for row in enriched_items(source_dir)
        if row["is_revenue_item"] and row["order_date"]
    ]


def check_probabilities(prediction, samples, min_samples, least_area, greatest_bias):
    """Check the probability range and, given enough labeled samples, the ROC AUC and calibration bias.

    ``samples`` holds (label, predicted probability) pairs.
    """
    assert all(0 <= probability <= 1 for _, probability in samples)
    labeled = pd.DataFrame(
        [sample for sample in samples if sample[0] is not None],
        columns=["happened", "probability"],
    )
    if len(labeled) >= min_samples:
        n_pos = labeled.happened.sum()
        n_neg = (~labeled.happened).sum()
        auc = (
            labeled.probability.rank()[labeled.happened].sum() - n_pos * (n_pos + 1) / 2
        ) / (n_pos * n_neg)
        assert auc >= least_area and prediction.quality[
            "area_under_roc"
        ] == pytest.approx(auc, abs=0.001)
        assert (
            abs(labeled.probability.mean() - labeled.happened.mean()) <= greatest_bias
        )


def check_returns(learn, source_dir):
    prediction = learn(jobs.predict_returns)
    scored = prediction.rows.collect()
    labels = {
        row["order_item_id"]: {"Returned": True, "Complete": False}.get(
            row["item_status"]
        )
        for row in enriched_items(source_dir)
        if row["is_cancelled"] is False
        and (row["order_date"] or date.min) >= date(2025, 7, 1)
    }
    assert Counter(row[:2] for row in scored) == Counter(labels.items())
    check_probabilities(
        prediction,
        [row[1:] for row in scored],
        2000,
        least_area=0.64,
        greatest_bias=0.05,
    )


def check_lapses(learn, source_dir):
    prediction = learn(jobs.predict_lapses)
    orders_by_user = defaultdict(set)
    retained_users = set()
    for sale in dated_revenue_items(source_dir):
        if sale["order_date"] < date(2025, 10, 3):
            orders_by_user[sale["user_id"]].add(sale["order_id"])
        else:
            retained_users.add(sale["user_id"])
    scored = prediction.rows.collect()
    expected = (
        (user, len(ids - {None}), user not in retained_users)
        for user, ids in orders_by_user.items()
    )
    assert Counter(row[:3] for row in scored) == Counter(expected)
    check_probabilities(
        prediction, [row[2:] for row in scored], 500, least_area=0.72, greatest_bias=0.1
    )


def check_segments(learn, source_dir):
    prediction = learn(jobs.segment_customers)
    buyers = prediction.rows.collect()
    assert sorted(row.user_id for row in buyers) == sorted(
        {sale["user_id"] for sale in dated_revenue_items(source_dir)}
    )
    assert len({row[1:] for row in buyers}) == len({row[1:4] for row in buyers})
    if len(buyers) >= 50:
        features = pd.DataFrame(
            np.log1p(np.array([row[1:4] for row in buyers], float).clip(0))
        )
        features = (features - features.mean()) / features.std(ddof=0)
        segments = [row.segment for row in buyers]
        unexplained_variance = (
            (features - features.groupby(np.array(segments)).transform("mean")) ** 2
        ).values.mean()
        assert set(segments) == set(range(5))
        assert unexplained_variance <= 0.4 and prediction.quality[
            "unexplained_share"
        ] == pytest.approx(unexplained_variance)


def check_offers(learn, source_dir):
    prediction, train, holdout, recommended = learn(jobs.recommend_products), *(
        defaultdict(set) for _ in range(3)
    )
    for sale in dated_revenue_items(source_dir):
        (train if sale["order_date"] < date(2025, 10, 1) else holdout)[
            sale["user_id"]
        ].add(sale["product_id"])
    buyer_counts = Counter(
        product for products in train.values() for product in products
    )
    recommendation_rows = prediction.rows.collect()
    for user, _, product in recommendation_rows:
        assert (
            product in buyer_counts and product not in train[user] | recommended[user]
        )
        recommended[user].add(product)
    expected_ranks = (
        (user, i + 1)
        for user, purchased in train.items()
        for i in range(min(10, len(buyer_counts) - len(purchased)))
    )
    assert Counter(row[:2] for row in recommendation_rows) == Counter(expected_ranks)

    new_purchases = {
        user: holdout[user] - train[user]
        for user in recommended
        if holdout[user] - train[user]
    }
    hits = sum(
        bool(recommended[user] & products) for user, products in new_purchases.items()
    )
    assert (prediction.quality["test_users"], prediction.quality["hits"]) == (
        len(new_purchases),
        hits,
    )
    if len(new_purchases) >= 1000:
        by_popularity = sorted(
            buyer_counts, key=lambda product: (-buyer_counts[product], product)
        )
        baseline = {
            user: [
                p
                for p in by_popularity[: len(train[user]) + 10]
                if p not in train[user]
            ][:10]
            for user in new_purchases
        }
        assert hits > sum(
            bool(new_purchases[user].intersection(baseline[user]))
            for user in new_purchases
        )


def check_forecast(learn, source_dir):
    prediction = learn(jobs.forecast_revenue)
    start = date(2025, 12, 1)
    revenue = Counter()
    sales = dated_revenue_items(source_dir)
    days = [start + timedelta(days=offset) for offset in range(28)]
    for sale in sales:
        revenue[sale["product_category"], sale["order_date"]] += sale["sale_price"] or 0
    forecasts = prediction.rows.collect()
    categories = {category for category, day in revenue if day < start}
    expected = (
        (category, day, revenue[category, day])
        for category in categories
        for day in days
    )
    assert Counter(row[:3] for row in forecasts) == Counter(expected)
    assert all(0 <= row.forecast_revenue < float("inf") for row in forecasts)
    if sum(sale["order_date"] < start for sale in sales) >= 5000:
        actual, predicted = (
            np.array(
                [
                    sum(
                        float(row[column])
                        for row in forecasts
                        if row.forecast_date == day
                    )
                    for day in days
                ]
            )
            for column in ("actual_revenue", "forecast_revenue")
        )
        baseline_mean = (
            float(
                sum(
                    amount
                    for (_, day), amount in revenue.items()
                    if 0 < (start - day).days <= 364
                )
            )
            / 364
        )
        assert prediction.quality["absolute_error"] == pytest.approx(
            abs(predicted - actual).sum()
        )
        assert abs(predicted - actual).sum() < abs(baseline_mean - actual).sum()


@pytest.fixture(scope="module")
def tables_of(spark, data_dir, odd_dir, empty_dir):
    source_dirs = {
        "large": str(data_dir / "sf0.1"),
        "small": str(data_dir / "sf0.01"),
        "odd": odd_dir,
        "empty": empty_dir,
    }

    @cache
    def load_dataset(name):
        return (
            get_derived_tables(
                Sources(spark, source_dirs[name]), CLOSING_RUN, computed_once=[ENRICHED]
            ),
            source_dirs[name],
        )

    return load_dataset


@pytest.fixture(scope="module")
def checked(request, spark, tables_of):
    def run_check(check, tables):
        warehouse_tables, source_dir = tables_of(tables)
        check(
            lambda job: job(warehouse_tables, Warehouse.temporary(spark), CLOSING_RUN),
            source_dir,
        )

    with side_by_side(request, run_check) as get_result:
        yield get_result


@pytest.mark.parametrize("tables", ["large", "small", "odd", "empty"])
@pytest.mark.parametrize(
    "check", [check_offers, check_returns, check_lapses, check_segments, check_forecast]
)
def test_model_output_is_valid_and_meets_holdout_quality_thresholds(
    checked, check, tables
):
    checked(check=check, tables=tables)


def test_segments_do_not_depend_on_partitioning(tables_of):
    customers_df = tables_of("small")[0](CUSTOMERS)
    single_partition, multi_partition = (
        rows(value_segments(customers_df.repartition(n), CLOSING_RUN.day))
        for n in (1, 7)
    )
    assert single_partition == multi_partition


CUTOFF = date(2025, 10, 3)


def test_forecast_is_affected_by_sales_over_two_years_old(spark):
    def forecast_total(oldest_sale_price):
        sales = [
            ("Socks", CUTOFF - timedelta(days=days_ago), 100)
            for days_ago in range(1, 800)
        ]
        sales.append(("Socks", CUTOFF - timedelta(days=800), oldest_sale_price))
        items_df = create_dataframe(
            spark,
            "product_category string, order_date date, sale_price decimal(18,2)",
            sales,
        )
        forecast_df = forecast.revenue_forecast(
            items_df.withColumn("is_revenue_item", lit(True)), CUTOFF
        )
        return forecast_df.agg(F.sum("forecast_revenue")).first()[0]

    assert forecast_total(100) == pytest.approx(2800) and forecast_total(20_000) < 2790


@pytest.mark.parametrize("tables", ["small", "odd"])
def test_recommendations_match_brute_force_ranking(tables_of, tables):
    warehouse_tables, source_dir = tables_of(tables)
    train_sales = [
        sale for sale in dated_revenue_items(source_dir) if sale["order_date"] < CUTOFF
    ]
    products_by_user = defaultdict(set)
    for sale in train_sales:
        products_by_user[sale["user_id"]].add(sale["product_id"])
    buyer_counts = Counter(
        product for purchased in products_by_user.values() for product in purchased
    )
    cooccurrences = defaultdict(Counter)
    order_lines = sorted(
        (s["order_id"], s["order_item_id"], s["product_id"])
        for s in train_sales
        if s["order_id"] is not None
    )
    for (order_id, _, product_id), (next_order_id, _, next_product_id) in pairwise(
        order_lines
    ):
        if order_id == next_order_id and product_id != next_product_id:
            cooccurrences[product_id][next_product_id] += 1
            cooccurrences[next_product_id][product_id] += 1

    expected = []
    total_buyer_count = buyer_counts.total()
    for user, purchased in products_by_user.items():
        affinity = Counter()
        for neighbour_counts in map(cooccurrences.__getitem__, purchased):
            smoothed_total = (
                neighbour_counts.total() + recommendations.UNSEEN_NEIGHBOURS
            )
            affinity |= {
                product: count / smoothed_total
                for product, count in neighbour_counts.items()
            }
        ranking = sorted(
            buyer_counts.keys() - purchased,
            key=lambda p: (-(buyer_counts[p] / total_buyer_count + affinity[p]), p),
        )
        expected += [
            (user, rank, product) for rank, product in enumerate(ranking[:10], start=1)
        ]
    purchases_df = recommendations.materialize_purchases(warehouse_tables(ENRICHED))
    assert rows(recommendations.recommend(purchases_df, CUTOFF)) == Counter(expected)


def test_partition_count_scales_with_candidates_without_changing_recommendations(
    spark, fixed_plans, monkeypatch
):
    purchases_df = spark.range(600).selectExpr(
        *(
            "if(id < 200, 0, id DIV 4) AS user_id",
            "id * 7 % 211 AS product_id",
            "id DIV 4 AS order_id",
        ),
        *("id AS order_item_id", "DATE '2024-01-01' AS order_date"),
    )
    expected = rows(recommendations.recommend(purchases_df, CUTOFF))
    monkeypatch.setattr(recommendations, "CANDIDATES_PER_TASK", 20, raising=False)
    recommendations_df = recommendations.recommend(purchases_df, CUTOFF)
    largest_shuffle = max(shuffle_metrics(recommendations_df))
    assert largest_shuffle.rows <= 20 * largest_shuffle.partitions
    assert rows(recommendations_df) == expected and expected.total() == 101 * 10


# Each model's predictions, with the ground-truth columns dropped.
PREDICTIONS = {
    "returns": lambda items_df: return_risk.return_risk(items_df, CUTOFF).drop(
        "was_returned"
    ),
    "lapses": lambda items_df: lapse.lapse_risk(items_df, CUTOFF).drop("lapsed"),
    "offers": lambda items_df: recommendations.recommend(
        recommendations.materialize_purchases(items_df), CUTOFF
    ),
    "forecast": lambda items_df: forecast.revenue_forecast(items_df, CUTOFF).drop(
        "actual_revenue"
    ),
}


@pytest.fixture(scope="module")
def with_other_outcomes(request, tables_of):
    items_df = tables_of("odd")[0](ENRICHED)
    is_holdout = col("order_date") >= CUTOFF
    returned_overrides = {
        "item_status": "Returned",
        "is_returned": True,
        "is_revenue_item": False,
    }
    altered_df = items_df.withColumns(
        {
            name: when(is_holdout, value).otherwise(col(name))
            for name, value in returned_overrides.items()
        }
    )

    def predict_on_original_and_altered(model):
        return [
            sorted(PREDICTIONS[model](df).collect(), key=lambda row: repr(row[:-1]))
            for df in (items_df, altered_df)
        ]

    with side_by_side(request, predict_on_original_and_altered) as get_result:
        yield get_result


@pytest.mark.parametrize("model", PREDICTIONS)
def test_holdout_outcomes_do_not_leak_into_predictions(with_other_outcomes, model):
    original, altered = with_other_outcomes(model=model)
    assert original and [row[:-1] for row in original] == [row[:-1] for row in altered]
    assert [row[-1] for row in original] == pytest.approx(
        [row[-1] for row in altered], rel=1e-6
    )
