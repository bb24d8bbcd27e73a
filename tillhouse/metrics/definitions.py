"""Dimension, measure and metric definitions, shared by all requests so that results are consistent."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, when

from tillhouse.functions.money import round_to_cents, percent, ratio, total, sum_if
from tillhouse.plans.tables import CUSTOMERS, ENRICHED

# Columns by which each table's measures can be grouped or filtered. Their values are returned as strings.
CATEGORICAL_DIMENSIONS = {
    ENRICHED: (
        "item_status",
        "is_revenue_item",
        "is_returned",
        "product_category",
        "brand",
        "department",
        "acquisition_channel",
        "country",
        "gender",
    ),
    CUSTOMERS: ("acquisition_channel", "country", "gender", "customer_status", "age"),
}

# Each table's entities and their key columns. Requests can group and filter by entities just like dimensions.
ENTITIES = {
    ENRICHED: {"order": "order_id", "customer": "user_id", "product": "product_id"},
    CUSTOMERS: {"customer": "user_id"},
}


@dataclass(frozen=True)
class TimeDimension:
    """A table's time dimension: its name in requests, its date column and its optional month partition column."""

    name: str
    column: str
    month_column: str | None = None


TIME_DIMENSIONS = {
    ENRICHED: TimeDimension("order_day", "order_date", "order_month"),
    CUSTOMERS: TimeDimension("first_order_date", "first_order_date"),
}


@dataclass(frozen=True)
class Measure:
    """An aggregate over one table's rows in a slice, optionally offset to ``months_back`` months earlier.

    An ``additive`` measure can be summed across periods to get its value for the combined period.
    """

    table: str
    aggregate: Callable[[], Column]
    months_back: int = 0
    additive: bool = True


@dataclass(frozen=True)
class Metric:
    """A business metric: either a single measure or a formula that takes one column per measure."""

    description: str
    measures: tuple[str, ...]
    formula: Callable[..., Column] = lambda measure: measure


def _sum_over_revenue_items(column: str) -> Callable[[], Column]:
    return lambda: sum_if(col("is_revenue_item"), column)


def _count_distinct_over_revenue_items(column: str) -> Callable[[], Column]:
    return lambda: count_distinct(when(col("is_revenue_item"), col(column)))


def _mean(column: str) -> Callable[[], Column]:
    return lambda: ratio(F.sum(column), count(column))


ITEM_MEASURES = {
    "total_revenue": Measure(ENRICHED, _sum_over_revenue_items("sale_price")),
    "total_cost": Measure(ENRICHED, _sum_over_revenue_items("cost")),
    "total_margin": Measure(ENRICHED, _sum_over_revenue_items("item_margin")),
    "total_items_sold": Measure(ENRICHED, lambda: count_if("is_revenue_item")),
    "total_items_returned": Measure(ENRICHED, lambda: count_if("is_returned")),
    "total_non_cancelled_items": Measure(
        ENRICHED, lambda: count_if(~col("is_cancelled"))
    ),
    "order_count": Measure(
        ENRICHED, _count_distinct_over_revenue_items("order_id"), additive=False
    ),
    "customer_count": Measure(
        ENRICHED, _count_distinct_over_revenue_items("user_id"), additive=False
    ),
    "gross_revenue_all": Measure(ENRICHED, lambda: total("sale_price")),
    "returned_revenue": Measure(
        ENRICHED, lambda: sum_if(col("is_returned"), "sale_price")
    ),
}

CUSTOMER_MEASURES = {
    "total_customers": Measure(CUSTOMERS, lambda: count("user_id")),
    "active_customers": Measure(
        CUSTOMERS, lambda: count_if(col("customer_status") == "active")
    ),
    "total_lifetime_value": Measure(CUSTOMERS, lambda: total("lifetime_value")),
    "avg_lifetime_value": Measure(CUSTOMERS, _mean("lifetime_value"), additive=False),
    "avg_customer_tenure": Measure(
        CUSTOMERS, _mean("customer_tenure_days"), additive=False
    ),
}

MEASURES = {
    **ITEM_MEASURES,
    **CUSTOMER_MEASURES,
    "item_count": Measure(ENRICHED, lambda: count("*")),
    "prior_revenue": Measure(
        ENRICHED, _sum_over_revenue_items("sale_price"), months_back=1
    ),
}

METRICS = {
    "revenue": Metric(
        "What customers paid for the items they kept.", ("total_revenue",)
    ),
    "gross_margin": Metric("Revenue less the cost of those items.", ("total_margin",)),
    "margin_rate": Metric(
        "Gross margin in percent of revenue.",
        ("total_margin", "total_revenue"),
        percent,
    ),
    "orders": Metric("Orders that brought in revenue.", ("order_count",)),
    "average_order_value": Metric(
        "Mean revenue of those orders.", ("total_revenue", "order_count"), ratio
    ),
    "items_sold": Metric(
        "Items that were neither cancelled nor returned.", ("total_items_sold",)
    ),
    "revenue_mom_growth": Metric(
        "Change of revenue, in percent, from the same slice one calendar month earlier.",
        ("total_revenue", "prior_revenue"),
        lambda revenue, prior: percent(revenue - prior, prior),
    ),
    "return_rate": Metric(
        "Returned items in percent of the items that were not cancelled.",
        ("total_items_returned", "total_non_cancelled_items"),
        percent,
    ),
    "net_revenue": Metric(
        "Sale price of all items less that of returns. Unlike the category mart's, it includes cancelled items.",
        ("gross_revenue_all", "returned_revenue"),
        lambda gross, returned: round_to_cents(gross - returned),
    ),
    "revenue_per_customer": Metric(
        "Revenue per customer who bought.", ("total_revenue", "customer_count"), ratio
    ),
    "active_customer_count": Metric(
        "Customers whom the customer mart counts as active.", ("active_customers",)
    ),
    "customer_lifetime_value": Metric(
        "Mean lifetime value of all registered customers.", ("avg_lifetime_value",)
    ),
}


def get_time_independent_metrics(table: str) -> list[str]:
    """Return the names of a table's metrics that can be queried without a time dimension."""
    return [
        name
        for name, metric in METRICS.items()
        if all(
            MEASURES[measure].table == table and not MEASURES[measure].months_back
            for measure in metric.measures
        )
    ]
