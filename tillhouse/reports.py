"""Registry of named reports that can be run on a stored warehouse."""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame

from tillhouse.analytics import baskets, customers, estimates, revenue
from tillhouse.history import customers as moves
from tillhouse.history import orders, products
from tillhouse.history.snapshots import SNAPSHOTS, get_extract_times
from tillhouse.metrics.request import metric_catalog
from tillhouse.plans.tables import (
    CUSTOMERS,
    ENRICHED,
    MODELS,
    TableProvider,
    get_stored_tables,
)
from tillhouse.quality.audits import TIMELINE_CHECKS
from tillhouse.quality.checks import count_failures
from tillhouse.quality.histories import (
    check_history_integrity,
    staging_against_extracts,
)
from tillhouse.quality.suite import count_flags_by_status
from tillhouse.settings import Run
from tillhouse.sources import Sources
from tillhouse.storage import Warehouse

REPORTS: dict[str, Callable[[TableProvider, Run], DataFrame]] = {
    "top-customers": lambda table, run: customers.top_customers(table(CUSTOMERS)),
    "value-deciles": lambda table, run: customers.value_deciles(table(CUSTOMERS)),
    "cohort-retention": lambda table, run: customers.cohort_retention(table(ENRICHED)),
    "status-by-month": lambda table, run: customers.status_by_month(
        table(ENRICHED), table("stg_users"), run.day, active_days=run.active_days
    ),
    "conversion-maturity": lambda table, run: customers.conversion_maturity(
        table(CUSTOMERS), table("stg_users"), run.day
    ),
    "revenue-bridge": lambda table, run: revenue.revenue_bridge(
        table("raw_order_items"),
        table("stg_order_items"),
        table("stg_products"),
        table("stg_users"),
    ),
    "restatements": lambda table, run: revenue.revenue_restatements(
        table("raw_order_items"), table("stg_products"), table("stg_users")
    ),
    "discount-bands": lambda table, run: revenue.discount_bands(
        table(ENRICHED), table("snp_products")
    ),
    "status-matrix": lambda table, run: revenue.status_matrix(
        table("stg_order_items"), table("stg_orders")
    ),
    "status-flags": lambda table, run: count_flags_by_status(table(ENRICHED)),
    "return-maturity": lambda table, run: revenue.return_rate_maturity(
        table(ENRICHED), run.at
    ),
    "late-arrivals": lambda table, run: revenue.late_arrivals(table("raw_order_items")),
    "timeline-faults": lambda table, run: count_failures(table, TIMELINE_CHECKS).drop(
        "severity", "failing_values"
    ),
    "history-faults": lambda table, run: check_history_integrity(table),
    "staging-against-extracts": lambda table, run: staging_against_extracts(table),
    "metric-catalog": lambda table, run: metric_catalog(table),
    "product-pairs": lambda table, run: baskets.pair_affinity(table(ENRICHED)),
    "product-groups": lambda table, run: baskets.product_groups(
        baskets.pair_affinity(table(ENRICHED)), table("stg_products")
    ),
    "product-rank": lambda table, run: baskets.product_rank(
        baskets.pair_affinity(table(ENRICHED))
    ),
    "buyers-cube": lambda table, run: estimates.buyers_cube(table(ENRICHED)),
    "rolling-active-customers": lambda table, run: estimates.rolling_active_customers(
        table(ENRICHED), run.day - timedelta(days=731), run.day, run.active_days
    ),
    "order-value-quantiles": lambda table, run: estimates.order_value_quantiles(
        table(ENRICHED)
    ),
    "deleted-orders": lambda table, run: orders.find_hard_deletes(table("snp_orders")),
    "fulfilment-days": lambda table, run: orders.fulfilment_days(table("snp_orders")),
    "stuck-orders": lambda table, run: orders.find_stuck_orders(
        table("snp_orders"), run.at
    ),
    "time-in-status": lambda table, run: orders.time_in_status(table("snp_orders")),
    "return-lag": lambda table, run: orders.return_lag(table("snp_orders")),
    "order-backlog": lambda table, run: orders.order_backlog(
        table("snp_orders"), get_extract_times(table("order_extracts"))
    ),
    "price-history": lambda table, run: products.price_history(table("snp_products")),
    "price-increases": lambda table, run: products.price_increases(
        table("snp_products")
    ),
    "price-response": lambda table, run: products.price_change_response(
        table("snp_products"),
        get_extract_times(table("product_extracts")),
        table("raw_products"),
        table(ENRICHED),
        run.day,
    ),
    "cost-at-sale": lambda table, run: products.cost_at_sale(
        table("snp_products"), table(ENRICHED)
    ),
    "reclassification": lambda table, run: products.category_reclassification(
        table("snp_products"), table(ENRICHED)
    ),
    "location-at-order": lambda table, run: moves.location_at_order(
        table("snp_users"), table("stg_orders")
    ),
    "customer-moves": lambda table, run: moves.customer_moves(table("snp_users")),
}


def run_report(
    name: str, warehouse: Warehouse, run: Run, sources: Sources | None = None
) -> DataFrame:
    """Run a report on the stored model and history tables. ``sources`` is required only if it reads source tables."""
    stored_tables = get_stored_tables(warehouse)

    def read_table(table_name: str) -> DataFrame:
        if table_name in MODELS:
            return stored_tables(table_name)
        if table_name in SNAPSHOTS:
            return warehouse.table(SNAPSHOTS[table_name].spec).read()
        if sources is None:
            raise ValueError(
                f"the report {name} reads {table_name}, so it needs the source folder"
            )
        return sources.read(table_name, run.loaded_through)

    return REPORTS[name](read_table, run)
