"""Predefined analytics queries as of year-end 2025. Each takes a SparkSession and the source table directory."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics import baskets, customers, estimates, revenue
from tillhouse.history.snapshots import PRODUCTS, derive_history
from tillhouse.plans.tables import CUSTOMERS, ENRICHED, get_closing_run_tables
from tillhouse.settings import CLOSING_RUN
from tillhouse.sources import Sources


def top_customers_by_ltv(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the top 100 customers by lifetime value."""
    return customers.top_customers(get_closing_run_tables(spark, source_dir)(CUSTOMERS))


def customer_value_deciles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each buyer decile's share of total lifetime value."""
    return customers.value_deciles(get_closing_run_tables(spark, source_dir)(CUSTOMERS))


def cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return retention and cumulative value per customer for each monthly cohort."""
    return customers.cohort_retention(_items(spark, source_dir))


def customer_status_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count monthly customer status transitions (activation, lapse, reactivation) over the last two years."""
    tables = get_closing_run_tables(spark, source_dir)
    return customers.status_by_month(
        tables(ENRICHED), tables("stg_users"), last=CLOSING_RUN.day
    )


def channel_conversion_maturity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each channel's conversion rate at fixed horizons after registration."""
    tables = get_closing_run_tables(spark, source_dir)
    return customers.conversion_maturity(
        tables(CUSTOMERS), tables("stg_users"), CLOSING_RUN.day
    )


def revenue_bridge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reconcile the raw item feed total to reported revenue."""
    tables = get_closing_run_tables(spark, source_dir)
    return revenue.revenue_bridge(
        *map(
            tables, ("raw_order_items", "stg_order_items", "stg_products", "stg_users")
        )
    )


def order_item_status_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return item counts and amounts by item status and order status."""
    tables = get_closing_run_tables(spark, source_dir)
    return revenue.status_matrix(tables("stg_order_items"), tables("stg_orders"))


def return_rate_maturity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute monthly return rates at fixed horizons after ordering."""
    return revenue.return_rate_maturity(
        get_closing_run_tables(spark, source_dir, milestones=True)(ENRICHED),
        CLOSING_RUN.at,
    )


def late_arrival_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the arrival lag distribution of current item versions, used to size the incremental lookback window."""
    return revenue.late_arrivals(
        get_closing_run_tables(spark, source_dir)("raw_order_items")
    )


def revenue_restatements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the changes that later loads made to each month's reported revenue."""
    tables = get_closing_run_tables(spark, source_dir)
    return revenue.revenue_restatements(
        *map(tables, ("raw_order_items", "stg_products", "stg_users"))
    )


def discount_bands_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute sales, margin and return rate by category and discount band."""
    return revenue.discount_bands(
        _items(spark, source_dir), derive_history(Sources(spark, source_dir), PRODUCTS)
    )


def product_pair_affinity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return product pairs that co-occur in multiple orders."""
    return baskets.pair_affinity(_items(spark, source_dir))


def copurchase_product_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cluster the catalog into groups of co-purchased products."""
    tables = get_closing_run_tables(spark, source_dir)
    return baskets.product_groups(
        baskets.pair_affinity(tables(ENRICHED)), tables("stg_products")
    )


def copurchase_product_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score products by PageRank in the co-purchase graph."""
    return baskets.product_rank(baskets.pair_affinity(_items(spark, source_dir)))


def approx_buyers_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return approximate distinct buyers and orders by month, category and channel, with all subtotals."""
    return estimates.buyers_cube(_items(spark, source_dir))


def approx_rolling_active_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the approximate active customer count for each day of the last two years."""
    end_date = CLOSING_RUN.day
    return estimates.rolling_active_customers(
        _items(spark, source_dir), end_date.replace(year=end_date.year - 2), end_date
    )


def approx_order_value_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return approximate p50, p90 and p99 order values by month and channel."""
    return estimates.order_value_quantiles(_items(spark, source_dir))


def _items(spark: SparkSession, source_dir: str) -> DataFrame:
    return get_closing_run_tables(spark, source_dir)(ENRICHED)
