"""DuckDB reference SQL that defines the expected results of the predefined metric queries."""

from tillhouse.functions.expected_sql import (
    round_to_cents,
    count_where,
    percent,
    ratio,
    union_all,
    with_ctes,
)
from tillhouse.metrics.definitions import CATEGORICAL_DIMENSIONS
from tillhouse.models.expected_sql import WAREHOUSE
from tillhouse.plans.tables import CUSTOMERS, ENRICHED

_REVENUE = round_to_cents("sum(if(is_revenue_item, sale_price, 0))")
_MARGIN = round_to_cents("sum(if(is_revenue_item, item_margin, 0))")
_REFUNDS = round_to_cents("sum(if(is_returned, sale_price, 0))")
_ORDERS = "count(DISTINCT order_id) FILTER (is_revenue_item)"
_BUYERS = "count(DISTINCT user_id) FILTER (is_revenue_item)"
_RETURNED = count_where("is_returned")
_NOT_CANCELLED = count_where("is_cancelled = false")
_ACTIVE = count_where("customer_status = 'active'")

_ITEM_METRICS = {
    "revenue": _REVENUE,
    "gross_margin": _MARGIN,
    "margin_rate": percent(_MARGIN, _REVENUE),
    "orders": _ORDERS,
    "average_order_value": ratio(_REVENUE, _ORDERS),
    "items_sold": count_where("is_revenue_item"),
    "return_rate": percent(_RETURNED, _NOT_CANCELLED),
    "net_revenue": round_to_cents(f"sum(sale_price) - {_REFUNDS}"),
    "revenue_per_customer": ratio(_REVENUE, _BUYERS),
}
_CUSTOMER_METRICS = {
    "active_customer_count": _ACTIVE,
    "customer_lifetime_value": ratio("sum(lifetime_value)", "count(*)"),
}
_ITEM_COLUMNS = ", ".join(f"{sql} AS {name}" for name, sql in _ITEM_METRICS.items())
_CUSTOMER_COLUMNS = ", ".join(
    f"{sql} AS {name}" for name, sql in _CUSTOMER_METRICS.items()
)
_RETURN_COLUMNS = f"""{_RETURNED} AS returned_items, {_NOT_CANCELLED} AS non_cancelled_items,
    {_ITEM_METRICS["return_rate"]} AS return_rate"""

_TABLES = WAREHOUSE | {
    "monthly": f"SELECT order_month, acquisition_channel, {_ITEM_COLUMNS} FROM items GROUP BY 1, 2",
    "growth": f"""
        SELECT this.*, prior.revenue AS prior_revenue,
            {percent("this.revenue - prior.revenue", "prior.revenue")} AS revenue_mom_growth
        FROM monthly this LEFT JOIN monthly prior ON prior.order_month = this.order_month - INTERVAL 1 MONTH
            AND prior.acquisition_channel IS NOT DISTINCT FROM this.acquisition_channel""",
}


def _build_query(sql: str) -> str:
    return with_ctes(_TABLES, sql)


SEM_MEASURES_ORDER_ITEMS = _build_query(f"""
    SELECT order_date AS order_day, {_REVENUE} AS total_revenue,
        {round_to_cents("sum(if(is_revenue_item, cost, 0))")} AS total_cost, {_MARGIN} AS total_margin,
        {count_where("is_revenue_item")} AS total_items_sold, {_RETURNED} AS total_items_returned,
        {_NOT_CANCELLED} AS total_non_cancelled_items, {_ORDERS} AS order_count, {_BUYERS} AS customer_count,
        {round_to_cents("sum(sale_price)")} AS gross_revenue_all, {_REFUNDS} AS returned_revenue
    FROM items GROUP BY 1""")
SEM_MEASURES_CUSTOMERS = _build_query(f"""
    SELECT customer_status, age::VARCHAR AS age, count(*) AS total_customers, {_ACTIVE} AS active_customers,
        {round_to_cents("sum(lifetime_value)")} AS total_lifetime_value,
        {ratio("sum(lifetime_value)", "count(*)")} AS avg_lifetime_value,
        {ratio("sum(customer_tenure_days)", "count(customer_tenure_days)")} AS avg_customer_tenure
    FROM customers GROUP BY 1, 2""")
METRIC_TOTALS = _build_query(
    f"FROM (SELECT {_ITEM_COLUMNS} FROM items) POSITIONAL JOIN (SELECT {_CUSTOMER_COLUMNS} FROM customers)"
)
METRIC_MULTI_BY_BRAND = _build_query(
    f"SELECT brand, {_ITEM_COLUMNS} FROM items GROUP BY 1"
)
METRIC_CATALOG_BY_DIMENSION = _build_query(
    union_all(
        f"""SELECT '{name}' AS metric_name, '{dimension}' AS dimension_name, {dimension}::VARCHAR AS dimension_value,
            ({sql})::DECIMAL(18,2) AS metric_value FROM {table} GROUP BY {dimension}"""
        for table, metrics in (
            (ENRICHED, _ITEM_METRICS),
            (CUSTOMERS, _CUSTOMER_METRICS),
        )
        for dimension in CATEGORICAL_DIMENSIONS[table]
        for name, sql in metrics.items()
    )
)
METRIC_REVENUE_BY_GRAIN = _build_query(
    union_all(
        f"""SELECT '{grain}' AS grain, date_trunc('{grain}', order_date)::DATE AS period_start,
            {_REVENUE} AS revenue, {_ORDERS} AS orders FROM items GROUP BY 2"""
        for grain in ("day", "week", "month", "quarter", "year")
    )
)
METRIC_REVENUE_BY_CUSTOMER_STATUS = _build_query(f"""
    SELECT customer_status, count(*) AS item_count, {_REVENUE} AS revenue, {_ORDERS} AS orders, {_BUYERS} AS customers
    FROM items JOIN customers USING (user_id) GROUP BY 1""")
METRIC_CHANNEL_SCORECARD = _build_query(f"""
    SELECT c.acquisition_channel, c.country, revenue, orders, return_rate,
        active_customer_count, customer_lifetime_value
    FROM (SELECT acquisition_channel, country, {_CUSTOMER_COLUMNS} FROM customers GROUP BY 1, 2) c
    LEFT JOIN (SELECT acquisition_channel, country, {_ITEM_COLUMNS} FROM items GROUP BY 1, 2) i
        ON i.acquisition_channel IS NOT DISTINCT FROM c.acquisition_channel AND i.country IS NOT DISTINCT FROM c.country
    """)
METRIC_ADHOC_REQUEST = _build_query(
    f"""
    SELECT coalesce(order_month, first_month) AS period_start,
        coalesce(acquisition_channel, channel) AS acquisition_channel, revenue, gross_margin, margin_rate, orders,
        average_order_value, items_sold, revenue_mom_growth, return_rate, net_revenue, revenue_per_customer,
        active_customer_count, customer_lifetime_value
    FROM growth FULL JOIN (
        SELECT date_trunc('month', first_order_date)::DATE AS first_month, acquisition_channel AS channel,
            {_CUSTOMER_COLUMNS}
        FROM customers GROUP BY 1, 2
    ) ON order_month IS NOT DISTINCT FROM first_month AND acquisition_channel IS NOT DISTINCT FROM channel"""
)
METRIC_REVENUE_BY_MONTH_CHANNEL = _build_query(
    "SELECT order_month, acquisition_channel, revenue FROM monthly"
)
METRIC_REVENUE_BY_CHANNEL_CATEGORY = _build_query(
    f"SELECT acquisition_channel, product_category, {_REVENUE} AS revenue FROM items GROUP BY 1, 2"
)
METRIC_RETURN_RATE_BY_CATEGORY = _build_query(
    f"SELECT product_category, {_RETURN_COLUMNS} FROM items GROUP BY 1"
)
METRIC_RETURN_RATE_BY_CATEGORY_COUNTRY_GENDER = _build_query(
    f"SELECT product_category, country, gender, {_RETURN_COLUMNS} FROM items GROUP BY 1, 2, 3"
)
METRIC_RETURN_RATE_FILTERED = _build_query(f"""
    SELECT {_RETURN_COLUMNS} FROM items
    WHERE gender = 'Female' AND country = 'Germany' AND product_category = 'Outerwear'
        AND month(order_date) IN (7, 8, 9)""")
METRIC_ACTIVE_CUSTOMERS_BY_QUARTER = _build_query(f"""
    SELECT date_trunc('quarter', first_order_date)::DATE AS first_order_quarter, {_ACTIVE} AS active_customer_count,
        count(*) AS total_customers
    FROM customers GROUP BY 1""")
METRIC_MOM_GROWTH_BY_MONTH_CHANNEL = _build_query(
    "SELECT order_month, acquisition_channel, revenue, prior_revenue, revenue_mom_growth FROM growth"
)
METRIC_MOM_GROWTH_ONE_CHANNEL = _build_query(
    "SELECT order_month, revenue, prior_revenue, revenue_mom_growth FROM growth WHERE acquisition_channel = 'Email'"
)
METRIC_YEAR_TO_DATE_BY_CHANNEL = _build_query(f"""
    SELECT month AS order_month, channel AS acquisition_channel, coalesce({_REVENUE}, 0) AS revenue,
        {percent(f"coalesce({_MARGIN}, 0)", _REVENUE)} AS margin_rate, {_ITEM_METRICS["return_rate"]} AS return_rate
    FROM (
        SELECT channel,
            unnest((SELECT generate_series(min(order_month), max(order_month), INTERVAL 1 MONTH) FROM items))::DATE
                AS month
        FROM (SELECT DISTINCT acquisition_channel AS channel FROM items WHERE order_month IS NOT NULL)
    ) LEFT JOIN items i ON i.acquisition_channel IS NOT DISTINCT FROM channel
        AND year(i.order_month) = year(month) AND i.order_month <= month
    GROUP BY 1, 2""")
METRIC_BY_ENTITY = _build_query(
    union_all(
        f"SELECT '{entity}' AS entity, {column} AS entity_id, {_ITEM_COLUMNS} FROM items GROUP BY {column}"
        for entity, column in (
            ("order", "order_id"),
            ("customer", "user_id"),
            ("product", "product_id"),
        )
    )
)
