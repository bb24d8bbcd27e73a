"""DuckDB reference SQL that computes the expected contents of the nine warehouse tables from the given relations."""

from tillhouse.functions.expected_sql import (
    round_to_cents,
    count_where,
    percent,
    ratio,
    strip,
    normalize_text,
    timestamp_literal,
    sum_or_zero,
)
from tillhouse.settings import CLOSING_RUN, Run


def seen(table: str, run: Run) -> str:
    """Return a relation that limits a raw table to the rows loaded by the run's cutoff, if it has one."""
    if run.loaded_through is None:
        return table
    return f"(FROM {table} WHERE loaded_at <= {timestamp_literal(run.loaded_through)})"


def _winners(columns: str, raw: str, key: str, order_by: str, run: Run) -> str:
    # DuckDB defaults to NULLS LAST for both ascending and descending sorts.
    return f"""
        SELECT DISTINCT ON ({key}) * EXCLUDE (loaded_at), {timestamp_literal(run.at)} AS warehouse_created_at
        FROM (SELECT {columns}, loaded_at FROM {raw}) ORDER BY {key}, {order_by}"""


def staged_orders(raw: str, run: Run) -> str:
    """Return SQL that cleans and deduplicates raw orders."""
    columns = f"""order_id, user_id, {normalize_text("status")} AS order_status, num_of_item AS item_count,
        created_at AS order_created_at, shipped_at, delivered_at, returned_at"""
    tiebreakers = (
        "user_id, order_status, item_count, shipped_at, delivered_at, returned_at"
    )
    return _winners(
        columns,
        raw,
        "order_id",
        f"order_created_at DESC, loaded_at DESC, {tiebreakers}",
        run,
    )


def staged_items(raw: str, run: Run) -> str:
    """Return SQL that cleans and deduplicates raw order items."""
    columns = f"""id AS order_item_id, order_id, user_id, product_id, {normalize_text("status")} AS item_status,
        {round_to_cents("sale_price")} AS sale_price, created_at AS item_created_at, shipped_at, delivered_at, returned_at"""
    tiebreakers = "order_id, user_id, product_id, item_status, sale_price, shipped_at, delivered_at, returned_at"
    return _winners(
        columns,
        raw,
        "order_item_id",
        f"item_created_at DESC, loaded_at DESC, {tiebreakers}",
        run,
    )


def staged_users(raw: str, run: Run) -> str:
    """Return SQL that cleans and deduplicates raw users."""
    columns = f"""id AS user_id, age, {normalize_text("gender")} AS gender, {normalize_text("country")} AS country, {normalize_text("city")} AS city,
        {normalize_text("state")} AS state, {normalize_text("traffic_source")} AS acquisition_channel, created_at AS user_created_at"""
    tiebreakers = "age, gender, country, city, state, acquisition_channel"
    return _winners(
        columns,
        raw,
        "user_id",
        f"user_created_at DESC, loaded_at DESC, {tiebreakers}",
        run,
    )


def staged_products(raw: str, run: Run) -> str:
    """Return SQL that cleans and deduplicates raw products."""
    columns = f"""id AS product_id, {strip("name")} AS product_name, {normalize_text("brand")} AS brand,
        {normalize_text("category")} AS product_category, {normalize_text("department")} AS department, upper({strip("sku")}) AS sku,
        {round_to_cents("cost")} AS cost, {round_to_cents("retail_price")} AS retail_price, distribution_center_id"""
    tiebreakers = "product_name, brand, product_category, department, cost, retail_price, distribution_center_id"
    return _winners(
        columns,
        raw,
        "product_id",
        f"sku NULLS FIRST, loaded_at DESC, {tiebreakers}",
        run,
    )


def enriched_items(items: str, products: str, users: str, run: Run) -> str:
    """Return SQL that inner joins items to their product and user attributes and adds the derived columns."""
    return f"""
        SELECT order_item_id, order_id, user_id, product_id, item_status, sale_price, item_created_at, returned_at,
            product_name, product_category, brand, department, cost, retail_price,
            acquisition_channel, country, city, state, gender, age, user_created_at,
            make_date(year(item_created_at), month(item_created_at), 1) AS order_month,
            item_created_at::DATE AS order_date, {round_to_cents("sale_price - cost")} AS item_margin,
            item_status <> 'Returned' AND item_status <> 'Cancelled' AS is_revenue_item,
            item_status = 'Returned' AS is_returned, item_status = 'Cancelled' AS is_cancelled,
            {timestamp_literal(run.at)} AS warehouse_created_at
        FROM {items} JOIN {products} USING (product_id) JOIN {users} USING (user_id)"""


def monthly_mart(items: str) -> str:
    """Return SQL for monthly sales, with the revenue change from the previous month that had sales."""
    previous_revenue = "lag(sum(sale_price)) OVER (ORDER BY order_month NULLS FIRST)"
    return f"""
        SELECT order_month, count(DISTINCT order_id) AS order_count, count(*) AS item_count,
            {round_to_cents("sum(sale_price)")} AS gross_revenue, {round_to_cents("sum(item_margin)")} AS gross_margin,
            {ratio("sum(sale_price)", "count(DISTINCT order_id)")} AS avg_order_value,
            {percent("sum(item_margin)", "sum(sale_price)")} AS margin_pct,
            {round_to_cents(f"sum(sale_price) - {previous_revenue}")} AS revenue_mom_change,
            {percent(f"sum(sale_price) - {previous_revenue}", previous_revenue)} AS revenue_mom_pct_change
        FROM {items} WHERE is_revenue_item GROUP BY order_month"""


def channel_mart(items: str, users: str) -> str:
    """Return SQL for user counts and sales per acquisition channel, using a single join with no pre-aggregation."""
    buyer_count = "count(DISTINCT u.user_id) FILTER (order_id IS NOT NULL)"
    order_count = "count(DISTINCT (u.user_id, order_id)) FILTER (order_id IS NOT NULL)"
    revenue = sum_or_zero("sale_price")
    return f"""
        SELECT u.acquisition_channel, count(DISTINCT u.user_id) AS registered_customers,
            {buyer_count} AS purchasing_customers, {percent(buyer_count, "count(DISTINCT u.user_id)")} AS conversion_rate_pct,
            {order_count} AS total_orders, {revenue} AS total_revenue, {sum_or_zero("item_margin")} AS total_margin,
            {ratio(revenue, buyer_count)} AS revenue_per_buyer, {ratio(revenue, order_count)} AS avg_order_value
        FROM {users} u LEFT JOIN {items} i ON i.user_id = u.user_id AND is_revenue_item
        GROUP BY u.acquisition_channel"""


def category_mart(items: str) -> str:
    """Return SQL for return metrics per product category."""
    net_revenue = "sum(if(is_returned, 0, sale_price))"
    return f"""
        SELECT product_category, count(*) AS fulfilled_items, {count_where("is_returned")} AS returned_items,
            {percent(count_where("is_returned"), "count(*)")} AS return_rate_pct,
            {round_to_cents("sum(sale_price)")} AS gross_revenue,
            {round_to_cents("sum(if(is_returned, sale_price, 0))")} AS returned_revenue, {round_to_cents(net_revenue)} AS net_revenue,
            {percent("sum(if(is_returned, 0, item_margin))", net_revenue)} AS net_margin_pct
        FROM {items} WHERE is_cancelled = false GROUP BY product_category"""


def customer_mart(items: str, users: str, run: Run) -> str:
    """Return SQL for each user's sales and status, using a single join with no pre-aggregation."""
    return f"""
        SELECT u.user_id, u.acquisition_channel, u.country, u.gender, u.age,
            count(DISTINCT order_id) AS total_orders, count(order_item_id) AS total_items,
            {sum_or_zero("sale_price")} AS lifetime_value, {sum_or_zero("item_margin")} AS lifetime_margin,
            coalesce({ratio("sum(sale_price)", "count(sale_price)")}, 0) AS avg_item_value,
            min(order_date) AS first_order_date, max(order_date) AS last_order_date,
            DATE '{run.day}' - min(order_date) AS customer_tenure_days,
            if(count(order_item_id) = 0, 'never_ordered',
                if(DATE '{run.day}' - max(order_date) <= {run.active_days}, 'active', 'lapsed')) AS customer_status
        FROM {users} u LEFT JOIN {items} i ON i.user_id = u.user_id AND is_revenue_item
        GROUP BY u.user_id, u.acquisition_channel, u.country, u.gender, u.age"""


def marts(items: str, users: str, run: Run) -> dict[str, str]:
    """Return SQL for the four marts, keyed by table name."""
    return {
        "mart_order_performance": monthly_mart(items),
        "mart_customer_acquisition": channel_mart(items, users),
        "mart_product_category_returns": category_mart(items),
        "mart_customer_lifetime_value": customer_mart(items, users, run),
    }


def full_build(run: Run, suffix: str = "") -> dict[str, str]:
    """Return SQL for a full refresh of all nine tables, keyed by table name plus ``suffix``."""
    items, products, users = (
        name + suffix for name in ("stg_order_items", "stg_products", "stg_users")
    )
    queries = {
        "stg_orders": staged_orders(seen("raw_orders", run), run),
        "stg_order_items": staged_items(seen("raw_order_items", run), run),
        "stg_users": staged_users(seen("raw_users", run), run),
        "stg_products": staged_products(seen("raw_products", run), run),
        "int_order_items_enriched": enriched_items(items, products, users, run),
        **marts("int_order_items_enriched" + suffix, users, run),
    }
    return {name + suffix: sql for name, sql in queries.items()}


# The warehouse as of year-end 2025, plus aliases for the three most commonly queried relations.
WAREHOUSE = full_build(CLOSING_RUN) | {
    "items": "FROM int_order_items_enriched",
    "sales": "FROM int_order_items_enriched WHERE is_revenue_item",
    "customers": "FROM mart_customer_lifetime_value",
}
