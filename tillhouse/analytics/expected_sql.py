"""DuckDB reference SQL for the predefined analytics queries, including exact baselines for the approximate ones."""

from tillhouse.functions.expected_sql import (
    round_to_cents,
    count_where,
    percent,
    ratio,
    normalize_text,
    sum_or_zero,
    full_days_between,
    with_ctes,
)
from tillhouse.models.expected_sql import WAREHOUSE

_VALUE_RANK_SQL = "row_number() OVER (ORDER BY lifetime_value DESC, user_id)"

_BASKET_CTES = {
    "lines": "SELECT DISTINCT order_id, product_id FROM sales WHERE order_id IS NOT NULL",
    "counted": "SELECT *, count(*) OVER (PARTITION BY product_id) AS orders FROM lines",
    "pairs": """
        SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS shared_orders,
            a.orders AS orders_a, b.orders AS orders_b
        FROM counted a JOIN counted b ON a.order_id = b.order_id AND a.product_id < b.product_id
        GROUP BY ALL HAVING count(*) >= 2""",
    "links": """
        SELECT unnest([product_a, product_b]) AS product_id, unnest([product_b, product_a]) AS neighbour, shared_orders,
            20 * shared_orders >= greatest(orders_a, orders_b) AS strong
        FROM pairs""",
}


def _build_query(sql: str, **tables: str) -> str:
    return with_ctes(WAREHOUSE | tables, sql)


TOP_CUSTOMERS_BY_LTV = _build_query(f"""
    SELECT {_VALUE_RANK_SQL} AS value_rank, user_id, acquisition_channel, country, total_orders, lifetime_value,
        lifetime_margin, customer_status
    FROM customers QUALIFY value_rank <= 100""")

CUSTOMER_VALUE_DECILES = _build_query(
    f"""SELECT decile, count(*) AS customers, {count_where("customer_status = 'active'")} AS active_customers,
        min(lifetime_value) AS min_value, max(lifetime_value) AS max_value,
        {round_to_cents("sum(lifetime_value)")} AS total_value,
        {percent("sum(lifetime_value)", "SELECT sum(lifetime_value) FROM buyers")} AS value_share_pct
    FROM buyers GROUP BY decile""",
    buyers=f"""
        SELECT *, 1 + 10 * ({_VALUE_RANK_SQL} - 1) // count(*) OVER () AS decile
        FROM customers WHERE customer_status <> 'never_ordered'""",
)

COHORT_RETENTION = _build_query(
    f"""SELECT cohort_month, months_since, cohort_size, buyers, {percent("buyers", "cohort_size")} AS retention_pct,
        revenue, {ratio("sum(revenue) OVER (PARTITION BY cohort_month ORDER BY months_since)", "cohort_size")}
            AS value_per_customer
    FROM cells""",
    cohorts="""
        SELECT user_id, min(order_month) AS cohort_month, count(*) OVER (PARTITION BY min(order_month)) AS cohort_size
        FROM sales GROUP BY user_id""",
    cells=f"""
        SELECT cohort_month, date_diff('month', cohort_month, order_month) AS months_since, cohort_size,
            count(DISTINCT user_id) AS buyers, {sum_or_zero("sale_price")} AS revenue
        FROM sales JOIN cohorts USING (user_id) WHERE order_month IS NOT NULL GROUP BY 1, 2, 3""",
)

CUSTOMER_STATUS_BY_MONTH = _build_query(
    """SELECT this.as_of_date, coalesce(prior.status, 'new') AS previous_status, this.status AS customer_status,
        count(*) AS customers
    FROM statuses this LEFT JOIN statuses prior
        ON prior.user_id = this.user_id AND prior.as_of_date = this.as_of_date - INTERVAL 1 MONTH
    WHERE this.as_of_date >= DATE '2024-02-01' GROUP BY 1, 2, 3""",
    user_dates="""
        SELECT user_id, user_created_at,
            unnest(generate_series(DATE '2024-01-01', DATE '2026-01-01', INTERVAL 1 MONTH))::DATE AS as_of_date
        FROM stg_users""",
    statuses="""
        SELECT u.user_id, as_of_date, CASE WHEN max(order_date) IS NULL THEN 'never_ordered'
            WHEN as_of_date - max(order_date) <= 90 THEN 'active' ELSE 'lapsed' END AS status
        FROM user_dates u LEFT JOIN sales s ON s.user_id = u.user_id AND order_date < as_of_date
        WHERE u.user_created_at IS NULL OR u.user_created_at < as_of_date GROUP BY 1, 2""",
)

REVENUE_BRIDGE = _build_query(
    f"""SELECT outcome, count(order_item_id) AS row_count, {sum_or_zero("sale_price")} AS amount
    FROM unnest(['superseded', 'no_product', 'no_user', 'no_status', 'cancelled', 'returned', 'revenue']) o(outcome)
    LEFT JOIN (FROM kept UNION ALL SELECT *, 'superseded' FROM dropped) USING (outcome) GROUP BY outcome""",
    kept="""
        SELECT order_item_id, sale_price, CASE WHEN p.product_id IS NULL THEN 'no_product'
            WHEN u.user_id IS NULL THEN 'no_user' WHEN item_status IS NULL THEN 'no_status'
            WHEN item_status IN ('Cancelled', 'Returned') THEN lower(item_status) ELSE 'revenue' END AS outcome
        FROM stg_order_items LEFT JOIN stg_products p USING (product_id) LEFT JOIN stg_users u USING (user_id)""",
    dropped=f"""
        SELECT id, {round_to_cents("sale_price")} FROM raw_order_items EXCEPT ALL SELECT order_item_id, sale_price FROM kept""",
)

ORDER_ITEM_STATUS_MATRIX = _build_query(f"""
    SELECT o.order_id IS NOT NULL AS order_known, order_status, item_status, count(*) AS item_count,
        count(DISTINCT i.order_id) AS order_count, {sum_or_zero("sale_price")} AS amount
    FROM stg_order_items i LEFT JOIN stg_orders o USING (order_id) GROUP BY 1, 2, 3""")

RETURN_RATE_MATURITY = _build_query(
    f"""SELECT order_month, horizon_days, count(*) AS mature_items, {count_where("came_back")} AS returned_items,
        {percent(count_where("came_back"), "count(*)")} AS return_rate
    FROM (
        SELECT *, item_created_at + to_hours(24 * horizon_days) AS deadline,
            is_returned AND returned_at <= deadline AS came_back
        FROM horizons)
    WHERE deadline <= TIMESTAMP '2026-01-01' GROUP BY 1, 2""",
    horizons="SELECT *, unnest([7, 14, 30, 60, 90])::BIGINT AS horizon_days FROM items WHERE NOT is_cancelled",
)

LATE_ARRIVAL_PROFILE = _build_query(
    f"""SELECT lag_days, count(*) AS item_count, {sum_or_zero("sale_price")} AS amount,
        {percent("sum(count(*)) OVER (ORDER BY lag_days)", "sum(count(*)) OVER ()")} AS cumulative_pct
    FROM lags WHERE lag_days IS NOT NULL GROUP BY lag_days""",
    lags=f"""
        SELECT i.sale_price, {full_days_between("item_created_at", "min(r.loaded_at)")} AS lag_days
        FROM stg_order_items i JOIN raw_order_items r ON r.id = order_item_id AND r.created_at = item_created_at
        WHERE (i.order_id, i.user_id, i.product_id, item_status, i.sale_price, i.shipped_at, i.delivered_at,
            i.returned_at) IS NOT DISTINCT FROM (r.order_id, r.user_id, r.product_id, {normalize_text("r.status")},
            {round_to_cents("r.sale_price")}, r.shipped_at, r.delivered_at, r.returned_at)
        GROUP BY order_item_id, item_created_at, i.sale_price
        HAVING min(r.loaded_at) > (SELECT min(loaded_at) FROM raw_order_items)""",
)

REVENUE_RESTATEMENTS = _build_query(
    f"""SELECT order_month, load_month, items - lag(items, 1, 0) OVER loads AS item_change,
        {round_to_cents("revenue - lag(revenue, 1, 0) OVER loads")} AS revenue_change, revenue AS reported_revenue
    FROM reported WINDOW loads AS (PARTITION BY order_month ORDER BY load_month)
    QUALIFY item_change <> 0 OR revenue_change <> 0""",
    known=f"""
        SELECT id, order_id, user_id, product_id, {normalize_text("status")} AS item_status, {round_to_cents("sale_price")} AS price,
            created_at, loaded_at,
            unnest((SELECT list(DISTINCT date_trunc('month', loaded_at)::DATE) FROM raw_order_items)) AS load_month
        FROM raw_order_items""",
    judged="""
        SELECT *, item_status NOT IN ('Cancelled', 'Returned')
            AND user_id IN (SELECT user_id FROM stg_users) AND product_id IN (SELECT product_id FROM stg_products)
            AND 1 = row_number() OVER (PARTITION BY id, load_month
                ORDER BY created_at DESC, loaded_at DESC, order_id, user_id, product_id, item_status, price) AS counts
        FROM known WHERE loaded_at < load_month + INTERVAL 1 MONTH""",
    reported=f"""
        SELECT date_trunc('month', created_at)::DATE AS order_month, load_month, {count_where("counts")} AS items,
            {sum_or_zero("if(counts, price, 0)")} AS revenue
        FROM judged GROUP BY 1, 2""",
)

DISCOUNT_BANDS_BY_CATEGORY = _build_query(
    f"""SELECT product_category, list_price IS NOT NULL AS covered,
        list_max(list_filter(range(0, 100, 10), lambda pct: 100 * sale_price <= (100 - pct) * list_price))
            AS discount_from_pct,
        count(*) AS item_count, {percent(count_where("is_returned"), "count(*)")} AS return_rate,
        {round_to_cents("sum(if(is_returned, 0, sale_price))")} AS revenue,
        {round_to_cents("sum(if(is_returned, 0, 1) * (list_price - sale_price))")} AS discount,
        {round_to_cents("sum(if(is_returned, 0, item_margin))")} AS gross_margin
    FROM dated LEFT JOIN prices USING (product_id, extracted_at)
    WHERE NOT is_cancelled AND sale_price > 0 GROUP BY 1, 2, 3""",
    dated="""
        FROM items ASOF LEFT JOIN (SELECT DISTINCT extracted_at FROM product_extracts)
        ON extracted_at <= item_created_at""",
    prices=f"""
        SELECT DISTINCT id AS product_id, extracted_at, {round_to_cents("retail_price")} AS list_price
        FROM product_extracts WHERE list_price > 0""",
)

CHANNEL_CONVERSION_MATURITY = _build_query(
    f"""SELECT acquisition_channel, horizon_days, count(*) AS mature_customers,
        {count_where("converted")} AS converted_customers,
        {percent(count_where("converted"), "count(*)")} AS conversion_rate_pct
    FROM (
        SELECT *, EXISTS (FROM sales s WHERE s.user_id = h.user_id AND order_date - day <= horizon_days) AS converted
        FROM horizons h WHERE DATE '2026-01-01' - day > horizon_days)
    GROUP BY 1, 2""",
    horizons="SELECT *, user_created_at::DATE AS day, unnest([7, 30, 90, 365])::BIGINT AS horizon_days FROM stg_users",
)

PRODUCT_PAIR_AFFINITY = _build_query(
    "SELECT *, shared_orders * (SELECT count(DISTINCT order_id) FROM lines) / (orders_a * orders_b) AS lift FROM pairs",
    **_BASKET_CTES,
)

COPURCHASE_PRODUCT_GROUPS = _build_query(
    """WITH RECURSIVE reached(product_id, other) AS (
        SELECT product_id, product_id FROM stg_products
        UNION SELECT r.product_id, l.neighbour FROM reached r JOIN links l ON l.product_id = r.other AND l.strong)
    SELECT product_id, min(other) AS group_id, count(*) AS group_size FROM reached GROUP BY product_id""",
    **_BASKET_CTES,
)

COPURCHASE_PRODUCT_RANK = _build_query(
    """WITH RECURSIVE scores(iteration, product_id, score) AS (
        SELECT 0, product_id, 1 / (SELECT count(*) FROM nodes) FROM nodes
        UNION ALL
        SELECT iteration + 1, neighbour,
            0.15 / (SELECT count(*) FROM nodes) + 0.85 * sum(score * shared_orders / weight)
        FROM scores JOIN links USING (product_id) JOIN nodes USING (product_id) WHERE iteration < 20 GROUP BY 1, 2)
    SELECT product_id, neighbours, score FROM scores JOIN nodes USING (product_id) WHERE iteration = 20""",
    **_BASKET_CTES,
    nodes="SELECT product_id, count(*) AS neighbours, sum(shared_orders) AS weight FROM links GROUP BY product_id",
)

EXACT_BUYERS_CUBE = _build_query(
    """
    SELECT grouping(order_month, product_category, acquisition_channel) AS rollup_level, order_month, product_category,
        acquisition_channel, count(*) AS items_sold, count(DISTINCT user_id) AS customers,
        count(DISTINCT order_id) AS orders
    FROM sales GROUP BY CUBE (order_month, product_category, acquisition_channel) HAVING count(*) > 0"""
)

EXACT_ROLLING_ACTIVE_CUSTOMERS = _build_query("""
    SELECT day::DATE AS as_of_date, count(order_item_id) AS items_sold, count(DISTINCT user_id) AS customers
    FROM generate_series(DATE '2024-01-01', DATE '2026-01-01', INTERVAL 1 DAY) days(day)
    LEFT JOIN sales ON order_date BETWEEN day - INTERVAL 90 DAY AND day GROUP BY day""")

ORDER_VALUES = _build_query("""
    SELECT order_month, acquisition_channel, list(value) AS order_values
    FROM (
        SELECT order_month, acquisition_channel, order_id, sum(sale_price) AS value
        FROM sales WHERE order_id IS NOT NULL AND sale_price IS NOT NULL GROUP BY ALL)
    GROUP BY ALL""")
