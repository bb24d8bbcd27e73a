"""DuckDB reference queries over the full tables, giving each streaming job's expected output once all rows arrive."""

from tillhouse.functions.expected_sql import (
    count_where,
    strip,
    normalize_text,
    sum_or_zero,
    with_ctes,
)
from tillhouse.models.expected_sql import WAREHOUSE

STREAM_STG_ORDER_ITEMS = with_ctes(
    WAREHOUSE, "SELECT * EXCLUDE (warehouse_created_at) FROM stg_order_items"
)

STREAM_CUSTOMER_LIFETIME_VALUE = with_ctes(WAREHOUSE, "FROM customers")

STREAM_DAILY_REVENUE = with_ctes(
    WAREHOUSE,
    f"""SELECT order_date, acquisition_channel, count(*) AS items_sold, {sum_or_zero("sale_price")} AS revenue,
        {sum_or_zero("item_margin")} AS gross_margin
    FROM sales GROUP BY 1, 2""",
)

STREAM_LOAD_MONITOR = f"""
    SELECT loaded_at::DATE AS load_date, count(*) AS row_count,
        count(*) - count(*) FILTER (
            lower({strip("status")}) IN ('cancelled', 'complete', 'processing', 'returned', 'shipped')
        ) AS bad_status_rows,
        count(*) - count(order_id + user_id + product_id + sale_price) AS incomplete_rows,
        {count_where("created_at > loaded_at")} AS future_rows, max(created_at) AS max_created_at
    FROM raw_order_items GROUP BY 1"""

STREAM_ORDER_COMPLETENESS = with_ctes(
    WAREHOUSE,
    """SELECT order_id, min(item_count) AS announced_items, count(order_item_id) AS received_items,
        if(count(o.order_id) = 0, 'no_order',
            coalesce(['short', 'complete', 'over'][2 + sign(received_items - announced_items)], 'unknown'))
            AS match_state
    FROM stg_orders o FULL JOIN stg_order_items USING (order_id) WHERE order_id IS NOT NULL GROUP BY 1""",
)

STREAM_ORDER_HISTORY = with_ctes(
    {
        "loads": f"""
            SELECT DISTINCT ON (order_id, loaded_at) * FROM (SELECT *, {normalize_text("status")} AS order_status FROM raw_orders)
            ORDER BY order_id, loaded_at, created_at DESC, user_id, order_status, num_of_item,
                shipped_at, delivered_at, returned_at""",
        "openings": """
            SELECT l.* FROM loads l ASOF LEFT JOIN loads e ON e.order_id = l.order_id AND e.loaded_at < l.loaded_at
            WHERE e.order_id IS NULL OR (l.order_status, l.shipped_at, l.delivered_at, l.returned_at)
                IS DISTINCT FROM (e.order_status, e.shipped_at, e.delivered_at, e.returned_at)""",
    },
    """SELECT order_id, order_status, shipped_at, delivered_at, returned_at, loaded_at AS valid_from,
        lead(loaded_at) OVER (PARTITION BY order_id ORDER BY loaded_at) AS valid_to
    FROM openings""",
)
