"""DuckDB reference SQL for the built-in history queries. Versions are derived by comparing consecutive extracts."""

from tillhouse.functions.expected_sql import (
    round_to_cents,
    count_where,
    percent,
    normalize_text,
    timestamp_literal,
    sum_or_zero,
    union_all,
    full_days_between,
    with_ctes,
)
from tillhouse.history.snapshots import SNAPSHOTS, SnapshotSpec
from tillhouse.models.expected_sql import WAREHOUSE
from tillhouse.settings import CLOSING_RUN


def _change_events_sql(snapshot: SnapshotSpec) -> str:
    """Build SQL that classifies every known key in every run as new, changed, unchanged, deleted or absent."""
    key, source = snapshot.key, snapshot.source
    has_changed = " OR ".join(
        f"{column} IS DISTINCT FROM lag({column}) OVER runs"
        for column in snapshot.tracked
    )
    return f"""
        SELECT *, CASE WHEN present AND lag(present) OVER runs THEN if({has_changed}, 'changed', 'unchanged')
            WHEN present THEN 'new' WHEN lag(present) OVER runs THEN 'deleted' ELSE 'absent' END AS event
        FROM (
            SELECT {key}, unnest((SELECT list(DISTINCT extracted_at) FROM {source})) AS extracted_at
            FROM (SELECT DISTINCT {key} FROM {source})
        ) LEFT JOIN (SELECT DISTINCT *, true AS present FROM {source}) USING ({key}, extracted_at)
        WINDOW runs AS (PARTITION BY {key} ORDER BY extracted_at)"""


def _versions(snapshot: SnapshotSpec) -> str:
    return f"""
        SELECT * EXCLUDE (extracted_at, present, event), md5(concat({snapshot.key}, '|', extracted_at)) AS scd_id,
            extracted_at AS updated_at, extracted_at AS valid_from,
            lead(extracted_at) OVER (PARTITION BY {snapshot.key} ORDER BY extracted_at) AS valid_to
        FROM ({_change_events_sql(snapshot)}) WHERE event IN ('new', 'changed', 'deleted') QUALIFY event <> 'deleted'"""


def _valid_at_sql(timestamp: str) -> str:
    return f"{timestamp} >= v.valid_from AND {timestamp} < coalesce(v.valid_to, 'infinity'::TIMESTAMP)"


def _location_changed_sql(left_alias: str, right_alias: str) -> str:
    conditions = (
        f"{left_alias}.{column} IS DISTINCT FROM {right_alias}.{column}"
        for column in ("city", "state", "country")
    )
    return f"({' OR '.join(conditions)})"


HISTORIES = {name: _versions(snapshot) for name, snapshot in SNAPSHOTS.items()}

_TABLES = {
    **WAREHOUSE,
    **HISTORIES,
    "open_orders": "FROM snp_orders WHERE valid_to IS NULL",
    "places": f"""
        SELECT id, {normalize_text("city")} AS city, {normalize_text("state")} AS state, {normalize_text("country")} AS country, valid_from, valid_to
        FROM snp_users""",
    "statuses": f"SELECT order_id, {normalize_text('status')} AS status, valid_from, valid_to FROM snp_orders",
    "spell_starts": """
        FROM statuses s ANTI JOIN statuses earlier ON earlier.order_id = s.order_id
            AND earlier.valid_to = s.valid_from AND earlier.status IS NOT DISTINCT FROM s.status""",
}


def _build_query(sql: str) -> str:
    return with_ctes(_TABLES, sql)


SNP_ORDERS = _build_query("FROM snp_orders")
SNP_USERS = _build_query("FROM snp_users")
SNP_PRODUCTS = _build_query("FROM snp_products")
SNAPSHOT_RUNS = union_all(
    f"""SELECT '{name}' AS snapshot_name, extracted_at AS run_at, {count_where("event = 'new'")} AS new_keys,
        {count_where("event = 'changed'")} AS changed_keys, {count_where("event = 'unchanged'")} AS unchanged_keys,
        {count_where("event = 'deleted'")} AS deleted_keys,
        (sum({count_where("event IN ('new', 'changed')")}) OVER (ORDER BY extracted_at))::BIGINT AS stored_versions
    FROM ({_change_events_sql(snapshot)}) GROUP BY extracted_at"""
    for name, snapshot in SNAPSHOTS.items()
)
SNP_ORDERS_HARD_DELETES = _build_query("""
    SELECT order_id, valid_to AS deleted_at, status AS last_status,
        (SELECT min(later.valid_from) FROM snp_orders later
            WHERE later.order_id = v.order_id AND later.valid_from > v.valid_from) AS reappeared_at
    FROM snp_orders v ANTI JOIN snp_orders n ON n.order_id = v.order_id AND n.valid_from = v.valid_to
    WHERE valid_to IS NOT NULL""")
SNAP_FULFILMENT_DAYS = _build_query(f"""
    SELECT count(shipped_at) AS shipped_orders, avg({full_days_between("created_at", "shipped_at")}) AS avg_days_to_ship,
        count(delivered_at) AS delivered_orders, avg({full_days_between("created_at", "delivered_at")}) AS avg_days_to_deliver
    FROM open_orders WHERE created_at IS NOT NULL""")
SNAP_STUCK_PROCESSING = _build_query(
    f"""
    SELECT order_id, created_at, updated_at, {full_days_between("created_at", timestamp_literal(CLOSING_RUN.at))} AS days_waiting
    FROM open_orders WHERE {normalize_text("status")} = 'Processing' AND days_waiting > 7"""
)
SNAP_TIME_IN_STATUS = _build_query("""
    SELECT ended.status, next_status, count(*) AS spells,
        avg(epoch(ended.valid_to) - epoch(began.valid_from)) / 86400 AS avg_days,
        max(epoch(ended.valid_to) - epoch(began.valid_from)) / 86400 AS max_days
    FROM (
        SELECT s.*, n.status AS next_status FROM statuses s
        JOIN statuses n ON n.order_id = s.order_id AND n.valid_from = s.valid_to AND n.status IS DISTINCT FROM s.status
    ) ended ASOF JOIN spell_starts began ON began.order_id = ended.order_id AND began.valid_from <= ended.valid_from
    GROUP BY 1, 2""")
SNAP_RETURN_LAG = _build_query(f"""
    SELECT lag_days, count(*) AS order_count,
        {percent("sum(count(*)) OVER (ORDER BY lag_days)", "sum(count(*)) OVER ()")} AS cumulative_pct
    FROM (SELECT {full_days_between("delivered_at", "returned_at")} AS lag_days FROM open_orders)
    WHERE lag_days IS NOT NULL GROUP BY lag_days""")
SNAP_PRICE_HISTORY = _build_query("""
    SELECT v.id, rank() OVER (PARTITION BY v.id ORDER BY v.valid_from) AS version_no, v.name, v.cost, v.retail_price,
        v.retail_price - earlier.retail_price AS price_change, v.valid_from, v.valid_to
    FROM snp_products v ASOF LEFT JOIN snp_products earlier ON earlier.id = v.id AND earlier.valid_from < v.valid_from
    """)
SNAP_PRICE_INCREASES = _build_query("""
    SELECT v.id, v.name, v.retail_price AS current_price, earlier.retail_price AS previous_price,
        v.valid_from AS increased_at
    FROM snp_products v ASOF JOIN snp_products earlier ON earlier.id = v.id AND earlier.valid_from < v.valid_from
    WHERE v.valid_to IS NULL AND current_price > previous_price""")
SNAP_COST_AT_SALE = _build_query(
    f"""
    SELECT order_item_id, product_id, item_created_at, sale_price, item_margin, v.valid_from AS version_from,
        {round_to_cents("v.cost")} AS cost_at_sale, {round_to_cents("sale_price - cost_at_sale")} AS margin_at_sale
    FROM sales LEFT JOIN snp_products v ON v.id = product_id AND {_valid_at_sql("item_created_at")}"""
)
SNAP_CATEGORY_RECLASS = _build_query(f"""
    SELECT v.id IS NOT NULL AS covered, category_at_sale, product_category AS category_now, count(*) AS item_count,
        count(DISTINCT product_id) AS product_count, {sum_or_zero("sale_price")} AS revenue
    FROM sales LEFT JOIN (SELECT *, {normalize_text("category")} AS category_at_sale FROM snp_products) v
        ON v.id = product_id AND {_valid_at_sql("item_created_at")}
    GROUP BY 1, 2, 3""")
SNAP_LOCATION_AT_ORDER = _build_query(f"""
    SELECT order_id, user_id, order_created_at, v.id IS NOT NULL AS covered, v.city, v.state, v.country,
        if(covered AND latest.id IS NOT NULL, {_location_changed_sql("v", "latest")}, NULL) AS moved_since
    FROM stg_orders LEFT JOIN places v ON v.id = user_id AND {_valid_at_sql("order_created_at")}
    LEFT JOIN places latest ON latest.id = user_id AND latest.valid_to IS NULL""")
SNAP_CUSTOMER_MOVES = _build_query(f"""
    SELECT earlier.country AS from_country, v.country AS to_country, count(*) AS moves,
        count(DISTINCT v.id) AS customers
    FROM places v ASOF JOIN places earlier ON earlier.id = v.id AND earlier.valid_from < v.valid_from
    WHERE {_location_changed_sql("v", "earlier")} GROUP BY 1, 2""")
SNAP_ORDER_BACKLOG = f"""
    SELECT extracted_at AS as_of, {normalize_text("status")} AS status, count(DISTINCT order_id) AS order_count
    FROM order_extracts GROUP BY 1, 2"""


def _sales_window_sql(start: str, aggregate: str) -> str:
    return f"""if({start} >= (SELECT min(order_date) FROM items) AND {start} + 28 <= DATE '2026-01-01',
        (SELECT {aggregate} FROM sales WHERE product_id = id AND order_date BETWEEN {start} AND {start} + 27), NULL)"""


SNAP_PRICE_CHANGE_RESPONSE = _build_query(
    f"""
    SELECT *, {_sales_window_sql("old_price_until::DATE - 28", "count(*)")} AS items_before,
        {_sales_window_sql("changed_at::DATE", "count(*)")} AS items_after,
        {_sales_window_sql("old_price_until::DATE - 28", sum_or_zero("sale_price"))} AS revenue_before,
        {_sales_window_sql("changed_at::DATE", sum_or_zero("sale_price"))} AS revenue_after
    FROM (
        SELECT id, if(loaded > (SELECT min(loaded_at) FROM raw_products), loaded, old_seen) AS old_price_until,
            coalesce(loaded, new_seen) AS changed_at, old_price, new_price
        FROM (
            SELECT *, (SELECT min(loaded_at) FROM raw_products r WHERE r.id = c.id AND r.retail_price = new_price
                AND loaded_at > old_seen AND loaded_at <= new_seen) AS loaded
            FROM (
                SELECT id, lag(extracted_at) OVER seen AS old_seen, extracted_at AS new_seen,
                    lag(retail_price) OVER seen AS old_price, retail_price AS new_price
                FROM (SELECT DISTINCT id, extracted_at, retail_price FROM product_extracts)
                WINDOW seen AS (PARTITION BY id ORDER BY extracted_at) QUALIFY old_price <> new_price) c))"""
)
