"""User-facing table and column descriptions for the data dictionary."""

TABLE_DESCRIPTIONS = {
    "stg_orders": "One order, cleaned, in the state of its raw row with the latest creation time and then load time.",
    "stg_order_items": "One unit of a product in an order, cleaned, in the state of its latest raw row.",
    "stg_users": "One registered customer, cleaned and without personal data, in the state of their latest raw row.",
    "stg_products": "One product of the catalog, cleaned: its latest raw row among those with the smallest stock code.",
    "int_order_items_enriched": "One order item of any status with the details of its known product and customer.",
    "mart_order_performance": "The revenue items ordered in one calendar month; those without a date form one row.",
    "mart_customer_acquisition": "One acquisition channel, with the customers who registered by it and their sales.",
    "mart_product_category_returns": "One product category, with its items that have a status other than Cancelled.",
    "mart_customer_lifetime_value": "One registered customer, buyer or not, with the totals of their revenue items.",
    "snp_orders": "One version of an order, in raw values. A new status or fulfilment time opens the next.",
    "snp_users": "One version of a customer, in raw values. A new city, state or country opens the next.",
    "snp_products": "One version of a product, in raw values. A new name, category, cost or list price opens the next.",
}

# These descriptions apply to every table unless overridden in COLUMN_DESCRIPTION_OVERRIDES.
COLUMN_DESCRIPTIONS = {
    "order_id": "Id of the order.",
    "order_item_id": "Id of the order item.",
    "user_id": "Id of the customer.",
    "product_id": "Id of the product.",
    "order_status": "Status of the order as a whole. Revenue goes by the status of each item instead.",
    "item_status": "Status of the item, normally Processing, Shipped, Complete, Returned or Cancelled.",
    "status": "Status of the order, spelled as in the source.",
    "item_count": "Number of items that the order announces, which may differ from those received.",
    "num_of_item": "Number of items that the order announced when the version opened.",
    "sale_price": "Price paid for the item, rounded to cents.",
    "order_created_at": "When the order was placed, in UTC.",
    "item_created_at": "When the item was ordered, in UTC.",
    "user_created_at": "When the customer registered, in UTC.",
    "shipped_at": "When it was shipped, in UTC; null if no shipment is recorded.",
    "delivered_at": "When it was delivered, in UTC; null if no delivery is recorded.",
    "returned_at": "When it came back, in UTC; null if no return is recorded.",
    "warehouse_created_at": "Time of the run that wrote the row.",
    "loaded_at": "Time of the load that brought the row from the source.",
    "changed_at": "Time of the run that added the row or last changed its values.",
    "age": "Age of the customer in years, as the source gives it.",
    "gender": "Gender of the customer.",
    "country": "Country where the customer lives.",
    "state": "State or region where the customer lives.",
    "city": "City where the customer lives.",
    "acquisition_channel": "Channel by which the customer registered. All their purchases are credited to it.",
    "traffic_source": "Channel by which the customer registered, spelled as in the source.",
    "product_name": "Name of the product in the catalog.",
    "name": "Name of the product, spelled as in the source.",
    "brand": "Brand under which the product is sold.",
    "product_category": "Category of the product in the catalog.",
    "category": "Category of the product, spelled as in the source.",
    "department": "Department of the shop that sells the product.",
    "sku": "Stock code of the product.",
    "cost": "What the shop pays for one unit of the product.",
    "retail_price": "List price of the product. Revenue uses the price paid instead.",
    "distribution_center_id": "Id of the distribution center that stocks the product.",
    "order_month": "First day of the month in which the item was ordered.",
    "order_date": "Day on which the item was ordered.",
    "item_margin": "Price paid less the product's cost as it stood when the row was written.",
    "is_revenue_item": "Whether the item is neither cancelled nor returned; null without a status.",
    "is_returned": "Whether the item's status is Returned; null without a status.",
    "is_cancelled": "Whether the item's status is Cancelled; null without a status.",
    "order_count": "Distinct orders with a revenue item in the month.",
    "gross_revenue": "Price paid for the revenue items.",
    "gross_margin": "Total margin of the revenue items.",
    "avg_order_value": "Revenue per order; null without orders.",
    "margin_pct": "Margin in percent of revenue.",
    "revenue_mom_change": "Revenue less that of the row before, which is the last earlier month with sales.",
    "revenue_mom_pct_change": "That change in percent of the revenue of the row before.",
    "registered_customers": "Customers who registered by the channel.",
    "purchasing_customers": "Those of the channel's customers who have an order with a revenue item.",
    "conversion_rate_pct": "Purchasing customers in percent of the registered ones.",
    "total_orders": "Orders with a revenue item, counted once per customer.",
    "total_revenue": "Price paid for the revenue items of the channel's customers.",
    "total_margin": "Total margin of the revenue items of the channel's customers.",
    "revenue_per_buyer": "Revenue per purchasing customer; null without any.",
    "fulfilled_items": "Items that were not cancelled, returned ones included.",
    "returned_items": "Items whose status is Returned.",
    "return_rate_pct": "Returned items in percent of the fulfilled ones.",
    "returned_revenue": "Price paid for the returned items.",
    "net_revenue": "Price paid for the items that were neither cancelled nor returned.",
    "net_margin_pct": "Margin of the items that were kept, in percent of net revenue.",
    "total_items": "Revenue items of the customer.",
    "lifetime_value": "Price paid for all the customer's revenue items; 0 without any.",
    "lifetime_margin": "Total margin of all the customer's revenue items; 0 without any.",
    "avg_item_value": "Mean price paid for those of the customer's revenue items that have one; 0 without any.",
    "first_order_date": "Day of the customer's earliest revenue item.",
    "last_order_date": "Day of the customer's latest revenue item.",
    "customer_tenure_days": "Days from the first order to the run that wrote the row; null without a dated order.",
    "customer_status": "active with a revenue item in the active period, else lapsed with any, else never_ordered.",
    "scd_id": "Text that identifies the version and stays the same in reruns.",
    "updated_at": "When the version was recorded, which equals valid_from.",
    "valid_from": "Time of the extract that opened the version.",
    "valid_to": "Time of the extract that replaced the version or lacked its id; null while it is open.",
}

COLUMN_DESCRIPTION_OVERRIDES = {
    "mart_order_performance": {"item_count": "Revenue items ordered in the month."},
    "mart_product_category_returns": {
        "gross_revenue": "Price paid for the fulfilled items, returned ones included."
    },
    "snp_orders": {"created_at": COLUMN_DESCRIPTIONS["order_created_at"]},
    "snp_users": {
        "id": COLUMN_DESCRIPTIONS["user_id"],
        "created_at": COLUMN_DESCRIPTIONS["user_created_at"],
    },
    "snp_products": {"id": COLUMN_DESCRIPTIONS["product_id"]},
}


def describe_column(table: str, column: str) -> str | None:
    """Return the description of a column, or ``None`` if it is undocumented."""
    return COLUMN_DESCRIPTION_OVERRIDES.get(table, {}).get(
        column, COLUMN_DESCRIPTIONS.get(column)
    )
