"""SCD Type 2 snapshots of orders, users and products, and the historical reports built on them."""
