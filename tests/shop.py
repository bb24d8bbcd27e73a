"""Small source tables for the tests. All rows, people and malformed strings are synthetic."""

import random
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tillhouse.sources.schemas import SCHEMAS

at = datetime.fromisoformat

FIRST_LOAD_DATE = "2025-07-01"


def item(item_id, **values):
    defaults = {
        "order_id": item_id,
        "user_id": 1,
        "product_id": 1,
        "status": "Complete",
        "sale_price": "10",
    }
    return {
        "id": item_id,
        "created_at": "2025-06-01",
        "loaded_at": FIRST_LOAD_DATE,
        **defaults,
        **values,
    }


def order(order_id, **values):
    defaults = {"user_id": 1, "status": "Complete", "num_of_item": 1}
    return {
        "order_id": order_id,
        "created_at": "2025-06-01",
        "loaded_at": FIRST_LOAD_DATE,
        **defaults,
        **values,
    }


def user(user_id, **values):
    defaults = {
        "age": 30,
        "gender": "Female",
        "country": "Germany",
        "traffic_source": "Search",
    }
    return {
        "id": user_id,
        "created_at": "2023-01-01",
        "loaded_at": FIRST_LOAD_DATE,
        **defaults,
        **values,
    }


def product(product_id, **values):
    defaults = {
        "name": "Parka",
        "brand": "Acme",
        "category": "Outerwear",
        "sku": "A",
        "cost": "4",
        "retail_price": "10",
    }
    return {"id": product_id, "loaded_at": FIRST_LOAD_DATE, **defaults, **values}


def append_rows(source_dir, table_name, rows):
    """Append a Parquet file to a source table. Timestamps and prices may be strings; missing values are null."""
    schema = to_arrow_schema(SCHEMAS[table_name])

    def cast_value(value, data_type):
        if isinstance(value, str) and not pa.types.is_string(data_type):
            return at(value) if pa.types.is_timestamp(data_type) else Decimal(value)
        return value

    columns = {
        field.name: [cast_value(row.get(field.name), field.type) for row in rows]
        for field in schema
    }
    path = Path(source_dir, f"{table_name}.parquet")
    path.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table(columns, schema), path / f"{uuid4().hex}.parquet")


def write_source_tables(source_dir, **tables):
    """Write all source tables and return their directory. Tables not provided are written empty."""
    for table_name in SCHEMAS:
        append_rows(source_dir, table_name, tables.get(table_name, []))
    return str(source_dir)


def generate_edge_case_tables(seed):
    """Generate random tables from a few edge-case values so nulls, ties, duplicates and boundaries often coincide."""
    rng = random.Random(seed)

    def pick(*values, null=0.08):
        return None if rng.random() < null else rng.choice(values)

    def random_dirty_string(*choices):
        text = pick(*choices)
        if text is None or rng.random() < 0.6:
            return text
        padding = (
            "",
            " ",
            "  ",
            "\t",
            "\n",
            "\N{NO-BREAK SPACE}",
            "\N{IDEOGRAPHIC SPACE}",
        )
        return (
            rng.choice(padding)
            + rng.choice((str.lower, str.upper, str))(text)
            + rng.choice(padding)
        )

    def random_skewed_id(max_id):
        return 1 if rng.random() < 0.33 else pick(*range(1, max_id + 1), null=0.04)

    def random_timestamp(null=0.08):
        older_dates = (
            "2023-12-31",
            "2024-01-01",
            "2024-02-29",
            "2024-03-10",
            "2024-07-01",
            "2025-03-09",
            "2025-07-31",
        )
        recent_dates = (
            "2025-08-01",
            "2025-10-03",
            "2025-10-10",
            "2025-11-02",
            "2025-12-01",
            "2025-12-24",
            "2026-01-01",
        )
        day = pick(*older_dates, *recent_dates, null=null)
        return day and at(day) + rng.choice(
            [timedelta(0), timedelta(microseconds=-1), timedelta(hours=2.5)]
        )

    def add_loaded_at(row):
        """Set loaded_at, usually to the first load after the row's creation, so high-water marks advance each run."""
        load_times = [
            at(day)
            for day in (
                FIRST_LOAD_DATE,
                "2025-11-01",
                "2025-11-15",
                "2025-12-01",
                "2026-01-01",
                "2026-01-02",
            )
        ]
        eligible_times = [
            ts
            for ts in load_times
            if ts >= (row.get("created_at") or load_times[0]) - timedelta(hours=3)
        ]
        return row | {
            "loaded_at": (
                eligible_times[0] if rng.random() < 0.6 else rng.choice(eligible_times)
            )
        }

    def random_price():
        return pick(
            "0",
            "-3.005",
            "0.0049",
            "10",
            "10.005",
            "12",
            "12.0049",
            "12.01",
            "59.99",
            "99999999.9999",
        )

    def make_fulfilment_fields():
        status = random_dirty_string(
            "Complete",
            "Complete",
            "Shipped",
            "Processing",
            "Returned",
            "Cancelled",
            "on-hold",
            "",
        )
        milestones = {
            name: random_timestamp(null=0.5)
            for name in ("shipped_at", "delivered_at", "returned_at")
        }
        return {"status": status, "created_at": random_timestamp(), **milestones}

    def make_item():
        foreign_keys = {
            "order_id": random_skewed_id(70),
            "user_id": random_skewed_id(44),
            "product_id": random_skewed_id(32),
        }
        return {
            **foreign_keys,
            "sale_price": random_price(),
            **make_fulfilment_fields(),
        }

    def make_order():
        return {
            "user_id": random_skewed_id(44),
            "num_of_item": pick(0, 1, 2, 3, 4),
            **make_fulfilment_fields(),
        }

    def make_user():
        profile_fields = {
            "city": random_dirty_string("l'île-d'yeu", "new  york"),
            "state": random_dirty_string("a/b", ""),
            "age": pick(-1, 30, 999),
        }
        text_fields = {
            "gender": random_dirty_string("Female", "F"),
            "country": random_dirty_string("Germany", "Türkiye"),
        }
        return {
            **profile_fields,
            **text_fields,
            "traffic_source": random_dirty_string("Email", "Radio/TV", ""),
            "created_at": random_timestamp(),
        }

    def make_product():
        text_fields = {
            "name": random_dirty_string("Parka", "Scarf 🧵"),
            "brand": random_dirty_string("ø_lab", "A & B", ""),
        }
        text_fields["sku"] = random_dirty_string("a", "é")
        category_fields = {
            "category": random_dirty_string("Outerwear", "sport (indoor)", "Socks"),
            "department": random_dirty_string("Men", "Women"),
        }
        return {
            **text_fields,
            **category_fields,
            "cost": random_price(),
            "retail_price": random_price(),
            "distribution_center_id": pick(1, 2),
        }

    def perturb_row(row, row_factory):
        return {
            name: value if rng.random() < 0.2 else row[name]
            for name, value in row_factory().items()
        }

    def generate_raw_table(key_column, num_ids, row_factory):
        base_rows = {row_id: row_factory() for row_id in range(1, num_ids + 1)}
        row_ids = [
            *base_rows,
            *(random_skewed_id(num_ids) or 1 for _ in range(2 * num_ids)),
        ]
        rows = [
            add_loaded_at(
                {key_column: row_id, **perturb_row(base_rows[row_id], row_factory)}
            )
            for row_id in row_ids
        ]
        return rng.sample(rows + rows[::7], len(rows) + len(rows[::7]))

    def generate_extract_table(key_column, num_ids, row_factory, extract_dates):
        rows, current_rows = [], {
            row_id: row_factory() for row_id in range(1, num_ids + 1)
        }
        for extract_date in extract_dates:
            current_rows = {
                row_id: perturb_row(row, row_factory)
                for row_id, row in current_rows.items()
            }
            for row_id, row in current_rows.items():
                rows += [
                    {key_column: row_id, **row, "extracted_at": at(extract_date)}
                ] * rng.choice((0, 1, 1, 1, 1, 3))
        return rows

    dimension_extract_dates = (
        "2024-01-01",
        "2024-07-01",
        "2025-03-09 02:30",
        "2025-10-03",
        "2026-01-01",
    )
    order_extract_dates = (
        "2025-12-01",
        "2025-12-04",
        "2025-12-11 06:00",
        "2025-12-22",
        "2025-12-23",
        "2026-01-01",
    )
    return {
        "raw_order_items": generate_raw_table("id", 400, make_item),
        "raw_orders": generate_raw_table("order_id", 66, make_order),
        "raw_users": generate_raw_table("id", 42, make_user),
        "raw_products": generate_raw_table("id", 30, make_product),
        "order_extracts": generate_extract_table(
            "order_id", 66, make_order, order_extract_dates
        ),
        "user_extracts": generate_extract_table(
            "id", 42, make_user, dimension_extract_dates
        ),
        "product_extracts": generate_extract_table(
            "id", 30, make_product, dimension_extract_dates
        ),
    }
