"""Definitions of the nine warehouse tables: their inputs, storage locations and refresh strategies."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from tillhouse.models import marts, staging
from tillhouse.models.enriched import enrich
from tillhouse.plans.refresh import (
    IncrementalRefresh,
    RecentMonthsRefresh,
    RecomputeRefresh,
    RefreshStrategy,
)
from tillhouse.session import run_concurrently
from tillhouse.settings import CLOSING_RUN, Run
from tillhouse.sources import Sources
from tillhouse.storage import TableSpec, Warehouse
from tillhouse.storage.scratch import Scratch, materialize
from tillhouse.storage.warehouse import MARTS_SCHEMA, STAGING_SCHEMA

# Resolves a table name to a DataFrame. Checks, metrics and reports accept a provider, so they can run against stored
# tables, release candidates or views derived directly from the sources.
TableProvider = Callable[[str], DataFrame]

# Target schema for each layer, in build order.
LAYER_SCHEMAS = {
    "staging": STAGING_SCHEMA,
    "intermediate": STAGING_SCHEMA,
    "marts": MARTS_SCHEMA,
}

ENRICHED = "int_order_items_enriched"
CUSTOMERS = "mart_customer_lifetime_value"
CHANNELS = "mart_customer_acquisition"

# Source feed for each staging table.
FEEDS = {
    "stg_orders": staging.ORDERS,
    "stg_order_items": staging.ITEMS,
    "stg_users": staging.USERS,
    "stg_products": staging.PRODUCTS,
}


@dataclass(frozen=True)
class Model:
    """The definition of a warehouse table.

    Attributes:
        key: The primary key column.
        inputs: The source tables and upstream models to read. The refresh strategy filters the first input.
        rows: A function that builds the table's DataFrame from the run and one DataFrame per input.
        control: A numeric column summed after a build as a control total for reconciliation with other systems.
        by_month_of: The timestamp column used to partition an event table by month. Dimensions and marts are left
            unpartitioned because they are much smaller and are read almost in full on every run.
        month_column: A column holding the first day of the partition month, which readers can use for partition pruning.
    """

    name: str
    layer: str
    key: str
    inputs: tuple[str, ...]
    rows: Callable[..., DataFrame]
    refresh: RefreshStrategy
    control: str
    by_month_of: str | None = None
    month_column: str | None = None

    @property
    def spec(self) -> TableSpec:
        """The table's storage location and partitioning."""
        return TableSpec(
            LAYER_SCHEMAS[self.layer],
            self.name,
            self.by_month_of,
            month_column=self.month_column,
        )


def _make_staging_model(
    name: str, refresh: RefreshStrategy, control: str, by_month_of: str | None = None
) -> Model:
    feed = FEEDS[name]

    def transform(run: Run, raw_df: DataFrame) -> DataFrame:
        return feed.stage(raw_df, run.at)

    return Model(
        name,
        "staging",
        feed.key,
        (feed.source,),
        transform,
        refresh,
        control,
        by_month_of,
    )


MODELS = {
    model.name: model
    for model in (
        _make_staging_model(
            "stg_orders",
            refresh=IncrementalRefresh("created_at", "order_created_at"),
            control="item_count",
            by_month_of="order_created_at",
        ),
        _make_staging_model(
            "stg_order_items",
            refresh=IncrementalRefresh("created_at", "item_created_at"),
            control="sale_price",
            by_month_of="item_created_at",
        ),
        _make_staging_model(
            "stg_users",
            refresh=IncrementalRefresh("created_at", "user_created_at"),
            control="age",
        ),
        _make_staging_model("stg_products", refresh=RecomputeRefresh(), control="cost"),
        Model(
            ENRICHED,
            "intermediate",
            key="order_item_id",
            inputs=("stg_order_items", "stg_products", "stg_users"),
            rows=lambda run, items_df, products_df, users_df: enrich(
                items_df, products_df, users_df, run.at
            ),
            refresh=IncrementalRefresh("item_created_at", "item_created_at"),
            control="item_margin",
            by_month_of="item_created_at",
            month_column="order_month",
        ),
        Model(
            "mart_order_performance",
            "marts",
            key="order_month",
            inputs=(ENRICHED,),
            rows=lambda run, items_df: marts.order_performance(items_df),
            refresh=RecentMonthsRefresh(3),
            control="gross_revenue",
        ),
        Model(
            CHANNELS,
            "marts",
            key="acquisition_channel",
            inputs=(ENRICHED, "stg_users"),
            rows=lambda run, items_df, users_df: marts.customer_acquisition(
                marts.customer_lifetime_value(items_df, users_df, run)
            ),
            refresh=RecomputeRefresh(),
            control="total_revenue",
        ),
        Model(
            "mart_product_category_returns",
            "marts",
            key="product_category",
            inputs=(ENRICHED,),
            rows=lambda run, items_df: marts.product_category_returns(items_df),
            refresh=RecomputeRefresh(),
            control="net_revenue",
        ),
        Model(
            CUSTOMERS,
            "marts",
            key="user_id",
            inputs=(ENRICHED, "stg_users"),
            rows=lambda run, items_df, users_df: marts.customer_lifetime_value(
                items_df, users_df, run
            ),
            refresh=RecomputeRefresh(),
            control="lifetime_value",
        ),
    )
}


def include_upstream_tables(names: Iterable[str]) -> set[str]:
    """Return the named warehouse tables and all warehouse tables upstream of them."""
    models = [MODELS[name] for name in names if name in MODELS]
    return {
        name
        for model in models
        for name in (model.name, *include_upstream_tables(model.inputs))
    }


@contextmanager
def sharing_customers(
    models: Sequence[Model], tables: TableProvider, run: Run
) -> Iterator[Sequence[Model]]:
    """Yield the models to build, materializing customer rows once if both the customer and channel marts are selected.

    The channel mart aggregates these recomputed rows rather than the stored customer mart, where merges leave stale keys.
    """
    if not {CUSTOMERS, CHANNELS} <= {model.name for model in models}:
        yield models
        return

    def with_precomputed_rows(model: Model, df: DataFrame) -> Model:
        return replace(model, rows=lambda run, *input_dfs: df)

    customers_df = MODELS[CUSTOMERS].rows(run, *map(tables, MODELS[CUSTOMERS].inputs))
    with Scratch(customers_df.sparkSession) as scratch:
        customers_df = scratch.materialize(customers_df)
        precomputed_dfs = {
            CUSTOMERS: customers_df,
            CHANNELS: marts.customer_acquisition(customers_df),
        }
        yield [
            (
                with_precomputed_rows(model, precomputed_dfs[model.name])
                if model.name in precomputed_dfs
                else model
            )
            for model in models
        ]


def get_stored_tables(warehouse: Warehouse) -> TableProvider:
    """Return a provider of stored tables, each pinned to the version that was current on first access."""
    return cache(lambda name: warehouse.table(MODELS[name].spec).read())


def get_derived_tables(
    sources: Sources,
    run: Run,
    computed_once: Sequence[str] = (),
    milestones: bool = True,
) -> TableProvider:
    """Return a provider of source tables and of warehouse tables as views equivalent to a full build.

    Args:
        computed_once: Tables to materialize because several queries read them. Within a single query, Spark already
            reuses the work on a view.
        milestones: Whether orders and items include their shipping, delivery and return timestamps. Few reports need
            them, but Spark cannot prune columns used in deduplication.
    """

    @cache
    def get_table(name: str) -> DataFrame:
        if name not in MODELS:
            return sources.read(name, run.loaded_through)
        input_dfs = run_concurrently(sources.spark, get_table, MODELS[name].inputs)
        omit_milestones = name in FEEDS and not milestones
        df = (
            FEEDS[name].without_milestones().stage(*input_dfs, run.at)
            if omit_milestones
            else MODELS[name].rows(run, *input_dfs)
        )
        return materialize(df) if name in computed_once else df

    for table_name in computed_once:
        get_table(table_name)
    return get_table


def get_closing_run_tables(
    spark: SparkSession, source_dir: str, milestones: bool = False
) -> TableProvider:
    """Return a provider of the closing run's derived tables, used by the predefined queries."""
    return get_derived_tables(
        Sources(spark, source_dir), CLOSING_RUN, milestones=milestones
    )
