"""Full and incremental builds of the warehouse."""

from collections.abc import Collection, Iterable

from pyspark.sql import DataFrame

from tillhouse.plans.erased import exclude_erased_users
from tillhouse.plans.refresh import RefreshInput
from tillhouse.plans.tables import (
    LAYER_SCHEMAS,
    MODELS,
    Model,
    TableProvider,
    sharing_customers,
    get_stored_tables,
)
from tillhouse.session import run_concurrently
from tillhouse.settings import Run
from tillhouse.sources import Sources
from tillhouse.storage import TableNotStoredError, Version, Warehouse


def build(
    sources: Sources,
    warehouse: Warehouse,
    run: Run,
    select: Collection[str] = tuple(LAYER_SCHEMAS),
    full_refresh: bool = False,
    resume: bool = False,
) -> dict[str, Version]:
    """Refresh the selected tables layer by layer and return the published versions.

    Each layer reads the stored tables of its upstream layers. Missing tables are built in full and existing tables are
    merged using their own refresh strategy, so the same call handles initial and incremental loads. Runs are
    idempotent: repeating a completed or interrupted run produces the same tables as running it once.

    Args:
        select: Names of the layers or individual tables to build. Other tables are left unchanged.
        full_refresh: Overwrite the tables instead of merging. This drops stale keys and picks up changes that
            incremental merges missed.
        resume: Skip tables already published by an interrupted run with the same run time.

    Raises:
        SourceSchemaError: A source is missing a declared column. Nothing has been written.
        TableNotStoredError: An upstream table is neither selected nor stored. Nothing has been written.
        PersonalDataError: A table would have contained personal data. That table has not been written.
    """
    models = select_models(select)
    if resume:
        models = [
            model for model in models if not _is_published_by_run(run, warehouse, model)
        ]
    _require_upstream(warehouse, models)
    source_dfs = read_sources(sources, models, run)
    read_stored = get_stored_tables(warehouse)

    def get_table(name: str) -> DataFrame:
        return source_dfs[name] if name in source_dfs else read_stored(name)

    def update_model(model: Model) -> Version:
        return update(warehouse, model, get_table, run, full_refresh, from_stored=True)

    versions = {}
    for layer in group_by_layer(models):
        with sharing_customers(layer, get_table, run) as pending_models:
            published = run_concurrently(warehouse.spark, update_model, pending_models)
        versions.update(zip((model.name for model in layer), published))
    return versions


def update(
    warehouse: Warehouse,
    model: Model,
    get_table: TableProvider,
    run: Run,
    full_refresh: bool = False,
    from_stored: bool = False,
) -> Version:
    """Refresh one table from the given inputs and publish the new version."""
    return warehouse.table(model.spec).publish(
        draft(warehouse, model, get_table, run, full_refresh, from_stored), run.at
    )


def draft(
    warehouse: Warehouse,
    model: Model,
    get_table: TableProvider,
    run: Run,
    full_refresh: bool = False,
    from_stored: bool = False,
) -> Version:
    """Write the next version of a table without publishing it.

    Args:
        from_stored: Whether ``get_table`` returns this warehouse's published tables, which lets a merge read only the
            month partitions it needs.
    """
    table = warehouse.table(model.spec)
    source, *other_inputs = map(get_table, model.inputs)

    def transform(df: DataFrame) -> DataFrame:
        transformed = model.rows(run, df, *other_inputs)
        return (
            exclude_erased_users(warehouse, transformed)
            if model.layer == "staging"
            else transformed
        )

    if full_refresh or table.current() is None:
        return table.draft(model.refresh.in_full(transform(source), run))
    upstream_model = MODELS.get(model.inputs[0])
    upstream_table = (
        warehouse.table(upstream_model.spec) if from_stored and upstream_model else None
    )
    return model.refresh.draft(
        table, model.key, RefreshInput(source, upstream_table), transform, run
    )


def select_models(select: Collection[str]) -> list[Model]:
    """Return the models selected by name or by layer."""
    unknown = sorted(set(select) - set(LAYER_SCHEMAS) - set(MODELS))
    if unknown:
        raise ValueError(
            f"unknown layers or tables: {', '.join(unknown)}; the layers are {', '.join(LAYER_SCHEMAS)}"
        )
    return [
        model
        for model in MODELS.values()
        if model.layer in select or model.name in select
    ]


def group_by_layer(models: Collection[Model]) -> list[list[Model]]:
    """Group the models by layer, in build order. Models in the same layer do not depend on each other."""
    return [
        [model for model in models if model.layer == layer] for layer in LAYER_SCHEMAS
    ]


def read_sources(
    sources: Sources, models: Iterable[Model], run: Run
) -> dict[str, DataFrame]:
    """Read every source that the models depend on, up to the run's ``loaded_through`` cutoff."""
    names = sorted(
        {name for model in models for name in model.inputs if name not in MODELS}
    )
    return dict(
        zip(
            names,
            run_concurrently(
                sources.spark,
                lambda name: sources.read(name, run.loaded_through),
                names,
            ),
        )
    )


def _is_published_by_run(run: Run, warehouse: Warehouse, model: Model) -> bool:
    current = warehouse.table(model.spec).current()
    return current is not None and current.run_at == run.at


def _require_upstream(warehouse: Warehouse, models: Collection[Model]) -> None:
    required = {name for model in models for name in model.inputs if name in MODELS} - {
        model.name for model in models
    }
    missing = sorted(
        name
        for name in required
        if warehouse.table(MODELS[name].spec).current() is None
    )
    if missing:
        raise TableNotStoredError(
            f"not stored in {warehouse.root}, so build or select them too: {', '.join(missing)}"
        )
