"""Metric queries: run a grouped aggregation per source table, then apply the metric formulas."""

from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    lit,
    posexplode,
    sequence,
    when,
    zeroifnull,
)

from tillhouse.functions.money import MONEY_TYPE, round_to_cents, total
from tillhouse.functions.times import GRAINS, MONTHS_PER_GRAIN, period_start
from tillhouse.metrics.comparison import (
    SPAN_GRAINS,
    expand_to_comparison_days,
    with_month_before,
)
from tillhouse.metrics.definitions import (
    CATEGORICAL_DIMENSIONS,
    MEASURES,
    METRICS,
    TIME_DIMENSIONS,
    Metric,
    get_time_independent_metrics,
)
from tillhouse.metrics.dimensions import PERIOD, Dimension, MetricRequestError
from tillhouse.metrics.filters import (
    Filter,
    resolve_date_ranges,
    build_pushdown_predicate,
)
from tillhouse.operators.frames import union_by_name
from tillhouse.operators.lookup import join_dimensions
from tillhouse.plans.tables import CUSTOMERS, ENRICHED, TableProvider
from tillhouse.storage.scratch import materialize

GroupingFn = Callable[[DataFrame, dict[str, Dimension]], GroupedData]


def query_metrics(
    tables: TableProvider,
    metrics: Sequence[str],
    by: Sequence[str] = (),
    grain: str | None = None,
    where: Mapping[str, object] | None = None,
) -> DataFrame:
    """Return one row per non-empty group, with a column for each dimension and each metric.

    Null dimension values form their own group. Without dimensions, the result has exactly one row. When item and
    customer metrics are requested together, a group found in only one table has nulls for the other table's metrics.
    See :mod:`~tillhouse.metrics.comparison` for how growth metrics choose their comparison period.

    Args:
        tables: Provider of the enriched items table and the customer mart.
        metrics: Names of metrics or their underlying measures.
        by: Names of dimensions, or of the entities ``order``, ``customer`` and ``product``. A time dimension takes a
            grain or season as a suffix, as in ``order_day__month``.
        grain: Adds a leading ``period_start`` column that truncates each metric's own time dimension to this grain:
            the order date for items, or the first order date for customers.
        where: Filters mapping a dimension to a value, list of values or :class:`Between`. ``None`` matches nulls.

    Raises:
        MetricRequestError: A name is unknown, a customer metric is grouped by an item dimension, or a prior-month
            comparison has neither a time grain nor a time filter.
    """
    dimensions = ({"period_start": f"{PERIOD}__{grain}"} if grain else {}) | {
        name: name for name in by
    }

    def group_by_all_dimensions(
        df: DataFrame, resolved: dict[str, Dimension]
    ) -> GroupedData:
        return df.groupBy(
            *(
                resolved[name].label().alias(column)
                for column, name in dimensions.items()
            )
        )

    return _compute_metrics(
        tables,
        metrics,
        list(dimensions.values()),
        where or {},
        group_by_all_dimensions,
        list(dimensions),
    )


def break_down(
    tables: TableProvider,
    metrics: Sequence[str],
    dimensions: Sequence[str],
    where: Mapping[str, object] | None = None,
) -> DataFrame:
    """Compute the metrics for each dimension independently, in a single query with exact distinct counts.

    Rows are keyed by ``dimension_name`` and ``dimension_value``, which is cast to string. See :func:`query_metrics`.
    """
    if not dimensions:
        raise MetricRequestError("a breakdown needs at least one dimension")
    has_comparison = any(
        MEASURES[name].months_back for name in _resolve_metrics(metrics)[1]
    )
    if (
        has_comparison
        and len(dimensions) > 1
        and any(Dimension.named(name, ENRICHED).time_part for name in dimensions)
    ):
        raise MetricRequestError(
            "each time grain compares with other days, so ask for growth by one at a time"
        )

    def group_by_each_dimension(
        df: DataFrame, resolved: dict[str, Dimension]
    ) -> GroupedData:
        # If all dimensions have the same type, keep it in the array to avoid a string cast on every row.
        dtype, *other_dtypes = {dimension.label_type for dimension in resolved.values()}
        values = array(
            *(
                resolved[name].label().cast("string" if other_dtypes else dtype)
                for name in dimensions
            )
        )
        return df.select("*", posexplode(values).alias("_dimension", "_value")).groupBy(
            "_dimension", "_value"
        )

    metrics_df = _compute_metrics(
        tables,
        metrics,
        dimensions,
        where or {},
        group_by_each_dimension,
        ["_dimension", "_value"],
        fans_out=True,
    )
    return metrics_df.select(
        lit(list(dimensions))[col("_dimension")].alias("dimension_name"),
        col("_value").cast("string").alias("dimension_value"),
        *metrics,
    )


def accumulate(
    tables: TableProvider,
    metrics: Sequence[str],
    grain: str,
    within: str | None = "year",
    by: Sequence[str] = (),
    where: Mapping[str, object] | None = None,
) -> DataFrame:
    """Like :func:`query_metrics`, but return cumulative values that reset every ``within`` (year to date by default).

    With ``within=None`` the totals never reset. Formulas are applied after the measures are accumulated, so cumulative
    rates are weighted correctly. Gaps are filled so that every group has a row for every period from the result's
    first to its last, and the groups always sum to the overall total. Rows with a null date are excluded.

    Raises:
        MetricRequestError: A metric needs a distinct count, a mean or a prior month, which cannot be accumulated.
    """
    if within is not None and within not in GRAINS:
        raise MetricRequestError(
            f"unknown time grain {within!r}; known: {', '.join(GRAINS)}"
        )
    definitions, measures = _resolve_metrics(metrics)
    unsupported = [
        name
        for name in measures
        if not MEASURES[name].additive or MEASURES[name].months_back
    ]
    if unsupported:
        raise MetricRequestError(
            f"these measures cannot be accumulated: {', '.join(unsupported)}"
        )
    periods_df = materialize(
        query_metrics(tables, measures, by, grain, where).where(
            "period_start IS NOT NULL"
        )
    )
    min_period, max_period = (
        periods_df.agg(agg_fn("period_start")).scalar() for agg_fn in (F.min, F.max)
    )
    step = expr(
        f"INTERVAL {MONTHS_PER_GRAIN[grain]} MONTH"
        if grain in MONTHS_PER_GRAIN
        else f"INTERVAL 1 {grain}"
    )
    groups_df = periods_df.select(*by, lit(True).alias("_listed")).distinct()
    date_spine_df = groups_df.withColumn(
        "_periods", sequence(min_period, max_period, step)
    ).select(*groups_df.columns, explode("_periods").alias("period_start"))

    reset_keys = [period_start(col("period_start"), within)] if within else []
    # Each window partition has at most two rows per period: one from the date spine and one with data.
    window = Window.partitionBy(*by, *reset_keys).orderBy("period_start")
    running_totals = {
        name: zeroifnull(F.sum(name).over(window)).cast(
            periods_df.schema[name].dataType
        )
        for name in measures
    }
    cumulative_df = (
        union_by_name([periods_df, date_spine_df])
        .withColumns(running_totals)
        .where("_listed")
    )
    return cumulative_df.select(
        "period_start", *by, *_build_metric_columns(definitions)
    )


def metric_catalog(tables: TableProvider) -> DataFrame:
    """Return one row per metric, categorical dimension and value, so a dashboard can filter on all three."""

    def build_table_catalog(table: str) -> DataFrame:
        metrics = get_time_independent_metrics(table)
        id_columns = ["dimension_name", "dimension_value"]
        wide_df = break_down(tables, metrics, CATEGORICAL_DIMENSIONS[table])
        long_df = wide_df.unpivot(id_columns, metrics, "metric_name", "metric_value")
        return long_df.select(
            "metric_name",
            *id_columns,
            round_to_cents("metric_value").alias("metric_value"),
        )

    return union_by_name(map(build_table_catalog, CATEGORICAL_DIMENSIONS))


def _compute_metrics(
    tables: TableProvider,
    metric_names: Sequence[str],
    by: Sequence[str],
    where: Mapping[str, object],
    group_fn: GroupingFn,
    group_columns: list[str],
    fans_out: bool = False,
) -> DataFrame:
    metrics, measures = _resolve_metrics(metric_names)
    aggregated_dfs = []
    for (table, _), source_measures in _group_measures_by_source(
        measures, fans_out
    ).items():
        dimensions = {name: Dimension.named(name, table) for name in by}
        filters = [
            Filter(Dimension.named(name, table), value) for name, value in where.items()
        ]
        if any(MEASURES[name].months_back for name in source_measures):
            aggregated_dfs.append(
                _aggregate_with_prior_month(
                    tables, table, source_measures, dimensions, filters, group_fn
                )
            )
            continue
        df, aggregates = _rows(
            tables, table, dimensions, filters
        ), _build_measure_columns(source_measures)
        is_low_cardinality = not any(
            dimension.is_entity for dimension in dimensions.values()
        )
        if (
            fans_out
            and is_low_cardinality
            and all(MEASURES[name].additive for name in source_measures)
        ):
            # Pre-aggregate so that only one row per combination of dimension values is exploded.
            df = df.groupBy(
                *{dimension.column for dimension in dimensions.values()}
            ).agg(*aggregates)
            aggregates = [
                _sum_partial_totals(df, name, col(name)) for name in source_measures
            ]
        aggregated_dfs.append(group_fn(df, dimensions).agg(*aggregates))

    measures_df = aggregated_dfs[0]
    if len(aggregated_dfs) > 1:
        # Each input has at most one row per group, so union plus groupBy acts as a null-safe full outer join.
        measures_df = (
            union_by_name(aggregated_dfs)
            .groupBy(*group_columns)
            .agg(*(F.max(name).alias(name) for name in measures))
        )
    return measures_df.select(*group_columns, *_build_metric_columns(metrics))


def _group_measures_by_source(
    measures: Sequence[str], fans_out: bool
) -> dict[tuple[str, object], list[str]]:
    """Group the measures that can share an aggregation. Usually there is one group per source table.

    When additive measures are aggregated in two stages, non-additive ones need a separate aggregation. Spark copies
    each row once per distinct count in an aggregation, so when rows already fan out, each such measure gets its own.
    """
    comparison_tables = {
        MEASURES[name].table for name in measures if MEASURES[name].months_back
    }
    measures_by_source = defaultdict(list)
    for name in measures:
        table = MEASURES[name].table
        additive = MEASURES[name].additive
        split_key = name if fans_out else table in comparison_tables
        measures_by_source[table, not additive and split_key].append(name)
    return measures_by_source


def _aggregate_with_prior_month(
    tables: TableProvider,
    table: str,
    measures: Sequence[str],
    dimensions: dict[str, Dimension],
    filters: Sequence[Filter],
    group_fn: GroupingFn,
) -> DataFrame:
    """Aggregate additive measures for each group and its prior month, using daily totals from a single scan."""
    time_dimension = TIME_DIMENSIONS[table]
    time_filters = [
        filter_
        for filter_ in filters
        if filter_.dimension.column == time_dimension.column
    ]
    grouped_parts = {
        dimension.time_part
        for dimension in dimensions.values()
        if dimension.column == time_dimension.column
    }
    filtered_parts = {filter_.dimension.time_part for filter_ in time_filters}
    if not (grouped_parts | filtered_parts) & SPAN_GRAINS.keys():
        raise MetricRequestError(
            f"comparing with an earlier month needs a time grain or a filter on {time_dimension.name}"
        )
    # A filter on a time grain defines comparison spans by the date ranges it selects, not by its grain.
    grains = [
        grain
        for part, grain in SPAN_GRAINS.items()
        if part in grouped_parts | (filtered_parts - set(GRAINS))
    ]

    def use_actual_weekday(dimension: Dimension) -> Dimension:
        is_day_of_week = (dimension.column, dimension.time_part) == (
            time_dimension.column,
            "day_of_week",
        )
        return replace(dimension, column="true_day") if is_day_of_week else dimension

    df = _rows(tables, table, dimensions, filters, with_earlier=True)
    daily_df = df.groupBy(
        *{time_dimension.column, *(d.column for d in dimensions.values())}
    ).agg(*_build_measure_columns(measures))
    expanded_df = expand_to_comparison_days(
        daily_df, time_dimension.column, grains, resolve_date_ranges(time_filters)
    )
    for dimension, value in time_filters:
        expanded_df = expanded_df.where(
            Filter(use_actual_weekday(dimension), value).condition()
        )

    months_back = col("months_back")
    measures_df = group_fn(
        expanded_df,
        {name: use_actual_weekday(dimension) for name, dimension in dimensions.items()},
    ).agg(
        F.min(months_back).alias("months_back"),
        *(
            _sum_partial_totals(
                daily_df,
                name,
                when(months_back == MEASURES[name].months_back, col(name)),
            )
            for name in measures
        ),
    )
    return measures_df.where(months_back == 0) if dimensions else measures_df


def _build_measure_columns(measures: Sequence[str]) -> list[Column]:
    return [MEASURES[name].aggregate().alias(name) for name in measures]


def _sum_partial_totals(totals_df: DataFrame, name: str, value: Column) -> Column:
    """Sum an additive measure's partial totals. As with raw rows, empty input gives 0 for counts and null for money."""
    return (
        total(value)
        if dict(totals_df.dtypes)[name] == MONEY_TYPE
        else zeroifnull(F.sum(value))
    ).alias(name)


def _resolve_metrics(names: Sequence[str]) -> tuple[dict[str, Metric], list[str]]:
    """Return the metric definitions by name and the distinct measures they depend on."""
    if not names:
        raise MetricRequestError("a request needs at least one metric")
    metrics = {name: _get_metric(name) for name in names}
    return metrics, list(
        dict.fromkeys(
            measure for metric in metrics.values() for measure in metric.measures
        )
    )


def _build_metric_columns(metrics: Mapping[str, Metric]) -> list[Column]:
    return [
        metric.formula(*map(col, metric.measures)).alias(name)
        for name, metric in metrics.items()
    ]


def _get_metric(name: str) -> Metric:
    if name in METRICS:
        return METRICS[name]
    if name in MEASURES:
        return Metric(name, (name,))
    raise MetricRequestError(f"unknown metric {name!r}; known: {', '.join(METRICS)}")


def _rows(
    tables: TableProvider,
    table: str,
    dimensions: dict[str, Dimension],
    filters: Sequence[Filter],
    with_earlier: bool = False,
) -> DataFrame:
    """Read the table, join any required customer dimension columns and apply the filters.

    With ``with_earlier``, filters on the table's time dimension only prune the scan, to their date ranges plus the
    prior month.
    """
    df = tables(table)
    time_dimension = TIME_DIMENSIONS[table]
    time_filters = [
        filter_
        for filter_ in filters
        if filter_.dimension.column == time_dimension.column
    ]
    if time_filters:
        date_ranges = resolve_date_ranges(time_filters)
        df = df.where(
            build_pushdown_predicate(
                time_dimension,
                time_filters,
                map(with_month_before, date_ranges) if with_earlier else date_ranges,
            )
        )

    required_dimensions = [
        *dimensions.values(),
        *(filter_.dimension for filter_ in filters),
    ]
    customer_columns = sorted(
        {
            dimension.column
            for dimension in required_dimensions
            if dimension.table != table
        }
    )
    if customer_columns:
        customers_df = tables(CUSTOMERS).select("user_id", *customer_columns)
        df = join_dimensions(
            df.drop(*customer_columns),
            {"user_id": customers_df},
            spread_by="order_item_id",
            how="left",
        )
    for filter_ in filters:
        if not (with_earlier and filter_ in time_filters):
            df = df.where(filter_.condition())
    return df
