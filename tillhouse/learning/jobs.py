"""Jobs that train each model, store its predictions and report its evaluation metrics."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from tillhouse.functions.times import month_starts
from tillhouse.learning import forecast, lapse, recommendations, return_risk, segments
from tillhouse.plans.tables import CUSTOMERS, ENRICHED, TableProvider
from tillhouse.settings import Run
from tillhouse.storage import TableSpec, Warehouse
from tillhouse.storage.warehouse import PREDICTIONS_SCHEMA

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class PredictionResult:
    """A model's stored predictions and its evaluation metrics, which are stored in a companion table."""

    rows: DataFrame
    quality: dict[str, float | None]


def predict_returns(
    tables: TableProvider, warehouse: Warehouse, run: Run, cutoff: date | None = None
) -> PredictionResult:
    """Score return risk for items ordered since the cutoff (default: the start of the month six months ago)."""
    predictions = return_risk.return_risk(
        tables(ENRICHED), cutoff or _month_start_before(run, 6)
    )
    return _publish_predictions(
        warehouse, "return_risk", run, predictions, return_risk.assess
    )


def predict_lapses(
    tables: TableProvider, warehouse: Warehouse, run: Run, cutoff: date | None = None
) -> PredictionResult:
    """Score lapse (churn) risk for buyers as of the cutoff (default: the start of the active period)."""
    predictions = lapse.lapse_risk(
        tables(ENRICHED), cutoff or run.active_since, run.active_days
    )
    return _publish_predictions(warehouse, "lapse_risk", run, predictions, lapse.assess)


def segment_customers(
    tables: TableProvider, warehouse: Warehouse, run: Run, cutoff: date | None = None
) -> PredictionResult:
    """Assign buyers to value segments, measuring recency as of the cutoff (default: the run date)."""
    assignments = segments.value_segments(tables(CUSTOMERS), cutoff or run.day)
    return _publish_predictions(
        warehouse, "value_segments", run, assignments, segments.assess
    )


def recommend_products(
    tables: TableProvider, warehouse: Warehouse, run: Run, cutoff: date | None = None
) -> PredictionResult:
    """Recommend products to each buyer from purchases before the cutoff (default: month start three months ago)."""
    cutoff = cutoff or _month_start_before(run, 3)
    purchases = recommendations.materialize_purchases(tables(ENRICHED))
    predictions = recommendations.recommend(purchases, cutoff)
    return _publish_predictions(
        warehouse,
        "offers",
        run,
        predictions,
        lambda df: recommendations.evaluate_recommendations(df, purchases, cutoff),
    )


def forecast_revenue(
    tables: TableProvider, warehouse: Warehouse, run: Run, cutoff: date | None = None
) -> PredictionResult:
    """Forecast each category's revenue for four weeks from the cutoff (default: the start of last month)."""
    predictions = forecast.revenue_forecast(
        tables(ENRICHED), cutoff or _month_start_before(run, 1)
    )
    return _publish_predictions(
        warehouse, "revenue_forecast", run, predictions, forecast.assess
    )


def _month_start_before(run: Run, months: int) -> date:
    return month_starts(run.day, months + 1)[0]


def _publish_predictions(
    warehouse: Warehouse,
    name: str,
    run: Run,
    predictions: DataFrame,
    evaluate: Callable[[DataFrame], DataFrame],
) -> PredictionResult:
    stored_predictions = warehouse.store(
        TableSpec(PREDICTIONS_SCHEMA, name), predictions, run.at
    )
    metrics = (
        warehouse.store(
            TableSpec(PREDICTIONS_SCHEMA, f"{name}_quality"),
            evaluate(stored_predictions),
            run.at,
        )
        .first()
        .asDict()
    )
    log.info("quality of %s: %s", name, metrics)
    return PredictionResult(stored_predictions, metrics)
