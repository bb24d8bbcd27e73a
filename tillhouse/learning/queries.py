"""Preconfigured model runs as of the end of 2025.

Each function takes a Spark session and the source table directory, writes the predictions and evaluation metrics to a
temporary warehouse, logs the metrics and returns the predictions.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillhouse.learning import jobs
from tillhouse.plans.tables import get_closing_run_tables
from tillhouse.settings import CLOSING_RUN
from tillhouse.storage import Warehouse


def return_risk_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict return risk for items ordered in the second half of the year, training on earlier items."""
    return _run_prediction_job(spark, source_dir, jobs.predict_returns)


def customer_lapse_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict each customer's lapse risk as of 90 days before year end, and include the observed outcome."""
    return _run_prediction_job(spark, source_dir, jobs.predict_lapses)


def customer_value_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cluster customers into five segments, ordered from lowest to highest value."""
    return _run_prediction_job(spark, source_dir, jobs.segment_customers)


def product_recommendations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recommend ten products per customer for the last quarter, training on earlier purchases."""
    return _run_prediction_job(spark, source_dir, jobs.recommend_products)


def category_revenue_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return forecast and actual daily revenue per category for the first four weeks of December."""
    return _run_prediction_job(spark, source_dir, jobs.forecast_revenue)


def _run_prediction_job(
    spark: SparkSession, source_dir: str, job: Callable[..., jobs.PredictionResult]
) -> DataFrame:
    return job(
        get_closing_run_tables(spark, source_dir),
        Warehouse.temporary(spark),
        CLOSING_RUN,
    ).rows
