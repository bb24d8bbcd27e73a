"""Churn prediction: which customers will not order again within the active-customer period."""

from datetime import date, timedelta

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    datediff,
    every,
    lit,
    log1p,
    when,
)

from tillhouse.learning.classifier import evaluate_classifier, fit_predict_probability
from tillhouse.models.enriched import filter_revenue_items
from tillhouse.settings import ACTIVE_CUSTOMER_DAYS
from tillhouse.storage.scratch import materialize

L2_PENALTY = 1.0


def lapse_risk(
    items: DataFrame, cutoff: date, active_days: int = ACTIVE_CUSTOMER_DAYS
) -> DataFrame:
    """Return the lapse probability and observed outcome for each customer who ordered before the cutoff.

    Training uses no data from the cutoff onward. Labels come from the ``active_days`` before the cutoff, and features
    are computed as of the start of that period.
    """
    purchases = materialize(
        filter_revenue_items(items)
        .where("order_date IS NOT NULL")
        .select("user_id", "order_id", "order_date")
    )
    history = purchases.where(col("order_date") < cutoff)
    train_stats = materialize(
        _buyer_stats_as_of(history, cutoff - timedelta(days=active_days))
    )
    train_df = _with_features(train_stats).withColumns(
        {"label": col("lapsed"), "weight": lit(1)}
    )
    scored = fit_predict_probability(
        train_df,
        _with_features(_buyer_stats_as_of(purchases, cutoff)),
        "lapse_probability",
        L2_PENALTY,
    )
    return scored.select("user_id", "prior_orders", "lapsed", "lapse_probability")


def assess(predictions: DataFrame) -> DataFrame:
    """Evaluate the predicted lapse probabilities against the observed outcomes."""
    return evaluate_classifier(predictions, "lapsed", "lapse_probability")


def _buyer_stats_as_of(purchases: DataFrame, as_of_date: date) -> DataFrame:
    """Return order count, recency and tenure for each customer who ordered before ``as_of_date``.

    ``lapsed`` is true if ``purchases`` has no order from the customer on or after that date.
    """
    is_prior = col("order_date") < as_of_date
    days_ago = when(is_prior, datediff(lit(as_of_date), "order_date"))
    buyer_stats = purchases.groupBy("user_id").agg(
        count_distinct(when(is_prior, col("order_id"))).alias("prior_orders"),
        F.min(days_ago).alias("days_since_last"),
        F.max(days_ago).alias("days_since_first"),
        every(is_prior).alias("lapsed"),
    )
    return buyer_stats.where("days_since_last IS NOT NULL")


def _with_features(buyer_stats: DataFrame) -> DataFrame:
    features = array(
        log1p("prior_orders"), col("days_since_last") / 365, log1p("days_since_first")
    )
    return buyer_stats.withColumn("features", array_to_vector(features))
