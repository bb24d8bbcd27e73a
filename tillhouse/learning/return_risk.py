"""Return prediction for recent items, whose observed return rate is biased low because many are not yet delivered."""

from datetime import date

from pyspark.ml.feature import FeatureHasher
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from tillhouse.learning.classifier import evaluate_classifier, fit_predict_probability
from tillhouse.storage.scratch import materialize

# Features available at order time. Price and age are binned and scaled so that a typical item is near zero.
# Nulls and implausible ages contribute nothing to the score.
FEATURE_EXPRESSIONS = {
    "product_category": "product_category",
    "brand": "brand",
    "department": "department",
    "price_band": "round(2 * ln(if(sale_price > 0, sale_price, NULL) / 50)) / 2",
    "age_band": "if(age BETWEEN 10 AND 110, round((age - 40) / 10) / 2, NULL)",
}

NUM_HASHED_FEATURES = 2**14
L2_PENALTY = 10.0


def return_risk(items: DataFrame, cutoff: date) -> DataFrame:
    """Predict the return probability of each non-cancelled item ordered on or after the cutoff, with its outcome so far.

    The model is trained on earlier items that were completed or returned. Items with identical features are first
    aggregated into weighted examples, so the cost per iteration does not grow with the number of items.
    """
    item_features = materialize(
        items.where("NOT is_cancelled").selectExpr(
            "order_item_id",
            "order_date",
            "CASE item_status WHEN 'Returned' THEN true WHEN 'Complete' THEN false END AS was_returned",
            *(f"{sql} AS {name}" for name, sql in FEATURE_EXPRESSIONS.items()),
        )
    )
    labelled_items = item_features.where(
        (col("order_date") < cutoff) & col("was_returned").isNotNull()
    )
    train_df = labelled_items.groupBy(
        *FEATURE_EXPRESSIONS, col("was_returned").alias("label")
    ).agg(count("*").alias("weight"))
    recent_items = item_features.where(col("order_date") >= cutoff)

    hash_features = FeatureHasher(
        inputCols=list(FEATURE_EXPRESSIONS),
        outputCol="features",
        numFeatures=NUM_HASHED_FEATURES,
    ).transform
    scored = fit_predict_probability(
        hash_features(materialize(train_df)),
        hash_features(recent_items),
        "return_probability",
        L2_PENALTY,
    )
    return scored.select("order_item_id", "was_returned", "return_probability")


def assess(predictions: DataFrame) -> DataFrame:
    """Evaluate the predicted return probabilities on items with a known outcome."""
    return evaluate_classifier(predictions, "was_returned", "return_probability")
