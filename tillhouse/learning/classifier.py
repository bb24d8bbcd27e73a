"""Training and evaluation helpers for binary classifiers."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, try_divide

MAX_ITERATIONS = 50
TOLERANCE = 1e-4

# When computing ROC AUC, probabilities are rounded to this many decimals and equal values count as ties.
RANKING_DECIMALS = 4


def fit_predict_probability(
    train_df: DataFrame, scoring_df: DataFrame, output_col: str, l2_penalty: float
) -> DataFrame:
    """Fit a logistic regression and add the positive-class probability to ``scoring_df`` as ``output_col``.

    Args:
        train_df: Training rows with ``features``, a boolean ``label`` and a ``weight``. Scanned more than once.
        scoring_df: Rows to score, with ``features``.
        l2_penalty: L2 regularization strength. It does not scale with the data size, so it shrinks the coefficients
            of rare categories but has little effect on common ones.
    """
    weight_by_label = dict(train_df.groupBy("label").sum("weight").collect())
    positives = weight_by_label.get(True, 0)
    negatives = weight_by_label.get(False, 0)
    if not (positives and negatives):
        # Fitting needs both classes, so fall back to the Laplace-smoothed base rate.
        return scoring_df.withColumn(
            output_col, lit((positives + 1) / (positives + negatives + 2))
        )
    estimator = LogisticRegression(
        weightCol="weight",
        regParam=l2_penalty / (positives + negatives),
        standardization=False,
        maxIter=MAX_ITERATIONS,
        tol=TOLERANCE,
    )
    model = estimator.fit(train_df.withColumn("label", col("label").cast("double")))
    return model.transform(scoring_df).select(
        *scoring_df.columns, vector_to_array("probability")[1].alias(output_col)
    )


def evaluate_classifier(
    predictions: DataFrame, label_col: str, probability_col: str
) -> DataFrame:
    """Return one row of metrics over the labeled rows: count, positive rate, mean probability and ROC AUC."""
    is_positive = col(label_col)
    score_bins = (
        predictions.where(is_positive.isNotNull())
        .groupBy(F.round(probability_col, RANKING_DECIMALS).alias("level"))
        .agg(
            count_if(is_positive).alias("yes"),
            count_if(~is_positive).alias("no"),
            F.sum(probability_col).alias("expected"),
        )
    )
    # Rounding bounds the number of rows in this unpartitioned window.
    negatives_below = F.sum("no").over(Window.orderBy("level")) - col("no") / 2
    positives, negatives = F.sum("yes"), F.sum("no")
    return score_bins.withColumn("outranked", negatives_below).agg(
        coalesce(positives + negatives, lit(0)).alias("known_outcomes"),
        try_divide(positives, positives + negatives).alias("observed_share"),
        try_divide(F.sum("expected"), positives + negatives).alias("mean_probability"),
        try_divide(
            F.sum(col("yes") * col("outranked")), positives.cast("double") * negatives
        ).alias("area_under_roc"),
    )
