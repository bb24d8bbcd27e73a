"""RFM customer segmentation by recency, order count and lifetime value."""

from collections.abc import Sequence
from datetime import date

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    datediff,
    greatest,
    lit,
    log1p,
    posexplode,
    rint,
    stddev_pop,
    try_divide,
    var_pop,
    when,
)

from tillhouse.session import run_concurrently
from tillhouse.storage.scratch import materialize

NUM_SEGMENTS = 5
FEATURE_COLUMNS = ("recency_days", "total_orders", "lifetime_value")

# Grid cell width and k-means convergence tolerance, both in standard deviations.
GRID_CELL_WIDTH = 0.1
TOLERANCE = 0.01

# K-means can converge to a poor local optimum, so it runs once per seed and the lowest-cost model is kept.
SEEDS = (1, 2, 3)

# Centroid initialisation depends on partitioning. A fixed partition count gives the same segments on any cluster.
GRID_PARTITIONS = 4


def value_segments(
    customers: DataFrame, as_of_date: date, num_segments: int = NUM_SEGMENTS
) -> DataFrame:
    """Assign a k-means segment to each customer in the mart with a dated order. Segment 0 has the lowest value.

    Features are log-transformed and standardised, so that neither their units nor a few very large accounts dominate
    the result.
    """
    buyers = materialize(
        customers.where("last_order_date IS NOT NULL").select(
            "user_id",
            greatest(datediff(lit(as_of_date), "last_order_date"), lit(0))
            .cast("bigint")
            .alias("recency_days"),
            "total_orders",
            "lifetime_value",
        )
    )
    count, *moments = buyers.agg(
        F.count("*"),
        *(array(avg(feature), stddev_pop(feature)) for feature in _log_features())
    ).first()
    if count == 0:
        return buyers.withColumn("segment", lit(0).cast("bigint"))
    scaled_features = [
        (feature - mean) / (stddev or 1)
        for feature, (mean, stddev) in zip(_log_features(), moments)
    ]
    features_df = buyers.withColumn(
        "features", array_to_vector(array(*scaled_features))
    )
    model = _fit_kmeans(buyers, scaled_features, num_segments)

    centroid_values = [
        centroid[FEATURE_COLUMNS.index("lifetime_value")]
        for centroid in model.clusterCenters()
    ]
    clusters_by_value = sorted(
        range(len(centroid_values)), key=centroid_values.__getitem__
    )
    segment = array_position(lit(clusters_by_value), col("prediction")) - 1
    return model.transform(features_df).select(
        *buyers.columns, segment.alias("segment")
    )


def assess(segmented: DataFrame) -> DataFrame:
    """Return one row with the segment count and the within-segment share of the standardised variance."""
    sums_of_squares = (
        segmented.select(
            "segment", posexplode(array(*_log_features())).alias("trait", "value")
        )
        .groupingSets([("trait", "segment"), ("trait",)], "trait", "segment")
        .agg((var_pop("value") * F.count("*")).alias("squares"))
    )
    is_total = col("segment").isNull()
    within_ss, total_ss = (
        F.sum(when(condition, col("squares"))) for condition in (~is_total, is_total)
    )
    feature_stats = sums_of_squares.groupBy("trait").agg(
        F.count("segment").alias("segments"),
        try_divide(within_ss, total_ss).alias("share"),
    )
    return feature_stats.agg(
        F.max("segments").alias("segments"), avg("share").alias("unexplained_share")
    )


def _fit_kmeans(
    buyers: DataFrame, scaled_features: Sequence[Column], num_segments: int
) -> KMeansModel:
    """Fit weighted k-means on customers binned into a fine grid, so iteration cost does not grow with customer count."""
    cell = array(
        *(
            rint(feature / GRID_CELL_WIDTH) * GRID_CELL_WIDTH
            for feature in scaled_features
        )
    ).alias("cell")
    cells = (
        materialize(buyers.groupBy(cell).agg(F.count("*").alias("customers")))
        .repartition(GRID_PARTITIONS, "cell")
        .sortWithinPartitions("cell")
        .select(array_to_vector(col("cell")).alias("features"), "customers")
    )
    estimators = [
        KMeans(k=num_segments, seed=seed, tol=TOLERANCE, weightCol="customers")
        for seed in SEEDS
    ]
    models = run_concurrently(
        buyers.sparkSession, lambda kmeans: kmeans.fit(cells), estimators
    )
    return min(models, key=lambda model: model.summary.trainingCost)


def _log_features() -> list[Column]:
    return [log1p(greatest(column, lit(0))) for column in FEATURE_COLUMNS]
