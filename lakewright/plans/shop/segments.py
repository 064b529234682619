"""Customer segmentation using k-means on recency, frequency and monetary value (RFM)."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, count, lit, log1p, stddev_pop

from lakewright.functions.numbers import clamp_non_negative

_FEATURE_COLUMNS = ("recency_days", "orders", "revenue")


def segment_customers(activity: DataFrame, num_segments: int = 5) -> DataFrame:
    """Assign each buyer a 0-based ``segment``.

    The features are heavily skewed, so they are log-transformed, then standardized to give them equal weight.
    """
    log_features = [
        log1p(clamp_non_negative(name).cast("double")) for name in _FEATURE_COLUMNS
    ]
    num_buyers, means, stddevs = activity.agg(
        count("*"),
        array(*map(avg, log_features)),
        array(*map(stddev_pop, log_features)),
    ).first()
    buyers = activity.select("customerkey", *_FEATURE_COLUMNS)
    if not num_buyers:
        return buyers.withColumn("segment", lit(0))

    feature_stats = zip(log_features, means, stddevs, strict=True)
    scaled_features = array(
        *[(feature - mean) / (stddev or 1.0) for feature, mean, stddev in feature_stats]
    )
    training_data = buyers.withColumn("point", array_to_vector(scaled_features))
    model = KMeans(
        k=num_segments,
        seed=7,
        maxIter=50,
        tol=0.005,
        featuresCol="point",
        predictionCol="segment",
    ).fit(training_data)
    return model.transform(training_data).drop("point")
