"""Segment clients by recency, frequency and monetary value (RFM)."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weirlake.plans.sales.events import bookings, purchases
from weirlake.sources.exports import exported_table
from weirlake.storage.scratch import materialize, new_scratch_path
from weirlake.storage.snapshots import Snapshot

MEASURES = ("bookings", "revenue", "recency_days")


def compute_rfm_metrics(events: DataFrame) -> DataFrame:
    """Compute each client's paid booking count, revenue and recency in days relative to the latest booking overall."""
    paid_bookings = bookings(purchases(events).filter(F.col("price") > 0))
    client_metrics = materialize(
        paid_bookings.groupBy("client_id").agg(
            F.count("*").alias("bookings"),
            F.sum("price").alias("revenue"),
            F.unix_date(F.max("timestamp").cast("date")).alias("last_day"),
        )
    )
    reference_day = F.lit(client_metrics.agg(F.max("last_day")).first()[0]).cast("int")
    return client_metrics.withColumn(
        "recency_days", reference_day - F.col("last_day")
    ).drop("last_day")


def _standardize_features(means: list[float], stddevs: list[float]) -> list[Column]:
    feature_stats = zip(MEASURES, means, stddevs)
    return [
        (F.log1p(name) - mean) / stddev if stddev else F.lit(0.0)
        for name, mean, stddev in feature_stats
    ]


def train_segments(
    rfm: DataFrame, model: Snapshot, num_segments: int = 5, seed: int = 0
) -> None:
    """Fit k-means on log-transformed, standardized RFM metrics and save the scaling parameters and centroids."""
    log_metrics = [F.log1p(name) for name in MEASURES]
    stddev_exprs = [
        F.when(F.min(value) < F.max(value), F.stddev_pop(value)).otherwise(0.0)
        for value in log_metrics
    ]
    count, means, stddevs = rfm.agg(
        F.count("*"), F.array(*map(F.avg, log_metrics)), F.array(*stddev_exprs)
    ).first()
    centroids = [[0.0] * len(MEASURES)]
    if count:
        features = rfm.select(
            array_to_vector(F.array(*_standardize_features(means, stddevs))).alias(
                "features"
            )
        )
        kmeans_model = KMeans(
            k=num_segments, seed=seed, maxIter=100, tol=0.01, solver="row"
        ).fit(features)
        centroids = sorted(
            centroid.tolist() for centroid in kmeans_model.clusterCenters()
        )
    params = {
        "means": F.lit(means).cast("array<double>"),
        "deviations": F.lit(stddevs),
        "centres": F.lit(centroids),
    }
    model.replace(
        rfm.sparkSession.range(1, numPartitions=1).withColumns(params).drop("id")
    )


def assign_segments(rfm: DataFrame, model: Snapshot) -> DataFrame:
    """Add the `segment` with the nearest centroid. Segments are numbered in ascending order of bookings."""
    params = model.read().first()
    features = _standardize_features(params.means, params.deviations)
    distances = F.array(
        *(
            sum((x - c) * (x - c) for x, c in zip(features, centroid))
            for centroid in params.centres
        )
    )
    return rfm.withColumn(
        "segment", (F.array_position(distances, F.array_min(distances)) - 1).cast("int")
    )


def client_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the buyers in the sale history into five segments."""
    rfm = compute_rfm_metrics(exported_table(spark, data_dir, "sale_history"))
    model = Snapshot(spark, new_scratch_path(spark))
    train_segments(rfm, model)
    return assign_segments(rfm, model)
