"""Visitor segmentation by browsing behavior, using k-means."""

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotlake.operators.parsing import filter_valid_timestamps
from lotlake.operators.schemas import merge_schemas
from lotlake.operators.sessions import merge_spans, time_slot_index
from lotlake.plans.traffic.requests import CART, page
from lotlake.plans.traffic.sessions import MAX_PAUSE
from lotlake.session import materialize, run_concurrently

COUNTS = ("requests", "sessions", "pages", "cart_requests")
MAX_ITERATIONS = 200
STARTS, MAX_STARTS = 4, 40


def visitor_activity(requests: DataFrame) -> DataFrame:
    """Compute `COUNTS` per visitor without shuffling all of a visitor's requests to one task."""
    views = materialize(
        filter_valid_timestamps(requests)
        .groupBy(
            "ip", time_slot_index(F.col("timestamp"), MAX_PAUSE).alias("slot"), page()
        )
        .agg(
            F.count("*").alias("views"),
            F.min("timestamp").alias("first"),
            F.max("timestamp").alias("last"),
        )
    )
    spans = views.groupBy("ip", "slot").agg(
        F.min("first").alias("session_start"), F.max("last").alias("session_end")
    )
    sessions = merge_spans(spans, "ip", MAX_PAUSE).select(
        "ip", F.lit(1).alias("sessions")
    )
    pages = views.groupBy("ip", "page").agg(
        F.sum("views").alias("requests"),
        F.lit(1).alias("pages"),
        F.sum(F.when(F.col("page") == CART, F.col("views")).otherwise(0)).alias(
            "cart_requests"
        ),
    )
    sum_exprs = (F.sum(name).alias(name) for name in COUNTS)
    return merge_schemas(sessions, pages).groupBy("ip").agg(*sum_exprs)


def segment_visitors(requests: DataFrame, num_segments: int = 5) -> DataFrame:
    """Return each visitor's counts and `segment`, with segments numbered by ascending activity.

    Visitors are clustered on log-transformed counts. Most visitors have the same counts as many
    others, so the model is fitted on the distinct combinations, weighted by visitor count.
    """
    visitors = materialize(visitor_activity(requests))
    points = materialize(
        visitors.groupBy(*COUNTS).count().sortWithinPartitions(*COUNTS)
    )
    num_clusters = points.limit(num_segments).count()
    if num_clusters < 2:
        return visitors.withColumn("segment", F.lit(0))
    model = _fit_best_kmeans(_with_features(points), num_clusters)
    activity = [
        (center.sum(), index) for index, center in enumerate(model.clusterCenters())
    ]
    segment_ids = F.lit([sorted(activity).index(cluster) for cluster in activity])
    return model.transform(_with_features(visitors)).select(
        "ip", *COUNTS, segment_ids[F.col("prediction")].alias("segment")
    )


def _with_features(counts: DataFrame) -> DataFrame:
    return counts.withColumn(
        "features", array_to_vector(F.array(*map(F.log1p, COUNTS)))
    )


def _fit_best_kmeans(points: DataFrame, k: int) -> KMeansModel:
    """Fit with several seeds and return the lowest-cost model that has no empty clusters.

    A single run can waste clusters on outliers if it is initialized among them.
    """

    def fit(seed: int) -> KMeansModel:
        return KMeans(k=k, weightCol="count", maxIter=MAX_ITERATIONS, seed=seed).fit(
            points
        )

    for first_seed in range(0, MAX_STARTS, STARTS):
        fit_jobs = (
            partial(fit, seed) for seed in range(first_seed, first_seed + STARTS)
        )
        models = run_concurrently(points.sparkSession, *fit_jobs)
        if valid_models := [
            model for model in models if all(model.summary.clusterSizes)
        ]:
            return min(valid_models, key=lambda model: model.summary.trainingCost)
    raise RuntimeError(
        f"k-means left one of {k} segments empty in all {MAX_STARTS} starts"
    )
