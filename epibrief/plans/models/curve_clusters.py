"""Cluster areas by the shape of their epidemic curve, so that a few charts can summarise thousands of areas."""

import logging

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epibrief.functions.dates import week_start
from epibrief.functions.numbers import non_negative_or_zero
from epibrief.operators.panel import observed_days
from epibrief.plans.cases.feed import case_days, dated_cases
from epibrief.settings import DEFAULTS, Settings
from epibrief.sources.feeds import DAILY_CASES
from epibrief.sources.workspace import checkpoint

logger = logging.getLogger(__name__)

_SEEDS = range(5)
_MAX_ITERATIONS = 100


def build_incidence_curves(cases: DataFrame, min_cases: int) -> DataFrame:
    """Return each entity's total `cases` and a `curve` holding the share of that total in each week of the feed.

    Negative weekly totals are clipped to zero.
    """
    week = week_start("report_date").alias("week_start")
    entities = (
        case_days(cases)
        .groupBy("entity", week)
        .agg(non_negative_or_zero(F.sum("new_cases")).alias("cases"))
        .groupBy("entity")
        .agg(
            F.sum("cases").alias("cases"),
            F.map_from_entries(F.collect_list(F.struct("week_start", "cases"))).alias(
                "by_week"
            ),
        )
        .filter(F.col("cases") >= max(min_cases, 1))
        .withColumn(
            "weeks", observed_days(dated_cases(cases).select(week), "week_start")
        )
    )
    curve = F.transform(
        "weeks",
        lambda start: non_negative_or_zero(F.try_element_at("by_week", start))
        / F.col("cases"),
    )
    return entities.select("entity", "cases", curve.alias("curve"))


def cluster_curves(curves: DataFrame, clusters: int) -> DataFrame:
    """Assign each curve a k-means `cluster_no` and compute its Euclidean `distance` from the cluster centroid."""
    points = checkpoint(curves).withColumn("features", array_to_vector(F.col("curve")))
    if points.isEmpty():
        return points.select(
            "entity",
            "cases",
            F.lit(0).alias("cluster_no"),
            F.lit(0.0).alias("distance"),
        )

    assignments = _fit_k_means(points, clusters).transform(points)
    centroids = assignments.groupBy("cluster_no").agg(
        vector_to_array(Summarizer.mean(F.col("features"))).alias("mean")
    )
    squared_diffs = F.zip_with("curve", "mean", lambda share, mean: (share - mean) ** 2)
    distance = F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))
    return assignments.join(F.broadcast(centroids), "cluster_no").select(
        "entity", "cases", "cluster_no", distance.alias("distance")
    )


def _fit_k_means(points: DataFrame, clusters: int) -> KMeansModel:
    """Fit k-means, retrying with a new seed if a cluster ends up empty, unless there are too few distinct curves."""
    for seed in _SEEDS:
        # The default block solver fails if it finds fewer distinct initial centroids than clusters.
        model = KMeans(
            k=clusters,
            seed=seed,
            maxIter=_MAX_ITERATIONS,
            solver="row",
            predictionCol="cluster_no",
        ).fit(points)
        num_non_empty = sum(size > 0 for size in model.summary.clusterSizes)
        if (
            num_non_empty == clusters
            or num_non_empty == points.select("curve").distinct().count()
        ):
            break
    else:
        logger.warning(
            "After %d starts, only %d of the %d clusters have members.",
            len(_SEEDS),
            num_non_empty,
            clusters,
        )
    if model.summary.numIter >= _MAX_ITERATIONS:
        logger.warning("The clusters had not settled after %d passes.", _MAX_ITERATIONS)
    return model


def cluster_incidence_curves(
    spark: SparkSession,
    input_dir: str,
    settings: Settings = DEFAULTS,
    clusters: int = 5,
    min_cases: int = 100,
) -> DataFrame:
    """Cluster areas with at least `min_cases` cases by their normalised weekly incidence curves."""
    areas = DAILY_CASES.read(spark, input_dir).filter(
        F.col("entity") != settings.total_name
    )
    return cluster_curves(build_incidence_curves(areas, min_cases), clusters)
