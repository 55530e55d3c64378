"""Segments of resources that are drawn on the same days of the week."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyard.session import run_concurrently
from tallyard.sources.scratch import stage

SHARE_COLUMNS = tuple(
    f"share_{day}" for day in ("mon", "tue", "wed", "thu", "fri", "sat", "sun")
)

# k-means can settle on a poor grouping, so the best of several starts is kept.
NUM_INITIALIZATIONS = 3
MAX_ITERATIONS = 100
ROWS_PER_TASK = 20_000
MAX_TASKS = 4_096


def build_weekday_profiles(
    resources: DataFrame, usage: DataFrame, min_draws: int
) -> DataFrame:
    """The share of each resource's draws on each weekday, where there are enough to tell."""
    weekday = F.weekday(F.to_date("date_used"))
    draws = F.count("*")
    shares = [
        (F.count_if(weekday == day) / draws).alias(name)
        for day, name in enumerate(SHARE_COLUMNS)
    ]
    profiles = (
        usage.where(F.col("quantity_used") > 0)
        .groupBy("res_id")
        .agg(draws.alias("draws"), *shares)
    )
    return profiles.where(F.col("draws") >= min_draws).join(
        resources.select("res_id"), "res_id"
    )


def with_segments(profiles: DataFrame, segments: int) -> DataFrame:
    """Add the ``segment`` that k-means finds for each profile."""
    points = stage(profiles).withColumn(
        "features", array_to_vector(F.array(*SHARE_COLUMNS))
    )
    count = points.count()
    if count == 0:
        return points.drop("features").withColumn("segment", F.lit(0))

    # The starting centres are sampled per partition. Laying the rows out by their own values
    # makes the grouping the same whatever the input files or the cluster look like.
    tasks = min(count // ROWS_PER_TASK + 1, MAX_TASKS)
    laid_out = points.repartition(tasks, "res_id").sortWithinPartitions("res_id")

    def fit(seed: int) -> KMeansModel:
        # The block solver fails when there are fewer distinct profiles than segments.
        means = KMeans(k=segments, seed=seed, maxIter=MAX_ITERATIONS, solver="row")
        return means.setPredictionCol("segment").fit(laid_out)

    models = run_concurrently(points.sparkSession, fit, range(NUM_INITIALIZATIONS))
    best = min(models, key=lambda model: round(model.summary.trainingCost / count, 9))
    return best.transform(points).drop("features")


def describe_segments(segmented: DataFrame) -> DataFrame:
    """Each segment's size and mean shares."""
    means = [F.avg(name).alias(name) for name in SHARE_COLUMNS]
    return segmented.groupBy("segment").agg(F.count("*").alias("resources"), *means)
