"""K-means clustering of meters by daily load shape."""

import json

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.models.features import HOURS_PER_DAY, day_shapes, squared_distance
from meterflow.sources.folders import materialize

SEGMENTS = 6

_METERS_PER_TASK = 200_000
_MAX_ITERATIONS = 300
_CENTRE_DECIMALS = 13


def load_shape_clusters(readings: DataFrame, num_clusters: int = SEGMENTS) -> DataFrame:
    """Return each meter's k-means cluster, `distance` from the cluster mean, and `peak_share`.

    Clusters are numbered in order of their centroid's peak hour.
    """
    shapes = materialize(day_shapes(readings).filter(F.col("total") > 0), "day-shapes")
    centres = F.from_json(
        F.lit(json.dumps(_fit_centres(shapes, num_clusters))), "array<array<double>>"
    )
    candidates = F.transform(
        centres,
        lambda centre, i: F.struct(
            squared_distance("shape", centre), i.alias("number")
        ),
    )
    assignments = shapes.withColumn("cluster_no", F.array_min(candidates)["number"])
    sums = (
        F.sum(F.col("shape")[hour].cast("decimal(19,18)"))
        for hour in range(HOURS_PER_DAY)
    )
    mean_shape = F.array(*(total.cast("double") / F.count("*") for total in sums))
    cluster_means = assignments.groupBy("cluster_no").agg(mean_shape.alias("mean"))
    return assignments.join(F.broadcast(cluster_means), "cluster_no").select(
        "meter_id",
        F.array_max("shape").alias("peak_share"),
        "cluster_no",
        F.sqrt(squared_distance("shape", "mean")).alias("distance"),
    )


def _fit_centres(shapes: DataFrame, num_clusters: int) -> list[list[float]]:
    num_meters = shapes.count()
    if not num_meters:
        return []
    # K-means initialisation depends on partitioning and row order, so derive both from the data.
    partitioned = shapes.repartition(num_meters // _METERS_PER_TASK + 2, "meter_id")
    training_data = partitioned.sortWithinPartitions("meter_id").select(
        array_to_vector(F.col("shape")).alias("features")
    )
    model = KMeans(k=num_clusters, seed=1, maxIter=_MAX_ITERATIONS).fit(training_data)
    centres = (
        centre.round(_CENTRE_DECIMALS).tolist() for centre in model.clusterCenters()
    )
    return sorted(centres, key=lambda centre: (centre.index(max(centre)), centre))
