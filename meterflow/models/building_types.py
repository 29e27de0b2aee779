"""Nearest-centroid classification of building types from daily load shapes."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.models.features import HOURS_PER_DAY, day_shapes, squared_distance
from meterflow.operators.frames import all_not_null, task_count
from meterflow.operators.skew import join_dimension
from meterflow.sources.folders import ScratchFolder

# The model has one centroid per type. Meters are joined to them in blocks of about this size.
TYPES_PER_BLOCK = 1_000

# Features are fixed-point integers, so that subtracting one meter from a centroid is exact.
_FEATURE_SCALE = 1_000_000


def infer_building_type(readings: DataFrame, meters: DataFrame) -> DataFrame:
    """Return each meter's `known_type` and the type with the nearest load shape centroid.

    Shapes are compared by Hellinger distance, which is sensitive to low-usage hours as well as
    peaks. Each meter is excluded from its own type's centroid (leave-one-out), so a different
    `predicted_type` suggests that the known type may be wrong.
    """
    features = F.transform(
        "shape", lambda share: F.round(F.sqrt(share) * _FEATURE_SCALE).cast("long")
    )
    labels = meters.select(
        "meter_id", F.col("location_building_type").alias("known_type")
    )
    scratch = ScratchFolder(readings.sparkSession, "building-types")
    examples = scratch.save(
        day_shapes(readings)
        .select("meter_id", features.alias("features"))
        .join(labels, "meter_id", "left")
    )
    feature_sums = F.array(
        *(F.sum(F.col("features")[hour]) for hour in range(HOURS_PER_DAY))
    )
    centres = scratch.save(
        examples.filter(all_not_null("known_type"))
        .groupBy(F.col("known_type").alias("type"))
        .agg(F.count("*").alias("members"), feature_sums.alias("sums"))
    )
    num_blocks = max(math.ceil(centres.count() / TYPES_PER_BLOCK), 1)
    centres_by_block = centres.groupBy(
        F.pmod(F.hash("type"), F.lit(num_blocks)).alias("block")
    )
    model = centres_by_block.agg(
        F.collect_list(F.struct("type", "members", "sums")).alias("centres")
    )
    replicated_examples = examples.withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))
    )
    nearest = F.min(F.array_min(F.transform("centres", _distance_and_type)))
    return (
        join_dimension(
            replicated_examples, model, ["block"], salts=task_count(examples)
        )
        .groupBy("meter_id", "known_type")
        .agg(nearest["type"].alias("predicted_type"))
    )


def _distance_and_type(centre: Column) -> Column:
    """Return the meter's squared distance to a leave-one-out centroid, and that centroid's type.

    The result is null if the type has no other meters.
    """
    is_member = centre["type"].eqNullSafe(F.col("known_type")).cast("int")
    peer_count = centre["members"] - is_member
    peer_mean = F.zip_with(
        centre["sums"],
        "features",
        lambda total, x: (total - is_member * x) / peer_count,
    )
    distance = squared_distance(peer_mean, "features")
    return F.when(
        peer_count > 0,
        F.struct(distance.alias("distance"), centre["type"].alias("type")),
    )
