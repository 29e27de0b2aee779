"""Audits of the rows that loading delivered reports drops, overwrites or would change."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterflow.functions.clock import HOUR, interval
from meterflow.functions.text import is_blank
from meterflow.operators.cleaning import is_complete, parsed_values
from meterflow.operators.dedup import keep_max_per_key, latest_readings
from meterflow.operators.frames import evaluate_once, all_not_null, sum_columns
from meterflow.operators.merge import join_by_key
from meterflow.operators.zones import to_utc, with_zone
from meterflow.schema import KEY, PAYLOAD, PAYLOAD_THROUGH_FLOW

# 2^14 registers give a standard error below one percent.
_HLL_LG_CONFIG_K = 14


def report_quality(delivered: DataFrame) -> DataFrame:
    """Count each report's rows by outcome: incomplete, invalid, duplicate or loaded."""
    parsed_cols = parsed_values()
    validated = evaluate_once(
        delivered,
        {
            **parsed_cols,
            "complete": is_complete(delivered),
            "defaulted": is_blank("current_leak_rate"),
        },
    ).withColumn("usable", F.col("complete") & all_not_null(*parsed_cols))
    complete = F.col("complete")
    usable = F.col("usable")
    key_if_usable = [F.when(usable, F.col(name)).alias(name) for name in KEY]
    per_key = validated.groupBy("report_id", complete, usable, *key_if_usable).agg(
        F.count("*").alias("rows"),
        F.count_if(usable & F.col("defaulted")).alias("defaulted"),
    )

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("rows")).otherwise(0))

    return per_key.groupBy("report_id").agg(
        F.sum("rows").alias("total_rows"),
        count_rows_where(~complete).alias("incomplete_rows"),
        count_rows_where(complete & ~usable).alias("invalid_rows"),
        (count_rows_where(usable) - F.count_if(usable)).alias("duplicate_rows"),
        F.count_if(usable).alias("loaded_rows"),
        F.sum("defaulted").alias("defaulted_rows"),
        F.min("flow_time").alias("first_time"),
        F.max("flow_time").alias("last_time"),
    )


def preview_upsert(readings: DataFrame, stored: DataFrame) -> DataFrame:
    """Preview an upsert, classifying each delivered key as insert, update or unchanged.

    Each stored row yields a bitmask of the columns that would change. The masks are ORed per key.
    """
    existing = stored.filter(all_not_null(*KEY)).select(
        *KEY, F.struct(*PAYLOAD).alias("old")
    )
    change_mask = sum_columns(
        F.when(F.col("old")[name].eqNullSafe(F.col(name)), 0).otherwise(1 << bit)
        for bit, name in enumerate(PAYLOAD)
    )
    changed_cols = (
        F.when(F.getbit("changes", F.lit(bit)) == 1, name)
        for bit, name in enumerate(PAYLOAD)
    )
    action = (
        F.when(F.col("matched_rows") == 0, "insert")
        .when(F.col("changes") != 0, "update")
        .otherwise("unchanged")
    )
    return (
        join_by_key(existing, latest_readings(readings), KEY, "right")
        .groupBy(*KEY)
        .agg(
            F.count("old").alias("matched_rows"),
            F.bit_or(change_mask).alias("changes"),
            F.max("old.flow").alias("old_flow"),
            F.max("flow").alias("new_flow"),
        )
        .select(
            *KEY,
            action.alias("merge_action"),
            "matched_rows",
            F.when(action == "update", F.concat_ws(",", *changed_cols)).alias(
                "changed_columns"
            ),
            "old_flow",
            "new_flow",
        )
    )


def find_key_collisions(readings: DataFrame) -> DataFrame:
    """Return gallons lost on load per location because the key omits meter and register."""
    source_cols = ("register_number", "meter_id")
    per_key = (
        keep_max_per_key(readings, [*KEY, *source_cols], ["delivered_at", "flow"])
        .groupBy(*KEY)
        .agg(
            F.count("*").alias("sources"),
            F.sum("flow").alias("total"),
            F.max(F.struct(*source_cols, "flow"))["flow"].alias("kept"),
        )
    )
    return (
        per_key.filter(F.col("sources") > 1)
        .groupBy("account_id", "location_name")
        .agg(
            F.count("*").alias("colliding_keys"),
            F.sum(F.col("sources") - 1).alias("lost_readings"),
            F.sum("kept").cast("double").alias("kept_gallons"),
            F.sum(F.col("total") - F.col("kept")).cast("double").alias("lost_gallons"),
        )
    )


def repeated_hour_losses(readings: DataFrame, meters: DataFrame) -> DataFrame:
    """Return gallons lost on load per location and day when an hour repeats at the end of DST.

    Both occurrences of the hour share local timestamps, so a load keeps only the larger flow.
    They are distinguished by encoder read and flow within each register's latest delivery.
    """
    time = F.col("flow_time")
    is_repeated_hour = to_utc(time + interval(HOUR)) - to_utc(time) > interval(HOUR)
    register_key = [*KEY, "meter_id", "register_number"]
    register_reads = readings.select(
        *register_key, "delivered_at", "encoder_read", "flow"
    )
    per_delivery = (
        with_zone(register_reads, meters)
        .filter(is_repeated_hour)
        .distinct()
        .groupBy(*register_key, "delivered_at")
        .agg(
            (F.count("*") - 1).alias("lost"),
            (F.sum("flow") - F.max("flow")).alias("gallons"),
        )
    )
    return (
        keep_max_per_key(
            per_delivery, register_key, ["delivered_at", "lost", "gallons"]
        )
        .filter(F.col("lost") > 0)
        .groupBy("account_id", "location_name", F.to_date(time).alias("flow_date"))
        .agg(
            F.sum("lost").alias("lost_readings"),
            F.sum("gallons").cast("double").alias("lost_gallons"),
        )
    )


def build_revision_history(readings: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of the flow values delivered for each key.

    Rows are deduplicated first, so the window sorts only one row per key and delivery.
    """
    key_window = Window.partitionBy(*KEY).orderBy("delivered_at")
    return (
        keep_max_per_key(readings, [*KEY, "delivered_at"], PAYLOAD_THROUGH_FLOW)
        .withColumn("is_new", ~F.col("flow").eqNullSafe(F.lag("flow").over(key_window)))
        .filter("is_new")
        .select(
            *KEY,
            F.row_number().over(key_window).alias("version_no"),
            "flow",
            F.col("delivered_at").alias("valid_from"),
            F.lead("delivered_at").over(key_window).alias("valid_to"),
        )
    )


def delivery_lag(readings: DataFrame) -> DataFrame:
    """Count first deliveries and corrections by how many weeks late they arrived.

    Use this to size the refresh lookback window, since a refresh misses data that arrives later.
    """
    weeks_late = F.floor(
        F.datediff(F.to_date("valid_from"), F.to_date("flow_time")) / 7
    )
    return (
        build_revision_history(readings)
        .groupBy(weeks_late.alias("weeks_late"))
        .agg(
            F.count_if(F.col("version_no") == 1).alias("first_deliveries"),
            F.count_if(F.col("version_no") > 1).alias("corrections"),
        )
    )


def reconcile(readings: DataFrame, stored: DataFrame) -> DataFrame:
    """Reconcile delivered keys and flows with the stored table, per account and day.

    Both sides are unioned and reduced to one flow each per key in one aggregation, avoiding a join.
    """
    reported_flow = F.col("reported")
    stored_flow = F.col("held")
    combined = readings.select(
        *KEY, F.struct("delivered_at", *PAYLOAD_THROUGH_FLOW).alias("delivery")
    )
    combined = combined.unionByName(
        stored.filter(all_not_null(*KEY, "flow")).select(*KEY, "flow"),
        allowMissingColumns=True,
    )
    return (
        combined.groupBy(*KEY)
        .agg(F.max("delivery")["flow"].alias("reported"), F.max("flow").alias("held"))
        .groupBy("account_id", F.to_date("flow_time").alias("flow_date"))
        .agg(
            F.count_if(stored_flow.isNull()).alias("only_reported"),
            F.count_if(reported_flow.isNull()).alias("only_stored"),
            F.count_if(reported_flow == stored_flow).alias("same_flow"),
            F.count_if(reported_flow != stored_flow).alias("other_flow"),
            F.sum(reported_flow).cast("double").alias("reported_gallons"),
            F.sum(stored_flow).cast("double").alias("stored_gallons"),
        )
        .fillna(0.0, ["reported_gallons", "stored_gallons"])
    )


def estimate_distinct_coverage(readings: DataFrame) -> DataFrame:
    """Estimate the distinct endpoints and keys that deliveries cover, per day, month and overall.

    A single scan builds daily HyperLogLog sketches, which are merged for the longer periods.
    """
    sketch_inputs = {"endpoints": F.col("endpoint_sn"), "readings": F.xxhash64(*KEY)}
    daily_sketches = readings.groupBy(F.to_date("flow_time").alias("day")).agg(
        F.count("*").alias("rows"),
        *(
            F.hll_sketch_agg(value, _HLL_LG_CONFIG_K).alias(name)
            for name, value in sketch_inputs.items()
        ),
    )
    periods_expr = "stack(3, 'day', day, 'month', trunc(day, 'month'), 'all', NULL)"
    return (
        daily_sketches.selectExpr("*", f"{periods_expr} AS (grain, period_start)")
        .groupBy("grain", "period_start")
        .agg(
            F.sum("rows").alias("delivered_rows"),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in sketch_inputs
            ),
        )
    )
