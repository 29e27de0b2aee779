"""Data quality checks and aggregate reports over the historian archive.

Where possible, samples are pre-aggregated per tag before the join with the asset table, so
high-volume tags do not skew the join.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from meterflow.functions.parsing import parse_unrounded
from meterflow.functions.text import is_blank, is_not_blank, keyword
from meterflow.historian.layouts import HISTORIAN
from meterflow.historian.samples import (
    parse_business_time,
    get_latest_assets,
    parse_precise_decimal,
    samples,
)
from meterflow.operators.frames import single_row_df, safe_ratio
from meterflow.operators.skew import join_dimension

WATER = "Water"


def check_column_lengths(
    archive: DataFrame, schema: StructType = HISTORIAN
) -> DataFrame:
    """Report max length, violations and blanks for each string column with a declared length."""
    limits = {
        field.name: field.metadata["length"]
        for field in schema
        if "length" in field.metadata and field.dataType == StringType()
    }

    def build_column_struct(name: str, *metrics: Column) -> Column:
        limit = F.lit(limits[name]).alias("declared_length")
        return F.struct(F.lit(name).alias("column_name"), limit, *metrics)

    column_structs = (
        build_column_struct(
            name,
            F.length(name).alias("length"),
            F.when(F.length(name) > limit, F.col(name)).alias("overlong"),
            is_blank(name).alias("blank"),
        )
        for name, limit in limits.items()
    )
    # Values within the limit form one group per column, so only oversized values are shuffled.
    length_stats = (
        archive.select(F.inline(F.array(*column_structs)))
        .groupBy("column_name", "declared_length", "overlong")
        .agg(
            F.max("length").alias("longest"),
            F.count("overlong").alias("too_long_rows"),
            F.count_if("blank").alias("blank_rows"),
        )
    )
    declared_columns = single_row_df(archive.sparkSession).select(
        F.inline(F.array(*map(build_column_struct, limits)))
    )
    return (
        length_stats.unionByName(declared_columns, allowMissingColumns=True)
        .groupBy("column_name", "declared_length")
        .agg(
            F.max("longest").alias("longest"),
            F.sum("too_long_rows").alias("too_long_rows"),
            F.count("overlong").alias("too_long_values"),
            F.sum("blank_rows").alias("blank_rows"),
        )
        .fillna(0, ["too_long_rows", "blank_rows"])
    )


def asset_coverage(archive: DataFrame, assets: DataFrame) -> DataFrame:
    """Report whether each archived tag and water asset has data and exactly one asset record."""
    archive_stats = (
        archive.filter(is_not_blank("itemfqn"))
        .groupBy("itemfqn")
        .agg(
            F.count("*").alias("data_rows"),
            F.max(parse_business_time()).alias("last_seen"),
        )
    )
    asset_stats = (
        assets.filter(is_not_blank("itemfqn"))
        .groupBy("itemfqn")
        .agg(
            F.count("*").alias("asset_rows"),
            F.bool_or(F.col("utility_type") == WATER).alias("is_water"),
        )
    )
    finding = (
        F.when(F.col("asset_rows") == 0, "no_asset")
        .when(F.col("data_rows") == 0, "no_data")
        .when(F.col("asset_rows") > 1, "several_assets")
        .otherwise("ok")
    )
    return (
        archive_stats.join(asset_stats, "itemfqn", "full_outer")
        .fillna(0, ["data_rows", "asset_rows"])
        .filter((F.col("data_rows") > 0) | F.col("is_water"))
        .select(
            "itemfqn", "data_rows", "asset_rows", "last_seen", finding.alias("finding")
        )
    )


def check_daily_limits(archive: DataFrame, assets: DataFrame) -> DataFrame:
    """Return each tag's daily min, max and counts of samples outside its asset's limits.

    An out-of-range count is null if the tag has no asset or the limit is not numeric.
    """
    limit_columns = {name: _parse_limit(name) for name in ("min_value", "max_value")}
    asset_limits = get_latest_assets(assets, list(limit_columns)).withColumns(
        limit_columns
    )
    raw_samples = archive.select(
        "itemfqn", "register_number", "business_date", "tag_value"
    )
    value = F.struct("tag_value", "unrounded")
    return (
        samples(join_dimension(raw_samples, asset_limits, ["itemfqn"]), *limit_columns)
        .groupBy("itemfqn", _business_day())
        .agg(
            F.count("*").alias("samples"),
            F.min("unrounded").alias("low_value"),
            F.max("unrounded").alias("high_value"),
            F.sum((value < F.col("min_value")).cast("long")).alias("below_min"),
            F.sum((value > F.col("max_value")).cast("long")).alias("above_max"),
        )
    )


def water_balance(archive: DataFrame, assets: DataFrame) -> DataFrame:
    """Compute water inflow, outflow and loss per property, system and day.

    The loss is null unless both inflow and outflow have samples.
    """
    asset_columns = ["utility_type", "property_id", "balance_in_out", "balance_system"]
    latest_assets = get_latest_assets(assets, asset_columns)
    balance_assets = (
        latest_assets.filter(
            (F.col("utility_type") == WATER) & F.col("property_id").isNotNull()
        )
        .select(
            "itemfqn",
            "property_id",
            "balance_system",
            keyword("balance_in_out").alias("side"),
        )
        .filter(F.col("side").isin("in", "out"))
    )
    by_tag_and_day = samples(archive).groupBy("itemfqn", _business_day())
    daily_totals = by_tag_and_day.agg(F.sum("tag_value").alias("gallons"))
    inflow, outflow = (
        F.sum(F.when(F.col("side") == s, F.col("gallons"))) for s in ("in", "out")
    )
    loss = inflow - outflow
    return (
        join_dimension(daily_totals, balance_assets, ["itemfqn"], "inner", salts=1)
        .groupBy("property_id", "balance_system", "business_day")
        .agg(
            F.coalesce(inflow.cast("double"), F.lit(0.0)).alias("gallons_in"),
            F.coalesce(outflow.cast("double"), F.lit(0.0)).alias("gallons_out"),
            loss.cast("double").alias("loss_gallons"),
            safe_ratio(loss, inflow).alias("loss_share"),
        )
    )


def lineage_rollup(archive: DataFrame, assets: DataFrame) -> DataFrame:
    """Roll up tag counts, sample counts and totals by asset hierarchy node and balance stage.

    Tags without a lineage path are grouped under the node `''` at depth 0.
    """
    by_tag = samples(archive).groupBy("itemfqn")
    tag_totals = by_tag.agg(
        F.count("*").alias("samples"), F.sum("tag_value").alias("total")
    )
    asset_lineage = get_latest_assets(assets, ["lineage", "balance_stage"])
    raw_segments = F.split(F.coalesce("lineage", F.lit("")), "/")
    segments = F.array_remove(
        F.transform(raw_segments, lambda segment: F.trim(segment)), ""
    )
    depths = F.sequence(F.least(F.size("pieces"), F.lit(1)), F.size("pieces"))
    node = F.array_join(F.slice("pieces", 1, F.col("depth")), "/")
    return (
        join_dimension(tag_totals, asset_lineage, ["itemfqn"], salts=1)
        .withColumn("pieces", segments)
        .withColumn("depth", F.explode(depths))
        .groupBy(node.alias("node"), "balance_stage", "depth")
        .agg(
            F.count("*").alias("tags"),
            F.sum("samples").alias("samples"),
            F.sum("total").cast("double").alias("total_value"),
        )
    )


def _parse_limit(column: str) -> Column:
    """Parse a limit into a (decimal, double) struct. The double breaks ties caused by rounding."""
    decimal = parse_precise_decimal(column)
    double = parse_unrounded(column)
    limit_struct = F.struct(decimal.alias("tag_value"), double.alias("unrounded"))
    return F.when(decimal.isNotNull(), limit_struct)


def _business_day() -> Column:
    return F.to_date("business_date").alias("business_day")
