"""Deduplicate and compact the readings table after overlapping loads."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from meterflow.operators.dedup import keep_max_per_key
from meterflow.operators.frames import all_not_null
from meterflow.plans.site import Site
from meterflow.schema import KEY, PAYLOAD
from meterflow.sources.dated_table import ALL_PERIODS
from meterflow.sources.readings_table import readings_table


def compact(spark: SparkSession, site: Site) -> None:
    """Deduplicate by key, keeping the greatest payload, and quarantine rows with a null key.

    An upsert can never match a null key. Such rows are written to the `keyless` quarantine table
    before they are removed from the readings table, so an interruption loses no data and a retry
    adds no duplicates. Each day is also rebucketed to suit its data volume.
    """
    table = readings_table(spark, site.table)
    null_key_df = table.read().filter(~all_not_null(*KEY))
    quarantine = readings_table(spark, f"{site.quarantine}/keyless")
    quarantine.rewrite(
        ALL_PERIODS, lambda held: held.exceptAll(null_key_df).unionByName(null_key_df)
    )
    table.condense(_dedup_by_key)


def _dedup_by_key(within: Sequence[str], held: DataFrame) -> DataFrame:
    return keep_max_per_key(
        held.filter(all_not_null(*KEY)), (*within, *KEY), [*PAYLOAD, "delivered_at"]
    )
