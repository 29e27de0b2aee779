"""Live tables built from delivered reports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.functions.clock import HOUR, seconds_between
from meterflow.functions.parsing import parse_time
from meterflow.functions.text import is_not_blank
from meterflow.operators.cleaning import parse_valid_readings
from meterflow.operators.dedup import keep_max_per_key
from meterflow.operators.frames import cached, all_not_null
from meterflow.operators.merge import merge_upsert
from meterflow.schema import KEY, PAYLOAD_THROUGH_FLOW
from meterflow.streaming.live_table import LiveTable


class DailyTotals(LiveTable):
    """Reading counts and gallons per account and day, with corrections replacing earlier values.

    A state table holds the latest flow for each key. Each batch is upserted into the affected
    partitions and the totals for its locations are recomputed, so a total can decrease as well as
    increase.
    """

    _LOCATION = ("account_id", "location_name")
    _RANKING = ("delivered_at", *PAYLOAD_THROUGH_FLOW)

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self._flows = self._table(
            "flows",
            """account_id string, location_name string, flow_time timestamp_ntz,
               delivered_at timestamp_ntz, register_number string, meter_id string,
               endpoint_sn string, flow decimal(20,6)""",
            dated_by="flow_time",
            grain="week",
            bucketed_by=self._LOCATION,
        )
        self._totals = self._table(
            "totals",
            """account_id string, location_name string, flow_date date, readings long,
               gallons decimal(30,6)""",
            dated_by="flow_date",
            grain="week",
            bucketed_by=self._LOCATION,
        )

    def select(self, df: DataFrame) -> DataFrame:
        return parse_valid_readings(df).select(*KEY, *self._RANKING)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        def upsert(
            partition_cols: Sequence[str], existing: DataFrame, incoming: DataFrame
        ) -> DataFrame:
            merge_key = (*partition_cols, *KEY)
            latest = keep_max_per_key(incoming, merge_key, self._RANKING)
            return merge_upsert(
                existing, latest, merge_key, version="delivered_at", hot_rows=None
            )

        self._flows.merge(batch, upsert)
        group_cols = [*self._LOCATION, "flow_date"]
        flows = self._flows.read_around(batch).withColumn(
            "flow_date", F.to_date("flow_time")
        )
        totals = flows.groupBy(group_cols).agg(
            F.count("*").alias("readings"), F.sum("flow").alias("gallons")
        )
        with cached(totals):
            self._totals.rewrite_around(
                totals,
                lambda existing: existing.join(totals, group_cols, "anti").union(
                    totals
                ),
            )

    def read(self) -> DataFrame:
        per_account = self._totals.read().groupBy("account_id", "flow_date")
        return per_account.agg(
            F.sum("readings").alias("readings"),
            F.sum("gallons").cast("double").alias("gallons"),
        )


class LeakAlerts(LiveTable):
    """One alert per meter and leak, from the first delivery to report it and never retracted."""

    _LEAK = ("meter_id", "leak_start")
    _FIRST_REPORT = ("alerted_at", "first_flow_time", "leak_rate", "account_id")

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self._alerts = self._table(
            "alerts",
            """meter_id string, leak_start timestamp_ntz, account_id string,
               alerted_at timestamp_ntz, first_flow_time timestamp_ntz, leak_rate decimal(20,6),
               delay_hours double""",
            dated_by="leak_start",
            grain="week",
            bucketed_by=["meter_id"],
        )

    def select(self, df: DataFrame) -> DataFrame:
        flagged = parse_valid_readings(
            df.filter(is_not_blank("current_leak_start_date"))
        )
        leak_events = flagged.filter(F.col("current_leak_rate") > 0).select(
            "meter_id",
            parse_time("current_leak_start_date").alias("leak_start"),
            F.col("delivered_at").alias("alerted_at"),
            F.col("flow_time").alias("first_flow_time"),
            F.col("current_leak_rate").alias("leak_rate"),
            "account_id",
        )
        return leak_events.filter(all_not_null("leak_start"))

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        def keep_earliest_alerts(existing: DataFrame) -> DataFrame:
            return (
                batch.unionByName(existing.drop("delay_hours"))
                .groupBy(*self._LEAK)
                .agg(F.min(F.struct(*self._FIRST_REPORT)).alias("first"))
                .select(*self._LEAK, "first.*")
                .withColumn(
                    "delay_hours", seconds_between("leak_start", "alerted_at") / HOUR
                )
            )

        self._alerts.rewrite_around(batch, keep_earliest_alerts)

    def read(self) -> DataFrame:
        return self._alerts.read()
