"""Live tables built from radio messages, which may be duplicated, late or out of order."""

from collections.abc import Collection
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterflow.functions.clock import (
    HOUR,
    MINUTE,
    floor_time,
    interval,
    seconds_between,
)
from meterflow.functions.units import flow_in_gallons, has_known_unit
from meterflow.operators.frames import all_not_null
from meterflow.operators.series import merge_spans
from meterflow.operators.skew import join_dimension
from meterflow.sources.dated_table import UNDATED, PeriodsFrom
from meterflow.streaming.live_table import LiveTable, append_new_reads

LATENESS_THRESHOLD = HOUR
SESSION_GAP = 10 * MINUTE
SILENCE_THRESHOLD = HOUR


class DistrictDemand(LiveTable):
    """Gallons per district and 15-minute window, with a count of late-arriving reads.

    Reads are deduplicated into an append-only table, from which affected days are re-aggregated.
    """

    def __init__(self, spark: SparkSession, folder: str, meters: DataFrame) -> None:
        super().__init__(spark, folder)
        self._districts = meters.select("meter_id", "location_district")
        self._reads = self._ledger(
            "reads",
            """read_id long, meter_id string, flow_time timestamp_ntz, gallons decimal(28,12),
               late boolean, batch_id long""",
            dated_by="flow_time",
        )
        self._demand = self._table(
            "demand",
            """location_district string, flow_time timestamp_ntz, gallons double, read_count long,
               late_reads long""",
            dated_by="flow_time",
        )

    def select(self, df: DataFrame) -> DataFrame:
        return df.filter(has_known_unit() & all_not_null("flow", "read_time")).select(
            "read_id",
            "meter_id",
            floor_time("read_time").alias("flow_time"),
            flow_in_gallons().alias("gallons"),
            (
                F.col("received_at") - F.col("read_time") > interval(LATENESS_THRESHOLD)
            ).alias("late"),
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        affected_days = append_new_reads(self._reads, batch, batch_id)
        demand = (
            join_dimension(
                self._reads.read(affected_days), self._districts, ["meter_id"]
            )
            .groupBy("location_district", "flow_time")
            .agg(
                F.sum("gallons").cast("double").alias("gallons"),
                F.count("*").alias("read_count"),
                F.count_if("late").alias("late_reads"),
            )
        )
        self._demand.overwrite(demand, affected_days)

    def read(self) -> DataFrame:
        return self._demand.read()


class UsageSessions(LiveTable):
    """Sessions of positive flow per meter, with gaps of at most ten minutes between reads.

    Sessions are partitioned by end date. New reads can only extend or merge sessions that overlap
    the same or adjacent days, so a batch rewrites only the partitions where those sessions end.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self._reads = self._ledger(
            "reads",
            """read_id long, meter_id string, read_time timestamp_ntz, gallons decimal(28,12),
               batch_id long""",
            dated_by="read_time",
        )
        self._sessions = self._table(
            "sessions",
            """meter_id string, session_start timestamp_ntz, session_end timestamp_ntz,
               read_count long, gallons decimal(38,12), batch_id long""",
            dated_by="session_end",
        )

    def select(self, df: DataFrame) -> DataFrame:
        has_flow = (
            has_known_unit()
            & all_not_null("meter_id", "read_time")
            & (F.col("flow") > 0)
        )
        return df.filter(has_flow).select(
            "read_id", "meter_id", "read_time", flow_in_gallons().alias("gallons")
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        days = append_new_reads(self._reads, batch, batch_id)
        if not days:
            return
        affected_days = {*days, *self._sessions.periods_of(self._sessions_near(days))}
        is_current_batch = F.col("batch_id") == batch_id
        # Avoid double counting on replay: a session with this batch ID means it was already applied.
        if not self._sessions.read(affected_days).filter(is_current_batch).isEmpty():
            return

        bounds = dict.fromkeys(("session_start", "session_end"), F.col("read_time"))
        incoming = self._reads.read(days).filter(is_current_batch)
        incoming = incoming.withColumns({**bounds, "read_count": F.lit(1)}).drop(
            "read_id", "read_time"
        )
        aggregations = {"read_count": F.sum, "gallons": F.sum, "batch_id": F.max}
        self._sessions.rewrite(
            affected_days,
            lambda existing: merge_spans(
                existing.unionByName(incoming),
                ["meter_id"],
                *bounds,
                SESSION_GAP,
                aggregations
            ),
        )

    def read(self) -> DataFrame:
        sessions = self._sessions.read().drop("batch_id")
        return sessions.withColumn("gallons", F.col("gallons").cast("double"))

    def _sessions_near(self, days: Collection[str]) -> DataFrame:
        dates = sorted(map(date.fromisoformat, days))
        lower_bound = F.to_date("session_start") - 1
        upper_bound = F.to_date("session_end") + 1
        candidates = self._sessions.read(PeriodsFrom(str(dates[0] - timedelta(days=1))))
        return candidates.filter(
            F.exists(F.lit(dates), lambda day: day.between(lower_bound, upper_bound))
        )


class SilentMeters(LiveTable):
    """Gaps of over an hour in each meter's messages. An ongoing gap has a null `resumed_at`.

    Messages are stored only as spans of continuous activity, partitioned by the start date of the
    next span. An ongoing gap is measured up to the latest message from any meter.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self._contacts = self._table(
            "contacts",
            """meter_id string, heard_from timestamp_ntz, silent_from timestamp_ntz,
               resumed_at timestamp_ntz""",
            dated_by="resumed_at",
        )
        self._silences = self._table(
            "silences",
            """meter_id string, silent_from timestamp_ntz, resumed_at timestamp_ntz,
               silent_minutes double""",
            dated_by="resumed_at",
        )

    def select(self, df: DataFrame) -> DataFrame:
        # Keep null meter IDs as their own series: they still advance the latest message time.
        return df.select("meter_id", "received_at")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        first_day = batch.agg(F.to_date(F.min("received_at"))).first()[0]
        if first_day is None:
            return
        affected_days = PeriodsFrom(str(first_day))
        bounds = dict.fromkeys(("heard_from", "silent_from"), F.col("received_at"))
        incoming = batch.withColumns(bounds).drop("received_at")

        def merge_activity_spans(existing: DataFrame) -> DataFrame:
            spans = existing.drop("resumed_at").unionByName(incoming)
            meter_window = Window.partitionBy("meter_id").orderBy("heard_from")
            merged = merge_spans(spans, ["meter_id"], *bounds, SILENCE_THRESHOLD)
            return merged.withColumn(
                "resumed_at", F.lead("heard_from").over(meter_window)
            )

        self._contacts.rewrite(affected_days, merge_activity_spans)

        max_received_at = (
            self._contacts.read(PeriodsFrom(UNDATED)).agg(F.max("silent_from")).scalar()
        )
        gap_seconds = seconds_between(
            "silent_from", F.coalesce("resumed_at", max_received_at)
        )
        gaps = (
            self._contacts.read(affected_days)
            .filter(all_not_null("meter_id") & (gap_seconds > SILENCE_THRESHOLD))
            .withColumn("silent_minutes", gap_seconds / MINUTE)
        )
        self._silences.overwrite(gaps, affected_days)

    def read(self) -> DataFrame:
        return self._silences.read()
