"""Test model accuracy on held-out sample data and on small synthetic series with known results."""

import math
from datetime import date, timedelta
from random import Random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from meterflow.catalog import all_queries
from meterflow.models import queries
from meterflow.models.anomalies import anomaly_scores
from meterflow.models.batteries import forecast_battery_life
from meterflow.models.building_types import infer_building_type
from meterflow.models.change_points import detect_usage_segments
from meterflow.models.demand import forecast_last_day
from meterflow.models.features import day_shapes
from meterflow.models.leak_screen import score_leak_days
from meterflow.models.outages import estimate_long_gaps
from meterflow.operators.dedup import meter_flows
from meterflow.sources.datasets import load, load_all
from tests.support import (
    assert_rows,
    ts,
    make_df,
    collect_rows,
    settings,
    stored,
    collect_values,
)

MONDAY = ts("2024-01-01")
MODEL_QUERIES = [
    query for query in all_queries().values() if query.__module__ == queries.__name__
]


@pytest.fixture(scope="module")
def sample(data_root) -> str:
    return str(data_root / "sf0.1")


def series(meter_id, days, flow_fn, **columns):
    """Yield 15-minute readings, calling `flow_fn` and each of `columns` with (day, hour)."""
    for step in range(96 * days):
        day_and_hour = (step // 96, step % 96 // 4)
        yield {
            "meter_id": meter_id,
            "endpoint_sn": meter_id,
            "flow_time": MONDAY + step * timedelta(minutes=15),
            "flow": round(flow_fn(*day_and_hour), 2),
            **{name: value_fn(*day_and_hour) for name, value_fn in columns.items()},
        }


def office(day, hour):
    return (10 if day % 7 < 5 else 2) if 8 <= hour < 18 else 0


def make_meters_df(spark, types):
    schema = "meter_id string, location_building_type string, dials int, service_point_route string"
    return make_df(
        spark, schema, [(meter, label, 5, "R1") for meter, label in types.items()]
    )


@pytest.mark.parametrize("model", MODEL_QUERIES, ids=lambda model: model.__name__)
def test_edge_case_results_are_finite_and_independent_of_partitioning(
    spark, awkward_dir, model
):
    rows = collect_rows(model(spark, str(awkward_dir)))
    assert rows
    assert all(
        math.isfinite(value)
        for row in rows
        for value in row
        if isinstance(value, float)
    )
    shuffle_conf = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.adaptive.enabled": "false",
    }
    with settings(spark, shuffle_conf):
        assert_rows(model(spark, str(awkward_dir)), rows)


def test_forecast_beats_baseline_on_held_out_days(spark, sample):
    hours = queries.forecast_hourly_demand(spark, sample).toPandas()
    error = (
        hours[["predicted_rate", "baseline_rate"]]
        .sub(hours.actual_rate, axis=0)
        .abs()
        .sum()
    )
    assert hours.meter_id.nunique() >= 100
    assert hours.predicted_rate.min() >= 0
    assert error.predicted_rate <= 0.7 * error.baseline_rate


def test_forecast_excludes_held_out_day_from_training(spark):
    readings = stored(
        spark,
        *series("usual", 3, office),
        *series("burst", 3, lambda day, hour: 500 if day == 2 else office(day, hour)),
        *series("too short", 2, office),
    )
    hours = forecast_last_day(readings).toPandas()
    hours = hours.set_index(["meter_id", "hour_start"]).sort_index()
    assert len(hours) == 48
    assert hours.predicted_rate["usual"].equals(hours.predicted_rate["burst"])
    assert set(hours.actual_rate["burst"]) == {2000}
    assert hours.baseline_rate.to_numpy() == pytest.approx(400 / 24)


def test_leak_classifier_meets_auc_threshold_on_held_out_meters(spark, sample):
    days = queries.leak_day_classifier(spark, sample).toPandas()
    num_flagged = days.flagged.sum()
    u_statistic = (
        days.leak_score.rank()[days.flagged].sum() - num_flagged * (num_flagged + 1) / 2
    )
    assert days.leak_score.between(0, 1).all()
    assert u_statistic / num_flagged / (len(days) - num_flagged) >= 0.85


def test_meter_leak_scores_are_independent_of_own_labels(spark):
    def get_leak_scores(leak_rate):
        rows = list(
            series("tested", 2, lambda *_: 1, current_leak_rate=lambda *_: leak_rate)
        )
        for i in range(6):
            rows += series(
                f"leaky {i}", 2, lambda *_: 1, current_leak_rate=lambda *_: 4
            )
            rows += series(f"sound {i}", 2, office)
        scored = score_leak_days(stored(spark, *rows))
        return collect_values(scored.where("meter_id = 'tested'"), "leak_score")

    unflagged_scores = get_leak_scores(leak_rate=0)
    assert unflagged_scores == get_leak_scores(leak_rate=4)
    assert min(unflagged_scores) > 0.9


def test_building_type_inference_meets_accuracy_threshold_on_held_out_meters(
    spark, sample
):
    meters = queries.infer_building_type(spark, sample).toPandas()
    labeled = meters.dropna(subset="known_type")
    assert set(meters.predicted_type) <= set(labeled.known_type)
    assert len(labeled) >= 300
    assert (labeled.known_type == labeled.predicted_type).mean() >= 0.75


def test_building_type_inference_excludes_own_label(spark):
    flow_fns = {
        "a": office,
        "b": office,
        "untyped": office,
        "alone": lambda _, hour: hour == 4,
    }
    rows = [
        row for meter, flow_fn in flow_fns.items() for row in series(meter, 1, flow_fn)
    ]
    readings = stored(spark, *rows)
    meters = make_meters_df(
        spark, {"a": "Office", "b": "Office", "alone": "Irrigation"}
    )
    assert (
        collect_values(infer_building_type(readings, meters), "predicted_type")
        == ["Office"] * 4
    )
    single_label_result = infer_building_type(
        readings, meters.where("meter_id = 'alone'")
    )
    assert collect_values(single_label_result, "predicted_type") == [
        None,
        *["Irrigation"] * 3,
    ]


def test_load_shape_clusters_are_compact_and_converged(spark, sample):
    readings = load(spark, sample, "stored_readings")
    clustered = queries.load_shape_clusters(spark, sample).join(
        day_shapes(readings), "meter_id"
    )
    meters = clustered.toPandas()
    shapes = np.stack(meters["shape"])
    labels = meters.cluster_no.to_numpy()
    centroids = np.stack([shapes[labels == label].mean(axis=0) for label in range(6)])
    distances = np.linalg.norm(shapes[:, None] - centroids, axis=2)
    assert meters.distance.to_numpy() == pytest.approx(
        distances[np.arange(len(shapes)), labels]
    )
    assert (distances.argmin(axis=1) == labels).mean() >= 0.99
    assert (meters.distance**2).sum() <= 0.65 * (
        (shapes - shapes.mean(axis=0)) ** 2
    ).sum()


def test_day_shapes_ignore_scale_and_backflow(spark):
    readings = stored(
        spark,
        *series("large", 1, lambda day, hour: 100 * office(day, hour) or -5),
        *list(series("unfinished", 1, office))[:-4],
    )
    assert collect_values(day_shapes(readings), "shape") == [
        [0] * 8 + [0.1] * 10 + [0] * 6
    ]


def test_anomalies_are_ranked_with_reasons_and_holidays_are_downweighted(spark):
    rng, holiday = Random(5), 15

    def make_meter_series(meter_id, flow_on_day_9=office, **columns):
        def noisy_flow(day, hour):
            flow = (flow_on_day_9 if day == 9 else office)(day, hour)
            return flow * rng.uniform(0.9, 1.1) * (0.1 if day == holiday else 1)

        return series(meter_id, 21, noisy_flow, **columns)

    meters = {
        "burst": make_meter_series("burst", lambda day, hour: 10 * office(day, hour)),
        "closed": make_meter_series(
            "closed", lambda day, hour: 0.1 * office(day, hour)
        ),
        "leak": make_meter_series(
            "leak", lambda day, hour: max(office(day, hour), 2.5)
        ),
        "tamper": make_meter_series(
            "tamper", endpoint_status=lambda d, _: "Tamper" if d == 9 else "Active"
        ),
        **{f"plain {i}": make_meter_series(f"plain {i}") for i in range(3)},
    }
    readings = stored(spark, *(row for rows in meters.values() for row in rows))
    scored = anomaly_scores(
        readings, make_meters_df(spark, dict.fromkeys(meters, "Office"))
    )
    days = scored.toPandas().sort_values("anomaly_rank")
    assert list(days.anomaly_rank) == list(range(1, 7 * 21 + 1))
    assert days.anomaly_score.is_monotonic_decreasing

    is_holiday = days.flow_date == date(2024, 1, 1 + holiday)
    anomalies = days[~is_holiday & (days.main_reason != "ordinary")].set_index(
        "meter_id"
    )
    assert anomalies.main_reason.to_dict() == {
        "burst": "high_use",
        "closed": "low_use",
        "leak": "base_flow",
        "tamper": "device_fault",
    }
    assert (
        anomalies.anomaly_score["closed"] > 1.5 * days[is_holiday].anomaly_score.max()
    )


def test_stopped_meter_is_first_flagged_on_day_flow_stops(spark):
    readings = stored(
        spark, *series("stops", 21, lambda day, hour: office(day, hour) * (day < 4))
    )
    scored = anomaly_scores(readings, make_meters_df(spark, {}))
    anomalies = collect_rows(
        scored.where("main_reason != 'ordinary'"), "flow_date", "main_reason"
    )
    assert anomalies[0] == (date(2024, 1, 5), "low_use")


def test_only_sustained_changes_start_new_segments(spark):
    rng = Random(6)
    flow_fns = {
        "steady": office,
        "brief burst": lambda day, hour: office(day, hour) + 30 * (15 <= day < 19),
        "repaired": lambda day, hour: office(day, hour) + 5 * (day < 17),
        "night shift": lambda day, hour: office(
            day, hour if day < 16 else (hour + 12) % 24
        ),
        "came and went": lambda day, hour: office(day, hour)
        * (4 if 10 <= day < 24 else 1),
    }
    rows = [
        row for meter, flow_fn in flow_fns.items() for row in series(meter, 35, flow_fn)
    ]
    noisy_rows = (
        {**row, "flow": round(row["flow"] * rng.uniform(0.5, 1.5), 2)} for row in rows
    )
    segments = detect_usage_segments(stored(spark, *noisy_rows))
    assert_rows(
        segments.where("segment_no > 1").select("meter_id", "first_date", "change"),
        [
            ("repaired", date(2024, 1, 18), "drop"),
            ("night shift", date(2024, 1, 17), "pattern"),
            ("came and went", date(2024, 1, 11), "rise"),
            ("came and went", date(2024, 1, 25), "drop"),
        ],
    )
    assert sum(collect_values(segments, "days")) == 5 * 35


def test_detects_most_change_points_injected_into_sample_data(spark, sample):
    readings = load(spark, sample, "stored_readings")
    day = F.unix_date(F.to_date("flow_time"))
    stats = readings.groupBy("meter_id").agg(
        F.median(day).alias("middle"), F.count("*").alias("n")
    )
    injected = stats.where("n >= 96 * 10 AND meter_id IS NOT NULL")
    doubled = readings.join(injected, "meter_id").withColumn(
        "flow", F.col("flow") * F.when(day >= F.col("middle"), 2).otherwise(1)
    )
    changes = (
        detect_usage_segments(doubled)
        .where("segment_no > 1")
        .join(injected, "meter_id")
    )
    within_tolerance = F.abs(F.unix_date("first_date") - F.col("middle")) <= 2
    matches = collect_values(changes.withColumn("near", within_tolerance), "near")
    assert matches.count(True) >= 0.7 * injected.count()
    assert matches.count(False) <= 0.15 * injected.count()


def test_long_gap_estimates_follow_profile_and_sum_to_encoder_delta(spark):
    def wednesday_peak_flow(day, hour):
        return office(day, hour) * (3 if day == 2 else 1)

    def make_series_with_outage(meter, meter_sn_fn):
        total_flow = 99_000
        for row in series(meter, 5, wednesday_peak_flow, meter_sn=meter_sn_fn):
            total_flow += row["flow"]
            if row["flow_time"].day != 3:
                yield {
                    **row,
                    "encoder_read": str(total_flow % 10**5),
                    "register_resolution": "1",
                }

    readings = stored(
        spark,
        *make_series_with_outage("wrapped", lambda *_: "s"),
        *make_series_with_outage("replaced", lambda day, _: str(day > 2)),
    )
    estimates = estimate_long_gaps(
        readings, make_meters_df(spark, {"wrapped": None, "replaced": None})
    )
    assert_rows(
        estimates.select("meter_id", "flow_time", "flow", "basis"),
        [
            (meter, row["flow_time"] + timedelta(days=2), factor * row["flow"], basis)
            for meter, factor, basis in [
                ("wrapped", 3.0, "dials"),
                ("replaced", 1.0, "profile"),
            ]
            for row in series(meter, 1, office)
        ],
    )


def test_gap_estimates_beat_uniform_baseline_on_held_out_readings(spark, sample):
    readings, meters = load_all(spark, sample, "stored_readings", "meters")
    is_held_out = F.weekday(F.to_date("flow_time")) == 2
    actuals = meter_flows(readings.where(is_held_out)).withColumnRenamed(
        "flow", "truth"
    )
    estimates = estimate_long_gaps(readings.where(~is_held_out), meters).where(
        "basis = 'dials'"
    )
    slots = (
        estimates.join(actuals, ["meter_id", "flow_time"])
        .toPandas()
        .astype({"truth": float})
    )
    baseline = slots.groupby(["meter_id", "gap_start"]).flow.transform("mean")
    assert slots.flow.sum() == pytest.approx(slots.truth.sum(), rel=0.01)
    assert (slots.flow - slots.truth).abs().sum() < 0.7 * (
        baseline - slots.truth
    ).abs().sum()


def forecast_batteries(spark, transitions, days=30):
    """Forecast battery life from daily readings, given each endpoint's (fair_day, low_day)."""
    rows = [
        {
            "endpoint_sn": str(endpoint),
            "flow_time": MONDAY + timedelta(days=day),
            "battery_level": (
                "Good" if day < fair_day else "Fair" if day < low_day else " LOW"
            ),
        }
        for endpoint, (fair_day, low_day) in enumerate(transitions)
        for day in range(days)
    ]
    return forecast_battery_life(
        stored(spark, *rows), make_meters_df(spark, {"m1": None})
    ).toPandas()


def test_battery_forecast_recovers_known_lifetimes_from_censored_histories(spark):
    rng = Random(7)
    durations = ((rng.expovariate(1 / 40), rng.expovariate(1 / 20)) for _ in range(600))
    forecasts = forecast_batteries(
        spark, [(good, good + fair) for good, fair in durations]
    )
    days_left = forecasts.groupby("battery_level").days_left.mean().to_dict()
    assert days_left == pytest.approx({"good": 60, "fair": 20, "low": 0}, rel=0.15)
    assert (
        (forecasts.low_date > date(2024, 1, 30)) == (forecasts.battery_level != "low")
    ).all()
    assert set(forecasts.service_point_route) == {"R1"}


def test_battery_forecast_accounts_for_time_spent_at_fair_level(spark):
    rng = Random(8)
    fair_starts = [rng.uniform(1, 60) for _ in range(400)]
    transitions = [(start, start + rng.gauss(20, 2)) for start in fair_starts]
    fair = forecast_batteries(spark, transitions, days=61).query(
        "battery_level == 'fair'"
    )
    actuals = fair.endpoint_sn.map(lambda endpoint: transitions[int(endpoint)][1] - 60)
    assert (fair.days_left - actuals).abs().mean() < 0.5 * (
        actuals - actuals.mean()
    ).abs().mean()


def test_battery_forecast_supports_far_future_dates(spark):
    forecasts = forecast_batteries(spark, [(math.inf, math.inf)] * 700, days=60)
    assert forecasts.days_left.min() > 40_000
    assert all(day > date(2130, 1, 1) for day in forecasts.low_date)


def test_battery_forecast_is_no_worse_than_level_baseline_on_held_out_days(
    spark, sample
):
    readings, meters = load_all(spark, sample, "stored_readings", "meters")
    held_out_days = 3
    endpoint_window = Window.partitionBy("endpoint_sn")
    cutoff = F.max("flow_time").over(endpoint_window) - F.lit(
        timedelta(days=held_out_days)
    )
    training = readings.withColumn("cutoff", cutoff).where("flow_time <= cutoff")
    is_low = (F.col("battery_level") == "low").alias("low")
    actuals = forecast_battery_life(readings, meters).select("endpoint_sn", is_low)
    forecasts = forecast_battery_life(training, meters).where("battery_level != 'low'")
    forecasts = forecasts.join(actuals, "endpoint_sn").toPandas()

    def brier_score(days_left):
        """Return the Brier score for the probability of turning low in the held-out period."""
        return ((1 - np.exp(-held_out_days / days_left) - forecasts.low) ** 2).mean()

    level_baseline = forecasts.groupby("battery_level").days_left.transform("mean")
    assert brier_score(forecasts.days_left) <= 1.02 * brier_score(level_baseline)
    assert brier_score(forecasts.days_left) < brier_score(level_baseline.mean())


def test_building_type_inference_supports_high_cardinality_labels(spark):
    readings = spark.range(10_002 * 24).selectExpr(
        "string(id div 24) AS meter_id",
        "TIMESTAMP_NTZ '2024-01-01' + INTERVAL 1 HOUR * (id % 24) AS flow_time",
        "decimal(pmod(hash(id div 24 % 10001, id % 24), 100)) AS flow",
    )
    meters = spark.range(10_001).selectExpr(
        "string(id) AS meter_id", "string(id) AS location_building_type"
    )
    inferred = infer_building_type(readings, meters).where("known_type IS NULL")
    assert collect_rows(inferred) == [("10001", None, "0")]
