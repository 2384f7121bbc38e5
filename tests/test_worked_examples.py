"""Tests that compare reports on a small dataset with hand-calculated results.

The current model's log-odds are the distance in miles minus 5, so it classifies trips over 5 miles as long.
"""

import math

import pytest

from cabcast.plans import cleaning, evaluation, ingest, monitoring, operations, scoring
from tests.comparing import values
from tests.records import (
    at,
    make_later_trip,
    make_outcome,
    request,
    term,
    make_trip,
    make_upload,
    write_tables,
)

LONG, SHORT = 2400, 600


def sigmoid(margin):
    return 1 / (1 + math.exp(-margin))


def make_distance_threshold_model(threshold_miles, model_name="current"):
    scaling_params = {"fill_value": 2.0, "center": 0.0, "spread": 1.0}
    return [
        term("intercept", None, -threshold_miles, model_name),
        term("trip_distance", None, 1.0, model_name, **scaling_params),
    ]


@pytest.fixture(scope="module")
def city(tmp_path_factory):
    """Input tables with four January trips and five February trips (1 TP, 1 FN, 1 FP and 2 TN under the current model)."""
    january = [
        make_trip("2024-01-15 10:00", SHORT, trip_distance=2.0),
        make_trip("2024-01-15 10:05", 1200, trip_distance=2.0),
        make_trip("2024-01-15 11:50", LONG, trip_distance=2.0),
        make_trip(
            "2024-01-16 10:10",
            LONG,
            trip_distance=10.0,
            pulocationid=132,
            dolocationid=100,
        ),
    ]
    february = [
        make_later_trip(
            "2024-02-01 08:00",
            LONG,
            trip_distance=9.0,
            pulocationid=132,
            dolocationid=100,
        ),
        make_later_trip("2024-02-01 08:30", LONG, trip_distance=4.0, vendorid=7),
        make_later_trip("2024-02-02 19:00", SHORT, trip_distance=6.0, vendorid=None),
        make_later_trip("2024-02-02 19:10", SHORT, trip_distance=1.0, vendorid=2),
        make_later_trip("2024-02-02 19:20", SHORT, trip_distance=1.0),
    ]
    vendor_terms = [term("vendorid", "1", 0.0), term("vendorid", "2", pooled=True)]
    return write_tables(
        tmp_path_factory.mktemp("city"),
        trips=january,
        later_trips=february,
        model_terms=[
            *make_distance_threshold_model(5),
            *vendor_terms,
            *make_distance_threshold_model(3, "candidate"),
        ],
        zones=[
            {"location_id": 100, "borough": "North"},
            {"location_id": 132, "borough": "South"},
        ],
        weather_readings=[
            {"observed_at": at("2024-02-01 05:15"), "precipitation_mm": 2.0}
        ],
        city_events=[
            {
                "permit_id": 1,
                "location_id": 101,
                "starts_at": at("2024-01-15 10:05"),
                "ends_at": at("2024-01-15 12:00"),
            }
        ],
        trip_requests=[
            request(1, trip_distance=2.0),
            request(2, request_id=1, trip_distance=70.0),
            request(3, trip_distance=500.0),
            request(4, trip_distance=2.5),
            request(5, pickup="soon"),
        ],
        request_outcomes=[
            make_outcome(1, seconds=LONG),
            make_outcome(3, seconds=None),
            make_outcome(99),
        ],
    )


def psi(*bins):
    """Compute the population stability index from (baseline, current) bin counts, with additive smoothing of 0.5."""
    baseline, current = ([count + 0.5 for count in counts] for counts in zip(*bins))
    return sum(
        (b / sum(current) - a / sum(baseline))
        * math.log(b / sum(current) / (a / sum(baseline)))
        for a, b in zip(baseline, current)
    )


EXAMPLES = [
    (
        monitoring.monthly_validation,
        "model_name, accuracy, recall, roc_auc, gained, lost",
        [("candidate", 0.8, 1.0, 0.8333, 1, 0), ("current", 0.6, 0.5, 0.8333, 0, 0)],
    ),
    (
        monitoring.challenger_review,
        "long_trip, trips, days, current_right_share, difference, verdict",
        [(0, 3, 1, 2 / 3, 0.0, "unclear"), (1, 2, 1, 0.5, 0.5, "unclear")],
    ),
    (
        monitoring.zone_error_analysis,
        "pulocationid, borough, tp, fp, fn, tn, false_positive_rate, roc_auc",
        [
            (100, "North", 0, 1, 1, 2, 1 / 3, 2 / 3),
            (132, "South", 1, 0, 0, 0, None, None),
        ],
    ),
    (
        monitoring.borough_period_errors,
        "borough, trips, miss_rate, false_alarm_rate, miss_ratio WHERE period IS NULL",
        [
            (None, 5, 0.5, 1 / 3, 1.0),
            ("North", 4, 1.0, 1 / 3, 2.0),
            ("South", 1, 0.0, None, 0.0),
        ],
    ),
    (
        monitoring.rain_model_errors,
        "weather, pickup_hour, trips, mean_score, missed_trips",
        [
            ("unknown", 8, 1, sigmoid(-1), 1),
            ("unknown", 19, 3, (sigmoid(1) + 2 * sigmoid(-4)) / 3, 0),
            ("wet", 8, 1, sigmoid(4), 0),
        ],
    ),
    (
        monitoring.speed_band_errors,
        "mph_from, trips, missed_trips, false_alarms, share_of_errors",
        [(6, 3, 1, 0, 0.5), (12, 1, 0, 0, 0.0), (25, 1, 0, 1, 0.5)],
    ),
    (
        monitoring.request_outcome_quality,
        "requests, unreported, unusable, tp, fp, fn, tn",
        [(3, 1, 1, 1, 0, 0, 0)],
    ),
    (
        monitoring.unseen_category_report,
        "missing_rows, own_level_rows, pooled_rows, unseen_rows, top_unseen_id WHERE feature = 'vendorid'",
        [(1, 2, 1, 1, "7")],
    ),
    (
        monitoring.feature_drift,
        "bins, new_bins, psi WHERE feature = 'long_trip'",
        [(2, 0, psi((2, 3), (2, 2)))],
    ),
    (
        monitoring.request_drift,
        "bins, new_bins, psi WHERE feature = 'trip_distance'",
        [(4, 2, psi((3, 2), (1, 0), (0, 1), (0, 1)))],
    ),
    (
        operations.zone_hour_risk,
        "pulocationid, pickup_dayofweek, pickup_hour, trips, long_trip_rate, zone_rank",
        [(100, 0, 10, 2, 0.0, 1), (100, 0, 11, 1, 1.0, 1), (132, 1, 10, 1, 1.0, 1)],
    ),
    (
        operations.airport_trip_profile,
        "airport_zone, direction, trips, median_duration_min",
        [(132, "from", 1, 40.0)],
    ),
    (
        operations.route_duration_profile,
        "pulocationid, trips, long_trip_rate, median_duration_min, p90_duration_min",
        [(100, 3, 1 / 3, 20.0, 36.0), (132, 1, 1.0, 40.0, 40.0)],
    ),
    (
        operations.vehicles_in_service,
        "hour(instant), minute(instant), trips_under_way, long_trips_under_way WHERE borough = 'North'",
        [(10, 0, 1, 0), (10, 15, 1, 0), (12, 0, 1, 1), (12, 15, 1, 1)],
    ),
    (
        operations.zone_flow_balance,
        "day(hour_start), hour(hour_start), departures, arrivals, day_balance WHERE location_id = 100",
        [(15, 10, 2, 0, -2), (15, 11, 1, 0, -3), (16, 10, 0, 1, 1)],
    ),
    (
        operations.congestion_index,
        "borough, hour(hour_start), trips, congestion_index",
        [("North", 10, 2, 0.75), ("North", 11, 1, 2.0), ("South", 10, 1, 1.0)],
    ),
    (
        operations.daily_long_trip_trend,
        "string(pickup_date), trips, week_trips, week_long_trip_rate WHERE borough = 'North'",
        [
            ("2024-01-15", 3, 3, 1 / 3),
            ("2024-02-01", 1, 1, 1.0),
            ("2024-02-02", 3, 4, 0.25),
        ],
    ),
    (
        operations.trip_weather,
        "pulocationid, precipitation_mm WHERE observed_at IS NOT NULL",
        [(132, 2.0)],
    ),
    (
        operations.event_long_trip_rate,
        "trips, long_trip_rate, quiet_trips, quiet_long_trip_rate",
        [(2, 0.5, 5, 0.2)],
    ),
    (
        evaluation.cost_thresholds,
        "miss_cost, threshold, missed_trips, false_alarms, cost, cost_at_half WHERE miss_cost <= 2",
        [(1, round(sigmoid(4), 6), 1, 0, 1, 2), (2, round(sigmoid(-1), 6), 0, 1, 1, 3)],
    ),
    (
        evaluation.route_baseline_comparison,
        "accuracy, recall, roc_auc",
        [(0.6, 0.5, 0.8333), (0.8, 0.5, 0.75)],
    ),
    (
        evaluation.label_cutoff_review,
        "cutoff_min, long_trips, roc_auc WHERE cutoff_min IN (15, 45)",
        [(15, 2, 5 / 6), (45, 0, None)],
    ),
    (
        scoring.amendment_effects,
        "requests, sent_again, turned_long, turned_short, mean_probability_change",
        [(3, 1, 1, 0, (1 - sigmoid(-3)) / 3)],
    ),
]


@pytest.mark.parametrize(
    ("job", "selection", "expected"),
    EXAMPLES,
    ids=[job.__name__ for job, _, _ in EXAMPLES],
)
def test_report_matches_hand_calculated_results(spark, city, job, selection, expected):
    columns, _, condition = selection.partition(" WHERE ")
    report_df = (
        job(spark, city).filter(condition or "true").selectExpr(*columns.split(", "))
    )
    assert values(report_df.orderBy(*range(1, len(report_df.columns) + 1))) == [
        pytest.approx(row) for row in expected
    ]


def test_predicting_no_positives_can_minimize_cost(spark, tmp_path):
    trips = [make_later_trip(seconds=SHORT, trip_distance=4.0)] * 5 + [
        make_later_trip(seconds=LONG, trip_distance=3.0)
    ]
    costs_df = evaluation.cost_thresholds(
        spark,
        write_tables(
            tmp_path, later_trips=trips, model_terms=make_distance_threshold_model(5)
        ),
    )
    all_positive_threshold = round(sigmoid(-2), 6)
    assert values(
        costs_df.orderBy("miss_cost"), "miss_cost", "threshold", "cost", "cost_at_half"
    ) == [
        (1, None, 1, 1),
        (2, None, 2, 2),
        (5, None, 5, 5),
        (10, all_positive_threshold, 5, 10),
        (20, all_positive_threshold, 5, 20),
    ]


def test_duplicates_count_once_and_refunded_trips_are_excluded(spark, tmp_path):
    charge = make_trip(seconds=LONG, pulocationid=5)
    trips = [
        make_trip(),
        make_trip(),
        make_trip(),
        make_trip(seconds=LONG),
        charge,
        charge | {"fare_amount": -10.0, "total_amount": -12.0},
    ]
    report_df = cleaning.repeats_and_refunds(spark, write_tables(tmp_path, trips=trips))
    assert values(report_df) == [("2024-01", 5, 2, 1, 0.4, 0.5)]


def test_upload_effects_counts_inserts_updates_deletes_and_no_ops(spark, tmp_path):
    existing_trips = [make_trip(pulocationid=zone) for zone in (1, 2, 2)]
    uploads = [
        make_upload(zone, pulocationid=zone, fare_amount=fare)
        for zone, fare in ((1, 20), (2, -1), (3, 20), (4, -1))
    ]
    effects_df = ingest.upload_effects(
        spark, write_tables(tmp_path, trips=existing_trips, trip_uploads=uploads)
    )
    assert values(
        effects_df, "inserted", "replaced", "removed", "ignored", "trips_change"
    ) == [(1, 1, 1, 1, -1)]
