import numpy as np
import pytest

from cabcast.plans import durations_sql
from cabcast.plans.durations import trip_duration_estimates
from tests.comparing import assert_same_rows, run_sql, values
from tests.records import INF, make_outcome, request, make_trip, write_tables


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir"])
def test_parseable_requests_get_ordered_estimates_baseline_and_actual_duration(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    result_df = trip_duration_estimates(spark, data_dir)
    expected = run_sql(data_dir, durations_sql.BASELINE_AND_ACTUAL_MINUTES)
    assert_same_rows(result_df.drop("typical_min", "bad_case_min"), expected)
    assert all(
        1 <= typical <= bad_case <= 180
        for typical, bad_case in values(result_df, "typical_min", "bad_case_min")
    )


@pytest.mark.parametrize("tables", ["small_dir", "medium_dir", "large_dir"])
def test_estimates_beat_baseline_and_have_near_nominal_coverage(spark, request, tables):
    labelled = (
        trip_duration_estimates(spark, request.getfixturevalue(tables))
        .toPandas()
        .dropna()
    )
    mae = (
        labelled[["typical_min", "baseline_min"]]
        .sub(labelled.actual_min, axis=0)
        .abs()
        .mean()
    )
    assert mae.typical_min <= 0.9 * mae.baseline_min
    assert 0.35 <= (labelled.actual_min <= labelled.typical_min).mean() <= 0.6
    assert 0.75 <= (labelled.actual_min <= labelled.bad_case_min).mean() <= 0.95


def test_recovers_known_quantiles_regardless_of_requests_and_outcomes(spark, tmp_path):
    pace_by_pickup = {"2024-01-15 03:00": 2, "2024-01-15 17:00": 5}
    trips = [
        make_trip(pickup, round(60 * miles * pace * noise_factor), trip_distance=miles)
        for pickup, pace in pace_by_pickup.items()
        for miles in (2, 4, 8)
        for noise_factor in np.linspace(0.5, 1.5, 251)
    ]
    requests = [
        request(message_id, pickup=pickup, trip_distance=4.0)
        for message_id, pickup in enumerate(pace_by_pickup)
    ]
    outliers = [
        request(2, trip_distance=1e300),
        request(3, trip_distance=-INF, pu_location_id=-5, passenger_count=None),
    ]
    clean_dir = write_tables(tmp_path / "plain", trips=trips, trip_requests=requests)
    noisy_dir = write_tables(
        tmp_path / "odd",
        trips=trips[::-1],
        trip_requests=requests + outliers,
        request_outcomes=[make_outcome(0)],
    )
    results = (
        trip_duration_estimates(spark, data_dir).orderBy("message_id")
        for data_dir in (clean_dir, noisy_dir)
    )
    clean_rows, noisy_rows = (
        values(result_df, "typical_min", "bad_case_min") for result_df in results
    )
    np.testing.assert_allclose(clean_rows, [(8, 8 * 1.4), (20, 20 * 1.4)], rtol=0.01)
    assert (
        noisy_rows[:2] == clean_rows
        and noisy_rows[2] == (180, 180)
        and noisy_rows[3] == pytest.approx(clean_rows[1], rel=0.3)
    )


def test_recovers_constant_duration_and_raises_on_empty_trips(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "equal",
        trips=[make_trip(seconds=60)] * 3,
        trip_requests=[request(1)],
    )
    assert values(trip_duration_estimates(spark, data_dir)) == [
        (1, 1, 1.0, 1.0, 1.0, None)
    ]
    with pytest.raises(ValueError, match="no rows"):
        trip_duration_estimates(
            spark, write_tables(tmp_path / "none", trip_requests=[request(1)])
        )
