import numpy as np
import pytest

from cabcast.plans.forecast import long_trip_forecast
from cabcast.plans.forecast_sql import WEEKLY_BASELINE
from tests.comparing import assert_same_rows, run_sql, values
from tests.records import at, make_later_trip, make_trip, write_tables


@pytest.mark.parametrize("tables", ["small_dir", "medium_dir"])
def test_forecast_outperforms_baseline_by_row_zone_and_hour(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    result = long_trip_forecast(spark, data_dir).toArrow()
    assert_same_rows(
        result.drop_columns("forecast"), run_sql(data_dir, WEEKLY_BASELINE)
    )

    pdf = result.to_pandas()
    assert np.isfinite(pdf.forecast).all() and pdf.forecast.min() >= 0
    errors = pdf[["forecast", "baseline"]].sub(pdf.long_trips, axis=0).dropna()
    for totals in (
        errors,
        errors.groupby(pdf.pulocationid).sum(),
        errors.groupby(pdf.hour_start.dt.hour).sum(),
    ):
        assert (totals.forecast**2).sum() < (totals.baseline**2).sum()


def test_forecast_follows_weekly_seasonality_and_ignores_holdout_actuals(
    spark, tmp_path
):
    monday_trips = [
        make_trip(f"2024-01-{day:02} 08:30", seconds=2000) for day in (1, 8, 15, 22)
    ]
    holdout_trips = [
        make_later_trip("2024-02-01 09:00", seconds=2000, pulocationid=zone)
        for zone in (100, 100, 7)
    ]
    data_dir = write_tables(tmp_path, trips=monday_trips, later_trips=holdout_trips)
    result = long_trip_forecast(spark, data_dir).orderBy("hour_start")
    assert values(result, "long_trips").count(None) == 3 * 24 and result.count() == 168
    assert values(result.where("long_trips > 0 OR forecast > 0")) == [
        (100, at("2024-01-29 08:00"), 0, 1.0, 1.0),
        (100, at("2024-02-01 09:00"), 2, 0.0, 0.0),
    ]


def test_forecast_is_empty_for_empty_input(spark, empty_dir):
    assert long_trip_forecast(spark, empty_dir).collect() == []
