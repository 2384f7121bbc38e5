"""Model fitting cost tests: cheap feature derivation, compact caching, and no shuffle unless there are far too few partitions."""

import numpy as np
import pytest
from cabcast.model.encoder import Features
from cabcast.model.logistic import fit_logistic
from cabcast.trips.features import with_pickup_features
from tests.comparing import assert_same_rows, get_initial_plan

READING_FEATURES = Features(("miles", "hour", "degrees", "wind"), ("zone",), "y")


def make_readings_df(spark, num_rows, num_partitions):
    cardinalities = {"miles": 3000, "hour": 24, "degrees": 200, "wind": 150}
    numeric_exprs = (
        f"pmod(hash(id, '{name}'), {cardinality}) / 10D AS {name}"
        for name, cardinality in cardinalities.items()
    )
    return spark.range(num_rows, numPartitions=num_partitions).selectExpr(
        *numeric_exprs, "id % 7 AS zone", "int(id % 5 = 0) AS y"
    )


def test_hour_and_weekday_features_match_builtins_without_calling_them(spark):
    start_dates = ("0001-01-01", "1582-10-01", "1969-12-25", "2024-03-05", "9999-12-15")
    dates_df = spark.range(1200).selectExpr(
        "id", f"explode(array{start_dates}) AS start"
    )
    offset_expr = (
        "INTERVAL 1 HOUR * (id div 3 + 1) + INTERVAL '0.000001' SECOND * (id % 3 - 1)"
    )
    timestamp_expr = (
        f"if(id = 7, NULL, cast(start AS timestamp_ntz) + {offset_expr}) AS moment"
    )
    trips_df = dates_df.selectExpr(
        timestamp_expr, "2 AS pulocationid", "3 AS dolocationid"
    )
    features_df = with_pickup_features(trips_df, "moment").drop("airport_trip")
    weekday_exprs = (
        "weekday(moment) AS pickup_dayofweek",
        "if(weekday(moment) >= 5, 1, 0) AS is_weekend",
    )
    assert_same_rows(
        features_df,
        trips_df.selectExpr("*", "hour(moment) AS pickup_hour", *weekday_exprs),
    )
    assert "hour(" not in get_initial_plan(
        features_df
    ) and "weekday(" not in get_initial_plan(features_df)
