from datetime import datetime
from itertools import product

from cabcast.operators.rules import passes_all
from cabcast.sources.tables import PICKUP
from cabcast.trips.cleaning import cleaning_steps
from tests.comparing import table, values


def test_pickup_month_filter_requires_exact_file_month_match(spark):
    pickups = [
        datetime(2024, 1, 31, 23, 59, 59, 999_999),
        datetime(2024, 2, 1),
        datetime(2024, 2, 29, 23, 59),
    ]
    pickups += [datetime(2024, 3, 10, 2, 30), datetime(2023, 2, 1), None]
    malformed_months = [
        "2024-2",
        "2024-2 ",
        " 2024-2",
        "+2024-2",
        "2024   ",
        "2024-02-01",
        "2024-13",
        "",
        None,
    ]
    cases = list(product(pickups, ["2024-01", "2024-02", "2024-03", *malformed_months]))
    (month_rule,) = (
        step
        for step in cleaning_steps(month=None)
        if step.name == "03_filter_pickup_month"
    )
    valid_df = table(spark, f"{PICKUP} timestamp_ntz, file_month string", cases).filter(
        passes_all([month_rule])
    )
    assert sorted(values(valid_df)) == [
        (time, month) for time, month in cases if time and f"{time:%Y-%m}" == month
    ]
