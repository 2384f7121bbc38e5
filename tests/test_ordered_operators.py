"""Tests for exact quantiles, running totals, row numbering and histograms."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cabcast.operators import lookup, quantiles
from cabcast.operators.profiling import histogram
from cabcast.operators.quantiles import Quantile, exact_quantiles
from cabcast.operators.running import number_rows, running_totals
from tests.comparing import table, values

QUANTILE_PROBABILITIES = {
    "least": 0.0,
    "low": 0.1,
    "median": 0.5,
    "high": 0.99,
    "greatest": 1.0,
}


@pytest.fixture(scope="module")
def groups():
    rng = np.random.default_rng(3)
    return {
        "spread": rng.normal(0, 50, 3001),
        "crowded": 1 + rng.integers(0, 500, 2000) * 2.0**-52,
        "mostly one value": np.append(np.full(900, 2.5), rng.uniform(2.49, 2.51, 100)),
        "extreme": np.array([-1e300, -5e-324, -0.0, 0.0, 5e-324, 1e300]),
        "single": np.array([7.0]),
        None: np.array([1.0, 2.0, 3.0, 10.0]),
    }


@pytest.mark.parametrize(
    ("continuous", "max_parts", "small_rows"), [(False, 10**5, 10**5), (True, 8, 0)]
)
def test_quantiles_are_exact_across_distributions(
    spark, monkeypatch, groups, continuous, max_parts, small_rows
):
    monkeypatch.setattr(quantiles, "MAX_PARTS", max_parts)
    monkeypatch.setattr(lookup, "BROADCAST_ROWS", small_rows)
    rows = [
        (name, value) for name, samples in groups.items() for value in [*samples, None]
    ]
    df = table(spark, "name string, x double", [*rows, ("all null", None)])
    quantile_specs = {
        name: Quantile("x", probability)
        for name, probability in QUANTILE_PROBABILITIES.items()
    }
    result = exact_quantiles(
        df, ["name"], quantile_specs, sums={"n": "1"}, continuous=continuous
    )

    stats_by_group = {name: stats for name, *stats in values(result)}
    assert stats_by_group.pop("all null") == [1, *[None] * len(QUANTILE_PROBABILITIES)]
    for name, samples in groups.items():
        expected = [
            len(samples) + 1,
            *np.quantile(samples, list(QUANTILE_PROBABILITIES.values())),
        ]
        assert stats_by_group[name] == pytest.approx(expected, rel=1e-15, abs=0), name


def test_quantiles_apply_frequency_weights(spark):
    weighted_rows = [(1.0, 9, 3 * 10**12), (2.0, 8, 10**12), (4.0, 1, 4 * 10**12)]
    df = table(spark, "x double, y int, copies bigint", weighted_rows)
    result = exact_quantiles(
        df, [], {"x": Quantile("x"), "y": Quantile("y", 0.55)}, weight="copies"
    )
    assert values(result) == [(3.0, 8.0)]


def test_running_totals_span_segments_and_handle_null_keys(spark):
    rows = [("a", 25, 4), ("a", 1, 1), (None, 30, 5), ("a", 2, 2), (None, 3, 7)]
    df = table(spark, "key string, at int, n int", rows)
    totals_df = running_totals(df, ["key"], "at", "at div 10", ["n"]).orderBy("at")
    assert values(totals_df, "n_running", "n_total") == [
        (1, 7),
        (3, 7),
        (7, 12),
        (7, 7),
        (12, 12),
    ]


def test_number_rows_handles_skewed_groups(spark):
    rng = np.random.default_rng(5)
    ids = rng.permutation(
        np.concatenate([np.arange(5000), 2**62 + np.arange(500), [-(2**63)]])
    )
    pdf = pd.DataFrame(
        {
            "id": ids,
            "batch": np.where(
                rng.random(len(ids)) < 0.4, 0, rng.integers(1, 2000, len(ids))
            ),
        }
    )
    numbered_df = number_rows(
        spark.createDataFrame(pa.table(pdf)), ["batch"], "id", "number"
    )
    expected = pdf.sort_values("id").groupby("batch").cumcount() + 1
    assert values(numbered_df.orderBy("id"), "number") == expected.tolist()


@pytest.mark.parametrize(
    ("amounts", "bins"),
    [
        ([0, 1, 4, None], [(0, 0, 1, 1), (1, 1, 2, 1), (2, 2, 3, 0), (3, 3, 4, 1)]),
        (
            [-3, -3],
            [
                (0, -3.5, -3.25, 0),
                (1, -3.25, -3, 0),
                (2, -3, -2.75, 2),
                (3, -2.75, -2.5, 0),
            ],
        ),
        ([], []),
    ],
)
@pytest.mark.parametrize("grain", [1, 3])
def test_histogram_edges(spark, amounts, bins, grain):
    assert (
        sorted(
            values(
                histogram(
                    table(spark, "x bigint", zip(amounts)), F.col("x"), 4, grain=grain
                )
            )
        )
        == bins
    )
