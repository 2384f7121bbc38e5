"""Tests that reading rows in packed blocks changes neither the solver's optimum nor its random draws."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cabcast.functions import hashing
from cabcast.plans import training
from tests.awkward import make_clean_trips
from tests.comparing import values
from tests.records import write_tables


@pytest.fixture
def trips_dir(tmp_path):
    return write_tables(
        tmp_path, trips=make_clean_trips(random.Random(5), "2024-01", 600)
    )


def test_uniform_from_hashes_matches_column_expression(spark):
    for seed in (1, 20, 70_000):
        draws = (
            spark.range(1000)
            .select(F.xxhash64("id"), hashing.uniform("id", F.lit(seed)))
            .toArrow()
        )
        np.testing.assert_array_equal(
            hashing.uniform_from_hashes(draws[0].to_numpy(), seed), draws[1].to_numpy()
        )
