"""Test that a split avoids materializing unique rows when there are too many duplicates to broadcast."""

from fractions import Fraction

from cabcast.operators import lookup, sampling
from tests.comparing import assert_same_rows


def test_split_avoids_full_materialization_when_duplicates_exceed_broadcast_threshold(
    spark, monkeypatch
):
    def materialize_spy(input_df):
        sizes.append((materialized_df := materialize(input_df)).count())
        return materialized_df

    source_df = spark.range(30_000).selectExpr(
        "CASE WHEN id < 600 THEN id div 2 WHEN id >= 5000 THEN id END AS x"
    )
    df = source_df.selectExpr("x", "int(x % 10 <=> 0) AS label")
    expected = sampling.stratified_split(df, "label", Fraction(1, 5), 1)
    materialize = sampling.materialize
    sizes = []
    monkeypatch.setattr(lookup, "BROADCAST_ROWS", 100)
    monkeypatch.setattr(sampling, "materialize", materialize_spy)
    assert_same_rows(
        sampling.stratified_split(df, "label", Fraction(1, 5), 1), expected
    )
    assert max(sizes) == 301
