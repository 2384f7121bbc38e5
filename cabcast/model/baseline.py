"""Baseline classifier that uses the historical positive rate of rows with the same IDs, with no solver needed."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabcast.model.encoder import Features
from cabcast.operators.lookup import materialize_lookup


@dataclass(frozen=True)
class HistoryBaseline:
    """Scores each row with the positive rate of the training rows that match on all ``features.ids``.

    Rates are smoothed with one pseudo-observation at ``overall_rate``, so unseen groups score ``overall_rate``.
    """

    features: Features
    groups: DataFrame
    overall_rate: float

    @classmethod
    def fit(cls, df: DataFrame, features: Features) -> "HistoryBaseline":
        agg_exprs = (
            F.count("*").alias("_rows"),
            F.sum(features.label).alias("_positives"),
        )
        groups_df = materialize_lookup(df.groupBy(*features.ids).agg(*agg_exprs))
        (overall_rate,) = groups_df.selectExpr("sum(_positives) / sum(_rows)").first()
        return cls(features, groups_df, overall_rate or 0.0)

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``score`` and ``prediction``. Like a class-balanced model, predict 1 above the overall positive rate."""
        joined_df = df.join(self.groups, list(self.features.ids), "left")
        group_size = F.col("_rows")
        positives = F.col("_positives")
        overall_rate = F.lit(self.overall_rate)
        return joined_df.select(
            *df.columns,
            F.coalesce(
                (positives + overall_rate) / (group_size + 1), overall_rate
            ).alias("score"),
            F.when(positives / group_size > overall_rate, 1)
            .otherwise(0)
            .alias("prediction"),
        )
