"""Conditional quantile estimation using ridge regression plus residual quantiles.

The regression takes one pass over the data. Residual variance depends on the fitted value,
so a second pass computes residual quantiles for each band of fitted values.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabcast.model.encoder import Encoder, Features
from cabcast.model.linear import LinearModel
from cabcast.model.logistic import Solution, to_model
from cabcast.operators.lookup import materialize_aggregate
from cabcast.operators.quantiles import Quantile, exact_quantiles
from cabcast.sources.literals import array_literal

BAND_WIDTH = 0.25
# Bands with fewer training rows than this fall back to the global quantiles.
MIN_BAND_ROWS = 200
# Floating-point sums vary slightly with row order, so round to keep the model deterministic.
_COEFFICIENT_DECIMALS, _ERROR_DECIMALS = 5, 3


@dataclass(frozen=True)
class QuantileModel:
    """A regression model with residual offsets keyed by quantile name and band. The None band is the fallback."""

    regression: LinearModel
    offsets: Mapping[str, Mapping[int | None, float]]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        features: Features,
        target_col: str,
        probabilities: Mapping[str, float],
    ) -> "QuantileModel":
        """Fit quantiles of ``target_col`` at the named ``probabilities``.

        Target values must be finite. Raises ``ValueError`` if ``df`` is empty.
        """
        encoder = Encoder.fit(df, features)
        if not (row_count := sum(encoder.class_sizes)):
            raise ValueError(f"there are no rows to learn {target_col} from")
        ridge = LinearRegression(
            labelCol=target_col, regParam=1 / row_count, standardization=False
        )
        model = ridge.fit(
            encoder.assemble(encoder.encode(df)).select("features", target_col)
        )
        intercept, *weights = (
            round(float(x), _COEFFICIENT_DECIMALS)
            for x in (model.intercept, *model.coefficients)
        )
        regression = to_model(encoder, Solution(intercept, weights))

        residual = F.expr(
            f"rint(({target_col} - margin) * 1e{_ERROR_DECIMALS}) / 1e{_ERROR_DECIMALS} AS error"
        )
        counts_df = materialize_aggregate(
            regression.with_margin(df)
            .groupBy(_margin_band().alias("band"), residual)
            .count()
        )
        counts_df = counts_df.withColumn("band", F.expr("explode(array(band, NULL))"))
        quantiles = {
            name: Quantile("error", probability)
            for name, probability in probabilities.items()
        }
        bands_df = exact_quantiles(
            counts_df, ["band"], quantiles, {"size": "count"}, "count"
        )
        valid_bands = bands_df.filter(
            f"band IS NULL OR size >= {MIN_BAND_ROWS}"
        ).collect()
        return cls(
            regression,
            {
                name: {row.band: row[name] for row in valid_bands}
                for name in probabilities
            },
        )

    def estimate(self, df: DataFrame) -> DataFrame:
        """Add a column for each quantile, without a shuffle."""
        estimates = {}
        for name, offsets in self.offsets.items():
            bands = [band for band in offsets if band is not None]
            offset_map = F.map_from_arrays(
                array_literal(bands, "bigint"),
                array_literal(map(offsets.get, bands), "double"),
            )
            estimates[name] = F.col("margin") + F.coalesce(
                offset_map[_margin_band()], F.lit(offsets[None])
            )
        return self.regression.with_margin(df).withColumns(estimates).drop("margin")


def _margin_band() -> Column:
    return F.floor(F.col("margin") / BAND_WIDTH)
