"""Feature preprocessing fitted on training data: imputation, standardization, rare ID pooling and one-hot encoding.

The built-in MLlib stages are unsuitable: ``Imputer`` approximates the median, ``StandardScaler`` divides by
n - 1, and ``StringIndexer`` cannot distinguish IDs that were rare in training from unseen IDs.
"""

import math
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, replace
from itertools import accumulate
from typing import NamedTuple

from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from cabcast.functions.numbers import double_literal
from cabcast.operators.lookup import IdLookup, materialize_lookup, materialize_aggregate
from cabcast.operators.profiling import value_counts
from cabcast.operators.quantiles import Quantile, exact_quantiles
from cabcast.sources.literals import array_literal

# IDs with fewer training rows than this are pooled into one level per feature.
MIN_LEVEL_ROWS = 50
INFREQUENT_LEVEL = "infrequent"


@dataclass(frozen=True)
class Features:
    """The columns a model uses: numeric features, categorical ID features and a 0/1 label.

    Numeric values must be finite or null, and ID columns must have an integer type.
    """

    numeric: tuple[str, ...]
    ids: tuple[str, ...]
    label: str

    @property
    def names(self) -> tuple[str, ...]:
        return self.numeric + self.ids

    def without(self, *cols: str) -> "Features":
        numeric, ids = (
            tuple(name for name in names if name not in cols)
            for names in (self.numeric, self.ids)
        )
        return replace(self, numeric=numeric, ids=ids)

    def with_numeric(self, *cols: str) -> "Features":
        return replace(self, numeric=self.numeric + cols)


class NumericScaling(NamedTuple):
    """Imputation value, mean and standard deviation of a numeric feature."""

    fill_value: float | None = None
    center: float | None = None
    spread: float | None = None

    def standardized(self, col_name: str, factor: float = 1.0) -> str:
        """Build SQL to impute and standardize a column, then multiply by ``factor``. A spread of 0 is treated as 1."""
        imputed_expr = (
            f"coalesce(double({col_name}), {double_literal(self.fill_value)})"
        )
        stddev = double_literal(1.0 if self.spread == 0 else self.spread)
        return f"{double_literal(factor)} * ({imputed_expr} - {double_literal(self.center)}) / {stddev}"


class CategoryLevels(NamedTuple):
    """The mode used to impute null IDs, and the level names: frequent IDs sorted as strings, then the pooled level."""

    mode: int | None = None
    names: tuple[str, ...] = ()


@dataclass(frozen=True)
class Encoder:
    """Encodes features as model inputs: standardized numeric features, then a one-hot block per ID feature.

    ``class_sizes`` holds the training row counts of class 0 and class 1. ``seen_ids`` has one row per
    ``feature`` and ``id`` seen in training, with its ``train_rows``, ``is_mode`` and ``level``. It stays a
    DataFrame because the number of pooled IDs is unbounded; the other fields scale with the model size.
    """

    features: Features
    scales: Mapping[str, NumericScaling]
    levels: Mapping[str, CategoryLevels]
    class_sizes: tuple[int, int]
    seen_ids: DataFrame

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        features: Features,
        weight_col: str | None = None,
        min_level_rows: int = MIN_LEVEL_ROWS,
    ) -> "Encoder":
        """Fit the encoder from per-column value counts. ``weight_col`` holds optional frequency weights."""
        counts_df = _counts_with_medians(df, features, weight_col)
        summaries = _summarize(counts_df, features, min_level_rows)
        id_stats = {
            name: row
            for name, row in summaries.items()
            if name in features.ids and row.mode is not None
        }
        label_stats = summaries.get(features.label)
        return cls(
            features,
            {name: _build_scaling(summaries.get(name)) for name in features.numeric},
            {
                name: (
                    _build_levels(id_stats[name], min_level_rows)
                    if name in id_stats
                    else CategoryLevels()
                )
                for name in features.ids
            },
            (label_stats.zeros, label_stats.ones) if label_stats else (0, 0),
            _observed_ids(counts_df, id_stats, min_level_rows),
        )

    @property
    def input_names(self) -> list[str]:
        """Model input names in order, with levels named like ``pulocationid_132``."""
        level_names = (
            f"{name}_{level}"
            for name in self.features.ids
            for level in self.levels[name].names
        )
        return [*self.features.numeric, *level_names]

    @property
    def width(self) -> int:
        return len(self.input_names)

    @property
    def modes(self) -> dict[str, int | None]:
        return {name: self.levels[name].mode for name in self.features.ids}

    def only(self, features: Features) -> "Encoder":
        """Return an encoder for a feature subset. Features are fitted independently, so no refit is needed."""
        return replace(self, features=features)

    def class_weight(self) -> Column:
        """Return the balanced class weight: total training rows / (2 * size of the row's class)."""
        zeros, ones = self.class_sizes
        return F.expr(
            f"try_divide({zeros + ones}D, if({self.features.label} = 1, {2 * ones}D, {2 * zeros}D))"
        )

    def positions(self) -> DataFrame:
        """Return ``seen_ids`` for the selected features, with each level's ``position`` in the input vector."""
        position = F.array_position(
            array_literal(self.input_names, "string"),
            F.expr("concat(feature, '_', level)"),
        )
        return self.seen_ids.withColumn("position", position.cast("int") - 1).filter(
            "position >= 0"
        )

    def encode(self, df: DataFrame) -> DataFrame:
        """Add ``z_<numeric>`` and ``<id>_position`` columns. The position is null for IDs not seen in training."""
        z_score_exprs = (
            f"{self.scales[name].standardized(name)} AS z_{name}"
            for name in self.features.numeric
        )
        return IdLookup(self.positions()).attach(
            df.selectExpr("*", *z_score_exprs), "position", self.modes
        )

    def assemble(
        self, encoded_df: DataFrame, extra_cols: Iterable[str] = ()
    ) -> DataFrame:
        """Add a sparse ``features`` vector containing the model inputs followed by ``extra_cols``."""
        sizes = {
            name: len(self.levels[name].names)
            for name in self.features.ids
            if self.levels[name].names
        }
        offsets = accumulate(sizes.values(), initial=len(self.features.numeric))
        # Unseen IDs map to an extra last index, which OneHotEncoder drops. Setting the category count
        # in the column metadata avoids a pass over the data.
        index_cols = [
            F.expr(f"coalesce({name}_position - {offset}, {size})").alias(
                f"_slot_{name}",
                metadata={"ml_attr": {"type": "nominal", "num_vals": size + 1}},
            )
            for (name, size), offset in zip(sizes.items(), offsets, strict=False)
        ]
        numeric_cols = {
            f"_number_{name}": F.expr(f"coalesce(z_{name}, 0D)")
            for name in self.features.numeric
        }
        df = encoded_df.select("*", *index_cols).withColumns(numeric_cols)
        one_hot_cols = [f"_block_{name}" for name in sizes]
        if one_hot_cols:
            one_hot_encoder = OneHotEncoder(
                inputCols=[f"_slot_{name}" for name in sizes], outputCols=one_hot_cols
            )
            df = one_hot_encoder.fit(df).transform(df)
        assembled_df = VectorAssembler(
            inputCols=[*numeric_cols, *one_hot_cols, *extra_cols], outputCol="features"
        ).transform(df)
        return assembled_df.selectExpr(*encoded_df.columns, "features")


def _counts_with_medians(
    df: DataFrame, features: Features, weight_col: str | None
) -> DataFrame:
    """Materialize value counts for the features and label, and add each column's exact ``median``."""
    counts_df = materialize_aggregate(
        value_counts(df, [*features.names, features.label], weight=weight_col)
    )
    if counts_df.isLocal():
        median_expr = (
            "percentile(value, 0.5, rows) OVER (PARTITION BY column_name) AS median"
        )
        return counts_df.coalesce(1).selectExpr("*", median_expr)
    medians_df = exact_quantiles(
        counts_df, ["column_name"], {"median": Quantile("value")}, weight="rows"
    )
    return counts_df.join(materialize_lookup(medians_df), "column_name")


def _summarize(
    counts_df: DataFrame, features: Features, min_level_rows: int
) -> dict[str, Row]:
    """Collect summary statistics per column. Moments are centered on the median so imputed values contribute zero."""
    is_frequent_id = F.col("column_name").isin(list(features.ids)) & F.expr(
        f"rows >= {min_level_rows}"
    )
    summary_df = counts_df.groupBy("column_name", "median").agg(
        F.expr("sum(rows * (value - median)) / sum(rows) AS mean_offset"),
        F.expr(
            "sum(rows * (value - median) * (value - median)) / sum(rows) AS mean_square"
        ),
        F.expr(
            "min_by(whole, struct(-rows, string(whole))) FILTER (WHERE whole IS NOT NULL) AS mode"
        ),
        F.expr("max(rows) FILTER (WHERE value IS NOT NULL) AS mode_rows"),
        F.expr("sum(if(value IS NULL, rows, 0)) AS missing"),
        F.expr("sum(if(value = 0, rows, 0)) AS zeros"),
        F.expr("sum(if(value = 1, rows, 0)) AS ones"),
        F.expr("count(value) AS distinct_values"),
        F.collect_list(F.when(is_frequent_id, F.col("whole"))).alias("frequent"),
    )
    return {summary.column_name: summary for summary in summary_df.collect()}


def _build_scaling(summary: Row | None) -> NumericScaling:
    if summary is None or summary.median is None:
        return NumericScaling()
    stddev = math.sqrt(max(summary.mean_square - summary.mean_offset**2, 0))
    return NumericScaling(
        summary.median, summary.median + summary.mean_offset, stddev or 1.0
    )


def _build_levels(summary: Row, min_level_rows: int) -> CategoryLevels:
    frequent_ids = set(summary.frequent)
    if summary.mode_rows + summary.missing >= min_level_rows:
        frequent_ids.add(summary.mode)
    pooled_levels = (
        [INFREQUENT_LEVEL] if summary.distinct_values > len(frequent_ids) else []
    )
    return CategoryLevels(
        summary.mode, (*sorted(map(str, frequent_ids)), *pooled_levels)
    )


def _observed_ids(
    counts_df: DataFrame, summaries: Mapping[str, Row], min_level_rows: int
) -> DataFrame:
    """Return the IDs seen in training, counting rows with a null ID toward the mode."""
    map_entries = ", ".join(
        f"'{name}', ({summary.mode}L, {summary.missing}L)"
        for name, summary in summaries.items()
    )
    fill_expr = f"cast(map({map_entries}) AS map<string, struct<id: bigint, rows: bigint>>)[column_name] AS fill"
    return (
        counts_df.selectExpr("column_name AS feature", "whole AS id", "rows", fill_expr)
        .filter("id IS NOT NULL AND fill IS NOT NULL")
        .selectExpr(
            "feature",
            "id",
            "rows + if(id = fill.id, fill.rows, 0) AS train_rows",
            "id = fill.id AS is_mode",
        )
        .selectExpr(
            "*",
            f"if(train_rows >= {min_level_rows}, string(id), '{INFREQUENT_LEVEL}') AS level",
        )
    )
