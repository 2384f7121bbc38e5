"""A linear classifier and its preprocessing parameters, represented and persisted as a table of terms.

Each term is a ``TERM_SCHEMA`` row describing one of the following:

* the ``intercept``, with its coefficient;
* a numeric feature, with its coefficient, fill value, center and spread;
* an ID feature without a category, with the ID used to impute nulls;
* an ID feature with a category: either a level with its own coefficient, or a ``pooled`` ID that uses the
  coefficient of the feature's 'infrequent' level.

Fitted and imported models use the same scoring expressions. Unseen IDs contribute zero, as do
missing, null or NaN terms.
"""

import logging
import math
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabcast.functions.numbers import double_literal, sigmoid
from cabcast.model.encoder import INFREQUENT_LEVEL, Features, NumericScaling
from cabcast.operators.lookup import IdLookup, materialize_lookup
from cabcast.sources.outputs import PartitionedTable

TERM_SCHEMA = (
    "feature string, category string, pooled boolean, "
    "coefficient double, fill_value double, center double, spread double"
)
INTERCEPT = "intercept"
# Name of the default scoring model.
CURRENT = "current"
# Labels for negative and non-negative coefficients or contributions, respectively.
DIRECTIONS = ("Lower long-trip risk", "Higher long-trip risk")

_log = logging.getLogger(__name__)


class LinearModel:
    """Scores batch or streaming DataFrames containing the ``features`` columns, without a shuffle."""

    def __init__(self, terms_df: DataFrame, features: Features):
        self.features = features
        self.terms = materialize_lookup(terms_df.drop("model_name"))
        active_terms_df = self.terms.filter(
            F.col("feature").isin(INTERCEPT, *features.names)
        )
        local_terms = active_terms_df.filter(
            f"category IS NULL OR category = '{INFREQUENT_LEVEL}'"
        ).collect()
        self._coefficients = {
            (term.feature, term.category): term.coefficient for term in local_terms
        }
        self._scales = dict.fromkeys(features.names, NumericScaling()) | {
            term.feature: NumericScaling(term.fill_value, term.center, term.spread)
            for term in local_terms
            if term.category is None
        }

    @classmethod
    def named(
        cls, terms_df: DataFrame, features: Features, name: str = CURRENT
    ) -> "LinearModel":
        """Load a model by name from a terms DataFrame with a ``model_name`` column."""
        model = cls(terms_df.filter(F.col("model_name") == name), features)
        if (INTERCEPT, None) not in model._coefficients:
            _log.warning(
                "The model %r has no intercept. If it has no terms at all, every score will be 0.5.",
                name,
            )
        return model

    @cached_property
    def ids(self) -> IdLookup:
        """Lookup from each ``feature`` and ``id`` in the model to its ``pooled`` flag and effective ``coefficient``."""
        pooled_entries = ", ".join(
            f"'{name}', {double_literal(self._coefficient(name, INFREQUENT_LEVEL))}"
            for name in self.features.names
        )
        ids_df = self.terms.selectExpr(
            "*", "try_cast(category AS bigint) AS id"
        ).filter("string(id) = category")
        coefficient_expr = f"if(pooled, map({pooled_entries})[feature], nanvl(coefficient, NULL)) AS coefficient"
        return IdLookup(ids_df.selectExpr("feature", "id", "pooled", coefficient_expr))

    def contributions(self, df: DataFrame) -> DataFrame:
        """Add a ``<feature>_term`` column with each feature's contribution to the log-odds."""
        term_exprs = (f"{expr} AS {name}_term" for name, expr in self._terms().items())
        return self._with_id_coefficients(df).selectExpr(*df.columns, *term_exprs)

    def with_margin(self, df: DataFrame) -> DataFrame:
        """Add ``margin``, the log-odds of class 1."""
        margin_expr = " + ".join(
            [double_literal(self._coefficient(INTERCEPT)), *self._terms().values()]
        )
        return self._with_id_coefficients(df).selectExpr(
            *df.columns, f"{margin_expr} AS margin"
        )

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``margin``, ``score`` and ``prediction``."""
        return with_score(self.with_margin(df))

    def with_unseen_flag(self, df: DataFrame) -> DataFrame:
        """Add ``has_unseen_id``, which flags rows with a non-null ID that is not in the model."""
        unseen_expr = " OR ".join(
            f"{name} IS NOT NULL AND {name}_pooled IS NULL"
            for name in self.features.ids
        )
        enriched_df = self.ids.attach(df, "pooled", dict.fromkeys(self.features.ids))
        return enriched_df.selectExpr(
            *df.columns, f"{unseen_expr or 'false'} AS has_unseen_id"
        )

    def _with_id_coefficients(self, df: DataFrame) -> DataFrame:
        fill_values = {
            name: _as_id(self._scales[name].fill_value) for name in self.features.ids
        }
        return self.ids.attach(df, "coefficient", fill_values)

    def _terms(self) -> dict[str, str]:
        exprs = {
            name: self._scales[name].standardized(name, self._coefficient(name))
            for name in self.features.numeric
        }
        exprs |= {name: f"{name}_coefficient" for name in self.features.ids}
        return {name: f"coalesce({expr}, 0D)" for name, expr in exprs.items()}

    def _coefficient(self, feature: str, category: str | None = None) -> float:
        coefficient = self._coefficients.get((feature, category))
        return 0.0 if coefficient is None or math.isnan(coefficient) else coefficient


class ModelStore:
    """Stores each model's terms in a Parquet partition, ``model_name=<name>``. Saving overwrites only that partition."""

    def __init__(self, spark: SparkSession, path: str, features: Features):
        self._table = PartitionedTable(
            spark, path, "model_name", f"model_name string, {TERM_SCHEMA}"
        )
        self._features = features

    def names(self) -> set[str]:
        return self._table.partitions()

    def save(self, model: LinearModel, name: str = CURRENT) -> None:
        self._table.replace(
            model.terms.withColumn("model_name", F.lit(name)).hint("rebalance")
        )

    def load(self, name: str = CURRENT) -> LinearModel:
        if name not in self.names():
            raise FileNotFoundError(
                f"no model named {name!r} has been saved to {self._table.path}"
            )
        return LinearModel(self._table.read_partition(name), self._features)


def with_score(df: DataFrame) -> DataFrame:
    """Add ``score``, the sigmoid of ``margin``, and the corresponding ``prediction``."""
    return with_prediction(df.withColumn("score", sigmoid(F.col("margin"))))


def with_prediction(df: DataFrame) -> DataFrame:
    """Add ``prediction``, which is 1 when ``score`` exceeds 0.5."""
    return df.selectExpr("*", "int(score > 0.5) AS prediction")


def direction(effect_col: str) -> Column:
    """Return the risk direction label for the sign of a coefficient or contribution."""
    return (
        F.when(F.col(effect_col) >= 0, DIRECTIONS[1])
        .otherwise(DIRECTIONS[0])
        .alias("direction")
    )


def rank_coefficients(terms_df: DataFrame, *group_cols: str) -> DataFrame:
    """Return each model's named inputs with a ``rank`` by absolute coefficient. The intercept's rank is null."""
    coef_df = terms_df.filter(
        "NOT pooled AND coefficient IS NOT NULL AND NOT isnan(coefficient)"
    ).select(
        *group_cols,
        (F.col("feature") != INTERCEPT).alias("is_input"),
        F.concat_ws("_", "feature", "category").alias("feature"),
        "coefficient",
        F.abs("coefficient").alias("absolute_coefficient"),
        direction("coefficient"),
    )
    rank_window = Window.partitionBy(*group_cols, "is_input").orderBy(
        F.desc("absolute_coefficient"), "feature"
    )
    return coef_df.withColumn(
        "rank", F.when(F.col("is_input"), F.row_number().over(rank_window))
    ).drop("is_input")


def _as_id(value: float | None) -> int | None:
    return (
        int(value)
        if value is not None and value.is_integer() and abs(value) < 2**63
        else None
    )
