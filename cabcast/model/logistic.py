"""Class-balanced logistic regression with L2 regularization.

The objective is the weighted sum of logistic losses plus ``||coefficients||^2 / (2 c)``; the intercept is not
penalized. One-hot blocks are collinear with the intercept, so L-BFGS needs on the order of a hundred passes over
the data, and MLlib's Newton solver requires a dense inputs-by-inputs matrix. All fits therefore use the sparse
Newton solver in ``newton``, regardless of dimensionality. It converges in about five passes or raises an error.
"""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from cabcast.model.encoder import INFREQUENT_LEVEL, Encoder, Features
from cabcast.model.linear import INTERCEPT, TERM_SCHEMA, LinearModel
from cabcast.model.newton import Layout, Problem, minimize
from cabcast.model.training import TrainingSet
from cabcast.operators.parallel import map_concurrently
from cabcast.sources.literals import literal_table


class Solution(NamedTuple):
    """Fitted model parameters, with ``coefficients`` ordered by encoder position."""

    intercept: float
    coefficients: list[float]


def fit_logistic(train_set: TrainingSet, c: float = 1.0) -> LinearModel:
    """Fit a logistic regression model. Smaller values of ``c`` mean stronger regularization."""
    return fit_regularization_path(train_set, [c])[0]


def fit_regularization_path(
    train_set: TrainingSet, c_values: Sequence[float]
) -> list[LinearModel]:
    """Fit one model per value of ``c``, sharing passes over the data."""
    solutions = solve(
        train_set, [Problem(range(train_set.encoder.width), c) for c in c_values]
    )
    return map_concurrently(
        train_set.rows.sparkSession,
        lambda solution: to_model(train_set.encoder, solution),
        solutions,
    )


def fit_feature_subsets(
    train_set: TrainingSet, subsets: Iterable[Features]
) -> list[LinearModel]:
    """Fit one model per feature subset, sharing passes over the data."""
    positions = {
        name: position for position, name in enumerate(train_set.encoder.input_names)
    }
    encoders = [train_set.encoder.only(features) for features in subsets]
    solutions = solve(
        train_set,
        [
            Problem([positions[name] for name in encoder.input_names])
            for encoder in encoders
        ],
    )
    return map_concurrently(
        train_set.rows.sparkSession,
        lambda args: to_model(*args),
        zip(encoders, solutions, strict=True),
    )


def solve(
    train_set: TrainingSet,
    problems: Sequence[Problem],
    extra_cols: Sequence[Column | str] = (),
) -> list[Solution]:
    """Solve each problem on the training set. Per-problem weights may reference ``weight`` and ``extra_cols``."""
    encoder = train_set.encoder
    features = train_set.features
    numeric_cols = [f"z_{name}" for name in features.numeric]
    position_cols = [
        f"{name}_position" for name in features.ids if encoder.levels[name].names
    ]
    imputed_cols = (F.expr(f"coalesce({name}, 0D) AS {name}") for name in numeric_cols)
    columns = (
        *imputed_cols,
        *position_cols,
        F.col(features.label).alias("label"),
        "weight",
        *extra_cols,
    )
    # A shuffle costs about as much as all solver passes, so repartition only if it more than doubles the task count.
    design_df = encoder.encode(train_set.weighted(slack=2)).select(*columns)
    param_vectors = minimize(
        design_df,
        train_set.row_count,
        Layout(numeric_cols, position_cols, encoder.width),
        problems,
    )
    return [
        Solution(float(params[-1]), params[list(problem.used)].tolist())
        for problem, params in zip(problems, param_vectors, strict=True)
    ]


def to_model(encoder: Encoder, solution: Solution) -> LinearModel:
    """Build a ``LinearModel`` from the encoder and the fitted parameters."""
    features = encoder.features
    coefficients = dict(zip(encoder.input_names, solution.coefficients, strict=True))
    terms = [{"feature": INTERCEPT, "coefficient": solution.intercept}]
    for name in features.numeric:
        terms.append(
            {
                "feature": name,
                "coefficient": coefficients[name],
                **encoder.scales[name]._asdict(),
            }
        )
    for name, mode in encoder.modes.items():
        terms.append(
            {"feature": name, "fill_value": None if mode is None else float(mode)}
        )
        for level in encoder.levels[name].names:
            terms.append(
                {
                    "feature": name,
                    "category": level,
                    "coefficient": coefficients[f"{name}_{level}"],
                }
            )
    rare_ids_df = encoder.positions().filter(f"level = '{INFREQUENT_LEVEL}'")
    pooled_df = rare_ids_df.selectExpr(
        "feature", "string(id) AS category", "true AS pooled"
    )
    unpooled_df = literal_table(
        pooled_df.sparkSession,
        ({**term, "pooled": False} for term in terms),
        TERM_SCHEMA,
    )
    return LinearModel(
        unpooled_df.unionByName(pooled_df, allowMissingColumns=True), features
    )
