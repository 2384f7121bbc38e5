"""Jobs that fit the feature encoder on the first month and apply it to trips and requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabcast.model.encoder import Encoder
from cabcast.plans.inputs import Inputs
from cabcast.sources.literals import array_literal, literal_table
from cabcast.sources.outputs import overwrite_table
from cabcast.sources.tables import PICKUP
from cabcast.sources.workspace import output_folder
from cabcast.trips.features import FEATURES, LABEL
from cabcast.trips.requests import filter_valid_requests, with_request_features


def numeric_feature_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each numeric feature's median for imputation, and its mean and standard deviation for scaling."""
    encoder = Encoder.fit(
        Inputs(spark, data_dir).clean_trips(), FEATURES.without(*FEATURES.ids)
    )
    stats = (
        {"feature": name, **scale._asdict()} for name, scale in encoder.scales.items()
    )
    return literal_table(
        spark, stats, "feature string, fill_value double, center double, spread double"
    )


def category_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's level and feature vector index. A feature's infrequent categories share one level."""
    levels_df = Encoder.fit(
        Inputs(spark, data_dir).clean_trips(), FEATURES.without(*FEATURES.numeric)
    ).positions()
    position_expr = f"position + {len(FEATURES.numeric)} AS position"
    return levels_df.selectExpr(
        "feature",
        "string(id) AS category",
        "train_rows",
        "is_mode",
        "level",
        position_expr,
    )


def training_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Encode every clean trip as a weighted training row.

    The output table also includes the assembled ``features`` vector for use with any MLlib estimator;
    the returned DataFrame has the same rows without that column.
    """
    trips_df = Inputs(spark, data_dir).clean_trips()
    encoder = Encoder.fit(trips_df, FEATURES)
    encoded_df = encoder.encode(trips_df).select(
        PICKUP,
        LABEL,
        encoder.class_weight().alias("weight"),
        *(f"z_{name}" for name in FEATURES.numeric),
        *(f"{name}_position" for name in FEATURES.ids),
        F.lit(encoder.width).alias("width"),
    )
    return overwrite_table(
        encoder.assemble(encoded_df),
        f"{output_folder(spark, output_dir)}/training_matrix",
    ).drop("features")


def encode_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per request and active feature, using the encoder fitted on the first month.

    Missing values are imputed, infrequent categories map to a shared level, and unseen categories produce no row.
    """
    inputs = Inputs(spark, data_dir)
    encoder = Encoder.fit(inputs.clean_trips(), FEATURES)
    stack_entries = [
        f"{position}, z_{name}" for position, name in enumerate(FEATURES.numeric)
    ]
    stack_entries += [f"{name}_position, 1D" for name in FEATURES.ids]
    input_name = F.get(array_literal(encoder.input_names, "string"), "position").alias(
        "input_name"
    )
    return (
        encoder.encode(
            with_request_features(filter_valid_requests(inputs.table("trip_requests")))
        )
        .selectExpr(
            "message_id",
            f"stack({len(stack_entries)}, {', '.join(stack_entries)}) AS (position, input_value)",
        )
        .filter("position IS NOT NULL")
        .select("message_id", "position", input_name, "input_value")
    )
