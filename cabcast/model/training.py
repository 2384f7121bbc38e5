"""Training data that is prepared once and reused across fits."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabcast.model.encoder import Encoder, Features
from cabcast.operators.parallel import spread
from cabcast.sources.workspace import materialize

COPIES_COLUMN = "copies"
# A packed row takes about 12 bytes in the cache, and each task unpacks only one block at a time.
ROWS_PER_TASK = (30_000, 12_000_000)
# Target rows per task when aggregating duplicates.
AGGREGATED_ROWS_PER_TASK = 500_000
# Rows sampled per aggregation task, and the minimum count in the sample for a row to be treated as a hot key.
_PROBED_PER_TASK, _FREQUENT = 200, 40


class MissingClassError(ValueError):
    """Raised when the training data is missing one of the two classes."""


def aggregate_duplicates(
    df: DataFrame, features: Features, *group_cols: str
) -> DataFrame:
    """Deduplicate on the features, label and ``group_cols``, recording each row's count in ``copies``.

    Training with ``copies`` as a frequency weight gives the same model as the original rows. This requires
    a shuffle, so use it for data that is persisted or reused across several fits and evaluations.
    """
    return df.groupBy(*group_cols, *features.names, features.label).agg(
        F.count("*").alias(COPIES_COLUMN)
    )


def compact(df: DataFrame, features: Features, *group_cols: str) -> DataFrame:
    """Materialize the result of ``aggregate_duplicates`` for later passes.

    Duplicates rarely share a partition, so map-side aggregation would hold almost every row in memory for no
    benefit. Only hot keys are aggregated map-side, to avoid skew. Other rows are first shuffled into partitions
    of bounded size. A sample determines the hot keys and partition count, and does not affect the resulting counts.
    """
    selected_df = df.select(*group_cols, *features.names, features.label)
    row_hash = F.xxhash64(*selected_df.columns)
    counts_df = (
        selected_df.sample(_PROBED_PER_TASK / AGGREGATED_ROWS_PER_TASK, seed=0)
        .groupBy(row_hash.alias("hash"))
        .count()
    )
    sample_size, hot_keys = counts_df.selectExpr(
        "sum(count)", f"collect_list(hash) FILTER (WHERE count >= {_FREQUENT})"
    ).first()
    if (sample_size or 0) <= _PROBED_PER_TASK:
        return materialize(aggregate_duplicates(selected_df, features, *group_cols))

    num_partitions = max(
        sample_size // _PROBED_PER_TASK + 1,
        df.sparkSession.sparkContext.defaultParallelism,
    )
    is_hot_key = row_hash.isin(hot_keys)
    splits = (
        selected_df.filter(~is_hot_key).repartition(
            num_partitions, *selected_df.columns
        ),
        selected_df.filter(is_hot_key),
    )
    return materialize(
        DataFrame.union(
            *(
                aggregate_duplicates(split_df, features, *group_cols)
                for split_df in splits
            )
        )
    )


@dataclass(frozen=True)
class TrainingSet:
    """Training rows with a ``copies`` frequency weight, and the encoder fitted on them."""

    rows: DataFrame
    encoder: Encoder
    row_count: int

    @classmethod
    def of(cls, df: DataFrame, features: Features) -> "TrainingSet":
        """Build a training set from raw rows, without a shuffle. Raises ``MissingClassError`` if a class is absent."""
        unit_weight_df = df.selectExpr(
            *features.names, features.label, f"1L AS {COPIES_COLUMN}"
        )
        encoder = _fit_encoder(unit_weight_df, features)
        return cls(unit_weight_df, encoder, sum(encoder.class_sizes))

    @classmethod
    def of_compacted(cls, df: DataFrame, features: Features) -> "TrainingSet":
        """Build a training set from the output of ``compact``, or a subset of it."""
        return cls(df, _fit_encoder(df, features), df.count())

    @property
    def size(self) -> int:
        """The row count before deduplication."""
        return sum(self.encoder.class_sizes)

    @property
    def features(self) -> Features:
        return self.encoder.features

    def weighted(
        self, rows_per_task: tuple[int, int] = ROWS_PER_TASK, slack: int = 1
    ) -> DataFrame:
        """Return the rows with a ``weight`` column equal to ``copies`` times the balanced class weight."""
        df = spread(self.rows, *rows_per_task, self.row_count, slack)
        return df.withColumn(
            "weight", F.col(COPIES_COLUMN) * self.encoder.class_weight()
        )


def _fit_encoder(df: DataFrame, features: Features) -> Encoder:
    encoder = Encoder.fit(df, features, COPIES_COLUMN)
    if 0 in encoder.class_sizes:
        raise MissingClassError(
            f"no training row has {features.label} = {encoder.class_sizes.index(0)}"
        )
    return encoder
