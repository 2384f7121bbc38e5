"""Readers for the input tables and the derived views shared across jobs."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabcast.model.linear import LinearModel
from cabcast.sources.tables import read_table, read_trips
from cabcast.trips.cleaning import FIRST_MONTH, clean, cleaning_steps
from cabcast.trips.features import FEATURES


@dataclass(frozen=True)
class Inputs:
    """Reads ``<data_dir>/<table>.parquet``, which may be a file or a directory of files."""

    spark: SparkSession
    data_dir: str

    def path(self, table: str) -> str:
        return f"{self.data_dir}/{table}.parquet"

    def table(self, name: str) -> DataFrame:
        """Read a table with its declared schema. Fails if any of its files is missing a column."""
        return read_table(self.spark, self.path(name), name)

    def trips(self) -> DataFrame:
        """Read the raw trips for the first month, which is used for model training."""
        return read_trips(self.spark, self.path("trips"))

    def later_trips(self) -> DataFrame:
        """Read the raw trips for the later months, with a ``file_month`` column."""
        return read_trips(self.spark, self.path("later_trips"), "file_month")

    def all_trips(self) -> DataFrame:
        """Read the raw trips for all months, with a ``file_month`` column."""
        return _with_first_month(self.trips()).unionByName(self.later_trips())

    def clean_trips(self) -> DataFrame:
        """Return the first month's clean trips with their features. ID columns remain integers."""
        return clean(self.trips(), cleaning_steps())

    def clean_later_trips(self) -> DataFrame:
        """Return the later months' clean trips. Each pickup must fall within its ``file_month``."""
        return clean(self.later_trips(), cleaning_steps(month=None))

    def all_clean_trips(self) -> DataFrame:
        """Return the clean trips for all months, with a ``file_month`` column."""
        return _with_first_month(self.clean_trips()).unionByName(
            self.clean_later_trips()
        )

    def current_model(self) -> LinearModel:
        """Load the saved model that is currently in use."""
        return LinearModel.named(self.table("model_terms"), FEATURES)

    def saved_models(self) -> dict[str, LinearModel]:
        """Load all saved models, keyed by name."""
        terms_df = self.table("model_terms")
        model_names = sorted(
            name for (name,) in terms_df.select("model_name").distinct().collect()
        )
        return {
            name: LinearModel.named(terms_df, FEATURES, name) for name in model_names
        }

    def scored_later_trips(self) -> DataFrame:
        """Return the later months' clean trips with the current model's margin, score and prediction."""
        return self.current_model().score(self.clean_later_trips())


def _with_first_month(trips_df: DataFrame) -> DataFrame:
    return trips_df.withColumn("file_month", F.lit(FIRST_MONTH))
