"""Load input tables, each stored in a data directory as a ``<name>.parquet`` file or folder."""

from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from flightmart.errors import SourceError


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of the input table ``name``."""
    return f"{data_dir}/{name}.parquet"


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read Parquet data, failing fast if there is none at ``path``."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        raise SourceError(f"cannot read {path}: {error.getMessage()}") from error


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load the input table ``name``."""
    return read_parquet(spark, get_table_path(data_dir, name))


def load_stored_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Load the flight table and airport dimension written by a previous run."""
    return load_table(spark, data_dir, "stored_flights"), load_table(
        spark, data_dir, "stored_airports"
    )


def require_readable(df: DataFrame, required_columns: Iterable[str]) -> None:
    """Fail fast if ``df`` is missing a required column or can't be read. Empty input is allowed."""
    missing_columns = sorted(set(required_columns) - set(df.columns))
    if missing_columns:
        raise SourceError(
            f"the source lacks required columns: {', '.join(missing_columns)}"
        )
    df.isEmpty()
