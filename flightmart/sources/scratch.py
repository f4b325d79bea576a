"""Materialize intermediate results on shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from flightmart.errors import ConfigurationError
from flightmart.sources.files import Folder

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory (``spark.checkpoint.dir``), optional only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise ConfigurationError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="flightmart-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{shared_folder(spark).rstrip('/')}/flightmart-{uuid4().hex}"


def temporary_path(spark: SparkSession) -> AbstractContextManager[str]:
    """Provide a unique path under the checkpoint directory that is deleted on exit."""
    return Folder(spark, shared_folder(spark)).temporary_subfolder()


def materialize(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``rows`` to Parquet and read them back to truncate lineage and get size statistics."""
    spark = rows.sparkSession
    path = path or new_scratch_path(spark)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_and_measure(
    rows: DataFrame, path: str | None = None, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize ``rows`` and compute aggregate ``metrics`` in the same Spark job."""
    observation = Observation()
    metric_columns = [metric.alias(name) for name, metric in metrics.items()]
    return (
        materialize(rows.observe(observation, *metric_columns), path),
        observation.get,
    )


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``rows`` to a temporary path that is deleted on exit."""
    with temporary_path(rows.sparkSession) as path:
        yield materialize(rows, path)


class Workspace:
    """Temporary storage for one job's intermediate tables. See ``workspace``."""

    def __init__(self, folder: str):
        self._folder = folder

    def store(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` for the lifetime of the workspace."""
        return materialize(rows, self.new_path())

    def store_and_measure(
        self, rows: DataFrame, **metrics: Column
    ) -> tuple[DataFrame, dict]:
        """Materialize ``rows`` for the lifetime of the workspace and compute ``metrics``."""
        return materialize_and_measure(rows, self.new_path(), **metrics)

    def new_path(self) -> str:
        """Return a unique path in the workspace."""
        return f"{self._folder}/{uuid4().hex}"


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Workspace]:
    """Yield a workspace for a job that materializes each step, and delete it on exit.

    Materialized steps are never recomputed, so shuffle file cleanup is enabled within the block.
    The job then only needs enough local disk for its largest step, not for all steps combined.
    """
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        with temporary_path(spark) as folder:
            yield Workspace(folder)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_setting)


def create_literal_df(
    spark: SparkSession, rows: Sequence[Sequence], ddl: str
) -> DataFrame:
    """Create a small DataFrame via Arrow, so it has size statistics and needs no Python worker."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
