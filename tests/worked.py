"""Test helper that runs a query on hand-written rows, using the real data directory layout."""

from pathlib import Path
from tempfile import mkdtemp

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from flightmart.registry import QUERIES
from flightmart.sources.datasets import get_table_path
from tests.awkward import INPUT_TABLES


def run_on(
    spark: SparkSession, folder: Path, name: str, **tables: list[dict]
) -> DataFrame:
    """Write ``tables`` as Parquet under ``folder`` and return the result of query ``name``."""
    data_dir = mkdtemp(dir=folder)
    for table_name, rows in tables.items():
        schema = to_arrow_schema(StructType.fromDDL(INPUT_TABLES[table_name]))
        pq.write_table(
            pa.Table.from_pylist(rows, schema), get_table_path(data_dir, table_name)
        )
    return QUERIES[name](spark, data_dir)
