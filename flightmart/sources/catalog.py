"""Register published tables in the Spark catalog so that SQL users can query them by name."""

from collections.abc import Sequence

from pyspark.sql import SparkSession

from flightmart.schemas import Table


def create_namespace(spark: SparkSession, namespace: str, location: str) -> None:
    """Create the catalog database if it does not exist."""
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(namespace)} LOCATION {_quote_literal(location)}"
    )


def register_table(
    spark: SparkSession,
    namespace: str,
    table: Table,
    table_root: str,
    folders: Sequence[str],
) -> None:
    """Register ``namespace.table`` over the Parquet ``folders`` under ``table_root``.

    A single folder is registered as an external table and multiple folders as a view. Neither is
    managed, so altering or dropping the catalog entry never affects the data files.
    """
    name, table_type = _entry(spark, namespace, table)
    if len(folders) > 1:
        if table_type == "EXTERNAL":
            spark.sql(f"DROP TABLE {name}")
        path_glob = _quote_identifier(f"{table_root}/{{{','.join(folders)}}}/*.parquet")
        spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM parquet.{path_glob}")
        return
    location = _quote_literal(f"{table_root}/{folders[0] if folders else '_empty'}")
    if table_type == "EXTERNAL":
        spark.sql(f"ALTER TABLE {name} SET LOCATION {location}")
        return
    if table_type == "VIEW":
        spark.sql(f"DROP VIEW {name}")
    spark.sql(f"CREATE TABLE {name} ({table.ddl}) USING parquet LOCATION {location}")


def unregister_table(spark: SparkSession, namespace: str, table: Table) -> None:
    """Drop a catalog entry created by ``register_table``. Managed tables are left untouched."""
    name, table_type = _entry(spark, namespace, table)
    if table_type in ("EXTERNAL", "VIEW"):
        spark.sql(f"DROP {'VIEW' if table_type == 'VIEW' else 'TABLE'} {name}")


def _entry(spark: SparkSession, namespace: str, table: Table) -> tuple[str, str | None]:
    name = f"{_quote_identifier(namespace)}.{_quote_identifier(table.name)}"
    return name, (
        spark.catalog.getTable(name).tableType
        if spark.catalog.tableExists(name)
        else None
    )


def _quote_identifier(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"


def _quote_literal(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
