"""Relational database access over JDBC.

Executors read and write table data directly. The driver only runs short statements, such as DDL,
using the same JDBC classes, so no Python database package is needed.
"""

from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from flightmart.errors import ConfigurationError
from flightmart.sources.files import Folder
from flightmart.sources.scratch import new_scratch_path

_SETTINGS_PREFIX = "spark.flightmart.jdbc."

# Derby's defaults are tuned for small transactions, not bulk loads.
_EMBEDDED_SETTINGS = {
    "derby.storage.pageCacheSize": "8000",
    "derby.storage.logBufferSize": str(2**20),
    "derby.storage.logSwitchInterval": str(32 * 2**20),
    "derby.storage.checkpointInterval": str(128 * 2**20),
}


def quoted(identifier: str) -> str:
    """Quote a SQL identifier to preserve its case and special characters."""
    return '"' + identifier.replace('"', '""') + '"'


@dataclass(frozen=True)
class TableDefinition:
    """A table to create. ``exact`` lists the string columns usable with ``Database.exact_key``."""

    name: str
    schema: StructType
    exact: tuple[str, ...] = ()


class Transaction:
    """A JDBC transaction whose statements are committed atomically."""

    def __init__(self, connection):
        self._connection = connection

    def execute(self, statement: str) -> None:
        """Execute a statement that returns no rows."""
        with closing(self._connection.createStatement()) as cursor:
            cursor.execute(statement)

    def scalar(self, query: str):
        """Return the value of a single-row, single-column query."""
        return self.rows(query)[0][0]

    def rows(self, query: str) -> list[tuple]:
        """Fetch all rows of a query to the driver. Intended for small result sets."""
        with closing(self._connection.createStatement()) as cursor:
            result_set = cursor.executeQuery(query)
            column_indexes = range(1, result_set.getMetaData().getColumnCount() + 1)
            return [
                tuple(map(result_set.getObject, column_indexes))
                for _ in iter(result_set.next, False)
            ]

    def has_schema(self, schema: str) -> bool:
        """Return whether the schema exists."""
        return _has_exact_match(
            self._connection.getMetaData().getSchemas(None, schema), TABLE_SCHEM=schema
        )

    def has_table(self, schema: str, table: str) -> bool:
        """Return whether the table exists."""
        result_set = self._connection.getMetaData().getTables(None, schema, table, None)
        return _has_exact_match(result_set, TABLE_SCHEM=schema, TABLE_NAME=table)


@dataclass(frozen=True)
class Database:
    """A PostgreSQL or Derby schema. ``properties`` holds JDBC properties (user, password, etc.)."""

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    schema: str = "flightmart"
    batch_size: int = 10_000
    max_connections: int = 8

    @property
    def is_derby(self) -> bool:
        """Whether this is Derby, whose string type and comparison semantics differ."""
        return self.url.startswith("jdbc:derby:")

    def name_of(self, table: str) -> str:
        """Return the quoted, schema-qualified table name."""
        return f"{quoted(self.schema)}.{quoted(table)}"

    def type_of(self, column: StructField) -> str:
        """Map a Spark column to its SQL data type."""
        string_type = "VARCHAR(32672)" if self.is_derby else "TEXT"
        spark_type = column.dataType.simpleString().upper()
        return {"STRING": string_type, "DOUBLE": "DOUBLE PRECISION"}.get(
            spark_type, spark_type
        )

    def exact_key(self, column: str) -> str:
        """Return a string column's key clause, plus length as Derby ignores trailing spaces."""
        key_columns = [column, f"{column}_length"] if self.is_derby else [column]
        return f"({', '.join(map(quoted, key_columns))})"

    def create_statement(self, table: TableDefinition) -> str:
        """Build the CREATE TABLE statement. The only constraint is NOT NULL on the id columns."""
        column_types = {column.name: self.type_of(column) for column in table.schema}
        for name in table.exact if self.is_derby else ():
            column_types[f"{name}_length"] = (
                f"INT GENERATED ALWAYS AS (LENGTH({quoted(name)}))"
            )
        column_defs = [
            f"{quoted(name)} {sql_type}{' NOT NULL' if name in ('id', 'id_length') else ''}"
            for name, sql_type in column_types.items()
        ]
        return f"CREATE TABLE {self.name_of(table.name)} ({', '.join(column_defs)})"

    def rename_statement(self, table: str, new_name: str) -> str:
        """Build the statement that renames a table within the schema."""
        if self.is_derby:
            return f"RENAME TABLE {self.name_of(table)} TO {quoted(new_name)}"
        return f"ALTER TABLE {self.name_of(table)} RENAME TO {quoted(new_name)}"

    @contextmanager
    def transaction(self, spark: SparkSession) -> Iterator[Transaction]:
        """Open a transaction that commits on exit, or rolls back if the block raises."""
        # Resolving a query makes Spark register JDBC drivers that were supplied with --jars.
        spark.read.jdbc(
            self.url, "(VALUES (1)) AS probe (one)", properties=dict(self.properties)
        )
        properties = spark._jvm.java.util.Properties()
        for name, value in self.properties.items():
            properties.setProperty(name, value)
        connect = spark._jvm.java.sql.DriverManager.getConnection
        with closing(connect(self.url, properties)) as connection:
            connection.setAutoCommit(False)
            try:
                yield Transaction(connection)
            except BaseException:
                connection.rollback()
                raise
            connection.commit()

    def write_new(self, table: TableDefinition, df: DataFrame) -> None:
        """Create ``table`` and load ``df`` into it."""
        with self.transaction(df.sparkSession) as transaction:
            transaction.execute(self.create_statement(table))
        self.append(table, df)

    def append(self, table: TableDefinition, df: DataFrame) -> None:
        """Batch-insert rows from the executors, using one connection per partition."""
        # Spark sends null strings as CLOBs, which Derby rejects for VARCHAR, so use a sentinel.
        string_columns = [
            column.name for column in table.schema if column.dataType == StringType()
        ]
        fill_columns = string_columns if self.is_derby else []
        sentinel = uuid4().hex
        df = df.select(*table.schema.names)
        name = self.name_of(table.name)
        writer = df.fillna(sentinel, fill_columns).write.option(
            "batchsize", self.batch_size
        )
        writer.jdbc(self.url, name, "append", dict(self.properties))
        if columns := list(map(quoted, fill_columns)):
            set_clause = ", ".join(
                f"{column} = NULLIF({column}, '{sentinel}')" for column in columns
            )
            where_clause = " OR ".join(f"{column} = '{sentinel}'" for column in columns)
            with self.transaction(df.sparkSession) as transaction:
                transaction.execute(
                    f"UPDATE {name} SET {set_clause} WHERE {where_clause}"
                )

    def read(
        self, spark: SparkSession, table: str, partition_column: str | None = None
    ) -> DataFrame:
        """Read a table, in parallel ranges of the integer ``partition_column`` if one is given."""
        name = self.name_of(table)
        reader = spark.read.options(
            fetchsize=self.batch_size, pushDownPredicate=not self.is_derby
        )
        if partition_column:
            with self.transaction(spark) as transaction:
                lower_bound = transaction.scalar(
                    f"SELECT MIN({quoted(partition_column)}) FROM {name}"
                )
                upper_bound = transaction.scalar(
                    f"SELECT MAX({quoted(partition_column)}) FROM {name}"
                )
            reader = reader.options(
                partitionColumn=partition_column,
                lowerBound=lower_bound or 0,
                upperBound=upper_bound or 0,
                numPartitions=self.max_connections,
            )
        return reader.jdbc(self.url, name, properties=dict(self.properties))


def get_configured_database(spark: SparkSession) -> Database:
    """Return the database configured by ``spark.flightmart.jdbc.url`` and ``.schema``.

    ``.connections`` is the number of parallel writers or readers per table. Other settings with
    that prefix, such as ``.user``, are passed through as JDBC properties.
    """
    settings = {
        name.removeprefix(_SETTINGS_PREFIX): spark.conf.get(name)
        for name in spark.conf.getAll
        if name.startswith(_SETTINGS_PREFIX)
    }
    if "url" not in settings:
        raise ConfigurationError(
            f"set {_SETTINGS_PREFIX}url to a database all executors can reach"
        )
    url = settings.pop("url")
    schema = settings.pop("schema", Database.schema)
    max_connections = int(settings.pop("connections", Database.max_connections))
    return Database(url, settings, schema, max_connections=max_connections)


def get_configured_or_embedded_database(spark: SparkSession) -> Database:
    """Return the configured database, falling back to a new embedded Derby in local mode.

    Embedded Derby needs no server, but is not accessible from other processes.
    """
    scheme, _, path = Folder(spark, new_scratch_path(spark)).location.partition(":")
    is_local = (
        spark.sparkContext.master.partition("[")[0] == "local" and scheme == "file"
    )
    if spark.conf.get(f"{_SETTINGS_PREFIX}url", None) or not is_local:
        return get_configured_database(spark)
    for name, value in {
        **_EMBEDDED_SETTINGS,
        "derby.stream.error.file": f"{path}.log",
    }.items():
        spark._jvm.System.getProperties().putIfAbsent(name, value)
    max_connections = spark.conf.get(
        f"{_SETTINGS_PREFIX}connections", str(Database.max_connections)
    )
    return Database(
        f"jdbc:derby:{path};create=true", max_connections=int(max_connections)
    )


def _has_exact_match(result_set, **expected: str) -> bool:
    """Check a JDBC metadata result set for an exact match, as lookups treat names as patterns."""
    with closing(result_set):
        while result_set.next():
            if all(
                result_set.getString(column) == value
                for column, value in expected.items()
            ):
                return True
    return False
