"""JDBC access to a SQL warehouse."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator, Mapping
from contextlib import closing, contextmanager
from dataclasses import dataclass, field

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from chainlake.functions.text import quote_name
from chainlake.session import runs_on_one_machine
from chainlake.sources.definitions import DEFAULT_SCHEMA
from chainlake.storage.dialects import DEFAULT_DIALECT, DERBY, Dialect

SETTINGS = "spark.chainlake.warehouse"

# A column type as reported by the database: JDBC type code, precision and scale.
JdbcType = tuple[int, int, int]


class Connection:
    """A warehouse connection for SQL statements and metadata queries, not bulk data transfer."""

    def __init__(self, connection: JavaObject) -> None:
        self._connection = connection
        connection.setAutoCommit(False)

    def transact(self, *statements: str) -> int:
        """Execute statements in one transaction and return the last one's affected row count."""
        try:
            with closing(self._connection.createStatement()) as cursor:
                row_counts = [
                    cursor.executeLargeUpdate(statement) for statement in statements
                ]
        except Exception:
            self._connection.rollback()
            raise
        self._connection.commit()
        return row_counts[-1]

    def count(self, table: str) -> int:
        """Return the number of rows in a table."""
        with closing(self._connection.createStatement()) as cursor:
            result = cursor.executeQuery(f"SELECT COUNT(*) FROM {table}")
            result.next()
            return result.getLong(1)

    def tables(self, schema_name: str) -> set[str]:
        """Return the table names in a schema."""
        with closing(
            self._connection.getMetaData().getTables(None, schema_name, "%", None)
        ) as rs:
            return {rs.getString("TABLE_NAME") for _ in iter(rs.next, False)}

    def describe(
        self, table: str, columns: Iterable[str] = ("*",)
    ) -> dict[str, JdbcType]:
        """Return JDBC types by name for the given columns or expressions (default: all columns)."""
        with closing(self._connection.createStatement()) as cursor:
            query = f"SELECT {', '.join(columns)} FROM {table} WHERE 1 = 0"
            metadata = cursor.executeQuery(query).getMetaData()
            return {
                metadata.getColumnLabel(index): (
                    metadata.getColumnType(index),
                    metadata.getPrecision(index),
                    metadata.getScale(index),
                )
                for index in range(1, metadata.getColumnCount() + 1)
            }


@dataclass(frozen=True)
class Warehouse:
    """Warehouse connection settings and the target schema, which must already exist.

    ``properties`` are JDBC connection properties such as the user. ``max_connections`` limits the
    number of concurrent write tasks.
    """

    url: str
    schema_name: str = DEFAULT_SCHEMA
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    dialect: Dialect = DEFAULT_DIALECT
    max_connections: int = 32

    @classmethod
    def embedded(cls, spark: SparkSession) -> Warehouse:
        """Create an empty in-memory database in the driver JVM for local experimentation.

        Uses the Derby library bundled with Spark. Executors in other processes cannot access it.
        """
        if not runs_on_one_machine(spark) or "cluster" in spark.sparkContext.master:
            raise RuntimeError(
                f"set {SETTINGS}.url to a database that all executors can reach"
            )
        null_stream_method = "java.io.OutputStream.nullOutputStream"
        spark._jvm.System.setProperty("derby.stream.error.method", null_stream_method)
        return cls(f"jdbc:derby:memory:{uuid.uuid4().hex};create=true", dialect=DERBY)

    @classmethod
    def configured(cls, spark: SparkSession) -> Warehouse | None:
        """Build a warehouse from the session's ``spark.chainlake.warehouse.*`` settings.

        Returns ``None`` if ``url`` is unset. ``schema``, ``user`` and ``password`` are optional.
        """
        names = ("url", "schema", "user", "password")
        conf = {name: spark.conf.get(f"{SETTINGS}.{name}", None) for name in names}
        url = conf.pop("url")
        schema_name = conf.pop("schema") or DEFAULT_SCHEMA
        credentials = {name: value for name, value in conf.items() if value is not None}
        return cls(url, schema_name, credentials) if url else None

    def table(self, name: str) -> str:
        """Return the quoted, schema-qualified table name."""
        return ".".join(quote_name(part, '"') for part in (self.schema_name, name))

    @contextmanager
    def connect(self, spark: SparkSession) -> Iterator[Connection]:
        """Yield a connection, rolling back uncommitted work and closing it on exit."""
        properties = spark._jvm.java.util.Properties()
        for name, value in self.properties.items():
            properties.setProperty(name, value)
        with closing(
            spark._jvm.java.sql.DriverManager.getConnection(self.url, properties)
        ) as conn:
            try:
                yield Connection(conn)
            finally:
                conn.rollback()

    def create_table(self, df: DataFrame, table: str, column_types: str) -> None:
        """Create an empty ``table`` from the schema of ``df``, with ``column_types`` overrides."""
        writer = df.filter("false").write.option("createTableColumnTypes", column_types)
        writer.jdbc(self.url, table, "error", dict(self.properties))

    def append(self, df: DataFrame, table: str) -> None:
        """Append ``df`` to ``table`` from the executors. Task retries may write duplicate rows."""
        writer = df.write.options(numPartitions=self.max_connections, batchsize=10_000)
        writer.jdbc(self.url, table, "append", dict(self.properties))
