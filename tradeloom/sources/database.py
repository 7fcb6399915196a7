"""Publish tables to a relational database over JDBC and read them back in parallel.

Executors write to a staging table in parallel. A single transaction then deletes the rows being replaced and inserts
the staged rows, so the change is atomic for readers. A task is retried if its executor is lost just after it commits,
which can duplicate staged rows. The transaction therefore validates the row count, and a mismatch restarts the load.
"""

from __future__ import annotations

import contextlib
import datetime as dt
import hashlib
import uuid
from collections.abc import Collection, Iterator, Mapping
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType, StructField, StructType, TimestampType

from tradeloom.session import create_empty_dataframe

JDBC_CONFIG_PREFIX = "spark.tradeloom.jdbc."

_STAGING_ATTEMPTS = 3


@dataclass(frozen=True)
class Database:
    """A JDBC database that is accessible from every executor.

    ``properties`` holds the JDBC connection properties, including credentials. ``connections`` limits parallel
    connections. Tables contain exactly the columns in their schema. Timestamps are stored as timezone-naive UTC to
    prevent time zone conversion. NaN and infinite values are stored as null because many databases reject them.
    """

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    @classmethod
    def from_settings(cls, spark: SparkSession) -> Database | None:
        """The database named by ``spark.tradeloom.jdbc.url``; other settings with that prefix are its properties."""
        properties = {
            key.removeprefix(JDBC_CONFIG_PREFIX): value
            for key, value in spark.conf.getAll.items()
            if key.startswith(JDBC_CONFIG_PREFIX)
        }
        return cls(properties.pop("url"), properties) if "url" in properties else None

    @property
    def key(self) -> str:
        """A hashed identifier for this database that does not expose its URL or credentials."""
        return hashlib.sha256(
            f"{self.url} {self.properties.get('user')}".encode()
        ).hexdigest()[:12]

    def create(self, spark: SparkSession, table: str, schema: str) -> bool:
        """Create ``table`` from ``schema`` if it does not exist, and return whether it is empty."""
        _to_storage_types(create_empty_dataframe(spark, schema), schema).write.jdbc(
            self.url, table, "ignore", dict(self.properties)
        )
        with self._session(spark) as statement:
            statement.setMaxRows(1)
            return not statement.executeQuery(f"SELECT 1 FROM {table}").next()

    def replace(self, df: DataFrame, table: str, schema: str) -> int:
        """Overwrite all rows of ``table``, preserving its grants and indexes, and return the inserted row count."""
        return self._swap(df, table, schema, "1 = 1")

    def replace_slices(
        self,
        df: DataFrame,
        table: str,
        schema: str,
        column: str,
        values: Collection[int | dt.date],
    ) -> int:
        """Overwrite the rows whose ``column`` is in ``values`` (years or dates) with the matching rows of ``df``."""
        if not values:
            return 0
        literals = ", ".join(
            f"{{d '{value}'}}" if isinstance(value, dt.date) else str(int(value))
            for value in values
        )
        delete_predicate = f"{self._quoted(df.sparkSession, column)} IN ({literals})"
        return self._swap(
            df.filter(df[column].isin(*values)), table, schema, delete_predicate
        )

    def append(self, df: DataFrame, table: str, schema: str) -> int:
        """Atomically append ``df`` to ``table``."""
        return self._swap(df, table, schema, "1 = 0")

    def read(
        self, spark: SparkSession, table: str, schema: str, split_by: str
    ) -> DataFrame:
        """Read ``table`` partitioned on the numeric or date column ``split_by``, using one connection per range."""
        options = {
            **self.properties,
            "url": self.url,
            "preferTimestampNTZ": "true",
            "fetchsize": "10000",
        }
        column = self._quoted(spark, split_by)
        bounds_query = (
            f"SELECT MIN({column}) AS lowest, MAX({column}) AS highest FROM {table}"
        )
        lower_bound, upper_bound = (
            spark.read.format("jdbc")
            .options(**options, query=bounds_query)
            .load()
            .first()
        )
        if lower_bound is not None:
            options.update(
                partitionColumn=split_by,
                lowerBound=str(lower_bound),
                upperBound=str(upper_bound),
                numPartitions=str(self.connections),
            )
        storage_df = spark.read.format("jdbc").options(**options, dbtable=table).load()
        return storage_df.selectExpr(
            *map(_from_storage_expr, StructType.fromDDL(schema))
        )

    def _swap(
        self, df: DataFrame, table: str, schema: str, delete_predicate: str
    ) -> int:
        spark = df.sparkSession
        storage_df = _to_storage_types(df, schema)
        self.create(spark, table, schema)
        columns = ", ".join(self._quoted(spark, name) for name in storage_df.columns)
        for _ in range(_STAGING_ATTEMPTS):
            with self._staged(
                storage_df, f"{table}_{uuid.uuid4().hex[:12]}", schema
            ) as (staging_table, row_count):
                with self._session(spark) as statement:
                    statement.executeLargeUpdate(
                        f"DELETE FROM {table} WHERE {delete_predicate}"
                    )
                    insert_sql = f"INSERT INTO {table} ({columns}) SELECT {columns} FROM {staging_table}"
                    if statement.executeLargeUpdate(insert_sql) == row_count:
                        statement.getConnection().commit()
                        return row_count
        raise OSError(
            f"repeated tasks kept doubling rows on their way to {table}, which is unchanged"
        )

    @contextlib.contextmanager
    def _staged(
        self, df: DataFrame, staging_table: str, schema: str
    ) -> Iterator[tuple[str, int]]:
        """Write ``df`` to a new staging table, yield its name and expected row count, and drop it on exit."""
        spark = df.sparkSession
        self.create(spark, staging_table, schema)
        try:
            yield staging_table, self._send(df, staging_table)
        finally:
            with self._session(spark) as statement:
                statement.executeUpdate(f"DROP TABLE {staging_table}")
                statement.getConnection().commit()

    def _send(self, df: DataFrame, staging_table: str) -> int:
        writer = df.write.options(batchsize=10_000, numPartitions=self.connections)
        writer.jdbc(self.url, staging_table, "append", dict(self.properties))
        return df.count()

    @contextlib.contextmanager
    def _session(self, spark: SparkSession) -> Iterator[Any]:
        """Yield a JDBC statement on a dedicated connection. Uncommitted changes are rolled back on exit."""
        properties = spark._jvm.java.util.Properties()
        properties.putAll(dict(self.properties))
        connection = spark._jvm.java.sql.DriverManager.getConnection(
            self.url, properties
        )
        try:
            connection.setAutoCommit(False)
            yield connection.createStatement()
        finally:
            connection.rollback()
            connection.close()

    def _quoted(self, spark: SparkSession, identifier: str) -> str:
        return spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(
            self.url
        ).quoteIdentifier(identifier)


# This in-memory database is visible only to the process that opens it, so it works in local mode but not on a cluster.
EMBEDDED_DATABASE = Database("jdbc:derby:memory:tradeloom;create=true")


def resolve_database(spark: SparkSession, database: Database | None) -> Database:
    """Return ``database``, falling back to the one in the session config and then to the embedded database."""
    return database or Database.from_settings(spark) or EMBEDDED_DATABASE


def _to_storage_types(df: DataFrame, schema: str) -> DataFrame:
    target_schema = StructType.fromDDL(schema)
    return df.to(target_schema).selectExpr(
        *(f"{_stored(column)} AS {column.name}" for column in target_schema)
    )


def _stored(column: StructField) -> str:
    if isinstance(column.dataType, TimestampType):
        return f"timestampadd(MICROSECOND, unix_micros({column.name}), TIMESTAMP_NTZ '1970-01-01')"
    if isinstance(column.dataType, DoubleType):
        return f"if(abs({column.name}) >= double('Infinity'), NULL, {column.name})"
    return column.name


def _from_storage_expr(column: StructField) -> str:
    value = (
        f"concat(string({column.name}), 'Z')"
        if isinstance(column.dataType, TimestampType)
        else column.name
    )
    return f"CAST({value} AS {column.dataType.simpleString()}) AS {column.name}"
