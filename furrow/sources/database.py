"""JDBC access to the operational source database and the target warehouse database.

In a database, each of the eight code lists is a separate table with its own column names, and
``farm_fields`` is called ``fields``. `DatabaseTable` maps these names on both read and write.
"""

import uuid
from collections.abc import Mapping
from contextlib import closing
from dataclasses import dataclass, field
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.operators.conform import conform_to_schema
from furrow.operators.rows import filter_created_after, union_all
from furrow.schemas import CODE_LIST_SPECS, SOURCE_TABLES, Schema, get_primary_key
from furrow.session import configure_session, materialize, scratch_folder

# Columns that may use a database-specific geometry type, which JDBC does not support.
NATIVE_GEOMETRY = ("meteo_coordinates", "field_polygon", "centroid_coordinates")

# Unbounded text type by JDBC subprotocol, for dialects that do not use TEXT.
_TEXT_TYPES = {"derby": "CLOB", "mysql": "CHAR", "sqlserver": "NVARCHAR(MAX)"}


@dataclass(frozen=True)
class Database:
    """A database schema accessed over JDBC.

    Attributes:
        url: The JDBC URL, without credentials.
        namespace: The schema that contains the tables.
        properties: Connection properties such as ``user`` and ``password``. They are passed to
            the connection and never included in SQL statements.
        partitions: Maximum number of concurrent connections per table read or write.
        batch_rows: Number of rows fetched or inserted per round trip.
    """

    spark: SparkSession
    url: str
    namespace: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    partitions: int = 8
    batch_rows: int = 10_000

    def __post_init__(self):
        configure_session(self.spark)

    def extract(self, name: str, after: datetime | None = None) -> DataFrame:
        """Read a source table in parallel key ranges and conform it to its declared schema.

        Filters and projections, including those applied later, are pushed down to the database.
        """
        schema = SOURCE_TABLES[name]
        if name == "code_lists":
            return union_all(
                DatabaseTable(self, list_name, schema).read()
                for list_name in CODE_LIST_SPECS
            )
        return DatabaseTable(self, name, schema).read(after)

    def query(self, statement: str, schema: Schema) -> DataFrame:
        """Run a ``SELECT`` in the database and conform its result to ``schema``."""
        return conform_to_schema(
            self.spark.read.load(format="jdbc", query=statement, **self.options), schema
        )

    def execute(self, *statements: str) -> None:
        """Execute statements atomically in a single transaction."""
        jvm = self.spark._jvm
        if driver := self.properties.get("driver"):
            jvm.org.apache.spark.sql.execution.datasources.jdbc.DriverRegistry.register(
                driver
            )
        jdbc_props = jvm.java.util.Properties()
        for name, value in self.properties.items():
            jdbc_props.setProperty(name, value)
        with closing(
            jvm.java.sql.DriverManager.getConnection(self.url, jdbc_props)
        ) as connection:
            connection.setAutoCommit(False)
            try:
                for statement in statements:
                    with closing(connection.createStatement()) as jdbc_statement:
                        jdbc_statement.execute(statement)
                connection.commit()
            except BaseException:
                connection.rollback()
                raise

    def tables(self, schemas: Mapping[str, Schema]) -> dict[str, "DatabaseTable"]:
        """Return existing tables as load targets, for example to use as the staging zone."""
        return {
            name: DatabaseTable(self, name, schema) for name, schema in schemas.items()
        }

    @property
    def options(self) -> dict:
        """Options for Spark's JDBC reader and writer."""
        return {
            "url": self.url,
            "numPartitions": self.partitions,
            "fetchsize": self.batch_rows,
            "batchsize": self.batch_rows,
            "preferTimestampNTZ": True,
            **self.properties,
        }


@dataclass(frozen=True)
class DatabaseTable:
    """An existing database table, exposed under the library's table name and schema.

    JDBC commits each partition separately, so rows are first written to a temporary table and then
    copied to the target in a single transaction. A failed load leaves the target unchanged.
    The database user needs permission to create tables in the schema.
    """

    database: Database
    name: str
    schema: Schema

    def read(self, after: datetime | None = None) -> DataFrame:
        """Read all rows, or only those created strictly after the given timestamp.

        Except for code lists, reads are partitioned by the first ID column. Hourly tables use the
        payload ID because they can be skewed by location. Partition bounds are computed from the
        filtered rows, since new rows would otherwise all end up in the last partition.
        """
        reader = self.database.spark.read.format("jdbc")
        reader = reader.options(**self.database.options, dbtable=self._relation)
        if self.name in CODE_LIST_SPECS:
            columns = dict.fromkeys(self.schema, F.lit(None)) | {
                "list_name": F.lit(self.name)
            }
            columns |= {name: F.col(db_name) for name, db_name in self._columns.items()}
            return conform_to_schema(reader.load().withColumns(columns), self.schema)
        key = (
            "meteo_landing_id"
            if "meteo_landing_id" in self.schema
            else get_primary_key(self.schema)
        )
        min_key, max_key = self._extremes(key, after)
        if min_key is not None:
            reader = reader.options(
                partitionColumn=key, lowerBound=min_key, upperBound=max_key
            )
        df = conform_to_schema(reader.load(), self.schema)
        return filter_created_after(df, after) if after else df

    def latest(self, column: str) -> Any:
        """Return a column's maximum, computed in the database, or None if it has no values."""
        return self._extremes(column)[1]

    def append(self, df: DataFrame) -> int:
        """Insert rows, matching columns by name, and return the row count."""
        return self._write(df)

    def replace(self, df: DataFrame) -> int:
        """Overwrite all rows, preserving the table definition, and return the new row count."""
        return self._write(df, f"DELETE FROM {self._table}")

    @property
    def _columns(self) -> dict[str, str]:
        """Mapping from library name to database name for each stored column."""
        if self.name not in CODE_LIST_SPECS:
            return {name: name for name in self.schema}
        spec = CODE_LIST_SPECS[self.name]
        extra_columns = {name: name for name in spec.extra_columns}
        return {
            "entry_id": spec.id_column,
            "entry_name": spec.name_column,
        } | extra_columns

    @property
    def _table(self) -> str:
        return f"{self.database.namespace}.{'fields' if self.name == 'farm_fields' else self.name}"

    @property
    def _relation(self) -> str:
        """The ``dbtable`` value: the table name, or a subquery that casts geometry to text."""
        if self.schema.keys().isdisjoint(NATIVE_GEOMETRY):
            return self._table
        text_type = _TEXT_TYPES.get(self.database.url.split(":")[1], "TEXT")
        casts = {
            name: f"CAST({name} AS {text_type}) AS {name}" for name in NATIVE_GEOMETRY
        }
        columns = ", ".join(casts.get(name, name) for name in self.schema)
        return f"(SELECT {columns} FROM {self._table}) as_text"

    def _extremes(self, column: str, after: datetime | None = None) -> tuple:
        db_name = self._columns[column]
        statement = (
            f"SELECT MIN({db_name}) AS low, MAX({db_name}) AS high FROM {self._table}"
        )
        if after:
            statement += f" WHERE created_on > '{after:%Y-%m-%d %H:%M:%S}'"
        schema = dict.fromkeys(["low", "high"], self.schema[column])
        return self.database.query(statement, schema).first()

    def _write(self, df: DataFrame, *pre_statements: str) -> int:
        """Run ``pre_statements`` and then insert the rows, all in one transaction."""
        database = self.database
        table = self._table
        columns = ", ".join(self._columns.values())
        temp_table = f"{database.namespace}.load_{uuid.uuid4().hex}"
        renamed_df = (
            conform_to_schema(df, self.schema)
            .select(*self._columns)
            .toDF(*self._columns.values())
        )
        with scratch_folder(database.spark, "database-load") as folder:
            load_df = materialize(renamed_df, f"{folder}/rows")
            database.execute(
                f"CREATE TABLE {temp_table} AS SELECT {columns} FROM {table} WITH NO DATA"
            )
            try:
                load_df.write.save(
                    format="jdbc", mode="append", dbtable=temp_table, **database.options
                )
                # A task that fails just after committing is retried and inserts duplicate rows.
                count_df = database.query(
                    f"SELECT COUNT(*) AS n FROM {temp_table}", {"n": "bigint"}
                )
                if (row_count := count_df.first().n) != load_df.count():
                    raise RuntimeError(
                        f"{table} was left as it was: a write was repeated."
                    )
                database.execute(
                    *pre_statements,
                    f"INSERT INTO {table} ({columns}) SELECT * FROM {temp_table}",
                )
            finally:
                database.execute(f"DROP TABLE {temp_table}")
        return row_count
