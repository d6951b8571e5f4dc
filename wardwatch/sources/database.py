"""JDBC access to the events and predictions tables of a relational database.

The database's JDBC driver jar must be on the classpath.
"""

from collections.abc import Mapping

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wardwatch.functions.literals import create_literal_df
from wardwatch.operators.joins import without_known
from wardwatch.operators.validation import LENGTH_LIMITS
from wardwatch.schemas import TableSchema
from wardwatch.session import materialize

DATABASE_EVENTS = TableSchema(
    "health_events",
    "id bigint, event_type string, severity string, details string, location string, "
    "timestamp timestamp_ntz",
    key=("id",),
)
DATABASE_PREDICTIONS = TableSchema(
    "predictions", "id bigint, is_anomaly int", key=("id",)
)

# numPartitions is the number of connections that one read or write opens.
JDBC_DEFAULTS = {
    "numPartitions": "8",
    "fetchsize": "10000",
    "batchsize": "10000",
    "preferTimestampNTZ": "true",
}

# JDBC URL subprotocols of the databases that use CLOB for unbounded text.
_CLOB_DIALECTS = ("db2", "derby", "oracle")
_SQL_TYPES = {"bigint": "BIGINT", "int": "INTEGER", "timestamp_ntz": "TIMESTAMP"}
_NOT_NULL_COLUMNS = ("id", "event_type", "severity")


class DatabaseTable:
    """A database table with a numeric ``id``, read and written over parallel JDBC connections."""

    def __init__(
        self, spark: SparkSession, options: Mapping[str, str], schema: TableSchema
    ):
        if "url" not in options:
            raise ValueError("the database settings need a JDBC url")
        self._spark = spark
        self._options = {**JDBC_DEFAULTS, **options}
        self.schema = schema

    def definition(self) -> str:
        """Return the CREATE TABLE statement, including the primary key and length constraints."""
        text_type = (
            "CLOB" if self._options["url"].split(":")[1] in _CLOB_DIALECTS else "TEXT"
        )

        def build_column_ddl(name: str, data_type: str) -> str:
            max_length = LENGTH_LIMITS.get(name)
            if name in _NOT_NULL_COLUMNS:
                return f'"{name}" {f"VARCHAR({max_length})" if max_length else _SQL_TYPES[data_type]} NOT NULL'
            # Spark binds a null string as unbounded text, which some databases reject for a VARCHAR column.
            check = f' CHECK (LENGTH("{name}") <= {max_length})' if max_length else ""
            return f'"{name}" {_SQL_TYPES.get(data_type, text_type)}{check}'

        columns = ", ".join(
            build_column_ddl(name, data_type)
            for name, data_type in self.schema.types.items()
        )
        return f'CREATE TABLE {self.schema.name} ({columns}, PRIMARY KEY ("id"))'

    def create(self) -> "DatabaseTable":
        """Create the table if it does not exist. Uses raw DDL because Spark's writer cannot declare a primary key."""
        try:
            self._execute(f"SELECT 1 FROM {self.schema.name} WHERE 1 = 0")
        except Py4JJavaError:
            self._execute(self.definition())
        return self

    def read(self, above_id: int | None = None) -> DataFrame:
        """Read rows up to the current maximum id, so that concurrent inserts are excluded.

        Each connection reads one id range. Filters and projections are pushed down to the database.
        """
        where_clause = "" if above_id is None else f' WHERE "id" > {above_id:d}'
        bounds_query = f'SELECT min("id") AS low, max("id") AS high FROM {self.schema.name}{where_clause}'
        min_id, max_id = self._load(query=bounds_query).first()
        if min_id is None:
            return create_literal_df(self._spark, [], self.schema.ddl)
        df = self._load(
            dbtable=self.schema.name,
            partitionColumn="id",
            lowerBound=min_id,
            upperBound=max_id,
        )
        return df.filter(col("id").between(min_id, max_id)).select(
            self._typed_columns()
        )

    def append_new(self, df: DataFrame) -> DataFrame:
        """Insert and return the rows whose id is not already in the table.

        Each task inserts in one transaction, so an interrupted run is completed by the next. A task that is
        retried after committing fails with a primary key violation instead of inserting duplicates.
        """
        new_df = materialize(
            without_known(
                df.select(self._typed_columns()), self.read(), self.schema.key
            )
        )
        self._save(new_df, "append")
        return new_df

    def _execute(self, statement: str) -> None:
        sql = self._spark._jvm.org.apache.spark.sql
        options = {**self._options, "dbtable": self.schema.name}
        jdbc_options = sql.execution.datasources.jdbc.JDBCOptions(
            self._spark._jvm.PythonUtils.toScalaMap(options)
        )
        connection = (
            sql.jdbc.JdbcDialects.get(options["url"])
            .createConnectionFactory(jdbc_options)
            .apply(-1)
        )
        try:
            connection.createStatement().execute(statement)
        finally:
            connection.close()

    def _typed_columns(self) -> list:
        return [
            col(name).cast(data_type).alias(name)
            for name, data_type in self.schema.types.items()
        ]

    def _load(self, **options) -> DataFrame:
        return self._spark.read.load(format="jdbc", **{**self._options, **options})

    def _save(self, df: DataFrame, mode: str, **options) -> None:
        df.write.save(
            format="jdbc",
            mode=mode,
            dbtable=self.schema.name,
            **{**self._options, **options},
        )
