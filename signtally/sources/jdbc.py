"""A JDBC-backed offset ledger that multiple jobs can share."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from signtally.schemas import LEDGER_SCHEMA, PARTITION_KEY
from signtally.session import checkpoint_to_shared_folder
from signtally.sources.ledger import Ledger

SETTINGS_PREFIX = "spark.signtally.jdbc."
LEDGER_TABLE = "offset_manager"

# Maps DataFrame column names to the ledger table's column names in the database.
_COLUMNS = {
    "groupid": "groupid",
    "topic": "topic",
    "partition_id": "partition",
    "until_offset": "untilOffset",
}
_COLUMN_LIST = ", ".join(f'"{column}"' for column in _COLUMNS.values())


class Transaction:
    """Executes statements on a single connection so they can be committed together."""

    def __init__(self, connection):
        self._connection = connection
        self._quote = connection.getMetaData().getIdentifierQuoteString()

    def execute(self, sql: str, parameters: Sequence[object] = ()) -> int:
        """Execute a statement with ``?`` placeholders and return the affected row count.

        Double-quoted identifiers are converted to the database's quoting style.
        """
        return self.execute_for_each(sql, [parameters])

    def execute_for_each(
        self, sql: str, parameter_sets: Iterable[Sequence[object]]
    ) -> int:
        """Execute a statement once per parameter set and return the total affected row count."""
        affected_rows = 0
        with closing(self._prepare(sql)) as statement:
            for parameters in parameter_sets:
                _bind_parameters(statement, parameters)
                affected_rows += statement.executeUpdate()
        return affected_rows

    def describe(
        self, sql: str, parameters: Sequence[object] = ()
    ) -> list[tuple[str, str]]:
        """Return the name and SQL type of each result column of a SELECT."""
        with closing(self._prepare(sql)) as statement:
            _bind_parameters(statement, parameters)
            metadata = statement.getMetaData()
            if metadata is None or not metadata.getColumnCount():
                raise ValueError("the statement returns no rows")
            column_indexes = range(1, metadata.getColumnCount() + 1)
            return [
                (metadata.getColumnLabel(i), _sql_type(metadata, i))
                for i in column_indexes
            ]

    def has_table(self, name: str) -> bool:
        """Return whether the current schema has a table with this unquoted name."""
        metadata = self._connection.getMetaData()
        namespace = self._connection.getCatalog(), self._connection.getSchema()
        with closing(metadata.getTables(*namespace, "%", None)) as tables:
            while tables.next():
                if tables.getString("TABLE_NAME").lower() == name.lower():
                    return True
        return False

    def _prepare(self, sql: str):
        return self._connection.prepareStatement(sql.replace('"', self._quote))


def _bind_parameters(statement, parameters: Sequence[object]) -> None:
    for index, value in enumerate(parameters, start=1):
        statement.setObject(index, value)


def _sql_type(metadata, index: int) -> str:
    name = metadata.getColumnTypeName(index).upper()
    size = max(1, metadata.getPrecision(index))
    if name in ("DECIMAL", "NUMERIC"):
        return f"{name}({size}, {metadata.getScale(index)})"
    return f"VARCHAR({size})" if name in ("CHAR", "VARCHAR") else name


@dataclass(frozen=True)
class Database:
    """A JDBC database. ``options`` are Spark JDBC source options, such as user and password."""

    spark: SparkSession
    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    @classmethod
    def configured(cls, spark: SparkSession) -> Database | None:
        """Return the database at ``spark.signtally.jdbc.url``, or None if it is unset.

        Other config keys with the same prefix become JDBC options.
        """
        options = {
            key.removeprefix(SETTINGS_PREFIX): value
            for key, value in spark.conf.getAll.items()
            if key.startswith(SETTINGS_PREFIX)
        }
        return cls(spark, options.pop("url"), options) if "url" in options else None

    @classmethod
    def in_process(cls, spark: SparkSession) -> Database:
        """Create an in-memory Derby database. It is process-local, so it requires local mode."""
        if spark.sparkContext.master.split("[")[0] != "local":
            raise ValueError(
                f"set {SETTINGS_PREFIX}url to a database that all executors can reach"
            )
        properties = spark._jvm.java.lang.System.getProperties()
        properties.putIfAbsent(
            "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
        )
        return cls(spark, f"jdbc:derby:memory:ledger_{uuid.uuid4().hex};create=true")

    def read(self, table: str, predicates: Sequence[str] | None = None) -> DataFrame:
        """Read a table with one task per predicate. Filters are pushed down to the database."""
        options = {"fetchsize": "10000", **self.options}
        return self.spark.read.jdbc(
            self.url, table, predicates=predicates, properties=options
        )

    def select(self, sql: str, parameters: Sequence[object] = ()) -> DataFrame:
        """Run a SELECT with ``parameters`` bound to its ``?`` placeholders in order.

        Spark's JDBC source does not support bind parameters, so the result is materialized in a
        temporary table, which is dropped once an executor has fetched it.
        """
        temp_table = f"selected_{uuid.uuid4().hex}"
        with self.transaction() as transaction:
            column_names, column_types = zip(*transaction.describe(sql, parameters))
        column_defs = ", ".join(
            f"c{i} {sql_type}" for i, sql_type in enumerate(column_types)
        )
        self.execute(f"CREATE TABLE {temp_table} ({column_defs})")
        try:
            self.execute(f"INSERT INTO {temp_table} {sql}", parameters)
            return checkpoint_to_shared_folder(
                self.read(temp_table).toDF(*column_names)
            )
        finally:
            self.execute(f"DROP TABLE {temp_table}")

    def has_table(self, name: str) -> bool:
        """Return whether ``name`` is a plain identifier that refers to an existing table."""
        with self.transaction() as transaction:
            return name.isidentifier() and transaction.has_table(name)

    def append(self, df: DataFrame, table: str) -> None:
        """Insert rows from the executors, using at most ``numPartitions`` connections."""
        options = {"batchsize": "10000", "numPartitions": "16", **self.options}
        df.write.jdbc(self.url, table, mode="append", properties=options)

    def execute(self, sql: str, parameters: Sequence[object] = ()) -> int:
        """Execute a statement in its own transaction and return the affected row count."""
        with self.transaction() as transaction:
            return transaction.execute(sql, parameters)

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Open a transaction that commits on success and rolls back if the block raises."""
        with closing(self._connect()) as connection:
            connection.setAutoCommit(False)
            try:
                yield Transaction(connection)
                connection.commit()
            except BaseException:
                connection.rollback()
                raise

    def _connect(self):
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for key, value in self.options.items():
            properties.setProperty(key, value)
        return java.sql.DriverManager.getConnection(self.url, properties)


def _key_match_sql(table: str, group: str, topic: str, partition: str) -> str:
    """Build a SQL predicate that matches a key exactly and can use the index.

    Many databases ignore trailing spaces in ``=``, so string lengths are compared as well.
    ``COALESCE`` gives a ``?`` placeholder the column's type, because some databases reject an
    untyped parameter in ``LENGTH``.
    """

    def match_exactly(column: str, value: str) -> str:
        col_ref = f'{table}."{column}"'
        return f"{col_ref} = {value} AND LENGTH({col_ref}) = LENGTH(COALESCE({value}, {col_ref}))"

    partition_match = f'{table}."partition" = {partition}'
    return f"{match_exactly('groupid', group)} AND {match_exactly('topic', topic)} AND {partition_match}"


def _create_table(database: Database, table: str) -> None:
    if not (table.isascii() and table.isidentifier()):
        raise ValueError(f"not a plain table name: {table!r}")
    text_type = "VARCHAR(1000)"
    if database.url.startswith(("jdbc:mysql:", "jdbc:mariadb:")):
        # MySQL and MariaDB limit index key length and default to a case-insensitive collation.
        text_type = "VARCHAR(255) CHARACTER SET utf8mb4 COLLATE utf8mb4_bin"
    database.execute(
        f'CREATE TABLE {table} ("groupid" {text_type} NOT NULL, "topic" {text_type} NOT NULL, '
        '"partition" BIGINT NOT NULL, "untilOffset" BIGINT)'
    )


def _create_index(database: Database, table: str) -> None:
    """Create a non-unique index on the key; a uniqueness check would ignore trailing spaces."""
    database.execute(
        f'CREATE INDEX {table}_key ON {table} ("groupid", "topic", "partition")'
    )


def _load(database: Database, table: str, df: DataFrame) -> None:
    """Load a new table from the executors, then index it, which is faster than indexing first."""
    database.append(df.select(*_COLUMNS).toDF(*_COLUMNS.values()), table)
    _create_index(database, table)


def _to_ledger_schema(df: DataFrame) -> DataFrame:
    return (
        df.select(*_COLUMNS.values())
        .toDF(*_COLUMNS)
        .to(StructType.fromDDL(LEDGER_SCHEMA))
    )


class SqlLedger(Ledger):
    """A ledger backed by a database table, which is created if it does not exist."""

    READERS = 8
    MAX_DIRECT_ROWS = 1_000

    def __init__(self, database: Database, table: str = LEDGER_TABLE):
        self.database = database
        self.table = table
        if not database.has_table(table):
            _create_table(database, table)
            _create_index(database, table)

    @classmethod
    def copy_of(
        cls, df: DataFrame, database: Database, table: str = LEDGER_TABLE
    ) -> SqlLedger:
        """Open the ledger in ``table``, initializing it from ``df`` if it does not exist."""
        if database.has_table(table):
            return cls(database, table)
        _create_table(database, table)
        _load(database, table, df)
        ledger = cls(database, table)
        loaded_count = database.read(
            f"(SELECT COUNT(*) AS n FROM {table}) counted"
        ).first()[0]
        if loaded_count != df.count():
            # A retried task inserted duplicate rows; upsert to deduplicate them.
            ledger.upsert(df)
        return ledger

    def read(self) -> DataFrame:
        predicates = [
            f'ABS(MOD("partition", {self.READERS})) = {n}' for n in range(self.READERS)
        ]
        return _to_ledger_schema(self.database.read(self.table, predicates))

    def of_group(self, group: str) -> DataFrame:
        """Return a consumer group's rows, pushing the filter down to the database.

        The database may ignore case or trailing spaces, so Spark rechecks the group name. It uses
        ``array_contains`` because the optimizer would drop a second equality filter as redundant.
        """
        df = _to_ledger_schema(self.database.read(self.table)).filter(
            F.col("groupid") == group
        )
        return df.filter(F.array_contains(F.lit([group]), F.col("groupid")))

    def positions(self, group: str, topics: Sequence[str]) -> DataFrame:
        subscribed_df = self.of_group(group).filter(F.col("topic").isin(*topics))
        return subscribed_df.select(*PARTITION_KEY, "until_offset")

    def store(self, group: str, offsets_df: DataFrame) -> None:
        """Upsert a consumer group's offsets.

        Small updates are written directly, so streaming jobs avoid a staging table per batch.
        """
        rows = offsets_df.select(*PARTITION_KEY, "until_offset").take(
            self.MAX_DIRECT_ROWS + 1
        )
        if len(rows) > self.MAX_DIRECT_ROWS:
            super().store(group, offsets_df)
            return
        with self.database.transaction() as transaction:
            transaction.execute_for_each(
                f"DELETE FROM {self.table} WHERE {_key_match_sql(self.table, '?', '?', '?')}",
                (
                    (group, group, topic, topic, partition)
                    for topic, partition, _ in rows
                ),
            )
            transaction.execute_for_each(
                f"INSERT INTO {self.table} ({_COLUMN_LIST}) VALUES (?, ?, ?, ?)",
                ((group, *row) for row in rows),
            )

    def upsert(self, df: DataFrame) -> int:
        """Upsert ``df`` and return the number of rows written.

        The executors load a staging table, which is merged into the ledger in one transaction.
        Duplicate rows staged by task retries are removed during the merge.
        """
        staging_table = f"staged_{uuid.uuid4().hex}"
        join_condition = _key_match_sql(
            self.table, 's."groupid"', 's."topic"', 's."partition"'
        )
        _create_table(self.database, staging_table)
        try:
            _load(self.database, staging_table, df)
            with self.database.transaction() as transaction:
                transaction.execute(
                    f"DELETE FROM {self.table} "
                    f"WHERE EXISTS (SELECT 1 FROM {staging_table} s WHERE {join_condition})"
                )
                return transaction.execute(
                    f"INSERT INTO {self.table} ({_COLUMN_LIST}) SELECT {_COLUMN_LIST} FROM ("
                    f'SELECT DISTINCT {_COLUMN_LIST}, LENGTH("groupid") AS group_length, '
                    f'LENGTH("topic") AS topic_length FROM {staging_table}) s'
                )
        finally:
            self.database.execute(f"DROP TABLE {staging_table}")
