"""Parallel JDBC reads and writes for relational database tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from contextlib import ExitStack, closing
from dataclasses import dataclass, field
from uuid import uuid4

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StringType, StructField, StructType

from assayloom.operators.conform import (
    to_struct_type,
    create_empty_df,
    replace_nan_with_null,
)

# String keys need an explicit length so that the database can index them.
KEY_LENGTH = 800
# Derby's maximum decimal precision. Spark would otherwise fit wider decimals by reducing their scale.
_DERBY_PRECISION = 31
_STAGING_ATTEMPTS = 3


@dataclass(frozen=True)
class JdbcDatabase:
    """A JDBC database client that uses at most ``connections`` concurrent connections.

    ``options`` are passed to Spark's JDBC source and should include any credentials. Table names are
    interpolated as raw SQL in the database's dialect, so they must not come from untrusted input.

    Each write task commits independently, so a task that fails just after committing inserts
    duplicates on retry. Use ``upsert`` when writes must be idempotent.
    """

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 16
    batch_rows: int = 10_000

    def read(self, spark: SparkSession, table: str, split_by: str) -> DataFrame:
        """Read a full table in parallel, range-partitioned on the integer or date column ``split_by``."""
        options = self._read_options()
        column = self._quoted(spark, split_by)
        bounds_query = f"(SELECT MIN({column}) AS low_end, MAX({column}) AS high_end FROM {table}) bounds"
        lower_bound, upper_bound = spark.read.load(
            format="jdbc", dbtable=bounds_query, **options
        ).first()
        if lower_bound is not None:
            options |= {
                "partitionColumn": split_by,
                "lowerBound": str(lower_bound),
                "upperBound": str(upper_bound),
                "numPartitions": str(self.connections),
            }
        return spark.read.load(format="jdbc", dbtable=table, **options)

    def read_by_text(self, table: str, keys_df: DataFrame) -> DataFrame:
        """Read a full table, range-partitioned on a string key with boundaries sampled from ``keys_df``."""
        spark, (key,) = keys_df.sparkSession, keys_df.columns
        safe_keys_df = keys_df.filter(F.col(key).rlike(r"\A[\w-]+\z")).orderBy(
            F.xxhash64(key)
        )
        column = self._quoted(spark, key)
        cutoffs = [
            f"{column} < '{bound}'"
            for (bound,) in sorted(safe_keys_df.head(self.connections - 1))
        ]
        conditions = [*cutoffs, f"{column} IS NOT NULL"]
        # Each predicate excludes all earlier ranges, so the database collation need not match Python's sort order.
        ranges = [
            " AND NOT ".join([cond, *cutoffs[:i]]) for i, cond in enumerate(conditions)
        ] + [f"{column} IS NULL"]
        return spark.read.jdbc(
            self.url, table, predicates=ranges, properties=self._read_options()
        )

    def count(self, spark: SparkSession, table: str) -> int:
        """Return a table's row count, pushing the count down to the database."""
        count_query = f"(SELECT COUNT(*) AS row_total FROM {table}) counted"
        return int(
            spark.read.load(
                format="jdbc", dbtable=count_query, **self._read_options()
            ).first()[0]
        )

    def create_if_missing(
        self, spark: SparkSession, table: str, schema: StructType | str, key: str
    ) -> None:
        """Create an empty table with a unique index on ``key``, unless the table already exists."""
        try:
            self._write(
                create_empty_df(spark, schema),
                table,
                "errorifexists",
                self._column_types(to_struct_type(schema), key),
            )
        except AnalysisException as error:
            if (
                error.getCondition() != "TABLE_OR_VIEW_ALREADY_EXISTS"
                and "already exists" not in str(error)
            ):
                raise
        else:
            self._transact(
                spark,
                [
                    f"CREATE UNIQUE INDEX key_{uuid4().hex[:16]} ON {table} ({self._quoted(spark, key)})"
                ],
            )

    def upsert(self, updates_by_table: Mapping[str, DataFrame]) -> None:
        """Upsert into several tables in one transaction, using each DataFrame's first column as the merge key.

        Executors load a staging table for each target in parallel, then the database merges them. Writes
        from failed or retried tasks cannot leave partial or duplicate data in the target tables.
        """
        spark = next(iter(updates_by_table.values())).sparkSession
        merge_statements = []
        with ExitStack() as cleanup:
            for table, df in updates_by_table.items():
                key, *update_columns = columns = [
                    self._quoted(spark, name) for name in df.columns
                ]
                merge_statements.append(
                    f"MERGE INTO {table} t USING {self._staged(df, cleanup)} s ON (t.{key} = s.{key})"
                    f" WHEN MATCHED THEN UPDATE SET {', '.join(f'{name} = s.{name}' for name in update_columns)}"
                    f" WHEN NOT MATCHED THEN INSERT ({', '.join(columns)}) VALUES (s.{', s.'.join(columns)})"
                )
            self._transact(spark, merge_statements)

    def append(self, df: DataFrame, table: str) -> None:
        """Insert ``df`` in batches, writing NaN as null and creating the table if it does not exist."""
        self._write(df, table, "append")

    def replace(self, df: DataFrame, table: str) -> None:
        """Truncate the table, then load it as in ``append``. Not atomic: readers may see an empty or partial table."""
        self._write(df, table, "overwrite")

    def _write(
        self,
        df: DataFrame,
        table: str,
        mode: str,
        extra_options: Mapping[str, str] | None = None,
    ) -> None:
        options = {
            "batchsize": str(self.batch_rows),
            "numPartitions": str(self.connections),
            "truncate": "true",
        }
        replace_nan_with_null(df).write.jdbc(
            self.url, table, mode, {**options, **(extra_options or {}), **self.options}
        )

    def _staged(self, df: DataFrame, cleanup: ExitStack) -> str:
        """Load ``df`` exactly once into a new staging table and return its name. ``cleanup`` drops it on exit."""
        spark = df.sparkSession
        expected_count = df.count()
        for _ in range(_STAGING_ATTEMPTS):
            staging_table = f"staging_{uuid4().hex[:16]}"
            self._write(
                df.limit(0),
                staging_table,
                "errorifexists",
                self._column_types(df.schema, df.columns[0]),
            )
            cleanup.callback(self._transact, spark, [f"DROP TABLE {staging_table}"])
            self.append(df, staging_table)
            if self.count(spark, staging_table) == expected_count:
                return staging_table
        raise RuntimeError(
            f"Tasks repeated their inserts in each of {_STAGING_ATTEMPTS} attempts"
        )

    def _transact(self, spark: SparkSession, statements: Iterable[str]) -> None:
        properties = spark._jvm.java.util.Properties()
        properties.update(self.options)
        with closing(
            spark._jvm.java.sql.DriverManager.getConnection(self.url, properties)
        ) as connection:
            connection.setAutoCommit(False)
            try:
                for statement in statements:
                    connection.createStatement().executeUpdate(statement)
                connection.commit()
            finally:
                connection.rollback()

    def _column_types(self, schema: StructType, key: str) -> dict[str, str]:
        def get_type_override(column: StructField) -> str | None:
            if column.name == key and isinstance(column.dataType, StringType):
                return f"{key} VARCHAR({KEY_LENGTH})"
            if isinstance(column.dataType, DecimalType) and self.url.startswith(
                "jdbc:derby"
            ):
                precision = min(column.dataType.precision, _DERBY_PRECISION)
                return f"{column.name} DECIMAL({precision}, {column.dataType.scale})"
            return None

        type_overrides = ", ".join(filter(None, map(get_type_override, schema)))
        return {"createTableColumnTypes": type_overrides} if type_overrides else {}

    def _read_options(self) -> dict[str, str]:
        return {
            "url": self.url,
            "fetchsize": str(self.batch_rows),
            "preferTimestampNTZ": "true",
            **self.options,
        }

    def _quoted(self, spark: SparkSession, name: str) -> str:
        return spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(
            self.url
        ).quoteIdentifier(name)
