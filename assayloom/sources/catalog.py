"""Publish, list and register SQL tables in the session's catalog."""

from __future__ import annotations

from collections.abc import Mapping
from uuid import NAMESPACE_URL, uuid4, uuid5

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from assayloom.errors import ValidationError
from assayloom.functions.columns import quote_identifier
from assayloom.operators.conform import to_struct_type, replace_nan_with_null
from assayloom.sources.files import Folder
from assayloom.sources.formats import READ_OPTIONS
from assayloom.sources.listings import Source, read_as_stored
from assayloom.sources.schemas import LISTING_SCHEMAS
from assayloom.sources.stored_table import StoredTable


def publish_table(
    df: DataFrame, name: str, schema: str, location: str | None = None
) -> DataFrame:
    """Create or overwrite the SQL table ``name`` with ``df``, and return the table.

    The data is written, with NaN as null, to a new folder under ``location``, and the table location is
    then switched atomically, so readers see either the old or the new data. The default location is inside
    the database directory, so the files persist as long as the table does.
    """
    return _save_as_table(
        replace_nan_with_null(df), name, to_struct_type(schema), location
    )


def get_catalog_tables(spark: SparkSession, database: str) -> dict[str, DataFrame]:
    """Return the permanent tables and views of a database, keyed by name."""
    tables = (
        spark.sql("SHOW TABLES IN IDENTIFIER(:name)", args={"name": database})
        .filter("NOT isTemporary")
        .collect()
    )
    return {
        table.tableName: spark.table(f"{database}.{quote_identifier(table.tableName)}")
        for table in tables
    }


def register_listings(spark: SparkSession, source: Source) -> str:
    """Register a source's listings as tables in a dedicated database, and return the database name.

    A folder always maps to the same database, with external tables over its files. Other listings are copied.
    """
    folder = None if isinstance(source, Mapping) else Folder(spark, source)
    database = f"listings_{(uuid5(NAMESPACE_URL, folder.path) if folder else uuid4()).hex[:16]}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    for name in LISTING_SCHEMAS if folder else source:
        table = f"{database}.{quote_identifier(name)}"
        file_format = next(
            (fmt for fmt in READ_OPTIONS if folder and folder.has(f"{name}.{fmt}")),
            None,
        )
        if file_format is None:
            df = read_as_stored(spark, source, name)
            _save_as_table(df, table, df.schema)
        elif spark.catalog.tableExists(table):
            spark.catalog.refreshTable(table)
        else:
            path = folder.child(f"{name}.{file_format}")
            spark.catalog.createTable(
                table, path, file_format, **READ_OPTIONS[file_format]
            )
    return database


def _save_as_table(
    df: DataFrame, name: str, schema: StructType, location: str | None = None
) -> DataFrame:
    spark = df.sparkSession
    exists = spark.catalog.tableExists(name)
    if exists and spark.table(name).schema.simpleString() != schema.simpleString():
        raise ValidationError(
            f"Table {name} exists with other columns than {schema.simpleString()}"
        )
    if location is None:
        database, _, table = name.replace("`", "").rpartition(".")
        database_uri = spark.catalog.getDatabase(
            database or spark.catalog.currentDatabase()
        ).locationUri
        location = f"{database_uri}/{table.lower()}.versions"
    (data_path,) = (
        StoredTable(spark, location).create_if_missing(schema).replace(df).folders
    )
    if exists:
        escaped_path = data_path.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(
            f"ALTER TABLE IDENTIFIER(:name) SET LOCATION '{escaped_path}'",
            args={"name": name},
        )
        spark.catalog.refreshTable(name)
    else:
        spark.catalog.createTable(name, path=data_path, source="parquet", schema=schema)
    return spark.table(name)
