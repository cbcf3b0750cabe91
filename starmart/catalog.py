"""Tables that answer to their names in every session: the warehouse in Spark's catalog.

Each table has its rows in a folder of its own. To replace a table, the new rows are written to a new
folder first, and then the catalog entry is dropped and created anew. A failed write leaves
the tables as they were, and the folders of earlier tables stay where they are.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .schemas import BY_NAME, STAGING_EVENTS, TableSpec
from .warehouse import conform, enforce_not_null


def create_tables(spark: SparkSession, schemas: dict[str, T.StructType], folder: str, database: str = "default") -> dict[str, str]:
    """Drop the tables where present and create them empty; return the folder of each."""
    return {name: _replace(spark, name, schema, f"{folder}/{name}-{uuid.uuid4().hex}", database) for name, schema in schemas.items()}


def publish_tables(spark: SparkSession, tables: dict[str, DataFrame], folder: str, database: str = "default") -> None:
    """Replace tables of the star schema by the given rows, with their declared types.

    A NULL in a required column fails the job before any table changes. Staging columns may come
    in any order, which the table keeps.
    """
    written = {}
    for name, rows in tables.items():
        spec = BY_NAME[name]
        if name == STAGING_EVENTS.name:
            fields = {f.name.lower(): f for f in spec.schema.fields}
            spec = TableSpec(name, T.StructType([fields[c.lower()] for c in rows.columns]), spec.key, spec.required)
        path = f"{folder}/{name}-{uuid.uuid4().hex}"
        enforce_not_null(conform(rows, spec), spec.required, name).write.parquet(path)
        written[name] = spec.schema, path
    for name, (schema, path) in written.items():
        _replace(spark, name, schema, path, database)


def _replace(spark: SparkSession, name: str, schema: T.StructType, path: str, database: str) -> str:
    # The full name never means a temporary view of the session.
    full = f"spark_catalog.{database}.{name}"
    spark.sql(f"DROP TABLE IF EXISTS {full}")
    spark.catalog.createTable(full, path=path, source="parquet", schema=schema)
    return path


def describe_tables(spark: SparkSession, names: list[str], database: str = "default") -> DataFrame:
    """What a new session finds under each table name.

    Returns a row for each column: ``table_name, position, column_name, data_type, row_count, filled``.
    """
    session, rows = spark.newSession(), []
    for name in names:
        table = session.table(f"{database}.{name}")
        counts = table.agg(F.count("*"), *(F.count(f"`{c}`") for c in table.columns)).first()
        rows += [
            (name, i, field.name, field.dataType.simpleString(), counts[0], counts[i])
            for i, field in enumerate(table.schema.fields, 1)
        ]
    schema = "table_name string, position int, column_name string, data_type string, row_count bigint, filled bigint"
    return spark.createDataFrame(rows, schema)
