"""Register stored tables in the Spark catalog so they can be queried with SQL."""

from __future__ import annotations

from collections.abc import Collection
from hashlib import sha256

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from tellerlake.functions.text import quoted
from tellerlake.session import preferring

DEFINITION_PROPERTY = "tellerlake.definition"


def _sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def create_namespace(spark: SparkSession, name: str, location: str) -> None:
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {name} LOCATION {_sql_literal(location)}")


def register(
    spark: SparkSession,
    name: str,
    location: str,
    schema: StructType,
    layout: str,
    comment: str,
) -> dict[str, str]:
    """Register a Parquet directory as table ``name``, or return its properties if it is unchanged.

    Only tables registered by this function are ever replaced. They are external tables, so
    dropping them does not delete any data.
    """
    columns_ddl = ", ".join(
        f"{quoted(field.name)} {field.dataType.simpleString()}" for field in schema
    )
    definition = (
        f"({columns_ddl}) USING parquet {layout} "
        f"LOCATION {_sql_literal(location)} COMMENT {_sql_literal(comment)}"
    )
    digest = sha256(definition.encode()).hexdigest()
    if spark.catalog.tableExists(name):
        properties = dict(spark.sql(f"SHOW TBLPROPERTIES {name}").collect())
        existing_digest = properties.get(DEFINITION_PROPERTY)
        if existing_digest is None:
            raise ValueError(
                f"The name {name} belongs to a table that was made elsewhere"
            )
        if existing_digest == digest:
            spark.catalog.refreshTable(name)
            return properties
        spark.sql(f"DROP TABLE {name}")
    spark.sql(
        f"CREATE TABLE {name} {definition} TBLPROPERTIES ('{DEFINITION_PROPERTY}' = '{digest}')"
    )
    return {}


def set_property(spark: SparkSession, name: str, key: str, value: str) -> None:
    spark.sql(
        f"ALTER TABLE {name} SET TBLPROPERTIES ({_sql_literal(key)} = {_sql_literal(value)})"
    )


def add_partitions(
    spark: SparkSession, name: str, column: str, values: Collection[str]
) -> None:
    if values:
        partition_specs = " ".join(
            f"PARTITION ({column} = {_sql_literal(value)})" for value in values
        )
        spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {partition_specs}")


def find_partitions(spark: SparkSession, name: str) -> None:
    """Discover a table's partition directories and register them in the catalog."""
    with preferring(spark, {"spark.sql.hive.gatherFastStats": "false"}):
        spark.catalog.recoverPartitions(name)
