"""Access to the service's raw tables, stored as one Parquet dataset per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ludoteca.schemas import TABLE_SCHEMAS

TABLES = tuple(TABLE_SCHEMAS)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table `name` stored as `<root>/<name>.parquet` with its declared schema.

    Declaring the schema spares a job that reads Parquet footers to infer it; tables
    without a declared schema are inferred.
    """
    reader = spark.read
    if name in TABLE_SCHEMAS:
        reader = reader.schema(TABLE_SCHEMAS[name])
    return reader.parquet(f"{root.rstrip('/')}/{name}.parquet")
