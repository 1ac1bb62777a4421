"""Catalog tables and JDBC databases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def create_database(spark: SparkSession, name: str, location: str | None = None) -> None:
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name}{loc}")


def create_table(spark: SparkSession, name: str, schema_ddl: str, fmt: str = "parquet",
                 partitioned_by: list[str] | None = None) -> None:
    """Create a catalog table only if it does not exist yet."""
    part = f" PARTITIONED BY ({', '.join(partitioned_by)})" if partitioned_by else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({schema_ddl}) USING {fmt}{part}")


def scan_catalog_table(spark: SparkSession, name: str, where: str | None = None) -> DataFrame:
    df = spark.table(name)
    return df.where(where) if where else df


def insert_select(df: DataFrame, table: str) -> None:
    """Append rows to a table, matching columns by name; table columns the rows lack get NULL."""
    target = df.sparkSession.table(table).schema
    df.select(*[F.col(f.name) if f.name in df.columns else F.lit(None).cast(f.dataType).alias(f.name)
                for f in target.fields]).write.insertInto(table)


def insert_values(spark: SparkSession, table: str, columns: list[str], rows: list[tuple]) -> None:
    """Append literal rows to some columns of a table; the other columns are NULL."""
    target = spark.table(table).schema
    given = spark.createDataFrame(rows, ", ".join(f"{c} {target[c].dataType.simpleString()}" for c in columns))
    full = given.select(*[F.col(f.name) if f.name in columns else F.lit(None).cast(f.dataType).alias(f.name)
                          for f in target.fields])
    full.write.insertInto(table)


def scan_jdbc(spark: SparkSession, url: str, table: str, properties: dict | None = None,
              where: str | None = None, partition_column: str | None = None, lower: int | None = None,
              upper: int | None = None, num_partitions: int | None = None) -> DataFrame:
    """Read a database table; a ``where`` predicate is pushed to the database, and a numeric
    partition column splits the read into parallel range queries."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column:
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", str(lower))
                  .option("upperBound", str(upper)).option("numPartitions", str(num_partitions or 8)))
    df = reader.load()
    return df.where(where) if where else df
