"""Reading the landed input tables.

Every job reads its inputs through :func:`read_table`, so a deployment only has to point
``tables_dir`` at a folder (or object-store prefix) that holds one Parquet dataset per table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one landed table. Column pruning and filters reach the Parquet scan lazily."""
    return spark.read.parquet(table_path(tables_dir, name))
