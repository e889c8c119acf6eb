"""Reports that appear as a whole or not at all.

A run writes each of its tables to a folder of its own. Only when all are complete does it add
itself to the list of runs, and readers go by that list, so a run that stopped halfway shows nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerframe.streaming.merge import has_table, latest_rows, merge_latest


def publish(tables: dict[str, DataFrame], period: DataFrame, root: str, run_id: str) -> None:
    """Writes all ``tables`` of a run, then lists it with the columns of ``period`` (one row)."""
    for name, df in tables.items():
        df.write.parquet(f"{root}/{run_id}/{name}")
    run = period.select(F.lit(run_id).alias("run_id"), "*", F.current_timestamp().alias("published_at"))
    merge_latest(period.sparkSession, run, f"{root}/runs", ["run_id"], ["published_at"])


def published_runs(spark: SparkSession, root: str) -> DataFrame:
    """The complete runs with their period."""
    return latest_rows(spark, f"{root}/runs", ["run_id"], ["published_at"])


def read_report(spark: SparkSession, root: str, table: str, run_id: str | None = None) -> DataFrame:
    """One table of a complete run, by default the latest, with its ``run_id``."""
    runs = published_runs(spark, root) if has_table(spark, f"{root}/runs") else None
    wanted = runs and runs.filter(F.lit(run_id is None) | (F.col("run_id") == run_id)).orderBy(F.desc("published_at")).first()
    if not wanted:
        raise FileNotFoundError(f"no complete report at {root}")
    return spark.read.parquet(f"{root}/{wanted.run_id}/{table}").withColumn("run_id", F.lit(wanted.run_id))
