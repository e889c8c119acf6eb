"""Stored tables that hold the newest row per key and survive a stop at any point.

A merge appends its rows as new files and never changes older ones; a read picks the newest
row per key. "Newest wins" is associative and idempotent, so a batch that is applied twice, split
differently or re-run after a crash leaves the same table, which is what makes the streaming
jobs exactly-once on restart. When many files have gathered, their newest rows are written
to a folder of the next generation, which counts from the moment it is complete. Folders of
earlier generations are left in place.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MOST_FILES = 2000


def _listed(spark: SparkSession, path: str) -> list[str]:
    """Names in a folder; none if there is no such folder."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [x.getPath().getName() for x in fs.listStatus(p)] if fs.exists(p) else []


def newest_per_key(rows: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Per key, the row with the greatest ``order`` (a partial aggregate, so duplicates combine early)."""
    values = [c for c in rows.columns if c not in keys]
    best = F.max_by(F.struct(*values), F.struct(*order))
    return rows.groupBy(*keys).agg(best.alias("_r")).select(*keys, *[F.col(f"_r.{c}").alias(c) for c in values])


def _generation(spark: SparkSession, path: str) -> tuple[int, str] | None:
    """Number and folder of the newest complete generation."""
    found = [(int(m[1]), f"{path}/{name}") for name in _listed(spark, path) if (m := re.match(r"generation-(\d+)", name))]
    return next((g for g in sorted(found, reverse=True) if "_SUCCESS" in _listed(spark, g[1])), None)


def has_table(spark: SparkSession, path: str) -> bool:
    return _generation(spark, path) is not None


def latest_rows(spark: SparkSession, path: str, keys: list[str], order: list[str]) -> DataFrame:
    """The stored table: the newest row per key."""
    found = _generation(spark, path)
    if found is None:
        raise FileNotFoundError(f"no table was stored at {path}")
    return newest_per_key(spark.read.parquet(found[1]), keys, order)


def merge_latest(
    spark: SparkSession, updates: DataFrame, path: str, keys: list[str], order: list[str], most_files: int = MOST_FILES
) -> None:
    """Merge ``updates`` into the table at ``path``; an empty update still makes an empty table."""
    number, folder = _generation(spark, path) or (0, f"{path}/generation-0")
    newest_per_key(updates, keys, order).write.mode("append").parquet(folder)
    if len(_listed(spark, folder)) > most_files:
        following = f"{path}/generation-{number + 1}-{uuid.uuid4().hex[:8]}"
        latest_rows(spark, path, keys, order).write.parquet(following)
