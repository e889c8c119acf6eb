"""Incremental batch merge of landed quote loads into the stored bars table.

A load is the set of quote rows sharing (symbol, fetched_at). Each run applies the loads not
yet recorded in the load log: it merges their bars (newest load wins per (symbol, date)),
then appends the loads to the log. If a run stops between the two writes, the next run
applies those loads again, which changes nothing, so reruns and restarts never duplicate
or lose bars.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerframe.sources.quotes import PRICE_COLUMNS, normalized_quotes
from tickerframe.session import checkpointed
from tickerframe.streaming.merge import has_table, latest_rows, merge_latest

LOAD, BAR = ["symbol", "fetched_at"], ["symbol", "date"]


def apply_loads(spark: SparkSession, quotes: DataFrame, table: str, log: str) -> DataFrame:
    """Merge every unapplied load of ``quotes`` into ``table``; returns the stored bars."""
    rows = normalized_quotes(quotes)
    loads = rows.select("symbol", "fetched_at").distinct()
    if has_table(spark, log):
        loads = loads.join(latest_rows(spark, log, LOAD, ["applied_at"]), LOAD, "left_anti")
    loads = checkpointed(loads)
    new_rows = rows.join(loads, LOAD, "left_semi")
    merge_latest(spark, new_rows, table, BAR, ["fetched_at"])
    merge_latest(spark, loads.withColumn("applied_at", F.current_timestamp()), log, LOAD, ["applied_at"])
    return stored_bars(spark, table)


def stored_bars(spark: SparkSession, table: str) -> DataFrame:
    return latest_rows(spark, table, BAR, ["fetched_at"]).select(
        "symbol", "date", *PRICE_COLUMNS, F.col("fetched_at").alias("updated_at")
    )


def _upsert_sql() -> str:
    from tickerframe.sources.quotes import BARS_FROM_QUOTES_SQL

    return f"SELECT * EXCLUDE (provider, fetched_at), fetched_at AS updated_at FROM ({BARS_FROM_QUOTES_SQL})"


# Reference statement in DuckDB SQL over the landed ``quotes`` table: after every load is
# applied, the stored table holds each (symbol, date)'s bar from its newest load.
UPSERT_PRICE_BARS_SQL = _upsert_sql()
