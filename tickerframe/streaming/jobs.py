"""Structured Streaming jobs that keep tables current as landed rows arrive.

Each job reads its landed table as a file stream, and in ``foreachBatch`` merges the
micro-batch into a stored table with :func:`tickerframe.streaming.merge.merge_latest`.
Progress is kept in a checkpoint folder, so a stopped job resumes where it left off, and a
re-delivered batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerframe.sources.payloads import (
    articles_from_payloads,
    finnhub_from_payloads,
    posts_from_payloads,
)
from tickerframe.sources.quotes import PRICE_COLUMNS, normalized_quotes
from tickerframe.streaming.merge import has_table, latest_rows, merge_latest

NEWS_PROVIDERS = ["finnhub", "newsapi", "gnews"]
NEWEST = ["fetched_at", "payload_id"]


def _run(stream: DataFrame, handle, table: str, checkpoint: str) -> None:
    if not has_table(stream.sparkSession, table):  # a source without rows still gives a table
        handle(stream.sparkSession.createDataFrame([], stream.schema), -1)
    query = (
        stream.writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def file_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet file stream over a folder; a single landed file is watched through its folder."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        reader = reader.option("pathGlobFilter", p.getName())
        path = p.getParent().toString()
    return reader.parquet(path)


# ---- latest bars -----------------------------------------------------------------------


def bar_upsert_batch(spark: SparkSession, table: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = normalized_quotes(batch).select(
            "symbol", "date", *PRICE_COLUMNS, F.col("fetched_at")
        )
        merge_latest(spark, rows, table, ["symbol", "date"], ["fetched_at"])

    return handle


def stream_bar_upsert(spark: SparkSession, source: str, schema, table: str, checkpoint: str, max_files=None) -> DataFrame:
    """Keep the newest bar per (symbol, date) as quote loads arrive; returns the stored table."""
    _run(file_stream(spark, source, schema, max_files), bar_upsert_batch(spark, table), table, checkpoint)
    return latest_rows(spark, table, ["symbol", "date"], ["fetched_at"]).select("symbol", "date", *PRICE_COLUMNS, "fetched_at")


# ---- post counts ---------------------------------------------------------------------


def post_batch(spark: SparkSession, posts_table: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        social = batch.filter(F.col("provider") == "social")
        posts = posts_from_payloads(social).select(
            "symbol", "post_id", "date", "likes", "retweets", "fetched_at", "payload_id"
        )
        merge_latest(spark, posts, posts_table, ["symbol", "post_id"], NEWEST)

    return handle


def daily_post_counts(posts: DataFrame) -> DataFrame:
    return posts.groupBy("symbol", "date").agg(
        F.count(F.lit(1)).alias("posts"),
        F.sum("likes").cast("long").alias("likes"),
        F.sum("retweets").cast("long").alias("retweets"),
    )


def stream_post_counts(spark: SparkSession, source: str, schema, posts_table: str, checkpoint: str, max_files=None) -> DataFrame:
    """Daily post counts and engagement, each post counted once with its newest delivery."""
    _run(file_stream(spark, source, schema, max_files), post_batch(spark, posts_table), posts_table, checkpoint)
    return daily_post_counts(latest_rows(spark, posts_table, ["symbol", "post_id"], NEWEST))


# ---- news items ----------------------------------------------------------------------


def news_batch(spark: SparkSession, table: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        p = batch.filter(F.col("provider").isin(NEWS_PROVIDERS))
        keep = ("fetched_at", "payload_id")
        items = finnhub_from_payloads(p.filter(F.col("provider") == "finnhub"), keep).unionByName(
            articles_from_payloads(p.filter(F.col("provider") != "finnhub"), keep)
        )
        merge_latest(spark, items, table, ["symbol", "item_id"], NEWEST)

    return handle


def stream_news_items(spark: SparkSession, source: str, schema, table: str, checkpoint: str, max_files=None) -> DataFrame:
    """De-duplicated news items: per (symbol, item_id) the copy from the newest payload."""
    _run(file_stream(spark, source, schema, max_files), news_batch(spark, table), table, checkpoint)
    return latest_rows(spark, table, ["symbol", "item_id"], NEWEST).select(
        "symbol", "provider", "item_id", "date", "headline", "summary", "url", "source"
    )


def _latest_bar_sql() -> str:
    from tickerframe.sources.quotes import BARS_FROM_QUOTES_SQL

    return f"SELECT * EXCLUDE (provider, fetched_at), fetched_at FROM ({BARS_FROM_QUOTES_SQL})"


# Reference statement in DuckDB SQL over the landed ``quotes`` table: once the stream has
# consumed every quote file, the latest-bar table equals the newest load's bar per key.
STREAM_BAR_UPSERT_SQL = _latest_bar_sql()
