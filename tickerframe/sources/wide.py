"""Wide price frames, with a cell for each metric and ticker, to long daily bars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerframe.functions.columns import nan_to_null, strip_space

#: Metric names, in lower case and without blanks, and the bar column each becomes.
WIDE_METRICS = {
    "open": "open", "high": "high", "low": "low", "close": "close", "adjclose": "adj_close", "volume": "volume",
}


def prices_wide(wide: DataFrame) -> DataFrame:
    """One bar per ticker and day from rows of (``frame_id, fetched_at, day, labels, cells``).

    Labels are ``metric|ticker``. A ticker that has no plain close in a frame takes the first
    of its columns that names some close; without one the frame gives it no bars. Days without
    any value are no bars. Of a day in several frames the one fetched last counts.
    """
    cells = wide.select(
        "frame_id", "fetched_at", F.col("day").alias("date"), F.posexplode(F.arrays_zip("labels", "cells")).alias("pos", "c")
    ).select(
        "frame_id", "fetched_at", "date", "pos",
        F.lower(F.replace(F.split("c.labels", r"\|", 2)[0], F.lit(" "), F.lit(""))).alias("metric"),
        strip_space(F.get(F.split("c.labels", r"\|", 2), F.lit(1))).alias("symbol"),
        nan_to_null(F.col("c.cells")).alias("value"),
    ).filter(F.col("symbol").isNotNull())
    some_close = F.when(F.contains("metric", F.lit("close")), F.col("pos"))
    bars = cells.groupBy("symbol", "date", "frame_id", "fetched_at").agg(
        *[F.max(F.when(F.col("metric") == m, F.col("value"))).alias(c) for m, c in WIDE_METRICS.items()],
        F.bool_or(F.col("metric") == "close").alias("has_close"),
        F.min(some_close).alias("close_at"),
        F.min_by("value", some_close).alias("any_close"),
        F.count("value").alias("n"),
    ).filter((F.col("n") > 0) & F.col("close_at").isNotNull())
    bars = bars.withColumn("close", F.when(F.col("has_close"), F.col("close")).otherwise(F.col("any_close")))
    newest = F.struct("fetched_at", "frame_id")
    return bars.groupBy("symbol", "date").agg(*[F.max_by(c, newest).alias(c) for c in WIDE_METRICS.values()])
