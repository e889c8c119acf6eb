"""How prices move around news events, relative to the market."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

EVENTS = ("earnings", "merger", "regulation", "product", "macro")
BEFORE, AFTER = 5, 10


def news_event_study(bars: DataFrame, news: DataFrame, before: int = BEFORE, after: int = AFTER) -> DataFrame:
    """Mean abnormal return per event type and offset in bars, and its running sum.

    ``news`` has one row per symbol and date with an ``<event>_event`` count for each type; every
    such row is also an event of type ``any``. An event belongs to the symbol's first bar on or
    after its date. Events without a full window of returns are left out.
    """
    series = Window.partitionBy("symbol").orderBy("date")
    previous = F.lag("close").over(series)
    moves = bars.filter(F.col("close").isNotNull()).select(
        "symbol", "date", F.when(previous != 0, F.col("close") / previous - 1).alias("r")
    )
    market = moves.groupBy("date").agg(F.avg("r").alias("market"))
    excess = moves.join(market, "date").select("symbol", "date", (F.col("r") - F.col("market")).alias("ar"))
    around = F.collect_list("ar").over(series.rowsBetween(-before, after))  # leaves out nulls
    windows = excess.select("symbol", "date", around.alias("ars"))
    kinds = F.array_compact(F.array(F.lit("any"), *[F.when(F.col(f"{e}_event") > 0, F.lit(e)) for e in EVENTS]))
    days = news.select("symbol", "date", F.lit(None).cast("date").alias("bar"), F.explode(kinds).alias("event"))
    marks = moves.select("symbol", "date", F.col("date").alias("bar"), F.lit(None).cast("string").alias("event"))
    # Seen from the last date backwards, the least bar date so far is the first one on or after.
    later = Window.partitionBy("symbol").orderBy(F.desc("date")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    placed = days.unionByName(marks).withColumn("bar", F.min("bar").over(later)).filter(F.col("event").isNotNull())
    events = placed.select("symbol", F.col("bar").alias("date"), "event").distinct().join(
        windows.filter(F.size("ars") == before + after + 1), ["symbol", "date"]
    )
    steps = events.select("event", F.posexplode("ars").alias("pos", "ar"), "ars").select(
        "event", (F.col("pos") - before).cast("int").alias("offset"), "ar",
        F.aggregate(F.slice("ars", 1, F.col("pos") + 1), F.lit(0.0), lambda total, x: total + x).alias("car"),
    )
    return steps.groupBy("event", "offset").agg(
        F.count(F.lit(1)).alias("n"), F.avg("ar").alias("mean_ar"), F.avg("car").alias("mean_car")
    )
