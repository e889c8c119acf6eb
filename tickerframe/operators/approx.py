"""Approximate distinct counts and quantiles with mergeable sketches.

Both are partial aggregates: each task builds a small sketch for its rows and sketches are
merged after the shuffle, so a hot symbol or day never gathers its raw values in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# HLL sketch size: 2^12 buckets, about 1.6% standard error; small sets stay in exact list mode.
HLL_LG_K = 12
QUANTILES = [0.01, 0.05, 0.5, 0.95]
# Rank error of the quantile sketch is about 1/accuracy of n.
QUANTILE_ACCURACY = 10000


def distinct_authors(posts: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct ``author_id`` per (symbol, date); null authors are ignored."""
    return (
        posts.filter(F.col("author_id").isNotNull())
        .groupBy("symbol", "date")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("author_id", lg_k)).alias("authors"))
    )


def daily_returns(bars: DataFrame) -> DataFrame:
    """close / previous close - 1 between consecutive bars with both closes and a non-zero base."""
    w = Window.partitionBy("symbol").orderBy("date")
    prev = F.lag("close").over(w)
    r = bars.select("symbol", "date", "close", prev.alias("prev"))
    return r.filter(F.col("close").isNotNull() & F.col("prev").isNotNull() & (F.col("prev") != 0)).select(
        "symbol", "date", (F.col("close") / F.col("prev") - 1).alias("r")
    )


def return_quantiles(bars: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate 1%, 5%, 50% and 95% quantiles of daily returns per symbol, with the count."""
    q = F.percentile_approx("r", QUANTILES, accuracy)
    agg = daily_returns(bars).groupBy("symbol").agg(q.alias("q"), F.count(F.lit(1)).alias("n"))
    return agg.select(
        "symbol", *[F.col("q")[i].alias(name) for i, name in enumerate(["q01", "q05", "q50", "q95"])], "n"
    )
