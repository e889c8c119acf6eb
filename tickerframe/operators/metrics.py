"""Forecast error metrics over (symbol, date, y, p) rows, grouped per symbol (or member).

Every metric is a grouped aggregate over precomputed per-row terms; the only window is the
lag that pairs consecutive rows for the directional measures.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Smallest positive double step; the floor of |y| in the percentage error.
EPSILON = 2.220446049250313e-16


def _r2(sse, sst, constant_truth_exact_is_one: bool):
    base = F.lit(1.0) - sse / sst
    if constant_truth_exact_is_one:
        return F.when(sst == 0, F.when(sse == 0, F.lit(1.0)).otherwise(F.lit(0.0))).otherwise(base)
    return F.when(sst == 0, F.lit(0.0)).otherwise(base)


def with_pair_terms(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Add the previous row's y and p within each key, in date order."""
    w = Window.partitionBy(*keys).orderBy("date")
    return rows.withColumn("y_prev", F.lag("y").over(w)).withColumn("p_prev", F.lag("p").over(w))


def regression_metrics(rows: DataFrame, keys: list[str], constant_truth_exact_is_one: bool = True) -> DataFrame:
    """mse, mae, mape (a fraction), r2 and direction_up_pct per key.

    ``direction_up_pct`` is 100 times the share of consecutive pairs where "y rose" equals
    "p rose" (strictly greater than the previous value of the same series); null with a
    single row.
    """
    t = with_pair_terms(rows, keys)
    e = F.col("p") - F.col("y")
    rose_y = F.col("y") > F.col("y_prev")
    rose_p = F.col("p") > F.col("p_prev")
    same = F.when(F.col("y_prev").isNotNull(), (rose_y == rose_p).cast("double"))
    agg = t.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(e * e).alias("mse"),
        F.avg(F.abs(e)).alias("mae"),
        F.avg(F.abs(e) / F.greatest(F.abs(F.col("y")), F.lit(EPSILON))).alias("mape"),
        F.sum(e * e).alias("sse"),
        (F.var_pop("y") * F.count("y")).alias("sst"),
        (F.lit(100.0) * F.avg(same)).alias("direction_up_pct"),
    )
    return agg.withColumn("r2", _r2(F.col("sse"), F.col("sst"), constant_truth_exact_is_one))


def sign_match_rate(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Share of consecutive pairs where sign(dy) equals sign(dp) (three-way); 0 without pairs."""
    t = with_pair_terms(rows, keys)
    match = F.when(
        F.col("y_prev").isNotNull(),
        (F.signum(F.col("y") - F.col("y_prev")) == F.signum(F.col("p") - F.col("p_prev"))).cast("double"),
    )
    return t.groupBy(*keys).agg(F.coalesce(F.avg(match), F.lit(0.0)).alias("rate"))
