"""Uniform shuffle of a table into shards of equal row counts.

The rows lie in blocks. How many rows each block sends to each shard is drawn first, from the
hypergeometric law that a uniform shuffle of all rows would follow. The blocks then permute
their rows and deal them out by those counts, and every shard permutes what it received. So
shard sizes are exact, and no step sorts or counts the whole table in one place.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerframe.llm.common import free_name, table


def draw_hypergeometric(rng: np.random.Generator, good: int, bad: int, n: int) -> int:
    """How many of ``n`` rows drawn from ``good + bad`` are good ones.

    Inverts the distribution around its mode, out to 12 deviations (beyond, the weights are
    zero in double precision), so totals of any size work.
    """
    low, high = max(0, n - bad), min(n, good)
    if low == high:
        return low
    total = good + bad
    mode = min(max((n + 1) * (good + 1) // (total + 2), low), high)
    reach = 30 + int(12 * np.sqrt(n * (good / total) * (bad / total)))
    k = np.arange(max(low, mode - reach), min(high, mode + reach) + 1, dtype=np.float64)
    ratio = (good - k[:-1]) * (n - k[:-1]) / ((k[:-1] + 1) * (bad - n + k[:-1] + 1))
    log_weight = np.concatenate([[0.0], np.cumsum(np.log(ratio))])
    weight = np.cumsum(np.exp(log_weight - log_weight.max()))
    return int(k[np.searchsorted(weight, rng.random() * weight[-1], side="right")])


def communication_matrix(blocks: list[int], shards: list[int], seed: int) -> np.ndarray:
    """Rows that each block (of the given sizes) sends to each shard (of the given sizes)."""
    rng = np.random.default_rng(seed)
    room = list(shards)
    out = np.zeros((len(blocks), len(shards)), dtype=np.int64)
    for b, rows in enumerate(blocks):
        rest = sum(room)
        for s, free in enumerate(room):
            rest -= free
            out[b, s] = draw_hypergeometric(rng, free, rest, rows)
            rows -= out[b, s]
        room = [free - sent for free, sent in zip(room, out[b].tolist(), strict=True)]
    return out


def shard_rows(
    df: DataFrame, key: list[str], shards: int = 8, seed: int = 17, rows_per_block: int = 20_000
) -> DataFrame:
    """``df`` with ``shard`` (0 to ``shards`` - 1) and ``slot`` (the row's place there, from 0).

    Shard sizes differ by one row at most. ``key`` should tell rows apart: it drives the random
    order, and rows that share it (nulls included) share a block. Wholly equal rows are
    interchangeable. Input columns called ``shard`` or ``slot`` are replaced. The driver holds
    one count for each block and shard, with at most 65,536 blocks.
    """
    spark, kept = df.sparkSession, [c for c in df.columns if c.lower() not in ("shard", "slot")]
    total = df.count()
    n_blocks = min(65_536, max(64, total // rows_per_block))
    block, rank, place, lane, upto = (free_name(df, x) for x in ("_block", "_rank", "_place", "_lane", "_upto"))
    keys = [F.col(c) for c in key]
    blocked = df.withColumn(block, F.pmod(F.xxhash64(F.lit(seed), *keys), F.lit(n_blocks)))
    counts = dict(blocked.groupBy(block).count().collect())

    size, larger = divmod(total, shards)
    matrix = communication_matrix(
        [counts.get(b, 0) for b in range(n_blocks)], [size + (s < larger) for s in range(shards)], seed
    )
    # A block's rows of rank upto[s - 1] to upto[s] - 1 go to shard s.
    plan = spark.createDataFrame(
        list(enumerate(matrix.cumsum(axis=1).tolist())), f"{block} long, {upto} array<long>"
    )

    # A shard is permuted in lanes of bounded size: every row takes a random lane, and the lanes,
    # each in random order, follow one another. A lane depends on block and rank alone, so the
    # lanes' sizes are known without reading the table.
    lanes = max(1, -(-size // rows_per_block))
    to_shard = F.expr(f"size(filter({upto}, x -> x <= {rank}))")
    to_lane = F.pmod(F.xxhash64(F.lit(seed + 3), block, rank), F.lit(lanes))
    held = (
        plan.where(f"{upto}[{shards - 1}] > 0")
        .repartition(n_blocks // 8, block)
        .select(block, upto, F.explode(F.expr(f"sequence(0L, {upto}[{shards - 1}] - 1)")).alias(rank))
        .groupBy(to_shard.alias("shard"), to_lane.alias(lane))
        .agg(F.count(F.lit(1)).alias(place))
    )
    earlier = Window.partitionBy("shard").orderBy(lane).rowsBetween(Window.unboundedPreceding, -1)
    held = held.withColumn(place, F.coalesce(F.sum(place).over(earlier), F.lit(0)))

    same = F.xxhash64(*[F.col(c) for c in kept])
    local = Window.partitionBy(block).orderBy(F.xxhash64(F.lit(seed + 1), *keys), same)
    dealt = (
        blocked.withColumn(rank, F.row_number().over(local) - F.lit(1).cast("long"))
        .join(plan, block)
        .withColumns({"shard": to_shard, lane: to_lane})
    )
    arrived = Window.partitionBy("shard", lane).orderBy(F.xxhash64(F.lit(seed + 2), block, rank), block, rank)
    return (
        dealt.withColumn(rank, F.row_number().over(arrived) - 1)
        .join(held, ["shard", lane])
        .select(*kept, "shard", (F.col(place) + F.col(rank)).cast("long").alias("slot"))
    )


def shard_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's shard of eight and its place there, with size and checksum of its text."""
    out = shard_rows(table(spark, tables, "documents"), ["doc_id"], shards=8)
    text = F.coalesce("text", F.lit(""))
    return out.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
