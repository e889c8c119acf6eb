"""Packing documents into fixed-length token sequences with a grouping genetic algorithm.

Solutions are sets of bins, and crossover works on whole bins: a child takes well-filled bins of
one parent, drops the bins of the other that hold the same documents, trades the documents
displaced by that for smaller ones where it fills a bin, and best-fits the rest. The items are cut
into blocks of bounded size; several islands evolve each block on their own, pass their best
solution on to a neighbour, and go on. Bins with room left then evolve again across blocks.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from tickerframe.llm.common import set_apart, table, word_tokenizer
from tickerframe.llm.word_ids import WordIds
from tickerframe.session import written

PIECE_COLUMNS = {"piece": pa.int32(), "start": pa.int64(), "length": pa.int64(), "ids_crc32": pa.int64()}


def best_fit(sizes: np.ndarray, items: np.ndarray, room: np.ndarray, capacity: int) -> tuple[np.ndarray, int]:
    """A bin for each of ``items``, largest first, in the fullest bin that has room.

    ``room`` is the free space of the bins there are; returns the bins and their new number.
    """
    by_room: dict[int, list[int]] = {}
    for b, free in enumerate(room.tolist()):
        by_room.setdefault(free, []).append(b)
    levels = sum(1 << free for free in by_room)  # bit r: some bin has r tokens of room
    n, out = len(room), np.empty(len(items), dtype=np.int64)
    order = np.argsort(-sizes[items], kind="stable")
    for i, size in zip(order.tolist(), sizes[items[order]].tolist(), strict=True):
        fits = levels >> size
        if fits:
            free = size + (fits & -fits).bit_length() - 1
            same = by_room[free]
            b = same.pop()
            if not same:
                del by_room[free]
                levels ^= 1 << free
        else:
            b, free, n = n, capacity, n + 1
        out[i] = b
        left = free - size
        if left in by_room:
            by_room[left].append(b)
        else:
            by_room[left] = [b]
            levels |= 1 << left
    return out, n


def trade(bins: np.ndarray, sizes: np.ndarray, capacity: int) -> int:
    """Swaps unplaced items (bin -1) for smaller ones where that fills a bin better; returns how many.

    Every bin and every unplaced item trades once at most, the largest gains first. What is left
    over gets smaller and so easier to place.
    """
    inside, out = np.flatnonzero(bins >= 0), np.flatnonzero(bins < 0)
    out = out[np.argsort(sizes[out], kind="stable")]
    room = capacity - np.bincount(bins[inside], weights=sizes[inside]).astype(np.int64)
    largest = np.searchsorted(sizes[out], sizes[inside] + room[bins[inside]], side="right") - 1
    gain = np.where(largest >= 0, sizes[out][largest] - sizes[inside], 0)
    order = np.argsort(-gain, kind="stable")[: int((gain > 0).sum())]
    for once in (bins[inside], largest):
        order = order[np.sort(np.unique(once[order], return_index=True)[1])]
    bins[out[largest[order]]] = bins[inside[order]]
    bins[inside[order]] = -1
    return len(order)


def crossover(a: np.ndarray, b: np.ndarray, sizes: np.ndarray, capacity: int, rng: np.random.Generator) -> np.ndarray:
    """A child of two solutions (the bin of each item): bins of ``b`` injected into ``a``."""
    fill = np.bincount(b, weights=sizes)
    chosen = (fill >= np.quantile(fill, 0.5)) & (rng.random(len(fill)) < 0.3)
    injected = chosen[b]
    hit = np.zeros(a.max() + 1, dtype=bool)
    hit[a[injected]] = True
    fill_a = np.bincount(a, weights=sizes)
    hit |= (fill_a <= np.quantile(fill_a, 0.1)) & (rng.random(len(hit)) < 0.5)  # poorly filled bins open up too
    child = np.where(injected, b + len(hit), a)
    child[hit[a] & ~injected] = -1
    placed = child >= 0
    child[placed] = np.unique(child[placed], return_inverse=True)[1]
    for _ in range(8):
        if child.min() >= 0 or child.max() < 0 or not trade(child, sizes, capacity):
            break
    displaced, placed = np.flatnonzero(child < 0), child >= 0
    room = capacity - np.bincount(child[placed], weights=sizes[placed]).astype(np.int64)
    child[displaced] = best_fit(sizes, displaced, room, capacity)[0]
    return child


def fitness(bins: np.ndarray, sizes: np.ndarray) -> tuple[int, float]:
    """Less is better: the number of bins, then how evenly room is spread over them."""
    fill = np.bincount(bins, weights=sizes)
    return len(fill), -float((fill**2).sum())


def evolve(
    sizes: np.ndarray, parents: list[np.ndarray], capacity: int, seed: int, population: int = 4, children: int = 24
) -> np.ndarray:
    """The best solution after ``children`` crossovers, each replacing the worst one if better."""
    rng = np.random.default_rng(seed)
    pool = [(fitness(p, sizes), p) for p in parents]
    while len(pool) < population:
        shaken = sizes * rng.uniform(0.8, 1.0, len(sizes)) if pool else sizes
        order, bins, fill, n = np.argsort(-shaken, kind="stable"), np.empty(len(sizes), dtype=np.int64), None, 0
        half = len(sizes) // 2 if pool else len(sizes)
        bins[order[:half]], n = best_fit(sizes, order[:half], np.zeros(0, dtype=np.int64), capacity)
        fill = np.bincount(bins[order[:half]], weights=sizes[order[:half]], minlength=n).astype(np.int64)
        bins[order[half:]], n = best_fit(sizes, order[half:], capacity - fill, capacity)
        pool.append((fitness(bins, sizes), bins))
    least = -(-int(sizes.sum()) // capacity)
    for _ in range(children):
        pool.sort(key=lambda x: x[0])
        if pool[0][0][0] == least:
            break
        i, j = rng.choice(len(pool), 2, replace=False)
        child = crossover(pool[i][1], pool[j][1], sizes, capacity, rng)
        scored = (fitness(child, sizes), child)
        if scored[0] < pool[-1][0]:
            pool[-1] = scored
    return min(pool, key=lambda x: x[0])[1]


def pack(
    pieces: DataFrame, key: list[str], capacity: int = 2048, items: int = 4000, islands: int = 2, epochs: int = 2
) -> DataFrame:
    """``pieces`` (with a ``length`` of 1 to ``capacity``) with ``sequence_id`` and ``offset``.

    ``key`` deals the pieces into blocks of about ``items``. Sequences that a block leaves with over
    5 % of room evolve again together with those of other blocks. Repeated rows are packed one by
    one; no pieces give no sequences. Input columns called ``sequence_id`` or ``offset`` are replaced.
    """
    pieces = pieces.select([c for c in pieces.columns if c.lower() not in ("sequence_id", "offset")])
    pieces, old = set_apart(pieces, ("_block", "_island", "_parent", "_bin", "_fill"))
    key = [{c: n for n, c in old.items()}.get(c, c) for c in key]
    blocks = max(1, pieces.count() // items)
    names = pieces.columns
    extra = [StructField(c, LongType()) for c in ("_block", "_bin", "_island", "_parent")]
    schema = StructType(list(pieces.schema) + extra)

    def island(rows: pa.Table) -> pa.Table:
        # The same order on every run and for every parent, so that solutions can be compared.
        rows = rows.sort_by([("_parent", "ascending"), ("length", "descending"), *[(c, "ascending") for c in key]])
        parent = rows["_parent"].to_numpy()
        n = int((parent == parent[0]).sum())
        sizes = rows["length"].to_numpy()[:n].astype(np.int64)
        known = [np.unique(p, return_inverse=True)[1] for p in rows["_bin"].to_numpy().reshape(-1, n) if p[0] >= 0]
        number, block = rows["_island"][0].as_py(), rows["_block"][0].as_py()
        bins = evolve(sizes, known, capacity, seed=block * 1009 + number * 31 + len(known))
        made = {"_parent": np.full(n, number), "_bin": bins}
        rows = rows.slice(0, n)
        for c, values in made.items():
            rows = rows.set_column(rows.column_names.index(c), c, pa.array(values.astype(np.int64)))
        return rows

    def solve(dealt: DataFrame) -> DataFrame:
        """The best ``_bin`` of every row within its ``_block``; one that is known (not -1) is built upon."""
        elites = dealt.withColumns({
            "_island": F.explode(F.sequence(F.lit(0).cast("long"), F.lit(islands - 1).cast("long"))),
            "_parent": F.lit(0).cast("long"),
        })
        for epoch in range(epochs):
            if epoch:  # every island goes on from its own elite and its neighbour's
                ahead = F.array(*[(F.col("_island") + k) % islands for k in range(min(2, islands))])
                elites = elites.withColumn("_island", F.explode(ahead))
            elites = elites.groupBy("_block", "_island").applyInArrow(island, schema)
        elites = written(elites, "packing-elites")
        best = (
            elites.groupBy("_block", "_island").agg(F.max("_bin").alias("n"))
            .groupBy("_block").agg(F.min_by("_island", F.struct("n", "_island")).alias("_island"))
        )
        return elites.join(best, ["_block", "_island"]).select(*names, "_block", "_bin")

    first = solve(pieces.withColumns({"_block": F.pmod(F.xxhash64(*key), F.lit(blocks)), "_bin": F.lit(-1).cast("long")}))
    first = first.withColumn("_fill", F.sum("length").over(Window.partitionBy("_block", "_bin")))
    first = written(first, "packing-blocks")
    roomy = F.col("_fill") < 0.95 * capacity
    mixed = max(1, first.where(roomy).count() // items)
    # Whole sequences move, so what the blocks found is where the second search starts.
    again = first.where(roomy).select(
        *names,
        (F.pmod(F.xxhash64("_block", "_bin"), F.lit(mixed)) + blocks).alias("_block"),
        F.expr("shiftleft(_block, 32) + _bin").alias("_bin"),
    )
    solved = first.where(~roomy).drop("_fill").union(solve(again))

    out = StructType(list(pieces.schema) + [StructField("sequence_id", LongType()), StructField("offset", LongType())])

    def place(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("_bin", "ascending"), ("length", "descending"), *[(c, "ascending") for c in key]])
        bins, sizes = rows["_bin"].to_numpy(), rows["length"].to_numpy()
        ends = np.cumsum(sizes)
        before = ends - sizes
        first = np.searchsorted(bins, bins)
        sequence = (rows["_block"][0].as_py() << 32) + bins
        return rows.select(names).append_column("sequence_id", pa.array(sequence)).append_column(
            "offset", pa.array(before - before[first])
        )

    return solved.groupBy("_block").applyInArrow(place, out).withColumnsRenamed(old)


def cut_pieces(docs: DataFrame, tokenizer: str, text: str = "text", capacity: int = 2048) -> DataFrame:
    """The token pieces of every text: ``piece``, ``start``, ``length`` and ``ids_crc32``.

    A text's ids end with id 0, so an empty or null text has one. Only a text of more than
    ``capacity`` ids is cut. The other columns of ``docs`` are repeated for each piece; those
    with the names of the results are replaced.
    """
    carried = [f for f in docs.schema if f.name != text and f.name.lower() not in PIECE_COLUMNS]
    kinds = {"piece": IntegerType(), "start": LongType(), "length": LongType(), "ids_crc32": LongType()}
    schema = StructType(carried + [StructField(c, t) for c, t in kinds.items()])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordIds(tokenizer)
        for batch in batches:
            source, rows = [], []
            for i, value in enumerate(batch.column(0)):
                ids = words.text(value.as_py()) + b"\0\0\0\0"
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    rows.append((piece, at // 4, len(part) // 4, zlib.crc32(part)))
                    source.append(i)
            kept = [c.take(pa.array(source, type=pa.int64())) for c in batch.columns[1:]]
            found = list(zip(*rows, strict=True)) or [()] * len(PIECE_COLUMNS)
            new = [pa.array(x, kind) for x, kind in zip(found, PIECE_COLUMNS.values(), strict=True)]
            yield pa.RecordBatch.from_arrays([*kept, *new], names=schema.names)

    return docs.select(text, *[f.name for f in carried]).mapInArrow(cut, schema)


def pack_texts(docs: DataFrame, tokenizer: str, key: str = "doc_id", capacity: int = 2048) -> DataFrame:
    """The pieces of all texts of ``docs`` with their place in the packed sequences."""
    pieces = written(cut_pieces(docs.select(key, "text"), tokenizer, capacity=capacity), "packing-pieces")
    return pack(pieces, [key, "piece", "ids_crc32"], capacity)


def document_sequences(spark: SparkSession, tables: str, tokenizer: str | None = None) -> DataFrame:
    """Every piece of every document with its place in sequences of at most 2048 tokens."""
    return pack_texts(table(spark, tables, "documents"), tokenizer or word_tokenizer())
