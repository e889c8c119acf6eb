"""Rule-based quality filter that runs its rules in the cheapest order.

A document is kept if no rule rejects it, so the order of the rules changes the cost only. On a
sample each rule's running time and rejection rate are measured; rules then run by rejections
per second, and a document's first rejection ends its checks.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from tickerframe.llm.common import SPACE, table

SYMBOLS = "#*$%&|<>"


class Profile:
    """What the rules look at in one text; each part is computed when first asked for."""

    def __init__(self, text: str | None):
        self.text = text or ""

    @cached_property
    def words(self) -> list[bytes]:
        return self.text.encode("utf-8", "surrogatepass").split()

    @cached_property
    def word_chars(self) -> int:
        return len(self.text) - sum(map(self.text.count, SPACE))

    @cached_property
    def symbols(self) -> int:
        return sum(map(self.text.count, SYMBOLS))

    @cached_property
    def lines(self) -> list[str]:
        return [x for x in self.text.split("\n") if x.strip(SPACE)]

    @cached_property
    def duplicate_lines(self) -> int:
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def repeated_words(self) -> int:
        """Words in three-word windows that the text holds at least twice."""
        if len(self.words) < 4:
            return 0
        ids: dict[bytes, int] = {}
        code = np.array([ids.setdefault(w, len(ids)) for w in self.words], dtype=np.uint64)
        n = np.uint64(len(ids))
        pair = code[:-1] * n + code[1:]
        if len(ids) >= 1 << 21:  # three such numbers would not fit 64 bits
            pair = np.unique(pair, return_inverse=True)[1].astype(np.uint64)
        window = np.unique(pair[:-1] * n + code[2:], return_inverse=True)[1]
        again = np.bincount(window)[window] > 1
        covered = np.zeros(len(code), dtype=bool)
        for k in range(3):
            covered[k : k + len(again)] |= again
        return int(covered.sum())

    @cached_property
    def base_failed(self) -> bool:
        n = len(self.words)
        return n < 50 or 100 * self.repeated_words > 50 * n


#: True means reject. A text reaches these only after the base rule has passed it.
RULES: dict[str, Callable[[Profile], bool]] = {
    "word_length": lambda p: not 2 * len(p.words) <= p.word_chars <= 15 * len(p.words),
    "symbols": lambda p: 10 * p.symbols > len(p.words),
    "duplicate_lines": lambda p: 2 * p.duplicate_lines > len(p.lines),
    "ellipsis_lines": lambda p: 10 * sum(x.rstrip(SPACE).endswith(("...", "…")) for x in p.lines) > 3 * len(p.lines),
    "bullet_lines": lambda p: 10 * sum(x.lstrip(SPACE).startswith(("-", "*", "•")) for x in p.lines) > 9 * len(p.lines),
    "shouting": lambda p: 10 * sum(map(bytes.isupper, p.words)) > 3 * len(p.words),
    "letters": lambda p: 10 * sum(any(c > 64 for c in w) for w in p.words) < 7 * len(p.words),
}


def plan_rules(sample: list[str | None], rules: dict[str, Callable[[Profile], bool]] = RULES) -> list[str]:
    """The rules' names, most rejections per second of running time first."""
    spent, rejected = dict.fromkeys(rules, 1e-9), dict.fromkeys(rules, 0)
    for text in sample:
        for name, rejects in rules.items():
            profile = Profile(text)
            _ = profile.words, profile.base_failed  # the base rule has paid for these
            began = time.perf_counter()
            rejected[name] += rejects(profile)
            spent[name] += time.perf_counter() - began
    return sorted(rules, key=lambda name: (-rejected[name] / spent[name], spent[name]))


def planned_order(texts: DataFrame, sample_rows: int) -> list[str]:
    """The rules in the order for these texts, measured by a task on a sample that it alone reads.

    The sample is chosen by hash; only hashes and the rules' names reach the driver.
    """
    hashed = texts.withColumn("hash", F.xxhash64("text"))
    chosen = {r.hash for r in hashed.select("hash").orderBy("hash").limit(sample_rows).collect()}

    def plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [text for batch in batches for text in batch.column(0).to_pylist()]
        yield pa.RecordBatch.from_arrays([pa.array([",".join(plan_rules(found))])], names=["rules"])

    sample = hashed.where(F.col("hash").isin(chosen)).groupBy("hash").agg(F.first("text").alias("text"))
    rows = sample.select("text").repartition(1).mapInArrow(plan, "rules string").collect()
    return rows[0].rules.split(",") if rows else list(RULES)


def apply_rules(df: DataFrame, text: str = "text", sample_rows: int = 200) -> DataFrame:
    """``df`` without its text, with word statistics and the columns ``base_failed`` and ``kept``.

    A null or empty text has no words and fails. At most ``sample_rows`` different texts are read to
    plan the order. Input columns with the names of the results are replaced.
    """
    order = planned_order(df.select(F.col(text).alias("text")), sample_rows)
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    carried = [f for f in df.schema if f.name != text and f.name.lower() not in (*counts, "base_failed", "kept")]
    schema = StructType(
        carried + [StructField(c, LongType()) for c in counts]
        + [StructField(c, BooleanType()) for c in ("base_failed", "kept")]
    )

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for value in batch.column(0):
                p = Profile(value.as_py())
                kept = not p.base_failed and not any(RULES[name](p) for name in order)
                rows.append(
                    (len(p.words), p.word_chars, p.symbols, p.duplicate_lines, p.repeated_words, p.base_failed, kept)
                )
            found = list(zip(*rows, strict=True)) or [()] * 7
            kinds = [pa.int64()] * 5 + [pa.bool_()] * 2
            made = [pa.array(x, kind) for x, kind in zip(found, kinds, strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], *made], names=schema.names)

    return df.select(text, *[f.name for f in carried]).mapInArrow(judge, schema)


def document_rules(spark: SparkSession, tables: str) -> DataFrame:
    """Word statistics of every document and whether the quality rules keep it."""
    return apply_rules(table(spark, tables, "documents").select("doc_id", "text"))
