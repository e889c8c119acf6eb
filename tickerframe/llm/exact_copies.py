"""Exact duplicates: texts that are equal once white space is deleted.

A few texts can hold a large share of all rows. A Misra-Gries sketch finds such frequent
digests in one pass, an exact second pass counts them and picks the row that stays, and every
task then settles their rows against that short broadcast list. All other digests have few
rows each and meet in an ordinary shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerframe.llm.common import free_name, put_back, set_apart, table, without_space

ADDED = ("keep_id", "group_size", "kept", "text_sha256")


def mark_copies(
    df: DataFrame, text: str = "text", key: str = "doc_id", tracked: int = 4096
) -> DataFrame:
    """``df`` with ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``; no row is dropped.

    Of equal texts the one with the most characters stays, then the one with the smallest
    ``key`` (nulls last); among rows that also share the key, one stays. A null text is empty,
    and all empty texts are equal. Input columns with the names of the results are replaced.
    The sketch holds ``tracked`` counters, and all digests in it are broadcast. A digest that it has
    lost has at most a share of about 1 / ``tracked`` of the rows.
    """
    rows = df.select([c for c in df.columns if c.lower() not in ADDED])
    chars, win_chars, win_id, win_size = (
        free_name(df, x) for x in ("_chars", "_win_chars", "_win_id", "_win_size")
    )
    rows = rows.withColumns({
        "text_sha256": F.sha2(without_space(F.col(text)), 256),
        chars: F.length(F.coalesce(F.col(text), F.lit(""))),
    })
    found = rows.agg(F.expr(f"approx_top_k(text_sha256, {tracked}, {tracked})")).first()[0] or []
    often = [x["item"] for x in found if x["count"] > 32]
    best = F.min(F.struct((-F.col(chars)).alias("c"), F.col(key).isNull().alias("n"), F.col(key).alias("id")))
    winners = (
        rows.where(F.col("text_sha256").isin(often))
        .groupBy("text_sha256")
        .agg(best.alias("best"), F.count(F.lit(1)).alias("size"))
        .select("text_sha256", (-F.col("best.c")), "best.id", "size")
    )
    heavy = df.sparkSession.createDataFrame(
        winners.collect() if often else [],
        f"text_sha256 string, {win_chars} int, {win_id} {df.schema[key].dataType.simpleString()}, {win_size} long",
    )
    split = rows.join(F.broadcast(heavy), "text_sha256", "left")
    beaten = F.col(win_size).isNotNull() & ~(
        (F.col(chars) == F.col(win_chars)) & F.col(key).eqNullSafe(F.col(win_id))
    )
    lost = split.where(beaten).withColumns(
        {"keep_id": F.col(win_id), "group_size": F.col(win_size), "kept": F.lit(False)}
    )
    group = Window.partitionBy("text_sha256")
    ranked = group.orderBy(F.desc(chars), F.asc_nulls_last(key), F.xxhash64(text))
    rest = split.where(~beaten).withColumns({
        "keep_id": F.first(key).over(ranked),
        "group_size": F.coalesce(F.col(win_size), F.count(F.lit(1)).over(group)),
        "kept": F.row_number().over(ranked) == 1,
    })
    names = [c for c in df.columns if c.lower() not in ADDED] + list(ADDED)
    return rest.select(names).unionByName(lost.select(names))


def drop_copies(df: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """One row of ``df`` for each text, with all its columns as they were.

    Of equal texts, white space aside, the longest stays, then the one with the smallest ``key``.
    Null and empty texts are equal, so one of them stays; long texts are compared whole.
    """
    rows, old = set_apart(df, ADDED)
    named = {c: n for n, c in old.items()}
    return put_back(mark_copies(rows, named.get(text, text), named.get(key, key)).where("kept"), df.columns, old)


def document_copies(spark: SparkSession, tables: str) -> DataFrame:
    """For every document: the document that stays for its text, and how many share that text."""
    return mark_copies(table(spark, tables, "documents")).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


#: The same result in DuckDB SQL over ``documents``.
DOCUMENT_COPIES_SQL = r"""
WITH d AS (
  SELECT doc_id, coalesce(length(text), 0) AS chars,
         sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS text_sha256
  FROM documents)
SELECT doc_id, first_value(doc_id) OVER w AS keep_id,
       count(*) OVER (PARTITION BY text_sha256) AS group_size,
       row_number() OVER w = 1 AS kept, text_sha256
FROM d WINDOW w AS (PARTITION BY text_sha256 ORDER BY chars DESC, doc_id)
"""
