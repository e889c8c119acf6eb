"""Joins of tables whose columns are not known in advance."""

from __future__ import annotations

from pyspark.sql import DataFrame


def safe_left_join(left: DataFrame, right: DataFrame, key: str, suffix: str = "_right") -> DataFrame:
    """Every row of ``left`` with the matching rows of ``right``, or once with nulls.

    Columns of ``right`` that ``left`` also has get ``suffix``, as often as it takes until no
    other column is called so. If either side lacks the key column, the result is ``left``
    unchanged. A null key matches nothing.
    """
    if key not in left.columns or key not in right.columns:
        return left
    taken = {c.lower() for c in left.columns}
    others = {c.lower() for c in right.columns}
    names = []
    for c in right.columns:
        name = c
        while name.lower() in taken or (name != c and name.lower() in others):
            name += suffix
        taken.add(name.lower())
        names.append(name)
    renamed = right.toDF(*names)
    matched = renamed[names[right.columns.index(key)]]
    return left.join(renamed, left[key] == matched, "left").drop(matched)
