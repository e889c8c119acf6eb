"""Report formatting of prices and percentages.

Two decimals with the rounding of C ``printf``: correctly rounded from the exact binary
value, ties to even. The JVM formatter rounds the shortest decimal form instead, so it can
differ by a cent on values such as 1.005; a vectorised pandas UDF applies Python's printf.
It only ever runs on the handful of ranked rows of a report.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf


def _printf(places: int):
    """A vectorised UDF formatting doubles with ``%.<places>f``; built on the client when used."""
    fmt = f"%.{places}f"

    def run(x: pd.Series) -> pd.Series:
        return x.map(lambda v: None if v is None or pd.isna(v) else fmt % v)

    return pandas_udf(run, "string")


def _fixed2(col: Column) -> Column:
    return _printf(2)(col)


def money(col: Column) -> Column:
    return F.concat(F.lit("$"), _fixed2(col))


def percent(col: Column) -> Column:
    return F.concat(_fixed2(col), F.lit("%"))


def fixed4(col: Column) -> Column:
    return _printf(4)(col)


def short_name(col: Column, width: int = 30) -> Column:
    """The name when at most ``width`` characters, else its first ``width`` and ``...``."""
    return F.when(F.length(col) > width, F.concat(F.substring(col, 1, width), F.lit("..."))).otherwise(col)
