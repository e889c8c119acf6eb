"""Users' price files: CSV texts whose columns and date formats differ from file to file."""

from __future__ import annotations

import csv
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerframe.functions.csv_text import csv_rows
from tickerframe.session import written
from tickerframe.sources.quotes import PRICE_COLUMNS

PARSED = "symbol string, reason string, line long, date date, " + ", ".join(f"{c} double" for c in PRICE_COLUMNS)


def column_places(header: list[str]) -> dict[str, int]:
    """Which column holds the date and each price, by its name.

    The date is in the column ``Date``, else ``date``, else the first whose name contains "date".
    Prices are found whatever the case and the blanks in the name; where there is no close, the
    first column whose name contains "close" gives it.
    """
    plain = [x.replace(" ", "").lower() for x in header]
    found = {c: plain.index(c.replace("_", "")) for c in PRICE_COLUMNS if c.replace("_", "") in plain}
    close = [i for i, x in enumerate(plain) if "close" in x]
    dates = [i for name in ("Date", "date") for i, x in enumerate(header) if x == name]
    dates += [i for i, x in enumerate(header) if "date" in x.lower()]
    return ({"close": close[0]} if close else {}) | found | ({"date": dates[0]} if dates else {})


def parsed_dates(texts: pd.Series) -> pd.Series:
    """``2024-12-31``, with or without a time behind it, or the day-first ``31/12/2024``; else missing."""
    iso = texts.str.extract(r"^(\d{4}-\d{1,2}-\d{1,2})(?:[T ].*)?$")[0]
    slashed = texts.str.extract(r"^(\d{1,2}/\d{1,2}/\d{4})(?: .*)?$")[0]
    found = pd.to_datetime(iso, format="%Y-%m-%d", errors="coerce")
    return found.fillna(pd.to_datetime(slashed, format="%d/%m/%Y", errors="coerce"))


def file_bars(symbol: str, content: bytes | str | None) -> pd.DataFrame:
    """The dated rows of one file, or one row with the reason why it can't be used."""
    try:
        rows = csv_rows(content)
    except csv.Error as e:
        rows, reason = [], f"not a CSV file: {e}"
    else:
        reason = None if rows else "no rows"
    places = column_places(rows[0]) if rows else {}
    reason = reason or next((f"no {c} column" for c in ("date", "close") if c not in places), None)
    if reason:
        names = [c.split()[0] for c in PARSED.split(", ")]
        return pd.DataFrame([[symbol, reason, *[None] * (len(names) - 2)]], columns=names, dtype="object")

    def column(name: str) -> pd.Series:
        at = places.get(name, np.inf)
        return pd.Series([row[at] if at < len(row) else None for row in rows[1:]], dtype="object").astype("str")

    out = pd.DataFrame({"symbol": symbol, "reason": None, "line": np.arange(len(rows) - 1), "date": parsed_dates(column("date"))})
    for c in PRICE_COLUMNS:
        out[c] = pd.to_numeric(column(c), errors="coerce").astype("float64")
    out = out[out["date"].notna()]
    return out.assign(date=out["date"].dt.date)


def import_price_files(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Daily bars of CSV files (``symbol, content``), and the rejected files (``symbol, reason``).

    Each file begins with its column names. Numbers that don't parse become null, and rows whose
    date doesn't parse are dropped. If a symbol's date occurs more than once, the last row in the
    file counts. A file that can't be used costs no other file.
    """

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for symbol, content in zip(batch["symbol"], batch["content"], strict=True):
                yield file_bars(symbol, content)

    parsed = written(files.select("symbol", "content").mapInPandas(parse, PARSED), "price_file_rows")
    bars = parsed.filter("reason IS NULL").groupBy("symbol", "date").agg(*[F.max_by(c, "line").alias(c) for c in PRICE_COLUMNS])
    return bars, parsed.filter("reason IS NOT NULL").select("symbol", "reason")
