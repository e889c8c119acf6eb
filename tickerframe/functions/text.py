"""Text expressions: cleaning, tokenising and keyword event flags (all JVM-side regex)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters kept by the cleaner: Unicode letters, digits, underscore and white space.
_NOT_WORD_OR_SPACE = r"(?U)[^\p{L}\p{N}_\s]"

# Characters a token keeps at its edges: letters, digits, emoji (with their skin tones,
# joiners and variation selectors) and apostrophes.
_TOKEN_EDGE = r"[^\p{L}\p{N}\x{2300}-\x{23FF}\x{2600}-\x{27BF}\x{2B00}-\x{2BFF}\x{1F000}-\x{1FAFF}\x{200D}\x{FE0F}'\x{2019}]"
_TOKEN_TRIM = rf"^{_TOKEN_EDGE}+|{_TOKEN_EDGE}+$"

# Event keywords matched as case-insensitive substrings of the raw headline, with no word
# boundaries ("second" counts as regulation, "steps" as earnings).
EVENT_KEYWORDS = {
    "earnings": ["earnings", "results", "eps", "profit", "q1", "q2", "q3", "q4", "quarterly"],
    "merger": ["acquisition", "merge", "takeover", "buyout", "acquire"],
    "regulation": ["regulator", "doj", "ftc", "lawsuit", "investigation", "sec"],
    "product": ["launch", "release", "new product", "announce", "unveil"],
    "macro": ["fed", "interest rate", "inflation", "cpi", "unemployment"],
}


def clean_text(headline: Column, summary: Column) -> Column:
    """Headline, a space and the summary, lower-cased, keeping word characters and spaces.

    A null headline gives the text ``nan`` (the summary is then discarded); a null summary
    counts as empty.
    """
    joined = F.concat(headline, F.lit(" "), F.coalesce(summary, F.lit("")))
    cleaned = F.regexp_replace(F.lower(joined), _NOT_WORD_OR_SPACE, "")
    return F.when(headline.isNull(), F.lit("nan")).otherwise(cleaned)


def tokens(text: Column) -> Column:
    """White-space separated pieces, lower-cased, edge punctuation removed, empties dropped."""
    pieces = F.split(F.lower(F.coalesce(text, F.lit(""))), r"(?U)\s+")
    trimmed = F.transform(pieces, lambda t: F.regexp_replace(t, _TOKEN_TRIM, ""))
    return F.filter(trimmed, lambda t: t != "")


def keyword_flag(text: Column, keywords: list[str]) -> Column:
    """1 when ``text`` contains any keyword (case-insensitive substring), else 0; null gives 0."""
    lowered = F.lower(text)
    hit = None
    for k in keywords:
        c = F.contains(lowered, F.lit(k.lower()))
        hit = c if hit is None else (hit | c)
    return F.coalesce(hit, F.lit(False)).cast("int")


def event_flag_columns(headline: Column, keywords: dict[str, list[str]] = EVENT_KEYWORDS) -> list[Column]:
    return [keyword_flag(headline, kw).alias(f"{name}_event") for name, kw in keywords.items()]
