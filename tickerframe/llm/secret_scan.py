"""Secret scan: credentials in texts, found by regular expressions behind a trigram index.

Most texts hold no credential, so most regexes need not run on them. Each rule's regex is
turned into a Boolean query over trigrams that any match must contain. Documents are indexed
by the trigrams that some rule asks for, the postings are intersected, and a regex runs only
on the documents left. A rule without such trigrams (a run of hex digits) scans everything.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerframe.llm.common import free_name, put_back, set_apart, table

try:
    from re import _parser as regex_parser
except ImportError:  # Python before 3.11
    import sre_parse as regex_parser


class Rule(NamedTuple):
    """A kind of secret. ``least`` is the length that the match's ``group`` must reach."""

    kind: str
    regex: str
    group: int = 0
    least: int = 0


#: In the order in which equal starts are listed. Java and Python read these patterns alike.
RULES = (
    Rule(
        "assign",
        r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        least=6,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", least=20),
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("github", r"ghp_[A-Za-z0-9]{36,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
)


SPAN = "struct<start:int, ord:int, stop:int, kind:string>"
FOLD = 128  # matches that are gathered in one array before it is added to the others
PART = 1024  # code points in the parts that a text is cut into to reach any place of it quickly


def trigram_query(regex: str) -> list[frozenset[str]] | None:
    """Lower-case trigrams that a text must hold to match: all of one of the returned sets.

    None if the regex has matches without a mandatory trigram.
    """
    gap = None  # stands between literal characters that need not be neighbours

    def runs(items: Iterable) -> list[list]:
        found: list[list] = [[]]
        for op, arg in items:
            name = str(op)
            if name == "LITERAL":
                tails = [[chr(arg).lower()]]
            elif name == "IN" and len(arg) <= 4 and all(str(o) == "LITERAL" for o, _ in arg):
                tails = [[chr(a).lower()] for _, a in arg]
            elif name == "SUBPATTERN":
                tails = runs(arg[-1])
            elif name == "BRANCH":
                tails = [t for branch in arg[1] for t in runs(branch)]
            elif name == "MAX_REPEAT" and arg[:2] == (0, 1) and all(str(o) == "LITERAL" for o, _ in arg[2]):
                tails = [[], *runs(arg[2])]
            elif name == "MAX_REPEAT" and arg[0] > 0:
                tails = [[*t, gap] for t in runs(arg[2])]
            else:
                tails = [[gap]]
            if len(found) * len(tails) > 64:
                tails = [[gap]]
            found = [a + b for a in found for b in tails]
        return found

    def cover(run: list) -> frozenset[str]:
        """Trigrams that together touch every letter of each unbroken stretch of the run."""
        stretches = "".join(c or "\0" for c in run).split("\0")
        return frozenset(
            s[i : i + 3] for s in stretches if len(s) > 2 for i in (*range(0, len(s) - 2, 3), len(s) - 3)
        )

    sets = {cover(run) for run in runs(regex_parser.parse(regex))}
    least = [s for s in sets if not any(other < s for other in sets)]
    return None if frozenset() in sets else sorted(least, key=sorted)


def candidates(docs: DataFrame, text: str, key: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """(``key``, ``kinds``): the rules whose trigram query each document's postings satisfy."""
    queries = {r.kind: q for r in rules if (q := trigram_query(r.regex)) is not None}
    grams = sorted({g for q in queries.values() for s in q for g in s})
    low = free_name(docs, "_low")
    held = F.array(*[F.when(F.contains(low, F.lit(g)), F.lit(i)) for i, g in enumerate(grams)])
    postings = docs.select(key, F.lower(text).alias(low)).select(key, F.explode(held).alias("gram")).where("gram >= 0")
    # A document's postings fit one bit each, so intersecting them is a bitwise AND.
    words = range(0, len(grams), 60)
    masks = [
        F.bit_or(F.when(F.col("gram").between(w, w + 59), F.expr(f"shiftleft(1L, gram - {w})")).otherwise(0))
        for w in words
    ]
    found = postings.groupBy(key).agg(*[m.alias(f"m{w}") for m, w in zip(masks, words, strict=True)])

    def holds(grams_of_set: frozenset[str]) -> Column:
        out = F.lit(True)
        for w in words:
            need = sum(1 << (i - w) for i, g in enumerate(grams) if g in grams_of_set and w <= i < w + 60)
            out &= F.col(f"m{w}").bitwiseAND(F.lit(need)) == need
        return out

    kinds = []
    for kind, query in queries.items():
        any_of = F.lit(False)
        for s in query:
            any_of |= holds(s)
        kinds.append(F.when(any_of, F.lit(kind)))
    return found.select(key, F.array_compact(F.array(*kinds)).alias("kinds")).where(F.size("kinds") > 0)


def _fold(items: str, kind: str, step: str, last: str) -> str:
    """SQL for an array built by going through ``items`` in order, in time that grows with their number.

    ``step`` turns ``acc`` (``at``: a position in the text, ``out``: an array of ``kind``) and the item
    ``x`` into the next ``acc``. Growing one long array copies it at every item, so each ``FOLD``
    items fill an array of their own. ``last`` makes the result of ``acc``, the list of these.
    """
    none = f"cast(array() AS array<{kind}>)"
    part = f"""aggregate(slice(items, i * {FOLD} + 1, {FOLD}),
        named_struct('at', element_at(parts, -1).at, 'out', {none}), (acc, x) -> {step})"""
    return f"""element_at(transform(array({items}), items -> aggregate(sequence(0, size(items) div {FOLD}),
        array(named_struct('at', 0, 'out', {none})), (parts, i) -> concat(parts, array({part})), acc -> {last})), 1)"""


def _spans(text: str, rule: Rule, order: int) -> str:
    """SQL for the rule's matches in ``text``: structs of start, order, end and kind.

    Offsets count code points. The text between matches comes from ``split``, so a match starts
    after all earlier gaps and matches.
    """
    regex = "r'" + rule.regex.replace("'", r"\x27") + "'"
    found = f"regexp_extract_all({text}, {regex}, 0)"
    group = found if rule.group == 0 else f"regexp_extract_all({text}, {regex}, {rule.group})"
    steps = f"zip_with(slice(split({text}, {regex}, -1), 1, size({found})), \
zip_with({found}, {group}, (m, g) -> named_struct('len', length(m), 'size', length(g))), \
(gap, x) -> named_struct('gap', length(gap), 'len', x.len, 'size', x.size))"
    step = f"""named_struct('at', acc.at + x.gap + x.len, 'out', if(x.size >= {rule.least},
        concat(acc.out, array(named_struct('start', acc.at + x.gap, 'ord', {order},
                                           'stop', acc.at + x.gap + x.len, 'kind', '{rule.kind}'))), acc.out))"""
    return _fold(steps, SPAN, step, "flatten(transform(acc, a -> a.out))")


def find_secrets(docs: DataFrame, text: str = "text", key: str = "doc_id", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``docs`` with ``secrets``: an array of (start, ord, stop, kind), by start, then rule order.

    Per rule, matches are leftmost and do not overlap; matches of two rules may. Null and empty
    texts have none. Rows that share a ``key`` (or have none) may be checked against more rules
    than their own trigrams ask for, which changes no result. An input column called ``secrets``
    is replaced.
    """
    body, kinds, other = free_name(docs, "_body"), free_name(docs, "_kinds"), free_name(docs, "_key")
    hits = candidates(docs, text, key, rules).select(F.col(key).alias(other), F.col("kinds").alias(kinds))
    joined = docs.join(hits, docs[key].eqNullSafe(hits[other]), "left").withColumn(body, F.coalesce(text, F.lit("")))
    none = f"cast(array() AS array<{SPAN}>)"
    parts = []
    for order, rule in enumerate(rules):
        ready = f"rlike({body}, r'{rule.regex.replace(chr(39), '\\x27')}')"
        if trigram_query(rule.regex) is not None:
            ready = f"array_contains({kinds}, '{rule.kind}') AND {ready}"
        parts.append(F.expr(f"CASE WHEN {ready} THEN {_spans(body, rule, order)} ELSE {none} END"))
    return joined.withColumn("secrets", F.array_sort(F.concat(*parts))).select(
        *[c for c in docs.columns if c.lower() != "secrets"], "secrets"
    )


def mask_secrets(docs: DataFrame, text: str = "text", key: str = "doc_id", mask: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in the text replaced by ``mask``; overlapping ones by a single one.

    Null and empty texts stay as they are, and so do all other columns. Rows that repeat a text or
    a key are masked alike. Texts of any length are masked whole.
    """
    rows, old = set_apart(docs, ["secrets"])
    found = find_secrets(rows, text, key)
    step = """if(x.start < acc.at, named_struct('at', greatest(acc.at, x.stop), 'out', acc.out),
        named_struct('at', x.stop, 'out', concat(acc.out, array(named_struct('a', acc.at, 'b', x.start)))))"""
    rest = f"array(named_struct('a', element_at(acc, -1).at, 'b', length(`{text}`)))"
    between = _fold("secrets", "struct<a:int, b:int>", step, f"concat(flatten(transform(acc, a -> a.out)), {rest})")
    clean = F.expr(f"""element_at(transform(array(regexp_extract_all(`{text}`, r'(?s).{{1,{PART}}}', 0)), parts ->
        array_join(transform({between}, x -> substring(
            array_join(slice(parts, x.a div {PART} + 1, greatest(x.b - 1, x.a) div {PART} - x.a div {PART} + 1), ''),
            x.a % {PART} + 1, x.b - x.a)), '{mask}')), 1)""")
    masked = found.withColumn(text, F.when(F.size("secrets") > 0, clean).otherwise(F.col(text)))
    return put_back(masked, docs.columns, old)


def _listed(spans: str) -> Column:
    return F.expr(f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.stop)), ',')")


def document_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Per document: counts of the three common kinds, a checksum of their places, and all spans."""
    found = find_secrets(table(spark, tables, "documents"))
    count = {k: F.expr(f"cast(size(filter(secrets, s -> s.kind = '{k}')) AS long)") for k in ("assign", "access", "hex")}
    return found.select(
        "doc_id",
        *[n.alias(f"n_{k}") for k, n in count.items()],
        F.sha2(_listed("filter(secrets, s -> s.ord < 3)"), 256).alias("base_sha256"),
        _listed("secrets").alias("spans"),
    )
