"""Find secrets in text and the weaker parts of credentials beside them.

Assignments to a secret's name, access identifiers and long hexadecimal runs
are secrets on their own.  A login name, an address or a bare 40-character key
is not: thousands of harmless ones exist.  These weak parts are reported only
where a complementary secret stands within ``SCOPE`` characters, found by a
join of the two kinds of intervals.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.llm.storage import settle

SCOPE = 300


@dataclass(frozen=True)
class Kind:
    """A pattern (Java syntax); ``beside`` names the kinds of which one must be near."""

    name: str
    pattern: str
    beside: tuple[str, ...] = ()


_ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
BASE = (
    Kind("assign", _ASSIGN),
    Kind("access", r"AKIA[A-Z0-9]{12,}"),
    Kind("hex", r"[0-9a-f]{32,}"),
)
WEAK = (
    Kind("key", r"(?<![A-Za-z0-9+/=])(?=[A-Za-z+/]*[0-9])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=])", ("access",)),
    Kind("login", r"""\b(?i:user|username|login|client_?id|account)["']?\x20*[:=]\x20*["']?[A-Za-z0-9_.@-]{3,}""", ("assign", "hex")),
    Kind("endpoint", r"\b[a-z][a-z0-9+]{1,9}://[A-Za-z0-9._:@/-]+", ("assign", "access", "hex")),
)
KINDS = BASE + WEAK


def _matches(text: Column, number: int) -> Column:
    """The matches of a kind in order, each with the length of the text between it and the one before."""
    pattern = KINDS[number].pattern
    step = F.lit(f"(?s)(.*?)(?:({pattern})|\\z)")
    pairs = F.arrays_zip(F.regexp_extract_all(text, step, F.lit(1)).alias("gap"), F.regexp_extract_all(text, step, F.lit(2)).alias("match"))
    rows = F.transform(pairs, lambda x, i: F.struct(F.lit(number).alias("kind"), i.alias("i"), F.length(x["gap"]).alias("gap"), x["match"].alias("match")))
    return F.when(text.rlike(pattern), rows)


def find_secrets(documents: DataFrame) -> DataFrame:
    """List all reported spans: (doc_id, kind, start, end), ``kind`` as a place in ``KINDS``.

    Matches of a kind are found from the left and do not overlap.  Places
    count code points; ``end`` is exclusive.  An assignment needs a value of at
    least 8 characters.  Null and empty texts have no spans.
    """
    found = [F.coalesce(_matches(F.col("text"), i), F.array().cast("array<struct<kind:int,i:int,gap:int,match:string>>")) for i in range(len(KINDS))]
    rows = documents.select("doc_id", F.inline(F.concat(*found)))
    value = F.regexp_extract("match", f"^{_ASSIGN}", 1)
    short = (F.col("kind") == 0) & (F.length(value) < 8)
    sizes = rows.select("doc_id", "kind", "i", "gap", F.length("match").alias("size"), short.alias("short"))
    before = Window.partitionBy("doc_id", "kind").orderBy("i").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.col("gap") + F.col("size")).over(before)
    spans = settle(sizes.withColumn("end", end).where("size > 0 and not short").select("doc_id", "kind", (F.col("end") - F.col("size")).alias("start"), "end"))
    return spans.where(F.col("kind") < len(BASE)).unionByName(_linked(spans))


def _linked(spans: DataFrame) -> DataFrame:
    """The weak spans with a complementary secret in scope.

    Intervals meet in blocks of ``SCOPE`` characters.  Spans of a kind do not
    overlap, so a block holds a bounded number of them.
    """
    names = [k.name for k in KINDS]
    needs = F.create_map(*[F.lit(x) for i, k in enumerate(KINDS) if k.beside for x in (i, F.array(*[F.lit(names.index(b)) for b in k.beside]))])
    weak = spans.where(F.col("kind") >= len(BASE)).withColumn("needs", needs[F.col("kind")])
    block = lambda place: F.floor(place / SCOPE)
    weak = weak.withColumn("block", F.explode(F.sequence(block(F.col("start")), block(F.col("end")))))
    strong = spans.where(F.col("kind") < len(BASE)).select("doc_id", F.col("kind").alias("by"), F.col("start").alias("from"), F.col("end").alias("to"))
    strong = strong.withColumn("block", F.explode(F.sequence(block(F.col("from") - SCOPE), block(F.col("to") + SCOPE))))
    near = F.expr(f"array_contains(w.needs, s.by) and s.from <= w.end + {SCOPE} and s.to >= w.start - {SCOPE}")
    same = (F.col("w.doc_id") == F.col("s.doc_id")) & (F.col("w.block") == F.col("s.block"))
    return weak.alias("w").join(strong.alias("s"), same & near, "left_semi").select("doc_id", "kind", "start", "end").distinct()
