"""Secret scan with linking of credentials that come in several parts.

Strong patterns (a labelled secret, an access key id, a long hexadecimal
run) are always reported.  Weak ones (a bare 40-character key, a login
name, an address) are common in harmless text, so they are reported only
when the parts that complete them lie close by: a key or a login needs its
counterpart, an address needs both.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchform.llm.common import staged, text_or_empty


@dataclass(frozen=True)
class Pattern:
    """One kind of span: a Java regular expression, the part it plays and what else it needs."""

    kind: str
    regex: str
    part: str
    needs: tuple[str, ...] = ()
    group: int = 0
    min_length: int = 0


# Listed in the order in which spans that start together are given.
PATTERNS = (
    Pattern("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", "secret",
            group=1, min_length=6),
    # A run of 20 or more is the same match as the longest run, then measured.
    Pattern("access", r"AKIA[A-Z0-9]{16,}", "id"),
    Pattern("hex", r"[0-9a-f]{24,}", "secret"),
    Pattern("key", r"(?<![A-Za-z0-9+/])(?=[A-Za-z0-9+/]{0,39}[0-9])(?=[A-Za-z0-9+/]{0,39}[A-Z])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=])",
            "secret", needs=("id",)),
    Pattern("login", r"(?i:\b(?:user|username|login|client_?id))\x20*[:=]\x20*[A-Za-z0-9_.@-]{3,}", "id", needs=("secret",)),
    Pattern("endpoint", r"""\b(?:https?|ftp|jdbc:[a-z]+|postgres|mysql|mongodb|redis)://[^\x00-\x20"'<>]+""", "endpoint",
            needs=("id", "secret")),
)
PARTS = ("id", "secret", "endpoint")
SPAN = "struct<start:int,rank:int,end:int,kind:string>"


def pattern_spans(text: Column, pattern: Pattern, rank: int) -> Column:
    """Spans (code points, end exclusive) of a pattern's leftmost non-overlapping matches.

    The text between matches comes from a split by the same pattern, so
    running lengths give the positions.
    """
    found = F.regexp_extract_all(text, F.lit(pattern.regex), F.lit(0))
    between = F.split(text, pattern.regex, -1)
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPAN}>").alias("spans"))

    def step(acc: Column, pair: Column) -> Column:
        begin = acc["at"] + F.length(pair["gap"])
        end = begin + F.length(pair["match"])
        span = F.struct(begin.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(pattern.kind).alias("kind"))
        long_enough = F.lit(True)
        if pattern.min_length:
            long_enough = F.length(F.regexp_extract(pair["match"], pattern.regex, pattern.group)) >= pattern.min_length
        return F.struct(end.alias("at"), F.when(long_enough, F.array_append(acc["spans"], span)).otherwise(acc["spans"]).alias("spans"))

    pairs = F.zip_with(F.slice(between, 1, F.size(found)), found, lambda g, m: F.struct(g.alias("gap"), m.alias("match")))
    spans = F.aggregate(pairs, start, step, lambda acc: acc["spans"])
    return F.when(F.regexp_like(text, F.lit(pattern.regex)), spans).otherwise(F.array().cast(f"array<{SPAN}>"))


def linked_weak_spans(rows: DataFrame, patterns: tuple[Pattern, ...], scope: int) -> DataFrame:
    """Weak spans whose missing parts start at most ``scope`` characters away, as ``row`` and ``linked``.

    An interval join: texts are cut in stretches of ``scope`` characters.
    Each stretch keeps the first and last start of every part, which is all
    that a span in it or in a neighbouring stretch needs to know, so many
    parts in one place cost no more than two.
    """
    part_of = F.create_map(*[F.lit(x) for p in patterns for x in (p.kind, p.part)])
    parts = (rows.select("row", F.inline(F.concat("strong", "weak")))
             .select("row", F.floor(F.col("start") / scope).alias("stretch"), part_of[F.col("kind")].alias("part"), "start")
             .groupBy("row", "stretch", "part").agg(F.min("start").alias("first"), F.max("start").alias("last")))
    weak = (rows.where(F.size("weak") > 0).select("row", F.explode("weak").alias("span"))
            .withColumn("stretch", F.explode(F.array(*[F.floor(F.col("span.start") / scope) + d for d in (-1, 0, 1)]))))
    low, high = F.col("span.start") - scope, F.col("span.start") + scope
    near = weak.join(parts, ["row", "stretch"]).where(F.col("first").between(low, high) | F.col("last").between(low, high))
    seen = near.groupBy("row", "span").agg(F.collect_set("part").alias("parts"))
    complete = F.lit(False)
    for p in patterns:
        if p.needs:
            complete = complete | ((F.col("span.kind") == p.kind)
                                   & (F.size(F.array_intersect("parts", F.array(*[F.lit(n) for n in p.needs]))) == len(p.needs)))
    return seen.where(complete).groupBy("row").agg(F.collect_list("span").alias("linked"))


def scan_secrets(docs: DataFrame, keep: list[str], text_col: str = "text", scope: int = 500,
                 patterns: tuple[Pattern, ...] = PATTERNS) -> DataFrame:
    """Find secrets in every text; return the ``keep`` columns and ``spans``.

    ``spans`` lists ``start``, ``end`` (code points, end exclusive) and
    ``kind`` in order of start, then in the order of ``patterns``.  A
    missing or empty text has none.  Rows are told apart by position, so
    repeated rows and missing ids each keep their own result.  An empty
    table gives an empty result.
    """
    ranked = list(enumerate(patterns))
    text = text_or_empty(text_col)
    strong = F.concat(*[pattern_spans(text, p, i) for i, p in ranked if not p.needs])
    weak = F.concat(*[pattern_spans(text, p, i) for i, p in ranked if p.needs])
    rows = staged(docs.select(F.struct(*[F.col(f"`{c}`") for c in keep]).alias("kept"), F.monotonically_increasing_id().alias("row"),
                              strong.alias("strong"), weak.alias("weak")), "secret-spans")
    linked = linked_weak_spans(rows, patterns, scope)
    spans = F.sort_array(F.concat("strong", F.coalesce("linked", F.array().cast(f"array<{SPAN}>"))))
    return (rows.join(linked, "row", "left")
            .select(*[F.col("kept").getField(c).alias(c) for c in keep],
                    F.transform(spans, lambda s: F.struct(s["start"], s["end"], s["kind"])).alias("spans")))


def spans_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
