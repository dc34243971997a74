"""Finding credentials in texts through an inverted index of trigrams.

Each rule's regular expression is turned into a Boolean query over the trigrams
that any match must contain.  The index lists, for every such trigram, the texts
that hold it; only texts in the intersection of a rule's lists are searched with
its expression.  A rule without mandatory trigrams searches every text.
Everything runs as Spark expressions.
"""

from __future__ import annotations

import re
from itertools import product
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.sources.tables import read_table


class Rule(NamedTuple):
    """A kind of secret: its expression, and the fewest characters of a group of each match."""
    kind: str
    pattern: str
    group: int = 0
    min_chars: int = 1


RULES = [
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 16),
    Rule("hex", r"[0-9a-f]{32,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
    Rule("code_host", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat_bot", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
]
#: Kinds that the summary of a document counts, in order.
BASE_KINDS = ["assign", "access", "hex"]
#: Matches whose spans are gathered together; longer arrays would be copied at every match.
BLOCK = 200
#: Most different strings that a part of an expression is expanded to.
MOST_STRINGS = 64


def _strings(node) -> set[str] | None:
    """All strings that a part of a parsed expression matches, lower-cased, or None if too many."""
    op, value = str(node[0]), node[1]
    if op == "LITERAL":
        return {chr(value).lower()}
    if op == "IN" and len(value) <= 8 and all(str(o) == "LITERAL" for o, _ in value):
        return {chr(v).lower() for _, v in value}
    if op == "SUBPATTERN":
        return _sequence(value[-1])
    if op == "BRANCH":
        options = [_sequence(x) for x in value[1]]
        return None if None in options else set().union(*options)
    if op == "MAX_REPEAT" and value[1] <= 8:
        one = _sequence(value[2])
        return None if one is None else _bounded({"".join(p) for n in range(value[0], value[1] + 1) for p in product(one, repeat=n)}
                                                 if len(one) ** value[1] <= MOST_STRINGS else None)
    return None


def _bounded(strings: set[str] | None) -> set[str] | None:
    return strings if strings is not None and len(strings) <= MOST_STRINGS else None


def _sequence(nodes) -> set[str] | None:
    out: set[str] | None = {""}
    for node in nodes:
        more = _strings(node)
        out = None if more is None else _bounded({a + b for a in out for b in more})
        if out is None:
            return None
    return out


def trigram_query(pattern: str) -> list[list[frozenset[str]]]:
    """Mandatory trigrams of a match: all of the clauses must hold, a clause by any set with all its trigrams.

    Trigrams are in lower case.  An empty list means that nothing is mandatory.
    """
    clauses, now = [], {""}

    def close():
        options = {frozenset(s[i:i + 3] for i in range(len(s) - 2)) for s in now}
        if frozenset() not in options:
            clauses.append(sorted((o for o in options if not any(x < o for x in options)), key=sorted))

    for node in re._parser.parse(pattern):
        more = _strings(node)
        joined = None if more is None else _bounded({a + b for a in now for b in more})
        if joined is None:
            close()
            joined = more or {""}
        now = joined
    close()
    return clauses


def trigram_index(texts: DataFrame, trigrams: list[str]) -> DataFrame:
    """Postings (trigram, t1, t2) of texts (t1, t2, text) for the given lower-case trigrams."""
    low = texts.select("t1", "t2", F.lower("text").alias("low"))  # once, not for every trigram
    held = F.array_compact(F.array(*[F.when(F.contains("low", F.lit(t)), F.lit(t)) for t in trigrams]))
    return low.select("t1", "t2", F.explode(held).alias("trigram"))


def candidates(index: DataFrame, rules: list[Rule]) -> DataFrame:
    """(t1, t2, kinds): the rules whose trigram lists a text is in, for texts with any."""
    queries = {r.kind: trigram_query(r.pattern) for r in rules}
    every = sorted({t for clauses in queries.values() for c in clauses for o in c for t in o})
    lists = index.groupBy("t1", "t2").agg(*[F.bool_or(F.col("trigram") == t).alias(f"g{i}") for i, t in enumerate(every)])
    held = {t: F.col(f"g{i}") for i, t in enumerate(every)}

    def all_of(parts):
        out = F.lit(True)
        for p in parts:
            out = out & p
        return out

    def any_of(parts):
        out = F.lit(False)
        for p in parts:
            out = out | p
        return out

    kinds = [F.when(all_of(any_of(all_of(held[t] for t in sorted(o)) for o in c) for c in clauses), F.lit(kind))
             for kind, clauses in queries.items() if clauses]
    return lists.select("t1", "t2", F.array_compact(F.array(*kinds)).alias("kinds")).where(F.size("kinds") > 0)


def matches(text: Column, rule: Rule, order: int) -> Column:
    """Spans (start, order, end, kind) of a rule's leftmost matches, in code points.

    Matches and the texts between them alternate, so their lengths give the positions.
    """
    pattern = F.lit(rule.pattern)
    whole = F.regexp_extract_all(text, pattern, F.lit(0))
    part = F.regexp_extract_all(text, pattern, F.lit(rule.group)) if rule.group else whole
    gaps = F.slice(F.split(text, rule.pattern, -1), F.lit(1), F.size(whole))
    none = F.expr("cast(array() as array<struct<start:bigint,order:int,end:bigint,kind:string>>)")

    def step(state, m):
        start = state["at"] + F.length(m["gap"])
        end = start + F.length(m["whole"])
        span = F.struct(start.alias("start"), F.lit(order).alias("order"), end.alias("end"), F.lit(rule.kind).alias("kind"))
        found = F.when(F.length(m["part"]) >= rule.min_chars, F.concat(state["spans"], F.array(span))).otherwise(state["spans"])
        return F.struct(end.alias("at"), found.alias("spans"))

    def block(state, some):
        part = F.aggregate(some, F.struct(state["at"].alias("at"), none.alias("spans")), step)
        return _once(part, lambda p: F.struct(p["at"].alias("at"), F.concat(state["blocks"], F.array(p["spans"])).alias("blocks")))

    zipped = F.arrays_zip(gaps.alias("gap"), whole.alias("whole"), part.alias("part"))
    starts = lambda z: F.sequence(F.lit(1), F.greatest(F.size(z), F.lit(1)), F.lit(BLOCK))
    blocks = _once(zipped, lambda z: F.transform(starts(z), lambda k: F.slice(z, k, F.lit(BLOCK))))
    start = F.struct(F.lit(0).cast("long").alias("at"), F.slice(F.array(none), 1, 0).alias("blocks"))
    return F.flatten(F.aggregate(blocks, start, block)["blocks"])


def _once(value: Column, use) -> Column:
    """``use(value)``, with the value computed once for all its uses."""
    return F.transform(F.array(value), use)[0]


def find_secrets(docs: DataFrame, text: str = "text", rules: list[Rule] = RULES) -> DataFrame:
    """``docs`` with ``secrets``: an array of (start, order, end, kind), by start and then rule.

    Starts and ends count code points, ends excluded.  Matches of one rule never
    overlap.  A null text has none.  Repeated rows are returned each; a column
    named ``secrets`` is replaced.
    """
    both = (F.xxhash64(text), F.xxhash64(F.lit(1), text))
    indexed = [r for r in rules if trigram_query(r.pattern)]
    wanted = sorted({t for r in indexed for c in trigram_query(r.pattern) for o in c for t in o})
    texts = docs.select(both[0].alias("t1"), both[1].alias("t2"), F.col(text).alias("text"))
    found = candidates(trigram_index(texts, wanted), indexed)
    rows = docs.select(F.struct("*").alias("_row"), both[0].alias("_1"), both[1].alias("_2"),
                       F.coalesce(text, F.lit("")).alias("_text"))
    rows = rows.join(found, (rows._1 == found.t1) & (rows._2 == found.t2), "left")
    spans = []
    for i, rule in enumerate(rules):
        maybe = F.array_contains("kinds", rule.kind) if rule in indexed else F.rlike("_text", F.lit(rule.pattern))
        spans.append(F.when(maybe, matches(F.col("_text"), rule, i)))
    return rows.select("_row", F.array_sort(F.flatten(F.array_compact(F.array(*spans)))).alias("_secrets")).select(
        *[F.col("_row").getField(c).alias(c) for c in docs.columns if c.lower() != "secrets"], F.col("_secrets").alias("secrets"))


def spans_text(secrets: Column) -> Column:
    """``kind:start:end`` of all spans, joined by commas."""
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def of_kinds(secrets: Column, kinds: list[str]) -> Column:
    return F.filter(secrets, lambda s: s["kind"].isin(kinds))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document the number of assigned secrets, access keys and hex keys, and where all secrets stand."""
    found = find_secrets(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    secrets = F.col("secrets")
    return found.select(
        "doc_id", *[F.size(of_kinds(secrets, [k])).cast("long").alias(f"n_{k}") for k in BASE_KINDS],
        F.sha2(spans_text(of_kinds(secrets, BASE_KINDS)).cast("binary"), 256).alias("base_sha256"),
        spans_text(secrets).alias("spans"))
