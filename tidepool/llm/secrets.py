"""Secrets in texts: rules are regular expressions, narrowed down by an index of trigrams.

From each rule's expression a Boolean trigram query is derived: the three-letter pieces
that any match must contain, with alternatives where the expression has some.  The
index keeps, beside each row, the query trigrams that its text holds.  A rule verifies
only texts whose entries satisfy its query; a rule without mandatory trigrams scans all.
Texts never move between machines.
"""

from __future__ import annotations

from dataclasses import dataclass
from re import _constants as ops
from re import _parser as parser

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.common import documents
from tidepool.llm.decontaminate import lower_ascii

#: Strings that one part of an expression may stand for before it counts as open.
_MOST_STRINGS = 64
PLACEHOLDER = "[SECRET]"


@dataclass(frozen=True)
class Rule:
    """A kind of secret: its expression, and the least length of one of its groups (0: the match)."""

    kind: str
    pattern: str
    least: int = 1
    group: int = 0


BASE_RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6, 2),
    Rule("access", r"AKIA[A-Z0-9]+", 20),
    Rule("hex", r"[0-9a-f]{24,}", 24),
)
#: What may stand around the lines of a key that is quoted, indented or part of program code.
_AROUND = r"""[\x20\t"',;+>#*|]*+"""
_LINE_END = r"(?:\r?\n|(?:\\+[rn])+)"
#: A key's first line, then all up to its last line.  Where that is missing, the key ends with
#: its base64 lines: long runs, padded ends, and lines that hold nothing else.
_PRIVATE_KEY = (
    r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"
    r"(?:(?:[^-]++|-(?!----))*+-----END [A-Z ]{0,20}PRIVATE KEY-----"
    rf"|(?:(?:{_AROUND}{_LINE_END}?{_AROUND}(?:Proc-Type|DEK-Info):\x20*[^\s\\\"']++)++{_AROUND}{_LINE_END}?)?+"
    rf"(?:{_AROUND}{_LINE_END}?{_AROUND}"
    rf"(?:[A-Za-z0-9+/]{{40,}}+=*+|[A-Za-z0-9+/]++=++|[A-Za-z0-9+/]++(?={_AROUND}(?:{_LINE_END}|$))))*+)")
#: Published formats of tokens and keys.
MORE_RULES = (
    Rule("private_key", _PRIVATE_KEY),
    Rule("code_host_token", r"gh[opsru]_[A-Za-z0-9]{36,}"),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    Rule("url_password", r"://[A-Za-z0-9._-]{1,64}:[^\s/:@]{3,64}@"),
)


def _strings(items) -> set[str] | None:
    """All strings that a part of an expression can match, or None if they are too many."""
    found = {""}
    for op, value in items:
        if op is ops.LITERAL:
            more = {chr(value)}
        elif op is ops.SUBPATTERN:
            more = _strings(value[3])
        elif op is ops.BRANCH:
            parts = [_strings(part) for part in value[1]]
            more = None if None in parts else set().union(*parts)
        elif op is ops.IN:
            more = {chr(v) for kind, v in value if kind is ops.LITERAL} if all(k is ops.LITERAL for k, _ in value) else None
        elif op is ops.MAX_REPEAT and value[:2] == (0, 1):
            more = _strings(value[2])
            more = more and more | {""}
        else:
            more = None
        if more is None or len(found) * len(more) > _MOST_STRINGS:
            return None
        found = {a + b for a in found for b in more}
    return found


def trigram_query(pattern: str) -> list[list[frozenset[str]]]:
    """What a text must hold, in lower case, to match ``pattern``.

    Every clause must hold; a clause holds if all trigrams of one of its alternatives
    are present.  An empty query means that the expression asks for no trigram.
    """
    clauses, run = [], []

    def end_run() -> None:
        options = {frozenset(s[i : i + 3] for i in range(len(s) - 2)) for s in map(str.lower, _strings(run) or {""})}
        if frozenset() not in options:
            clauses.append(sorted((o for o in options if not any(p < o for p in options)), key=sorted))
        run.clear()

    for item in parser.parse(pattern):
        if _strings([*run, item]) is None:
            end_run()
        if _strings([item]) is not None:
            run.append(item)
    end_run()
    return clauses


def _spans(text: Column, rule: Rule, rank: int) -> Column:
    """Spans (start, rank, end) of a rule's matches in code points, the end exclusive.

    The text between the matches and the matches themselves, put in turn, give the places.
    """
    pattern = F.lit(rule.pattern)
    found = F.regexp_extract_all(text, pattern, F.lit(0))
    parts = F.arrays_zip(
        F.slice(F.split(text, rule.pattern, -1), F.lit(1), F.size(found)).alias("gap"), found.alias("match"),
        (F.regexp_extract_all(text, pattern, F.lit(rule.group)) if rule.group else found).alias("value"))
    none = F.array().cast("array<struct<start:int,rank:int,end:int>>")

    def add(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["gap"])
        end = start + F.length(part["match"])
        span = F.array(F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(F.length(part["value"]) >= rule.least, F.concat(state["spans"], span))
                        .otherwise(state["spans"]).alias("spans"))

    return F.aggregate(parts, F.struct(F.lit(0).alias("at"), none.alias("spans")), add, lambda state: state["spans"])


def find_secrets(docs: DataFrame, more_rules: tuple[Rule, ...] = MORE_RULES) -> DataFrame:
    """``docs`` with one column more for each rule kind: ``spans_<kind>``, and ``spans`` for all in order.

    A span is a struct (start, rank of the rule, end) in code points.  Matches of one
    rule never overlap; those of different rules may.  A null text has no spans.
    """
    rules = [*BASE_RULES, *more_rules]
    queries = {rule.kind: trigram_query(rule.pattern) for rule in rules}
    grams = sorted({g for query in queries.values() for clause in query for option in clause for g in option})
    text, low, held = (f"__{name}" for name in ("text", "low", "held"))
    rows = docs.withColumn(text, F.coalesce(F.col("text").cast("string"), F.lit(""))).withColumn(low, lower_ascii(F.col(text)))
    rows = rows.withColumn(held, F.array_compact(F.array(*[F.when(F.contains(low, F.lit(g)), F.lit(g)) for g in grams])))
    none = F.array().cast("array<struct<start:int,rank:int,end:int>>")
    spans = {}
    for rank, rule in enumerate(rules):
        wanted = F.lit(True)
        for clause in queries[rule.kind]:
            options = F.lit(False)
            for option in clause:
                options = options | (F.size(F.array_except(F.array(*map(F.lit, sorted(option))), F.col(held))) == 0)
            wanted = wanted & options
        spans[f"spans_{rule.kind}"] = F.when(
            wanted & F.col(text).rlike(rule.pattern), _spans(F.col(text), rule, rank)).otherwise(none)
    return rows.withColumns(spans).withColumn("spans", F.sort_array(F.concat(*spans))).drop(text, low, held)


def _listed(spans: Column, rules: tuple[Rule, ...]) -> Column:
    names = F.array(*[F.lit(rule.kind) for rule in rules])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.element_at(names, s["rank"] + 1), s["start"].cast("string"), s["end"].cast("string"))), ",")


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by a placeholder; ``n_chars``, if there, follows.

    Overlapping secrets share one placeholder.  Texts without a secret stay as they are.
    """
    rows = find_secrets(docs.select(F.struct("*").alias("row"), "text"))

    def add(state: Column, span: Column) -> Column:
        gap = F.substring(F.col("text"), state["at"] + 1, span["start"] - state["at"])
        new = F.concat(state["out"], gap, F.lit(PLACEHOLDER))
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"),
                        F.when(span["start"] >= state["at"], new).otherwise(state["out"]).alias("out"))

    clean = F.aggregate("spans", F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), add,
                        lambda state: F.concat(state["out"], F.substring(F.col("text"), state["at"] + 1, F.length("text"))))
    clean = F.when(F.size("spans") > 0, clean).otherwise(F.col("text"))
    changed = {"text": clean}
    if "n_chars" in docs.columns:
        length = F.length(clean).cast(docs.schema["n_chars"].dataType)
        changed["n_chars"] = F.when(F.size("spans") > 0, length).otherwise(F.col("row.n_chars"))
    return rows.select(*[changed.get(name, F.col("row")[name]).alias(name) for name in docs.columns])


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numbers, digest and places of secrets in every document."""
    found = find_secrets(documents(spark, data_dir).select("doc_id", "text"))
    rules = (*BASE_RULES, *MORE_RULES)
    base = F.sort_array(F.concat(*[f"spans_{rule.kind}" for rule in BASE_RULES]))
    return found.select(
        "doc_id", *[F.size(f"spans_{rule.kind}").cast("long").alias(f"n_{rule.kind}") for rule in BASE_RULES],
        F.sha2(_listed(base, rules), 256).alias("base_sha256"), _listed(F.col("spans"), rules).alias("spans"))
