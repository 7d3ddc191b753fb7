"""Secrets in documents, found through an inverted index of trigrams.

Each rule is a regular expression. From its syntax follows which trigrams every match must
hold: a list of alternatives, each a set of trigrams. The index has a posting (trigram,
document) for every trigram that some rule asks for. Intersecting the postings gives the
documents a rule can match in, and only there is its expression run. A rule without mandatory
trigrams runs on every document.
"""

from __future__ import annotations

from dataclasses import dataclass
from re import _constants as ops, _parser as parser

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from loglake.llm.work import saved, table, unused


@dataclass(frozen=True)
class Rule:
    """A kind of secret. ``least`` drops matches whose ``group`` has fewer characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0


BASE_RULES = (
    Rule("assign", r"(?i:(password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", r"[0-9a-f]{24,}"),  # runs are maximal, so this equals dropping shorter runs
)
# What follows a private key's first line: all up to its END line or, where that is missing, the
# encryption headers and base64 that come next. Base64 is a long run after line ends (escaped ones
# too), indents or quotes, or a short line of its own. Repeated groups are possessive, which Java
# matches without recursion, so long keys cannot overflow its stack.
KEY_BODY = (r"(?:(?:(?!-----(?:BEGIN|END) )[\s\S])*+-----END [A-Z ]*PRIVATE KEY-----"
            r"|(?:(?:\s|\\[nr])*+(?:Proc-Type|DEK-Info): ?[A-Za-z0-9,-]++)*+"
            r"(?:[\s\\\"',>#*-]++[A-Za-z0-9+/=]{32,}+"
            r"|(?:\r?\n|(?:\\r)?\\n)[ \t>]*+[A-Za-z0-9+/=]++[ \t]*+(?![^\r\n\\\"']))*+)")
MORE_RULES = (
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----" + KEY_BODY),
)
MOST_STRINGS = 64


def _trigrams(text: str) -> frozenset[str]:
    return frozenset(text[k:k + 3] for k in range(len(text) - 2))


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """Alternatives of which every match holds one whole set of lower-case trigrams.

    An empty list means that the expression has no mandatory trigrams.
    """
    clauses: list[list[frozenset[str]]] = []

    def spell(node) -> set[str] | None:
        """All strings that a piece of the expression can match, if these are few."""
        kind, arg = node
        if kind is ops.LITERAL:
            return {chr(arg).lower()}
        if kind is ops.IN and all(k is ops.LITERAL for k, _ in arg) and len(arg) <= 8:
            return {chr(x).lower() for _, x in arg}
        if kind is ops.SUBPATTERN:
            return spell_all(arg[-1])
        if kind is ops.BRANCH:
            found = [spell_all(x) for x in arg[1]]
            return None if None in found else set().union(*found)
        if kind is ops.MAX_REPEAT and arg[1] != ops.MAXREPEAT and arg[1] <= 2:
            inner = spell_all(arg[2])
            return inner and {x * n for x in inner for n in range(arg[0], arg[1] + 1)}
        return None

    def spell_all(nodes) -> set[str] | None:
        strings = {""}
        for node in nodes:
            more = spell(node)
            if more is None or len(strings) * len(more) > MOST_STRINGS:
                return None
            strings = {a + b for a in strings for b in more}
        return strings

    def close(strings: set[str]) -> None:
        found = {_trigrams(s) for s in strings}
        if frozenset() not in found:  # a set that holds another one asks for nothing new
            clauses.append(sorted((s for s in found if not any(x < s for x in found)), key=sorted))

    run = {""}
    for node in parser.parse(pattern):
        more = spell(node)
        if more is None or len(run) * len(more) > MOST_STRINGS:
            close(run)
            run = {""}
        if more is not None:
            run = {a + b for a in run for b in more} if len(more) <= MOST_STRINGS else {""}
    close(run)
    return max(clauses, key=lambda c: min(len(s) for s in c), default=[])


def trigram_index(docs: DataFrame, wanted: list[str]) -> DataFrame:
    """Postings (trigram, doc_id) of the wanted trigrams; letter case is ignored."""
    low = F.lower("text")
    return docs.select("doc_id", low.alias("low")).select(
        F.explode(F.filter(F.array(*map(F.lit, wanted)), lambda t: F.contains(F.col("low"), t))).alias("trigram"), "doc_id")


def candidates(index: DataFrame, queries: dict[str, list[frozenset[str]]]) -> DataFrame:
    """Documents whose postings satisfy a rule's query: doc_id and the kinds that may match."""
    flags = {t: F.max(F.col("trigram") == t) for q in queries.values() for s in q for t in s}
    names = {t: f"t{k}" for k, t in enumerate(sorted(flags))}
    met = index.groupBy("doc_id").agg(*[flags[t].alias(n) for t, n in names.items()])

    def holds(query):
        either = F.lit(False)
        for needed in query:
            every = F.lit(True)
            for t in sorted(needed):
                every &= F.col(names[t])
            either |= every
        return either
    kinds = F.array_compact(F.array(*[F.when(holds(q), F.lit(kind)) for kind, q in queries.items()]))
    return met.select("doc_id", kinds.alias("kinds")).where(F.size("kinds") > 0)


def _spans(rule: Rule, order: int, text: Column) -> Column:
    """Matches as an array of (start, order, end, kind), counted in characters.

    The text between matches and the matches themselves alternate, so their lengths give
    each match's place.
    """
    found = F.regexp_extract_all(text, F.lit(f"({rule.pattern})"), F.lit(1))
    tested = found if not rule.group else F.regexp_extract_all(
        text, F.lit(f"({rule.pattern})"), F.lit(rule.group + 1))
    pieces = F.zip_with(F.slice(F.split(text, rule.pattern, -1), F.lit(1), F.size(found)),
                        F.arrays_zip(found.alias("all"), tested.alias("part")),
                        lambda gap, m: F.struct(F.length(gap).alias("gap"), F.length(m["all"]).alias("length"),
                                                F.length(m["part"]).alias("tested")))
    kind = F.lit(rule.kind)
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,order:int,end:int,kind:string>>").alias("spans"))

    def step(state, m):
        begin = state["at"] + m["gap"]
        span = F.struct(begin.alias("start"), F.lit(order).alias("order"), (begin + m["length"]).alias("end"), kind.alias("kind"))
        return F.struct((begin + m["length"]).alias("at"),
                        F.when(m["tested"] >= rule.least, F.concat(state["spans"], F.array(span)))
                        .otherwise(state["spans"]).alias("spans"))
    return F.aggregate(pieces, start, step, lambda s: s["spans"])


def search(docs: DataFrame, into: str, rules: tuple[Rule, ...] = BASE_RULES + MORE_RULES,
           id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Add a column ``into`` with the spans of every rule's matches in every row.

    It is an array of (start, order, end, kind) sorted by start, then by the rules' order;
    places are in characters, ends exclusive, and matches of one rule do not overlap. A null
    text has none. Rows without an id share their postings, as rows that repeat an id do, which
    only makes more candidates; each row is searched by itself.
    """
    source = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    text = F.coalesce(docs[text_col], F.lit(""))
    queries = {r.kind: trigram_query(r.pattern) for r in rules}
    queries = {kind: q for kind, q in queries.items() if q}
    found, kinds = docs, f"{into}_kinds"
    if queries:
        wanted = sorted({t for q in queries.values() for s in q for t in s})
        may = saved(candidates(trigram_index(source, wanted), queries), "secret-candidates")
        may = may.select(F.col("doc_id").alias(f"{into}_id"), F.col("kinds").alias(kinds))
        found = docs.join(may, docs[id_col].eqNullSafe(may[f"{into}_id"]), "left")
    none = F.array().cast("array<struct<start:int,order:int,end:int,kind:string>>")
    parts = [F.when(F.array_contains(kinds, r.kind), _spans(r, k, text)).otherwise(none)
             if r.kind in queries else _spans(r, k, text) for k, r in enumerate(rules)]
    return found.withColumn(into, F.array_sort(F.flatten(F.array(*parts)))).select(*docs.columns, into)


def written(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets in every document: counts per base rule, a digest of the base spans, and all spans."""
    found = search(table(spark, sf_dir, "documents").select("doc_id", "text"), "found")
    base = F.filter("found", lambda s: s["order"] < len(BASE_RULES))

    def count(kind):
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *[count(r.kind) for r in BASE_RULES],
        F.sha2(written(base), 256).alias("base_sha256"), written(F.col("found")).alias("spans"))


def redact(docs: DataFrame, mark: str = "[secret]", rules: tuple[Rule, ...] = BASE_RULES + MORE_RULES,
           id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The same rows and columns with every found secret in the text replaced by ``mark``.

    Spans that overlap become one mark. The rest of the text, null texts and all other
    columns stay as they are.
    """
    into = unused(docs, "found_secrets")
    found = search(docs, into, rules, id_col, text_col)
    text = F.col(text_col)
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))

    def step(state, span):
        gap = F.substring(text, state["at"] + 1, F.greatest(span["start"] - state["at"], F.lit(0)))
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), F.concat(
            state["text"], gap, F.when(span["start"] >= state["at"], F.lit(mark)).otherwise("")).alias("text"))
    clean = F.aggregate(into, start, step, lambda s: F.concat(s["text"], F.substring(
        text, s["at"] + 1, F.length(text))))
    return found.withColumn(text_col, F.when(F.size(into) > 0, clean).otherwise(text)).drop(into)
