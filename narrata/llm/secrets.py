"""Secret scan of whole texts with a trigram inverted index.

Every rule is a regular expression. From its mandatory text follows a Boolean query over trigrams:
a text can only match if it holds all trigrams of one of the alternatives. The index lists, per
trigram and block of document ids, the documents that hold it; intersecting and uniting these
postings gives each rule's candidates, and only they are matched against the expression. A rule
without mandatory trigrams is matched against every text. All of it runs as Spark expressions.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from re import _constants as C
from re import _parser

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from narrata.llm.texts import documents


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern`` (from left to right, not overlapping) of which ``group`` has at least
    ``least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0


#: The kinds whose spans make up the base result.
BASE_RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", r"(?<![0-9a-f])[0-9a-f]{24,}"),
)

#: Further credentials with a fixed shape.
FURTHER_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 0, 40),
    Rule("webhook", r"https://hooks\.[a-z0-9.-]+/services/[A-Za-z0-9/]+", 0, 40),
)

#: Document ids that share a block of the index.
BLOCK_IDS = 4096

#: Alternatives to which a pattern may expand before a part of it counts as unknown text.
MAX_ALTERNATIVES = 64

_UNKNOWN = "\0"


def _texts(parsed) -> set[str]:
    """What the parsed expression can match, unknown text written as one mark."""
    out = {""}
    for op, value in parsed:
        if op is C.LITERAL:
            part = {chr(value)}
        elif op is C.IN and len(value) <= 4 and all(kind is C.LITERAL for kind, _ in value):
            part = {chr(code) for _, code in value}
        elif op is C.SUBPATTERN:
            part = _texts(value[-1])
        elif op is C.BRANCH:
            part = set().union(*map(_texts, value[1]))
        elif op in (C.MAX_REPEAT, C.MIN_REPEAT):
            least, most, repeated = value
            part = {""} if least == 0 else _texts(repeated)
            if least == 0 and most == 1:
                part |= _texts(repeated)
            elif most != 1:
                part = {text + _UNKNOWN for text in part}
        elif op in (C.AT, C.ASSERT, C.ASSERT_NOT):
            part = {""}
        else:
            part = {_UNKNOWN}
        if len(out) * len(part) > MAX_ALTERNATIVES:
            part = {_UNKNOWN}
        out = {a + b for a in out for b in part}
    return out


def trigram_query(pattern: str) -> list[list[str]]:
    """Alternatives, each a list of lower-case trigrams that a match must hold together.

    Empty where some match needs no trigram: then every text is a candidate.
    """
    found = {frozenset(run[i:i + 3] for run in text.lower().split(_UNKNOWN) for i in range(len(run) - 2))
             for text in _texts(_parser.parse(pattern))}
    if frozenset() in found:
        return []
    return sorted(sorted(a) for a in found if not any(b < a for b in found))


def candidates(docs: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """doc_id and the kinds of the rules (all of them with trigrams) that its text may match."""
    queries = {rule.kind: trigram_query(rule.pattern) for rule in rules}
    trigrams = sorted({t for query in queries.values() for part in query for t in part})
    folded = docs.where("doc_id is not null").select("doc_id", F.lower("text").alias("folded"))
    held = F.filter(F.array(*(F.when(F.contains("folded", F.lit(t)), F.lit(t)) for t in trigrams)),
                    lambda t: t.isNotNull())
    postings = (folded.select("doc_id", F.explode(held).alias("trigram"))
                .groupBy(F.floor(F.col("doc_id") / BLOCK_IDS).alias("block"), "trigram")
                .agg(F.collect_set("doc_id").alias("ids")))
    index = postings.groupBy("block").agg(
        F.map_from_entries(F.collect_list(F.struct("trigram", "ids"))).alias("ids"))
    nobody = F.array().cast("array<bigint>")

    def listed(trigram: str) -> Column:
        return F.coalesce(F.try_element_at("ids", F.lit(trigram)), nobody)

    answers = [F.struct(F.lit(kind).alias("kind"), reduce(F.array_union, (
        reduce(F.array_intersect, map(listed, part)) for part in query)).alias("ids"))
        for kind, query in queries.items()]
    return (index.select(F.explode(F.array(*answers)).alias("answer"))
            .select("answer.kind", F.explode("answer.ids").alias("doc_id"))
            .groupBy("doc_id").agg(F.collect_set("kind").alias("kinds")))


def matches(text: Column, rule: Rule) -> Column:
    """The rule's matches as (start, end) in code points, end exclusive.

    The text between matches and the matches themselves alternate, so their lengths add up to
    the positions.
    """
    pattern = F.lit(rule.pattern)
    between = F.split(text, rule.pattern, -1)
    whole = F.regexp_extract_all(text, pattern, F.lit(0))
    told = F.regexp_extract_all(text, pattern, F.lit(rule.group)) if rule.group else whole
    lengths = F.transform(F.arrays_zip(between.alias("gap"), whole.alias("whole"), told.alias("told")), lambda x: F.struct(
        F.length(x["gap"]).alias("gap"), F.length(x["whole"]).alias("whole"), F.length(x["told"]).alias("told")))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))

    def step(held: Column, x: Column) -> Column:
        begin = held["at"] + x["gap"]
        end = begin + F.coalesce(x["whole"], F.lit(0))
        span = F.struct(begin.alias("start"), end.alias("end"))
        return F.struct(end.alias("at"), F.when(x["told"] >= rule.least, F.array_append(held["spans"], span))
                        .otherwise(held["spans"]).alias("spans"))

    return F.aggregate(lengths, start, step)["spans"]


def _named(spans: Column, order: int, kind: str) -> Column:
    return F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), F.lit(order).alias("rule"), s["end"].alias("end"), F.lit(kind).alias("kind")))


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = BASE_RULES + FURTHER_RULES) -> DataFrame:
    """doc_id and spans (kind, start, end) of every document, spans in order of start, then rule.

    A null or empty text has no spans. Rows that share an id are scanned one by one; a row without
    an id is scanned by every rule. Repeated rows come out repeated.
    """
    indexed = tuple(rule for rule in rules if trigram_query(rule.pattern))
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    maybe = candidates(texts, indexed).withColumnRenamed("doc_id", "candidate")
    joined = texts.join(maybe.hint("shuffle_hash"), texts.doc_id == maybe.candidate, "left")
    none = F.array().cast("array<struct<start:int,end:int>>")
    spans = []
    for order, rule in enumerate(rules):
        found = matches(F.col("text"), rule)
        if rule in indexed:
            found = F.when(F.array_contains("kinds", rule.kind) | F.col("doc_id").isNull(), found).otherwise(none)
        spans.append(_named(found, order, rule.kind))
    return joined.select("doc_id", F.array_sort(F.flatten(F.array(*spans))).alias("spans"))


def _count(kind: str) -> Column:
    return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, a digest and the list of the secrets in every document."""
    base = F.filter("spans", lambda s: s["rule"] < len(BASE_RULES))
    counts = [_count(rule.kind).alias(f"n_{rule.kind}") for rule in BASE_RULES]
    return find_secrets(documents(spark, folder)).select(
        "doc_id", *counts, F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))
