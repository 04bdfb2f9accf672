"""Mixing sources to target weights by iterative proportional fitting.

Token counts per source, language and topic are raked: factors for each source, language and topic
are adjusted in turn until the expected sample meets the target of every source, every language and
every topic. A document is then drawn with its cell's probability, which never exceeds one.

There may be any number of sources, so their factors never leave Spark: each follows in closed form
from the few language and topic factors, which are all that passes through the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from narrata.llm.texts import documents, extras_aside
from narrata.session import written

#: Words, in lower case, that place a text in a topic; the first topic with one of its words counts.
TOPIC_WORDS = {
    "legal": ("licensed under", "copyright", "all rights reserved"),
    "technical": ("password", "api_key", "http://", "https://", "akia"),
    "tabular": (" | ",),
}


@dataclass(frozen=True)
class Targets:
    """What the sample should be made of.

    ``keep`` is the share of all tokens to draw. Sources get tokens in proportion to their size to
    the power ``source_power``: 1 keeps their shares, 0 makes them equal. Languages and topics get
    the shares named here; those not named are one further class that keeps its share.
    """

    keep: float = 0.5
    source_power: float = 0.8
    languages: dict[str, float] = field(default_factory=lambda: {"en": 0.4, "de": 0.2, "fr": 0.2, "es": 0.2})
    topics: dict[str, float] = field(default_factory=lambda: {"legal": 0.05, "technical": 0.05, "tabular": 0.05})


def topic(text: Column) -> Column:
    folded = F.lower(text)
    found = F
    for name, terms in TOPIC_WORDS.items():
        held = F.contains(folded, F.lit(terms[0]))
        for term in terms[1:]:
            held = held | F.contains(folded, F.lit(term))
        found = found.when(held, name)
    return F.coalesce(found.otherwise("other"), F.lit("other"))


def _described(docs: DataFrame, targets: Targets) -> DataFrame:
    """The documents with source, language class, topic and tokens (words) in columns of their own."""
    language = F.coalesce("lang", F.lit(""))
    return docs.select(
        *docs.columns, F.coalesce("source", F.lit("")).alias("_source"),
        F.when(language.isin(list(targets.languages)), language).otherwise("other").alias("_language"),
        topic(F.col("text")).alias("_topic"),
        F.coalesce(F.regexp_count("text", F.lit(r"\S+")), F.lit(0)).cast("long").alias("_tokens"))


def _class_targets(named: dict[str, float], classes: list[str], tokens: np.ndarray) -> np.ndarray:
    """Shares of the classes that hold tokens: as named, the rest keeping its natural share."""
    natural = tokens / max(tokens.sum(), 1)
    rest = sum(share for name, share in zip(classes, natural) if name not in named)
    total = sum(named[name] for name, share in zip(classes, natural) if name in named and share) or 1
    return np.array([share if name not in named else (1 - rest) * named[name] / total if share else 0.0
                     for name, share in zip(classes, natural)])


def source_factors(tokens: np.ndarray, wanted: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """For each row of cell tokens the factor a with sum(tokens * min(1, a * factors)) = wanted.

    Cells reach probability one in order of their factors, so one of a few linear equations holds.
    A source with no more tokens than wanted is taken whole (an infinite factor).
    """
    order = np.argsort(-factors)
    tokens, factors = tokens[:, order], factors[order]
    full = np.c_[np.zeros(len(tokens)), np.cumsum(tokens, axis=1)]
    mass = np.cumsum((tokens * factors)[:, ::-1], axis=1)[:, ::-1]
    result = np.full(len(tokens), np.inf)
    for capped in range(len(factors) - 1, -1, -1):
        with np.errstate(divide="ignore", invalid="ignore"):
            a = (wanted - full[:, capped]) / mass[:, capped]
        fits = (a >= 0) & (a * factors[capped] <= 1 + 1e-12) & (wanted < full[:, -1])
        result = np.where(fits, a, result)
    return result


def rake(cells: DataFrame, classes: list[tuple[str, str]], targets: Targets, rounds: int = 30,
         tolerance: float = 1e-3) -> tuple[np.ndarray, DataFrame]:
    """Factors of the (language, topic) classes, and a table of each source's factor.

    ``cells`` has a row for each source: its name and its tokens in each class.
    """
    width = len(classes)
    sums = cells.agg(F.sum(F.pow(F.aggregate("tokens", F.lit(0.0), lambda a, b: a + b), F.lit(targets.source_power))),
                     *(F.sum(F.get("tokens", F.lit(n))) for n in range(width))).first()
    power_sum, natural = float(sums[0] or 1), np.array([float(x or 0) for x in sums[1:]])
    goal = targets.keep * natural.sum()

    def solve(batch: pa.RecordBatch, factors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        tokens = np.array(batch.column(1).to_pylist(), float).reshape(-1, width)
        wanted = goal * tokens.sum(axis=1) ** targets.source_power / power_sum
        return tokens, source_factors(tokens, wanted, factors)

    def expected(factors: np.ndarray) -> np.ndarray:
        """Tokens that the sample would hold in each class."""

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                tokens, own = solve(batch, factors)
                drawn = (tokens * _probability(own[:, None], factors)).sum(axis=0)
                yield pa.RecordBatch.from_pydict({"class": pa.array(range(width), pa.int32()), "drawn": drawn})

        rows = cells.mapInArrow(run, "class int, drawn double").groupBy("class").agg(F.sum("drawn")).collect()
        drawn = np.zeros(width)
        for number, tokens in rows:
            drawn[number] = tokens
        return drawn

    factors = np.ones(width)
    sides = []
    for side, named in ((0, targets.languages), (1, targets.topics)):
        names = sorted({c[side] for c in classes})
        member = np.array([[c[side] == name for c in classes] for name in names], float)
        sides.append((member, _class_targets(named, names, member @ natural)))
    for _ in range(rounds):
        worst = 0.0
        for member, shares in sides:
            drawn = member @ expected(factors)
            with np.errstate(divide="ignore", invalid="ignore"):
                change = np.where(drawn > 0, shares * drawn.sum() / drawn, 1.0)
            worst = max(worst, float(np.abs(change - 1).max(initial=0)))
            factors = factors * (change @ member)
        if worst < tolerance:
            break

    def name_factors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"_name": batch.column(0), "_factor": solve(batch, factors)[1]})

    return factors, written(cells.mapInArrow(name_factors, "_name string, _factor double"), "source-factors")


def _probability(own: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """min(1, own * factors), where a class without a factor stays out."""
    with np.errstate(invalid="ignore"):
        return np.where(factors > 0, np.minimum(1, own * factors), 0)


def draw(docs: DataFrame, targets: Targets = Targets(), seed: int = 0) -> DataFrame:
    """The documents with their topic, tokens, probability and whether they are drawn.

    Adds _source, _language, _topic, _tokens, _probability and _drawn; the draw is repeatable for a
    seed. A null source or language is a class of its own, a null text has no tokens and topic
    "other", and repeated rows share their fate. A source too small for its target is kept whole.
    """
    described = _described(docs, targets)
    classes = [(language, name) for language in [*targets.languages, "other"] for name in [*TOPIC_WORDS, "other"]]
    of = [(F.col("_language") == language) & (F.col("_topic") == name) for language, name in classes]
    cells = written(described.groupBy("_source").agg(
        *(F.sum(F.when(held, F.col("_tokens")).otherwise(0)).cast("double").alias(f"c{n}") for n, held in enumerate(of)))
        .select("_source", F.array(*(f"c{n}" for n in range(len(of)))).alias("tokens")), "mixing-cells")
    factors, sources = rake(cells, classes, targets)
    by_class = F
    for held, factor in zip(of, factors):
        by_class = by_class.when(held, float(factor))
    chance = F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text"), F.lit(1 << 53)) / float(1 << 53)
    joined = described.join(sources, described._source == sources._name, "left").withColumn("_class", by_class.otherwise(0.0))
    return (joined.withColumn("_probability", F.when(F.col("_class") > 0, F.least(F.lit(1.0), F.col("_factor") * F.col("_class")))
                              .otherwise(0.0))
            .withColumn("_drawn", chance < F.col("_probability")).drop("_name", "_factor", "_class"))


def sample(docs: DataFrame, targets: Targets = Targets(), seed: int = 0) -> DataFrame:
    """The drawn documents, columns unchanged."""
    plain, columns = extras_aside(docs, "doc_id", "text", "lang", "source")
    return draw(plain, targets, seed).where("_drawn").select(*columns)


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's class, its probability in the mix, and whether it is drawn."""
    return draw(documents(spark, folder)).select(
        "doc_id", F.col("_source").alias("source"), F.col("_language").alias("language"), F.col("_topic").alias("topic"),
        F.col("_tokens").alias("n_tokens"), F.col("_probability").alias("probability"), F.col("_drawn").alias("drawn"))
