"""Chat records for any table, from a declared description of its texts.

A domain names the columns that may reach a text, how each is phrased, and the wording of the three
messages. Columns that no slot names never leave the table. Labels of codes come from a table that is
joined, so a codebook may be large and change without a release.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from string import Formatter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from narrata.functions.text import fixed2
from narrata.operators.narrate import text_or_default, title_case


@dataclass(frozen=True)
class Text:
    """A text column, stripped, each run of letters capitalised if ``titled``."""

    column: str
    default: str
    titled: bool = False


@dataclass(frozen=True)
class Amount:
    """A number with two decimals."""

    column: str
    default: str


@dataclass(frozen=True)
class Coded:
    """The label of a code. ``codebook`` names a table of codes and labels."""

    column: str
    default: str
    codebook: str
    code: str
    label: str


@dataclass(frozen=True)
class Domain:
    """The slots by name, and the messages, which hold slot names in braces."""

    slots: Mapping[str, Text | Amount | Coded]
    system: str
    user: str
    assistant: str


def _phrase(slot: Text | Amount | Coded) -> Column:
    value = F.col(slot.column)
    if isinstance(slot, Amount):
        number = value.cast("double")
        return F.when(F.abs(number) < float("inf"), fixed2(number)).otherwise(F.lit(slot.default))
    text = text_or_default(F.coalesce(value.cast("string"), F.lit("")), slot.default)
    return title_case(text, keep=slot.default) if slot.titled else text


def filled(template: str, phrases: Mapping[str, Column]) -> Column:
    """The template with every {slot} replaced by its phrase."""
    parts = []
    for text, slot, *_ in Formatter().parse(template):
        parts.append(F.lit(text))
        if slot is not None:
            parts.append(phrases[slot])
    return F.concat(F.lit(""), *parts)


def chat_texts(table: DataFrame, domain: Domain, codebooks: Mapping[str, DataFrame], keys: tuple[str, ...]) -> DataFrame:
    """The keys, system_content, user_content and assistant_content of every row.

    Every slot always has a phrase: missing, blank and non-finite values and unknown codes give its
    default. Of several labels for one code the first in order counts. Spark broadcasts a codebook if it
    is small, and otherwise splits codes that very many rows share.
    """
    rows = table.select(*[F.col(key).alias(f"key {i}") for i, key in enumerate(keys)],
                        *[(F.col(slot.column) if isinstance(slot, Coded) else _phrase(slot)).alias(f"slot {name}") for name, slot in domain.slots.items()])
    for name, slot in domain.slots.items():
        if isinstance(slot, Coded):
            labels = codebooks[slot.codebook].groupBy(F.col(slot.code).alias(f"code {name}")).agg(F.min(slot.label).alias(f"label {name}"))
            rows = rows.join(labels, rows[f"slot {name}"] == labels[f"code {name}"], "left").withColumn(
                f"slot {name}", F.coalesce(f"label {name}", F.lit(slot.default)))
    phrases = {name: F.col(f"slot {name}") for name in domain.slots}
    return rows.select(*[F.col(f"key {i}").alias(key) for i, key in enumerate(keys)],
                       *[filled(getattr(domain, role), phrases).alias(f"{role}_content") for role in ("system", "user", "assistant")])
