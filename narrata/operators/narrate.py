"""Generic table-to-text building blocks: each returns a Column over a whole table.

A narrative is a template of fixed text and slots; every slot is one of these expressions, so
the finished paragraph is a single ``concat`` that Spark compiles with the rest of the stage.
Every slot always yields a value (``concat`` would turn one NULL into a NULL paragraph).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from narrata.functions.text import strip_ws, title_runs


def codebook_map(codebook: Mapping[int, str]) -> Column:
    """A literal MAP<INT, STRING>; folded into a constant by the optimizer."""
    args = []
    for code, label in codebook.items():
        args += [F.lit(int(code)), F.lit(label)]
    return F.create_map(*args)


def decode(code: Column, codebook: Mapping[int, str], default: str) -> Column:
    """Label of an integer code; NULL, unknown or non-integer codes give ``default``.

    The codebooks are small and fixed, so a literal map replaces a join and costs no shuffle.
    """
    key = code.try_cast("int")
    return F.coalesce(F.try_element_at(codebook_map(codebook), key), F.lit(default))


def text_or_default(c: Column, default: str) -> Column:
    """Stripped text; blank text gives ``default``."""
    s = strip_ws(c)
    return F.when(s == "", F.lit(default)).otherwise(s)


def title_case(c: Column, keep: str | None = None) -> Column:
    """Title-case each run of letters; the value ``keep`` (a fill sentinel) passes unchanged."""
    titled = title_runs(strip_ws(c))
    if keep is None:
        return titled
    return F.when(c == keep, c).otherwise(titled)


def integer_phrase(value: Column, unit: str, fallback: str, missing: Column,
                   positive_only: bool = False) -> Column:
    """'<value truncated toward zero><unit>' or ``fallback`` when missing (or not positive)."""
    n = value.try_cast("bigint")
    bad = missing | n.isNull()
    if positive_only:
        bad = bad | (n <= 0)
    return F.when(bad, F.lit(fallback)).otherwise(F.concat(n.cast("string"), F.lit(unit)))


def joined_list(items: Sequence[tuple[Column, Column]], sep: str, prefix: str, suffix: str,
                none_text: str) -> Column:
    """prefix + the texts whose predicate holds, in order, joined by ``sep`` + suffix.

    ``concat_ws`` skips the NULLs that unmatched ``when`` branches produce, so this is one
    compiled expression with no arrays.
    """
    joined = F.concat_ws(sep, *[F.when(pred, text) for pred, text in items])
    return F.when(joined == "", F.lit(none_text)).otherwise(F.concat(F.lit(prefix), joined, F.lit(suffix)))


def count_true(preds: Sequence[Column]) -> Column:
    """How many of the predicates hold, as INT."""
    total = F.lit(0)
    for p in preds:
        total = total + F.when(p, 1).otherwise(0)
    return total.cast("int")


def first_match(rules: Sequence[tuple[Column, Column]], otherwise: Column | None = None) -> Column:
    """The value of the first rule whose condition holds (an ordered CASE WHEN)."""
    expr = None
    for cond, value in rules:
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    if otherwise is not None:
        expr = expr.otherwise(otherwise)
    return expr


def join_nonnull(parts: Sequence[Column], sep: str = " ") -> Column:
    """Join the non-NULL parts with ``sep`` (an absent sentence leaves no gap)."""
    return F.concat_ws(sep, *parts)
