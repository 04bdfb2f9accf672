"""String Column builders that match the text rules of the narrative and the checks.

Spark's ``trim`` removes only spaces and ``initcap`` splits words only at spaces, so the
helpers here express the Unicode-aware rules with regular expressions that stay inside the JVM
and whole-stage code generation.
"""

from __future__ import annotations

import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as the strip rule defines it: Unicode white space plus the separators 0x1C-0x1F.
_WS = r"[\s\x1c-\x1f]"
_STRIP_RE = rf"(?U)^{_WS}+|{_WS}+$"
_WS_CHARS = [chr(n) for n in (*range(0x09, 0x0E), *range(0x1C, 0x21), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B),
                              0x2028, 0x2029, 0x202F, 0x205F, 0x3000)]


def _is_ws_char(ch: Column) -> Column:
    return ch.isin(*_WS_CHARS)


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing Unicode white space (control characters 0x1C-0x1F included).

    Most values have no white space at either end; checking the two end characters first
    avoids running the regular expression over long texts.
    """
    edges = _is_ws_char(F.left(c, F.lit(1))) | _is_ws_char(F.right(c, F.lit(1)))
    return F.when(edges, F.regexp_replace(c, _STRIP_RE, "")).otherwise(c)


def is_blank(c: Column) -> Column:
    """True when the text is empty after stripping (NULL stays NULL)."""
    return F.when(c == "", F.lit(True)).when(
        _is_ws_char(F.left(c, F.lit(1))), F.regexp_like(c, F.lit(rf"(?U)^{_WS}*$"))).otherwise(F.lit(False))


def title_runs(c: Column) -> Column:
    """Upper-case the first letter of every maximal run of letters and lower-case the rest.

    ``initcap`` starts a new word only after a space. A space is inserted after every
    non-letter so that each letter run becomes its own word, then exactly those inserted
    spaces are removed again: 'KAB.MALANG' -> 'Kab.Malang', 'sukun 2a' -> 'Sukun 2A'.
    """
    spaced = F.regexp_replace(c, r"(\P{L})", "$1 ")
    # Names of letters and spaces alone need none of that.
    return F.when(F.regexp_like(c, F.lit(r"[^\p{L} ]")), F.regexp_replace(F.initcap(spaced), r"(\P{L}) ", "$1")).otherwise(F.initcap(c))


def fixed2(c: Column) -> Column:
    """Format a double with exactly two decimals, rounding the exact binary value half-to-even.

    ``format_number`` with a pattern does this without thousands separators; ``format_string``
    with ``%.2f`` rounds differently on values such as 2.675.
    """
    return F.call_function("format_number", c, F.lit("0.00"))


@lru_cache(maxsize=1)
def _decimal_digit_tables() -> tuple[str, str]:
    """Every Unicode decimal digit beside its ASCII value, built from the Unicode database."""
    src, dst = [], []
    for cp in range(0x80, 0x110000):
        ch = chr(cp)
        if unicodedata.category(ch) == "Nd":
            src.append(ch)
            dst.append(str(unicodedata.decimal(ch)))
    return "".join(src), "".join(dst)


def ascii_digits(c: Column) -> Column:
    """Rewrite any Unicode decimal digits (Arabic-Indic, full-width, ...) as ASCII digits."""
    src, dst = _decimal_digit_tables()
    return F.translate(c, src, dst)
