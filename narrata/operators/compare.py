"""Comparing two datasets of JSON lines record by record, whatever their order and JSON style."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from narrata.operators import validate as V
from narrata.sources.jsonl import scan_lines

# A JSON string, or a number outside strings.
_STRING_OR_NUMBER = r'("(?:[^"\\]++|\\.)*+")|(-?(?:Infinity|[0-9][0-9.eE+-]*+)|NaN)'
# Begins the JSON strings that stand for numbers, so that no text of a record is taken for one.
_NUMBER_MARK = "narrata-number "


def plain_number(number: Column) -> Column:
    """A JSON number as its digits and a power of ten, equal for equal values: 1.50, 15e-1 -> 15e-1.

    Exact for numbers of any length. Zero has no sign; Infinity and NaN stay as they are.
    """
    whole, fraction = (F.regexp_extract(number, r"^-?(\d+)(?:\.(\d+))?", i) for i in (1, 2))
    power = F.coalesce(F.regexp_extract(number, r"[eE]([+-]?\d+)$", 1).try_cast("decimal(38,0)"), F.lit(0))
    digits = F.regexp_replace(F.concat(whole, fraction), "^0+", "")
    short = F.regexp_replace(digits, "(?<!0)0+$", "")
    power = power - F.length(fraction) + F.length(digits) - F.length(short)
    sign = F.when(F.startswith(number, F.lit("-")), "-").otherwise("")
    return (F.when(F.regexp_like(number, F.lit("[IN]")), number).when(short == "", "0")
            .otherwise(F.concat(sign, short, F.lit("e"), power.cast("string"))))


def canonical_json(value: Column) -> Column:
    """A valid JSON text in one form for all spellings of the same value.

    Numbers become marked strings first, since a parser would round long ones. The VARIANT then settles
    spacing, escapes, key order and repeated keys (the last one wins).
    """
    # A NUL, which valid JSON cannot hold raw, ends each piece: every second piece is a number or empty.
    pieces = F.split(F.regexp_replace(value, _STRING_OR_NUMBER, "$1\u0000$2\u0000"), "\u0000")
    marked = F.transform(pieces, lambda piece, i: F.when((i % 2 == 0) | (piece == ""), piece).otherwise(
        F.concat(F.lit(f'"{_NUMBER_MARK}'), plain_number(piece), F.lit('"'))))
    text = F.array_join(marked, "")
    return F.coalesce(F.to_json(F.try_parse_json(text)), text)


def record_keys(lines: DataFrame) -> DataFrame:
    """(file_name, line_no, record): a digest for each non-blank line, the same for equal records.

    Valid lines are equal if their JSON values are; others if their stripped texts are.
    """
    lines.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    checked = V.parse(scan_lines(lines)).select("file_name", "line_no", "value", "valid")
    form = F.when(F.col("valid"), F.concat(F.lit("json "), canonical_json(F.col("value")))).otherwise(F.concat(F.lit("text "), "value"))
    return checked.select("file_name", "line_no", F.sha2(form, 256).alias("record"))


def differences(old: DataFrame, new: DataFrame) -> DataFrame:
    """Records that two line tables (file_name, line_no, line) hold in different numbers.

    Returns old_count and new_count, and the place of the first equal line in either table. Only digests
    are shuffled, after lines of the same task have been counted together.
    """
    sides = [record_keys(lines).select("*", F.lit(is_old).alias("is_old")) for lines, is_old in ((old, True), (new, False))]
    counts = sides[0].unionAll(sides[1]).groupBy("record").agg(
        F.min(F.struct("file_name", "line_no")).alias("first"),
        F.count_if("is_old").alias("old_count"), F.count_if(~F.col("is_old")).alias("new_count"))
    return counts.where("old_count <> new_count").select("first.file_name", "first.line_no", "old_count", "new_count")
