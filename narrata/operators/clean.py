"""Profiling, projection and anonymisation of a coded table.

Everything here is a projection or a single global aggregate: no operator shuffles rows, and
the missing-value profile needs one pass with partial aggregation (a few bytes per task).
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

TEXT_TYPES = (T.StringType,)
FLOAT_TYPES = (T.DoubleType, T.FloatType)


def is_missing(df: DataFrame, name: str) -> Column:
    """NULL, or NaN for floating-point columns."""
    c = F.col(name)
    if isinstance(df.schema[name].dataType, FLOAT_TYPES):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def missing_profile(df: DataFrame) -> DataFrame:
    """Missing values per column: (column_name, position, n_missing), only columns with some.

    One aggregate computes every count in the same pass; ``stack`` turns the single wide row
    into one row per column. ``position`` is the 1-based place of the column in the schema.
    """
    names = df.columns
    counts = df.agg(*[F.count_if(is_missing(df, n)).alias(f"c{i}") for i, n in enumerate(names)])
    pairs = ", ".join(f"'{n}', {i + 1}, c{i}" for i, n in enumerate(names))
    long = counts.selectExpr(f"stack({len(names)}, {pairs}) AS (column_name, position, n_missing)")
    return (long.where(F.col("n_missing") > 0)
            .select("column_name", F.col("position").cast("int"), F.col("n_missing").cast("bigint")))


REPORT_TITLE = "=== LAPORAN MISSING VALUES (PER KOLOM) ==="
REPORT_EMPTY = "Tidak ada missing values yang ditemukan."


def missing_report(profile: DataFrame, title: str = REPORT_TITLE, empty_text: str = REPORT_EMPTY,
                   name_width: int = 45, count_width: int = 8, unit: str = "baris") -> DataFrame:
    """Render a profile as report lines (line_no, text).

    Line 1 is the title, line 2 is empty, then one line per column by descending count (ties
    by schema position), or the fixed empty message. The profile has one row per column of the
    input schema, so the window that numbers the lines sorts a bounded, tiny table.
    """
    spark = profile.sparkSession
    order = Window.orderBy(F.col("n_missing").desc(), F.col("position"))
    body = profile.select(
        (F.row_number().over(order) + 2).cast("int").alias("line_no"),
        F.format_string(f"  %-{name_width}s: %{count_width}d {unit}",
                        F.col("column_name"), F.col("n_missing")).alias("text"))
    head = spark.createDataFrame([(1, title), (2, "")], "line_no int, text string")
    empty = (spark.createDataFrame([(3, empty_text)], "line_no int, text string")
             .join(profile.limit(1).select(F.lit(1).alias("any")), how="left_anti"))
    return head.unionByName(body).unionByName(empty)


def drop_columns(df: DataFrame, names) -> DataFrame:
    """Drop the listed columns; names that are absent are ignored."""
    present = [n for n in names if n in df.columns]
    return df.drop(*present)


def hash_pseudonym(c: Column, prefix: str, length: int = 8, salt: str = "",
                   unknown: str = "UNKNOWN") -> Column:
    """prefix + first ``length`` upper-case hex digits of SHA-256(salt + value); NULL -> prefix+unknown.

    The value's UTF-8 bytes are hashed exactly as stored. With 8 hex digits (32 bits) different
    values can collide; this is pseudonymisation, not encryption.
    """
    text = F.concat(F.lit(salt), c) if salt else c
    digest = F.upper(F.substring(F.sha2(text, 256), 1, length))
    return F.concat(F.lit(prefix), F.coalesce(digest, F.lit(unknown)))


def mask_keep_last(c: Column, prefix: str, keep: int = 4, min_mask: int = 4, mask_char: str = "X",
                   unknown: str = "UNKNOWN") -> Column:
    """prefix + max(len - keep, min_mask) mask characters + the last ``keep`` characters."""
    n_mask = F.greatest(F.char_length(c) - keep, F.lit(min_mask))
    masked = F.concat(F.repeat(F.lit(mask_char), n_mask), F.right(c, F.lit(keep)))
    return F.concat(F.lit(prefix), F.coalesce(masked, F.lit(unknown)))


def redact(token: str) -> Column:
    """Every value, NULL included, becomes the same token."""
    return F.lit(token)


def fill_value(df: DataFrame, name: str, text_fill: str, numeric_fill: int) -> Column:
    """The column with NULL (and NaN for floats) replaced by the sentinel for its type."""
    dtype = df.schema[name].dataType
    c = F.col(name)
    if isinstance(dtype, TEXT_TYPES):
        return F.coalesce(c, F.lit(text_fill))
    if isinstance(dtype, FLOAT_TYPES):
        return F.when(c.isNull() | F.isnan(c), F.lit(float(numeric_fill)).cast(dtype)).otherwise(c)
    if isinstance(dtype, T.NumericType):
        return F.coalesce(c, F.lit(numeric_fill).cast(dtype))
    return c


def fill_missing(df: DataFrame, text_fill: str, numeric_fill: int, keep=()) -> DataFrame:
    """Replace missing values with sentinels: ``text_fill`` for text, ``numeric_fill`` for numbers."""
    return df.select(*[F.col(n) if n in keep else fill_value(df, n, text_fill, numeric_fill).alias(n)
                       for n in df.columns])


@dataclass(frozen=True)
class ColumnPolicy:
    """Which columns to drop, pseudonymise, mask and redact, and the fill sentinels."""

    drop: tuple = ()
    hash: dict = field(default_factory=dict)      # column -> prefix
    mask: dict = field(default_factory=dict)      # column -> prefix
    redact: dict = field(default_factory=dict)    # column -> token
    text_fill: str = "Tidak Diketahui"
    numeric_fill: int = -1
    hash_length: int = 8
    hash_salt: str = ""
    mask_keep: int = 4
    mask_min: int = 4


def clean_table(df: DataFrame, policy: ColumnPolicy) -> DataFrame:
    """Drop, anonymise, then fill, as one projection.

    Anonymised columns are computed from the raw values, so a missing identifier gives the
    UNKNOWN form rather than the fill text. Every other column is filled by type.
    """
    out = []
    for name in df.columns:
        if name in policy.drop:
            continue
        raw = F.col(name)
        if name in policy.hash:
            out.append(hash_pseudonym(raw.cast("string"), policy.hash[name], policy.hash_length,
                                      policy.hash_salt).alias(name))
        elif name in policy.mask:
            out.append(mask_keep_last(raw.cast("string"), policy.mask[name], policy.mask_keep,
                                      policy.mask_min).alias(name))
        elif name in policy.redact:
            out.append(redact(policy.redact[name]).alias(name))
        else:
            out.append(fill_value(df, name, policy.text_fill, policy.numeric_fill).alias(name))
    return df.select(*out)
