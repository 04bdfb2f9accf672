"""Jobs over chat JSON-lines datasets: validation, label extraction and balanced sampling.

The input is a table of physical lines (file_name, line_no, line). Each function takes the
session and the folder holding ``chat_lines.parquet``; the ``*_of`` variants take any such
DataFrame, for example one read from written JSONL files with ``read_numbered_lines``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from narrata.functions.text import is_blank, strip_ws
from narrata.operators import sample as S
from narrata.operators import validate as V
from narrata.presets.household import SCORE_PREFIX
from narrata.session import scratch_path, spread
from narrata.sources.jsonl import read_numbered_lines, scan_lines, write_ordered_text
from narrata.sources.tables import read_table

TABLE = "chat_lines"


def chat_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """The lines table, hash-spread over the cores when it arrives in too few splits.

    The spread hashes the full line key, so one very large file is still cut across tasks.
    """
    return spread(read_table(spark, base_dir, TABLE), "file_name", "line_no")


def analysed_of(lines: DataFrame, exempt_lines: Sequence[str] = ()) -> DataFrame:
    """Every per-line check of a lines table (file_name, line_no, line), non-blank lines only."""
    spark = lines.sparkSession
    # Repeated object keys are legal JSON; the parser must keep the last value, not fail.
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return V.analyse(scan_lines(lines), exempt_lines=exempt_lines)


def _analysed(spark: SparkSession, base_dir: str) -> DataFrame:
    return analysed_of(chat_lines(spark, base_dir))


# --- scanning and structural checks -----------------------------------------------------------

def jsonl_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Non-blank chat lines, stripped, with their original line numbers."""
    return scan_lines(chat_lines(spark, base_dir))


def check_json(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each non-blank line is exactly one JSON value."""
    return scan_lines(chat_lines(spark, base_dir)).select(
        "file_name", "line_no", V.valid_json(F.col("value")).alias("valid"))


def check_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """For valid JSON lines: the messages list length and the first structural code."""
    return (_analysed(spark, base_dir).where("valid")
            .select("file_name", "line_no", F.col("n_messages").cast("int"), F.col("messages_code").alias("code")))


def _per_message(a: DataFrame, code_prefix: str, require_object: bool) -> DataFrame:
    rows = []
    for i in range(V.CHECKED_MESSAGES):
        keep = F.col(f"present_{i}")
        if require_object:
            keep = keep & V.is_object(F.get(F.col("messages"), i))
        rows.append(F.struct(F.lit(i).alias("message_index"), F.col(f"{code_prefix}_{i}").alias("code"),
                             keep.alias("keep")))
    return (a.where(F.col("messages").isNotNull())
            .select("file_name", "line_no", F.inline(F.array(*rows)))
            .where("keep").drop("keep"))


def check_roles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per message 0-2 of each record with a messages list: non-object or wrong-role code."""
    return _per_message(_analysed(spark, base_dir), "role_code", require_object=False)


def check_content(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per object message 0-2: content that is not a string, or absent or blank."""
    return _per_message(_analysed(spark, base_dir), "content_code", require_object=True)


def _leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    return (_analysed(spark, base_dir).where(F.col("messages").isNotNull())
            .select("file_name", "line_no", *V.leak_columns(F.col("text"))))


def leak_region_code(spark: SparkSession, base_dir: str) -> DataFrame:
    """First region-code-like match in the message text of each record."""
    return _leaks(spark, base_dir).select("file_name", "line_no", F.col("region_match").alias("match"))


def leak_id16(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether the message text of each record holds a bare 16-digit number."""
    return _leaks(spark, base_dir).select("file_name", "line_no", F.col("id16").alias("found"))


def leak_long_digits(spark: SparkSession, base_dir: str) -> DataFrame:
    """First run of eight or more digits not directly after the masked-account prefix."""
    return _leaks(spark, base_dir).select("file_name", "line_no", F.col("long_digits_match").alias("match"))


def records_of(lines: DataFrame, exempt_lines: Sequence[str] = ()) -> DataFrame:
    """Ordered findings, their count and the token estimate per non-blank line."""
    return V.validate_records(analysed_of(lines, exempt_lines))


def validate_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ordered findings (code, message index, detail) and their count per non-blank line."""
    return records_of(chat_lines(spark, base_dir)).select("file_name", "line_no", "findings", "n_errors")


def token_estimate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token estimate per non-blank line: characters of the first user and assistant contents / 4."""
    return _analysed(spark, base_dir).select("file_name", "line_no", "tokens")


def token_stats(spark: SparkSession, base_dir: str, limit: int = V.TOKEN_LIMIT) -> DataFrame:
    """Mean, minimum and maximum token estimate and the records over the limit."""
    a = _analysed(spark, base_dir).select("tokens")
    agg = a.agg(F.count(F.lit(1)).alias("lines"), F.count("tokens").alias("estimated"),
                F.avg("tokens").alias("tokens_mean"), F.min("tokens").alias("tokens_min"),
                F.max("tokens").alias("tokens_max"), F.count_if(F.col("tokens") > limit).alias("over_limit"))
    return agg.select(
        F.col("estimated").cast("bigint"), "tokens_mean", F.col("tokens_min").cast("int"),
        F.col("tokens_max").cast("int"), F.col("over_limit").cast("bigint"),
        F.when(F.col("lines") > 0, F.col("over_limit") * 100.0 / F.col("lines")).alias("over_limit_pct"))


def approx_token_quantiles(spark: SparkSession, base_dir: str, accuracy: int = 10000) -> DataFrame:
    """Token percentiles from a mergeable sketch; rank error about N / accuracy."""
    qs = [0.5, 0.9, 0.99]
    a = _analysed(spark, base_dir).where(F.col("tokens").isNotNull())
    got = a.agg(F.percentile_approx("tokens", qs, accuracy).alias("v"))
    return got.select(F.inline(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"),
                                            F.col("v").alias("tokens")))).select(
        F.col("q").cast("double"), F.col("tokens").cast("int"))


def error_digest(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first twenty findings in file order, at most three per line."""
    return V.error_digest(records_of(chat_lines(spark, base_dir)))


def validation_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Record count, total findings and pass or fail."""
    return V.summary(records_of(chat_lines(spark, base_dir))).select("records", "errors", "passed")


def preview_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """A seeded preview of five of the first thousand lines, one row per message."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return V.preview(scan_lines(read_table(spark, base_dir, TABLE)))


SUMMARY_COLUMNS = ("records", "errors", "passed", "tokens_mean", "tokens_min", "tokens_max",
                   "over_limit", "over_limit_pct")


@dataclass
class Validation:
    """Outcome of validating a dataset: the summary row, the digest and where findings went."""

    summary: DataFrame
    digest: DataFrame
    findings_path: str
    passed: bool


def validate_dataset(lines: DataFrame, findings_path: str, token_limit: int = V.TOKEN_LIMIT,
                     exempt_lines: Sequence[str] = ()) -> Validation:
    """Validate a dataset of physical lines; write per-line findings and the digest as Parquet.

    A score such as 45.50 looks like a region code. Phrases in ``exempt_lines`` keep message lines that
    begin with them, such as the score line, out of the leak checks.

    The summary and the digest are computed from the written findings, so the JSON is parsed
    once and the lineage is cut at a table in the shared folder. ``passed`` is false when any
    finding exists; callers turn it into their exit status.
    """
    spark = lines.sparkSession
    records_of(lines, exempt_lines).write.mode("overwrite").parquet(findings_path)
    written = spark.read.parquet(findings_path)
    summary = V.summary(written, token_limit).select(*SUMMARY_COLUMNS)
    # The digest (at most 20 rows) is written beside the findings.
    V.error_digest(written).write.mode("overwrite").parquet(findings_path + "-digest")
    digest = spark.read.parquet(findings_path + "-digest")
    passed = bool(summary.select("passed").first()[0])
    return Validation(summary, digest, findings_path, passed)


def validate_chat_dataset(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validate all chat lines; per-line findings are written, the summary row is returned."""
    result = validate_dataset(chat_lines(spark, base_dir), scratch_path(spark, "findings"))
    return result.summary


def validate_files(lines: DataFrame, findings_path: str, token_limit: int = V.TOKEN_LIMIT,
                   exempt_lines: Sequence[str] = ()) -> DataFrame:
    """Validate each file of a lines table by itself; the findings per line are written as Parquet.

    Returns file_name, records, structure_errors, leak_errors, passed, tokens_mean, tokens_max and
    over_limit. A file of blank lines has no records and passes. ``exempt_lines`` as in ``validate_dataset``.
    """
    records_of(lines, exempt_lines).write.mode("overwrite").parquet(findings_path)
    verdicts = V.summary_by_file(lines.sparkSession.read.parquet(findings_path), token_limit)
    counted = {name: F.coalesce(name, F.lit(0)) for name in ("records", "structure_errors", "leak_errors", "over_limit")}
    return (lines.select("file_name").distinct().join(verdicts, "file_name", "left")
            .withColumns(counted | {"passed": F.coalesce("passed", F.lit(True))}))


def validate_each_file(spark: SparkSession, base_dir: str) -> DataFrame:
    """One verdict for each chat file, its score lines exempt from the leak checks."""
    return validate_files(chat_lines(spark, base_dir), scratch_path(spark, "findings"), exempt_lines=[SCORE_PREFIX.rstrip()])


# --- labels and balanced sampling -------------------------------------------------------------

def labelled_of(lines: DataFrame) -> DataFrame:
    """(file_name, line_no, label, line) of non-blank lines, label NULL when absent or invalid."""
    lines.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return V.labelled(scan_lines(lines)).select("file_name", "line_no", "label", F.col("value").alias("line"))


def extract_label(spark: SparkSession, base_dir: str) -> DataFrame:
    """The national decile read back from each record's assistant marker."""
    return labelled_of(chat_lines(spark, base_dir)).select("file_name", "line_no", "label")


def kept_of(lines: DataFrame) -> DataFrame:
    """Lines whose extracted decile is 1-10, with file, line number and label."""
    return labelled_of(lines).where(F.col("label").between(1, S.STRATA))


def stored_labels(lines: DataFrame, path: str) -> DataFrame:
    """The kept lines' keys and labels, written as a small table, so that the JSON is parsed once."""
    kept_of(lines).select("file_name", "line_no", "label").write.mode("overwrite").parquet(path)
    return lines.sparkSession.read.parquet(path)


def tally(lines: DataFrame) -> DataFrame:
    """One row: lines read, blank ones, lines without a usable decile, and lines kept."""
    lines.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    scanned = lines.select("file_name", "line_no", strip_ws(F.col("line")).alias("value"), is_blank(F.col("line")).alias("blank"))
    kept = F.coalesce(F.col("label").between(1, S.STRATA), F.lit(False))
    return V.labelled(scanned, carry=("blank",)).agg(
        F.count("*").alias("lines"), F.count_if("blank").alias("blank"), F.count_if(~F.col("blank") & ~kept).alias("skipped"),
        F.count_if(kept).alias("kept"))


def filter_labelled(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tallies of lines read, blank, skipped and kept by the decile filter."""
    return tally(chat_lines(spark, base_dir))


def label_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Kept lines per decile."""
    return S.label_counts(kept_of(chat_lines(spark, base_dir))).select(
        F.col("label").cast("int"), F.col("records").cast("bigint"))


def stratum_shortfall(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deciles whose available lines fall below the per-decile quota, absent ones included."""
    counts = S.label_counts(kept_of(chat_lines(spark, base_dir)))
    return S.shortfall(counts, S.quota())


def balanced_sample(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exactly min(quota, available) lines per decile, uniform and repeatable."""
    kept = kept_of(chat_lines(spark, base_dir)).select("file_name", "line_no", "label")
    return S.balanced_sample(kept, S.quota())


def shuffle_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """The balanced sample with a seeded shuffled position."""
    return S.shuffled_positions(balanced_sample(spark, base_dir))


def approx_balanced_sample(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each kept line chosen independently with its decile's rate min(1, quota / available)."""
    kept = stored_labels(chat_lines(spark, base_dir), scratch_path(spark, "labels"))
    return S.bernoulli_sample(kept, S.quota())


@dataclass
class Sampling:
    """Outcome of a sampling run."""

    sample: DataFrame        # file_name, line_no, label, line, position
    dataset_path: str
    shortfall: DataFrame     # label, available, sampled, quota of every label below its quota
    check: DataFrame         # balance summary of the re-read output


def sample_dataset(lines: DataFrame, dataset_path: str, total: int = S.TOTAL, strata: int = S.STRATA,
                   seed: int = S.SEED) -> Sampling:
    """Draw the balanced sample, write it as JSON lines in position order, then re-read and check.

    The labels are read from the JSON once and kept as a small table of keys. The draw works on those
    alone, and only the chosen lines are then fetched with their text. The sample holds at most
    ``total`` rows, so it is written as one ordered file. The labels below their quota are listed in a
    table beside it.
    """
    spark = lines.sparkSession
    q = total // strata
    kept = stored_labels(lines, dataset_path + "-labels")
    drawn_path = dataset_path + "-drawn"
    S.shuffled_positions(S.balanced_sample(kept, q, seed), seed).write.mode("overwrite").parquet(drawn_path)
    table_path = dataset_path + "-table"
    (lines.select("file_name", "line_no", "line").join(spark.read.parquet(drawn_path), ["file_name", "line_no"])
     .select("file_name", "line_no", "label", "line", "position").dropDuplicates(["position"]).write.mode("overwrite").parquet(table_path))
    sample = spark.read.parquet(table_path)
    write_ordered_text(sample, "line", "position", dataset_path)
    reread = labelled_of(read_numbered_lines(spark, dataset_path))
    check = S.balance_summary(reread)
    drawn = S.label_counts(sample).withColumnRenamed("records", "sampled")
    short_path = dataset_path + "-shortfall"
    (S.shortfall(S.label_counts(kept), q, strata).join(drawn, "label", "left")
     .select("label", "available", F.coalesce("sampled", F.lit(0)).cast("bigint").alias("sampled"), "quota")
     .write.mode("overwrite").parquet(short_path))
    short = spark.read.parquet(short_path)
    return Sampling(sample, dataset_path, short, check)


def balanced_decile_sample(spark: SparkSession, base_dir: str) -> DataFrame:
    """Draw, write (in position order) and check the balanced sample; returns the sample."""
    result = sample_dataset(chat_lines(spark, base_dir), scratch_path(spark, "balanced-sample"))
    result.check.collect()
    return result.sample


def sample_shortfall_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Draw and write the balanced sample; returns the written list of deciles below their quota."""
    return sample_dataset(chat_lines(spark, base_dir), scratch_path(spark, "balanced-sample")).shortfall


def balance_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Draw and write the balanced sample, re-read it and check the per-decile counts."""
    result = sample_dataset(chat_lines(spark, base_dir), scratch_path(spark, "balanced-sample"))
    return result.check


def first_per_label(spark: SparkSession, base_dir: str) -> DataFrame:
    """The assistant text of the first record of each label in the written sample's order."""
    result = sample_dataset(chat_lines(spark, base_dir), scratch_path(spark, "balanced-sample"))
    reread = read_numbered_lines(spark, result.dataset_path)
    a = analysed_of(reread)
    asst = F.get(F.filter(F.col("messages"), lambda m: V.is_object(m) & F.coalesce(
        F.try_variant_get(V.field(m, "role"), "$", "string") == "assistant", F.lit(False))), 0)
    firsts = (a.where(F.col("label").isNotNull() & (F.col("label") != 0))
              .groupBy("label").agg(F.min_by(F.struct(F.col("line_no").cast("int").alias("position"),
                                                      V.string_field(asst, "content").alias("assistant_text")),
                                             F.col("line_no")).alias("f")))
    return firsts.select("label", "f.position", "f.assistant_text")


# DuckDB SQL: non-blank lines, stripped (the white-space class is that of the strip rule).
JSONL_SCAN_SQL = (
    "SELECT file_name, line_no, regexp_replace(line, "
    r"'^[\s\p{Zs}\x{1c}-\x{1f}\x{85}\x{2028}\x{2029}]+|[\s\p{Zs}\x{1c}-\x{1f}\x{85}\x{2028}\x{2029}]+$', '', 'g') "
    "AS value FROM chat_lines "
    r"WHERE NOT regexp_full_match(line, '[\s\p{Zs}\x{1c}-\x{1f}\x{85}\x{2028}\x{2029}]*')")
