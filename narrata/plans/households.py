"""Jobs over the household survey table: cleaning, narration, chat packaging and conversion.

Every job here is a chain of projections over the household scan: no join, no shuffle except
an optional hash repartition that spreads a small single-split input over all cores. Each
function takes the session and the folder holding ``households.parquet``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from narrata.functions.text import strip_ws
from narrata.operators import clean as C
from narrata.operators import validate as V
from narrata.operators.chat import chat_messages, chat_record_json
from narrata.operators.narrate import text_or_default as text_or_default_col
from narrata.plans.chat_lines import sample_dataset, validate_dataset
from narrata.presets import household as H
from narrata.session import scratch_path, spread
from narrata.sources.jsonl import read_numbered_lines, scan_lines, write_ordered_text, write_text
from narrata.sources.tables import read_table

TABLE = "households"


def households(spark: SparkSession, base_dir: str) -> DataFrame:
    """The household table under ``base_dir``."""
    return read_table(spark, base_dir, TABLE)


def cleaned(df: DataFrame) -> DataFrame:
    """Drop region codes and address, pseudonymise, mask, redact, fill (household policy)."""
    return C.clean_table(df, H.POLICY)


def _clean(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleaned(households(spark, base_dir))


def _parts(spark: SparkSession, base_dir: str) -> DataFrame:
    return H.sentence_parts(_clean(spark, base_dir))


def _paragraphs(spark: SparkSession, base_dir: str) -> DataFrame:
    return H.paragraphs(H.sentence_parts(cleaned(spread(households(spark, base_dir), "row_id"))))


# --- cleaning -------------------------------------------------------------------------------

def fill_missing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every column with NULL/NaN replaced: text by the fill text, numbers by -1."""
    return C.fill_missing(households(spark, base_dir), H.TEXT_FILL, H.NUMERIC_FILL, keep=("row_id",))


def clean_with_report(df: DataFrame, report_path: str) -> DataFrame:
    """Profile missing values of the raw table, write the report, then return the cleaned table.

    The profile is taken before any column is dropped or filled; it is one aggregate with a
    number per column, so only that small table reaches the report writer.
    """
    write_ordered_text(C.missing_report(C.missing_profile(df)), "text", "line_no", report_path)
    return cleaned(df)


def clean_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The cleaned household table; the missing-value report of the raw table is written first."""
    return clean_with_report(households(spark, base_dir), scratch_path(spark, "missing-report"))


def drop_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """The household table without the region codes and the address."""
    return C.drop_columns(households(spark, base_dir), H.POLICY.drop)


def pii_hash(spark: SparkSession, base_dir: str) -> DataFrame:
    """The card-number pseudonym of every household row."""
    return households(spark, base_dir).select(
        "row_id", C.hash_pseudonym(F.col(H.CARD_COLUMN), "NKK-").alias("nkk_pseudonym"))


def pii_mask(spark: SparkSession, base_dir: str) -> DataFrame:
    """The masked electricity account of every household row."""
    return households(spark, base_dir).select(
        "row_id", C.mask_keep_last(F.col(H.ACCOUNT_COLUMN), "PLN-").alias("pln_masked"))


def pii_redact(spark: SparkSession, base_dir: str) -> DataFrame:
    """The redaction token that replaces every person name."""
    return households(spark, base_dir).select(
        "row_id", C.redact(H.POLICY.redact[H.NAME_COLUMN]).alias("name_redacted"))


def missing_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing values per raw column, before anything is dropped or filled."""
    return C.missing_profile(households(spark, base_dir))


def missing_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The missing-value profile as the fixed-format report lines, also written as a text file."""
    lines = C.missing_report(C.missing_profile(households(spark, base_dir)))
    path = scratch_path(spark, "missing-report")
    write_ordered_text(lines, "text", "line_no", path)
    return lines


def pseudonym_collisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pseudonyms shared by two or more distinct card numbers (the digest keeps only 32 bits).

    Distinct card numbers are found with a partial aggregate on (pseudonym, card) before the
    shuffle, so repeated submissions of one family cost no shuffle volume.
    """
    cards = (households(spark, base_dir).where(F.col(H.CARD_COLUMN).isNotNull())
             .select(C.hash_pseudonym(F.col(H.CARD_COLUMN), "NKK-").alias("nkk_pseudonym"),
                     F.col(H.CARD_COLUMN).alias("card")))
    return (cards.distinct().groupBy("nkk_pseudonym").agg(F.count(F.lit(1)).alias("n_cards"))
            .where(F.col("n_cards") >= 2))


# --- narration parts --------------------------------------------------------------------------

def decode_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The codebook label of each of the eleven coded housing columns."""
    return _clean(spark, base_dir).select(
        "row_id", *[H.label(n).alias(f"{n}_label") for n in H.CODEBOOKS])


def text_or_default(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stripped place names with a default phrase for blank ones."""
    return _clean(spark, base_dir).select(
        "row_id", *[text_or_default_col(F.col(n), H.PLACE_DEFAULTS[n]).alias(n) for n in H.PLACE_COLUMNS])


def title_case(spark: SparkSession, base_dir: str) -> DataFrame:
    """Place names as the narrative prints them: stripped, defaulted, title-cased."""
    return _clean(spark, base_dir).select("row_id", *[H.place(n).alias(n) for n in H.PLACE_COLUMNS])


def quantity_phrase(spark: SparkSession, base_dir: str) -> DataFrame:
    """Household size and floor area phrases."""
    return _parts(spark, base_dir).select("row_id", "size_phrase", "area_phrase")


def flag_list(spark: SparkSession, base_dir: str) -> DataFrame:
    """Subsidy, movable-asset and fixed-asset sentences."""
    return _parts(spark, base_dir).select("row_id", "subsidy_sentence", "movable_sentence",
                                          "fixed_sentence")


def count_list(spark: SparkSession, base_dir: str) -> DataFrame:
    """The livestock sentence."""
    return _parts(spark, base_dir).select("row_id", "livestock_sentence")


def conditional_sentence(spark: SparkSession, base_dir: str) -> DataFrame:
    """The lighting and cooking-fuel sentences, chosen by raw code."""
    return _parts(spark, base_dir).select("row_id", "lighting_sentence", "fuel_sentence")


def flag_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Owned movable and fixed assets per household."""
    return _parts(spark, base_dir).select("row_id", "movable_count", "fixed_count")


def threshold_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Size band and asset tier per household."""
    return _parts(spark, base_dir).select(
        "row_id", "size_band", H.asset_tier(F.col("movable_count"), F.col("fixed_count")).alias("asset_tier"))


def format_targets(spark: SparkSession, base_dir: str) -> DataFrame:
    """The score and decile texts of the assistant message."""
    return _parts(spark, base_dir).select("row_id", "score_text", "decile_text")


# --- paragraphs and messages ----------------------------------------------------------------

def narrate_demographics(spark: SparkSession, base_dir: str) -> DataFrame:
    """The demographics-and-location paragraph."""
    return _paragraphs(spark, base_dir).select("row_id", F.col("demographics").alias("text"))


def narrate_housing(spark: SparkSession, base_dir: str) -> DataFrame:
    """The housing paragraph."""
    return _paragraphs(spark, base_dir).select("row_id", F.col("housing").alias("text"))


def narrate_assets(spark: SparkSession, base_dir: str) -> DataFrame:
    """The assets-and-livestock paragraph."""
    return _paragraphs(spark, base_dir).select("row_id", F.col("assets").alias("text"))


def reasoning_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """The rule-based reasoning text."""
    return _paragraphs(spark, base_dir).select("row_id", F.col("reasoning").alias("text"))


def analysis_bullets(spark: SparkSession, base_dir: str) -> DataFrame:
    """The three paragraphs as the assistant's labelled analysis bullets."""
    return _paragraphs(spark, base_dir).select("row_id", H.analysis_bullets().alias("text"))


def user_prompt(spark: SparkSession, base_dir: str) -> DataFrame:
    """The user message."""
    return _paragraphs(spark, base_dir).select("row_id", H.user_prompt().alias("text"))


def assistant_response(spark: SparkSession, base_dir: str) -> DataFrame:
    """The assistant message."""
    return _paragraphs(spark, base_dir).select("row_id", H.assistant_response().alias("text"))


def with_absent_columns(df: DataFrame) -> DataFrame:
    """The table with every survey column that it lacks as NULL, so that texts use the defaults."""
    present = {name.lower() for name in df.columns}
    return df.select("*", *[F.lit(None).cast(f.dataType).alias(f.name)
                            for f in H.SURVEY_SCHEMA if f.name.lower() not in present])


def narrated(df: DataFrame) -> DataFrame:
    """(row_id, user_content, assistant_content) for a raw household table; any survey column may be absent."""
    return H.narrate(cleaned(with_absent_columns(spread(df, "row_id"))))


def narrate_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """User and assistant texts of every household row."""
    return narrated(households(spark, base_dir))


def chat_records(df: DataFrame, system_prompt: str = H.SYSTEM_PROMPT) -> DataFrame:
    """row_id, the three contents, messages and the JSON record of every household row."""
    system = strip_ws(F.lit(system_prompt))
    texts = narrated(df).select("row_id", system.alias("system_content"), "user_content",
                                "assistant_content")
    msgs = chat_messages(F.col("system_content"), F.col("user_content"), F.col("assistant_content"),
                         strip=False)
    return texts.select("*", msgs.alias("messages")).select(
        "*", chat_record_json(F.col("messages")).alias("record"))


def chat_pack(spark: SparkSession, base_dir: str) -> DataFrame:
    """The three-message chat record of every household row."""
    return chat_records(households(spark, base_dir)).select("row_id", "messages")


# --- the conversion job ----------------------------------------------------------------------

@dataclass
class Conversion:
    """Outcome of a conversion run: where things were written and the reconciled counts."""

    records: DataFrame
    dataset_path: str
    report_path: str
    input_rows: int
    written: int


def convert(df: DataFrame, dataset_path: str, report_path: str,
            system_prompt: str = H.SYSTEM_PROMPT) -> Conversion:
    """Write the chat dataset (JSON lines, replacing earlier output) and the missing-value report.

    The input is read once: the missing-value counts of the raw columns (taken before cleaning)
    and the input row count are observed on the raw rows, and the written line count on the
    output, all during the single write. The report is built from the observed counts, one
    number per column. A mismatch between input rows and written lines raises.
    """
    spark = df.sparkSession
    names = df.columns
    raw_obs, out_obs = Observation("raw_rows"), Observation("written")
    metrics = [F.count(F.lit(1)).alias("__rows")] + [
        F.count_if(C.is_missing(df, n)).alias(f"m{i}") for i, n in enumerate(names)]
    # Both observations sit in the final stage (after any spread), where Spark applies each
    # partition's metrics once even when tasks are retried after an executor loss.
    observed = spread(df, "row_id").observe(raw_obs, *metrics)
    records = chat_records(observed, system_prompt)
    write_text(records.observe(out_obs, F.count(F.lit(1)).alias("n")), "record", dataset_path)
    counts = raw_obs.get
    written = int(out_obs.get["n"])
    input_rows = int(counts["__rows"])
    profile_rows = [(n, i + 1, int(counts[f"m{i}"])) for i, n in enumerate(names) if counts[f"m{i}"]]
    profile = spark.createDataFrame(profile_rows, "column_name string, position int, n_missing bigint")
    write_ordered_text(C.missing_report(profile), "text", "line_no", report_path)
    if written != input_rows:
        raise RuntimeError(f"wrote {written} chat records for {input_rows} input rows")
    return Conversion(chat_records(df, system_prompt), dataset_path, report_path, input_rows, written)


def write_chat_dataset(records: DataFrame, path: str) -> int:
    """Write the ``record`` column as the chat dataset (replacing earlier output); return the lines written.

    The count is observed on the write itself, in its final stage.
    """
    obs = Observation(f"chat-lines-{path.rsplit('/', 1)[-1]}")
    write_text(records.observe(obs, F.count(F.lit(1)).alias("n")), "record", path)
    return int(obs.get["n"])


def write_chat_jsonl(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the chat dataset; returns (row_id, line) for the written records."""
    records = chat_records(households(spark, base_dir))
    written = write_chat_dataset(records, scratch_path(spark, "chat-dataset"))
    if written != households(spark, base_dir).count():
        raise RuntimeError(f"wrote {written} chat records for a different number of input rows")
    return records.select("row_id", F.col("record").alias("line"))


def table_to_chat(spark: SparkSession, base_dir: str) -> DataFrame:
    """Convert every household row into a chat record, writing the dataset and the report."""
    root = scratch_path(spark, "table-to-chat")
    result = convert(households(spark, base_dir), f"{root}/dataset", f"{root}/report")
    return result.records.select("row_id", "system_content", "user_content", "assistant_content",
                                 "record")


# --- audits of the converted records --------------------------------------------------------

def _record_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Converted records written to the shared folder and read back as a lines table.

    Reading the written records cuts the lineage, so the checks run on the records as stored
    and the optimizer does not have to carry the narrative expressions into the checks. The
    input decile rides through the same projection as an extra key, so checking it back needs
    no join. (A missing decile arrives as the fill value -1, which no extracted label equals.)
    """
    path = scratch_path(spark, "converted-records")
    raw = households(spark, base_dir).withColumn("input_decile", F.col(H.DECILE_COLUMN))
    texts = H.narrate(cleaned(spread(raw, "row_id")), keys=("row_id", "input_decile"))
    msgs = chat_messages(F.lit(H.SYSTEM_PROMPT), F.col("user_content"), F.col("assistant_content"))
    (texts.select("row_id", "input_decile", chat_record_json(msgs).alias("record"))
     .write.mode("overwrite").parquet(path))
    return spark.read.parquet(path).select(F.lit("households").alias("file_name"),
                                           F.col("row_id").alias("line_no"), F.col("record").alias("line"),
                                           "input_decile")


def leak_audit_ignoring_score(spark: SparkSession, base_dir: str) -> DataFrame:
    """Leak findings in converted records once the 'Skor Evaluasi:' lines are removed.

    The score line (two digits, a dot, two digits) always matches the region-code pattern;
    dropping it leaves the findings that point at real identifiers or place names.
    """
    lines = _record_lines(spark, base_dir)
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # The phrase comes first, as a fixed text is found faster than the start of a line.
    return V.leaks(scan_lines(lines), r"(?m)Skor Evaluasi:(?<=^Skor Evaluasi:)[^\n]*").select(
        F.col("line_no").alias("row_id"), "region_match", "id16", "long_digits_match")


def label_roundtrip_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Does reading the decile back from each converted record give the input decile?

    The records are written without surrounding white space, so the stored line is the value
    the validator parses; the input decile is carried in the same row.
    """
    lines = _record_lines(spark, base_dir)
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    p = V.parse(lines.select("file_name", "line_no", F.col("line").alias("value"), "input_decile"),
                carry=("input_decile",))
    j = p.select(F.col("input_decile").alias("decile"), V.extract_label().alias("label"))
    in_range = F.col("decile").between(1, 10)
    return j.agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(in_range).alias("in_range"),
        F.count_if(F.col("label") == F.col("decile")).alias("recovered"),
        F.count_if(in_range & ~F.coalesce(F.col("label") == F.col("decile"), F.lit(False))).alias("mismatched"),
        F.count_if(F.col("label").isNull()).alias("unlabelled"),
    ).select(*[F.col(c).cast("bigint") for c in ("records", "in_range", "recovered", "mismatched", "unlabelled")])


def convert_then_validate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Convert all households, then validate the JSON-lines dataset that was written."""
    root = scratch_path(spark, "convert-then-validate")
    result = convert(households(spark, base_dir), f"{root}/dataset", f"{root}/report")
    lines = read_numbered_lines(spark, result.dataset_path)
    return validate_dataset(lines, f"{root}/findings").summary


def convert_then_sample(spark: SparkSession, base_dir: str) -> DataFrame:
    """Convert all households, then draw the balanced decile sample from the written dataset.

    This is the documented end-to-end use: the sampler reads the converter's JSON lines back,
    extracts each record's decile from the assistant marker, and writes an equal quota per
    decile in a seeded shuffled order. Returns (position, label, line) of the written sample.
    """
    root = scratch_path(spark, "convert-then-sample")
    result = convert(households(spark, base_dir), f"{root}/dataset", f"{root}/report")
    sampled = sample_dataset(read_numbered_lines(spark, result.dataset_path), f"{root}/sample")
    return sampled.sample.select("position", "label", "line")
