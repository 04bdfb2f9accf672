"""Structured Streaming versions of the dataset jobs.

Sources are folders that new Parquet files land in (one file per delivery batch). Every job
keeps its progress and state in a checkpoint folder, so a stopped job resumes where it left
off: nothing is lost and nothing is counted twice.

* Running aggregates (label histogram, validation summary) use complete output mode; each
  micro-batch overwrites the result table, so replaying a batch after a failure is harmless.
* The CSV converter keeps the files that it has seen as keyed streaming state, so a batch takes
  as long after a year as on the first day. It writes each micro-batch into its own batch folder,
  replacing that folder on replay, and skips files that are delivered again. Its records carry the
  smallest export_id of the file's deliveries, in whatever order they arrive, and the file is read
  in the encoding that this delivery declares.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from narrata.operators import validate as V
from narrata.operators.chat import chat_messages, chat_record_json
from narrata.plans import chat_lines as CL
from narrata.plans import exports as EX
from narrata.presets import household as H
from narrata.sources import csv_exports as X
from narrata.sources.jsonl import write_text

LINES_SCHEMA = "file_name STRING, line_no BIGINT, line STRING"
EXPORTS_SCHEMA = ("export_id BIGINT, file_name STRING, encoding STRING, exported_at TIMESTAMP, "
                  "received_at TIMESTAMP, body BINARY")
# A delivered file: the smallest export_id seen so far, and the one its records were written under.
SEEN_SCHEMA = "file_name STRING, digest STRING, export_id BIGINT, converted_as BIGINT"


def read_landing(spark: SparkSession, folder: str, schema: str, max_files: int | None = None) -> DataFrame:
    """A file stream over a folder that Parquet files land in."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def _overwrite_to(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)
    return write


def _start(df: DataFrame, name: str, sink, checkpoint: str, mode: str, once: bool) -> StreamingQuery:
    w = (df.writeStream.queryName(name).outputMode(mode).foreachBatch(sink)
         .option("checkpointLocation", checkpoint))
    w = w.trigger(availableNow=True) if once else w.trigger(processingTime="10 seconds")
    return w.start()


def label_histogram_stream(lines: DataFrame) -> DataFrame:
    """Running (label, records) over a stream of chat lines."""
    kept = CL.kept_of(lines)
    return kept.groupBy("label").agg(F.count(F.lit(1)).cast("bigint").alias("records"))


def start_label_histogram(spark: SparkSession, landing: str, result_path: str, checkpoint: str,
                          once: bool = True) -> StreamingQuery:
    """Start the running label histogram; results overwrite ``result_path``."""
    lines = read_landing(spark, landing, LINES_SCHEMA)
    return _start(label_histogram_stream(lines), "label_histogram", _overwrite_to(result_path),
                  checkpoint, "complete", once)


def validation_summary_stream(lines: DataFrame, token_limit: int = V.TOKEN_LIMIT) -> DataFrame:
    """Running validation totals over a stream of chat lines (one row)."""
    recs = CL.records_of(lines)
    return recs.agg(
        F.count(F.lit(1)).alias("records"), F.coalesce(F.sum("n_errors"), F.lit(0)).alias("errors"),
        F.sum("tokens").alias("tokens_sum"), F.count("tokens").alias("estimated"),
        F.min("tokens").alias("tokens_min"), F.max("tokens").alias("tokens_max"),
        F.count_if(F.col("tokens") > token_limit).alias("over_limit"))


def summary_from_totals(totals: DataFrame) -> DataFrame:
    """The validation summary row from the running totals."""
    return totals.select(
        F.col("records").cast("bigint"), F.col("errors").cast("bigint"), (F.col("errors") == 0).alias("passed"),
        (F.col("tokens_sum") / F.col("estimated")).alias("tokens_mean"),
        F.col("tokens_min").cast("int"), F.col("tokens_max").cast("int"),
        F.col("over_limit").cast("bigint"),
        F.when(F.col("records") > 0, F.col("over_limit") * 100.0 / F.col("records")).alias("over_limit_pct"))


def start_validation_summary(spark: SparkSession, landing: str, result_path: str, checkpoint: str,
                             once: bool = True) -> StreamingQuery:
    """Start the running validation totals; results overwrite ``result_path``."""
    lines = read_landing(spark, landing, LINES_SCHEMA)
    return _start(validation_summary_stream(lines), "validation_summary", _overwrite_to(result_path),
                  checkpoint, "complete", once)


def news_of_file(key: tuple[str, str], batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """What the deliveries of one file, the same name and body, add to what is known of it.

    A new file is passed on with its body. A delivery with a smaller export_id than all before only
    renames the file's records, unless it declares another encoding: then the file is converted again.
    """
    export_id, encoding, body = min(((row.export_id, (row.encoding or "").lower() or X.DEFAULT_ENCODING, row.body)
                                     for batch in batches for row in batch.itertuples()), key=lambda row: row[0])
    known_id, known_encoding, converted_as = state.get if state.exists else (None, None, None)
    if known_id is not None and known_id <= export_id:
        return
    convert = encoding != known_encoding
    converted_as = export_id if convert else converted_as
    state.update((export_id, encoding, converted_as))
    yield pd.DataFrame({"file_name": [key[0]], "digest": [key[1]], "export_id": [export_id], "converted_as": [converted_as],
                        "encoding": [encoding], "body": [body if convert else None]})


def _exports_batch(output: str, system_prompt: str = H.SYSTEM_PROMPT):
    """foreachBatch body: note the files of one micro-batch, and convert those that come with a body."""
    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        news = batch.persist()
        news.select("file_name", "digest", "export_id", "converted_as").write.mode("overwrite").parquet(f"{output}/files/batch_id={batch_id}")
        fresh = news.where("body IS NOT NULL").select(F.col("converted_as").alias("export_id"), "file_name", "encoding", "body")
        parsed = EX.parse_deliveries(fresh).cache()
        (parsed.where(F.col("reason").isNotNull()).select(*EX.KEYS, "reason")
         .write.mode("overwrite").parquet(f"{output}/quarantine/batch_id={batch_id}"))
        texts = EX.narrate_typed(EX.typed_households(parsed.where(F.col("reason").isNull())))
        texts.write.mode("overwrite").parquet(f"{output}/records/batch_id={batch_id}")
        # The same records appended to the chat dataset as JSON lines, one folder per batch, so
        # a replayed batch replaces its own lines instead of adding them twice.
        written = spark.read.parquet(f"{output}/records/batch_id={batch_id}")
        msgs = chat_messages(F.lit(system_prompt), F.col("user_content"), F.col("assistant_content"))
        write_text(written.select(chat_record_json(msgs).alias("record")), "record",
                   f"{output}/dataset/batch_id={batch_id}")
        parsed.unpersist()
        news.unpersist()
    return run


def start_exports_to_chat(spark: SparkSession, landing: str, output: str, checkpoint: str,
                          once: bool = True, max_files: int | None = None) -> StreamingQuery:
    """Convert deliveries as they land.

    Chat records accumulate as JSON lines under ``output``/dataset (and as texts under
    ``output``/records); quarantined records under ``output``/quarantine. Lines once written stay: where
    a file had to be converted again in another encoding, the dataset holds both readings, and
    ``converted_records`` returns the last.
    """
    keyed = read_landing(spark, landing, EXPORTS_SCHEMA, max_files).select(
        "file_name", F.sha2("body", 256).alias("digest"), "export_id", "encoding", "body")
    news = keyed.groupBy("file_name", "digest").applyInPandasWithState(
        news_of_file, f"{SEEN_SCHEMA}, encoding STRING, body BINARY", "export_id BIGINT, encoding STRING, converted_as BIGINT",
        "append", GroupStateTimeout.NoTimeout)
    return _start(news, "exports_to_chat", _exports_batch(output), checkpoint, "append", once)


def _under_first_ids(spark: SparkSession, output: str, rows: DataFrame) -> DataFrame:
    """The rows of each file's last conversion, under the smallest export_id of its deliveries."""
    ids = (spark.read.schema(SEEN_SCHEMA).parquet(f"{output}/files").groupBy("file_name", "digest")
           .agg(F.min("export_id").alias("first_id"), F.min_by("converted_as", "export_id").alias("export_id")))
    others = [name for name in rows.columns if name != "export_id"]
    return rows.join(ids, "export_id").select(F.col("first_id").alias("export_id"), *others)


def converted_records(spark: SparkSession, output: str) -> DataFrame:
    """All chat texts written so far by the streaming converter."""
    texts = spark.read.parquet(f"{output}/records").select(*EX.KEYS, "user_content", "assistant_content")
    return _under_first_ids(spark, output, texts)


def quarantined_records(spark: SparkSession, output: str) -> DataFrame:
    """All records that the streaming converter could not convert so far, each with its reason."""
    return _under_first_ids(spark, output, spark.read.parquet(f"{output}/quarantine").select(*EX.KEYS, "reason"))
