"""Streaming jobs: results after several restarts equal the batch results."""

import tempfile

from pyspark.sql import functions as F

from narrata.plans import chat_lines as CL
from narrata.streaming import jobs as J


def _drain(q):
    q.awaitTermination()
    q.stop()


def _land_chunks(df, order, landing, run, chunks=3):
    parts = df.withColumn("_k", F.pmod(order, F.lit(chunks)))
    for k in range(chunks):
        parts.where(F.col("_k") == k).drop("_k").write.mode("append").parquet(landing)
        run()


def test_label_histogram_and_summary_streams(spark, odd):
    root = tempfile.mkdtemp(prefix="narrata-stream-test-")
    lines = spark.read.parquet(f"{odd}/chat_lines.parquet")

    def run():
        _drain(J.start_label_histogram(spark, f"{root}/in", f"{root}/hist", f"{root}/ck1"))
        _drain(J.start_validation_summary(spark, f"{root}/in", f"{root}/sum", f"{root}/ck2"))

    _land_chunks(lines, F.xxhash64("file_name", "line_no"), f"{root}/in", run)
    hist = {r.label: r.records for r in spark.read.parquet(f"{root}/hist").collect()}
    assert hist == {r.label: r.records for r in CL.label_histogram(spark, odd).collect()}
    streamed = J.summary_from_totals(spark.read.parquet(f"{root}/sum")).first().asDict()
    batch = CL.validate_chat_dataset(spark, odd).first().asDict()
    assert streamed == batch
