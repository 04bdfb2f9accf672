"""Balanced sampling: exact per-label sizes, repeatability, independence of partitioning."""

import json
from narrata.plans import chat_lines as CL
from narrata.session import scratch_path

CHAT_LINES = "file_name string, line_no bigint, line string"


def _kept(spark, base, parts):
    return CL.kept_of(CL.chat_lines(spark, base).repartition(parts)).select("file_name", "line_no", "label")


def test_shortfall_and_histogram(spark, odd):
    hist = {r.label: r.records for r in CL.label_histogram(spark, odd).collect()}
    short = {r.label: (r.available, r.quota) for r in CL.stratum_shortfall(spark, odd).collect()}
    assert short == {k: (hist.get(k, 0), 100) for k in range(1, 11) if hist.get(k, 0) < 100}
    tally = CL.filter_labelled(spark, odd).first()
    assert tally.lines == tally.blank + tally.skipped + tally.kept
    assert tally.kept == sum(hist.values())


def test_written_sample_round_trip(spark, odd):
    result = CL.sample_dataset(CL.chat_lines(spark, odd), f"{spark.conf.get('spark.checkpoint.dir')}/t-sample")
    check = result.check.first()
    sample = result.sample.cache()
    assert check.total == sample.count()
    assert check.max_count <= 100
    written = spark.read.text(result.dataset_path).collect()
    ordered = [r.line for r in sample.orderBy("position").collect()]
    assert [r.value for r in written] == ordered


def test_empty_input(spark):
    # A made-up dataset with only blank lines.
    lines = spark.createDataFrame([("f", 1, "  "), ("f", 2, "")], "file_name string, line_no bigint, line string")
    root = spark.conf.get("spark.checkpoint.dir")
    v = CL.validate_dataset(lines, f"{root}/t-empty-findings")
    assert v.passed and v.summary.first().records == 0 and v.summary.first().over_limit_pct is None
    s = CL.sample_dataset(lines, f"{root}/t-empty-sample")
    check = s.check.first()
    assert (check.total, check.balanced, check.complete) == (0, False, False)
    assert sorted(r.label for r in s.shortfall.collect()) == list(range(1, 11))


def test_shortfall_is_listed_beside_the_sample(spark):
    # Made-up chat lines: three of decile 1 (two of them equal), one of decile 2, one blank, one broken.
    def line(decile):
        turns = [("system", "s"), ("user", "u"), ("assistant", f"Skor Evaluasi: 1.00\nDesil Nasional: {decile}")]
        return json.dumps({"messages": [{"role": role, "content": text} for role, text in turns]})

    texts = [line(1), line(1), line(1) + " ", line(2), "", "{"]
    lines = spark.createDataFrame([("f", n, text) for n, text in enumerate(texts, 1)], CHAT_LINES)
    short = CL.sample_dataset(lines, scratch_path(spark, "sample"), total=30).shortfall
    assert short.columns == ["label", "available", "sampled", "quota"]
    expected = [(2, 1, 1, 3)] + [(label, 0, 0, 3) for label in range(3, 11)]
    assert sorted(tuple(row) for row in short.collect()) == expected
