"""Chat datasets take much less space on disk than their text."""

import os

import pytest

from narrata.plans import households as HH

JOBS = [
    HH.write_chat_jsonl,
    HH.convert_then_validate,
    HH.convert_then_sample,
    HH.table_to_chat,
]


@pytest.mark.parametrize("job", JOBS)
def test_dataset_is_stored_compressed(spark, tmp_path, monkeypatch, job):
    rows = spark.range(2000).withColumnRenamed("id", "row_id")
    monkeypatch.setattr(HH, "households", lambda *_: rows)
    monkeypatch.setattr(HH, "scratch_path", lambda _, name: f"{tmp_path}/{name}")
    job(spark, "")
    folder = next(path for path, _, names in os.walk(tmp_path) if "_SUCCESS" in names and path.endswith("dataset"))
    lines = [row.value for row in spark.read.text(folder).collect()]
    assert len(lines) == 2000
    assert sum(os.path.getsize(f"{folder}/{name}") for name in os.listdir(folder)) < sum(map(len, lines)) / 5
