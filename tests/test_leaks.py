"""Leaks and labels of single records. All numbers are made up for the test."""

import json

from narrata.operators import validate as V
from narrata.sources.jsonl import scan_lines


def lines(spark, *texts):
    rows = [("a", n, json.dumps({"messages": [{"role": "assistant", "content": text}]}, ensure_ascii=False)) for n, text in enumerate(texts)]
    return scan_lines(spark.createDataFrame(rows, "file_name string, line_no long, line string"))


def test_only_lines_with_a_leak_are_returned(spark):
    found = V.leaks(lines(spark, "Score: 45.50", "Code 35.73 here\nScore: 45.50", "no. 12345678", "PLN-12345678", "٣٥.٧٣", "1234567890123456", "12345"),
                    r"(?m)^Score:[^\n]*")
    assert sorted(tuple(row)[1:] for row in found.collect()) == [
        (1, "35.73", False, None), (2, None, False, "12345678"), (4, "٣٥.٧٣", False, None), (5, None, True, "1234567890123456")]


def test_label_is_read_in_any_case_and_script(spark):
    found = V.labelled(lines(spark, "desil nasional: 7", "DESIL NASIONAL: ٣", "Desil: 4")).orderBy("line_no")
    assert [row.label for row in found.collect()] == [7, 3, None]
