"""Conflicting answers, recognisable families and prompts without answers, on literal rows."""

import json

import pytest

from narrata.plans import answers as A
from narrata.presets import household as H
from narrata.session import scratch_path

# Made-up families: row, card number, district, size, score, decile.
ROWS = [(1, "01", "Sukun", 3, 10.0, 2), (2, "01", " SUKUN", 3, 10.001, 2),       # the same family again, same texts
        (3, "02", "sukun", 3, 11.0, None), (4, None, "Sukun", 3, 10.0, 2), (5, None, "Sukun", 3, 10.0, 4),
        (6, "03", "Kuta", 3, None, 11), (7, "03", "Kuta", 4, None, 0), (8, "1", "Kuta", 4, None, 0), (9, "04", "Kuta", 5, 1.0, -1),
        (10, "04", "Kuta", 5, 2.0, None)]


@pytest.fixture(scope="module")
def survey(spark):
    return spark.createDataFrame(ROWS, f"row_id long, {H.CARD_COLUMN} string, kecamatan string, {H.SIZE_COLUMN} int, skor double, {H.DECILE_COLUMN} int")


def test_conflicting_answers(survey):
    columns = ("first_row_id", "records", "answers", "decile_min", "decile_max")
    assert sorted(map(tuple, A.conflicts(survey).select(*columns).collect())) == [(1, 5, 3, 2, 4), (9, 2, 2, None, None)]


def test_families_alike(survey):
    assert dict(map(tuple, A.families_alike(survey).collect())) == {1: 4, 2: 4, 3: 4, 4: 4, 5: 4, 6: 1, 7: 2, 8: 2, 9: 1, 10: 1}


def test_prompts_hold_no_answer(spark, survey):
    path = scratch_path(spark, "prompts")
    prompts = {row.row_id: (row.system_content, row.user_content) for row in A.write_prompts(survey, path).collect()}
    assert sorted(prompts) == [3, 6, 7, 8, 9, 10]
    lines = [json.loads(row.value) for row in spark.read.text(path).collect()]
    assert sorted(tuple(m["content"] for m in line["messages"]) for line in lines) == sorted(prompts.values())
    assert all([m["role"] for m in line["messages"]] == ["system", "user"] and list(line) == ["messages"] for line in lines)
    assert not any(H.DECILE_PREFIX in text or H.NOT_AVAILABLE in text for _, text in prompts.values())
