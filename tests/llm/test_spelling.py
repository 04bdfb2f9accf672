"""Spelling variants against a plain search over all pairs of words."""

import random
import re
from collections import Counter

import pytest

from narrata.llm import spelling

SCHEMA = "doc_id long, text string, word string, n string"


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def plain_variants(texts: list[str | None]) -> set[tuple]:
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    found = Counter(run.translate(lower) for text in texts for run in re.findall("[A-Za-zÀ-ÿ]+", text or "") if len(run) >= 5)
    counts = {word: n for word, n in found.items() if n >= 3}
    near = {word: [other for other in counts if one_edit(word, other)] for word in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda other: (-counts[other], other), default=None)
        form[word] = best if best and counts[best] >= 2 * counts[word] else None

    def root(word: str) -> str:
        return root(form[word]) if form[word] else word

    return {(word, form[word], root(word), n, len(near[word]), counts.get(form[word])) for word, n in counts.items()}


def made_up_texts() -> list[str | None]:
    """Made-up words of few letters, so that many are near each other, with accents and typing errors."""
    pick = random.Random(3)
    words = ["".join(pick.choices("abcÉß", k=pick.randint(5, 9))) for _ in range(300)]
    words += [word[:i] + "x" + word[i + 1:] for word in words for i in [pick.randrange(len(word))]]
    texts = [" ".join(pick.choices(words, k=60)) for _ in range(80)]
    return [*texts, None, "", "Hello hello HELLO hallo-hallo hallo'hallo helloo", "tiny", "longword " * 20_000, "é" * 50_000]


def rows(found) -> set[tuple]:
    return {tuple(row) for row in found.select("word", "form", "root", "n", "n_near", "form_n").collect()}


def test_variants_equal_a_plain_search(spark, monkeypatch):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i % 7 or None, text, "clash", "clash") for i, text in enumerate(texts)], SCHEMA)
    expected = plain_variants(texts)
    assert len(expected) > 300 and any(form for _, form, *_ in expected)
    assert rows(spelling.spelling_variants(docs)) == expected
    # Small shards, so that words visit other shards and other blocks of one shard.
    monkeypatch.setattr(spelling, "SHARD_WORDS", 16)
    assert rows(spelling.spelling_variants(docs)) == expected


def test_repeated_rows_count_each_time_and_empty_tables_give_nothing(spark):
    docs = spark.createDataFrame([(1, "colour", "", "")] * 3 + [(2, "color", "", "")] * 7, SCHEMA)
    assert rows(spelling.spelling_variants(docs)) == {("colour", "color", "color", 3, 1, 7), ("color", None, "color", 7, 1, None)}
    assert spelling.spelling_variants(docs.limit(0)).count() == 0


@pytest.mark.parametrize("a, b, near", [("abcde", "abcdf", True), ("abcde", "abced", False), ("abcde", "abcdee", True),
                                        ("abcde", "xabcde", True), ("abcde", "axbcyd", False), ("abcde", "abcde", False)])
def test_one_edit(a, b, near):
    assert bool(spelling.one_edit(spelling.letters([a]), spelling.letters([b]))[0]) is near
