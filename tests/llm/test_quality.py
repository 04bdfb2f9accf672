"""The line field against enumeration of all labellings, and on texts of any length."""

import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from narrata.llm import lines, quality
from narrata.llm.texts import LEARNT_CHARACTERS, labelled_sample

# Made-up texts: short lines, empty ones, repeated words, and white space only.
TEXTS = [b"One line.\nAND ANOTHER!!\n\n12 12 12 12 12\nab ab ab ab", b"", b"\n\n\n", b"a\nb\nc\nd\ne\nf\ng", b"word word word word word", b" "]


@pytest.fixture
def field():
    rng = np.random.default_rng(1)
    width = quality.read_lines([b""]).features.shape[1]
    return quality.LineField(rng.normal(0, 0.5, width), 1.3)


def test_marginals_are_those_of_all_labellings(field):
    for text in TEXTS:
        read = quality.read_lines([text])
        own = read.features @ field.weights
        good, same, total = np.zeros(len(own)), np.zeros(len(own)), 0.0
        for labels in itertools.product((0, 1), repeat=len(own)):
            equal = np.array([True] + [a == b for a, b in itertools.pairwise(labels)])
            weight = np.exp(np.dot(own, labels) + field.agree * equal[1:].sum())
            good, same, total = good + weight * np.array(labels), same + weight * equal, total + weight
        assert np.allclose(field.marginals(read), (good / total, same / total))


def test_score_depends_on_neither_company_nor_blocks(field, monkeypatch):
    texts = [*TEXTS, b"\n".join(TEXTS * 9), b"x" * 300]
    alone = np.concatenate([field.features([text]) for text in texts])
    read = quality.read_lines(texts)
    good, _ = field.marginals(read)
    shares = [np.average(good[read.text == i], weights=read.length[read.text == i]) for i in range(len(texts))]
    assert np.allclose(1 / (1 + np.exp(-alone[:, 0])), np.clip(shares, 1e-4, 1 - 1e-4))
    for name, size in {"CHUNK": 40, "SEGMENT": 3, "BLOCK": 11}.items():
        monkeypatch.setattr(quality, name, size)
    assert np.allclose(field.features(texts), alone)


def test_very_long_texts_are_learnt_from(spark):
    long = "first " + "word " * LEARNT_CHARACTERS + "last"
    docs = spark.createDataFrame([(1, long), (2, "short"), (3, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (2, 0), (3, 0)], "doc_id long, quality int")
    (text, label), *others = labelled_sample(docs, labels, "quality", 10, F.lit(True))[0]
    assert label == 1 and text.startswith(b"first word") and text.endswith(b"word last")
    assert LEARNT_CHARACTERS <= len(text) < 1.01 * LEARNT_CHARACTERS and others == [(b"short", 0), (b"", 0)]


def test_filters_grow_with_the_lines(spark):
    docs = spark.createDataFrame([(1, "a\n" * 300_000), (2, None), (3, "")], "doc_id long, text string")
    assert lines.filter_bits(docs) == 1 << 23 and lines.filter_bits(docs.where("doc_id > 1")) == lines.FEWEST_BITS
