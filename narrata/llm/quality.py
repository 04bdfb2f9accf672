"""Document quality from a linear-chain conditional random field over the lines of a text.

Every line is good or bad. What speaks for it are shares of character kinds and word statistics of
the line and of its two neighbours, and how strongly neighbouring lines agree is learnt as well.
Forward-backward marginals give each line's probability of being good, and their mean weighted by
line length, calibrated against labels, is the document's quality.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from narrata.llm import logistic
from narrata.llm.texts import documents, keep_rows, labelled_sample, map_texts, remainder
from narrata.sources.tables import read_table

#: Most labelled documents the field is fitted on.
TRAINING_ROWS = 4_000

#: Kinds of bytes whose share of a line is measured.
KINDS = {
    "lower": b"abcdefghijklmnopqrstuvwxyz",
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digit": b"0123456789",
    "space": b" \t\r",
    "stop": b".,;:'()-",
    "shout": b"!?",
    "bar": b"|<>{}[]=_/\\",
    "symbol": b"#$%&*+@^~`\"",
}
_KIND = np.zeros(256, np.uint8)
for _number, _bytes in enumerate(KINDS.values(), 1):
    _KIND[np.frombuffer(_bytes, np.uint8)] = _number

#: A share is told to the field as the steps that it reaches, so that its effect need not be linear.
STEPS = (0.01, 0.04, 0.12, 0.3)


#: Bytes are counted in chunks of this size, so memory depends on a chunk and not on the text.
CHUNK = 1 << 18

#: A byte that equals those one and two of these gaps before it tells of repeated words.
GAPS = (3, 5, 7, 9, 11)

#: Lines that a message crosses one by one; longer texts are worked through in parallel segments.
SEGMENT = 1 << 10

#: Lines whose marginals are held at the same time.
BLOCK = 1 << 18


@dataclass(frozen=True)
class Lines:
    """The lines of some texts, text after text."""

    text: np.ndarray      # number of the text that the line belongs to
    length: np.ndarray    # bytes, line break included
    features: np.ndarray  # a row for each line


def line_counts(joined: bytes, starts: np.ndarray) -> Iterator[np.ndarray]:
    """A row for each line, in order: bytes of each kind, echoes of repeated words, all bytes.

    ``joined`` holds the texts, each with a line break after it, and ``starts`` where they begin.
    What is counted in one text doesn't depend on the others.
    """
    data = np.frombuffer(joined, np.uint8)
    open_line = np.zeros(len(KINDS) + 2, np.int64)
    for low in range(0, len(data), CHUNK):
        back = min(low, 2 * GAPS[-1])
        part = data[low - back:low + CHUNK]
        begun = starts[np.searchsorted(starts, low - back):np.searchsorted(starts, low + CHUNK)] - (low - back)
        echo = np.zeros(len(part) + 1, bool)
        for gap in GAPS:
            hit = np.zeros(len(part) + 1, bool)
            hit[2 * gap:-1] = (part[2 * gap:] == part[gap:-gap]) & (part[2 * gap:] == part[:-2 * gap])
            hit[np.minimum(begun[:, None] + np.arange(2 * gap), len(part))] = False
            echo |= hit
        kind = np.append(_KIND[part[back:]], 0)
        begins = np.r_[0, np.flatnonzero(part[back:] == 10) + 1]  # the last line goes on in the next chunk
        counts = np.stack([*(np.add.reduceat(kind == n, begins, dtype=np.int32) for n in range(1, len(KINDS) + 1)),
                           np.add.reduceat(echo[back:], begins, dtype=np.int32),
                           np.diff(np.r_[begins, len(part) - back])], 1)
        counts[0] += open_line
        open_line = counts[-1]
        yield counts[:-1]


def line_steps(counts: np.ndarray) -> np.ndarray:
    """The steps that each line's shares, length and words reach."""
    length, words = counts[:, -1], counts[:, 3] + 1
    shares = counts[:, :-1] / length[:, None]
    spread = np.stack([np.log(length), length / words], 1)
    return np.concatenate([(shares[:, :-1, None] >= np.array(STEPS)).reshape(len(length), len(KINDS) * len(STEPS)),
                           shares[:, -1:] >= np.array((0.1, 0.2, 0.3, 0.45, 0.6)),
                           spread[:, :1] >= np.log([2, 10, 40, 160, 640]),
                           spread[:, 1:] >= np.array((3, 5, 7, 9, 12, 20))], 1).astype(np.float32)


def _joined(texts: list[bytes]) -> tuple[bytes, np.ndarray]:
    """The texts, each with a line break after it, and where they begin."""
    return b"\n".join([*texts, b""]), np.cumsum([0] + [len(text) + 1 for text in texts])[:-1]


def read_lines(texts: list[bytes]) -> Lines:
    """Split texts at line breaks and describe every line; an empty text is one empty line."""
    joined, starts = _joined(texts)
    counts = np.concatenate(list(line_counts(joined, starts)))
    length, steps = counts[:, -1], line_steps(counts)
    text = np.searchsorted(starts, np.cumsum(length) - length, side="right") - 1
    first = np.r_[True, text[1:] != text[:-1]]
    before = np.vstack([np.zeros_like(steps[:1]), steps[:-1]]) * ~first[:, None]
    after = np.vstack([steps[1:], np.zeros_like(steps[:1])]) * ~np.r_[first[1:], True][:, None]
    return Lines(text, length, np.hstack([np.ones((len(steps), 1), np.float32), steps, before, after]))


@dataclass(frozen=True)
class LineField:
    """The field's weights: one for each feature, and what two equal neighbours gain."""

    weights: np.ndarray
    agree: float
    calibrated: logistic.Logistic | None = None

    def marginals(self, lines: Lines) -> tuple[np.ndarray, np.ndarray]:
        """Each line's probability of being good, and of being labelled as the line before it.

        With two labels a forward or backward message is one number, the log odds of good.
        """
        own = (lines.features @ self.weights).astype(np.float64)
        first = np.r_[True, lines.text[1:] != lines.text[:-1]]
        forward, right = self._passed(own, first), self._passed(own[::-1], np.r_[first[1:], True][::-1])[::-1]
        left = np.r_[0, forward[:-1]]
        same = _sigmoid(np.logaddexp(0, left + right) + self.agree - np.logaddexp(left, right))
        same[first] = 1
        return _sigmoid(forward + right - own), same

    def _pass(self, odds: np.ndarray) -> np.ndarray:
        return np.logaddexp(odds + self.agree, 0) - np.logaddexp(odds, self.agree)

    def _passed(self, own: np.ndarray, first: np.ndarray, entering: float = 0.0) -> np.ndarray:
        """Log odds of each line by itself and the lines before it in its text.

        ``entering`` are those of the line before the first one here. All texts advance together, line
        number by line number, and long ones in segments: each starts from what the segment before it
        ended with in the last pass, until nothing changes. Lines far back hardly count, so that takes
        few passes.
        """
        starts = np.flatnonzero(np.r_[True, first[1:]])
        counts = np.diff(np.r_[starts, len(own)])
        pieces = -(-counts // SEGMENT)
        number = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        begin = np.repeat(starts, pieces) + SEGMENT * number
        size = np.minimum(SEGMENT, np.repeat(starts + counts, pieces) - begin)
        order = np.argsort(-size, kind="stable")
        ordered = begin[order]
        running = np.searchsorted(-size[order], -np.arange(size.max()), side="left")  # segments longer than t lines
        before = np.zeros(len(begin))
        before[0] = 0.0 if first[0] else entering
        odds = np.empty(len(own))
        while True:
            odds[begin] = own[begin] + self._pass(before)
            for t in range(1, len(running)):
                at = ordered[:running[t]] + t
                odds[at] = own[at] + self._pass(odds[at - 1])
            ended = np.where(number > 0, np.r_[0, odds[(begin + size - 1)[:-1]]], before)
            if np.allclose(ended, before, rtol=0, atol=1e-12):
                return odds
            before = ended

    def _line_odds(self, joined: bytes, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each line's own log odds, its length and its text, without holding the features of all lines."""
        n, at, offset = joined.count(b"\n"), 0, 0
        odds = np.full(n + 2, float(self.weights[0]))  # a place more at either end
        length, text = np.empty(n, np.int32), np.empty(n, np.int32)
        ends = np.r_[starts[1:], len(joined)]
        for counts in line_counts(joined, starts):
            here = slice(at, at + len(counts))
            length[here] = counts[:, -1]
            stop = offset + np.cumsum(counts[:, -1])
            begin = stop - counts[:, -1]
            text[here] = own = np.searchsorted(starts, begin, side="right") - 1
            told = line_steps(counts) @ self.weights[1:].reshape(3, -1).T  # to itself, the next and the last line
            odds[at + 1:at + 1 + len(counts)] += told[:, 0]
            odds[at + 2:at + 2 + len(counts)] += told[:, 1] * (stop < ends[own])
            odds[at:at + len(counts)] += told[:, 2] * (begin > starts[own])
            at, offset = here.stop, offset + int(counts[:, -1].sum())
        return odds[1:-1], length, text

    def features(self, texts: list[bytes]) -> np.ndarray:
        """For each text the log odds of its length-weighted share of good, and of its worst line.

        Memory holds a few numbers for each line. The marginals are made block by block, from the last
        one to the first, with the messages that enter each block from both sides.
        """
        joined, starts = _joined(texts)
        own, length, text = self._line_odds(joined, starts)
        first = np.r_[True, text[1:] != text[:-1], True]
        lows, entering = range(0, len(own), BLOCK), [0.0]
        for low in lows[:-1]:
            entering.append(self._passed(own[low:low + BLOCK], first[low:low + BLOCK], entering[-1])[-1])
        share, worst, message = np.zeros(len(texts)), np.ones(len(texts)), 0.0
        for low in reversed(lows):
            odds, begins = own[low:low + BLOCK], first[low:low + BLOCK + 1]
            right = self._passed(odds[::-1], begins[:0:-1], message)[::-1]
            good = _sigmoid(self._passed(odds, begins[:-1], entering.pop()) + right - odds)
            message = right[0]
            runs = np.flatnonzero(np.r_[True, begins[1:-1]])
            own_text = text[low + runs]
            share[own_text] += np.add.reduceat(good * length[low:low + BLOCK], runs)
            worst[own_text] = np.minimum(worst[own_text], np.minimum.reduceat(good, runs))
        share /= np.diff(np.r_[starts, len(joined)])
        both = np.clip(np.c_[share, worst], 1e-4, 1 - 1e-4)
        return np.log(both / (1 - both))

    def score(self, texts: list[bytes]) -> np.ndarray:
        return self.calibrated(self.features(texts))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def train(sample: list[tuple[bytes, int]], shift: float = 0.0, rounds: int = 3, steps: int = 150) -> LineField:
    """Fit the field to texts labelled good (1) or bad (0).

    All lines of a good text are good. Which lines of a bad text are bad isn't known: at first all
    are taken to be, and after each round those that the field thinks likeliest good are let off.
    ``shift`` is added to the calibrated log odds.
    """
    labels = np.array([label for _, label in sample], float)
    field = LineField(np.zeros(read_lines([b""]).features.shape[1]), 0.5)
    if not sample:
        return replace(field, calibrated=logistic.fit(np.zeros((0, 2)), labels, shift))
    lines = read_lines([text for text, _ in sample])
    good = labels[lines.text]
    weight = 1 / np.bincount(lines.text)[lines.text]  # a long text tells no more than a short one
    for _ in range(rounds):
        field = _ascend(field, lines, good, weight, len(sample), steps)
        marginal, _ = field.marginals(lines)
        good = np.where(labels[lines.text] == 1, 1.0, marginal > 0.5)
        begin = np.flatnonzero(np.r_[True, lines.text[1:] != lines.text[:-1]])
        worst = np.repeat(np.minimum.reduceat(marginal, begin), np.bincount(lines.text))
        good[(labels[lines.text] == 0) & (marginal == worst)] = 0.0
    return replace(field, calibrated=logistic.fit(field.features([text for text, _ in sample]), labels, shift))


def _ascend(field: LineField, lines: Lines, good: np.ndarray, weight: np.ndarray, texts: int,
            steps: int) -> LineField:
    """Adam steps up the likelihood of the given line labels."""
    begins = np.r_[True, lines.text[1:] != lines.text[:-1]]
    same = np.where(begins, 1.0, good == np.r_[good[:1], good[:-1]])
    values = np.r_[field.weights, field.agree]
    first, second = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, steps + 1):
        marginal, agreed = LineField(values[:-1], values[-1]).marginals(lines)
        slope = np.r_[((good - marginal) * weight) @ lines.features, ((same - agreed) * weight).sum()] / texts
        slope -= 1e-4 * values
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope ** 2
        values = values + 0.1 * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-8)
    return LineField(values[:-1], float(values[-1]))


def score_quality(docs: DataFrame, model: LineField) -> DataFrame:
    """doc_id and score (0 to 1, higher is better) of every document, in one narrow stage.

    A null or empty text is one empty line. Repeated rows are scored alike.
    """
    return map_texts(docs.select("doc_id", "text"), "doc_id long, score double", lambda batch, texts: {
        "doc_id": batch.column(0), "score": pa.array(model.score(texts), pa.float64())})


def keep_good(docs: DataFrame, model: LineField, least: float = 0.5) -> DataFrame:
    """The documents, all columns as they are, that score at least ``least``."""
    return keep_rows(docs, "text", lambda texts: model.score(texts) >= least)


def train_on_labels(spark: SparkSession, docs: DataFrame, folder: str) -> LineField:
    """The field fitted to the folder's quality labels, without the held-out third."""
    return train(*labelled_sample(docs, read_table(spark, folder, "labels"), "quality", TRAINING_ROWS,
                                  remainder("doc_id", 3) != 1))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, by a model that never saw the labels of the held-out third."""
    docs = documents(spark, folder)
    return score_quality(docs, train_on_labels(spark, docs, folder)).select(
        "doc_id", F.coalesce(remainder("doc_id", 3) == 1, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))
