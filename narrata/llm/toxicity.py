"""Toxicity from compression distance.

Two zstandard dictionaries are trained, one on what marks toxic text and one on ordinary text. A
window of text that compresses better with the toxic dictionary leans to toxic. The windows are
words, so the same window comes up again and again and each worker compresses it once. A text's
score is a calibrated function of how many of its windows lean to toxic, and how far.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass, field
from math import log

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from narrata.llm import logistic
from narrata.llm.texts import documents, labelled_sample, map_texts, remainder
from narrata.sources.tables import read_table

#: Most labelled documents the dictionaries and the calibration are fitted on.
TRAINING_ROWS = 8_000

#: zstandard looks for no match within the last bytes of its input, so each window is followed by
#: this text, which both dictionaries hold.
FRAME = b"\n~~window~~\n"

#: Bytes saved by the toxic dictionary from which a window counts, at four strengths.
SAVINGS = (3, 4, 5, 7)

#: Windows whose lengths a worker remembers before it starts afresh.
REMEMBERED = 600_000


def windows(text: bytes) -> list[bytes]:
    """The lower-cased words of the text, each between two spaces."""
    return [b" " + word + b" " for word in text.lower().split()]


def _beginnings(words: set[bytes]) -> set[bytes]:
    return {word[:n] for word in words for n in range(5, min(12, len(word)) + 1)}


def _evidence(toxic: int, ordinary: int, texts: Counter) -> float:
    """Log-likelihood ratio that a piece in so many texts of each kind comes up more in one kind."""
    share = (toxic + ordinary) / texts.total()
    return 2 * sum(n * log(n / (share * texts[label])) for n, label in ((toxic, 1), (ordinary, 0)) if n)


def train_dictionaries(sample: list[tuple[bytes, int]], least_texts: int = 3, least_ratio: float = 4,
                       least_evidence: float = 20) -> tuple[bytes, bytes]:
    """The toxic and the ordinary dictionary's content, strongest pieces last (cheapest to refer to).

    The toxic one holds the beginnings of words that set toxic texts apart: each that ``least_texts``
    toxic texts hold, whose share of toxic texts is ``least_ratio`` times that of ordinary texts, and
    for which chance is no likely reason. Each is judged by itself, so the words of a rare language or
    topic count however strong others are. Their order is by share of toxic texts times log ratio. The
    ordinary one holds the most frequent other words, enough of them that common word parts in the
    toxic one gain nothing.
    """
    texts = Counter(label for _, label in sample)
    toxic: Counter = Counter()
    for text, label in sample:
        if label:
            toxic.update(_beginnings(set(windows(text))))
    toxic = Counter({piece: n for piece, n in toxic.items() if n >= least_texts})
    ordinary, frequent = Counter(), Counter()
    for text, label in sample:
        if not label:
            words = windows(text)
            ordinary.update(_beginnings(set(words)) & toxic.keys())
            frequent.update(words)
    ratio = {piece: (n + 0.5) / (texts[1] + 1) / ((ordinary[piece] + 0.5) / (texts[0] + 1)) for piece, n in toxic.items()}
    gain = {piece: n / texts[1] * log(ratio[piece]) for piece, n in toxic.items()
            if ratio[piece] >= least_ratio and _evidence(n, ordinary[piece], texts) >= least_evidence}
    pieces: list[bytes] = []
    chosen, begun = set(), set()
    for piece in sorted(gain, key=lambda p: (-gain[p], -len(p), p)):
        beginnings = {piece[:n] for n in range(1, len(piece) + 1)}
        if piece not in begun and not beginnings & chosen:
            pieces.append(piece)
            chosen.add(piece)
            begun |= beginnings
    common = [word for word, _ in sorted(frequent.items(), key=lambda x: (-x[1], x[0]))[:3000]
              if not word.startswith(tuple(pieces) or (b"\0",))][:1500]
    return tuple(FRAME + b"".join(reversed(content)) + FRAME for content in (pieces, common))


@dataclass
class Toxicity:
    """Scores texts; sent to the tasks as two small dictionaries and a few weights."""

    toxic: bytes
    ordinary: bytes
    calibrated: logistic.Logistic | None = None
    _saved: dict = field(default_factory=dict, repr=False)
    _compress: tuple = field(default=(), repr=False)

    def __getstate__(self):
        return {**self.__dict__, "_saved": {}, "_compress": ()}

    def saving(self, window: bytes) -> int:
        """Bytes that the toxic dictionary saves over the ordinary one."""
        known = self._saved.get(window)
        if known is None:
            if not self._compress:
                self._compress = tuple(map(_compressor, (self.ordinary, self.toxic)))
            if len(self._saved) >= REMEMBERED:
                self._saved.clear()
            ordinary, toxic = self._compress
            known = self._saved[window] = len(ordinary(window + FRAME)) - len(toxic(window + FRAME))
        return known

    def features(self, text: bytes) -> list[float]:
        savings = np.fromiter(map(self.saving, windows(text)), np.int64)
        n, counts = len(savings), [int((savings >= least).sum()) for least in SAVINGS]
        return [float(savings.max(initial=0)), log(n + 1), *(log(c + 1) for c in counts),
                *(log((c + 0.05) / (n + 20)) for c in counts)]

    def score(self, texts: list[bytes]) -> np.ndarray:
        return self.calibrated(np.array([self.features(text) for text in texts]).reshape(len(texts), -1))


def _compressor(content: bytes):
    data = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    data.precompute_compress(level=3)
    return zstandard.ZstdCompressor(level=3, dict_data=data, write_content_size=False,
                                    write_checksum=False, write_dict_id=False).compress


def train(sample: list[tuple[bytes, int]], shift: float = 0.0) -> Toxicity:
    """Dictionaries and calibration from labelled texts (1 is toxic); ``shift`` is added to the log odds."""
    model = Toxicity(*train_dictionaries(sample))
    features = np.array([model.features(text) for text, _ in sample]).reshape(len(sample), 2 + 2 * len(SAVINGS))
    model.calibrated = logistic.fit(features, np.array([label for _, label in sample], float), shift)
    return model


def score_toxicity(docs: DataFrame, model: Toxicity) -> DataFrame:
    """doc_id and score (0 to 1, higher is likelier toxic) of every document, in one narrow stage.

    A null or empty text is scored as a text without words. Repeated rows are scored alike.
    """
    return map_texts(docs.select("doc_id", "text"), "doc_id long, score double", lambda batch, texts: {
        "doc_id": batch.column(0), "score": pa.array(model.score(texts), pa.float64())})


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, by a model that never saw the labels of the held-out fifth."""
    docs = documents(spark, folder)
    held_out = remainder("doc_id", 5) == 0
    model = train(*labelled_sample(docs, read_table(spark, folder, "labels"), "toxic",
                                   TRAINING_ROWS, ~held_out))
    return score_toxicity(docs, model).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))
