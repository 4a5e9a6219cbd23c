"""Text quality by compression: which of two dictionaries describes a text in fewer bytes?

One zstandard dictionary is built from texts labelled good, one from texts
labelled bad. A text is compressed with both, in pieces short enough for the
dictionaries to matter throughout. The difference of the sizes, divided by the
text's length, is turned into a probability by a logistic curve that is fitted
on labelled texts which neither dictionary has seen. The curve also takes the
better of the two sizes, because endless repetition is short with either.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .sampling import sample_rows

PIECE_BYTES = 1024
DICTIONARY_BYTES = 64 * 1024
LEVEL = 3
SAMPLE_TEXTS = 3_000  # of each label


def _pieces(data: bytes) -> list[bytes]:
    return [data[i : i + PIECE_BYTES] for i in range(0, len(data), PIECE_BYTES)]


def build_dictionary(texts: list[str]) -> bytes:
    """A dictionary of at most DICTIONARY_BYTES; with too few texts to train one, their own bytes serve as it."""
    pieces = [p for t in texts for p in _pieces(t.encode())]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, pieces).as_bytes()
    except zstandard.ZstdError:
        return b"".join(pieces)[-DICTIONARY_BYTES:]


class Contrast:
    """Two measures of a text, per byte: bad size minus good size, and the smaller size. Both are 0 for an empty text."""

    def __init__(self, good: bytes, bad: bytes):
        self.compressors = []
        for data in (good, bad):
            dictionary = zstandard.ZstdCompressionDict(data)
            dictionary.precompute_compress(level=LEVEL)
            self.compressors.append(zstandard.ZstdCompressor(level=LEVEL, dict_data=dictionary, write_content_size=False))

    def __call__(self, text: str | None) -> tuple[float, float]:
        data = (text or "").encode()
        if not data:
            return 0.0, 0.0
        good, bad = (sum(len(c.compress(p)) for p in _pieces(data)) for c in self.compressors)
        return (bad - good) / len(data), min(good, bad) / len(data)


def _logistic(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class QualityModel:
    good: bytes
    bad: bytes
    slopes: np.ndarray
    shift: float

    def score(self, contrast: tuple[float, float]) -> float:
        return float(_logistic(self.slopes @ contrast + self.shift))

    @staticmethod
    def train(texts: list[str], labels: list[int]) -> QualityModel:
        """Even rows make the dictionaries, odd rows the curve."""
        good, bad = (build_dictionary([t for t, y in zip(texts[::2], labels[::2]) if y == label]) for label in (1, 0))
        contrast = Contrast(good, bad)
        x, y = np.array([contrast(t) for t in texts[1::2]]), np.array(labels[1::2], dtype=float)
        middle, scale = x.mean(0), np.where(x.std(0) > 0, x.std(0), 1)
        design = np.column_stack([(x - middle) / scale, np.ones(len(x))])
        beta = np.zeros(3)
        for _ in range(50):  # Newton's method with a small ridge, which also holds when the labels separate
            p = _logistic(design @ beta)
            hessian = (design * (p * (1 - p))[:, None]).T @ design + 0.05 * np.eye(3)
            beta += np.linalg.solve(hessian, design.T @ (y - p) - 0.05 * beta)
        slopes = beta[:2] / scale
        return QualityModel(good, bad, slopes, float(beta[2] - slopes @ middle))


def fit_quality_model(documents: DataFrame, labels: DataFrame, sample_texts: int = SAMPLE_TEXTS) -> QualityModel | None:
    """Fit on at most ``sample_texts`` texts of each label.

    Reads ``doc_id`` and ``text`` of the documents, ``doc_id`` and ``quality``
    (0 or 1, null ignored) of the labels. Null if either label is missing.
    """
    chosen = None
    for label in (0, 1):
        part = sample_rows(labels.where(F.col("quality") == label).select("doc_id", "quality"), sample_texts)
        chosen = part if chosen is None else chosen.union(part)
    rows = documents.where("length(text) > 0").select("doc_id", "text").join(F.broadcast(chosen), "doc_id").orderBy("doc_id", "text").collect()
    texts, known = [r.text for r in rows], [int(r.quality) for r in rows]
    return QualityModel.train(texts, known) if len(set(known[::2])) == 2 and len(set(known[1::2])) == 2 else None


def score_quality(documents: DataFrame, model: QualityModel | None) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher: more likely good) for every row, from ``text`` alone.

    A null text counts as empty, and an empty text as one that says nothing
    new, which scores low. Without a model every text gets one half.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        fitted = shared.value
        contrast = Contrast(fitted.good, fitted.bad) if fitted else None
        for batch in batches:
            scores = [fitted.score(contrast(t.as_py())) if fitted else 0.5 for t in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array(scores, pa.float64())], ["doc_id", "score"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, score double")
