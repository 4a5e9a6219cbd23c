"""Language of a text by a small convolutional network over its bytes.

Filters two, four and six bytes wide slide over windows of fixed length; the
strongest answer of each filter in a window feeds a softmax over the languages.
The network is trained in numpy on labelled texts. For use, the filters' weights
are summed into one table over byte pairs, so a window costs a few look-ups per
pair of bytes. A text's probabilities are the mean over all of its windows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .sampling import collect_sample_of_each
from .words import LOWER, Block, blocks

WINDOW = 256
WIDTHS = (2, 4, 6)
FILTERS = 8
SAMPLE_TEXTS = 1_000  # of each language
SAMPLE_WINDOWS = 3  # of each sampled text
UNDETERMINED = "und"


def windows_of(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """All texts of a block cut into windows, the last of each filled up with zeros, and how many each text has."""
    sizes = np.diff(block.offsets)
    counts = -(-sizes // WINDOW)
    shift = np.repeat((np.cumsum(counts) - counts) * WINDOW - block.offsets[:-1], sizes)
    out = np.zeros(int(counts.sum()) * WINDOW, dtype=np.uint8)
    out[np.arange(len(block.data)) + shift] = LOWER[block.data]
    return out.reshape(-1, WINDOW), counts


@dataclass
class ByteNetwork:
    languages: list[str]
    filters: list[np.ndarray]  # for each width: (width, 256, FILTERS)
    weights: np.ndarray
    bias: np.ndarray

    @staticmethod
    def train(texts: list[str], labels: list[str], epochs: int = 5, batch: int = 64, rate: float = 0.01) -> ByteNetwork:
        """Fit by Adam on windows of ``texts``; languages count alike, however frequent."""
        random = np.random.default_rng(0)
        languages = sorted(set(labels))
        inputs, targets = [], []
        for text, label in zip(texts, labels):
            for block in blocks(pa.array([text])):
                cut, _ = windows_of(block)
                chosen = random.permutation(len(cut))[:SAMPLE_WINDOWS]
                inputs.append(cut[chosen])
                targets += [languages.index(label)] * len(chosen)
        x, y = np.concatenate(inputs), np.array(targets)
        balance = len(y) / (len(languages) * np.maximum(1, np.bincount(y, minlength=len(languages))))
        filters = [random.normal(0, 0.1, (w, 256, FILTERS)) for w in WIDTHS]
        weights, bias = random.normal(0, 0.1, (FILTERS * len(WIDTHS), len(languages))), np.zeros(len(languages))
        values = [*filters, weights, bias]
        first, second, step = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values], 0
        for _ in range(epochs):
            for rows in np.array_split(random.permutation(len(x)), max(1, len(x) // batch)):
                seen, n = x[rows], len(rows)
                pooled, at = [], []
                for width, f in zip(WIDTHS, filters):
                    places = np.arange(0, WINDOW - width + 1, 2)
                    answers = sum(f[k][seen[:, places + k]] for k in range(width))
                    best = answers.argmax(1)
                    at.append(places[best])
                    pooled.append(np.take_along_axis(answers, best[:, None], 1)[:, 0])
                hidden = np.maximum(np.concatenate(pooled, 1), 0)
                scores = hidden @ weights + bias
                odds = np.exp(scores - scores.max(1, keepdims=True))
                error = odds / odds.sum(1, keepdims=True)
                error[np.arange(n), y[rows]] -= 1
                error *= balance[y[rows]][:, None] / n
                back = (error @ weights.T) * (hidden > 0)
                steps = [np.zeros_like(f) for f in filters]
                for i, (width, where) in enumerate(zip(WIDTHS, at)):
                    for k in range(width):
                        byte = np.take_along_axis(seen, where + k, 1)
                        np.add.at(steps[i][k], (byte, np.arange(FILTERS)[None, :]), back[:, i * FILTERS : (i + 1) * FILTERS])
                step += 1
                for v, g, m, s in zip(values, [*steps, hidden.T @ error, error.sum(0)], first, second):
                    m += 0.1 * (g - m)
                    s += 0.001 * (g * g - s)
                    v -= rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.999**step)) + 1e-8)
        return ByteNetwork(languages, filters, weights, bias)

    def pair_table(self) -> np.ndarray:
        """Answers of all filters' two-byte parts to each byte pair (second byte high, as read from memory)."""
        parts = [f[k][None, :, :] + f[k + 1][:, None, :] for f in self.filters for k in range(0, len(f), 2)]
        return np.concatenate([p.reshape(1 << 16, FILTERS) for p in parts], 1).astype(np.float32)

    def probabilities(self, windows: np.ndarray, table: np.ndarray) -> np.ndarray:
        out = np.empty((len(windows), len(self.languages)))
        pairs = windows.view("<u2")
        for begin in range(0, len(windows), 128):
            parts = table[pairs[begin : begin + 128]]
            pooled, column = [], 0
            for width in WIDTHS:
                places = pairs.shape[1] - width // 2 + 1
                total = parts[:, :places, column : column + FILTERS]
                for k in range(1, width // 2):
                    total = total + parts[:, k : k + places, column + k * FILTERS : column + (k + 1) * FILTERS]
                column += width // 2 * FILTERS
                pooled.append(total.max(1))
            scores = np.maximum(np.concatenate(pooled, 1), 0) @ self.weights + self.bias
            odds = np.exp(scores - scores.max(1, keepdims=True))
            out[begin : begin + 128] = odds / odds.sum(1, keepdims=True)
        return out


def has_letter(text: str | None) -> bool:
    return text is not None and any(map(str.isalpha, text))


def fit_language_model(labelled: DataFrame, sample_texts: int = SAMPLE_TEXTS) -> ByteNetwork | None:
    """Train on about ``sample_texts`` texts of each language in ``labelled`` (``doc_id``, ``text``, ``lang``), or all if it has fewer.

    Null if no row has both text and language.
    """
    usable = labelled.where("lang is not null and length(text) > 0").select("doc_id", "text", "lang")
    rows = collect_sample_of_each(usable, sample_texts, "lang")
    return ByteNetwork.train([r.text for r in rows], [r.lang for r in rows]) if rows else None


def _judge(model: ByteNetwork | None, broadcast):
    def predict(texts: pa.Array, state: dict) -> tuple[list[str], list[float]]:
        langs, scores = [], []
        if model is None:
            return [UNDETERMINED] * len(texts), [0.0] * len(texts)
        network = broadcast.value
        if "table" not in state:
            state["table"] = network.pair_table()
        for block in blocks(texts):
            windows, counts = windows_of(block)
            odds = np.concatenate([np.zeros((1, len(network.languages))), np.cumsum(network.probabilities(windows, state["table"]), 0)])
            ends = np.cumsum(counts)
            mean = (odds[ends] - odds[ends - counts]) / np.maximum(counts, 1)[:, None]
            for row, best in enumerate(mean.argmax(1).tolist()):
                known = has_letter(texts[block.first + row].as_py())
                langs.append(network.languages[best] if known else UNDETERMINED)
                scores.append(min(1.0, float(mean[row, best])) if known else 0.0)
        return langs, scores

    return predict


def identify_languages(documents: DataFrame, model: ByteNetwork | None) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (0 to 1) for every row, from ``text`` alone.

    A text that is null or has no letter gets ``und`` and 0, and so does every
    text if there is no model. Repeated rows are answered once each.
    """
    predict = _judge(model, documents.sparkSession.sparkContext.broadcast(model))

    def run(batches):
        state: dict = {}
        for batch in batches:
            langs, scores = predict(batch.column(1), state)
            yield pa.record_batch([batch.column(0), pa.array(langs, pa.string()), pa.array(scores, pa.float64())], ["doc_id", "lang_pred", "score"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, lang_pred string, score double")


def keep_identified(documents: DataFrame, model: ByteNetwork | None, least: float = 0.5) -> DataFrame:
    """The rows of ``documents``, all columns, whose language is known with a score of at least ``least``."""
    predict = _judge(model, documents.sparkSession.sparkContext.broadcast(model))

    def run(batches):
        state: dict = {}
        for batch in batches:
            langs, scores = predict(batch.column(batch.schema.get_field_index("text")), state)
            yield batch.filter(pa.array([lang != UNDETERMINED and s >= least for lang, s in zip(langs, scores)], pa.bool_()))

    return documents.mapInArrow(run, documents.schema)
