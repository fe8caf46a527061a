"""Quality rules: plain counts, and a classifier of word and character n-grams.

The classifier is a logistic regression over hashed n-grams: single words, word pairs and
runs of four bytes, each kind as shares of the text, so that length does not matter. It is
fitted on a bounded sample of labelled documents; a held-out part of the sample calibrates
its scores into probabilities. Documents are then scored batch by batch, whole texts at once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedflow.llm.labelled import labelled_sample
from feedflow.llm.textbatch import Block, Runs, blocks, covered, repeated
from feedflow.session import ship_package

TABLE_BITS = 18
CHAR_RUN = 4

#: A text of fewer words, or with a larger share of words in repeated windows, fails.
MIN_WORDS = 20
REPEAT_WINDOW = 8
MAX_REPEATED_PERCENT = 30
#: Least calibrated probability of good quality for a document to be kept.
MIN_PROBABILITY = 0.5

_SYMBOLS = np.zeros(256, np.int64)
_SYMBOLS[list(b"[#*$%&|<>]"[1:-1])] = 1
_CONTINUATION = np.zeros(256, bool)
_CONTINUATION[0x80:0xC0] = True

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def counts(block: Block) -> dict[str, np.ndarray]:
    """The plain counts of each document of a block."""
    words = block.words()
    in_word = np.zeros(len(block.data) + 1, np.int8)
    in_word[words.starts] = 1
    in_word[words.ends] -= 1
    in_word = np.cumsum(in_word[:-1], dtype=np.int8) > 0

    lines_from, lines_to = block.spans(block.data != 0x0A)
    with_word = np.searchsorted(words.starts, lines_to) > np.searchsorted(words.starts, lines_from)
    lines_from, lines_to = lines_from[with_word], lines_to[with_word]
    line_docs = block.doc_of(lines_from)
    _, again = repeated(_within(line_docs, block.bytes.of(lines_from, lines_to)))

    at, prints = words.windows(REPEAT_WINDOW)
    elsewhere, _ = repeated(_within(words.docs[at], prints))
    in_repeat = covered(at[elsewhere], REPEAT_WINDOW, len(words))
    found = (
        words.counts,
        block.per_doc(in_word & ~_CONTINUATION[block.data]),
        block.per_doc(_SYMBOLS[block.data]),
        np.bincount(line_docs[again], minlength=block.n_docs),
        np.bincount(words.docs[in_repeat], minlength=block.n_docs),
    )
    return dict(zip(COUNTS, found))


def _within(docs: np.ndarray, prints: np.ndarray) -> np.ndarray:
    """Fingerprints that are equal only within one document."""
    return prints ^ (docs.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))


def ngrams(block: Block) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each kind of n-gram: its hashed features in order, and where each document's begin."""
    words, shift = block.words(), np.uint64(64 - TABLE_BITS)
    pairs_at, pairs = words.windows(2)
    runs = block.bytes.windows(CHAR_RUN)
    kinds = [(words.codes, words.offsets), (pairs, np.searchsorted(pairs_at, words.offsets))]
    # Byte runs that reach into the next document are few; they are cut out by position.
    own = np.ones(len(runs), bool)
    for back in range(1, CHAR_RUN):
        edges = block.offsets[1:-1] - back
        own[edges[(edges >= 0) & (edges < len(own))]] = False
    before = np.concatenate([[0], np.cumsum(own)])
    kinds.append((runs[own], before[np.minimum(block.offsets, len(own))]))
    return [((h >> shift).astype(np.int32), offsets) for h, offsets in kinds]


def _means(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    sums = np.concatenate([[0], np.cumsum(values, dtype=np.float64)])
    return (sums[offsets[1:]] - sums[offsets[:-1]]) / np.maximum(np.diff(offsets), 1)


@dataclass
class QualityModel:
    """Weights by kind of n-gram and hash; ``slope`` and ``shift`` turn a score into a probability."""

    weights: np.ndarray
    slope: float = 1.0
    shift: float = 0.0

    def scores(self, block: Block) -> np.ndarray:
        return sum(_means(w[index], offsets) for w, (index, offsets) in zip(self.weights, ngrams(block)))

    def probabilities(self, block: Block) -> np.ndarray:
        return _sigmoid(self.slope * self.scores(block) + self.shift)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit(texts: pa.Table, steps: int = 80, rate: float = 0.5, decay: float = 1e-5) -> QualityModel:
    """Fit on ``text`` and ``label`` (1: good); every fourth row is held out for calibration.

    With no rows, or with one class only, the model finds every text as good as that class.
    """
    labels = texts["label"].to_numpy().astype(np.float64)
    if len(set(labels)) < 2:
        return QualityModel(np.zeros((3, 1 << TABLE_BITS), np.float32), 0.0, 3.0 if not len(labels) or labels[0] else -3.0)
    held = np.arange(len(labels)) % 4 == 3
    if len(set(labels[held])) < 2 or len(set(labels[~held])) < 2:
        held = np.zeros(len(labels), bool)
    weights, bias = np.zeros((3, 1 << TABLE_BITS)), 0.0
    parts = [(ngrams(b), slice(b.first, b.first + b.n_docs)) for b in blocks(texts["text"])]
    # Both classes weigh the same, however rare one is.
    weigh = np.where(labels > 0, 0.5 / max(1, (labels[~held] > 0).sum()), 0.5 / max(1, (labels[~held] == 0).sum())) * ~held
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        slope, at = decay * weights, 0.0
        for kinds, rows in parts:
            error = (_sigmoid(bias + sum(_means(w[i], o) for w, (i, o) in zip(weights, kinds))) - labels[rows]) * weigh[rows]
            at += error.sum()
            for k, (index, offsets) in enumerate(kinds):
                n = np.diff(offsets)
                slope[k] += np.bincount(index, np.repeat(error / np.maximum(n, 1), n), minlength=1 << TABLE_BITS)
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        weights -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-6)
        bias -= at
    model = QualityModel(weights.astype(np.float32))
    scores = np.concatenate([model.scores(b) for b in blocks(texts["text"])])
    rows = held if held.any() else ~held
    model.slope, model.shift = _calibrate(scores[rows], labels[rows])
    return model


def _calibrate(scores: np.ndarray, labels: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and shift of the logistic curve that fits the labels, targets smoothed by class size."""
    good, bad = labels.sum(), (1 - labels).sum()
    target = np.where(labels > 0, (good + 1) / (good + 2), 1 / (bad + 2))
    x = np.column_stack([scores / (np.abs(scores).max() or 1), np.ones_like(scores)])
    fitted = np.zeros(2)
    for _ in range(steps):
        p = _sigmoid(x @ fitted)
        fitted -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-6 * np.eye(2), x.T @ (p - target))
    return float(fitted[0] / (np.abs(scores).max() or 1)), float(fitted[1])


def fit_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", rows: int = 4000, max_chars: int = 100_000) -> QualityModel:
    """Fit on at most ``rows`` labelled documents of at most ``max_chars`` characters."""
    return fit(labelled_sample(docs, labels, label, rows, max_chars))


def _judged(texts: pa.Array, model: QualityModel) -> dict[str, np.ndarray]:
    found = [counts(b) | {"quality": model.probabilities(b)} for b in blocks(texts)]
    out = {k: np.concatenate([f[k] for f in found]) for k in (*COUNTS, "quality")}
    out["base_failed"] = (out["n_words"] < MIN_WORDS) | (100 * out["n_repeat_words"] > MAX_REPEATED_PERCENT * out["n_words"])
    out["kept"] = ~out["base_failed"] & (out["quality"] >= MIN_PROBABILITY)
    return out


def judge(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Counts, probability and verdict for every document.

    Columns: ``id_col``; ``n_words``, ``word_chars`` (characters in words), ``n_symbols``,
    ``n_dup_lines`` (lines with a word that equal an earlier line), ``n_repeat_words`` (words in
    windows of eight that the text has twice or more); ``quality``, the probability of good
    quality; ``base_failed`` and ``kept``. One row per input row, repeated ids included. A null
    text is empty, and an empty text fails. Other columns are ignored.
    """
    ship_package(docs.sparkSession)
    docs = docs.select(F.col(id_col), F.col(text_col).alias("_text"))
    kind = docs.schema[id_col].dataType.simpleString()
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        for b in (b for b in batches if b.num_rows):
            yield pa.RecordBatch.from_pydict({id_col: b[id_col]} | _judged(b["_text"], shared.value))

    longs = ", ".join(f"{c} long" for c in COUNTS)
    return docs.mapInArrow(run, f"`{id_col}` {kind}, {longs}, quality double, base_failed boolean, kept boolean")


def keep_good(docs: DataFrame, model: QualityModel, text_col: str = "text") -> DataFrame:
    """The documents that ``judge`` keeps, with all their columns unchanged."""
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        for b in (b for b in batches if b.num_rows):
            yield b.filter(pa.array(_judged(b[text_col], shared.value)["kept"]))

    return docs.mapInArrow(run, docs.schema)
