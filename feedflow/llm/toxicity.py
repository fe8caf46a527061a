"""Toxicity as an expected severity, by cumulative-link ordinal regression.

Severity is an ordered grade from 0 (clean) upwards. One set of word weights is shared by
all grades; each grade has only a threshold of its own:
``P(grade > k) = sigmoid(weights . words - threshold[k])``. Features are words and word stems; one
counts ``1 + ln(n)`` when a text has it n times. Most words say nothing about toxicity, so weights are kept at zero unless the
sample speaks clearly (an L1 penalty). Scoring then looks only at the few words that weigh.

Labels that only say toxic or not are first graded by how often a text uses words that are
typical of toxic texts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedflow.llm.labelled import labelled_sample
from feedflow.llm.textbatch import LETTERS_DIGITS, LOWER, Block, blocks
from feedflow.session import ship_package

TABLE_BITS = 20

#: Inflected and compound words are known by how they begin.
STEM_BYTES = (4, 6, 7, 8)

#: A text with so many uses of typical words has at least grade 2, or 3.
GRADE_STEPS = (3, 8)


def word_counts(block: Block, keep: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document, hashed feature and number of uses, once per document and feature; only those in ``keep``.

    Features are words and the stems they begin with.
    """
    words = block.words(LETTERS_DIGITS)
    features = [(words.docs, words.codes)]
    for size in STEM_BYTES:
        longer = np.flatnonzero(words.ends - words.starts > size)
        starts = words.starts[longer]
        features.append((words.docs[longer], block.bytes.of(starts, starts + size) ^ np.uint64(size)))
    docs = np.concatenate([d for d, _ in features])
    index = (np.concatenate([h for _, h in features]) >> np.uint64(64 - TABLE_BITS)).astype(np.int64)
    if keep is not None:
        at = np.flatnonzero(keep[index])
        docs, index = docs[at], index[at]
    keys, uses = np.unique((docs << TABLE_BITS) | index, return_counts=True)
    return keys >> TABLE_BITS, keys & ((1 << TABLE_BITS) - 1), uses


@dataclass
class ToxicityModel:
    """One weight per hashed word, and ascending thresholds, one below each grade from 1."""

    weights: np.ndarray
    thresholds: np.ndarray

    def above(self, block: Block) -> np.ndarray:
        """Probability of each grade or a higher one; one row per document."""
        docs, index, uses = word_counts(block, self.weights != 0)
        score = np.bincount(docs, self.weights[index] * (1 + np.log(uses)), minlength=block.n_docs)
        return _sigmoid(score[:, None] - self.thresholds)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _sparse(texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    parts = [(b.first, *word_counts(b)) for b in blocks(texts, LOWER)]
    return (
        np.concatenate([first + docs for first, docs, _, _ in parts]),
        np.concatenate([index for _, _, index, _ in parts]),
        np.concatenate([uses for _, _, _, uses in parts]),
    )


def grades_from_flags(texts: pa.Table, least_docs: int = 5, ratio: float = 20.0) -> np.ndarray:
    """Grades 0 to 3 from labels 0 and 1.

    Typical words are those in ``least_docs`` toxic texts or more whose share of toxic texts is
    ``ratio`` times their share of the others.
    """
    toxic = texts["label"].to_numpy() > 0
    if not len(toxic):
        return np.zeros(0, np.int64)
    docs, index, uses = _sparse(texts["text"])
    in_toxic = np.bincount(index[toxic[docs]], minlength=1 << TABLE_BITS)
    in_clean = np.bincount(index[~toxic[docs]], minlength=1 << TABLE_BITS)
    share = (in_toxic / max(1, toxic.sum())) / ((in_clean + 0.5) / (1 + (~toxic).sum()))
    typical = (in_toxic >= least_docs) & (share >= ratio)
    n = np.bincount(docs, uses * typical[index], minlength=len(toxic))
    return toxic * (1 + sum((n >= step).astype(np.int64) for step in GRADE_STEPS))


def fit(texts: pa.ChunkedArray, grades: np.ndarray, steps: int = 300, penalty: float = 2e-2, least_docs: int = 5, most_share: float = 0.2) -> ToxicityModel:
    """Fit weights and thresholds by accelerated proximal gradient steps.

    Features in fewer than ``least_docs`` texts, or in a larger share than ``most_share``, are left out. Without two grades in the sample,
    every text gets the one there is (0 for an empty sample).
    """
    n, top = len(grades), int(grades.max()) if len(grades) else 0
    weights = np.zeros(1 << TABLE_BITS)
    if not n or grades.min() == top:
        return ToxicityModel(weights, np.full(max(top, 1), -10.0 if top else 10.0))
    docs, index, uses = _sparse(texts)
    n_docs = np.bincount(index, minlength=1 << TABLE_BITS)
    telling = (n_docs >= least_docs) & (n_docs <= max(least_docs, most_share * n))
    docs, index, uses = docs[telling[index]], index[telling[index]], uses[telling[index]]
    columns, local = np.unique(index, return_inverse=True)
    values = 1 + np.log(uses)
    scale = np.sqrt(np.bincount(local, values**2) / n)  # gives all words the same weight in the penalty
    values = values / scale[local]

    def times(w):
        return np.bincount(docs, w[local] * values, minlength=n)

    def back(e):
        return np.bincount(local, e[docs] * values, minlength=len(columns))

    # Clean and toxic texts weigh the same, however rare toxic ones are.
    weigh = np.where(grades > 0, 0.5 / max(1, (grades > 0).sum()), 0.5 / max(1, (grades == 0).sum()))
    probe = np.ones(len(columns))
    for _ in range(12):  # the largest curvature sets the step
        probe = back(weigh * times(probe / np.linalg.norm(probe)))
    step = 4 / (top * (1 + 1.1 * np.linalg.norm(probe)))

    above = np.column_stack([grades >= k for k in range(1, top + 1)]).astype(np.float64)
    share = np.clip(weigh @ above / weigh.sum(), 0.5 / n, 1 - 0.5 / n)
    limits = ahead_limits = np.log((1 - share) / share)
    w, ahead, momentum = np.zeros(len(columns)), np.zeros(len(columns)), 1.0
    for _ in range(steps):
        error = (_sigmoid(times(ahead)[:, None] - ahead_limits) - above) * weigh[:, None]
        moved = ahead - step * back(error.sum(1))
        new = np.sign(moved) * np.maximum(np.abs(moved) - step * penalty, 0)
        new_limits = np.maximum.accumulate(ahead_limits + step * error.sum(0))
        momentum, last = (1 + np.sqrt(1 + 4 * momentum**2)) / 2, momentum
        ahead, ahead_limits = new + (last - 1) / momentum * (new - w), new_limits + (last - 1) / momentum * (new_limits - limits)
        w, limits = new, new_limits
    weights[columns] = w / scale
    return ToxicityModel(weights, limits)


def fit_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic", rows: int = 8000, max_chars: int = 50_000) -> ToxicityModel:
    """Fit on at most ``rows`` documents of at most ``max_chars`` characters, labelled 1 (toxic) or 0."""
    sample = labelled_sample(docs, labels, label, rows, max_chars)
    return fit(sample["text"], grades_from_flags(sample))


def severity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``severity`` (expected grade), ``grade`` (the likeliest split of grades) and ``toxic``.

    ``grade`` is the highest grade that is reached with a probability over one half; a document
    is toxic from grade 1. One row per input row, repeated ids included. A null text is empty.
    Other columns are ignored.
    """
    ship_package(docs.sparkSession)
    docs = docs.select(F.col(id_col), F.col(text_col).alias("_text"))
    kind = docs.schema[id_col].dataType.simpleString()
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        for b in (b for b in batches if b.num_rows):
            above = np.concatenate([shared.value.above(block) for block in blocks(b["_text"], LOWER)])
            grade = (above > 0.5).sum(1).astype(np.int32)
            yield pa.RecordBatch.from_pydict({id_col: b[id_col], "severity": above.sum(1), "grade": grade, "toxic": grade > 0})

    return docs.mapInArrow(run, f"`{id_col}` {kind}, severity double, grade int, toxic boolean")
