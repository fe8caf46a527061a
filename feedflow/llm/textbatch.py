"""Vectorised work on Arrow batches of texts: words, lines, fingerprints of runs.

A batch is handled as one UTF-8 byte array with document offsets, in blocks of
half a megabyte, so memory stays bounded whatever the batch size. Only a single
document longer than a block makes a larger one. Null texts count as empty.

Fingerprints are 64-bit polynomial hashes of byte or word runs, taken from
prefix sums, so a run of any length costs the same; they are scrambled before use.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

BLOCK_BYTES = 1 << 19

#: Space, tab, line feed, vertical tab, form feed and carriage return separate words.
NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False

#: ASCII letters, digits and all other characters make words too; LOWER maps A-Z to a-z.
LETTERS_DIGITS = np.zeros(256, bool)
LETTERS_DIGITS[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20

_BASE = 0x9E3779B97F4A7C15
_BYTE_CODES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def scramble(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly, so that any of their bits can serve as a bucket."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0..n of the base and of its inverse modulo 2**64."""
    if len(_powers[0]) <= n:
        size = max(n + 1, BLOCK_BYTES + 1)
        for k, base in enumerate((_BASE, pow(_BASE, -1, 2**64))):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            _powers[k] = np.multiply.accumulate(table)
    return _powers[0], _powers[1]


class Runs:
    """Fingerprints of runs of a sequence of 64-bit codes."""

    def __init__(self, codes: np.ndarray):
        up, self._down = _power_tables(len(codes))
        self._sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(codes * up[: len(codes)], out=self._sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        raw = (self._sums[ends] - self._sums[starts]) * self._down[starts]
        return scramble(raw + (ends - starts).astype(np.uint64))

    def windows(self, size: int) -> np.ndarray:
        """Fingerprints of all runs of ``size`` codes."""
        n = max(0, len(self._sums) - size)
        raw = (self._sums[size : size + n] - self._sums[:n]) * self._down[:n]
        return scramble(raw + np.uint64(size))


class Block:
    """Some documents of a batch: ``data`` holds their bytes, ``offsets`` where each begins."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, first: int):
        self.data, self.offsets, self.first = data, offsets, first
        self.n_docs = len(offsets) - 1
        self._bytes: Runs | None = None

    @property
    def bytes(self) -> Runs:
        if self._bytes is None:
            self._bytes = Runs(_BYTE_CODES[self.data])
        return self._bytes

    def doc_of(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, positions, "right") - 1

    def per_doc(self, flags: np.ndarray) -> np.ndarray:
        """Sum of a per-byte flag over each document."""
        sums = np.zeros(len(flags) + 1, np.int64)
        np.cumsum(flags, out=sums[1:])
        return sums[self.offsets[1:]] - sums[self.offsets[:-1]]

    def spans(self, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of maximal runs of flagged bytes; none crosses documents."""
        if not len(inside):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        edges = self.offsets[(self.offsets > 0) & (self.offsets < len(inside))]
        fresh = inside.copy()
        fresh[1:] &= ~inside[:-1]
        fresh[edges] = inside[edges]
        last = inside.copy()
        last[:-1] &= ~inside[1:]
        last[edges - 1] = inside[edges - 1]
        return np.flatnonzero(fresh), np.flatnonzero(last) + 1

    def words(self, word_bytes: np.ndarray = NOT_SPACE) -> Words:
        return Words(self, *self.spans(word_bytes[self.data]))


class Words:
    """The words of a block in order, with the index of each one's document."""

    def __init__(self, block: Block, starts: np.ndarray, ends: np.ndarray):
        self.block, self.starts, self.ends = block, starts, ends
        self.docs = block.doc_of(starts)
        self.counts = np.bincount(self.docs, minlength=block.n_docs)
        self.offsets = np.concatenate([[0], np.cumsum(self.counts)])
        self.codes = block.bytes.of(starts, ends)

    def __len__(self) -> int:
        return len(self.starts)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """First-word index and fingerprint of each window of ``size`` words in one document."""
        prints = Runs(self.codes).windows(size)
        at = np.flatnonzero(self.docs[: len(prints)] == self.docs[size - 1 : size - 1 + len(prints)])
        return at, prints[at]


def blocks(texts: pa.Array | pa.ChunkedArray, fold: np.ndarray | None = None, size: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a text column into blocks; ``fold`` maps each byte to another one, such as its lower case."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    i = 0
    while i < len(texts):
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + size, "right")) - 1)
        part = data[offsets[i] : offsets[j]]
        yield Block(part if fold is None else fold[part], offsets[i : j + 1] - offsets[i], i)
        i = j


def free_name(name: str, df: DataFrame) -> str:
    """``name``, or one made from it, that no column of ``df`` has."""
    taken = {c.lower() for c in df.columns}
    while name in taken:
        name += "_"
    return name


def covered(starts: np.ndarray, size: int, n: int) -> np.ndarray:
    """Which of ``n`` positions lie in a window of ``size`` that begins at one of ``starts``, each given once."""
    steps = np.zeros(n + size + 1, np.int32)
    steps[starts] = 1
    steps[starts + size] -= 1
    return np.cumsum(steps[:n]) > 0


def repeated(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each value: does it occur elsewhere in ``keys``, and does it occur earlier."""
    order = np.argsort(keys, kind="stable")
    ordered = keys[order]
    same = np.zeros(len(keys) + 1, bool)
    same[1:-1] = ordered[1:] == ordered[:-1]
    elsewhere, earlier = np.empty(len(keys), bool), np.empty(len(keys), bool)
    elsewhere[order], earlier[order] = same[:-1] | same[1:], same[:-1]
    return elsewhere, earlier


def per_batch(add: Callable[[pa.RecordBatch], dict]) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A ``mapInArrow`` function that turns each batch into the columns ``add`` returns."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_pydict(add(batch))

    return run
